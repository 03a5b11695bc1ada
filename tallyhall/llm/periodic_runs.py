"""Find runs of words that repeat with a period, such as a phrase said over and over.

A run is a stretch of words in which every word equals the one a period later, and which cannot grow on either side.

The words are read one by one, along with the suffix automaton of their stretch.  Its links form a tree, and the states on the way
from a prefix's state to the root are all strings that end in its last word.  A link-cut tree keeps, for every state, where its
string ended last: states with one such end form a segment of a path.  To read a word is to access its state:
the segments on the way tell which strings ended just there before, and take the new end.  A string that ended a period earlier
and is at least as long as that makes a square, and the squares with one start and period make a run.

Only stretches that can hold a run are read so: in a run every few words were said a period before.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhall.llm.texts import id_and_text

REPEATS = 4
LEAST_WORDS = 6
GRAM = 4  # words compared together to find stretches


class SuffixAutomaton:
    """States of all strings in ``words``: the ``link`` to the longest suffix with other ends, the ``length`` of the
    longest string, and the state ``at`` of each prefix.  State 0 is the root."""

    def __init__(self, words: Iterable[int]):
        self.link, self.length, self.at = [0], [0], []
        self.steps: list[dict[int, int]] = [{}]
        for word in words:
            self._append(word)

    def _state(self, length: int, link: int, steps: dict[int, int]) -> int:
        self.link.append(link)
        self.length.append(length)
        self.steps.append(steps)
        return len(self.link) - 1

    def _append(self, word: int) -> None:
        last = self.at[-1] if self.at else 0
        new = self._state(self.length[last] + 1, 0, {})
        self.at.append(new)
        steps, link, length = self.steps, self.link, self.length
        while word not in steps[last]:
            steps[last][word] = new
            if not last:
                return
            last = link[last]
        found = steps[last][word]
        if length[found] > length[last] + 1:
            split = self._state(length[last] + 1, link[found], steps[found].copy())
            link[found] = split
            while steps[last].get(word) == found:
                steps[last][word] = split
                if not last:
                    break
                last = link[last]
            found = split
        link[new] = found


class LastEnds:
    """Where the strings of each state ended last, in a link-cut tree over the automaton's links.

    Every splay tree holds a segment of a path to the root whose states ended last at one place, ordered by depth.  ``end`` has that
    place at the splay tree's own root.  0 stands for no state: the automaton's root is left out.
    """

    def __init__(self, link: list[int]):
        self.up = link.copy()
        self.left, self.right, self.end = ([fill] * len(link) for fill in (0, 0, -1))

    def _rotate(self, x: int, p: int) -> None:
        """Put ``x`` in the place of ``p``, the node above it."""
        up, left, right = self.up, self.left, self.right
        above = up[p]
        if left[p] == x:
            inner = left[p] = right[x]
            right[x] = p
        else:
            inner = right[p] = left[x]
            left[x] = p
        if inner:
            up[inner] = p
        if above:
            if left[above] == p:
                left[above] = x
            elif right[above] == p:
                right[above] = x
        up[p], up[x] = x, above

    def _splay(self, x: int) -> None:
        """Make ``x`` the root of its splay tree."""
        up, left, right = self.up, self.left, self.right
        top = x
        while (p := up[x]) and (left[p] == x or right[p] == x):
            top, above = p, up[p]
            if above and (left[above] == p or right[above] == p):
                top = above
                if (left[above] == p) == (left[p] == x):
                    self._rotate(p, above)
                else:
                    self._rotate(x, p)
                    p = above
            self._rotate(x, p)
        self.end[x] = self.end[top]

    def access(self, state: int, place: int) -> Iterator[tuple[int, int]]:
        """Let all strings on the way from ``state`` to the root end at ``place``.

        Yields each segment's lowest state on that way, and where it ended before.
        """
        up, right, end = self.up, self.right, self.end
        below, x = 0, state
        while x:
            self._splay(x)
            if end[x] >= 0:
                yield x, end[x]
            if right[x]:
                end[right[x]] = end[x]
            right[x] = below
            below, x = x, up[x]
        end[below] = place
        self._splay(state)


def runs_of(words: list[int], repeats: int = REPEATS) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of all runs with at least ``repeats`` (two or more) periods."""
    automaton = SuffixAutomaton(words)
    ends, found = LastEnds(automaton.link), {}
    for place, state in enumerate(automaton.at):
        for lowest, before in ends.access(state, place):
            period, shared = place - before, automaton.length[lowest]
            if shared >= (repeats - 1) * period:
                found[place - period - shared + 1, period] = place
    return [(start, last - start + 1, period) for (start, period), last in found.items()]


def stretches(words: np.ndarray, repeats: int = REPEATS, gram: int = GRAM) -> list[tuple[int, int]]:
    """Where runs may lie: each run of ``gram`` words or more is inside one of these (start, end).

    In a run with period q, strings of ``gram`` words were last said at most q words before, at (``repeats`` - 1) * q - ``gram`` + 1
    places one after another.  What has no such company goes, until nothing more does.
    """
    n = len(words) - gram + 1
    if n < 2:
        return []
    key = np.zeros(n, np.uint64)
    for i in range(gram):
        key = key * np.uint64(0x9E3779B97F4A7C15) + words[i:n + i].astype(np.uint64)
    order = np.argsort(key, kind="stable")
    same = np.flatnonzero(key[order[1:]] == key[order[:-1]])
    at = order[same + 1]
    gap = at - order[same]
    by_place = np.argsort(at)
    at, gap = at[by_place], gap[by_place]
    while len(at):
        begin = np.flatnonzero(np.diff(at, prepend=-2) > 1)
        size = np.diff(begin, append=len(at))
        longest = (size + gram - 1) // (repeats - 1)
        stay = gap <= np.repeat(longest, size)
        if stay.all():
            break
        at, gap = at[stay], gap[stay]
    else:
        return []
    out: list[tuple[int, int]] = []
    for first, places, period in zip(*(x.tolist() for x in (at[begin], size, longest))):
        start, end = max(0, first - period), first + places + gram - 1
        while out and start <= out[-1][1]:
            start = min(start, out.pop()[0])
        out.append((start, end))
    return out


def text_runs(said: list[bytes], repeats: int = REPEATS, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """The runs among a text's words with ``least`` words or more, by start and period."""
    number: defaultdict[bytes, int] = defaultdict(count().__next__)
    words = np.fromiter(map(number.__getitem__, said), np.int64, len(said))
    # Every run says this many words again, whatever its period.
    again = min(max(least - period, (repeats - 1) * period) for period in range(1, least + 1))
    found = [(start + at, length, period) for at, end in stretches(words, repeats, min(GRAM, again))
             for start, length, period in runs_of(words[at:end].tolist(), repeats) if length >= least]
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(said: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words, joined by spaces, with only the first period of each run."""
    if not runs:
        return b" ".join(said)
    stay = np.ones(len(said), bool)
    for start, length, period in runs:
        stay[start + period:start + length] = False
    return b" ".join(said[i] for i in np.flatnonzero(stay))


def periodic_runs(docs: DataFrame, repeats: int = REPEATS, least: int = LEAST_WORDS) -> DataFrame:
    """``doc_id``, ``n_words``, the ``runs`` and the ``collapsed`` text of every row.

    A run has ``start``, ``length`` and ``period`` in words, which ASCII white space parts.  It has at least ``repeats`` periods (two or
    more) and ``least`` words (three or more).  The collapsed text keeps each run's first period and joins words by one space.
    A null text is empty and has no words.  A text is read as a whole; a run of a million words takes about 1 GB.
    """
    run = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def of_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                said = text.as_py().split()
                runs = text_runs(said, repeats, least)
                rows.append((len(said), [dict(zip(("start", "length", "period"), r)) for r in runs], collapsed(said, runs)))
            sizes, runs, texts = zip(*rows) if rows else ((), (), ())
            yield pa.record_batch([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(runs, run), pa.array(texts, pa.binary())],
                                  ["doc_id", "n_words", "runs", "collapsed"])

    return id_and_text(docs, binary=True).mapInArrow(
        of_batches, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed binary")


def most_repeated(runs: Column) -> Column:
    """The run with the most periods, exactly compared; of equal ones the first, then that with the smallest period."""
    def better(best: Column, run: Column) -> Column:
        # Runs come by start and period, so only a greater share takes the place.
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    return F.aggregate(runs, F.get(runs, F.lit(0)), better)


def run_digests(docs: DataFrame) -> DataFrame:
    """The runs of all documents: their number, the one with the most periods, and digests of all runs and the collapsed text."""
    found = periodic_runs(docs).withColumn("best", most_repeated(F.col("runs")))
    best = F.col("best")
    told = F.array_join(F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"])), "")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"), best["length"].alias("length"),
        best["period"].alias("period"),
        F.floor(F.expr("1000 * best.length div best.period")).cast("long").alias("exponent_milli"),
        F.sha2(told.cast("binary"), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
