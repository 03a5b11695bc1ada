"""Runs of repeated words against a search through all periods."""
import random

import pytest

from tallyhall.llm import periodic_runs
from tests.llm.test_operators import ODD, docs


def all_runs(words, repeats, least):
    found = {}
    for period in range(1, len(words) // repeats + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            if end > at and length >= max(least, repeats * period):
                # A smaller period of the same stretch was found before.
                found.setdefault((at, length), period)
            at = end + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("repeats, least", [(4, 6), (2, 4), (3, 3)])
def test_runs_of_random_words(repeats, least):
    rng = random.Random(repeats)
    for _ in range(1500):
        words = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(rng.randint(0, 60))]
        if words and rng.random() < 0.6:
            first, period = rng.randrange(len(words)), rng.randint(1, 12)
            words = [w if i < first else words[first + (i - first) % period] for i, w in enumerate(words)]
        assert periodic_runs.text_runs([b"%d" % w for w in words], repeats, least) == all_runs(words, repeats, least)


def test_rows_of_all_kinds(spark):
    rows = ODD + [(20, "so so so so so so it goes and goes and goes and goes and goes"), (21, "long " * 300_000)]
    found = {r.doc_id: r for r in periodic_runs.periodic_runs(docs(spark, rows)).collect()}
    assert [tuple(r) for r in found[20].runs] == [(0, 6, 1), (7, 9, 2)]
    assert bytes(found[20].collapsed) == b"so it goes and"
    assert (found[21].n_words, [tuple(r) for r in found[21].runs]) == (300_000, [(0, 300_000, 1)])
    assert [(found[i].n_words, found[i].runs, bytes(found[i].collapsed)) for i in (3, 4, 5)] == [(0, [], b"")] * 3
    told = {r.doc_id: r for r in periodic_runs.run_digests(docs(spark, rows)).collect()}
    assert (told[20].start, told[20].length, told[20].period, told[20].exponent_milli) == (0, 6, 1, 6000)
    assert told[3].start is None and told[3].runs_sha256
    assert periodic_runs.run_digests(docs(spark, [])).count() == 0
