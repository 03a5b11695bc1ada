"""Score texts with a probabilistic suffix tree over words.

The tree holds contexts of up to ``DEPTH`` words.  A context stays only if the words after it are spread
otherwise than after its own suffix, by a likelihood test.  A word's probability comes from the longest
context in the tree that the text before it ends in, smoothed towards that of the shorter one, down to
the words' own shares in the corpus.

Every word sequence that occurs ``LEAST_COUNT`` times in training can enter the tree, so the tree grows with the
corpus.  It is a distributed table of weights: a text's score is the sum of the weights of all sequences in it.
Only the weights of the most frequent words and sequences are broadcast.  Texts meet the others part by part.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.llm import texts as shared_texts
from tallyhall.llm.texts import blocks, documents, id_and_text, id_fold

DEPTH = 2
LEAST_COUNT = 4
SMOOTHING = 5.0
FREQUENT = 1_000_000  # words and sequences whose weights are broadcast
HELD_SEQUENCES = 1_000_000
BLOCK_BYTES = 2 << 20
BLOCK_ROWS = 1 << 16  # a text's place in its block takes two bytes
PART_BYTES = 8 << 20  # of text, for each part that keys are dealt to
FILTER_BITS = 21  # a filter has 2 ** FILTER_BITS numbers of 64 bits
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
FOLDS = 7
HELD_OUT = 2

# The key of the token that ends every text.  No word is empty.
END = np.uint64(0x5851F42D4C957F2D)


def word_keys(text: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """64-bit hashes of the words that start at ``first`` in the text and have ``size`` bytes, eight bytes at a time."""
    eights = np.lib.stride_tricks.sliding_window_view(np.append(text, np.zeros(8, np.uint8)), 8)
    key = size.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    word = np.arange(len(key))
    while len(word):
        unused = np.uint64(8) * (8 - np.minimum(size, 8)).astype(np.uint64)
        mixed = (key[word] ^ (eights[first].view("<u8")[:, 0] << unused)) * np.uint64(0x9FB21C651E98DF25)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        key[word] = mixed ^ (mixed >> np.uint64(29))
        more = size > 8
        word, first, size = word[more], first[more] + 8, size[more] - 8
    return key


def sequence_key(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """The key of a sequence from that of its context (without the last word) and of its suffix (without the first).

    A single word has the context 0 and itself as suffix.
    """
    return (context ^ (context >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + suffix


@dataclass
class Tokens:
    """In text order, the ``key`` of each token's word and the number of its text, and each text's ``size`` in tokens."""

    key: np.ndarray
    row: np.ndarray
    size: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> Tokens:
        text = np.frombuffer(b" ".join([*texts, b""]).lower(), np.uint8)
        space = np.flatnonzero((text == 32) | ((text >= 9) & (text <= 13)))
        first = np.append(0, space + 1)[:-1]
        words = space > first
        first, length = first[words], (space - first)[words]
        ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
        size = np.diff(np.searchsorted(first, ends), prepend=0) + 1
        key = np.full(size.sum(), END)
        said = np.ones(len(key), bool)
        said[np.cumsum(size) - 1] = False
        key[said] = word_keys(text, first, length)
        return cls(key, np.repeat(np.arange(len(size)), size), size)

    def sequences(self, depth: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each length from one word to ``depth`` + 1: the numbers of the sequences' texts, and the 64-bit keys of
        their contexts (without the last word) and suffixes (without the first).

        Before a text's first word stands an end token, and nothing before that.
        """
        key = self.key
        yield self.row, np.zeros_like(key), key
        before, there = np.append(END, key[:-1]), np.ones(len(key), bool)
        start = np.append(True, np.diff(self.row) != 0)[:len(key)]
        for _ in range(depth):
            yield self.row[there], before[there], key[there]
            key = sequence_key(before, key)
            before = np.append(np.uint64(0), key[:-1])
            there = np.append(False, there[:-1]) & ~start


def staged(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared folder and read back, without the shuffle files it took: nothing reads them again."""
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return shared_texts.staged(df, job)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)


def key_filter(keys: DataFrame) -> np.ndarray:
    """A bit set for each ``key``.  Its size is fixed: with more keys it lets more others pass, and never stops a key."""
    found = keys.groupBy(F.expr(f"key & {(1 << FILTER_BITS) - 1}").alias("at")).agg(
        F.expr(f"bit_or(shiftleft(1L, cast(shiftrightunsigned(key, {FILTER_BITS}) & 63 as int)))").alias("bits")).toArrow()
    bits = np.zeros(1 << FILTER_BITS, np.int64)
    bits[found["at"].to_numpy()] = found["bits"].to_numpy()
    return bits.view(np.uint64)


def passes(bits: np.ndarray, key: np.ndarray) -> np.ndarray:
    found = bits[key & np.uint64((1 << FILTER_BITS) - 1)] >> (key >> np.uint64(FILTER_BITS) & np.uint64(63))
    return (found & np.uint64(1)).astype(bool)


def part_count(texts: DataFrame) -> int:
    """How many parts to deal the keys of these texts to, so that a task can hold one."""
    return 1 + (texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0) // PART_BYTES


def part_of(key: np.ndarray, parts: int) -> np.ndarray:
    """The part of each key.  Greater keys are in greater parts."""
    return ((key >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def packed(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The bytes of the values between each two neighbouring cuts."""
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [
        None, pa.py_buffer((cuts * values.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def summed(context: np.ndarray, suffix: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each sequence once, by key: ``key``, ``context``, ``suffix`` and the sum of its numbers ``n``."""
    key = sequence_key(context, suffix)
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
    return key[first], context[order[first]], suffix[order[first]], np.add.reduceat(n[order], first, dtype=n.dtype) if len(n) else n


def sequence_counts(texts: DataFrame, parts: int, length: int = 0, shorter: DataFrame | None = None) -> DataFrame:
    """``key``, ``context``, ``suffix`` and count ``n`` of the sequences of ``length`` words and one.

    With ``shorter``, only of those that occur often enough.  They do so only if context and suffix do, which are in it.
    Tasks hand on packed keys, not a row for each sequence: most sequences occur once.
    """
    shared = texts.sparkSession.sparkContext.broadcast(key_filter(shorter)) if shorter else None
    least = LEAST_COUNT if shorter else 1

    def dealt(held: list[np.ndarray]) -> pa.RecordBatch:
        context, suffix = np.concatenate(held, axis=1)
        if length:
            key, context, suffix, n = summed(context, suffix, np.ones(len(context), np.uint32))
        else:
            key, n = np.unique(suffix, return_counts=True)
            context, suffix, n = np.zeros_like(key), key, n.astype(np.uint32)
        part = part_of(key, parts)
        # Equal contexts side by side compress well.
        order = np.lexsort((context, part)) if length else np.arange(len(key))
        cuts = np.searchsorted(part, np.arange(parts + 1))
        return pa.record_batch([pa.array(np.arange(parts), pa.int32()), *(packed(c[order], cuts) for c in (context, suffix, n))],
                               ["part", "context", "suffix", "n"]).filter(pa.array(np.diff(cuts) > 0))

    def of_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for block in blocks(batches, block_bytes=BLOCK_BYTES):
            *_, (_, context, suffix) = Tokens.of(block["text"].to_pylist()).sequences(length)
            if shared:
                both = passes(shared.value, context) & passes(shared.value, suffix)
                context, suffix = context[both], suffix[both]
            held.append(np.stack([context, suffix]))
            if sum(h.shape[1] for h in held) >= HELD_SEQUENCES:
                yield dealt(held)
                held = []
        if held:
            yield dealt(held)

    def counted(part: pa.Table) -> pa.Table:
        *keys, n = summed(unpacked(part["context"], np.uint64), unpacked(part["suffix"], np.uint64),
                          unpacked(part["n"], np.uint32).astype(np.int64))
        often = n >= least
        return pa.table([*(k[often].view(np.int64) for k in keys), n[often]], ["key", "context", "suffix", "n"])

    return (texts.select("text").mapInArrow(of_batches, "part int, context binary, suffix binary, n binary")
            .groupBy("part").applyInArrow(counted, "key long, context long, suffix long, n long"))


def judged(sequences: DataFrame, shorter: DataFrame) -> DataFrame:
    """Test the sequences' contexts and smooth their last words.

    ``shorter`` has the count ``n`` of each context, and of each suffix the log10 probability ``log_p`` of its last word.
    Adds to ``sequences`` that of their own last word, ``log_lower`` after the suffix alone, and ``log_rest``: the
    log10 weight that the context leaves to its suffix, null where the context does not stay.
    """
    rows = (sequences.join(shorter.select(F.col("key").alias("context"), F.col("n").alias("all")), "context")
            .join(shorter.select(F.col("key").alias("suffix"), F.col("log_p").alias("log_lower")), "suffix"))
    n, of_all, lower = F.col("n"), F.col("all"), F.pow(F.lit(10.0), "log_lower")
    contexts = rows.groupBy("context", "all").agg(
        F.greatest(F.col("all") - F.sum("n"), F.lit(0)).alias("rest"), F.count("*").alias("words"),
        F.least(F.sum(lower), F.lit(1 - 1e-12)).alias("expected"), F.sum(n * F.log(n / (of_all * lower))).alias("gain"))
    rest, tiny = F.col("rest"), F.lit(1e-300)
    gain = F.col("gain") + rest * (F.log(F.greatest(rest, tiny)) - F.log(F.greatest(of_all * (1 - F.col("expected")), tiny)))
    # What unlisted words had, and the smoothing, goes to the suffix: the shares add up to one.
    left = (rest + SMOOTHING) / (of_all + SMOOTHING)
    stay = contexts.where(gain > 3 + 0.5 * F.col("words") * F.log(F.greatest(of_all, F.lit(2)))).select(
        "context", F.log10(left).alias("log_rest"))
    smooth = n / (of_all + SMOOTHING) + F.pow(F.lit(10.0), "log_rest") * lower
    return rows.join(stay, "context", "left").select(
        "key", "context", "n", "all", "log_lower", "log_rest", F.coalesce(F.log10(smooth), "log_lower").alias("log_p"))


def grow_tree(texts: DataFrame, counts: DataFrame, total: int, distinct: int, parts: int, depth: int = DEPTH) -> DataFrame:
    """The tree of the training texts with these word ``counts``: ``key``, count ``n`` and ``weight`` of all words and
    of sequences, and whether it is a ``word``.

    A context weighs what it leaves to its suffix.  A sequence weighs what its last word's log10 probability has over
    the one that the suffix gives with that.  So the weights in a text add up to what contexts tell about its words.
    """
    shorter = counts.where(F.col("n") >= LEAST_COUNT).select(
        "key", "n", F.log10((F.col("n") + 1) / (total + distinct + 1)).alias("log_p"))
    weights = counts.select("key", "n", F.lit(0.0).alias("weight"), F.lit(True).alias("word"))
    for length in range(1, depth + 1):
        sequences = staged(sequence_counts(texts, parts, length, shorter), "sequences")
        shorter = staged(judged(sequences, shorter), "tree")
        kept = shorter.where("log_rest is not null")
        found = kept.select("key", "n", (F.col("log_p") - F.col("log_lower") - F.col("log_rest")).alias("weight")).unionByName(
            kept.groupBy(F.col("context").alias("key")).agg(F.first("all").alias("n"), F.first("log_rest").alias("weight")))
        weights = weights.unionByName(found.withColumn("word", F.lit(False)))
    return staged(weights.groupBy("key").agg(F.max("n").alias("n"), F.sum("weight").alias("weight"),
                                             F.max("word").alias("word")), "weights")


@dataclass
class Weights:
    """By ascending ``key``, what a word or sequence adds to a text: known tokens, the log10 of its count and one, weight."""

    key: np.ndarray
    adds: np.ndarray

    @classmethod
    def of(cls, tree: pa.Table) -> Weights:
        key = tree["key"].to_numpy().astype(np.int64).view(np.uint64)
        order = np.argsort(key)
        word = tree["word"].to_numpy().astype(float)
        return cls(key[order], np.stack([word, word * np.log10(tree["n"].to_numpy() + 1.0), tree["weight"].to_numpy()])[:, order])

    def find(self, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of these keys are here, and what those add."""
        if not len(self.key):
            return np.zeros(len(key), bool), self.adds
        at = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
        here = self.key[at] == key
        return here, self.adds[:, at[here]]


def least_count(table: DataFrame, rows: int) -> int:
    """A count ``n`` that about ``rows`` rows of the table reach, and not many more."""
    size = table.count()
    return table.agg(F.percentile_approx("n", 1 - rows / size, 10_000)).first()[0] + 1 if size > rows else 0


SUMS = ("known", "share", "more")
FOUND = "block long, row binary, known binary, share binary, more binary, doc_id array<long>, n_tokens array<long>"


def _asked(shared, depth: int, parts: int):
    """For each block of texts a row with the sums over frequent keys, and for each part one with the block's other keys."""
    def of_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, tree = shared.value
        schema = pa.schema([("part", pa.int32()), ("key", pa.binary()), ("block", pa.int64()), ("row", pa.binary()),
                            *((c, pa.binary()) for c in SUMS), ("doc_id", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64()))])
        texts = (block.slice(at, BLOCK_ROWS) for block in blocks(batches, block_bytes=BLOCK_BYTES)
                 for at in range(0, len(block), BLOCK_ROWS))
        for number, block in enumerate(texts):
            tokens = Tokens.of(block["text"].to_pylist())
            rows, key = zip(*((row, sequence_key(*key)) for row, *key in tokens.sequences(depth)))
            row, key = np.concatenate(rows), np.concatenate(key)
            may = np.flatnonzero(passes(tree, key))
            may = may[np.argsort(key[may])]
            row, key = row[may], key[may]
            here, adds = frequent.find(key)
            sums = [np.bincount(row[here], a, len(block)) for a in adds]
            row, key = row[~here].astype(np.uint16), key[~here]
            # The name tells other texts apart, should a task that runs again read them in another order.
            name = xxhash.xxh64_intdigest(tokens.key.tobytes(), TaskContext.get().partitionId() << 32 | number) >> 1
            cuts = np.searchsorted(part_of(key, parts), np.arange(parts + 1))
            whole = np.array([0, len(block)])
            yield pa.RecordBatch.from_pydict({
                "part": [name % parts], "key": [None], "block": [name], "row": packed(np.arange(len(block), dtype=np.uint16), whole),
                **{c: packed(s, whole) for c, s in zip(SUMS, sums)},
                "doc_id": pa.ListArray.from_arrays(whole.astype(np.int32), block["doc_id"]), "n_tokens": [tokens.size]}, schema)
            nothing = pa.nulls(parts)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.arange(parts), pa.int32()), packed(key, cuts), pa.array(np.full(parts, name)), packed(row, cuts),
                *(nothing.cast(f.type) for f in [*schema][4:])], schema=schema).filter(pa.array(np.diff(cuts) > 0))

    return of_batches


def _answered(asked: pa.Table, tree: pa.Table) -> pa.Table:
    """Look up the keys of one part and add up what they say, for each text of each block."""
    done = asked.filter(pc.is_null(asked["key"])).drop_columns(["part", "key"])
    asked = asked.filter(pc.is_valid(asked["key"]))
    here, adds = Weights.of(tree).find(unpacked(asked["key"], np.uint64))
    row = unpacked(asked["row"], np.uint16)
    place = np.repeat(np.arange(len(asked)) * BLOCK_ROWS, pc.binary_length(asked["row"]).to_numpy() // row.itemsize) + row
    texts, at = np.unique(place[here], return_inverse=True)
    cuts = np.searchsorted(texts, np.arange(len(asked) + 1) * BLOCK_ROWS)
    nothing = pa.nulls(len(asked), pa.list_(pa.int64()))
    return pa.concat_tables([done, pa.table([
        asked["block"], packed((texts % BLOCK_ROWS).astype(np.uint16), cuts),
        *(packed(np.bincount(at, a, len(texts)), cuts) for a in adds), nothing, nothing], done.schema.names).cast(done.schema)])


def _added(found: pa.Table) -> pa.Table:
    """The texts of one block with all their sums."""
    texts = found.filter(pc.is_valid(found["doc_id"]))
    if len(texts) != 1:
        raise RuntimeError("the texts came in another order when a task ran again; write them to files first")
    row, doc_id = unpacked(found["row"], np.uint16), texts["doc_id"].combine_chunks().flatten()
    return pa.table([doc_id, texts["n_tokens"].combine_chunks().flatten(),
                     *(np.bincount(row, unpacked(found[c], float), len(doc_id)) for c in SUMS)], ["doc_id", "n_tokens", *SUMS])


def score_texts(docs: DataFrame, training: DataFrame, depth: int = DEPTH,
                frequent: int = FREQUENT) -> DataFrame:
    """log10 probabilities of every row of ``docs`` under a tree grown from ``training``.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens that training has), ``train_tokens``,
    ``base_score`` (from single words' shares) and ``score`` (from the tree).  Tokens are the lower-cased words
    and one end.  A null text is empty: one token.  Words that training lacks share one
    more count.  With no training texts every token is unknown and has probability 1.
    ``frequent`` decides how much is broadcast, not what the scores are.
    """
    texts, lessons = id_and_text(docs, binary=True), id_and_text(training, binary=True)
    parts = part_count(lessons)
    counts = staged(sequence_counts(lessons, parts).select("key", "n"), "words")
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, distinct = int(size[0]), int(size[1])
    tree = grow_tree(lessons, counts, total, distinct, parts, depth)
    least = least_count(tree, frequent)
    shared = texts.sparkSession.sparkContext.broadcast((Weights.of(tree.where(F.col("n") >= least).toArrow()), key_filter(tree)))
    # Keys that are not frequent meet their weights part by part.  The sums then go back to the texts.
    parts = part_count(texts)
    asked = texts.mapInArrow(_asked(shared, depth, parts), f"part int, key binary, {FOUND}")
    part = F.expr(f"cast(shiftrightunsigned(shiftrightunsigned(key, 32) * {parts}L, 32) as int)")
    found = (asked.groupBy("part").cogroup(tree.where(F.col("n") < least).groupBy(part.alias("part")))
             .applyInArrow(_answered, FOUND).groupBy("block").applyInArrow(
                 _added, "doc_id long, n_tokens long, known double, share double, more double"))
    base = F.col("share") - F.col("n_tokens") * math.log10(total + distinct + 1)
    return found.select("doc_id", "n_tokens", F.col("known").cast("long").alias("n_known"),
                        F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"),
                        (base + F.col("more")).alias("score"))


def document_likelihoods(spark: SparkSession, tables: str) -> DataFrame:
    """Score all documents by a tree grown from six of seven folds of them."""
    docs = documents(spark, tables)
    scores = score_texts(docs, docs.where(id_fold(FOLDS) != HELD_OUT))
    return scores.select("doc_id", (id_fold(FOLDS) == HELD_OUT).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
