"""Find near copies of documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.llm.components import components
from tallyhall.llm.texts import documents, id_and_text, staged

WORDS = 3
MAX_BITS = 3
SEED = 42


def fingerprint(text: bytes, words: int = WORDS) -> int:
    """The SimHash of a text's word shingles: each bit as in most of their XXH64 hashes."""
    said = text.lower().split()
    if not said:
        return 0
    count = max(1, len(said) - words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, 1 << 16):
        part = said[at:at + (1 << 16) + words - 1]
        shingles = zip(*(part[i:] for i in range(words))) if len(said) > words else [said]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count).view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """``doc_id`` and 64-bit ``fingerprint`` of every row's whole text; zero without words."""
    def of_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint(t.as_py(), words) for t in batch["text"]]
            yield pa.record_batch([batch["doc_id"], pa.array(marks, pa.int64())], ["doc_id", "fingerprint"])

    return id_and_text(docs, binary=True).mapInArrow(of_batches, "doc_id long, fingerprint long")


def close_pairs(marks: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """All pairs of distinct ``fingerprint`` values that differ in 1 to ``max_bits`` bits.

    Two such fingerprints have a half in which they differ in at most ``max_bits`` // 2
    bits.  Each half is stored in a table; each fingerprint looks up every value that
    near to its own halves, and the matches are compared in all 64 bits.
    """
    near = [sum(1 << b for b in bits) for r in range(max_bits // 2 + 1) for bits in combinations(range(32), r)]
    mark = F.col("fingerprint")
    halves = F.array(F.shiftrightunsigned(mark, 32), mark.bitwiseAND(0xFFFFFFFF))
    table = marks.select(mark.alias("low"), F.posexplode(halves).alias("half", "value"))
    flips = F.explode(F.array(*(F.lit(m).cast("long") for m in near))).alias("flip")
    lookups = (table.select(F.col("low").alias("high"), "half", "value", flips)
               .select("high", "half", F.col("value").bitwiseXOR(F.col("flip")).alias("value")))
    # Spark's size estimates leave out how often rows are repeated here, so it would broadcast tables of any size.
    return (lookups.join(table.hint("merge"), ["half", "value"])
            .where((F.col("low") < F.col("high"))
                   & (F.bit_count(F.col("low").bitwiseXOR(F.col("high"))) <= max_bits))
            .select("low", "high").distinct())


def near_duplicates(docs: DataFrame, words: int = WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row.

    Documents link when their fingerprints differ in at most ``max_bits`` bits; a component's
    id is the smallest ``doc_id`` in it.  Texts without words (null ones too) have fingerprint zero and
    link like others.  A component of rows without ids has none either.
    """
    marks = staged(fingerprints(docs, words), "fingerprints")
    distinct = marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    found = components(close_pairs(distinct, max_bits))
    groups = staged(distinct.join(found, distinct["fingerprint"] == found["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")), "groups")
    least = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    named = groups.join(least, "component").select("fingerprint", "component_id")
    return marks.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near copies among all documents, fingerprints as 16 hexadecimal digits."""
    found = near_duplicates(documents(spark, tables))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
