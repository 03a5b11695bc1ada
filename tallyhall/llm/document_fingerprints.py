"""Fingerprints of documents that tell how much two texts share, and a search for those that nearly agree.

A text's terms are its words.  Every term votes on each of 64 bits as its hash has it, with a weight.  Short words, such as articles, are in
every text and weigh nothing.  The text is cut into ``PARTS`` parts or more, and any other word weighs as much as there are parts that have it:
one that is said all over counts for more than one said often in one place.  Each bit is as most votes want it, so texts
with many terms in common agree in most bits.

All work is done by Spark's own functions, within each row.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64
PARTS = 8
SHORT = 4  # bytes of a word that weighs nothing
MOST_TERMS = 127  # in a part, so that a byte can count them
RADIUS = 3
BLOCKS = 6

# The lowest bit of each of the eight bytes of a number.
EACH_BYTE = 0x0101010101010101
_NAMES = [f"_fingerprint_{name}" for name in ("words", "terms", "parts")]
_SPACE = r"[\x20\x09-\x0D]+"


def with_fingerprint(rows: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the 64-bit fingerprint of a ``text`` column as ``name``; all columns stay.

    Words are parted by ASCII white space; case does not count.  A null text is an empty one.  Texts without words have
    fingerprint zero.  Where all words are short, they all count.
    """
    words, terms, parts = _NAMES
    said = F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), _SPACE)
    long = rows.withColumn(words, F.filter(said, lambda word: F.octet_length(word) > SHORT))
    chosen = F.when(F.size(words) > 0, F.col(words)).otherwise(F.array_remove(said, ""))
    hashed = long.withColumn(terms, F.transform(chosen, lambda word: F.xxhash64(word)))
    count = F.greatest(F.lit(PARTS), F.ceil(F.size(terms) / MOST_TERMS)).cast("int")
    size = F.greatest(F.lit(1), F.ceil(F.size(terms) / count)).cast("int")
    cut = F.transform(F.sequence(F.lit(1), F.greatest(F.size(terms), F.lit(1)), size),
                      lambda start: F.array_distinct(F.slice(terms, start, size)))
    return (hashed.withColumn(parts, cut).withColumn(name, _majority(F.col(parts)))
            .select(*(rows[c] for c in rows.columns if c != name), name))


def _majority(parts: Column) -> Column:
    """The bits that over half of all terms in ``parts`` have."""
    def counted(part: Column) -> Column:
        """Eight numbers; the n-th counts bits n, n + 8, n + 16 and so on in its bytes."""
        def of_bytes(at: int) -> Column:
            return F.aggregate(part, F.lit(0).cast("long"),
                               lambda n, term: n + F.shiftrightunsigned(term, at).bitwiseAND(F.lit(EACH_BYTE)))
        return F.array(*map(of_bytes, range(8)))

    def added(votes: Column, part: Column) -> Column:
        def of_bit(n: Column, bit: Column) -> Column:
            byte = F.call_function("shiftrightunsigned", F.get(part, bit % 8), (bit - bit % 8).cast("int"))
            return n + byte.bitwiseAND(F.lit(255))
        return F.transform(votes, of_bit)

    half = F.aggregate(parts, F.lit(0), lambda n, part: n + F.size(part)) / 2
    votes = F.aggregate(F.transform(parts, counted), F.array_repeat(F.lit(0).cast("long"), BITS), added)
    # From the highest bit to the lowest, each doubles what was there.
    return F.aggregate(F.reverse(votes), F.lit(0).cast("long"), lambda mark, n: F.shiftleft(mark, 1).bitwiseOR(
        F.when(n > half, F.lit(1).cast("long")).otherwise(F.lit(0).cast("long"))))


def likeness(one: str | Column, other: str | Column) -> Column:
    """The share of bits in which two fingerprints agree, from 0 to 1; about 0.5 for texts that share nothing."""
    one, other = (F.col(c) if isinstance(c, str) else c for c in (one, other))
    return 1 - F.bit_count(one.bitwiseXOR(other)) / BITS


def _block_tables(marks: DataFrame, radius: int, blocks: int) -> DataFrame:
    """Each ``fingerprint`` once for every choice of ``blocks`` - ``radius`` blocks, with the bits in these as ``key``."""
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    masks = [sum((1 << b) - (1 << a) for a, b in chosen) for chosen in combinations(list(zip(edges, edges[1:])), blocks - radius)]
    signed = F.array(*(F.lit(m - (1 << BITS) if m >> BITS - 1 else m).cast("long") for m in masks))
    return marks.select("fingerprint", F.posexplode(signed).alias("table", "mask")).select(
        "fingerprint", "table", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"))


def within_radius(asked: DataFrame, marks: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS) -> DataFrame:
    """All pairs of a distinct ``fingerprint`` in ``asked`` and a ``near`` one in ``marks`` that differ in at most ``radius`` bits.

    The bits are cut into ``blocks`` blocks, more than ``radius``.  Bits that differ touch at most ``radius`` of them, so two such fingerprints
    agree in all others.  There is a table for each choice of blocks, ordered by these blocks' bits; a fingerprint is looked up in each,
    and what is found there is compared in all bits.
    """
    tables = (_block_tables(df.select("fingerprint").where("fingerprint is not null").distinct(), radius, blocks) for df in (asked, marks))
    queries, found = tables
    found = found.withColumnRenamed("fingerprint", "near")
    close = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("near"))) <= radius
    # Spark's size estimates leave out that each fingerprint stands in every table, so it would broadcast ones of any size.
    return queries.join(found.hint("merge"), ["table", "key"]).where(close).select("fingerprint", "near").distinct()


def count_near(asked: DataFrame, marks: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS) -> DataFrame:
    """For each distinct ``fingerprint`` in ``asked``, how many rows of ``marks`` lie within ``radius`` bits, as ``n_near``."""
    rows = marks.groupBy("fingerprint").agg(F.count("*").alias("n")).withColumnRenamed("fingerprint", "near")
    return (within_radius(asked, marks, radius, blocks).join(rows, "near")
            .groupBy("fingerprint").agg(F.sum("n").alias("n_near")))
