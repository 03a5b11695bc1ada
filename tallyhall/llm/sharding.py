"""Assign documents to shards by jump consistent hashing.

The shard follows from the document id and the number of shards alone.  When a
shard is appended, a document either stays where it is or moves to the new shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhall.llm.texts import documents

SHARDS = 24


def jump_shard(key: Column, shards: int) -> Column:
    """Jump consistent hash of ``key`` (a bigint) into 0 .. ``shards`` - 1.

    From shard ``b`` the key jumps to floor((b + 1) / u), with ``u`` in (0, 1]
    drawn from the hash of key and ``b``, until it would leave the range.  A jump
    always goes forward, so ``shards`` steps are enough.  Null is a key like any other.
    """
    def step(state: Column, _: Column) -> Column:
        at = state["next"]
        draw = (F.shiftrightunsigned(F.xxhash64(key, at), 33) + 1).cast("double") / float(2 ** 31)
        onward = F.floor((at + 1).cast("double") / draw).cast("long")
        return F.when(at < shards, F.struct(at.alias("at"), onward.alias("next"))).otherwise(state)

    start = F.struct(F.lit(-1).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, step, lambda s: s["at"]).cast("int")


def with_slots(rows: DataFrame, spread: list[str]) -> DataFrame:
    """Number the rows of each ``shard`` from 0 without gaps, as ``slot``.

    A shard is cut into slices by a hash of the ``spread`` columns.  Rows are
    numbered within a slice and the slices' counts, a table of shards x slices
    rows, give each slice its offset, so no task holds a whole shard.
    """
    slices = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = rows.withColumn("slice", F.pmod(F.xxhash64(*spread), F.lit(slices)))
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (cut.groupBy("shard", "slice").agg(F.count("*").alias("n"))
               .select("shard", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    inside = F.row_number().over(Window.partitionBy("shard", "slice").orderBy(*spread))
    return (cut.withColumn("inside", inside).join(F.broadcast(offsets), ["shard", "slice"])
            .withColumn("slot", (F.col("offset") + F.col("inside") - 1).cast("long"))
            .drop("slice", "inside", "offset"))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The shard of every document, its slot there, and its shard after one is appended.

    ``size`` is the text's UTF-8 bytes plus 8; a null text has none.  Rows with the
    same id, or without one, share a shard.  Every row gets its own slot.
    """
    text = docs["text"].cast("string")
    rows = docs.select(
        docs["doc_id"].cast("long").alias("doc_id"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"))
    placed = rows.withColumns({"law": F.lit("key"),
                               "shard": jump_shard(F.col("doc_id"), shards),
                               "grown_shard": jump_shard(F.col("doc_id"), shards + 1)})
    return with_slots(placed, ["doc_id", "size", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Place all documents in 24 shards by their ids."""
    return shard_documents(documents(spark, tables))
