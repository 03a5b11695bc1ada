"""Find documents with equal texts, by a stream that keeps keyed state on disk.

Digests of arriving texts pass through a stateful stream.  Its state never expires
and lives in RocksDB: for each digest it holds how many rows had it, the largest
document id and where that row's text lies.  Texts that share a digest are then
compared in full, so that two texts never count as equal by their digest alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhall.llm.texts import documents, id_and_text, lower_ascii, staged
from tallyhall.session import new_run_folder

# Executors keep state on disk, and only while a task works on it: the shared folder has it after that.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def update_seen(spark: SparkSession, arrivals: str, schema, state: str) -> DataFrame:
    """Feed digests that are new in the folder ``arrivals`` to the state in ``state``.

    Returns the state: ``digest``, ``group_size`` and ``last``, a struct of the
    largest ``doc_id`` and its ``locator``.  A later call with the same folders reads only files that
    arrived since.
    """
    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        seen = (spark.readStream.schema(schema).parquet(arrivals).groupBy("digest")
                .agg(F.count("*").alias("group_size"),
                     F.max(F.struct("doc_id", "locator")).alias("last")))
        (seen.writeStream.outputMode("update").format("noop").option("checkpointLocation", state)
         .trigger(availableNow=True).start().awaitTermination())
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    held = spark.read.format("statestore").load(state)
    size, last = (F.col("value")[f.name] for f in held.schema["value"].dataType.fields)
    return held.select(F.col("key")["digest"].alias("digest"), size.alias("group_size"), last.alias("last"))


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per document: the group of equal texts it belongs to and whether it stays.

    Texts are equal when they are identical after lower-casing A to Z.  A null text is
    empty; empty texts are equal.  Of a group the row with the largest ``doc_id`` stays.
    Rows without an id stay only where no row of the group has one.  Of rows that repeat an id,
    all or none have ``kept``.
    """
    spark = docs.sparkSession
    texts = id_and_text(docs).withColumn("text", lower_ascii(F.col("text")))
    arrivals = new_run_folder(spark, "digests")
    place = F.struct(F.input_file_name().alias("file"), F.input_file_block_start().alias("block"))
    texts.select("doc_id", digest(F.col("text")).alias("digest"), sha256(F.col("text")).alias("text_sha256"),
                 place.alias("locator")).write.parquet(arrivals)
    rows = spark.read.parquet(arrivals)
    seen = update_seen(spark, arrivals, rows.schema, new_run_folder(spark, "seen-state"))
    found = staged(rows.drop("locator").join(seen, "digest").select(
        "doc_id", F.col("last")["doc_id"].alias("keep_id"), "group_size", "text_sha256", "digest"), "groups")

    # Texts of one digest are all the same if the smallest and the largest of them are.  Ids spread a large group's
    # texts over tasks, and the digest tells rows apart that share an id or have none.
    hits = found.where("group_size > 1").select("doc_id", "digest").distinct()
    digested = texts.withColumn("digest", digest(F.col("text")))
    same_row = digested["doc_id"].eqNullSafe(hits["doc_id"]) & (digested["digest"] == hits["digest"])
    clashes = staged(digested.join(hits, same_row, "left_semi").groupBy("digest")
                     .agg(F.min("text").alias("low"), F.max("text").alias("high"))
                     .where("low <> high").select("digest"), "clashes")
    if not clashes.isEmpty():
        again = (digested.withColumn("text_sha256", sha256(F.col("text")))
                 .join(clashes, "digest", "left_semi"))
        same = Window.partitionBy("digest", "text")
        found = found.join(clashes, "digest", "left_anti").unionByName(again.select(
            "doc_id", F.max("doc_id").over(same).alias("keep_id"),
            F.count("*").over(same).alias("group_size"), "text_sha256", "digest"))
    return found.select("doc_id", "keep_id", "group_size",
                        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Group all documents by equal text."""
    return exact_duplicates(documents(spark, tables))
