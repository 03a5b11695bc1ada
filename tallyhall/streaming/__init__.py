"""Structured Streaming versions of the incremental jobs.

Each stream reads newly arriving Parquet files of a source table, processes
every micro-batch with the same operators as the batch job, and commits the
result to a :class:`~tallyhall.sources.store.SnapshotStore` together with the
micro-batch id.  Spark's checkpoint records which files each batch read; the
store records which batch was committed last, so a restart neither skips a
file nor commits a replayed batch twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhall.sources.schemas import schema_of


def arrivals(spark: SparkSession, folder: str, table: str, files_per_batch: int = 1) -> DataFrame:
    """A stream of rows of ``table`` from Parquet files landing in ``folder``.

    Files are taken oldest first, ``files_per_batch`` per micro-batch, with
    the table's declared schema (a stream cannot infer one safely).
    """
    return (spark.readStream.schema(schema_of(table))
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))
