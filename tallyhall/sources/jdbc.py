"""Relational sources and sinks over JDBC.

Reads are parallel range scans (``partitionColumn`` / ``lowerBound`` /
``upperBound`` / ``numPartitions``) so that a large table is not pulled
through one connection.  Writes go through Spark's JDBC writer in batches.
A replace that readers must see all at once loads a staging table first and
then swaps the rows inside the database in one transaction, run over one
connection from the driver; the rows themselves never pass through the
driver.

Connection settings (URL, user, password, driver class) come from the
caller; nothing here stores credentials.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def jdbc_scan(spark: SparkSession, url: str, table_or_query: str,
              options: Mapping[str, str] | None = None,
              partition_column: str | None = None, bounds: tuple[int, int] | None = None,
              partitions: int = 8, fetch_size: int = 10000) -> DataFrame:
    """Read a table, or a ``SELECT`` given as text, from a database.

    With ``partition_column`` and ``bounds`` the read is split into
    ``partitions`` range queries run by the executors in parallel.
    """
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", fetch_size)
    if table_or_query.lstrip().lower().startswith("select"):
        reader = reader.option("query", table_or_query)
    else:
        reader = reader.option("dbtable", table_or_query)
    if partition_column is not None:
        if bounds is None:
            raise ValueError("a partitioned read needs (lower, upper) bounds")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", bounds[0]).option("upperBound", bounds[1])
                  .option("numPartitions", partitions))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def append_rows(df: DataFrame, url: str, table: str, options: Mapping[str, str] | None = None,
                batch_size: int = 5000) -> None:
    """Append the rows of ``df`` to an existing table, in batched inserts."""
    writer = (df.write.format("jdbc").mode("append").option("url", url)
              .option("dbtable", table).option("batchsize", batch_size))
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save()


def _connection(spark: SparkSession, url: str, options: Mapping[str, str] | None):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key in ("user", "password"):
        if options and key in options:
            props.setProperty(key, options[key])
    if options and "driver" in options:
        jvm.java.lang.Class.forName(options["driver"])
    return jvm.java.sql.DriverManager.getConnection(url, props)


def execute_in_transaction(spark: SparkSession, url: str, statements: Sequence[str],
                           options: Mapping[str, str] | None = None) -> list[int]:
    """Run SQL statements in one database transaction; roll back on any error.

    Returns the update count of every statement.
    """
    conn = _connection(spark, url, options)
    try:
        conn.setAutoCommit(False)
        counts = []
        stmt = conn.createStatement()
        try:
            for sql in statements:
                stmt.execute(sql)
                counts.append(stmt.getUpdateCount())
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            stmt.close()
        return counts
    finally:
        conn.close()


def count_rows(spark: SparkSession, url: str, table: str,
               options: Mapping[str, str] | None = None) -> int:
    """Row count of a database table (run inside the database)."""
    return int(jdbc_scan(spark, url, f"SELECT COUNT(*) AS n FROM {table}", options).first()[0])


def replace_via_staging(df: DataFrame, url: str, table: str, staging: str,
                        options: Mapping[str, str] | None = None,
                        batch_size: int = 5000) -> int:
    """Replace the whole contents of ``table`` with ``df``, atomically for readers.

    1. ``staging`` (same columns) is emptied and loaded by the executors;
    2. its row count is checked against what Spark wrote;
    3. one transaction deletes ``table``'s rows and copies the staging rows in.

    Readers see the old or the new contents, never a mix.  Returns the number
    of rows loaded.
    """
    spark = df.sparkSession
    obs = Observation("staging_load")
    writer = (df.observe(obs, F.count(F.lit(1)).alias("rows")).write.format("jdbc")
              .mode("overwrite").option("truncate", "true").option("url", url)
              .option("dbtable", staging).option("batchsize", batch_size))
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save()
    written = int(obs.get["rows"])
    loaded = count_rows(spark, url, staging, options)
    if loaded != written:
        raise RuntimeError(f"staging table {staging} holds {loaded} rows, {written} were written")
    cols = ", ".join(df.columns)
    execute_in_transaction(spark, url, [
        f"DELETE FROM {table}",
        f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging}",
    ], options)
    return written


def replace_range_via_staging(df: DataFrame, url: str, table: str, staging: str, column: str,
                              start: str, options: Mapping[str, str] | None = None,
                              batch_size: int = 5000) -> int:
    """Delete rows of ``table`` with ``column >= start`` and insert ``df``, in one transaction.

    Used to copy freshly computed months into another database: the rows are
    loaded into ``staging`` first, then the delete and the insert commit
    together.  ``start`` is bound as a string literal.
    """
    spark = df.sparkSession
    obs = Observation("staging_range_load")
    writer = (df.observe(obs, F.count(F.lit(1)).alias("rows")).write.format("jdbc")
              .mode("overwrite").option("truncate", "true").option("url", url)
              .option("dbtable", staging).option("batchsize", batch_size))
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save()
    written = int(obs.get["rows"])
    literal = "'" + str(start).replace("'", "''") + "'"
    cols = ", ".join(df.columns)
    execute_in_transaction(spark, url, [
        f"DELETE FROM {table} WHERE {column} >= {literal}",
        f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging}",
    ], options)
    return written
