"""Reading the source tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhall.session import new_run_folder
from tallyhall.sources.schemas import schema_of


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``tables_dir`` (one Parquet dataset each)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``name`` from ``tables_dir`` with its declared schema.

    The scan is lazy: Catalyst prunes the columns and pushes the filters that
    the calling job applies down into the Parquet reader.
    """
    return spark.read.schema(schema_of(name)).parquet(table_path(tables_dir, name))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Spark then knows its real size before it plans a join with it, and computes it only once.
    """
    folder = new_run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
