"""Running SQL text with bound parameters over registered tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def parameterized_query(spark: SparkSession, sql: str,
                        args: Mapping[str, object] | Sequence[object] | None = None,
                        views: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Run ``sql`` with named (``:name``) or positional (``?``) parameters.

    Values are bound as literals by Spark's parser, never spliced into the
    text, so a value cannot change the statement.  ``views`` registers
    DataFrames as temporary views under the given names first.
    """
    for name, df in (views or {}).items():
        df.createOrReplaceTempView(name)
    if args is None:
        return spark.sql(sql)
    if isinstance(args, Mapping):
        return spark.sql(sql, args=dict(args))
    return spark.sql(sql, args=list(args))
