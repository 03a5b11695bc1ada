"""Generic table steps: backlog anti-joins and keyed updates.

Each step is a pure DataFrame transform; the jobs in ``tallyhall.plans`` decide
where the results are published.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_present(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose code is neither null nor empty after trailing spaces.

    Matches a comparison under a pad-space collation: '   ' counts as empty,
    while 'x ' is kept as stored.
    """
    c = F.col(column)
    return df.where(c.isNotNull() & (F.rtrim(c) != ""))


def pending_rows(source: DataFrame, done: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``source`` whose key appears in no row of ``done``.

    A left anti join: Spark builds the key set of ``done`` once, and repeated
    or orphan rows of ``done`` only matter as keys already processed.
    """
    return source.join(done.select(*keys), list(keys), "left_anti")


def done_among(done: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys of ``rows`` that ``done`` has.

    For a few new rows and a large ``done``: with ``rows`` read from files Spark knows their size and
    broadcasts them while they are small, so that ``done`` is only scanned.
    """
    return done.select(*keys).join(rows.select(*keys).distinct(), list(keys), "left_semi")


def count_rows(df: DataFrame, name: str = "rows") -> DataFrame:
    """One row with the row count of ``df``."""
    return df.agg(F.count(F.lit(1)).alias(name))


def take_batch(df: DataFrame, keys: Sequence[str], n: int = 1000) -> DataFrame:
    """The ``n`` rows with the smallest keys (a sorted limit, run as top-k)."""
    return df.orderBy(*keys).limit(n)


def update_where(df: DataFrame, predicate: Column, assignments: Mapping[str, Column | object],
                 flag: str | None = None) -> DataFrame:
    """Set columns on rows matching ``predicate``; other rows are unchanged.

    With ``flag``, a boolean column of that name marks the changed rows.
    """
    hit = F.coalesce(predicate, F.lit(False))
    out = df.withColumns({
        name: F.when(hit, value if isinstance(value, Column) else F.lit(value))
               .otherwise(F.col(name))
        for name, value in assignments.items()})
    return out.withColumn(flag, hit) if flag else out


def update_from(target: DataFrame, source: DataFrame, target_keys: Sequence[str],
                source_keys: Sequence[str], columns: Mapping[str, str]) -> DataFrame:
    """Copy columns from the matching source row; unmatched rows are unchanged.

    A matched row takes the source values even when they are null (a match
    flag decides, not ``coalesce``).  ``source`` must hold one distinct row
    per key.  ``columns`` maps target column -> source column.
    """
    src = source.select(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(source_keys)],
                        *[F.col(s).alias(f"__v_{t}") for t, s in columns.items()],
                        F.lit(True).alias("__matched")).dropDuplicates()
    cond = None
    for i, k in enumerate(target_keys):
        term = target[k] == src[f"__k{i}"]
        cond = term if cond is None else cond & term
    joined = target.join(src, cond, "left")
    matched = F.coalesce(F.col("__matched"), F.lit(False))
    out = joined.select(*[
        (F.when(matched, F.col(f"__v_{c}")).otherwise(target[c]) if c in columns else target[c])
        .alias(c) for c in target.columns])
    return out
