"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.llm.texts import staged


def _tied(links: DataFrame) -> DataFrame:
    """Tie every node's larger neighbours to the smallest node it can see."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.min("low").alias("least"))
    return (both.join(least, "high").where("low > high")
            .select(F.col("low").alias("high"), F.least("least", "high").alias("low")).distinct())


def _gathered(links: DataFrame) -> DataFrame:
    """Tie every node, and its smaller neighbours, to the smallest of these."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    return (links.join(least, "high")
            .select(F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low")).alias("high"),
                    F.col("least").alias("low")).distinct())


def _unfinished(links: DataFrame) -> DataFrame:
    """Nodes that are tied to two nodes, or tied while others are tied to them."""
    ends = links.select(F.col("high").alias("node"), F.lit(1).alias("tied")).unionByName(
        links.select("low", F.lit(0)).distinct().toDF("node", "tied"))
    return ends.groupBy("node").agg(F.count("*").alias("n")).where("n > 1")


def components(links: DataFrame) -> DataFrame:
    """For every linked node its ``component``, the smallest node it reaches.

    ``links`` has two columns of comparable ids, in any order and possibly repeated.
    Links to null or to the node itself count for nothing.  The smallest node of a component has no row.
    """
    a, b = (F.col(c) for c in links.columns)
    links = staged(links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                   .distinct(), "links")
    while not _unfinished(links).isEmpty():
        links = staged(_gathered(_tied(links)), "links")
    return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
