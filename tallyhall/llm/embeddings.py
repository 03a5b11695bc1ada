"""Link near-equal embedding vectors by int8 tile products with exact error bounds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.llm.components import components
from tallyhall.llm.texts import staged

COSINE = 0.98
TILE_ROWS = 2048
STRIP = 512


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Int8 codes and scales of unit vectors, their quantised lengths and the lengths of what is lost.

    The codes are returned as floats: products of up to 1,000 int8 pairs are exact in
    single precision, and run on the fast matrix routines.
    """
    scale = np.abs(unit).max(1) / 127
    codes = np.rint(unit / scale[:, None])
    kept = codes * scale[:, None]
    exact = np.float32 if unit.shape[1] <= 1000 else np.float64
    return codes.astype(exact), scale, np.linalg.norm(kept, axis=1), np.linalg.norm(unit - kept, axis=1)


def linked(left: np.ndarray, right: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of all pairs from ``left`` and ``right`` with at least that cosine.

    With u = q + r for the quantised part and the rest, u.v is within |r_u| |v| + |q_u| |r_v|
    of the int8 product.  Only pairs which that bound leaves open are multiplied in double precision.
    """
    a, b = left.astype(np.float64), right.astype(np.float64)
    long_a, long_b = np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)
    code_a, scale_a, kept_a, lost_a = quantise(a / long_a[:, None])
    code_b, scale_b, _, lost_b = quantise(b / long_b[:, None])
    for at in range(0, len(a), STRIP):
        rows = slice(at, at + STRIP)
        rough = (code_a[rows] @ code_b.T) * scale_a[rows, None] * scale_b
        bound = lost_a[rows, None] + kept_a[rows, None] * lost_b + 1e-6
        i, j = np.nonzero(rough + bound >= cosine)
        i += at
        exact = np.einsum("ij,ij->i", a[i], b[j]) / (long_a[i] * long_b[j])
        yield i[exact >= cosine], j[exact >= cosine]


def _roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest row number that each of ``n`` rows reaches by the links i-j."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        np.minimum.at(new, root[i], low)
        np.minimum.at(new, root[j], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def link_tiles(cosine: float):
    """A function from the rows of two tiles to each row's links and one row it is tied to."""
    def of_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("rep")
        rep, copies = group["rep"].to_numpy(), group["copies"].to_numpy()
        vectors = np.stack(group["embedding"].to_numpy())
        tile, first, second = (group[c].to_numpy() for c in ("tile", "low", "high"))
        left, right = np.flatnonzero(tile == first), np.flatnonzero(tile == second)
        same = first[0] == second[0]
        links, pairs = np.zeros(len(rep), np.int64), []
        if len(left) and len(right):
            for i, j in linked(vectors[left], vectors[right], cosine):
                i, j = left[i], right[j]
                if same:
                    i, j = i[i < j], j[i < j]
                np.add.at(links, i, copies[j])
                np.add.at(links, j, copies[i])
                pairs.append((i, j))
        ends = [np.concatenate(x) for x in zip(*pairs)] or [np.empty(0, np.int64)] * 2
        root, some = _roots(len(rep), *ends), links > 0
        return pa.table({"rep": rep[some], "links": links[some], "tied": rep[root[some]]})

    return of_group


def near_vectors(vectors: DataFrame, cosine: float = COSINE, tile_rows: int = TILE_ROWS) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of ``vectors``.

    Rows link when their labels are equal and not null and the cosine of their embeddings, in double
    precision, is at least ``cosine``.  Vectors of different lengths do not link, nor does a row whose
    vector is null, empty or zero or holds a null or a number that is not finite, or whose id is null.

    Equal vectors of a label are compared once.  A label's vectors are dealt to
    tiles of about ``tile_rows``; each pair of tiles is one task's work, which returns counts and
    ties of its rows and never the pairs.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").alias("label"),
                          F.col("embedding").cast("array<double>").alias("embedding"))
    good = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    some = F.exists("embedding", lambda x: x != 0)
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & good & some)
    reps = staged(usable.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("rep"), F.count("*").alias("copies")), "vectors")
    kind = ["label", F.size("embedding").alias("width")]
    tiles = reps.groupBy(*kind).agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("tiles"))
    dealt = (reps.select("*", kind[1]).join(tiles, ["label", "width"])
             .withColumn("tile", F.pmod(F.xxhash64("rep"), F.col("tiles")).cast("int")))
    paired = (dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
              .withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")})
              .select("label", "width", "low", "high", "tile", "rep", "copies", "embedding"))
    found = staged(paired.groupBy("label", "width", "low", "high").applyInArrow(
        link_tiles(cosine), "rep long, links long, tied long"), "links")
    sums = found.groupBy("rep").agg(F.sum("links").alias("links"))
    ties = components(found.select("rep", "tied")).withColumnRenamed("node", "rep")
    known = (reps.join(sums, "rep", "left").join(ties, "rep", "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "rep").alias("component_id")))
    every = rows.join(known, ["label", "embedding"], "left")
    alone = F.col("vec_id").isNull()
    component = F.when(alone, None).otherwise(F.coalesce("component_id", "vec_id"))
    return every.select("vec_id", F.when(alone, 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
                        component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near-equal vectors of each label over the whole embeddings table."""
    return near_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
