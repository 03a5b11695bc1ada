"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.session import new_run_folder

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def id_and_text(docs: DataFrame, binary: bool = False, also: Iterable[str] = ()) -> DataFrame:
    """``doc_id``, the whole ``text``, a null one as the empty one, and no columns but those in ``also``."""
    text = F.coalesce(docs["text"].cast("string"), F.lit(""))
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"),
                       (text.cast("binary") if binary else text).alias("text"), *(docs[c] for c in also))


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and leave every other character as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def id_fold(folds: int) -> Column:
    """The document's fold from 0 to ``folds`` - 1, by the CRC-32 of its id as text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def staged(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    This cuts the lineage: what was computed survives lost executors.
    """
    spark = df.sparkSession
    folder = new_run_folder(spark, job)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
           block_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into ones of about ``block_bytes`` of ``column``.

    A text is never cut, so a block may be as large as its longest row.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        block = np.cumsum(sizes) // block_bytes
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(batch)]
        for at, end in zip(cuts, cuts[1:]):
            if end > at:
                yield batch.slice(at, end - at)
