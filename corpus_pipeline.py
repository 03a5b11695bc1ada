"""Turn raw documents into packed training sequences.

Each stage takes ``(spark, docs, tables)`` and returns a DataFrame.  All but the last return documents, with
the columns they came with.  ``run`` writes each stage's result and reads it back for the next.

Documents may share a ``doc_id`` or have none, so the first stage gives each row a number of its own, ``_row``.
Later stages decide by it; one that gets documents without it numbers them itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.llm.exact_duplicates import exact_duplicates
from tallyhall.llm.packing import pack_documents
from tallyhall.llm.repeated_passages import remove_repeats
from tallyhall.llm.simhash import near_duplicates
from tallyhall.llm.texts import documents, staged
from tallyhall.llm.tokenizer_files import in_folder
from tallyhall.llm.toxicity import THRESHOLD, fit_toxicity, toxicity


ROW = "_row"


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a written, unique ``_row``."""
    return docs if ROW in docs.columns else staged(docs.withColumn(ROW, F.monotonically_increasing_id()), "rows")


def _by_row(docs: DataFrame) -> DataFrame:
    """The documents with ``_row`` for an id, so that an operator tells them all apart."""
    return docs.withColumn("doc_id", F.col(ROW))


def _one_of_each(docs: DataFrame, groups: DataFrame, best: Column) -> DataFrame:
    """The ``best`` document by ``doc_id`` and ``_row`` of each group; ``groups`` has ``_row`` and ``group``."""
    chosen = groups.join(docs.select(ROW, "doc_id"), ROW).groupBy("group").agg(best.alias("best"))
    return docs.join(chosen.select(F.col("best")[ROW].alias(ROW)), ROW, "left_semi")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the documents that do not score as toxic under a model of all labels, and number them."""
    model = fit_toxicity(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return docs.where(toxicity(docs["text"], model)["score"] < THRESHOLD).withColumn(ROW, F.monotonically_increasing_id())


def drop_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of equal texts keep the document with the largest id."""
    rows = _numbered(docs)
    groups = exact_duplicates(_by_row(rows)).select(F.col("doc_id").alias(ROW), F.col("keep_id").alias("group"))
    return _one_of_each(rows, groups, F.max(F.struct("doc_id", ROW))).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of each group of near copies keep the document with the smallest id, one without an id only if none has one."""
    rows = _numbered(docs)
    groups = near_duplicates(_by_row(rows)).select(F.col("doc_id").alias(ROW), F.col("component_id").alias("group"))
    best = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW))
    return _one_of_each(rows, groups, best).select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take repeated passages out of the texts; ``n_chars`` follows the text."""
    rows = _numbered(docs)
    others = F.struct(*(c for c in docs.columns if c != "text"), F.col("text").isNull().alias("_no_text"))
    found = remove_repeats(rows.select("doc_id", "text", ROW, others.alias("_others")), key=ROW, also="_others")
    cut, text = F.size("removed") > 0, F.col("kept").cast("string")
    new = {"text": F.when(cut, F.make_valid_utf8(text)).when(~F.col("_others._no_text"), text)}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(cut, F.length(new["text"])).otherwise(F.col("_others.n_chars"))
    return found.select(*(new.get(f.name, F.col("_others")[f.name]).cast(f.dataType).alias(f.name) for f in docs.schema))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Place the documents' tokens in sequences of 2,048."""
    return pack_documents(docs, in_folder("word_bpe_49k.json"))


STAGES = [
    ("drop_toxic", drop_toxic),
    ("drop_copies", drop_copies),
    ("drop_near_copies", drop_near_copies),
    ("cut_repeats", cut_repeats),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of ``tables``."""
    docs = documents(spark, tables)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables), name)
    return docs
