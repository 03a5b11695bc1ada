"""Score documents by their toxic passages.

Every word has a score: how much likelier it is in toxic than in clean texts, less a
constant: alone it must make a text likelier toxic than not to score above zero.  One pass over a document finds all its
maximal-scoring passages.  How high the best passage of a clean text comes by chance
follows an extreme-value law; the passages that stand out against it make the document's score
and are returned with their places in the text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.llm.texts import documents, id_and_text, id_fold, staged

FOLDS = 3
HELD_OUT = 1
THRESHOLD = 0.7
SAMPLE_ROWS = 60_000
PRIOR = 0.5
SURE = 3.5
RARE = 0.01  # a passage stands out if fewer clean texts of that length have one as high

# Upper-case letters become small, all else that is neither a letter nor part of a longer character a space.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
STEMS = (4, 5, 6, 7, 8)


def words(text: bytes) -> list[bytes]:
    return text.translate(LETTERS).split()


class Segment(NamedTuple):
    """Words ``first`` to ``last`` and the sum of their weights."""

    first: int
    last: int
    score: float


def maximal_segments(at: Iterable[int], weights: np.ndarray) -> list[Segment]:
    """All maximal-scoring segments, in one pass over the positive weights.

    ``at`` are the places of the positive weights.  The kept segments hold the sums before their start
    and at their end.  A segment that can be extended to the left for a gain takes in all from there on.
    """
    sums = np.concatenate([[0.0], np.cumsum(weights)])
    # First and last word, sum before, sum at the end, the last kept one with a lower sum before.
    kept: list[tuple[int, int, float, float, int]] = []
    for i in at:
        first, before, end = i, float(sums[i]), float(sums[i + 1])
        while True:
            j = len(kept) - 1
            while j >= 0 and kept[j][2] >= before:
                j = kept[j][4]
            if j < 0 or kept[j][3] >= end:
                kept.append((first, i, before, end, j))
                break
            first, _, before, *_ = kept[j]
            del kept[j:]
    return [Segment(first, last, end - before) for first, last, before, end, _ in kept]


@dataclass
class ToxicityModel:
    """Word weights, the law of chance passages in clean texts, and the score's curve."""

    weights: dict[bytes, float]
    drift: float = 1.0
    location: float = 0.0
    scale: float = 1.0
    slope: float = 1.0
    offset: float = 0.0

    def weight(self, word: bytes) -> float:
        """The weight of a word, or of its longest stem that is known."""
        found = self.weights.get(word)
        for n in reversed(STEMS):
            if found is None and len(word) > n:
                found = self.weights.get(word[:n] + b"*")
        return (found or 0.0) - self.drift

    def segments(self, text: bytes, known: dict[bytes, float]) -> tuple[list[Segment], int]:
        said = words(text)
        for word in set(said).difference(known):
            known[word] = self.weight(word)
        scores = np.fromiter(map(known.__getitem__, said), float, len(said))
        at = np.flatnonzero(scores > 0)
        return (maximal_segments(at.tolist(), scores) if len(at) else []), len(said)

    def evidence(self, scores: Iterable[float], length: int) -> list[float]:
        """For each passage's score -log10 of the chance that a clean text of that length has one as high."""
        found = []
        for score in scores:
            high = (score - self.location - self.scale * math.log(max(length, 1))) / self.scale
            tail = math.exp(-max(high, -30.0))
            found.append(-math.log10(max(-math.expm1(-tail), 1e-300)))
        return found

    def judge(self, text: bytes, known: dict[bytes, float]) -> tuple[float, list[dict]]:
        """The text's score and the passages that stand out."""
        segments, length = self.segments(text, known)
        evidence = self.evidence((s.score for s in segments), length)
        x = self.slope * sum(evidence) + self.offset
        rare = [s for s, e in zip(segments, evidence) if e > -math.log10(RARE)]
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, x)))), passages(text, rare) if rare else []


def passages(text: bytes, segments: list[Segment]) -> list[dict]:
    """The segments' scores and places: characters ``start`` to ``end``, which is the first one after them."""
    places = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(LETTERS))]
    found, at, chars = [], 0, 0
    for first, last, score in segments:
        start, end = places[first][0], places[last][1]
        begin = chars + len(text[at:start].decode(errors="replace"))
        at, chars = end, begin + len(text[start:end].decode(errors="replace"))
        found.append({"start": begin, "end": chars, "score": score})
    return found


def _term_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many clean and toxic texts each word and stem is found; the empty term is in all."""
    found = Counter(), Counter()
    for batch in batches:
        for toxic, text in zip(batch["toxic"].to_pylist(), batch["text"]):
            own = set(words(text.as_py()))
            own.update([word[:k] + b"*" for word in own for k in STEMS if len(word) > k], [b""])
            found[toxic].update(own)
    for toxic in (0, 1):
        terms = list(found[toxic])
        for i in range(0, len(terms), 100_000):
            part = terms[i:i + 100_000]
            yield pa.record_batch([pa.array(part, pa.binary()), pa.array([toxic] * len(part), pa.int32()),
                                   pa.array([found[toxic][t] for t in part], pa.int64())], ["term", "toxic", "n"])


def _fit_weights(labelled: DataFrame) -> ToxicityModel:
    """Weigh terms by the log-odds of finding them in toxic against clean texts.

    The Dirichlet prior gives either side ``PRIOR`` texts more with the term and, after its share in all
    texts, one more text.  Only terms whose log-odds are ``SURE`` standard errors above zero are kept.
    """
    counts = labelled.mapInArrow(_term_counts, "term binary, toxic int, n long")
    of = lambda kind: F.sum(F.when(F.col("toxic") == kind, F.col("n")).otherwise(0))
    terms = staged(counts.groupBy("term").agg(of(1).alias("toxic"), of(0).alias("clean")), "terms")
    total = terms.where(F.length("term") == 0).first()
    if not total or not total["toxic"] or not total["clean"]:
        return ToxicityModel({})
    n1, n0 = total["toxic"], total["clean"]
    prior = PRIOR + (F.col("toxic") + F.col("clean")) / (n1 + n0)
    in_toxic, in_clean = F.col("toxic") + prior, F.col("clean") + prior
    rated = terms.where(F.length("term") > 0).select(
        "term", (F.log(in_toxic / (n1 + 1)) - F.log(in_clean / (n0 + 1))).alias("odds"),
        F.sqrt(1 / in_toxic + 1 / in_clean).alias("error"))
    best = rated.where(F.col("odds") > SURE * F.col("error")).collect()
    return ToxicityModel({bytes(r["term"]): r["odds"] for r in best}, max(math.log(n0 / n1), 1.0))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit the model to the texts of at most ``sample_rows`` rows of ``labels`` (``doc_id``, ``toxic``).

    The rows with the smallest hashes of their ids are taken.  Labels other than 0 and 1 are left out.
    """
    sample = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
              .where("toxic in (0, 1) and doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    labelled = id_and_text(docs, binary=True).join(F.broadcast(sample), "doc_id").select("toxic", "text")
    model = _fit_weights(labelled)

    def segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, float] = {}
        for batch in batches:
            found = [model.segments(t.as_py(), known) for t in batch["text"]]
            yield pa.record_batch([batch["toxic"], pa.array([[s.score for s in own] for own, _ in found], pa.list_(pa.float64())),
                                   pa.array([n for _, n in found], pa.int64())], ["toxic", "segments", "length"])

    rows = labelled.mapInArrow(segments, "toxic int, segments array<double>, length long").collect()
    return _calibrated(model, [(r["toxic"], r["segments"], r["length"]) for r in rows])


def _calibrated(model: ToxicityModel, rows: list[tuple[int, list[float], int]]) -> ToxicityModel:
    """Fit the extreme-value law to the clean texts and the score's curve to all."""
    best = np.array([max(s, default=0.0) for toxic, s, n in rows if not toxic])
    longs = np.log([max(n, 1) for toxic, s, n in rows if not toxic])
    if len(best):
        # By moments: an extreme-value law has variance (pi * scale)^2 / 6 and mean location + 0.5772 * scale.
        # Sums of log-odds have a scale of 1 in theory; a sample without chance passages would show none.
        model.scale = max(float(best.std()) * math.sqrt(6) / math.pi, 1.0)
        model.location = float((best - model.scale * longs).mean()) - 0.5772 * model.scale
    x = np.array([sum(model.evidence(s, n)) for _, s, n in rows])
    y = np.array([float(toxic) for toxic, _, _ in rows])
    slope, offset = 0.0, 0.0
    for _ in range(50 if len(x) else 0):
        # Newton's method, with a small penalty that keeps the curve finite when it parts the texts fully.
        p = 1 / (1 + np.exp(-np.clip(slope * x + offset, -500, 500)))
        w = p * (1 - p)
        down = np.array([((p - y) * x).sum() + 0.1 * slope, (p - y).sum() + 0.1 * offset])
        curve = np.array([[(w * x * x).sum() + 0.1, (w * x).sum()], [(w * x).sum(), w.sum() + 0.1]])
        step = np.clip(np.linalg.solve(curve, down), -2, 2)
        slope, offset = slope - step[0], offset - step[1]
    model.slope, model.offset = max(slope, 0.0), offset
    return model


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """A struct of a whole text's ``score`` (0 to 1) and its toxic ``passages``; a null text is empty.

    A passage has a ``start``, an ``end`` and a ``score``, the sum of its words' log-odds.  Places are characters
    from 0, the end not included.
    """
    places = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    @F.arrow_udf("score double, passages array<struct<start: long, end: long, score: double>>")
    def judged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            known: dict[bytes, float] = {}
            found = [model.judge(t.as_py(), known) for t in texts]
            yield pa.StructArray.from_arrays([pa.array([s for s, _ in found], pa.float64()),
                                              pa.array([p for _, p in found], places)], ["score", "passages"])

    return judged(F.coalesce(text.cast("string"), F.lit("")).cast("binary"))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` and ``passages`` of every row, as :func:`toxicity` gives them.  No rows give no rows."""
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), toxicity(docs["text"], model).alias("found")).select(
        "doc_id", "found.score", "found.passages")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Score all documents with a model fitted to two of three folds of the labels."""
    docs = documents(spark, tables)
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(id_fold(FOLDS) != HELD_OUT)
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    return scored.select("doc_id", (id_fold(FOLDS) == HELD_OUT).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "passages")
