"""Fingerprints of documents: votes counted in Python, and the search against all pairs."""
import random
from collections import Counter

from pyspark.sql import functions as F

from tallyhall.llm import document_fingerprints as fingerprints
from tests.llm.test_operators import ODD, docs


def test_votes(spark):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 9))) for _ in range(300)]
    rows = ODD + [(100 + i, " ".join(rng.choices(vocabulary, k=rng.choice([3, 40, 700, 3000])))) for i in range(30)]
    said = {doc: (text or "").lower().split() for doc, text in rows}
    words = spark.createDataFrame([(w,) for w in {w for s in said.values() for w in s}], "word string")
    vote = {r.word: r.vote for r in words.select("word", F.xxhash64("word").alias("vote")).collect()}
    found = {r.doc_id: r.fingerprint for r in fingerprints.with_fingerprint(docs(spark, rows)).collect()}
    for doc, text in said.items():
        terms = [w for w in text if len(w.encode()) > 4] or text
        parts = max(fingerprints.PARTS, -(-len(terms) // fingerprints.MOST_TERMS))
        size = max(1, -(-len(terms) // parts))
        weight = Counter(w for at in range(0, len(terms), size) for w in {*terms[at:at + size]})
        mark = sum(1 << bit for bit in range(64) if 2 * sum(n for w, n in weight.items() if vote[w] >> bit & 1) > weight.total())
        assert found[doc] % 2 ** 64 == mark
    assert found[3] == found[4] == found[5] == 0 and found[1] == found[2]


def test_columns_stay_and_empty_tables(spark):
    frame = docs(spark).withColumn("fingerprint", F.lit("old"))
    assert fingerprints.with_fingerprint(frame, name="mark").columns == [*frame.columns, "mark"]
    assert dict(fingerprints.with_fingerprint(frame).dtypes)["fingerprint"] == "bigint"
    empty = fingerprints.with_fingerprint(docs(spark, []))
    assert fingerprints.count_near(empty, empty).count() == 0


def test_search_finds_all_within_the_radius(spark):
    rng = random.Random(9)
    base = [rng.getrandbits(64) - 2 ** 63 for _ in range(30)]
    marks = [b ^ sum(1 << rng.randrange(63) for _ in range(rng.randint(0, 5))) for b in base for _ in range(8)] + [None]
    frame = spark.createDataFrame([(m,) for m in marks], "fingerprint long")
    asked = frame.limit(60)
    wanted = {r.fingerprint for r in asked.collect()}
    for radius, blocks in ((3, 6), (2, 4), (0, 2)):
        near = lambda a, b: ((a ^ b) % 2 ** 64).bit_count() <= radius
        found = {r.fingerprint: r.n_near for r in fingerprints.count_near(asked, frame, radius, blocks).collect()}
        assert found == {a: sum(b is not None and near(a, b) for b in marks) for a in wanted if a is not None}
    alike = frame.select(fingerprints.likeness("fingerprint", F.lit(0)).alias("x")).where("x < 0 or x > 1")
    assert alike.count() == 0


def test_the_search_broadcasts_no_table(spark):
    """Its rows are many times those that Spark's estimate of its size goes by."""
    marks = spark.range(50).select(F.col("id").alias("fingerprint"))
    plan = fingerprints.within_radius(marks.where("fingerprint % 20 = 0"), marks)._jdf.queryExecution().executedPlan()
    assert "Broadcast" not in plan.toString()
