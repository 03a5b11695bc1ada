"""The pipeline's stages on documents that share an id or have none."""
import random

import pytest

import corpus_pipeline

PASSAGE = "the quick brown fox jumps over the lazy dog while seven wizards quietly pack a box of plum jam for the journey "


def words(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(40))


@pytest.fixture
def frame(spark):
    return lambda rows: spark.createDataFrame([(d, t, len(t)) for d, t in rows], "doc_id long, text string, n_chars long")


def texts(found) -> list[str]:
    return sorted(r.text for r in found.collect())


def test_cut_texts_stay_with_their_rows(spark, frame):
    rows = [(i, t) for i in (None, 7) for t in (PASSAGE + words(1), words(2) + PASSAGE, words(3) + " é")][:4]
    found = corpus_pipeline.cut_repeats(spark, frame(rows), "")
    assert found.columns == ["doc_id", "text", "n_chars"]
    got = texts(found)
    assert len(got) == 4 and words(3) + " é" in got
    assert sum(words(1) in t for t in got) == 1 and sum(words(2) in t for t in got) == 1
    assert sum(PASSAGE in t for t in got) == 1


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies])
def test_one_copy_stays_whatever_its_id(spark, frame, stage):
    rows = [(1, words(1)), (1, words(1)), (1, words(2)), (None, words(2)), (None, words(3)), (None, words(3)), (5, words(1))]
    found = stage(spark, frame(rows), "").collect()
    kept = 5 if stage is corpus_pipeline.drop_copies else 1
    assert sorted((r.text, r.doc_id) for r in found) == sorted([(words(1), kept), (words(2), 1), (words(3), None)])


def test_toxic_rows_go_whatever_their_id(spark, frame, tmp_path):
    insult = " blargh snorf"  # made-up insults
    rows = [(i, words(i) + insult * (i % 4 == 0)) for i in range(200)]
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    rows += [(None, words(300) + insult), (None, words(301)), (1, words(302) + insult)]
    found = texts(corpus_pipeline.drop_toxic(spark, frame(rows), str(tmp_path)))
    assert found == sorted(t for _, t in rows if insult not in t)
