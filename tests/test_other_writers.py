"""What a second writer commits while a job runs is never lost."""
import pytest
from pyspark.sql import functions as F

from tallyhall.plans.address import run_nightly_jobs
from tallyhall.plans.stock import set_stock_lot_job
from tallyhall.sources.schemas import schema_of
from tallyhall.sources.store import CommitConflict, SnapshotStore

SCHEMA = "id int, month string"


def meddled(spark, tmp_path, monkeypatch, table="t"):
    """A store with two rows in ``t``, to which another one appends id 3 as soon as this one has written a folder."""
    root = str(tmp_path / "store")
    store, other = SnapshotStore(spark, root), SnapshotStore(spark, root)
    store.append("t", spark.createDataFrame([(1, None), (2, "2024-01")], SCHEMA))
    write, done = store._write, []

    def write_late(*args):
        folder = write(*args)
        if not done:
            done.append(other.append(table, spark.createDataFrame([(3, "2024-02")], SCHEMA)))
        return folder

    monkeypatch.setattr(store, "_write", write_late)
    return store


def ids(store, table="t"):
    return sorted(r.id for r in store.read(table).collect())


def range_replaced(store):
    fresh = store.spark.createDataFrame([(9, "2024-01")], SCHEMA)
    paths, _, tags = store.write_range_version("t", fresh, "month", "2024-01")
    store.publish({"t": paths}, "range", tags={"t": tags})


@pytest.mark.parametrize("rewrite", [lambda s: s.keep_rows("t", F.col("month").isNotNull()), lambda s: s.compact("t"), range_replaced])
def test_rewrites_refuse_a_table_that_changed(spark, tmp_path, monkeypatch, rewrite):
    store = meddled(spark, tmp_path, monkeypatch)
    with pytest.raises(CommitConflict):
        rewrite(store)
    assert ids(store) == [1, 2, 3]
    rewrite(store)  # the next run sees all rows
    assert 3 in ids(store) or rewrite is range_replaced


def test_stock_update_refuses_a_table_that_changed(spark, tmp_path, monkeypatch):
    store = SnapshotStore(spark, str(tmp_path / "store"))
    rows = spark.createDataFrame([("a", "202401", None)], "sku string, ymd string, lot string")
    store.append("stock", rows)
    write = store._write

    def write_late(*args):
        SnapshotStore(spark, store.root).append("stock", rows)
        return write(*args)

    monkeypatch.setattr(store, "_write", write_late)
    with pytest.raises(CommitConflict):
        set_stock_lot_job(store, "a", "202401", "x")
    assert store.read("stock").count() == 2


@pytest.mark.parametrize("table", ["t", "u"])
def test_appends_of_two_writers_both_stay(spark, tmp_path, monkeypatch, table):
    store = meddled(spark, tmp_path, monkeypatch, table)
    store.append("t", spark.createDataFrame([(4, "x")], SCHEMA))
    assert ids(store) == ([1, 2, 3, 4] if table == "t" else [1, 2, 4])
    assert ids(store, table)[-1] >= 3


def test_a_failed_nightly_job_is_recorded_and_the_others_run(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "store"))
    store.adopt({t: (None, schema_of(t)) for t in ("address_resolved", "delivery_resolved")})
    empty = {t: spark.createDataFrame([], schema_of(t)) for t in ("delivery", "gazetteer")}
    rows = run_nightly_jobs(store, empty.__getitem__)  # there is no address book
    assert rows.where(F.col("job") == "book").count() == 0
    runs = {c["job"]: c["metrics"] for c in store.history()}
    assert "address_book" in runs["nightly:book"]["failed"]
    assert {"nightly:general", "nightly:street"} <= runs.keys()
    assert "failed" not in runs["nightly:general"]
