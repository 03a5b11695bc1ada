"""Properties of the writing jobs: reruns, pages, passes, publishing, estimates."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhall.functions.address import address_key
from tallyhall.operators import address as addr
from tallyhall.plans import address, benefits, ledger, load, open_store
from tallyhall.plans.address import resolve_book_job
from tallyhall.sources import store as store_module
from tallyhall.sources.schemas import schema_of
from tallyhall.sources.store import CommitConflict, SnapshotStore
from tests.conftest import data_dir

SF = "sf0.001"


def test_second_run_appends_nothing(spark):
    tables = data_dir("odd")
    store = open_store(spark, "rerun", tables, ["address_resolved"])
    book, gaz = load(spark, tables, "address_book", "gazetteer")
    before = store.read("address_resolved").count()
    folder, m1 = resolve_book_job(store, book, gaz)
    assert m1["matched"] + m1["missed"] == m1["pending"] > 0
    _, m2 = resolve_book_job(store, book, gaz)
    assert m2["pending"] == 0 and m2["matched"] == m2["missed"] == 0
    after = store.read("address_resolved")
    assert after.count() == before + m1["pending"]
    ids = store.read_folder("address_resolved", folder).groupBy("address_id").count()
    assert ids.where("count > 1").count() == 0


def test_paged_resolution_matches_simulation(spark):
    tables = data_dir("sf0.01")
    got = address.paged_address_resolution(spark, tables, size=300)
    # Simulate the page loop on the driver over the (small) classified rows.
    book, done, resp = load(spark, tables, "address_book", "address_resolved", "lookup_response")
    pending = addr.pending_book_rows(book, done)
    rows = sorted((r.address_id, r.status) for r in
                  addr.resolve_with_responses(pending, resp).select("address_id", "status").collect())
    pages = len(rows) // 300 + 1
    written, expect = set(), {}
    for page in range(1, pages + 1):
        batch = [r for r in rows if r[0] not in written][:300]
        for aid, status in batch:
            if status != "error":
                written.add(aid)
                expect[aid] = (status, page)
    got_rows = {r.address_id: (r.status, r.page) for r in got.collect()}
    assert got_rows == expect


def test_pages_need_no_spark_jobs_of_their_own(spark):
    sc, jobs = spark.sparkContext, []
    for size in (100, 2):
        sc.setJobGroup(f"pages-of-{size}", "pages")
        address.paged_address_resolution(spark, data_dir(SF), size=size)
        jobs.append(len(sc.statusTracker().getJobIdsForGroup(f"pages-of-{size}")))
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[1] < jobs[0] + 10


def test_delivery_passes(spark):
    tables = data_dir("sf0.01")
    out = address.resolve_delivery_from_responses(spark, tables)
    rows = out.collect()
    keys = [(r.customer_id, r.seq, r.pass_) if hasattr(r, "pass_") else (r.customer_id, r.seq, r["pass"])
            for r in rows]
    assert len(keys) == len(set(keys))
    first_written = {(r.customer_id, r.seq) for r in rows if r["pass"] == 1 and r.status != "error"}
    second = {(r.customer_id, r.seq) for r in rows if r["pass"] == 2}
    assert not first_written & second
    assert {r.status for r in rows} <= {"matched", "unmatched", "error"}


def test_sync_publishes_both_tables_together(spark):
    tables = data_dir(SF)
    store = open_store(spark, "sync", tables, empty=["usage_monthly", "group_usage"])
    usage, *dims = load(spark, tables, "benefit_usage", *benefits.DIMENSIONS)
    out = benefits.sync_benefit_job(store, usage, dims)
    last = store.latest()
    assert last["tables"]["usage_monthly"]["paths"] == out["usage_monthly"]
    assert last["tables"]["group_usage"]["paths"] == out["group_usage"]
    assert last["metrics"]["usage_monthly.fresh_rows"] == store.read("usage_monthly").count()
    first = {tuple(r) for r in store.read("group_usage").collect()}
    # A second run with the same date gives the same tables in new folders.
    again_out = benefits.sync_benefit_job(store, usage, dims)
    again = {tuple(r) for r in store.read("group_usage").collect()}
    assert again == first
    assert not set(out["usage_monthly"]) & set(again_out["usage_monthly"])


def test_range_version_keeps_folders_of_older_months(spark, tmp_path):
    from decimal import Decimal

    from tallyhall.sources.schemas import schema_of

    schema = schema_of("usage_monthly")

    def rows(*items):
        return spark.createDataFrame([(e, m, "c1", Decimal(a)) for e, m, a in items], schema)

    seed = str(tmp_path / "seed")
    rows(("e1", "2024-07", 1), ("e1", "2024-09", 2), ("e2", None, 3)).write.parquet(seed)
    store = SnapshotStore(spark, str(tmp_path / "store"))
    store.adopt({"usage_monthly": (seed, schema)})

    def run(fresh, start):
        paths, written, tags = store.write_range_version("usage_monthly", fresh, "use_month", start)
        store.publish({"usage_monthly": paths}, "run", tags={"usage_monthly": tags})
        return set(paths), set(written)

    def table():
        return sorted((r.employee_id, r.use_month or "", int(r.amount))
                      for r in store.read("usage_monthly").collect())

    # The seed folder holds several months, so its rows are dealt to folders of their own.
    first, _ = run(rows(("e1", "2024-09", 20), ("e3", "2024-10", 5)), "2024-09")
    assert len(first) == 4
    assert table() == [("e1", "2024-07", 1), ("e1", "2024-09", 20), ("e2", "", 3), ("e3", "2024-10", 5)]
    # Next month all folders but the last stay.
    second, written = run(rows(("e3", "2024-11", 7)), "2024-10")
    assert len(first & second) == 3 and second - first == written
    assert table() == [("e1", "2024-07", 1), ("e1", "2024-09", 20), ("e2", "", 3), ("e3", "2024-11", 7)]
    run(rows(("e4", "2024-10", 9)), "2024-10")
    assert table() == [("e1", "2024-07", 1), ("e1", "2024-09", 20), ("e2", "", 3), ("e4", "2024-10", 9)]
    # An empty fresh set still removes every period from the start on.
    run(rows(), "2024-09")
    assert table() == [("e1", "2024-07", 1), ("e2", "", 3)]


def test_store_append_replace_and_conflict(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "store"))
    df = spark.createDataFrame([(1, "a")], "id int, v string")
    store.append("t", df)
    store.append("t", df)
    assert store.read("t").count() == 2
    store.replace({"t": store.read("t").where(F.col("id") > 5)})
    assert store.read("t").count() == 0 and len(store.history()) == 3
    stale = store.latest()
    store.append("t", df)
    try:
        store._commit(stale["tables"], "late writer", {}, stale["seq"])
        raise AssertionError("conflicting commit was accepted")
    except CommitConflict:
        pass
    assert store.read("t").count() == 1


def test_two_store_objects_see_each_others_commits(spark, tmp_path):
    root = str(tmp_path / "shared")
    first, second = SnapshotStore(spark, root), SnapshotStore(spark, root)
    df = spark.createDataFrame([(1, "a")], "id int, v string")
    first.append("t", df)
    assert second.read("t").count() == 1
    second.append("t", df)
    second.append("t", df)
    # The first object had seen commit 1 only; it must find 2 and 3.
    assert first.latest()["seq"] == 3 and first.read("t").count() == 3
    stale = SnapshotStore(spark, root)
    stale._seq_hint = 1
    try:
        stale._commit(first.latest()["tables"], "late writer", {}, 1)
        raise AssertionError("conflicting commit was accepted")
    except CommitConflict:
        pass
    assert [c["seq"] for c in SnapshotStore(spark, root).history()] == [1, 2, 3]


def test_keep_rows_tells_how_many_went(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "store"))
    store.append("t", spark.createDataFrame([(1, None), (2, "r2"), (3, "")], "id int, road_address string"))
    assert store.keep_rows("t", F.col("road_address") != "", "purge") == 2
    assert [r.id for r in store.read("t").collect()] == [2]
    assert store.latest()["metrics"] == {"removed": 2}
    assert store.keep_rows("t", F.col("road_address") != "") == 0


def test_many_appends_leave_few_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MOST_FOLDERS", 6)
    store = SnapshotStore(spark, str(tmp_path / "store"))
    for i in range(30):
        store.append("t", spark.createDataFrame([(i,)], "id int").coalesce(1), progress=("stream", i))
        assert len(store.folders("t")) <= 6
    assert sorted(r.id for r in store.read("t").collect()) == list(range(30))
    assert store.progress("t", "stream") == 29


def test_empty_answers_are_stored_as_misses(spark, tmp_path):
    answer = ('{"results": {"common": {"totalCount": "1"}, "juso": [{"siNm": "서울특별시", "rn": "%s", "buldMnnm": "1", "buldSlno": "0", '
              '"bdMgtSn": "b", "roadAddr": "%s", "zipNo": ""}]}}')
    day = dt.datetime(2024, 1, 1)
    responses = spark.createDataFrame([("서울특별시 가로 1", answer % ("가로", ""), day), ("서울특별시 나로 1", answer % ("나로", "road"), day)],
                                      "keyword string, body string, fetched_at timestamp_ntz")
    book = spark.createDataFrame([(1, "Y", "서울 가로 1", day), (2, "Y", "서울 나로 1", day), (3, "Y", "서울 다로 1", day)],
                                 "address_id long, active string, address string, created_at timestamp_ntz")
    store = SnapshotStore(spark, str(tmp_path / "store"))
    store.adopt({"address_resolved": (None, schema_of("address_resolved"))})

    def run():
        address.classify_book_job(store, book, responses)
        return {r.address_id: (r.road_address, r.building_code, r.zip_code) for r in store.read("address_resolved").collect()}

    assert run() == {1: (None, "b", None), 2: ("road", "b", None)}
    assert address.purge_misses_job(store, "address_resolved", "purge") == 1
    assert run() == {1: (None, "b", None), 2: ("road", "b", None)}


def test_ledger_reload_resets_settlements_unless_told(spark):
    tables = data_dir(SF)
    store = open_store(spark, "reload", tables, empty=["purchase_ledger"])
    sources = load(spark, tables, *ledger.LEDGER_SOURCES, "employee")

    def settled():
        return store.read("purchase_ledger").where("settle_fg = 'Y' and settle_date is not null").count()

    ledger.sync_ledger_job(store, *sources)
    ledger.settle_month_job(store, dt.date(2024, 10, 1), dt.datetime(2024, 10, 25))
    marked = settled()
    ledger.sync_ledger_job(store, *sources, keep_settled=True)
    assert settled() == marked > 0
    ledger.sync_ledger_job(store, *sources)
    assert settled() == 0


def test_a_second_catch_up_changes_nothing(spark):
    tables = data_dir(SF)
    store = open_store(spark, "catch_up", tables, empty=["usage_monthly", "group_usage"])
    usage, *dims = load(spark, tables, "benefit_usage", *benefits.DIMENSIONS)
    since = dt.datetime(2024, 12, 20)
    benefits.backfill_benefit_job(store, usage.where(F.col("reg_at") < F.lit(since)), dims)
    before = set(store.folders("usage_monthly"))
    assert benefits.catch_up_job(store, usage, dims, since).count() > 0
    months = store.latest()["metrics"]["months"]
    assert {p[-7:] for p in before - set(store.folders("usage_monthly"))} <= set(months) != {p[-7:] for p in before}
    assert benefits.catch_up_job(store, usage, dims, since).count() == 0


def test_failed_write_leaves_version(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "store"))
    store.append("t", spark.createDataFrame([(1,)], "id int"))
    bad = spark.range(3).select(F.assert_true(F.col("id") < 1).alias("id"))
    try:
        store.replace({"t": bad})
    except Exception:
        pass
    assert [r.id for r in store.read("t").collect()] == [1]


def test_estimates_within_bounds(spark):
    tables = data_dir("sf0.01")
    est = {r.use_month: r.employees for r in
           benefits.approx_monthly_active_employees(spark, tables).collect()}
    (usage,) = load(spark, tables, "benefit_usage")
    exact = {r.m: r.n for r in usage.where(F.col("used_at").isNotNull())
             .groupBy(F.date_format("used_at", "yyyy-MM").alias("m"))
             .agg(F.count_distinct("employee_id").alias("n")).collect()}
    for m, n in exact.items():
        assert abs(est[m] - n) <= 0.03 * n
    keys = {r.source: r.distinct_keys for r in address.approx_distinct_lookup_keys(spark, tables).collect()}
    assert set(keys) == {"book", "delivery", "all"}
    assert keys["all"] >= max(keys["book"], keys["delivery"])


def test_results_do_not_depend_on_partitioning(spark):
    tables = data_dir(SF)
    first = {tuple(r) for r in benefits.usage_by_group(spark, tables).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = {tuple(r) for r in benefits.usage_by_group(spark, tables).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert first == second


def test_lookup_requests_count_pending_rows(spark):
    tables = data_dir(SF)
    req = address.address_lookup_requests(spark, tables)
    pending = address.pending_address_rows(spark, tables)
    assert req.agg(F.sum("n_rows")).first()[0] == pending.count()
    assert req.count() == pending.select(address_key("address")).distinct().count()


def test_run_at_is_recorded(spark):
    tables = data_dir(SF)
    store = open_store(spark, "stamp", tables, ["address_resolved"])
    book, gaz = load(spark, tables, "address_book", "gazetteer")
    when = dt.datetime(2024, 11, 15, 2, 0)
    folder, _ = resolve_book_job(store, book, gaz, run_at=when)
    stamps = {r.resolved_at for r in store.read_folder("address_resolved", folder).collect()}
    assert stamps == {when}


def test_compact_keeps_rows(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "store"))
    for i in range(3):
        store.append("t", spark.createDataFrame([(i,)], "id int"))
    assert len(store.folders("t")) == 3
    store.compact("t", files=1)
    assert len(store.folders("t")) == 1
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1, 2]


def test_outcomes_add_up_to_pending_rows(spark):
    tables = data_dir("sf0.01")
    out = address.resolve_book_from_responses(spark, tables)
    pending = address.pending_address_rows(spark, tables)
    counts = {r.status: r["count"] for r in out.groupBy("status").count().collect()}
    assert sum(counts.values()) == pending.count() == out.select("address_id").distinct().count()
    assert set(counts) <= {"matched", "unmatched", "error"}


def test_usage_stream_rewrites_only_the_window(spark, tmp_path):
    from decimal import Decimal

    from tallyhall.sources.schemas import schema_of
    from tallyhall.streaming import arrivals
    from tallyhall.streaming.jobs import monthly_usage_stream

    ts = dt.datetime
    posting = schema_of("benefit_usage")
    # Two arrival files; the second holds a late posting for October, a null
    # employee and a row exactly at the window start (left out).
    first = [("e1", "c1", ts(2024, 10, 3), Decimal(10), 2, ts(2024, 10, 3)),
             ("e2", "c1", ts(2024, 9, 30), Decimal(5), 1, ts(2024, 10, 4))]
    second = [("e1", "c1", ts(2024, 10, 20), Decimal(1), 3, ts(2024, 11, 2)),
              (None, "c2", ts(2024, 11, 1), Decimal(4), 1, ts(2024, 11, 3)),
              ("e3", "c1", ts(2024, 10, 1), Decimal(7), 1, ts(2024, 11, 4))]
    landing = str(tmp_path / "landing")
    for i, rows in enumerate((first, second)):
        spark.createDataFrame(rows, posting).coalesce(1).write.parquet(f"{landing}/{i}")
    staging = schema_of("usage_monthly")
    seed = spark.createDataFrame(
        [("e1", "2024-08", "c1", Decimal(99)), ("e9", None, "c1", Decimal(1)),
         ("e1", "2024-10", "c1", Decimal(50)), ("e4", "2024-10", "c3", Decimal(8)),
         (None, "2024-11", "c2", Decimal(30))], staging)
    seed_dir = str(tmp_path / "seed")
    seed.write.parquet(seed_dir)
    store = SnapshotStore(spark, str(tmp_path / "store"))
    store.adopt({"usage_monthly": (seed_dir, staging)})

    stream = (spark.readStream.schema(posting).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(landing))
    query = monthly_usage_stream(store, stream, "2024-11-15", str(tmp_path / "ckpt"))
    query.awaitTermination()
    assert query.exception() is None

    got = {tuple(r) for r in store.read("usage_monthly").collect()}
    assert got == {("e1", "2024-08", "c1", Decimal(99)), ("e9", None, "c1", Decimal(1)),
                   ("e1", "2024-10", "c1", Decimal(23)), ("e4", "2024-10", "c3", Decimal(8)),
                   (None, "2024-11", "c2", Decimal(4))}
    commits = [c["tables"]["usage_monthly"] for c in store.history()
               if (c["job"] or "").startswith("usage_stream")]
    assert len(commits) == 2
    assert commits[0]["paths"][:-1] == commits[1]["paths"][:-1]
    assert commits[0]["paths"][-1] != commits[1]["paths"][-1]
    older = spark.read.schema(staging).parquet(*commits[1]["paths"][:-1])
    assert {r.use_month for r in older.collect()} == {"2024-08", None}


def test_window_split_is_redone_after_another_write(spark, tmp_path):
    from decimal import Decimal

    from tallyhall.sources.schemas import schema_of
    from tallyhall.streaming.jobs import _window_split

    schema = schema_of("usage_monthly")
    store = SnapshotStore(spark, str(tmp_path / "store"))
    seed = str(tmp_path / "seed")
    spark.createDataFrame([("e1", "2024-09", "c", Decimal(1)), ("e1", "2024-10", "c", Decimal(2))],
                          schema).write.parquet(seed)
    store.adopt({"usage_monthly": (seed, schema)})
    older, window = _window_split(store, "usage_monthly", "2024-10")
    folder, _ = store.write_version("usage_monthly", window)
    store.publish({"usage_monthly": older + [folder]},
                  tags={"usage_monthly": {"window": {"label": "2024-10", "path": folder,
                                                     "older": older}}})
    again, window_again = _window_split(store, "usage_monthly", "2024-10")
    assert again == older and [r.amount for r in window_again.collect()] == [Decimal(2)]
    # Another writer appends a window month: the stream must see it in the window.
    store.append("usage_monthly",
                 spark.createDataFrame([("e2", "2024-11", "c", Decimal(5))], schema))
    split, window_now = _window_split(store, "usage_monthly", "2024-10")
    assert split != older
    assert sorted(r.employee_id for r in window_now.collect()) == ["e1", "e2"]
    assert [r.use_month for r in spark.read.schema(schema).parquet(*split).collect()] == ["2024-09"]


def test_each_discount_type_has_its_own_ledger(spark):
    tables = data_dir("sf0.001")
    both = ledger.purchase_ledgers_by_discount_type(spark, tables)
    employee = both.where(F.col("discount_type") == "GOODS_DISCOUNT_TP.EMPLOYEE").drop("discount_type")
    ours = ledger.sync_purchase_ledger(spark, tables)
    assert employee.exceptAll(ours).isEmpty() and ours.exceptAll(employee).isEmpty()
    for (kind,) in both.select("discount_type").distinct().collect():
        one = ledger.purchase_ledgers_by_discount_type(spark, tables, [kind])
        assert one.count() == both.where(F.col("discount_type") == kind).count() > 0
