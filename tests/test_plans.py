"""Plan shape: no Python evaluation, no cartesian products, filters reach the scan."""

import pytest
from pyspark.sql import functions as F

from tallyhall.operators import address as ops_address
from tallyhall.operators import ledger as ops_ledger
from tallyhall.plans import address, benefits, ledger
from tests.conftest import data_dir

REPORTS = [
    (address, "match_addresses_to_gazetteer"), (address, "pending_address_rows"),
    (address, "parse_lookup_responses"), (address, "address_lookup_requests"),
    (benefits, "monthly_usage"), (benefits, "usage_by_group"), (benefits, "unmapped_channel_usage"),
    (ledger, "build_ledger_rows"), (ledger, "net_of_claims"), (ledger, "claim_totals"),
    (ledger, "ledger_excluded_lines"),
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("mod, name", REPORTS)
def test_no_python_or_cartesian(spark, mod, name):
    text = plan_text(getattr(mod, name)(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in text, f"{name} plans {node}"


def test_window_bound_is_pushed_to_scan(spark):
    df = benefits.monthly_usage(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(used_at), GreaterThan(used_at," in text
    assert "ReadSchema: struct<employee_id:string,channel:string,used_at:timestamp_ntz," in text
    assert "reg_at" not in text    # the posting time is pruned from the scan


def test_ledger_does_not_shuffle_order_lines(spark):
    df = ledger.net_of_claims(spark, data_dir("sf0.001"))
    assert "Exchange" not in plan_text(df)


def test_many_discount_groups_do_not_shuffle_order_lines(spark):
    from tallyhall.plans import load

    orders, cmap = load(spark, data_dir("sf0.001"), "shop_order", "channel_map")
    groups = spark.range(3000).selectExpr("int(id) as group_id", "1 as plan_id", "'g' as name",
                                          "array('C1') as entity_ids", "array(int(id)) as brand_group_ids")
    brands = spark.range(3000).selectExpr("int(id) as brand_group_id", "'b' as name", "10 as discount_ratio",
                                          "array(int(id), int(id) + 1) as brand_ids")
    text = plan_text(ops_ledger.build_ledger_rows(orders, cmap, groups, brands))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    assert "Exchange" not in text.replace("BroadcastExchange", "")


def test_popular_address_is_split_over_tasks(spark):
    """A third of the rows share one address."""
    hot = "서울특별시 세종대로 110"
    n = 30_000
    rows = spark.range(0, n, 1, 4).select(
        F.col("id").alias("address_id"),
        F.when(F.col("id") % 3 == 0, F.lit(hot))
        .otherwise(F.concat(F.lit("서울특별시 테스트로 "), F.col("id").cast("string"))).alias("address"))
    registry = spark.createDataFrame(
        [("서울특별시", "세종대로", "110", "0", 1, "HOT", "road", "04524", "d")],
        "province string, road string, main_no string, sub_no string, candidate_rank int, building_code string, "
        "road_address string, zip_code string, district string")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        out = ops_address.resolve_rows(rows, registry)
        found = out.collect()
        text = plan_text(out)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert len({r.address_id for r in found}) == len(found) == n
    assert sum(r.matched for r in found) == sum(r.building_code == "HOT" for r in found) == n // 3
    assert "skew=true" in text


def test_a_small_batch_does_not_shuffle_the_results_table(spark):
    from tallyhall.operators.tables import done_among
    from tallyhall.sources.tables import written

    results = written(spark.range(300_000).withColumnRenamed("id", "address_id"), "results")
    batch = written(spark.range(5).withColumnRenamed("id", "address_id"), "batch")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")  # the results are larger
    try:
        found = done_among(results, batch, ["address_id"])
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert found.count() == 5
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    join = plan.index("BroadcastHashJoin")
    assert "LeftSemi" in plan and "SortMergeJoin" not in plan and "Exchange hashpartitioning" not in plan[:join]


def test_postings_reach_their_groups_without_a_shuffle(spark):
    from tallyhall.operators.benefits import group_postings
    from tallyhall.plans import load

    tables = load(spark, data_dir("sf0.001"), "benefit_usage", "channel_map", "brand_group", "employee", "discount_group")
    assert "Exchange hashpartitioning" not in plan_text(group_postings(*tables))
