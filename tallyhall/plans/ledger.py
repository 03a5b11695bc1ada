"""Employee purchase ledger jobs and reports.

The ledger is rebuilt in full on every run from the employee-shop orders: one
row per order line, employee discount, legacy channel and rate chain, net of
cancellations and claims, stamped with the employee's member segments.  The
segment stamp happens before the single write, so the rebuilt ledger is
published in one step.  A reload resets settlements, unless it is asked to keep them.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.functions.dates import month_label
from tallyhall.operators import ledger as ops
from tallyhall.operators.benefits import usage_amount
from tallyhall.plans import load, open_store
from tallyhall.sources.store import SnapshotStore

log = logging.getLogger(__name__)

LEDGER_SOURCES = ("shop_order", "channel_map", "discount_group", "brand_group")


def _ledger_rows(spark: SparkSession, tables_dir: str, keep_ids: bool = False,
                 discount_types: Sequence[str] | None = (ops.EMPLOYEE_DISCOUNT,)) -> DataFrame:
    orders, cmap, dgroup, bgroup = load(spark, tables_dir, *LEDGER_SOURCES)
    return ops.build_ledger_rows(orders, cmap, dgroup, bgroup, keep_ids, discount_types)


def stamped_ledger(spark: SparkSession, tables_dir: str, keep_ids: bool = False,
                   discount_types: Sequence[str] | None = (ops.EMPLOYEE_DISCOUNT,)) -> DataFrame:
    """The rebuilt ledger with segments; fails if member values are ambiguous."""
    (employee,) = load(spark, tables_dir, "employee")
    ops.check_unique_members(employee)
    return ops.stamp_segments(_ledger_rows(spark, tables_dir, keep_ids, discount_types), employee)


# =============================================================== order views
def employee_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders placed by an identified employee."""
    (orders,) = load(spark, tables_dir, "shop_order")
    return ops.employee_orders(orders).select("order_id", "order_no", "employee_id")


def employee_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee orders joined to date, lines and line discounts."""
    (orders,) = load(spark, tables_dir, "shop_order")
    return ops.employee_order_lines(orders)


def net_quantity_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines with a positive net quantity."""
    (orders,) = load(spark, tables_dir, "shop_order")
    return ops.net_quantity_lines(orders)


def attach_discount_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee line discounts with the ratio of each rate chain they reach."""
    orders, dgroup, bgroup = load(spark, tables_dir, "shop_order", "discount_group",
                                  "brand_group")
    return ops.attach_discount_rate(orders, dgroup, bgroup)


def claim_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claimed paid price per order line named by a claim."""
    (orders,) = load(spark, tables_dir, "shop_order")
    return ops.claim_totals(orders)


def net_of_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order line's paid price net of its claims."""
    (orders,) = load(spark, tables_dir, "shop_order")
    return ops.net_of_claims(orders)


def unit_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discount and paid price per ordered unit of every employee line discount."""
    (orders,) = load(spark, tables_dir, "shop_order")
    return ops.unit_prices(orders)


def orphan_claim_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim lines naming a line that is not in the claimed order."""
    (orders,) = load(spark, tables_dir, "shop_order")
    return ops.orphan_claim_lines(orders)


# =============================================================== ledger views
def build_ledger_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows before the member segments are stamped."""
    return _ledger_rows(spark, tables_dir)


def stamp_member_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows with member segments of their employee."""
    return stamped_ledger(spark, tables_dir)


def duplicate_member_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees whose member records conflict."""
    (employee,) = load(spark, tables_dir, "employee")
    return ops.conflicting_members(employee)


def ledger_fanout_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines that appear more than once in the ledger, and why."""
    rows = _ledger_rows(spark, tables_dir, keep_ids=True)
    return (rows.groupBy("order_id", "line_id")
            .agg(F.count(F.lit(1)).alias("ledger_rows"),
                 F.count_distinct("chnn_no").alias("channels"),
                 F.count_distinct("member_rate").alias("rates"))
            .where(F.col("ledger_rows") >= 2))


def negative_ledger_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows whose total after claims is negative."""
    return stamped_ledger(spark, tables_dir).where(F.col("total_price") < 0)


def ledger_monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger totals per employee and month, for settlement."""
    ledger = stamped_ledger(spark, tables_dir)
    return (ledger.groupBy("employee_number", month_label("use_dt").alias("use_month"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum("goods_cnt").cast("bigint").alias("goods"),
                 F.sum("total_price").cast("decimal(38,0)").alias("total")))


def ledger_excluded_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of employee orders that give no ledger row, with the reason."""
    orders, cmap, dgroup, bgroup = load(spark, tables_dir, *LEDGER_SOURCES)
    return ops.excluded_lines(orders, cmap, dgroup, bgroup)


def ledger_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a ledger rebuild reads and writes, for the run log."""
    (orders,) = load(spark, tables_dir, "shop_order")
    kept = ops.employee_orders(orders).agg(F.count(F.lit(1)).alias("value")) \
        .select(F.lit("orders").alias("metric"), "value")
    ledger = stamped_ledger(spark, tables_dir, keep_ids=True)
    stats = ledger.agg(
        F.count(F.lit(1)).alias("ledger_rows"),
        F.count_distinct(F.struct("ord_no", "pod_seq", "goods_no")).alias("distinct_lines"),
        F.count_if("has_claim").alias("with_claims"),
        F.count_if(F.col("segment1").isNull() & F.col("segment2").isNull())
        .alias("without_segment"))
    names = ("ledger_rows", "distinct_lines", "with_claims", "without_segment")
    rest = stats.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("metric"), F.col(n).cast("bigint").alias("value"))
        for n in names])))
    return kept.unionByName(rest)


def combined_benefit_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discount usage per employee, month and channel, from the usage history and the ledger together."""
    (usage,) = load(spark, tables_dir, "benefit_usage")
    money = "decimal(38,4)"
    history = usage.select("employee_id", month_label("used_at").alias("use_month"), "channel",
                           usage_amount().cast("decimal(38,0)").alias("history"), F.lit(None).cast(money).alias("ledger"))
    bought = _ledger_rows(spark, tables_dir).select(
        F.col("employee_number").alias("employee_id"), month_label("use_dt").alias("use_month"),
        F.col("chnn_no").alias("channel"), F.lit(None).cast("decimal(38,0)").alias("history"),
        (F.col("member_price") * F.col("goods_cnt")).cast(money).alias("ledger"))
    sums = history.unionByName(bought).groupBy("employee_id", "use_month", "channel").agg(
        F.sum("history").cast("decimal(38,0)").alias("history_amount"), F.sum("ledger").cast(money).alias("ledger_amount"))
    both = F.coalesce("history_amount", F.lit(0)).cast(money) + F.coalesce("ledger_amount", F.lit(0)).cast(money)
    found = F.col("history_amount").isNotNull() | F.col("ledger_amount").isNotNull()
    return sums.withColumn("total", F.when(found, both).cast(money))


# =============================================================== job
def sync_ledger_job(store: SnapshotStore, orders: DataFrame, channel_map: DataFrame,
                    discount_group: DataFrame, brand_group: DataFrame, employee: DataFrame,
                    job: str = "sync_purchase_ledger", keep_settled: bool = False) -> tuple[str, dict]:
    """Rebuild the whole ledger and publish it as one new version.

    Fails before writing anything if an employee has two different member
    values.  The row count is observed during the write.  No row is settled after it;
    with ``keep_settled`` those that are in the present ledger stay so.
    """
    ops.check_unique_members(employee)
    before = store.folders("purchase_ledger")
    ledger = ops.stamp_segments(ops.build_ledger_rows(orders, channel_map, discount_group, brand_group), employee)
    if keep_settled:
        ledger = ops.keep_settlements(ledger, store.read("purchase_ledger"))
    result = store.replace({"purchase_ledger": ledger}, job=job, based_on={"purchase_ledger": before},
                           observe={"purchase_ledger": {"rows": F.count(F.lit(1))}})
    log.info("%s: %s", job, result["metrics"])
    return result["folders"]["purchase_ledger"], result["metrics"]


def settle_month_job(store: SnapshotStore, month: dt.date, settle_date: dt.datetime,
                     job: str = "settle_ledger_month") -> str:
    """Mark one month's rows of the written ledger as settled, as a new version; returns its folder."""
    before = store.folders("purchase_ledger")
    settled = ops.settle_month(store.read("purchase_ledger"), month, settle_date)
    return store.replace({"purchase_ledger": settled}, job=job,
                         based_on={"purchase_ledger": before})["folders"]["purchase_ledger"]


def settle_ledger_month(spark: SparkSession, tables_dir: str, month: dt.date = dt.date(2024, 10, 1),
                        settle_date: dt.datetime = dt.datetime(2024, 10, 25)) -> DataFrame:
    """Settle a month of the ledger as it stood on the settle date, then reload the ledger from all orders.

    Orders placed since then are not settled, also if they fall into the month.
    """
    store = open_store(spark, "settle_ledger_month", tables_dir, empty=["purchase_ledger"])
    orders, *dims = load(spark, tables_dir, *LEDGER_SOURCES, "employee")
    sync_ledger_job(store, orders.where(F.col("ordered_at") < F.lit(settle_date)), *dims)
    settle_month_job(store, month, settle_date)
    sync_ledger_job(store, orders, *dims, keep_settled=True)
    return store.read("purchase_ledger")


def settlement_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What claims filed after a month was settled change in its totals, per order and channel.

    Each month is settled on the first day of the next.  Only orders with later claims can differ, so only these are
    rated, once with all their claims and once with those in time.
    """
    orders, *dims = load(spark, tables_dir, *LEDGER_SOURCES)
    late = ops.with_late_claims(orders)
    rates = ops.rate_table(*dims[1:])
    key = ["use_month", "mst_ord_no", "chnn_no"]

    def totals(rows: DataFrame, name: str) -> DataFrame:
        ledger = ops.build_ledger_rows(rows, *dims, rates=rates).where(F.col("use_dt").isNotNull())
        return ledger.withColumn("use_month", month_label("use_dt")).groupBy(*key).agg(
            F.sum("total_price").cast(ops.DEC38).alias(name))

    settled, current = F.col("settled_total"), F.col("current_total")
    both = totals(ops.without_late_claims(late), "settled_total").join(totals(late, "current_total"), key)
    return both.where(~settled.eqNullSafe(current)).select(
        *key, settled, current, (current - settled).cast(ops.DEC38).alias("correction"))


def purchase_ledgers_by_discount_type(spark: SparkSession, tables_dir: str,
                                      discount_types: Sequence[str] | None = None) -> DataFrame:
    """The purchase ledger of each discount type (None: of all types in the orders)."""
    ledger = stamped_ledger(spark, tables_dir, keep_ids=True, discount_types=discount_types)
    return ledger.select("discount_type", *ops.LEDGER_COLUMNS)


def sync_purchase_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the purchase ledger and return it as written."""
    store = open_store(spark, "sync_purchase_ledger", tables_dir, empty=["purchase_ledger"])
    orders, cmap, dgroup, bgroup, employee = load(spark, tables_dir, *LEDGER_SOURCES,
                                                  "employee")
    folder, _ = sync_ledger_job(store, orders, cmap, dgroup, bgroup, employee)
    return store.read_folder("purchase_ledger", folder)


def ledger_channel_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows, goods and totals per legacy channel and month, for settlement by channel."""
    ledger = stamped_ledger(spark, tables_dir)
    return (ledger.groupBy("chnn_no", month_label("use_dt").alias("use_month"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum("goods_cnt").cast("bigint").alias("goods"),
                 F.sum("total_price").cast("decimal(38,0)").alias("total")))
