"""Employee benefit roll-up jobs and reports.

The nightly sync recomputes usage from the first day of the previous month:
it sums usage per employee, month and channel into the staging table, then
re-keys the staging rows to discount groups through the brand and entitlement
paths into the group table.  Both tables keep their older months and get the
recent months replaced, and the two new versions are published together.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.functions.dates import month_label, window_bounds
from tallyhall.operators import benefits as ops
from tallyhall.operators.ledger import group_discounts
from tallyhall.plans import load, open_store
from tallyhall.sources.store import SnapshotStore

log = logging.getLogger(__name__)

# Run date used when a report is called without one: the mid-November 2024
# nightly run, whose window starts on 2024-10-01.
RUN_DATE = dt.date(2024, 11, 15)
# The pooled corporate account, the code the usage audit looks at by default.
POOLED_ACCOUNT = "CORP0001"
# Channels of the default channel-restricted roll-up.
REPORT_CHANNELS = ("101", "GR01", "freshbox", "KD7")
DIMENSIONS = ("channel_map", "brand_group", "employee", "discount_group")


def _dims(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    return load(spark, tables_dir, *DIMENSIONS)


def staging_rows(usage: DataFrame, as_of=RUN_DATE, inclusive: bool = False,
                 channels: Sequence[str] | None = None) -> DataFrame:
    """Fresh staging rows of the run on ``as_of``."""
    start, _ = window_bounds(as_of)
    return ops.monthly_usage(usage, start, inclusive, channels)


def group_rows(staging: DataFrame, dims: Sequence[DataFrame], as_of=None) -> DataFrame:
    """Group rows from staging rows (months from the run's start label, if given)."""
    if as_of is not None:
        _, label = window_bounds(as_of)
        staging = staging.where(F.col("use_month") >= label)
    return ops.usage_by_group(ops.entitled_usage(staging, *dims))


# =============================================================== reports
def monthly_usage(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Usage sums per employee, month and channel since the previous month's start."""
    (usage,) = load(spark, tables_dir, "benefit_usage")
    return staging_rows(usage, as_of)


def monthly_usage_inclusive(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """As monthly_usage, counting usage at exactly midnight on the start day."""
    (usage,) = load(spark, tables_dir, "benefit_usage")
    return staging_rows(usage, as_of, inclusive=True)


def monthly_usage_for_channels(spark: SparkSession, tables_dir: str, as_of=RUN_DATE,
                               channels: Sequence[str] = REPORT_CHANNELS) -> DataFrame:
    """As monthly_usage, for an exact list of channel codes only."""
    (usage,) = load(spark, tables_dir, "benefit_usage")
    return staging_rows(usage, as_of, channels=channels)


def entitled_usage(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Every entitlement path of every recent staging row."""
    (usage,) = load(spark, tables_dir, "benefit_usage")
    _, label = window_bounds(as_of)
    staging = staging_rows(usage, as_of).where(F.col("use_month") >= label)
    return ops.entitled_usage(staging, *_dims(spark, tables_dir))


def usage_by_group(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Recent staging usage re-keyed to discount groups."""
    (usage,) = load(spark, tables_dir, "benefit_usage")
    return group_rows(staging_rows(usage, as_of), _dims(spark, tables_dir), as_of)


def double_counted_usage(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Recent staging rows that reach one discount group by several paths."""
    return ops.double_counted(entitled_usage(spark, tables_dir, as_of))


def unmapped_channel_usage(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Recent staging rows that reach no discount group, with the missing link."""
    (usage,) = load(spark, tables_dir, "benefit_usage")
    _, label = window_bounds(as_of)
    staging = staging_rows(usage, as_of).where(F.col("use_month") >= label)
    return ops.unmapped_usage(staging, *_dims(spark, tables_dir))


def map_channels_to_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brands of every channel that occurs in usage."""
    usage, cmap = load(spark, tables_dir, "benefit_usage", "channel_map")
    return ops.channels_to_brands(usage, cmap)


def reverse_channel_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy channel codes of every brand (the ledger's direction)."""
    (cmap,) = load(spark, tables_dir, "channel_map")
    return ops.channel_brands(cmap, ops.TO_CHANNEL).select("brand_id", "channel")


def employee_discount_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discount groups every employee row reaches through its legal entity."""
    employee, dgroup = load(spark, tables_dir, "employee", "discount_group")
    return ops.employee_discount_groups(employee, dgroup)


def brand_discount_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discount groups covering every brand, with the brand group's ratio."""
    bgroup, dgroup = load(spark, tables_dir, "brand_group", "discount_group")
    return ops.brand_discount_groups(bgroup, dgroup)


def usage_counts_for_employee(spark: SparkSession, tables_dir: str,
                              employee_id: str = POOLED_ACCOUNT) -> DataFrame:
    """One employee's usage rows per month and channel over the whole history."""
    (usage,) = load(spark, tables_dir, "benefit_usage")
    return ops.usage_counts(usage, employee_id)


def approx_monthly_active_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct employees using the discount per month."""
    (usage,) = load(spark, tables_dir, "benefit_usage")
    return ops.monthly_active_employees(usage)


def usage_window_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute window starts for every usage day taken as a run date."""
    (usage,) = load(spark, tables_dir, "benefit_usage")
    return ops.window_starts(usage)


def month_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage rows per calendar month with label and first day."""
    (usage,) = load(spark, tables_dir, "benefit_usage")
    return ops.month_buckets(usage)


def usage_missed_by_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage that the monthly runs never count: boundary and late postings."""
    (usage,) = load(spark, tables_dir, "benefit_usage")
    return ops.missed_by_window(usage)


def benefit_sync_audit(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Row counts a sync run reads and writes.

    Usage from the window start on, boundary rows included, is summed once
    per staging key together with its row counts, so the read counts and the
    staging count come from one pass; the group rows are derived from the
    staging keys that have a row after the start.
    """
    (usage,) = load(spark, tables_dir, "benefit_usage")
    start, _ = window_bounds(as_of)
    bound = ops.ts_literal(start)
    used = F.col("used_at")
    after = used > bound
    per_key = (usage.where(used >= bound)
               .groupBy("employee_id", month_label("used_at").alias("use_month"), "channel")
               .agg(F.count_if(after).alias("after"), F.count_if(used == bound).alias("boundary"),
                    ops.sum_amount(F.when(after, ops.usage_amount())).alias("amount")))
    staging = per_key.where(F.col("after") > 0).select(*ops.STAGING_KEY, "amount")
    groups = group_rows(staging, _dims(spark, tables_dir))
    counts = per_key.agg(F.sum("after").alias("usage_rows"),
                         F.sum("boundary").alias("boundary_rows"),
                         F.count_if(F.col("after") > 0).alias("staging_rows"))
    metrics = ("usage_rows", "boundary_rows", "staging_rows")
    read_rows = counts.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.coalesce(F.col(m), F.lit(0)).cast("bigint")
                 .alias("value")) for m in metrics])))
    group_count = groups.agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("group_rows").alias("metric"), "value")
    return read_rows.unionByName(group_count)


def double_posting_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sums inflated by usage rows posted twice, with the corrected sum to pay back from."""
    (usage,) = load(spark, tables_dir, "benefit_usage")
    return ops.double_postings(usage)


def group_usage_against_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly group usage above the limit of the group's discount plan, over the whole history."""
    usage, groups, plans = load(spark, tables_dir, "benefit_usage", "discount_group", "discount_plan")
    staging = ops.monthly_sums(usage.where(F.col("used_at").isNotNull()))
    return ops.over_limit(group_rows(staging, _dims(spark, tables_dir)), groups, plans)


def remaining_discount_limits(spark: SparkSession, tables_dir: str, month: dt.date = dt.date(2024, 11, 1)) -> DataFrame:
    """What is left of each employee's monthly limit per discount group, after purchases recorded in the usage history and the shop."""
    usage, orders, plans = load(spark, tables_dir, "benefit_usage", "shop_order", "discount_plan")
    dims = _dims(spark, tables_dir)
    employee, groups = dims[2:]

    def in_month(when: str):
        first = month.replace(day=1)
        return (F.col(when) >= F.lit(first)) & (F.col(when) < F.lit((first + dt.timedelta(days=31)).replace(day=1)))

    history = group_rows(ops.monthly_sums(usage.where(in_month("used_at"))), dims).select(
        "employee_id", "group_id", F.col("amount").alias("history_used"))
    return ops.limits_left(ops.employee_discount_groups(employee, groups), ops.group_limits(groups, plans), history,
                           group_discounts(orders.where(in_month("dates.paid_at"))))


def recover_miscoded_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage that reaches no discount group only because codes differ in letter case or trailing spaces, with its groups."""
    (usage,) = load(spark, tables_dir, "benefit_usage")
    dims = _dims(spark, tables_dir)
    staging = ops.monthly_sums(usage.where(F.col("used_at").isNotNull()))
    return ops.miscoded_usage(ops.unmapped_usage(staging, *dims), *dims)


# =============================================================== jobs
def sync_benefit_job(store: SnapshotStore, usage: DataFrame, dims: Sequence[DataFrame],
                     as_of=RUN_DATE, job: str = "sync_benefit_usage") -> dict:
    """Rebuild the recent months of ``usage_monthly`` and ``group_usage`` in ``store``.

    1. fresh staging rows replace staging months >= the start label (written,
       not yet published);
    2. the written fresh staging rows are read back and re-keyed to groups;
    3. fresh group rows replace group rows dated on or after the start;
    4. both versions are published in one commit, with their row counts.

    Folders holding only older months are carried over unread (see
    :meth:`SnapshotStore.write_range_version`), so a nightly run writes the
    recent months, not the whole history.
    """
    start, label = window_bounds(as_of)
    staging_paths, staged_paths, staging_tags = store.write_range_version(
        "usage_monthly", staging_rows(usage, as_of), "use_month", label)
    staged = store.read_folder("usage_monthly", *staged_paths)
    group_paths, grouped_paths, group_tags = store.write_range_version(
        "group_usage", group_rows(staged, dims, as_of), "use_date", start.date())
    metrics = {"usage_monthly.fresh_rows": staged.count(), "start": label,
               "group_usage.fresh_rows": store.read_folder("group_usage", *grouped_paths).count()}
    store.publish({"usage_monthly": staging_paths, "group_usage": group_paths}, job, metrics,
                  tags={"usage_monthly": staging_tags, "group_usage": group_tags})
    log.info("%s: %s", job, metrics)
    return {"usage_monthly": staging_paths, "group_usage": group_paths, **metrics}


def sync_benefit_usage(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Run the sync against empty targets and return the fresh group rows."""
    store = open_store(spark, "sync_benefit_usage", tables_dir,
                       empty=["usage_monthly", "group_usage"])
    (usage,) = load(spark, tables_dir, "benefit_usage")
    sync_benefit_job(store, usage, _dims(spark, tables_dir), as_of)
    start, _ = window_bounds(as_of)
    return store.read("group_usage").where(F.col("use_date") >= F.lit(start.date()))


def replace_recent_job(store: SnapshotStore, table: str, fresh: DataFrame, column: str, start,
                       job: str = "replace_recent") -> list[str]:
    """Replace rows of ``table`` at or after ``start`` with ``fresh``, as one new version.

    Older rows and rows with a null ``column`` stay; periods at or after the
    start vanish even when ``fresh`` has no rows for them.  Returns the
    folders of the new version.
    """
    paths, _, tags = store.write_range_version(table, fresh, column, start)
    store.publish({table: paths}, job, tags={table: tags})
    return paths


def backfill_benefit_job(store: SnapshotStore, usage: DataFrame, dims: Sequence[DataFrame],
                         job: str = "backfill_benefit_usage") -> dict:
    """Rebuild both tables over the whole history and publish them together."""
    staging = ops.monthly_sums(usage.where(F.col("used_at").isNotNull()))
    folders = {"usage_monthly": store.write_months("usage_monthly", staging, "use_month")}
    staged = store.read_folder("usage_monthly", *folders["usage_monthly"])
    folders["group_usage"] = store.write_months("group_usage", group_rows(staged, dims), "use_date")
    metrics = {f"{name}.rows": store.read_folder(name, *paths).count() for name, paths in folders.items()}
    store.publish(folders, job, metrics)
    return {**folders, **metrics}


def backfill_benefit_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild staging and group tables over the whole history; return the group table."""
    store = open_store(spark, "backfill_benefit_usage", tables_dir,
                       empty=["usage_monthly", "group_usage"])
    (usage,) = load(spark, tables_dir, "benefit_usage")
    backfill_benefit_job(store, usage, _dims(spark, tables_dir))
    return store.read("group_usage")


def catch_up_job(store: SnapshotStore, usage: DataFrame, dims: Sequence[DataFrame], since: dt.datetime,
                 job: str = "catch_up_late_usage") -> DataFrame:
    """Bring both tables up to date with usage posted at or after ``since``, and return the group rows that changed.

    Only months that such a posting falls in are summed anew, from all their usage, so a second run changes nothing.
    Other months' folders stay.  Both tables are published in one commit.
    """
    dated = usage.where(F.col("used_at").isNotNull()).withColumn("use_month", month_label("used_at"))
    posted = dated.where(F.col("reg_at") >= ops.ts_literal(since)).select("use_month").distinct()
    months = sorted(r.use_month for r in posted.collect())  # one row for each month of the calendar at most
    before = store.read("group_usage").select("employee_id", "group_id", "use_date", F.col("amount").alias("old_amount"),
                                              F.lit(True).alias("known"))
    staging = ops.monthly_sums(dated.where(F.col("use_month").isin(months)).drop("use_month"))
    staging_paths, staged, staging_tags = store.write_months_version("usage_monthly", staging, "use_month", months)
    groups = group_rows(store.read_folder("usage_monthly", *staged), dims)
    group_paths, grouped, group_tags = store.write_months_version("group_usage", groups, "use_date", months)
    store.publish({"usage_monthly": staging_paths, "group_usage": group_paths}, job, {"months": months},
                  tags={"usage_monthly": staging_tags, "group_usage": group_tags})
    now = store.read_folder("group_usage", *grouped)
    both = now.join(before, ["employee_id", "group_id", "use_date"], "left")
    return both.where(F.col("known").isNull() | ~F.col("amount").eqNullSafe(F.col("old_amount"))).select(
        "employee_id", "group_id", "use_date", "old_amount", F.col("amount").alias("new_amount"))


def catch_up_late_usage(spark: SparkSession, tables_dir: str,
                        last_run: dt.datetime = dt.datetime(2024, 11, 15)) -> DataFrame:
    """Load both tables as they stood at the last run, catch up with all usage posted since, and list what changed."""
    store = open_store(spark, "catch_up_late_usage", tables_dir, empty=["usage_monthly", "group_usage"])
    (usage,) = load(spark, tables_dir, "benefit_usage")
    dims = _dims(spark, tables_dir)
    backfill_benefit_job(store, usage.where(F.col("reg_at") < ops.ts_literal(last_run)), dims)
    return catch_up_job(store, usage, dims, last_run)
