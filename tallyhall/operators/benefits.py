"""Employee discount usage: monthly sums and re-keying to discount groups.

Usage history is the largest table and has a hot key (a pooled account with a
large share of all rows).  Every step therefore aggregates usage to
(employee, month, channel) first, with map-side partial aggregation, and only
the aggregated staging rows meet the entitlement dimensions.  Those
dimensions (channel crosswalk, brand groups, discount groups, employees) are
small tables; Spark broadcasts them when their measured size is under the
broadcast threshold and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.functions.dates import month_first_day, month_label
from tallyhall.sources.sql import parameterized_query

STAGING_KEY = ["employee_id", "use_month", "channel"]
GROUP_KEY = ["employee_id", "group_id", "use_date"]
MANY_POSTINGS = 1_000_000  # of one employee, group and month in one batch
TO_BRAND = "N"      # crosswalk direction: sales channel -> brand
TO_CHANNEL = "R"    # crosswalk direction: brand -> legacy channel


def ts_literal(value: dt.datetime | str) -> Column:
    """A zone-less timestamp literal, folded by Catalyst into scan filters."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def usage_amount() -> Column:
    """member_price * quantity; null when either is null."""
    return F.col("member_price") * F.col("quantity")


def sum_amount(c: Column) -> Column:
    """Decimal sum that skips nulls and is null when every input is null."""
    return F.sum(c).cast("decimal(38,0)")


def usage_since(usage: DataFrame, start: dt.datetime | str, inclusive: bool = False,
                channels: Sequence[str] | None = None) -> DataFrame:
    """Usage rows after ``start`` (at or after it when ``inclusive``).

    The default is strict, so usage at exactly midnight on the start day is
    left out, as the nightly job has always done.  ``channels`` restricts to
    exact channel codes.
    """
    bound = ts_literal(start)
    used = F.col("used_at")
    rows = usage.where(used >= bound if inclusive else used > bound)
    if channels is not None:
        rows = rows.where(F.col("channel").isin(list(channels)))
    return rows


def monthly_sums(rows: DataFrame) -> DataFrame:
    """Sum of price x quantity per (employee_id, use_month, channel), keys as stored."""
    return (rows.groupBy("employee_id", month_label("used_at").alias("use_month"), "channel")
            .agg(sum_amount(usage_amount()).alias("amount"))
            .select(*STAGING_KEY, "amount"))


def monthly_usage(usage: DataFrame, start: dt.datetime | str, inclusive: bool = False,
                  channels: Sequence[str] | None = None) -> DataFrame:
    """Staging rows: monthly usage sums since ``start``."""
    return monthly_sums(usage_since(usage, start, inclusive, channels))


# ---------------------------------------------------------------- dimensions
def channel_brands(channel_map: DataFrame, direction: str = TO_BRAND) -> DataFrame:
    """Crosswalk rows of one direction (exact code), repeats kept."""
    return (channel_map.where(F.col("direction") == direction)
            .select("channel", "brand_id"))


def brand_members(brand_group: DataFrame) -> DataFrame:
    """(brand_group_id, brand_id, discount_ratio), one row per listed brand occurrence."""
    return brand_group.select("brand_group_id", "discount_ratio",
                              F.explode("brand_ids").alias("brand_id"))


def group_brand_groups(discount_group: DataFrame) -> DataFrame:
    """(group_id, brand_group_id), one row per listed occurrence."""
    return discount_group.select("group_id", F.explode("brand_group_ids").alias("brand_group_id"))


def group_entities(discount_group: DataFrame) -> DataFrame:
    """(group_id, plan_id, entity_id), one row per listed legal entity occurrence."""
    return discount_group.select("group_id", "plan_id", F.explode("entity_ids").alias("entity_id"))


def employee_discount_groups(employee: DataFrame, discount_group: DataFrame) -> DataFrame:
    """Discount groups each employee row reaches through its legal entity."""
    return (employee.select("employee_id", "entity_id")
            .join(group_entities(discount_group), "entity_id")
            .select("employee_id", "entity_id", "group_id", "plan_id"))


def brand_discount_groups(brand_group: DataFrame, discount_group: DataFrame) -> DataFrame:
    """Discount groups covering each brand through its brand groups."""
    return (brand_members(brand_group).join(group_brand_groups(discount_group), "brand_group_id")
            .select("brand_id", "brand_group_id", "group_id", "discount_ratio"))


def channels_to_brands(usage: DataFrame, channel_map: DataFrame) -> DataFrame:
    """Brands of each channel that occurs in usage; unmapped channels drop."""
    used = usage.select("channel").where(F.col("channel").isNotNull()).distinct()
    return used.join(channel_brands(channel_map), "channel").select("channel", "brand_id")


# ---------------------------------------------------------------- entitlement
def entitled_usage(staging: DataFrame, channel_map: DataFrame, brand_group: DataFrame,
                   employee: DataFrame, discount_group: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Every entitlement path of every staging row, one row per path, with the staging columns in ``also``.

    A path is channel -> brand -> brand group on one side and employee ->
    legal entity -> discount group on the other, and both must reach the same
    (discount group, brand group).  Nothing is de-duplicated: usage with two
    paths to one group counts twice, as in the established roll-up.
    """
    brand_side = (channel_brands(channel_map)
                  .join(brand_members(brand_group).drop("discount_ratio"), "brand_id"))
    group_side = group_entities(discount_group).join(group_brand_groups(discount_group),
                                                     "group_id")
    return (staging
            .join(brand_side, "channel")
            .join(employee.select("employee_id", "entity_id"), "employee_id")
            .join(group_side, ["entity_id", "brand_group_id"])
            .select("employee_id", "channel", "use_month", "amount", "brand_id",
                    "brand_group_id", "entity_id", "group_id", *also))


def usage_by_group(entitled: DataFrame) -> DataFrame:
    """Group rows: summed path amounts per (employee_id, group_id, use_date)."""
    return (entitled.groupBy("employee_id", "group_id", "use_month")
            .agg(sum_amount(F.col("amount")).alias("amount"))
            .select("employee_id", "group_id", month_first_day("use_month").alias("use_date"),
                    "amount"))


def double_counted(entitled: DataFrame) -> DataFrame:
    """Staging rows that reach one group by two or more paths."""
    return (entitled.groupBy(*STAGING_KEY, "group_id").agg(F.count(F.lit(1)).alias("paths"))
            .where(F.col("paths") >= 2)
            .select("employee_id", "use_month", "channel", "group_id", "paths"))


def channel_reach(channel_map: DataFrame, brand_group: DataFrame) -> DataFrame:
    """Per crosswalk channel: the brand groups its brands belong to (maybe none)."""
    return (channel_brands(channel_map)
            .join(brand_members(brand_group).select("brand_id", "brand_group_id"), "brand_id",
                  "left")
            .groupBy("channel").agg(F.collect_set("brand_group_id").alias("channel_groups")))


def employee_reach(employee: DataFrame, discount_group: DataFrame) -> DataFrame:
    """Per employee: whether any discount group lists one of its entities, and the
    brand groups those discount groups cover."""
    groups = group_entities(discount_group).join(group_brand_groups(discount_group),
                                                 "group_id", "left")
    return (employee.select("employee_id", "entity_id")
            .join(groups.select("entity_id", "group_id", "brand_group_id"), "entity_id", "left")
            .groupBy("employee_id")
            .agg(F.max(F.col("group_id").isNotNull()).alias("has_group"),
                 F.collect_set("brand_group_id").alias("employee_groups")))


def unmapped_usage(staging: DataFrame, channel_map: DataFrame, brand_group: DataFrame,
                   employee: DataFrame, discount_group: DataFrame) -> DataFrame:
    """Staging rows with no entitlement path and the first link that is missing.

    Links are checked in order: 'channel' (no crosswalk row), 'brand' (no
    brand group holds a mapped brand), 'employee' (no employee row), 'entity'
    (no discount group lists the employee's entity), 'group' (those groups
    cover none of the reached brand groups).

    A path exists exactly when the brand groups reached from the channel and
    those covered by the employee's discount groups overlap, which depends on
    (employee, channel) alone.  Each staging row is therefore joined once to
    a per-channel and a per-employee table built from the dimensions; usage
    is aggregated once and never joined back to itself.
    """
    channels = channel_reach(channel_map, brand_group)
    staff = employee_reach(employee, discount_group)
    flagged = staging.join(channels, "channel", "left").join(staff, "employee_id", "left")
    has_path = F.coalesce(F.arrays_overlap("channel_groups", "employee_groups"), F.lit(False))
    reason = (F.when(F.col("channel_groups").isNull(), F.lit("channel"))
              .when(F.size("channel_groups") == 0, F.lit("brand"))
              .when(F.col("has_group").isNull(), F.lit("employee"))
              .when(~F.col("has_group"), F.lit("entity"))
              .otherwise(F.lit("group")))
    return (flagged.where(~has_path)
            .select(*STAGING_KEY, "amount", reason.alias("reason")))


def _code(column: str) -> Column:
    """A code without letter case and trailing spaces."""
    return F.lower(F.rtrim(F.col(column)))


def miscoded_usage(missed: DataFrame, channel_map: DataFrame, brand_group: DataFrame, employee: DataFrame,
                   discount_group: DataFrame) -> DataFrame:
    """The groups that staging rows without a path reach when codes compare without case and trailing spaces.

    One row per staging row, employee as the register writes it, and group, with the amount of all such paths.
    """
    brands = (channel_map.where(_code("direction") == TO_BRAND.lower())
              .select(_code("channel").alias("channel_code"), "brand_id")
              .join(brand_members(brand_group).select("brand_id", "brand_group_id"), "brand_id"))
    staff = employee.select(F.col("employee_id").alias("master_employee_id"), _code("employee_id").alias("employee_code"),
                            _code("entity_id").alias("entity_code"))
    groups = (group_entities(discount_group).select("group_id", _code("entity_id").alias("entity_code"))
              .join(group_brand_groups(discount_group), "group_id"))
    rows = missed.withColumns({"channel_code": _code("channel"), "employee_code": _code("employee_id")})
    return (rows.join(brands, "channel_code").join(staff, "employee_code").join(groups, ["entity_code", "brand_group_id"])
            .groupBy(*STAGING_KEY, "master_employee_id", "group_id").agg(sum_amount(F.col("amount")).alias("amount")))


# ---------------------------------------------------------------- calendar views
def month_buckets(usage: DataFrame) -> DataFrame:
    """Usage rows per calendar month with the month's label and first day."""
    return (usage.groupBy(month_label("used_at").alias("use_month"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("use_month", month_first_day("use_month").alias("use_date"), "rows"))


def window_starts(usage: DataFrame) -> DataFrame:
    """For every usage day as a run date: the 1- and 2-month recompute starts."""
    days = (usage.where(F.col("used_at").isNotNull())
            .select(F.to_date("used_at").alias("as_of")).distinct())
    start1 = F.trunc(F.add_months("as_of", -1), "month")
    start2 = F.trunc(F.add_months("as_of", -2), "month")
    return days.select("as_of", start1.alias("start1"),
                       F.date_format(start1, "yyyy-MM").alias("label1"),
                       F.date_format(start2, "yyyyMMdd").alias("start2"))


def missed_by_window(usage: DataFrame, run_day: int = 15) -> DataFrame:
    """Usage that monthly runs never count, by month and kind.

    Runs happen at 00:00 on day ``run_day`` of every month and count usage
    strictly after the first of the previous month, so the last run covering
    month m is on day ``run_day`` of month m+1.  'boundary' rows fall exactly
    on a month's first midnight; 'late' rows were posted after that last run.
    """
    used = F.col("used_at")
    first_day = F.trunc(F.to_date(used), "month")
    last_run = F.date_add(F.add_months(first_day, 1), run_day - 1).cast("timestamp_ntz")
    kind = (F.when(used == first_day.cast("timestamp_ntz"), F.lit("boundary"))
            .when(F.col("reg_at") > last_run, F.lit("late")))
    return (usage.where(used.isNotNull()).withColumn("kind", kind).where(F.col("kind").isNotNull())
            .groupBy(month_label("used_at").alias("use_month"), "kind")
            .agg(F.count(F.lit(1)).alias("rows"), sum_amount(usage_amount()).alias("amount")))


def monthly_active_employees(usage: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct employees per month (HyperLogLog sketch), exact row counts.

    Partial sketches merge map-side, so no employee list is ever shuffled;
    ``lg_k`` 14 keeps the relative standard error under 1%, and the sketch
    counts small months almost exactly.
    """
    return (usage.where(F.col("used_at").isNotNull())
            .groupBy(month_label("used_at").alias("use_month"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("employee_id", lg_k)).alias("employees"),
                 F.count(F.lit(1)).alias("rows")))


# Row counts by month and channel for one exact employee code.
USAGE_COUNTS = """
SELECT date_format(used_at, 'yyyy-MM') AS use_month, channel, count(*) AS rows
FROM usage_history WHERE employee_id = :employee GROUP BY ALL"""


def usage_counts(usage: DataFrame, employee_id: str) -> DataFrame:
    """Row counts by month and channel for one exact employee code, which is bound as a value."""
    return parameterized_query(usage.sparkSession, USAGE_COUNTS, {"employee": employee_id}, {"usage_history": usage})


def double_postings(usage: DataFrame) -> DataFrame:
    """Monthly sums that rows posted twice inflate, with the sum that counts every posting once."""
    posting = usage.groupBy(*usage.columns).agg(F.count(F.lit(1)).alias("n"))
    amount = usage_amount().cast("decimal(38,0)")
    return (posting.groupBy("employee_id", month_label("used_at").alias("use_month"), "channel")
            .agg(F.sum(F.col("n") - 1).alias("extra_rows"),
                 F.sum((amount * F.col("n")).cast("decimal(38,0)")).cast("decimal(38,0)").alias("posted"),
                 F.sum(amount).cast("decimal(38,0)").alias("corrected"))
            .where(F.col("extra_rows") > 0))


def group_limits(discount_group: DataFrame, discount_plan: DataFrame) -> DataFrame:
    """``group_id``, ``plan_id`` and ``monthly_limit`` of groups with a known plan; the limit may be null."""
    return discount_group.select("group_id", "plan_id").distinct().join(
        discount_plan.select(F.col("plan_id").cast("int").alias("plan_id"), "monthly_limit"), "plan_id")


def limits_left(entitled: DataFrame, limits: DataFrame, history: DataFrame, shop: DataFrame) -> DataFrame:
    """What is left of the monthly limit of each (``employee_id``, ``group_id``) in ``entitled``.

    ``history`` and ``shop`` have at most one row for each, with ``history_used`` and ``shop_used``; no row or null counts as 0.
    """
    key, money = ["employee_id", "group_id"], "decimal(38,4)"
    rows = (entitled.select(*key).distinct().join(limits.where(F.col("monthly_limit").isNotNull()), "group_id")
            .join(history, key, "left").join(shop, key, "left"))
    used = {"history_used": "decimal(38,0)", "shop_used": money}
    rows = rows.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast(t) for c, t in used.items()})
    left = F.col("monthly_limit").cast(money) - F.col("history_used").cast(money) - F.col("shop_used")
    return rows.select(*key, "monthly_limit", *used, left.cast(money).alias("remaining"))


def over_limit(group_usage: DataFrame, discount_group: DataFrame, discount_plan: DataFrame) -> DataFrame:
    """Group usage rows above the monthly limit of the group's plan."""
    return (group_usage.join(group_limits(discount_group, discount_plan), "group_id").where(F.col("amount") > F.col("monthly_limit"))
            .select("employee_id", "group_id", "use_date", "plan_id", "amount", "monthly_limit",
                    (F.col("amount") - F.col("monthly_limit")).cast("decimal(38,0)").alias("excess")))


def group_postings(usage: DataFrame, channel_map: DataFrame, brand_group: DataFrame, employee: DataFrame,
                   discount_group: DataFrame) -> DataFrame:
    """What each usage row posts to (``employee_id``, ``group_id``, ``use_date``) at its ``reg_at``, one row per path."""
    posted = (usage.where(F.col("used_at").isNotNull() & usage_amount().isNotNull())
              .select("employee_id", "channel", month_label("used_at").alias("use_month"), "reg_at",
                      usage_amount().cast("decimal(38,0)").alias("amount")))
    paths = entitled_usage(posted, channel_map, brand_group, employee, discount_group, also=["reg_at"])
    return paths.select("employee_id", "group_id", month_first_day("use_month").alias("use_date"), "reg_at", "amount")


def _running_sums(postings: DataFrame) -> DataFrame:
    """The postings with ``so_far``, the sum of their employee, group and month up to and with their moment."""
    return postings.withColumn("so_far", F.sum("amount").over(Window.partitionBy(*GROUP_KEY).orderBy("reg_at")))


def _running_sums_by_hour(postings: DataFrame) -> DataFrame:
    """As :func:`_running_sums`, but taken within each hour, on top of those of the hours before it.

    The postings of one employee, group and month thus spread over tasks.
    """
    timed = postings.withColumn("hour", F.date_trunc("hour", "reg_at"))
    past = Window.partitionBy(*GROUP_KEY).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (timed.groupBy(*GROUP_KEY, "hour").agg(sum_amount(F.col("amount")).alias("hourly"))
             .select(*GROUP_KEY, "hour", F.coalesce(F.sum("hourly").over(past), F.lit(0)).alias("start")))
    in_hour = F.sum("amount").over(Window.partitionBy(*GROUP_KEY, "hour").orderBy("reg_at"))
    return (timed.withColumn("in_hour", in_hour).join(hours, [*GROUP_KEY, "hour"])
            .select(*postings.columns, (F.col("start") + F.col("in_hour")).alias("so_far")))


def limit_crossings(postings: DataFrame, before: DataFrame, limits: DataFrame, many: int = MANY_POSTINGS) -> DataFrame:
    """Add new ``postings`` to the sums of earlier ones and find the moments at which sums first pass a limit.

    ``before`` has rows that this function returned for earlier postings.  Returns one row per
    employee, group and month among the new ones, with what they ``added``.  The other columns are null, or tell
    when the sum went over the group's limit for the first time ever, and the sum at that moment.

    Postings are shuffled once, by employee, group and month.  Where one of these has over ``many``, as a pooled
    account may, its postings spread over tasks by the hour.
    """
    keys = postings.groupBy(*GROUP_KEY).agg(F.count("*").alias("n"))
    # Postings from files are few next to all earlier rows, which are then only scanned.
    earlier = (before.join(keys.select(*GROUP_KEY), GROUP_KEY, "left_semi").groupBy(*GROUP_KEY)
               .agg(sum_amount(F.col("added")).alias("already"), F.count("over_at").alias("alerts")))
    # Few can have so many postings.
    large = F.broadcast(keys.where(F.col("n") > many).select(*GROUP_KEY))

    def crossings(rows: DataFrame) -> DataFrame:
        rows = (rows.join(earlier, GROUP_KEY, "left").join(limits, "group_id").withColumn(
            "so_far", (F.coalesce("already", F.lit(0)) + F.col("so_far")).cast("decimal(38,0)")))
        over = (F.col("so_far") > F.col("monthly_limit")) & (F.coalesce("alerts", F.lit(0)) == 0)
        first = F.min(F.when(over, F.struct("reg_at", "so_far", "monthly_limit")))
        return rows.groupBy(*GROUP_KEY).agg(sum_amount(F.col("amount")).alias("added"), first.alias("first"))

    found = crossings(_running_sums(postings.join(large, GROUP_KEY, "left_anti"))).unionByName(
        crossings(_running_sums_by_hour(postings.join(large, GROUP_KEY, "left_semi"))))
    return found.select(*GROUP_KEY, "added", F.col("first.reg_at").alias("over_at"), F.col("first.so_far").alias("amount"),
                        F.col("first.monthly_limit").alias("monthly_limit"))
