"""Employee purchase ledger: order lines net of cancellations and claims.

Orders are nested documents (lines with their discounts, claims with their
lines), so everything a ledger row needs from the order side lives in one
row.  Claim totals and net prices are computed inside each order with array
functions, which needs no shuffle of the order lines at all; the only joins
are to the small crosswalk and discount dimensions (broadcast by size) and to
the employee register for the segment stamp.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhall.operators.benefits import TO_CHANNEL, channel_brands
from tallyhall.operators.tables import filter_present, update_from, update_where
from tallyhall.sources.tables import written

EMPLOYEE_DISCOUNT = "GOODS_DISCOUNT_TP.EMPLOYEE"
LEDGER_COLUMNS = [
    "mst_ord_no", "employee_number", "use_dt", "chnn_no", "goods_cnt", "goods_no", "goods_nm",
    "member_price", "member_rate", "member_sell_price", "total_price", "pod_seq", "segment1",
    "segment2", "settle_fg", "settle_date", "ord_no",
]
DEC38 = "decimal(38,0)"
# What tells a ledger row from others while later claims may still change its total.
SETTLEMENT_KEY = ["mst_ord_no", "employee_number", "use_dt", "pod_seq", "goods_no", "chnn_no"]


class DuplicateMemberError(ValueError):
    """An employee has two different member records, so its segment is ambiguous."""


# ---------------------------------------------------------------- orders and lines
def employee_orders(orders: DataFrame) -> DataFrame:
    """Orders placed by an identified employee (code neither null nor blank)."""
    return filter_present(orders, "employee_id")


def _claim_lines(orders_col: str = "claims") -> Column:
    """All claim lines of an order, over all its claims."""
    return F.flatten(F.transform(
        F.coalesce(F.col(orders_col), F.array()),
        lambda c: F.coalesce(c["lines"], F.array().cast("array<struct<line_id: bigint, paid: decimal(18,0)>>"))))


def _with_claims(orders: DataFrame) -> DataFrame:
    """Lines enriched in place with ``claimed`` (0 without claims) and ``has_claim``."""
    cl = _claim_lines()

    def enrich(line: Column) -> Column:
        mine = F.filter(cl, lambda x: F.coalesce(x["line_id"] == line["line_id"], F.lit(False)))
        claimed = F.aggregate(
            mine, F.lit(0).cast(DEC38),
            lambda acc, x: (acc + F.coalesce(x["paid"], F.lit(0))).cast(DEC38))
        return (line.withField("claimed", claimed)
                .withField("has_claim", F.size(mine) > 0))

    return orders.withColumn("lines", F.transform("lines", enrich))


def order_lines(orders: DataFrame, with_claims: bool = False) -> DataFrame:
    """One row per order line, with the order's columns alongside."""
    src = _with_claims(orders) if with_claims else orders
    return src.select("order_id", "order_no", "employee_id", "dates",
                      F.inline(F.col("lines")))


def net_quantity(ordered: str | Column = "ordered", cancelled: str | Column = "cancelled") -> Column:
    """Ordered minus cancelled, a null cancelled counting as 0."""
    o = F.col(ordered) if isinstance(ordered, str) else ordered
    c = F.col(cancelled) if isinstance(cancelled, str) else cancelled
    return o - F.coalesce(c, F.lit(0))


def net_quantity_lines(orders: DataFrame) -> DataFrame:
    """Lines of all orders with something left after cancellations."""
    return (order_lines(orders)
            .select("order_id", "line_id", "ordered", "cancelled",
                    net_quantity().alias("net"))
            .where(F.col("net") > 0))


def employee_order_lines(orders: DataFrame) -> DataFrame:
    """Employee orders x lines x line discounts (any type); dated orders only."""
    lines = order_lines(employee_orders(orders).where(F.col("dates").isNotNull()))
    return lines.select(
        "order_id", F.col("dates.paid_at").alias("used_at"), "line_id", "line_seq", "goods_id",
        "ordered", "cancelled", "paid", F.inline("discounts"))


def line_discounts(orders: DataFrame, discount_type: str = EMPLOYEE_DISCOUNT) -> DataFrame:
    """Discounts of one type on the lines of all orders."""
    lines = order_lines(orders)
    return (lines.select("order_id", "line_id", "ordered", "paid", F.inline("discounts"))
            .where(F.col("discount_type") == discount_type))


def unit_price(amount: str | Column, ordered: str | Column = "ordered") -> Column:
    """amount / ordered quantity rounded half up to 4 places; null on 0 or null."""
    a = F.col(amount) if isinstance(amount, str) else amount
    o = F.col(ordered) if isinstance(ordered, str) else ordered
    return F.round(F.try_divide(a, o), 4).cast("decimal(22,4)")


def unit_prices(orders: DataFrame, discount_type: str = EMPLOYEE_DISCOUNT) -> DataFrame:
    """Discount and paid price per ordered unit of every employee line discount."""
    return line_discounts(orders, discount_type).select(
        "order_id", "line_id", unit_price("discount").alias("unit_discount"),
        unit_price("paid").alias("unit_paid"))


# ---------------------------------------------------------------- claims
def claim_totals(orders: DataFrame) -> DataFrame:
    """Claimed paid price and number of claim lines per (order, line) named by a claim.

    Computed inside each order: the distinct line ids of its claim lines,
    each with the sum (nulls skipped; null if all are null) and the count.
    """
    cl = _claim_lines()
    ids = F.array_distinct(F.transform(cl, lambda x: x["line_id"]))

    def total(i: Column) -> Column:
        mine = F.filter(cl, lambda x: x["line_id"].eqNullSafe(i))
        paid_sum = F.aggregate(
            mine, F.lit(None).cast(DEC38),
            lambda acc, x: F.when(x["paid"].isNull(), acc)
                            .when(acc.isNull(), x["paid"].cast(DEC38))
                            .otherwise((acc + x["paid"]).cast(DEC38)))
        return F.struct(i.alias("line_id"), paid_sum.alias("claimed"),
                        F.size(mine).cast("bigint").alias("claims"))

    return orders.select("order_id", F.inline(F.transform(ids, total)))


def net_of_claims(orders: DataFrame) -> DataFrame:
    """Each order line's paid price net of its claims (no claim counts as 0)."""
    lines = order_lines(orders, with_claims=True)
    return lines.select("order_id", "line_id", "paid", "claimed",
                        (F.col("paid") - F.col("claimed")).cast(DEC38).alias("total"))


def _filed_late(claim: Column) -> Column:
    """Whether a claim came once the month of the order's payment was settled, on the first day of the next one."""
    paid = F.col("dates.paid_at")
    settled = F.add_months(F.trunc(paid, "month"), 1).cast("timestamp_ntz")
    return F.coalesce(claim["claimed_at"] >= settled, F.lit(False))


def with_late_claims(orders: DataFrame) -> DataFrame:
    """Orders with a claim that was filed after their month was settled."""
    return orders.where(F.exists("claims", _filed_late))


def without_late_claims(orders: DataFrame) -> DataFrame:
    """The orders as they stood when their month was settled; cancellations carry no date and stay."""
    return orders.withColumn("claims", F.filter("claims", lambda claim: ~_filed_late(claim)))


def group_discounts(orders: DataFrame, discount_type: str = EMPLOYEE_DISCOUNT) -> DataFrame:
    """What employees saved in the shop: per employee and discount group the unit discount times the net quantity.

    Each line discount counts once, whatever its brand.
    """
    lines = order_lines(orders).withColumn("net", net_quantity()).where(F.col("net") > 0)
    saved = (unit_price("discount") * F.col("net")).cast("decimal(38,4)")
    return (lines.select("employee_id", "ordered", "net", F.inline("discounts"))
            .where(F.col("discount_type") == discount_type)
            .groupBy("employee_id", F.col("group_id").try_cast("int").alias("group_id"))
            .agg(F.sum(saved).cast("decimal(38,4)").alias("shop_used")))


def orphan_claim_lines(orders: DataFrame) -> DataFrame:
    """Claim lines naming a line id that is not a line of the claimed order."""
    claims = orders.select("order_id", "lines", F.explode("claims").alias("c"))
    rows = claims.select("order_id", "lines", F.col("c.claim_id").alias("claim_id"),
                         F.explode("c.lines").alias("cl"))
    known = F.exists("lines", lambda l: F.coalesce(l["line_id"] == F.col("cl.line_id"),
                                                   F.lit(False)))
    return rows.where(~known).select("order_id", "claim_id", F.col("cl.line_id").alias("line_id"),
                                     F.col("cl.paid").alias("paid"))


# ---------------------------------------------------------------- rates
def rate_chains(discount_group: DataFrame, brand_group: DataFrame) -> DataFrame:
    """(group_id, brand_group_id, brand_id, discount_ratio), one row per occurrence pair."""
    groups = discount_group.select("group_id", F.explode("brand_group_ids").alias("brand_group_id"))
    brands = brand_group.select("brand_group_id", "discount_ratio",
                                F.explode("brand_ids").alias("brand_id"))
    return (groups.join(brands, "brand_group_id")
            .select(F.col("group_id").cast("bigint").alias("group_id"), "brand_group_id",
                    F.col("brand_id").cast("bigint").alias("brand_id"), "discount_ratio"))


def rate_table(discount_group: DataFrame, brand_group: DataFrame) -> DataFrame:
    """The rate chains, written once.

    Spark takes the size of two joined tables for their product, and would shuffle all order
    lines to meet a small table.  It broadcasts the written one by its real size.
    """
    return written(rate_chains(discount_group, brand_group), "rate_table")


def attach_discount_rate(orders: DataFrame, discount_group: DataFrame,
                         brand_group: DataFrame,
                         discount_type: str = EMPLOYEE_DISCOUNT) -> DataFrame:
    """Employee line discounts with the ratio of every rate chain they reach."""
    disc = line_discounts(orders, discount_type)
    return (disc.join(rate_table(discount_group, brand_group), ["group_id", "brand_id"])
            .select("order_id", "line_id", "brand_id", "group_id", "brand_group_id",
                    "discount_ratio"))


# ---------------------------------------------------------------- ledger
def _legacy_channels(channel_map: DataFrame) -> DataFrame:
    return channel_brands(channel_map, TO_CHANNEL).select(
        F.col("brand_id").cast("bigint").alias("brand_id"), F.col("channel").alias("chnn_no"))


def ledger_lines(orders: DataFrame, discount_types: Sequence[str] | None = (EMPLOYEE_DISCOUNT,)) -> DataFrame:
    """Dated employee-order lines with net > 0, claims applied, one row per discount of the given types.

    None stands for every type that is not null.

    Internal columns kept for diagnostics: order_id, line_id, has_claim.
    """
    dated = employee_orders(orders).where(F.col("dates").isNotNull())
    lines = (order_lines(dated, with_claims=True)
             .withColumn("net", net_quantity())
             .where(F.col("net") > 0))
    return (lines.select("*", F.inline("discounts"))
            .where(F.col("discount_type").isNotNull() if discount_types is None
                   else F.col("discount_type").isin(*discount_types)))


def build_ledger_rows(orders: DataFrame, channel_map: DataFrame, discount_group: DataFrame,
                      brand_group: DataFrame, keep_ids: bool = False,
                      discount_types: Sequence[str] | None = (EMPLOYEE_DISCOUNT,),
                      rates: DataFrame | None = None) -> DataFrame:
    """Ledger rows before the member segments are stamped.

    One row per discount of the given types (None: of every type) x legacy channel of its brand x rate chain
    of its group and brand, so a line can repeat; nothing is de-duplicated.
    ``rates`` may pass a :func:`rate_table` made earlier.  ``keep_ids`` adds the discount type,
    the order's and the line's id, and whether the line has claims.
    """
    lines = ledger_lines(orders, discount_types)
    if rates is None:
        rates = rate_table(discount_group, brand_group)
    rows = (lines.join(_legacy_channels(channel_map), "brand_id")
            .join(rates, ["group_id", "brand_id"]))
    cols = [
        F.col("order_no").alias("mst_ord_no"),
        F.col("employee_id").alias("employee_number"),
        F.col("dates.paid_at").alias("use_dt"),
        F.col("chnn_no"),
        F.col("net").cast("int").alias("goods_cnt"),
        F.col("goods_id").alias("goods_no"),
        F.col("goods_name").alias("goods_nm"),
        unit_price("discount").alias("member_price"),
        F.col("discount_ratio").alias("member_rate"),
        unit_price("paid").alias("member_sell_price"),
        (F.col("paid") - F.col("claimed")).cast(DEC38).alias("total_price"),
        F.col("line_seq").alias("pod_seq"),
        F.lit(None).cast("string").alias("segment1"),
        F.lit(None).cast("string").alias("segment2"),
        F.lit("N").alias("settle_fg"),
        F.lit(None).cast("timestamp_ntz").alias("settle_date"),
        F.col("order_no").alias("ord_no"),
    ]
    if keep_ids:
        cols += [F.col("discount_type"), F.col("order_id"), F.col("line_id"), F.col("has_claim")]
    return rows.select(*cols)


def member_values(employee: DataFrame) -> DataFrame:
    """Distinct (employee_id, member) pairs; null members and null fields compare equal."""
    return employee.select("employee_id", "member").dropDuplicates()


def conflicting_members(employee: DataFrame) -> DataFrame:
    """Employees whose rows carry two or more different member values."""
    values = member_values(employee).groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("n_values"))
    rows = employee.groupBy("employee_id").agg(F.count(F.lit(1)).alias("n_rows"))
    return (values.where(F.col("n_values") >= 2).join(rows, "employee_id")
            .select("employee_id", "n_values", "n_rows"))


def check_unique_members(employee: DataFrame) -> None:
    """Raise :class:`DuplicateMemberError` if any employee's member value is ambiguous."""
    bad = conflicting_members(employee).select("employee_id").limit(5).collect()
    if bad:
        ids = ", ".join(repr(r.employee_id) for r in bad)
        raise DuplicateMemberError(f"employees with conflicting member records: {ids}")


def stamp_segments(ledger: DataFrame, employee: DataFrame) -> DataFrame:
    """Copy member segments onto ledger rows of a known employee.

    A matched row takes segment1 and segment2 even when they are null; rows
    without a member record keep theirs.  Run :func:`check_unique_members`
    first: with one member value per employee the join cannot fan out.
    """
    members = member_values(employee).select(
        "employee_id", F.col("member.segment1").alias("segment1"),
        F.col("member.segment2").alias("segment2"))
    return update_from(ledger, members, ["employee_number"], ["employee_id"],
                       {"segment1": "segment1", "segment2": "segment2"})


def settle_month(ledger: DataFrame, month: dt.date, settle_date: dt.datetime) -> DataFrame:
    """Mark the rows used in the month of ``month`` as settled on ``settle_date``; settled ones keep their date."""
    first = month.replace(day=1)
    following = (first + dt.timedelta(days=31)).replace(day=1)
    due = ((F.col("use_dt") >= F.lit(first)) & (F.col("use_dt") < F.lit(following))
           & ~F.col("settle_fg").eqNullSafe("Y"))
    return update_where(ledger, due, {"settle_fg": "Y", "settle_date": F.lit(settle_date).cast("timestamp_ntz")})


def keep_settlements(ledger: DataFrame, earlier: DataFrame) -> DataFrame:
    """Copy the settlements of an ``earlier`` ledger onto a rebuilt one."""
    settled = (earlier.where(F.col("settle_fg") == "Y").groupBy(*SETTLEMENT_KEY)
               .agg(F.max("settle_date").alias("__date"))
               .withColumnsRenamed({k: f"__{k}" for k in SETTLEMENT_KEY}).withColumn("__settled", F.lit(True)))
    same = reduce(Column.__and__, [ledger[k].eqNullSafe(settled[f"__{k}"]) for k in SETTLEMENT_KEY])
    new = {"settle_fg": F.lit("Y"), "settle_date": F.col("__date")}
    return ledger.join(settled, same, "left").select(*[
        F.when(F.col("__settled"), new[c]).otherwise(ledger[c]).alias(c) if c in new else ledger[c]
        for c in ledger.columns])


def excluded_lines(orders: DataFrame, channel_map: DataFrame, discount_group: DataFrame,
                   brand_group: DataFrame) -> DataFrame:
    """Lines of employee orders that give no ledger row, with the first failing check."""
    lines = order_lines(employee_orders(orders))
    disc = lines.select("order_id", "line_id", "dates", "ordered", "cancelled",
                        F.explode_outer(F.filter(
                            "discounts", lambda d: d["discount_type"] == EMPLOYEE_DISCOUNT))
                        .alias("d"))
    channels = _legacy_channels(channel_map).select("brand_id").distinct() \
        .withColumn("__ch", F.lit(True))
    chains = written(rate_chains(discount_group, brand_group).select("group_id", "brand_id").distinct(),
                     "rate_keys").withColumn("__rc", F.lit(True))
    flagged = (disc.withColumn("brand_id", F.col("d.brand_id"))
               .withColumn("group_id", F.col("d.group_id"))
               .join(channels, "brand_id", "left")
               .join(chains, ["group_id", "brand_id"], "left"))
    ch = F.coalesce(F.col("__ch"), F.lit(False))
    rc = F.coalesce(F.col("__rc"), F.lit(False))
    per_line = flagged.groupBy("order_id", "line_id").agg(
        F.max(F.col("dates").isNotNull()).alias("dated"),
        F.max(net_quantity() > 0).alias("has_net"),
        F.max(F.col("d").isNotNull()).alias("has_disc"),
        F.max(ch).alias("has_channel"),
        F.max(ch & rc).alias("has_row"))
    reason = (F.when(~F.col("dated"), F.lit("no_date"))
              .when(~F.coalesce(F.col("has_net"), F.lit(False)), F.lit("net"))
              .when(~F.col("has_disc"), F.lit("no_employee_discount"))
              .when(~F.col("has_channel"), F.lit("no_channel"))
              .when(~F.col("has_row"), F.lit("no_rate_chain")))
    return (per_line.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("order_id", "line_id", "reason"))
