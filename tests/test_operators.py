import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhall.operators import address as addr
from tallyhall.operators import benefits as ben
from tallyhall.operators import ledger as led
from tallyhall.operators.tables import update_from, update_where
from tallyhall.sources.schemas import SCHEMAS


def table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def gaz_row(code, rank, province="서울특별시", road="세종대로", main="110", sub="0", district="중구"):
    return (code, province, district, road, main, sub, rank, f"{province} {district} {road} {main}",
            "04524")


def book_row(i, address, active="Y"):
    return (i, active, address, dt.datetime(2024, 1, 1))


def test_pending_needs_exact_active_and_eligibility(spark):
    book = table(spark, "address_book", [
        book_row(1, "서울 중구 세종대로 110"), book_row(2, "서울 중구 세종대로 110", "y"),
        book_row(3, "서울 중구 세종대로 110", None), book_row(4, None), book_row(5, "세종대로110"),
        book_row(6, "서울 중구 신당동 123-4"), book_row(7, "서울 중구 세종대로 12")])
    done = table(spark, "address_resolved", [
        (7, "x", None, None, None, dt.datetime(2024, 1, 2)),
        (7, "x", None, None, None, dt.datetime(2024, 1, 2)),    # repeated row
        (99, "x", None, None, None, dt.datetime(2024, 1, 2))])  # orphan id
    got = sorted(r.address_id for r in addr.pending_book_rows(book, done).collect())
    assert got == [1]


def test_lowest_rank_then_code_wins_and_misses_are_kept(spark):
    gaz = table(spark, "gazetteer", [gaz_row("B9", 2), gaz_row("B5", 1, district="동구"),
                                     gaz_row("B3", 1, district="서구"), gaz_row("B1", 3)])
    rows = spark.createDataFrame([(1, "서울 중구 세종대로 110"), (2, "서울 중구 세종대로 999")],
                                 "address_id long, address string")
    got = {r.address_id: (r.building_code, r.matched)
           for r in addr.resolve_rows(rows, gaz).collect()}
    assert got == {1: ("B3", True), 2: (None, False)}


def test_sub_number_zero_key_misses(spark):
    gaz = table(spark, "gazetteer", [gaz_row("B1", 1, sub="0")])
    rows = spark.createDataFrame([(1, "서울 중구 세종대로 110-0")], "address_id long, address string")
    assert addr.resolve_rows(rows, gaz).first().matched is False


def test_fallback_chooses_on_eligibility_only(spark):
    delivery = table(spark, "delivery", [
        (1, 1, "0001", "서울 중구 세종대로 110", "서울 중구 세종대로 120", dt.datetime(2024, 1, 1)),
        (1, 2, "0001", "서울 중구 신당동 5", "서울 중구 세종대로 120", dt.datetime(2024, 1, 1)),
        (1, 3, "0002", "서울 중구 세종대로 110", None, dt.datetime(2024, 1, 1)),
        (1, 4, "0001", None, None, dt.datetime(2024, 1, 1)),
        (1, 2, "0001", "서울 중구 신당동 5", "서울 중구 세종대로 120", dt.datetime(2024, 1, 1))])
    done = table(spark, "delivery_resolved", [])
    got = {(r.seq, r.address) for r in addr.pending_delivery_fallback(delivery, done).collect()}
    assert got == {(1, "서울 중구 세종대로 110"), (2, "서울 중구 세종대로 120")}


USAGE = "benefit_usage"


def usage_row(emp, ch, at, price, qty):
    return (emp, ch, at, None if price is None else Decimal(price), qty, at)


def test_strict_window_drops_midnight(spark):
    start = dt.datetime(2024, 10, 1)
    usage = table(spark, USAGE, [usage_row("E1", "A", start, 10, 1),
                                 usage_row("E1", "A", start + dt.timedelta(seconds=1), 20, 1),
                                 usage_row("E1", "A", None, 40, 1)])
    strict = ben.monthly_usage(usage, start).collect()
    inclusive = ben.monthly_usage(usage, start, inclusive=True).collect()
    assert [r.amount for r in strict] == [Decimal(20)]
    assert [r.amount for r in inclusive] == [Decimal(30)]


def test_sum_skips_nulls_and_keeps_exact_keys(spark):
    at = dt.datetime(2024, 10, 5)
    usage = table(spark, USAGE, [usage_row("E1", "KD7", at, None, 2), usage_row("E1", "KD7 ", at, 5, 2),
                                 usage_row("E1", "KD7 ", at, 5, None), usage_row(None, None, at, 1, 1)])
    got = {(r.employee_id, r.channel): r.amount for r in ben.monthly_usage(usage, dt.datetime(2024, 10, 1)).collect()}
    assert got == {("E1", "KD7"): None, ("E1", "KD7 "): Decimal(10), (None, None): Decimal(1)}


def dims(spark, two_paths=False):
    cmap = table(spark, "channel_map", [("A", 1001, "N"), ("A", 1001, "R")])
    ids = [1001, 1001] if two_paths else [1001]
    bgroup = table(spark, "brand_group", [(11, "g", 10, ids)])
    employee = table(spark, "employee", [("E1", "C101", None)])
    dgroup = table(spark, "discount_group", [(101, 1, "d", ["C101"], [11])])
    return cmap, bgroup, employee, dgroup


def test_two_paths_count_twice(spark):
    staging = spark.createDataFrame([("E1", "2024-10", "A", Decimal(100))],
                                    SCHEMAS["usage_monthly"])
    got = ben.usage_by_group(ben.entitled_usage(staging, *dims(spark, two_paths=True))).collect()
    assert [(r.group_id, r.use_date, r.amount) for r in got] == [(101, dt.date(2024, 10, 1), Decimal(200))]


def test_unmapped_reasons(spark):
    staging = spark.createDataFrame([("E1", "2024-10", "B", Decimal(1)), ("E2", "2024-10", "A", Decimal(1)),
                                     ("E1", "2024-10", "A", Decimal(1))], SCHEMAS["usage_monthly"])
    got = {(r.employee_id, r.channel): r.reason
           for r in ben.unmapped_usage(staging, *dims(spark)).collect()}
    assert got == {("E1", "B"): "channel", ("E2", "A"): "employee"}


def order(order_id, employee, lines, claims=(), dated=True):
    dates = (dt.datetime(2024, 3, 1), None) if dated else None
    return (order_id, f"O{order_id}", employee, dt.datetime(2024, 3, 1), dates, list(lines), list(claims))


def line(line_id, ordered, cancelled, paid, discounts, seq=1):
    return (line_id, seq, 500, "goods", ordered, cancelled, None if paid is None else Decimal(paid),
            [(t, b, g, Decimal(d)) for t, b, g, d in discounts])


EMP = led.EMPLOYEE_DISCOUNT


def test_unit_prices_and_net_quantity(spark):
    orders = table(spark, "shop_order", [order(1, "E1", [
        line(10, 3, 1, 1000, [(EMP, 1001, 101, 1000)]),
        line(11, 0, -1, 1000, [(EMP, 1001, 101, 1000)])])])
    prices = {r.line_id: (r.unit_discount, r.unit_paid) for r in led.unit_prices(orders).collect()}
    assert prices[10] == (Decimal("333.3333"), Decimal("333.3333"))
    assert prices[11] == (None, None)
    net = {r.line_id: r.net for r in led.net_quantity_lines(orders).collect()}
    assert net == {10: 2, 11: 1}


def test_claims_are_summed_before_joining(spark):
    claims = [(1, dt.datetime(2024, 3, 2), [(10, Decimal(300))]),
              (2, dt.datetime(2024, 3, 3), [(10, Decimal(200)), (77, Decimal(5))])]
    orders = table(spark, "shop_order", [order(1, "E1", [line(10, 2, None, 1000, [])], claims)])
    net = led.net_of_claims(orders).collect()
    assert [(r.line_id, r.claimed, r.total) for r in net] == [(10, Decimal(500), Decimal(500))]
    totals = {r.line_id: (r.claimed, r.claims) for r in led.claim_totals(orders).collect()}
    assert totals == {10: (Decimal(500), 2), 77: (Decimal(5), 1)}
    orphans = [(r.claim_id, r.line_id) for r in led.orphan_claim_lines(orders).collect()]
    assert orphans == [(2, 77)]


def test_blank_employee_codes_are_dropped(spark):
    orders = table(spark, "shop_order", [order(1, None, []), order(2, "", []), order(3, "   ", []),
                                         order(4, "x ", [])])
    assert [r.employee_id for r in led.employee_orders(orders).collect()] == ["x "]


def test_segments_null_unchanged_and_duplicates(spark):
    cmap, bgroup, _, dgroup = dims(spark)
    orders = table(spark, "shop_order", [order(1, "E1", [line(10, 1, None, 100, [(EMP, 1001, 101, 10)])]),
                                         order(2, "E2", [line(20, 1, None, 100, [(EMP, 1001, 101, 10)])])])
    ledger = led.build_ledger_rows(orders, cmap, dgroup, bgroup)
    employee = table(spark, "employee", [("E1", "C101", (None, None)), ("E1", "C101", (None, None))])
    led.check_unique_members(employee)
    got = {r.employee_number: (r.segment1, r.segment2, r.settle_fg)
           for r in led.stamp_segments(ledger, employee).collect()}
    assert got == {"E1": (None, None, "N"), "E2": (None, None, "N")}
    conflicting = table(spark, "employee", [("E1", "C101", ("A", "B")), ("E1", "C102", None)])
    with pytest.raises(led.DuplicateMemberError):
        led.check_unique_members(conflicting)


def test_update_where_and_update_from(spark):
    df = spark.createDataFrame([(1, "3", "old"), (2, "4", None)], "id int, sku string, lot string")
    got = update_where(df, F.col("sku") == "3", {"lot": "new"}).orderBy("id").collect()
    assert [r.lot for r in got] == ["new", None]
    src = spark.createDataFrame([(1, None)], "id int, v string")
    out = update_from(df, src, ["id"], ["id"], {"lot": "v"}).orderBy("id").collect()
    assert [r.lot for r in out] == [None, None]


def test_parameterized_query_binds_values(spark):
    from tallyhall.sources.sql import parameterized_query
    usage = table(spark, USAGE, [usage_row("E1", "A", dt.datetime(2024, 10, 5), 10, 1),
                                 usage_row("E2", "A", dt.datetime(2024, 10, 5), 10, 1)])
    named = parameterized_query(
        spark, "SELECT count(*) AS n FROM usage WHERE employee_id = :emp", {"emp": "E1"},
        views={"usage": usage})
    assert named.first().n == 1
    positional = parameterized_query(spark, "SELECT count(*) AS n FROM usage WHERE employee_id = ?",
                                     ["E1' OR '1'='1"])
    assert positional.first().n == 0


def test_filter_street_addresses(spark):
    df = spark.createDataFrame([("서울 중구 세종대로 110",), ("세종대로110",), (None,)], "address string")
    assert addr.filter_street_addresses(df).count() == 1


def test_settled_rows_survive_a_reload_with_later_claims(spark):
    ledger = spark.createDataFrame(
        [("O1", "E1", dt.datetime(2024, 10, 31, 23), 1, 5, "A", 100, "N", None),
         ("O2", "E1", dt.datetime(2024, 11, 1), 1, 5, "A", 100, "N", None),
         ("O3", "E1", None, 1, None, "A", 100, "N", None)],
        "mst_ord_no string, employee_number string, use_dt timestamp_ntz, pod_seq int, goods_no long, "
        "chnn_no string, total_price int, settle_fg string, settle_date timestamp_ntz")
    day = dt.datetime(2024, 11, 5)
    settled = led.settle_month(ledger, dt.date(2024, 10, 1), day)
    reloaded = led.keep_settlements(ledger.union(ledger).withColumn("total_price", F.lit(60)), settled)
    got = sorted((r.mst_ord_no, r.total_price, r.settle_fg, r.settle_date) for r in reloaded.collect())
    assert got == [("O1", 60, "Y", day)] * 2 + [("O2", 60, "N", None)] * 2 + [("O3", 60, "N", None)] * 2


@pytest.mark.parametrize("many", [ben.MANY_POSTINGS, 1])
def test_a_limit_is_passed_once(spark, many):
    key = "employee_id string, group_id int, use_date date, "
    limits = spark.createDataFrame([(1, Decimal(100)), (2, Decimal(0))], "group_id int, monthly_limit decimal(18,0)")
    before = table(spark, "limit_progress", [])
    month = dt.date(2024, 5, 1)

    def at(minute):
        return dt.datetime(2024, 5, 3, 9) + dt.timedelta(minutes=minute)

    batches = [
        [("a", 1, month, at(0), 60), ("a", 1, month, at(90), 40), ("b", 1, month, at(1), 150), ("b", 1, month, at(2), -90),
         ("c", 2, month, at(3), 0), ("d", 3, month, at(4), 999)],
        # "a" stood at the limit itself and goes over it only now, "b" for the second time.
        [("a", 1, month, at(200), -10), ("a", 1, month, at(201), 11), ("a", 1, month, at(300), 5), ("b", 1, month, at(202), 500)],
    ]
    for rows in batches:
        postings = spark.createDataFrame([(*r[:4], Decimal(r[4])) for r in rows],
                                         key + "reg_at timestamp_ntz, amount decimal(38,0)")
        new = ben.limit_crossings(postings, before, limits, many)
        before = before.unionByName(spark.createDataFrame(new.collect(), before.schema))
    found = {(r.employee_id, r.group_id): (r.over_at, int(r.amount)) for r in before.where("over_at is not null").collect()}
    assert found == {("a", 1): (at(201), 101), ("b", 1): (at(1), 150)}
    assert before.where("employee_id = 'a'").agg({"added": "sum"}).first()[0] == 106
