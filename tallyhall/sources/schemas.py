"""Declared schemas of the tables the jobs read and write.

Jobs read with these schemas instead of inferring them, so a file written with
a drifting type fails at the scan instead of deep inside a join.  Times carry
no zone (``timestamp_ntz``); money is ``decimal(18,0)`` won.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

_DDL = {
    # Customer address book and the results of earlier resolution runs.
    "address_book":
        "address_id bigint, active string, address string, created_at timestamp_ntz",
    "address_resolved":
        "address_id bigint, address string, road_address string, building_code string, "
        "zip_code string, resolved_at timestamp_ntz",
    # Delivery address history, keyed by (customer_id, seq), and its results.
    "delivery":
        "customer_id bigint, seq bigint, address_type string, address string, "
        "street_address string, registered_at timestamp_ntz",
    "delivery_resolved":
        "customer_id bigint, seq bigint, address string, road_address string, "
        "building_code string, zip_code string, resolved_at timestamp_ntz",
    # Building registry and stored answers of the address search service.
    "gazetteer":
        "building_code string, province string, district string, road string, main_no string, "
        "sub_no string, candidate_rank int, road_address string, zip_code string",
    "lookup_response": "keyword string, body string, fetched_at timestamp_ntz",
    # Employee discount usage and the entitlement dimensions.
    "benefit_usage":
        "employee_id string, channel string, used_at timestamp_ntz, member_price decimal(18,0), "
        "quantity int, reg_at timestamp_ntz",
    "channel_map": "channel string, brand_id int, direction string",
    "brand_group":
        "brand_group_id int, name string, discount_ratio int, brand_ids array<int>",
    "discount_group":
        "group_id int, plan_id int, name string, entity_ids array<string>, "
        "brand_group_ids array<int>",
    "discount_plan": "plan_id bigint, name string, monthly_limit decimal(18,0)",
    "employee":
        "employee_id string, entity_id string, member struct<segment1: string, segment2: string>",
    # Employee-shop orders as nested documents: lines with discounts, claims with lines.
    "shop_order":
        "order_id bigint, order_no string, employee_id string, ordered_at timestamp_ntz, "
        "dates struct<paid_at: timestamp_ntz, shipped_at: timestamp_ntz>, "
        "lines array<struct<line_id: bigint, line_seq: int, goods_id: bigint, goods_name: string, "
        "ordered: int, cancelled: int, paid: decimal(18,0), "
        "discounts: array<struct<discount_type: string, brand_id: bigint, group_id: bigint, "
        "discount: decimal(18,0)>>>>, "
        "claims array<struct<claim_id: bigint, claimed_at: timestamp_ntz, "
        "lines: array<struct<line_id: bigint, paid: decimal(18,0)>>>>",
    # Order lines of the shared sample schema (the columns the stock snapshot uses).
    "lineitem":
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, "
        "l_quantity double, l_extendedprice double, l_discount double, l_tax double, "
        "l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz",
    # Written tables.
    "usage_monthly":
        "employee_id string, use_month string, channel string, amount decimal(38,0)",
    "group_usage":
        "employee_id string, group_id int, use_date date, amount decimal(38,0)",
    "limit_progress":
        "employee_id string, group_id int, use_date date, added decimal(38,0), over_at timestamp_ntz, "
        "amount decimal(38,0), monthly_limit decimal(18,0)",
    "purchase_ledger":
        "mst_ord_no string, employee_number string, use_dt timestamp_ntz, chnn_no string, "
        "goods_cnt int, goods_no bigint, goods_nm string, member_price decimal(22,4), "
        "member_rate int, member_sell_price decimal(22,4), total_price decimal(38,0), "
        "pod_seq int, segment1 string, segment2 string, settle_fg string, "
        "settle_date timestamp_ntz, ord_no string",
    "stock": "orderkey bigint, linenumber int, sku string, ymd string, lot string",
}

# Table name -> DDL text, for readers and writers that take a schema string.
SCHEMAS: dict[str, str] = dict(_DDL)

_PARSED: dict[str, StructType] = {}


def schema_of(name: str) -> StructType:
    """The declared schema of table ``name`` (parsed once per process)."""
    if name not in _DDL:
        raise KeyError(f"no declared schema for table {name!r}")
    if name not in _PARSED:
        _PARSED[name] = StructType.fromDDL(_DDL[name])
    return _PARSED[name]
