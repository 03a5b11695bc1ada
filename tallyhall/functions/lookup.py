"""Parsing stored answers of the address search service.

An answer body is JSON shaped like::

    {"results": {"common": {"errorCode": "0", "totalCount": "2"},
                 "juso": [{"siNm": ..., "rn": ..., "buldMnnm": ..., "buldSlno": ...,
                           "bdMgtSn": ..., "roadAddr": ..., "zipNo": ...}, ...]}}

with numbers written as strings.  Bodies can also be HTML error pages, null,
carry a count as a JSON number, a null candidate list, or candidates with null
fields.  Everything here is ``from_json`` plus higher-order array functions,
evaluated on the executors next to the data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhall.functions.address import registry_key

# The candidate list is first read as raw JSON text, to be decoded entry by entry.
ENVELOPE_SCHEMA = "results struct<common: struct<totalCount: string>, juso: string>"
CANDIDATE_FIELDS = ("siNm", "rn", "buldMnnm", "buldSlno", "bdMgtSn", "roadAddr", "zipNo")
CANDIDATE_SCHEMA = ", ".join(f"{f} string" for f in CANDIDATE_FIELDS)
# The search is asked for its first page of 100 candidates.
MAX_CANDIDATES = 100
# Fields a candidate needs to build its match key.
KEY_FIELDS = ("siNm", "rn", "buldMnnm", "buldSlno")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_body(body: str | Column) -> Column:
    """Decode a body into ``struct<status, total_count, candidates>``.

    status is 'error' when the body is null, not JSON, has no integer
    totalCount (string or number), or has a non-zero count without a
    decodable candidate list; 'empty' when the count is 0; else 'ok'.
    candidates holds at most the first 100 entries (null unless 'ok').
    """
    # As the one entry of a list, a body with text after its document is not JSON.
    strict = {"allowSingleQuotes": "false"}
    document = F.from_json(F.concat(F.lit("["), _col(body), F.lit("]")), "array<string>", strict)
    whole = F.when(F.size(document) == 1, _col(body))
    env = F.from_json(whole, ENVELOPE_SCHEMA, strict)
    total = env["results"]["common"]["totalCount"].try_cast("bigint")
    raw_list = env["results"]["juso"]
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(whole), "$.results.juso", "variant"))
    is_list = F.coalesce(kind.startswith("ARRAY"), F.lit(False))
    # Entries are decoded one by one: one that is no object is a candidate without fields.
    decoded = F.transform(F.from_json(raw_list, "array<string>", strict),
                          lambda entry: F.from_json(entry, CANDIDATE_SCHEMA, strict))
    status = (F.when(total.isNull(), F.lit("error"))
              .when(total == 0, F.lit("empty"))
              .when(~is_list | decoded.isNull(), F.lit("error"))
              .otherwise(F.lit("ok")))
    candidates = F.when(status == "ok", F.slice(decoded, 1, MAX_CANDIDATES))
    return F.struct(status.alias("status"),
                    F.when(status != "error", total).alias("total_count"),
                    candidates.alias("candidates"))


def candidate_key(c: Column) -> Column:
    """The 'siNm rn buldMnnm[-buldSlno]' key of one decoded candidate."""
    return registry_key(c["siNm"], c["rn"], c["buldMnnm"], c["buldSlno"])


def first_decisive(candidates: str | Column, key: str | Column) -> Column:
    """The first candidate that decides the outcome for ``key``.

    Candidates are scanned in order; the first that either lacks a key field
    (an error) or whose key equals ``key`` byte for byte (a match) decides.
    Returns ``struct<bad boolean, candidate>`` or null when none decides.
    """
    k = _col(key)

    def mark(c: Column) -> Column:
        bad = c.isNull()
        for f in KEY_FIELDS:
            bad = bad | c[f].isNull()
        return F.struct(bad.alias("bad"), F.coalesce(candidate_key(c) == k, F.lit(False)).alias("hit"),
                        c.alias("candidate"))

    marked = F.transform(_col(candidates), mark)
    return F.get(F.filter(marked, lambda m: m["bad"] | m["hit"]), 0)


def resolve_status(parsed: str | Column, key: str | Column) -> Column:
    """Outcome of resolving ``key`` with a parsed body (null body = no answer).

    Returns ``struct<status, road_address, building_code, zip_code>`` where
    status is 'matched', 'unmatched' or 'error'.
    """
    p = _col(parsed)
    hit = first_decisive(p["candidates"], key)
    status = (F.when(p.isNull() | (p["status"] == "error"), F.lit("error"))
              .when(p["status"] == "empty", F.lit("unmatched"))
              .when(hit.isNull(), F.lit("unmatched"))
              .when(hit["bad"], F.lit("error"))
              .otherwise(F.lit("matched")))
    chosen = hit["candidate"]

    def field(name: str) -> Column:
        return F.when(status == "matched", chosen[name])

    return F.struct(status.alias("status"), field("roadAddr").alias("road_address"),
                    field("bdMgtSn").alias("building_code"), field("zipNo").alias("zip_code"))
