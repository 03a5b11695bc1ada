"""Row-by-row Python versions of the address rules, compared with the Spark jobs.

The Python side uses the standard library only (``re`` with Unicode ``\\d``,
``str.strip``, ``json``), so it checks the Spark expressions independently of
their regular-expression translation.
"""

import json
import re

import pytest

from tallyhall.plans import address, load
from tests.conftest import data_dir

ELIGIBLE = re.compile(r"(길|로) [0-9]")


def py_eligible(text):
    return text is not None and ELIGIBLE.search(text) is not None


def py_candidate_key(c):
    base = c["siNm"] + " " + c["rn"] + " " + c["buldMnnm"]
    return base if c["buldSlno"] == "0" else base + "-" + c["buldSlno"]


def py_classify(key, body):
    """(status, road_address, building_code, zip_code) of one key and answer body."""
    error = ("error", None, None, None)
    if body is None:
        return error
    try:
        doc = json.loads(body)
        count = doc["results"]["common"]["totalCount"]
    except (ValueError, KeyError, TypeError):
        return error
    if isinstance(count, bool) or not isinstance(count, (int, str)):
        return error
    try:
        count = int(count)
    except ValueError:
        return error
    if count == 0:
        return ("unmatched", None, None, None)
    juso = doc["results"].get("juso")
    if not isinstance(juso, list):
        return error
    for c in juso[:100]:
        if not isinstance(c, dict) or any(c.get(f) is None for f in ("siNm", "rn", "buldMnnm", "buldSlno")):
            return error
        if py_candidate_key(c) == key:
            return ("matched", c.get("roadAddr"), c.get("bdMgtSn"), c.get("zipNo"))
    return ("unmatched", None, None, None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_eligibility(spark, folder):
    tables = data_dir(folder)
    (book,) = load(spark, tables, "address_book")
    rows = book.select("address_id", "address").collect()
    flags = {r.address_id: r.eligible for r in address.street_address_eligibility(spark, tables).collect()}
    for r in rows:
        assert flags[r.address_id] == py_eligible(r.address), r.address


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_book_outcomes_from_answers(spark, folder):
    tables = data_dir(folder)
    book, done, resp = load(spark, tables, "address_book", "address_resolved", "lookup_response")
    done_ids = {r.address_id for r in done.select("address_id").collect()}
    def better(a, b):
        """Later fetch first; among equal times the smaller body, a null body last."""
        if a[0] != b[0]:
            return a[0] > b[0]
        if a[1] is None:
            return False
        return b[1] is None or a[1] < b[1]

    latest = {}
    for r in resp.collect():
        cand = (r.fetched_at, r.body)
        if r.keyword not in latest or better(cand, latest[r.keyword]):
            latest[r.keyword] = cand
    # The keys themselves are tested against worked examples in test_address_functions.
    keys = {r.address_id: r.key for r in address.normalize_addresses(spark, tables).collect()}
    want = {}
    for r in book.collect():
        if r.active != "Y" or not py_eligible(r.address) or r.address_id in done_ids:
            continue
        k = keys[r.address_id]
        want[r.address_id] = (py_classify(k, latest[k][1]) if k in latest
                              else ("error", None, None, None))
    got = {r.address_id: (r.status, r.road_address, r.building_code, r.zip_code)
           for r in address.resolve_book_from_responses(spark, tables).collect()}
    assert got == want
