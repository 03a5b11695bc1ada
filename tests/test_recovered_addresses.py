"""The tolerant registry match, on made-up addresses and against a plain search of the tables."""
import re
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhall.functions.address import ROAD_NUMBER_PATTERN, names_province
from tallyhall.operators import address as ops
from tallyhall.plans import address, load
from tests.conftest import data_dir

REGISTRY = [("b1", "서울특별시", "중구", "세종대로", "110", "0"), ("b2", "충청북도", "청주시", "중앙로", "3", "2"),
            ("b3", "충청남도", "청주시", "중앙로", "3", "2"), ("b4", "세종특별자치시", "", "한누리대로", "9", "0"),
            ("b5", "서울특별시", "강서구", "중앙로", "3", "2"), ("b6", "서울특별시", "중구", "세종대로", "110", None)]


def subsequence(word, province):
    letters = iter(province)
    return all(c in letters for c in re.sub("[시도]$", "", word))


@pytest.mark.parametrize("word, province, fits", [
    ("서울시", "서울특별시", True), ("서울", "서울특별시", True), ("충북", "충청북도", True), ("충북", "충청남도", False),
    ("제주도", "제주특별자치도", True), ("울서", "서울특별시", False), ("도", "경기도", True), ("경기기", "경기도", False)])
def test_forms_of_a_province(spark, word, province, fits):
    row = spark.createDataFrame([(word, province)], "w string, p string").select(names_province("w", "p").alias("fits")).first()
    assert row.fits is fits == subsequence(word, province)


def test_missed_addresses_find_their_entries(spark):
    registry = spark.createDataFrame([(*r, 1, f"road of {r[0]}", "01234") for r in REGISTRY], (
        "building_code string, province string, district string, road string, main_no string, sub_no string, "
        "candidate_rank int, road_address string, zip_code string"))
    rows = {1: "서울시 중구 세종대로 110", 2: "충북도 청주시 중앙로 3-2", 3: "서울 중구 세종대로 １１０", 4: unicodedata.normalize("NFD", "서울시 중구 세종대로 110"),
            5: "중구 세종대로 110", 6: "서울 중구 세종대로 110", 7: "청주시 중앙로 3 - 2", 8: "세종시 한누리대로 9", 9: "서울시 세종대로 110",
            10: "", 11: None, 12: "TBD", 13: "서울시 중구 중구 세종대로 110"}
    book = spark.createDataFrame([(i, "Y", t) for i, t in rows.items()] + [(20, "N", rows[1]), (21, None, rows[1])],
                                 "address_id long, active string, address string")
    found = ops.recover_addresses(ops.unmatched_rows(book, registry), registry).collect()
    assert sorted((r.address_id, r.building_code, r.fits) for r in found) == [
        (1, "b1", 1), (2, "b2", 1), (3, "b1", 1), (4, "b1", 1), (5, "b1", 1), (7, "b2", 2), (7, "b3", 2), (8, "b4", 1), (13, "b1", 1)]
    assert {r.address for r in found if r.address_id == 3} == {rows[3]}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tables_against_a_plain_search(spark, folder):
    book, gaz = load(spark, data_dir(folder), "address_book", "gazetteer")
    matched = {r.address_id for r in address.match_addresses_to_gazetteer(spark, data_dir(folder)).where("matched").collect()}
    by_road = {}
    for g in gaz.collect():
        if None not in (g.road, g.main_no, g.sub_no):
            by_road.setdefault(f"{g.road} {g.main_no}{'' if g.sub_no == '0' else '-' + g.sub_no}", []).append(g)
    pattern = re.compile(ROAD_NUMBER_PATTERN.replace(r"\p{Nd}", r"\d"))
    expected = Counter()
    for r in book.where("active = 'Y' and address is not null").collect():
        text = unicodedata.normalize("NFKC", r.address)
        road, words = pattern.search(text.replace(" -", "-").replace("- ", "-")), text.split()
        if r.address_id in matched or not road:
            continue
        fits = [g for g in by_road.get(road[1], []) if g.district in ("", *words)
                and (words[0] == g.district or subsequence(words[0], g.province))]
        expected.update((r.address_id, g.building_code, r.address, g.road_address, g.zip_code, len(fits)) for g in fits)
    found = address.recover_missed_addresses(spark, data_dir(folder))
    assert found.columns == ["address_id", "building_code", "address", "road_address", "zip_code", "fits"]
    assert Counter(tuple(r) for r in found.collect()) == expected and expected
