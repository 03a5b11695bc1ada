from urllib.parse import quote_plus

import pytest
from pyspark.sql import functions as F

from tallyhall.functions.address import (address_key, expand_province, first_token,
                                         is_eligible, registry_key)

# Normalisation cases: raw text and the search key it must give.
CASES = [
    ("서울 광진구 능동로31길 12-10", "서울특별시 능동로31길 12-10"),
    ("서울 광진구 능동로31길 12 - 10 201호", "서울특별시 능동로31길 12-10"),
    ("광주 서구 내방로 111", "광주광역시 내방로 111"),
    ("경기 광주시 행정타운로 50", "경기도 행정타운로 50"),
    ("충청북도 청주시 상당로 82", "충청북도 상당로 82"),
    ("서울시 중구 세종대로 110", "서울시 세종대로 110"),
    ("제주 제주시 문연로 6", "제주도 문연로 6"),
    ("세종 한누리대로 2130", "세종 한누리대로 2130"),
    ("서울 광진구 능동로 31길 12", "서울특별시 능동로 31"),
    ("서울 중구 세종대로 110 - 3층", "서울특별시 세종대로 110-3"),
    ("부산 해운대구 APEC로 55", "부산 해운대구 APEC로 55"),
    ("서울 강북구 4.19로 8", "서울특별시 19로 8"),
    ("테헤란로 152", "테헤란로 테헤란로 152"),
    (" 서울 중구 세종대로 110", " 세종대로 110"),
    ("서울 가| 1 세종대로 110", "서울특별시 가| 1"),
    ("서울 중구 세종대로 1１0", "서울특별시 세종대로 1１0"),
]


def test_normalisation_cases(spark):
    df = spark.createDataFrame([(i, a) for i, (a, _) in enumerate(CASES)], "i int, a string")
    got = {r.i: r.k for r in df.select("i", address_key("a").alias("k")).collect()}
    for i, (raw, want) in enumerate(CASES):
        assert got[i] == want, raw


def test_null_address_has_no_key(spark):
    df = spark.createDataFrame([(None,)], "a string")
    assert df.select(address_key("a")).first()[0] is None


@pytest.mark.parametrize("text, eligible", [
    (None, False), ("세종대로110", False), ("서울 중구 신당동 123-4", False),
    ("부산 해운대구 APEC로 55", True), ("서울 중구 세종대로 110", True),
    ("서울 중구 세종대로 １10", False),          # full-width digit right after the space
    ("서울 중구 세종대로　110", False),       # ideographic space is not an ASCII space
    ("서울 능동로31길 12", True),
])
def test_eligibility(spark, text, eligible):
    df = spark.createDataFrame([(text,)], "a string")
    assert df.select(is_eligible("a")).first()[0] is eligible


def test_decomposed_hangul_is_not_eligible(spark):
    import unicodedata
    text = unicodedata.normalize("NFD", "서울 중구 세종대로 110")
    df = spark.createDataFrame([(text,)], "a string")
    assert df.select(is_eligible("a")).first()[0] is False


@pytest.mark.parametrize("token, province", [
    ("서울", "서울특별시"), ("부산", "부산광역시"), ("울산", "울산광역시"), ("경기", "경기도"),
    ("강원", "강원도"), ("제주", "제주도"), ("충북", "충청북도"), ("경남", "경상남도"),
    ("세종", "세종"), ("서울시", "서울시"), ("서울특별시", "서울특별시"), ("", ""),
])
def test_province_expansion(spark, token, province):
    df = spark.createDataFrame([(token,)], "t string")
    assert df.select(expand_province("t")).first()[0] == province


def test_first_token_strips_unicode_space(spark):
    rows = [("　서울\t중구 x",), ("서울\x1f 중구",), (" 서울",), ("서울",)]
    df = spark.createDataFrame(rows, "a string")
    got = [r[0] for r in df.select(first_token("a")).collect()]
    assert got == ["서울\t중구", "서울", "", "서울"]


def test_registry_key(spark):
    rows = [("서울특별시", "세종대로", "110", "0"), ("서울특별시", "세종대로", "110", "3"),
            ("서울특별시", "세종대로", "110", None), (None, "세종대로", "110", "0")]
    df = spark.createDataFrame(rows, "p string, r string, m string, s string")
    got = [r[0] for r in df.select(registry_key("p", "r", "m", "s")).collect()]
    assert got == ["서울특별시 세종대로 110", "서울특별시 세종대로 110-3", None, None]


def test_form_encoding_matches_brute_force(spark):
    from tallyhall.operators.address import lookup_requests
    texts = ["서울특별시 능동로31길 12-10", "a*b_c.d-e~f", "100% (x)/y+z", "가| 1"]
    df = spark.createDataFrame([(t,) for t in texts], "address string")
    got = {r.keyword: r.encoded for r in
           lookup_requests(df.withColumnRenamed("address", "address")).collect()}
    for t in texts:
        key = spark.createDataFrame([(t,)], "a string").select(address_key("a")).first()[0]
        want = quote_plus(key, safe="*").replace("~", "%7E")
        assert got[key] == want
