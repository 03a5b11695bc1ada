import json

from pyspark.sql import functions as F

from tallyhall.operators.address import lookup_requests, resolve_with_responses
from tallyhall.sources.lookup_fetch import fetch_responses


def fake_fetch(encoded):
    # Made-up service for the test: answers one candidate for every keyword,
    # except keywords containing '999', which get no answer.
    from urllib.parse import unquote_plus
    out = []
    for e in encoded:
        k = unquote_plus(e)
        if "999" in k:
            out.append(None)
            continue
        si, rn, num = k.split(" ")
        out.append(json.dumps({"results": {"common": {"totalCount": "1"}, "juso": [
            {"siNm": si, "rn": rn, "buldMnnm": num, "buldSlno": "0", "bdMgtSn": "B-" + num,
             "roadAddr": k, "zipNo": "00001"}]}}, ensure_ascii=False))
    return out


def test_fetched_answers_resolve_rows(spark):
    rows = spark.createDataFrame([(1, "서울 중구 세종대로 110"), (2, "서울 중구 세종대로 110"),
                                  (3, "서울 중구 세종대로 999")], "address_id long, address string")
    answers = fetch_responses(lookup_requests(rows), fake_fetch, parallelism=2)
    assert answers.count() == 2
    got = {r.address_id: (r.status, r.building_code)
           for r in resolve_with_responses(rows, answers).collect()}
    assert got == {1: ("matched", "B-110"), 2: ("matched", "B-110"), 3: ("error", None)}
    assert answers.where(F.col("fetched_at").isNull()).count() == 0
