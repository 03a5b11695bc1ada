import json

from pyspark.sql import functions as F

from tallyhall.functions.lookup import parse_body, resolve_status

KEY = "서울특별시 세종대로 110"


def cand(si="서울특별시", rn="세종대로", main="110", sub="0", code="B1"):
    return {"siNm": si, "rn": rn, "buldMnnm": main, "buldSlno": sub, "bdMgtSn": code,
            "roadAddr": f"{si} 중구 {rn} {main}", "zipNo": "04524"}


def body(count, juso):
    return json.dumps({"results": {"common": {"errorCode": "0", "totalCount": count},
                                   "juso": juso}}, ensure_ascii=False)


def outcome(spark, b, key=KEY):
    df = spark.createDataFrame([(b, key)], "b string, k string")
    r = df.select(resolve_status(parse_body("b"), F.col("k")).alias("o")).first().o
    return r.status, r.building_code


def test_statuses(spark):
    assert outcome(spark, body("0", []))[0] == "unmatched"
    assert outcome(spark, body("1", None))[0] == "error"           # count without a list
    assert outcome(spark, "<html>점검</html>")[0] == "error"       # not JSON
    assert outcome(spark, None)[0] == "error"
    assert outcome(spark, body("x", []))[0] == "error"             # count not an integer
    assert outcome(spark, body("1", "not a list"))[0] == "error"
    assert outcome(spark, body(1, [cand()])) == ("matched", "B1")  # count as a JSON number


def test_malformed_answers_are_errors(spark):
    good = body("1", [cand()])
    assert outcome(spark, good + " \n") == ("matched", "B1")
    assert outcome(spark, good + "</html>")[0] == "error"             # text after the document
    assert outcome(spark, good + "," + good)[0] == "error"
    assert outcome(spark, good.replace('"', "'"))[0] == "error"       # single quotes
    assert outcome(spark, body("1", json.dumps([cand()])))[0] == "error"  # a list written as text
    # A second entry that is no object does not spoil the first.
    assert outcome(spark, body("2", [cand(), "x"])) == ("matched", "B1")
    assert outcome(spark, body("2", ["x", cand()]))[0] == "error"


def test_first_exact_candidate_wins(spark):
    juso = [cand(main="999", code="X"), cand(code="B7"), cand(code="B8")]
    assert outcome(spark, body("3", juso)) == ("matched", "B7")


def test_sub_number_suffix(spark):
    juso = [cand(sub="0", code="A"), cand(sub="3", code="B")]
    assert outcome(spark, body("2", juso), KEY + "-3") == ("matched", "B")
    assert outcome(spark, body("1", [cand(sub="0")]), KEY + "-0")[0] == "unmatched"


def test_null_field_before_match_is_error(spark):
    juso = [cand(rn=None), cand(code="B2")]
    assert outcome(spark, body("2", juso))[0] == "error"
    juso = [cand(code="B2"), cand(rn=None)]
    assert outcome(spark, body("2", juso)) == ("matched", "B2")


def test_only_first_hundred_candidates(spark):
    juso = [cand(main=str(1000 + i), code=f"X{i}") for i in range(100)] + [cand(code="LATE")]
    assert outcome(spark, body("101", juso))[0] == "unmatched"


def test_parse_body_fields(spark):
    df = spark.createDataFrame([(body("2", [cand(), cand(code="B2")]),)], "b string")
    p = df.select(parse_body("b").alias("p")).first().p
    assert p.status == "ok" and p.total_count == 2 and len(p.candidates) == 2
