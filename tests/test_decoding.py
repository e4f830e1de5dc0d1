"""Strict, lossless decoding of landed bodies; small bodies made up for the test, some broken on purpose."""

import json

from pyspark.sql import functions as F

from adledger.operators import responses, roster, sketches
from adledger.schema import INSIGHT_LANDING_SCHEMA, ROSTER_LANDING_SCHEMA

RECORD = {"node": {"attributes": {"date": "2025-01-02", "ad": {"id": "a", "campaign": {"campaignGroup": {}}}}, "metrics": {"clicks": "12"}}}


def body(edges):
    return json.dumps({"data": {"campaignGroupInsight": {"records": {"edges": edges}}}})


def landed(spark, bodies):
    rows = [(f"r{i}", 1, ["x"], None, None, None, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "request_id string, run_id long, advertiser_ids array<string>, date_from date, date_to date, fetched_at timestamp, body string").select(INSIGHT_LANDING_SCHEMA.names)


def test_status_of_odd_bodies(spark):
    good = body([RECORD])
    newline = json.loads(good)
    newline["data"]["campaignGroupInsight"]["records"]["edges"][0]["node"]["metrics"]["clicks"] = "12\n"
    cases = {
        good: ("ok", 1), f"{good}],[{good}": ("failed", None), f"{good}]": ("failed", None), good + " tail": ("failed", None), f"{good},{good}": ("failed", None), good + good: ("failed", None),
        good.replace('"', "'"): ("failed", None), body([RECORD, "x", None]): ("ok", 3), body([]): ("empty", 0), body("x"): ("invalid", None),
        "null": ("invalid", None), "5": ("invalid", None), "{}": ("invalid", None), "": ("failed", None), "<html>": ("failed", None),
        good[:-3]: ("failed", None), json.dumps(newline): ("ok", 1),
    }
    df = landed(spark, [*cases, None])
    got = {r.request_id: (r.status, r.record_count) for r in responses.response_status(df).collect()}
    assert got == {f"r{i}": want for i, want in enumerate([*cases.values(), ("failed", None)])}
    rejects = {(r.request_id, r.position, r.reason) for r in responses.record_rejects(df).collect()}
    assert rejects == {("r7", 1, "null_ad_id"), ("r7", 2, "null_ad_id"), ("r16", 0, "bad_metric")}


def test_text_that_holds_a_record_is_no_record(spark):
    df = landed(spark, [body([RECORD, json.dumps(RECORD)]), body([RECORD, RECORD])])
    assert {(r.request_id, r.position, r.reason) for r in responses.record_rejects(df).collect()} == {("r0", 1, "null_ad_id")}
    assert {(r.request_id, r.position) for r in responses.flatten_records(df).collect()} == {("r0", 0), ("r1", 0), ("r1", 1)}


def test_copies_of_a_response_count_once(spark, monkeypatch):
    df = landed(spark, [body([RECORD, RECORD]), body([RECORD]), None, None])
    df = df.unionByName(df.where("request_id in ('r0', 'r3')")).unionByName(df.where("request_id = 'r0'"))
    want = [("r0", 0), ("r0", 1), ("r1", 0)]
    assert sorted((r.request_id, r.position) for r in responses.records(df).collect()) == want
    monkeypatch.setattr(responses, "MANY_REPEATS", 1)
    assert sorted((r.request_id, r.position) for r in responses.records(df).collect()) == want


def test_roster_keeps_good_elements(spark):
    page = json.dumps({"data": {"advertisers": {"edges": [{"node": {"id": "1", "name": "n"}}, 7]}}})
    rows = [("a", 1, 1, None, page), ("b", 1, 2, None, page + "x")]
    df = spark.createDataFrame(rows, "request_id string, run_id long, page int, fetched_at timestamp, body string").select(ROSTER_LANDING_SCHEMA.names)
    assert [(r.request_id, r.advertiser_id) for r in roster.advertiser_roster(df).orderBy("position").collect()] == [("a", "1"), ("a", None)]


def test_distinct_estimates_of_small_groups(spark):
    ads = spark.range(20_000).select(
        F.concat(F.lit("ad"), F.col("id")).alias("ad_id"), F.to_date(F.lit("2025-01-01")).alias("date"), (F.col("id") % 1500).cast("string").alias("advertiser_id")
    )
    for r in sketches.approx_distinct_ads(ads).collect():
        assert abs(r.approx_ads - r["rows"]) <= 0.05 * r["rows"]
