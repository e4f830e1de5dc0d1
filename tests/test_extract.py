"""Extraction through a stand-in fetch function; the API and its bodies are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from adledger.operators.responses import flatten_records, response_status
from adledger.operators.roster import roster_coverage_gap
from adledger.schema import ROSTER_LANDING_SCHEMA
from adledger.sources import extract

LO, HI = dt.date(2025, 1, 1), dt.date(2025, 1, 3)


def record(adv, ad, day, clicks):
    return {"node": {
        "attributes": {"date": day, "ad": {"id": ad, "name": f"ad {ad}", "campaign": {
            "id": f"c-{adv}", "name": "camp", "goalType": "CPC",
            "campaignGroup": {"id": f"g-{adv}", "name": "group", "advertiser": {"id": adv, "name": adv}}}}},
        "metrics": {"clicks": clicks, "impressions": clicks * 100, "cost": clicks * 7},
    }}


RECORDS = {
    "v1": [record("v1", "a1", "2025-01-01", 1), record("v1", "a1", "2025-01-02", 2)],
    "v2": [record("v2", "a2", "2025-01-01", 3)],
    "v3": [record("v3", "a3", "2025-01-03", 4)],
}


def fake_fetch(ids, date_from, date_to):
    if "v3" in ids and len(ids) == 1:
        raise TimeoutError("made-up timeout")
    edges = [r for i in sorted(ids) for r in RECORDS.get(i, [])]
    return json.dumps({"data": {"campaignGroupInsight": {"records": {"edges": edges}}}})


def roster_pages(spark, run_id=9):
    edges = [{"node": {"id": i, "name": i}} for i in ["v1", "v2", "v3", "v1"]]
    body = json.dumps({"data": {"advertisers": {"edges": edges}}})
    return spark.createDataFrame([("roster-1", run_id, 1, dt.datetime(2025, 1, 4, 6), body)], ROSTER_LANDING_SCHEMA)


def test_one_failed_advertiser_loses_only_its_rows(spark, tmp_path):
    pages = roster_pages(spark)
    landed = extract.extract_all(spark, pages, 9, fake_fetch, str(tmp_path / "landing"), LO, HI)
    status = {tuple(r["advertiser_ids"])[0]: r["status"] for r in
              landed.join(response_status(landed).select("request_id", "status"), "request_id").collect()}
    assert status == {"v1": "ok", "v2": "ok", "v3": "failed"}
    assert sorted(r["ad_id"] for r in flatten_records(landed).collect()) == ["a1", "a1", "a2"]
    gap = [tuple(r) for r in roster_coverage_gap(pages, landed).collect()]
    assert gap == [(9, "v3", "failed")]


def test_bulk_and_per_advertiser_agree_when_nothing_fails(spark, tmp_path):
    pages = roster_pages(spark)

    def healthy(ids, date_from, date_to):
        return fake_fetch([i for i in ids] + ["v0"], date_from, date_to)

    per = extract.extract_all(spark, pages, 9, healthy, str(tmp_path / "per"), LO, HI)
    bulk = extract.extract_all(spark, pages, 9, healthy, str(tmp_path / "bulk"), LO, HI, bulk=True)
    assert bulk.count() == 1 and per.count() == 3
    cols = ["ad_id", "date", "clicks", "impressions", "cost"]

    def rows(df):
        return sorted(tuple(r) for r in flatten_records(df).select(*cols).collect())

    assert rows(per) == rows(bulk) and len(rows(per)) == 4


def test_relanding_a_run_replaces_it(spark, tmp_path):
    pages = roster_pages(spark)
    path = str(tmp_path / "landing")
    extract.extract_all(spark, pages, 9, fake_fetch, path, LO, HI)
    again = extract.extract_all(spark, pages, 9, fake_fetch, path, LO, HI)
    assert again.count() == 3
    assert again.select("request_id").distinct().count() == 3
    assert again.where(F.col("run_id") != 9).count() == 0
