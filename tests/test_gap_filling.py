"""Catch-up of unanswered advertiser-days; advertisers, records and answers are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from adledger.plans import gap_filling
from adledger.schema import INSIGHT_LANDING_SCHEMA
from adledger.sources import tables
from tests.facts import facts
from tests.test_extract import record


def response(request_id, ids, first, last, edges, hour=7, run_id=1):
    """A landed response for days of January; without edges the request failed."""
    body = None if edges is None else json.dumps({"data": {"campaignGroupInsight": {"records": {"edges": edges}}}})
    return request_id, run_id, ids, dt.date(2025, 1, first), dt.date(2025, 1, last), dt.datetime(2025, 1, 20, hour), body


def run(spark, tmp_path, first_pull, second_pull):
    asked = []

    def source(gaps):
        asked.extend((r.advertiser_id, r.date_from.day, r.date_to.day) for r in gaps.collect())
        return spark.createDataFrame(second_pull, INSIGHT_LANDING_SCHEMA)

    result = gap_filling.fill_gaps(
        spark, spark.createDataFrame(first_pull, INSIGHT_LANDING_SCHEMA), source,
        f"{tmp_path}/staging", f"{tmp_path}/history", quarantine_path=f"{tmp_path}/rejects",
    )
    return result, sorted(asked)


def test_only_gaps_are_pulled_and_merged(spark, tmp_path):
    stored = [{"ad_id": "a1", "date": "2025-01-02", "clicks": 9}, {"ad_id": "a1", "date": "2025-01-05", "clicks": 9}]
    tables.create_history(facts(spark, *stored, stored[0] | {"ad_id": None}), f"{tmp_path}/history")
    first = [response("r1", ["v1", "v2"], 1, 6, None), response("r2", ["v1"], 1, 3, [])]
    second = [
        response("s1", ["v1"], 1, 6, [record("v1", "a1", "2025-01-02", 1), record("v1", "a1", "2025-01-05", 2)]),
        response("s2", ["v1"], 4, 6, [record("v1", "a1", "2025-01-05", 3), record("v1", None, "2025-01-05", 4)], hour=8),
        response("s3", ["v2"], 1, 4, [record("v2", "a2", "2025-01-04", 5), record("v2", "a2", "2025-01-06", 6)]),
        response("s4", ["v3"], 1, 9, None),
    ]
    result, asked = run(spark, tmp_path, first, second)
    assert asked == [("v1", 4, 6), ("v2", 1, 6)]
    history = {(r.ad_id, r.date.day, r.clicks, r._loaded_at.day) for r in tables.read_table(spark, f"{tmp_path}/history").collect()}
    assert history == {("a1", 2, 9, 1), (None, 2, 9, 1), ("a1", 5, 3, 20), ("a2", 4, 5, 20)}
    assert [(r.advertiser_id, r.date_from.day, r.date_to.day) for r in result.still_open.collect()] == [("v2", 5, 6)]
    assert [(r.request_id, r.reason) for r in spark.read.parquet(f"{tmp_path}/rejects").collect()] == [("s2", "null_ad_id")]
    assert (result.merge.updated, result.merge.inserted) == (1, 1)


def test_without_gaps_or_answers_nothing_changes(spark, tmp_path):
    answered = [response("r1", ["v1"], 1, 3, [])]
    result, asked = run(spark, tmp_path, answered, [])
    assert asked == [] and result.merge is None and result.still_open.isEmpty()
    result, asked = run(spark, tmp_path, [response("r1", ["v1"], 1, 3, None)], [response("s1", ["v1"], 1, 3, None)])
    assert asked == [("v1", 1, 3)] and result.merge is None and result.still_open.count() == 1
    assert not tables.table_exists(spark, f"{tmp_path}/history") and not tables.table_exists(spark, f"{tmp_path}/staging")
