"""From pull to merged history; advertisers, records and API answers are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from adledger.plans import lookback, sync
from adledger.schema import INSIGHT_LANDING_SCHEMA
from adledger.sources import tables
from tests.facts import facts
from tests.test_extract import record, roster_pages

AS_OF, AT = dt.date(2025, 1, 3), dt.datetime(2025, 1, 4, 7)


def landed(spark, *edges, run_id=9, date_from=dt.date(2025, 1, 1)):
    body = json.dumps({"data": {"campaignGroupInsight": {"records": {"edges": edges}}}})
    return spark.createDataFrame([(f"r{run_id}", run_id, ["v1"], date_from, AS_OF, AT, body)], INSIGHT_LANDING_SCHEMA)


def paths(tmp_path):
    return {"staging_path": f"{tmp_path}/staging", "history_path": f"{tmp_path}/history", "quarantine_path": f"{tmp_path}/rejects"}


def test_pull_stages_listed_advertisers_and_merges(spark, tmp_path):
    where = paths(tmp_path)
    tables.create_history(facts(spark, {"ad_id": "a1", "date": "2025-01-02", "clicks": 9}, {"ad_id": "old", "date": "2025-01-02"}), where["history_path"])
    edges = [
        record("v1", "a1", "2025-01-02", 2), record("v2", "a2", "2025-01-03", 3), record("unlisted", "a4", "2025-01-03", 4),
        record("v1", "a5", "2024-12-31", 5), record("v1", None, "2025-01-02", 6),
    ]
    other_window = landed(spark, record("v1", "a9", "2025-01-03", 1), run_id=8, date_from=dt.date(2025, 1, 2))
    source = lookback.landed_source(roster_pages(spark), landed(spark, *edges).unionByName(other_window))
    result = lookback.lookback_sync(spark, source, as_of=AS_OF, days_back=2, **where)
    assert (result.date_from, result.staged, result.rejected) == (dt.date(2025, 1, 1), 2, 1)
    history = {(r.ad_id, r.clicks, r._loaded_at) for r in tables.read_table(spark, where["history_path"]).collect()}
    assert history == {("a1", 2, AT), ("a2", 3, AT), ("old", None, dt.datetime(2025, 2, 1))}
    assert [(r.position, r.reason) for r in spark.read.parquet(where["quarantine_path"]).collect()] == [(4, "null_ad_id")]


def test_pull_without_records_changes_nothing_and_conflict_leaves_history(spark, tmp_path):
    where = paths(tmp_path)
    nothing = lookback.landed_source(roster_pages(spark), landed(spark))
    for days_back in (2, 5):  # an empty answer, and a window that nobody asked for
        assert lookback.lookback_sync(spark, nothing, as_of=AS_OF, days_back=days_back, **where).merge is None
    assert not tables.table_exists(spark, where["staging_path"]) and not tables.table_exists(spark, where["history_path"])
    tables.create_history(facts(spark, {"ad_id": "a1", "date": "2025-01-02", "clicks": 9}), where["history_path"])
    twice = landed(spark, record("v1", "a1", "2025-01-02", 1), record("v1", "a1", "2025-01-02", 2))
    with pytest.raises(sync.MergeConflict):
        lookback.lookback_sync(spark, lookback.landed_source(roster_pages(spark), twice), as_of=AS_OF, days_back=2, **where)
    assert [r.clicks for r in tables.read_table(spark, where["history_path"]).collect()] == [9]


@pytest.mark.parametrize("bulk", [True, False])
def test_pull_through_an_api_client_creates_history(spark, tmp_path, bulk):
    def fetch(ids, date_from, date_to):
        assert (date_from, date_to) == (dt.date(2025, 1, 1), AS_OF)
        edges = [record(i, f"ad-{i}", "2025-01-02", 1) for i in ids]
        return json.dumps({"data": {"campaignGroupInsight": {"records": {"edges": edges}}}})

    where = paths(tmp_path)
    source = lookback.api_source(spark, roster_pages(spark), 9, fetch, f"{tmp_path}/landing", bulk)
    assert lookback.lookback_sync(spark, source, as_of=AS_OF, days_back=2, **where).staged == 3
    assert {r.ad_id for r in tables.read_table(spark, where["history_path"]).collect()} == {"ad-v1", "ad-v2", "ad-v3"}
