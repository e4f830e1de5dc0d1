"""Streams over landing files that arrive out of order, twice, and across a restart.

Each run's responses are landed as their own file, newest run first, plus a
second copy of one file; streams read one file per micro-batch. Their final
results must equal the DuckDB statements of the same results over the
original tables.
"""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from adledger.schema import INSIGHT_LANDING_SCHEMA
from adledger.sources import tables
from adledger.streaming import streams
from tests.conftest import assert_matches_sql, duck_for


@pytest.fixture(scope="module")
def landing_dir(sf001, tmp_path_factory):
    out = tmp_path_factory.mktemp("landing")
    t = pq.read_table(f"{sf001}/insight_responses.parquet")
    runs = sorted(set(t["run_id"].to_pylist()), reverse=True)
    for i, run in enumerate(runs):
        path = out / f"run-{run}.parquet"
        pq.write_table(t.filter(pc.equal(t["run_id"], run)), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    copy = out / "copy-of-oldest.parquet"
    pq.write_table(t.filter(pc.equal(t["run_id"], runs[-1])), copy)
    os.utime(copy, (2_000_000, 2_000_000))
    return str(out)


@pytest.fixture(scope="module")
def duck(sf001):
    return duck_for(sf001)


def stream(spark, landing_dir):
    return streams.landing_stream(spark, landing_dir, max_files_per_trigger=1)


def test_record_sink_counts_each_response_once(spark, landing_dir, duck, tmp_path):
    sink = str(tmp_path / "facts")
    streams.records_sink_stream(spark, stream(spark, landing_dir), sink, str(tmp_path / "ck"))
    assert_matches_sql(streams.read_record_sink(spark, sink), duck, streams.STREAM_RECORDS_SINK_SQL)
    streams.records_sink_stream(spark, stream(spark, landing_dir), sink, str(tmp_path / "ck"))
    assert_matches_sql(streams.read_record_sink(spark, sink), duck, streams.STREAM_RECORDS_SINK_SQL)


def test_hourly_response_counts(spark, landing_dir, duck, tmp_path):
    out = str(tmp_path / "counts")
    streams.response_counts_stream(spark, stream(spark, landing_dir), out, str(tmp_path / "ck"))
    assert_matches_sql(spark.read.parquet(out), duck, streams.STREAM_RESPONSE_COUNTS_SQL)


def test_restated_daily_totals_ignore_older_versions(spark, landing_dir, duck, tmp_path):
    totals = str(tmp_path / "totals")
    streams.restated_daily_totals_stream(
        spark, stream(spark, landing_dir), str(tmp_path / "latest"), totals, str(tmp_path / "ck"), str(tmp_path / "w")
    )
    assert_matches_sql(streams.read_totals(spark, totals), duck, streams.STREAM_RESTATED_DAILY_TOTALS_SQL)


def _tie_body(clicks: int) -> str:
    node = {
        "attributes": {"date": "2024-01-02", "ad": {"id": "a1", "name": "ad", "campaign": {
            "id": "c1", "name": "camp", "goalType": "CPC",
            "campaignGroup": {"id": "g1", "name": "grp", "advertiser": {"id": "v1", "name": "adv"}}}}},
        "metrics": {"clicks": clicks, "impressions": 100, "cost": 5},
    }
    return json.dumps({"data": {"campaignGroupInsight": {"records": {"edges": [{"node": node}]}}}})


@pytest.mark.parametrize("greater_first", [True, False])
def test_sync_stream_breaks_cross_batch_ties_by_request_id(spark, tmp_path, greater_first):
    # Two made-up responses for the same ad-day that arrived in the same microsecond.
    at = dt.datetime(2024, 1, 3, 6, 0, 0)
    rows = {
        "req-a": ("req-a", 1, ["v1"], dt.date(2024, 1, 1), dt.date(2024, 1, 3), at, _tie_body(1)),
        "req-b": ("req-b", 1, ["v1"], dt.date(2024, 1, 1), dt.date(2024, 1, 3), at, _tie_body(2)),
    }
    order = ["req-b", "req-a"] if greater_first else ["req-a", "req-b"]
    landing = tmp_path / "landing"
    for i, rid in enumerate(order):
        path = str(landing / f"file-{i}")
        spark.createDataFrame([rows[rid]], INSIGHT_LANDING_SCHEMA).coalesce(1).write.parquet(path)
        for f in glob.glob(f"{path}/*.parquet"):
            os.utime(f, (1_000_000 + i, 1_000_000 + i))
    hist = str(tmp_path / "history")
    stream_in = streams.landing_stream(spark, str(landing) + "/*", max_files_per_trigger=1)
    streams.sync_stream(spark, stream_in, hist, str(tmp_path / "ck"), str(tmp_path / "work"))
    got = tables.read_table(spark, hist).collect()
    assert [(r["ad_id"], r["clicks"], r["_loaded_at"]) for r in got] == [("a1", 2, at)]
