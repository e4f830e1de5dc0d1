"""Views of landed responses and jobs on them, against hand-made inputs; all bodies are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from adledger.operators import gaps, merge, pull_modes, quality, responses, restatements, roster, versions
from adledger.plans import sync
from adledger.schema import INSIGHT_LANDING_SCHEMA
from adledger.sources import tables
from tests.facts import day, facts
from tests.test_extract import record, roster_pages

D = dt.date(2025, 1, 1)


def at(hour):
    return dt.datetime(2025, 1, 9, hour)


def answer(*edges):
    return json.dumps({"data": {"campaignGroupInsight": {"records": {"edges": edges}}}})


def landed(spark, *rows):
    """Rows of (request_id, run_id, advertiser_ids, first day, last day, hour, body)."""
    full = [(r, run, ids, dt.date(2025, 1, lo), dt.date(2025, 1, hi), at(hour), body) for r, run, ids, lo, hi, hour, body in rows]
    return spark.createDataFrame(full, INSIGHT_LANDING_SCHEMA)


@pytest.fixture
def runs(spark):
    good = answer(record("v1", "a1", "2025-01-02", 1), record("v2", "a2", "2025-01-03", 2), record("v9", "a9", "2025-01-09", 3))
    df = landed(
        spark, ("r1", 9, ["v1", "v2"], 1, 3, 5, good), ("r2", 9, ["v3", None], 1, 3, 6, None), ("r3", 10, ["v1"], 2, 4, 7, answer()),
        ("r4", 10, ["v2"], 2, 4, 8, answer(record("v2", None, "2025-01-02", 1))),
    )
    return df.unionByName(df.where("request_id = 'r1'"))


def test_run_report_and_counts(runs):
    report = {r.run_id: r for r in restatements.run_report(runs).collect()}
    first, second = report[9], report[10]
    assert (first.responses, first.failed, first.ok, first.records, first.rejected, first.advertisers) == (2, 1, 1, 2, 0, 3)
    assert (second.empty, second.ok, second.records, second.rejected, second.status) == (1, 1, 0, 1, "no_data")
    assert (first.date_from, first.date_to, first.last_fetched_at) == (D, dt.date(2025, 1, 3), at(6))
    counts = {tuple(r) for r in responses.response_record_counts(runs).collect()}
    assert counts == {("r1", "ok", 3), ("r2", "failed", None), ("r3", "empty", 0), ("r4", "ok", 1)}
    assert tuple(responses.sync_counts(runs).first()) == (3, 2, 4)


def test_landing_freshness(runs):
    fresh = {r.advertiser_id: tuple(r)[1:] for r in restatements.landing_freshness(runs).where("advertiser_id is not null").collect()}
    assert fresh == {
        "v1": (2, 0, at(7), at(5), dt.date(2025, 1, 2)), "v2": (2, 0, at(8), at(8), dt.date(2025, 1, 3)), "v3": (1, 1, at(6), None, None),
    }


def test_advertiser_filter_keeps_listed_advertisers(spark, runs):
    answers = runs.unionByName(landed(spark, ("r5", 9, ["v8"], 1, 3, 5, answer(record("v8", "a8", "2025-01-02", 1)))))
    kept = roster.advertiser_filter(answers, roster_pages(spark), 9)
    assert sorted(r.ad_id for r in kept.collect()) == ["a1", "a2"]


def test_repeated_run_replaces_its_quarantine(spark, runs, tmp_path):
    args = dict(staging_path=f"{tmp_path}/staging", loaded_at=at(9), quarantine_path=f"{tmp_path}/rejects")
    assert sync.stage_run(spark, runs, 10, **args).rejected == 1
    sync.stage_run(spark, runs.where("request_id <> 'r4'"), 10, **args)
    assert spark.read.parquet(args["quarantine_path"]).count() == 0


def test_refetch_plan_against_single_days(spark):
    rng = random.Random(5)
    rows = []
    for i in range(60):
        lo = rng.randint(1, 25)
        ids = rng.choices(["v1", "v2", "v3", None], k=rng.randint(0, 3))
        body = rng.choice([None, None, "{}", answer(), answer({})])
        rows.append((f"r{i}", i % 4, ids, lo, lo + rng.randint(0, 5), rng.randint(0, 23), body))
    asked: dict = {}
    for request, _, ids, lo, hi, hour, body in rows:
        for advertiser in {i for i in ids if i}:
            for d in range(lo, hi + 1):
                asked.setdefault((advertiser, d), []).append((request, hour, body is not None and "edges" in body))
    want = set()
    for advertiser in ("v1", "v2", "v3"):
        run: list = []
        for d in range(1, 33):
            tries = asked.get((advertiser, d), [])
            if tries and not any(answered for *_, answered in tries):
                run.append((d, tries))
            elif run:
                requests = {(r, h) for _, t in run for r, h, _ in t}
                want.add((advertiser, run[0][0], run[-1][0], len(run), len(requests), max(h for _, h in requests)))
                run = []
    df = landed(spark, *rows)
    got = gaps.refetch_plan(df.unionByName(df.limit(9))).collect()
    assert want and {(r.advertiser_id, r.date_from.day, r.date_to.day, r.days, r.attempts, r.last_attempt_at.hour) for r in got} == want


def test_pull_comparison(spark):
    bulk = landed(spark, ("b", 9, ["v1"], 1, 3, 5, answer(*[record("v1", ad, "2025-01-02", n) for ad, n in [("a", 1), ("b", 2), ("c", 3), ("a", 7)]])))
    typed = record("v1", "b", "2025-01-02", 2)
    typed["node"]["metrics"]["clicks"] = "2.0"
    single = landed(
        spark, ("s1", 9, ["v1"], 1, 3, 6, answer(record("v1", "a", "2025-01-02", 8), typed)),
        ("s2", 9, ["v1"], 1, 3, 7, answer(record("v1", "d", "2025-01-02", 4))), ("s3", 8, ["v1"], 1, 3, 7, answer(record("v1", "c", "2025-01-02", 3))),
    )
    got = {(r.run_id, r.ad_id): (r.outcome, r.differing) for r in pull_modes.compare_pulls(bulk, single).collect()}
    assert got == {
        (9, "a"): ("different", ["clicks", "impressions", "cost"]), (9, "b"): ("equal", []), (9, "c"): ("bulk_only", None),
        (9, "d"): ("single_only", None), (8, "c"): ("single_only", None),
    }
    turned = {"bulk_only": "single_only", "single_only": "bulk_only"}
    swapped = {(r.run_id, r.ad_id): (r.outcome, r.differing) for r in pull_modes.compare_pulls(single, bulk).collect()}
    assert swapped == {k: (turned.get(o, o), names) for k, (o, names) in got.items()}


def test_campaign_versions_cover_every_date_once(spark):
    names = {1: "x", 2: "x", 4: "y", 5: None, 6: None, 9: "x"}
    rows = [{"campaign_id": "c", "date": f"2025-01-{d:02}", "campaign_name": n} for d, n in names.items()]
    rows += [{"campaign_id": "c", "date": "2025-01-04", "campaign_name": "x", "hour": h} for h in (0, 0)]
    rows += [{"campaign_id": "c", "date": "2025-01-09", "campaign_name": "late", "hour": 3}, {"date": "2025-01-01"}, {"campaign_id": "c"}]
    got = [(r.version, r.campaign_name, r.valid_from, r.valid_to, r.is_current)
           for r in versions.campaign_versions(facts(spark, *rows)).orderBy("version").collect()]
    assert got == [
        (1, "x", day("2025-01-01"), day("2025-01-03"), False), (2, "y", day("2025-01-04"), day("2025-01-04"), False),
        (3, None, day("2025-01-05"), day("2025-01-08"), False), (4, "late", day("2025-01-09"), None, True),
    ]


def test_settled_forecast_multiplies_growth_along_the_lags(spark):
    new = facts(spark, *[{"ad_id": "a", "date": f"2025-01-0{d}", "clicks": n, "cost": 1.0} for d, n in [(1, 6), (2, 8), (4, 5)]])
    old = facts(spark, *[{"ad_id": "a", "date": f"2025-01-0{d}", "clicks": n, "cost": c} for d, n, c in [(1, 4, 0.0), (2, 4, None)]])
    got = [(r.lag, r.reported_clicks, r.settled_clicks, r.settled_cost_cents, r.settled_conversions)
           for r in merge.settled_forecast(new, old).orderBy("lag").collect()]
    assert got == [(0, 5, 5 * 2 * 1.5, 1.0, 0.0), (2, 8, 8 * 1.5, 1.0, 0.0), (3, 6, 6.0, 1.0, 0.0)]


def test_latest_attributes_of_an_ad(spark):
    rows = [{"ad_id": "a", "date": f"2025-01-0{d}", "ad_name": n, "hour": h} for d, n, h in [(3, "new", 0), (1, "old", 5), (3, "newest", 1)]]
    (got,) = quality.ad_dimension_latest(facts(spark, *rows, {"date": "2025-01-05"})).collect()
    assert (got.ad_id, got.ad_name, got.first_date, got.last_date) == ("a", "newest", day("2025-01-01"), day("2025-01-03"))


@pytest.fixture
def folder(spark, runs, tmp_path):
    path = f"{tmp_path}/tables"
    runs.write.parquet(f"{path}/insight_responses.parquet")
    held = facts(spark, {"ad_id": "a1", "date": "2025-01-02", "clicks": 7}, {"ad_id": "old", "date": "2024-06-01"})
    held.write.parquet(f"{path}/ad_history.parquet")
    return path
