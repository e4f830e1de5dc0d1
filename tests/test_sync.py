"""Staging, bootstrap, merge and replay jobs against written tables."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adledger.operators import merge
from adledger.plans import sync
from adledger.schema import FACT_COLUMNS, FACT_SCHEMA, INSIGHT_LANDING_SCHEMA
from adledger.sources import tables

L = dt.datetime(2025, 12, 21, 7, 0, 0)


def partition_files(path: str) -> dict[str, list[str]]:
    out = {}
    for d in sorted(glob.glob(f"{path}/date=*")):
        out[os.path.basename(d)] = sorted(
            (f, os.path.getmtime(f)) for f in glob.glob(f"{d}/*.parquet")
        )
    return out


def sorted_rows(df):
    return sorted((tuple(r) for r in df.select(*FACT_COLUMNS).collect()), key=str)


def brute_force_replay(data_dir: str):
    """Replay in plain Python: each run's candidates (decoded by DuckDB) merged by the upsert rules."""
    from adledger.operators.restatements import CANDIDATES_CTE_SQL
    from tests.conftest import duck_for

    con = duck_for(data_dir)
    hist = [dict(zip(FACT_COLUMNS, r)) for r in con.sql(f"SELECT {', '.join(FACT_COLUMNS)} FROM ad_history").fetchall()]
    cols = ", ".join(c for c in FACT_COLUMNS if c not in ("_loaded_at", "_source"))
    cands = con.sql(
        CANDIDATES_CTE_SQL + f"""
        , stamps AS (SELECT run_id, MAX(fetched_at) AS at FROM insight_responses GROUP BY run_id)
        SELECT cand.run_id, stamps.at, {cols} FROM cand JOIN stamps USING (run_id)"""
    ).fetchall()
    by_run: dict = {}
    for row in cands:
        run, at, *values = row
        rec = dict(zip([c for c in FACT_COLUMNS if c not in ("_loaded_at", "_source")], values))
        rec.update(_loaded_at=at, _source="ads_graphql_api")
        by_run.setdefault(run, []).append(rec)
    for run in sorted(by_run):
        staged = by_run[run]
        index: dict = {}
        for s in staged:
            if s["ad_id"] is not None and s["date"] is not None:
                index.setdefault((s["ad_id"], s["date"]), []).append(s)
        if any(len(index.get((h["ad_id"], h["date"]), [])) > 1 for h in hist):
            return hist, run
        keys = {(h["ad_id"], h["date"]) for h in hist if h["ad_id"] is not None and h["date"] is not None}
        merged = []
        for h in hist:
            match = index.get((h["ad_id"], h["date"]))
            merged.append({**match[0], "ad_id": h["ad_id"], "date": h["date"]} if match else h)
        merged += [s for s in staged if s["ad_id"] is None or s["date"] is None or (s["ad_id"], s["date"]) not in keys]
        hist = merged
    return hist, None


def _facts(spark, rows):
    """Made-up facts from (ad_id, day of January, clicks[, run_id])."""
    full = [{"ad_id": r[0], "date": dt.date(2025, 1, r[1]) if r[1] else None, "clicks": r[2], "_source": "made up"} for r in rows]
    schema = FACT_SCHEMA if not rows or len(rows[0]) == 3 else FACT_SCHEMA_OF_RUNS
    return spark.createDataFrame([f | {"run_id": r[3]} if len(r) == 4 else f for f, r in zip(full, rows)], schema)


FACT_SCHEMA_OF_RUNS = T.StructType([*FACT_SCHEMA.fields, T.StructField("run_id", T.LongType())])
STORED = [("a", 1, 1), ("a", 1, 2), ("b", 1, 3), (None, 1, 4), ("b", None, 5)]
STAGED = [
    ("a", 1, 10, 1), ("c", 1, 11, 1), ("c", 1, 12, 1), (None, 1, 13, 1), ("d", 2, 14, 2), ("a", 1, 15, 3), ("c", 1, 16, 3),
    (None, 1, 17, 3), ("c", 1, 18, 5), ("e", 2, 19, 5), ("e", 2, 20, 5),
]


def test_planned_replay_holds_history_after_each_run(spark):
    versions = merge.plan_replay(_facts(spark, STORED), _facts(spark, STAGED)).cache()
    expected = _facts(spark, STORED)
    for run in (1, 2, 3, 5):
        expected = merge.plan_upsert(expected, _facts(spark, [s for s in STAGED if s[3] == run]).select(*FACT_COLUMNS))
        assert not expected.where(merge.CONFLICT).count()
        then = versions.where(f"coalesce(run_id, 0) <= {run}").withColumn(
            "replaced_by", F.expr(f"if(replaced_by <= {run}, replaced_by, null)")
        )
        assert sorted_rows(merge.standing(then)) == sorted_rows(expected)
    assert sorted_rows(merge.standing(versions)) == sorted_rows(expected)


@pytest.mark.parametrize("more, failing", [
    ([], None),
    ([("b", 1, 1, 4), ("b", 1, 2, 4)], 4),  # stored before the replay
    ([("e", 2, 1, 7), ("e", 2, 2, 7), ("d", 2, 1, 6), ("d", 2, 2, 6)], 6),  # brought by earlier runs
    ([(None, 2, 1, 6), (None, 2, 2, 6)], None),
])
def test_first_conflict_is_the_least_run_that_repeats_a_known_key(spark, more, failing):
    assert merge.first_conflict(_facts(spark, STORED), _facts(spark, STAGED + more)) == failing


def _landed_runs(spark, runs: dict[int, list[int]]):
    """Made-up responses: one for each run, with a record of the same ad-day for each number of clicks."""
    def body(clicks):
        ad = {"id": "a", "name": "ad", "campaign": {"id": "c", "campaignGroup": {"id": "g"}}}
        nodes = [{"node": {"attributes": {"date": "2025-01-02", "ad": ad}, "metrics": {"clicks": n}}} for n in clicks]
        return json.dumps({"data": {"campaignGroupInsight": {"records": {"edges": nodes}}}})

    day = dt.date(2025, 1, 2)
    rows = [(f"r{run}", run, ["v"], day, day, dt.datetime(2025, 1, 3, run), body(c)) for run, c in runs.items()]
    return spark.createDataFrame(rows, INSIGHT_LANDING_SCHEMA)


def test_replay_of_many_runs_rewrites_history_a_few_times_and_stops_at_a_conflict(spark, tmp_path):
    path, work = str(tmp_path / "history"), tmp_path / "work"
    landed = _landed_runs(spark, {run: [run] for run in range(1, 21)} | {21: [1, 2], 22: [22]})
    result = sync.replay_runs(spark, landed, path, str(work))
    assert (result.applied, result.failed_run_id) == (list(range(1, 21)), 21)
    assert [r.clicks for r in tables.read_table(spark, path).collect()] == [20]
    assert len(list((work / "runs").iterdir())) <= sync.REPLAY_STEPS
    again = sync.replay_runs(spark, landed, path, str(work))
    assert (again.applied, again.failed_run_id) == (result.applied, 21)
