"""Random small merges against a brute-force merge in plain Python.

Rows are made up: a few ad ids (and NULL), three days (and NULL), and a
clicks value that tells rows apart.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from adledger.operators.merge import CONFLICT, plan_newest, plan_upsert
from adledger.schema import FACT_COLUMNS, FACT_SCHEMA

DAYS = [dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3), None]
ADS = ["a", "b", "c", None]
T = [dt.datetime(2024, 1, 5, h) for h in range(4)]

row = st.tuples(st.sampled_from(ADS), st.sampled_from(DAYS), st.integers(0, 99), st.sampled_from(T))


def frame(spark, rows):
    full = []
    for ad, day, clicks, at in rows:
        r = {c: None for c in FACT_COLUMNS}
        r.update(ad_id=ad, date=day, clicks=clicks, _loaded_at=at, _source="test")
        full.append(tuple(r[c] for c in FACT_COLUMNS))
    return spark.createDataFrame(full, FACT_SCHEMA)


def brute_upsert(target, source):
    index: dict = {}
    for s in source:
        if s[0] is not None and s[1] is not None:
            index.setdefault((s[0], s[1]), []).append(s)
    if any(len(index.get((t[0], t[1]), [])) > 1 for t in target):
        return None
    out = [(t[0], t[1], *index[(t[0], t[1])][0][2:]) if (t[0], t[1]) in index else t for t in target]
    keys = {(t[0], t[1]) for t in target if t[0] is not None and t[1] is not None}
    return out + [s for s in source if s[0] is None or s[1] is None or (s[0], s[1]) not in keys]


def brute_newest(target, source):
    newest = {(s[0], s[1]): s for s in source}
    out = []
    for t in target:
        s = newest.get((t[0], t[1])) if t[0] is not None and t[1] is not None else None
        out.append((t[0], t[1], *s[2:]) if s is not None and t[3] <= s[3] else t)
    keys = {(t[0], t[1]) for t in target}
    return out + [s for k, s in newest.items() if k not in keys]


def collected(df):
    return sorted(((r["ad_id"], r["date"], r["clicks"], r["_loaded_at"]) for r in df.collect()), key=str)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=st.lists(row, max_size=8), source=st.lists(row, max_size=8))
def test_upsert_matches_brute_force(spark, target, source):
    merged = plan_upsert(frame(spark, target), frame(spark, source))
    expected = brute_upsert(target, source)
    if expected is None:
        assert merged.where(CONFLICT).count() > 0
    else:
        assert merged.where(CONFLICT).count() == 0
        assert collected(merged) == sorted(expected, key=str)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=st.lists(row, max_size=8), source=st.lists(row.filter(lambda r: r[0] and r[1]), max_size=6))
def test_newest_wins_matches_brute_force(spark, target, source):
    unique = list({(s[0], s[1]): s for s in source}.values())
    merged = plan_newest(frame(spark, target), frame(spark, unique))
    assert collected(merged) == sorted(brute_newest(target, unique), key=str)
