"""Approximate aggregates, forecasts and roster views against brute-force answers.

Small pages, ids and names below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import math

import numpy as np
import pytest

from adledger.operators import roster
from adledger.schema import ROSTER_LANDING_SCHEMA


def page(run, n, ids, fetched_hour=6, request=None):
    edges = [{"node": {"id": i, "name": f"name {i}"}} for i in ids]
    body = json.dumps({"data": {"advertisers": {"edges": edges, "pageInfo": {"hasNextPage": False}}}})
    return (request or f"p{run}-{n}", run, n, dt.datetime(2025, 1, run, fetched_hour), body)


@pytest.fixture(scope="module")
def pages(spark):
    rows = [
        page(1, 1, ["a", "b", "b"]),
        page(2, 1, ["a", "c"]),
        page(2, 2, ["d"]),
        (
            "p3-1", 3, 1, dt.datetime(2025, 1, 3, 6),
            json.dumps({"data": None, "errors": [{"message": "rate limited"}]}),
        ),
        ("p4-1", 4, 1, dt.datetime(2025, 1, 4, 6), None),
        page(5, 1, ["c", "e"]),
    ]
    return spark.createDataFrame(rows, ROSTER_LANDING_SCHEMA)


def test_roster_order_limit_and_changes(pages):
    listed = [(r["run_id"], r["page"], r["position"], r["advertiser_id"]) for r in
              roster.advertiser_roster(pages).orderBy("run_id", "page", "position").collect()]
    assert listed == [(1, 1, 0, "a"), (1, 1, 1, "b"), (1, 1, 2, "b"), (2, 1, 0, "a"), (2, 1, 1, "c"),
                      (2, 2, 0, "d"), (5, 1, 0, "c"), (5, 1, 1, "e")]
    limited = sorted((r["run_id"], r["rank"], r["advertiser_id"]) for r in roster.roster_limit(pages, 2).collect())
    assert limited == [(1, 1, "a"), (1, 2, "b"), (2, 1, "a"), (2, 2, "c"), (5, 1, "c"), (5, 2, "e")]
    changes = sorted(tuple(r) for r in roster.roster_changes(pages).collect())
    assert changes == [(2, 1, "b", "removed"), (2, 1, "c", "added"), (2, 1, "d", "added"),
                       (5, 2, "a", "removed"), (5, 2, "d", "removed"), (5, 2, "e", "added")]
    dims = {r["advertiser_id"]: (r["first_run_id"], r["last_run_id"], r["runs_listed"])
            for r in roster.advertiser_dimension(pages).collect()}
    assert dims == {"a": (1, 2, 2), "b": (1, 1, 1), "c": (2, 5, 2), "d": (2, 2, 1), "e": (5, 5, 1)}
