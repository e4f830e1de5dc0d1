"""Merging and repairing tables given by name; all rows are made up for the tests."""

from __future__ import annotations

import uuid

import pytest

from adledger.plans import named_tables
from adledger.plans.sync import MergeConflict
from adledger.sources import tables
from tests.facts import facts

A = {"ad_id": "a", "date": "2025-01-01"}


@pytest.fixture
def stored(spark, tmp_path):
    def store(*rows):
        name = f"t_{uuid.uuid4().hex[:10]}"
        tables.table_load(facts(spark, *rows), name, mode="errorifexists", path=f"{tmp_path}/{name}")
        return name

    return store


def content(spark, name):
    return sorted(map(str, spark.table(name).collect()))


def test_merge_creates_then_updates_the_target(spark, stored, tmp_path):
    first = stored({**A, "clicks": 1}, {**A, "clicks": 1}, {"date": "2025-01-01"}, {"ad_id": "b", "date": "2025-01-05"})
    second = stored({**A, "clicks": 2}, {"ad_id": "c", "date": None}, {"ad_id": "d", "date": "2025-01-09"})
    target, storage, log = f"t_{uuid.uuid4().hex[:10]}", f"{tmp_path}/storage", f"{tmp_path}/log"
    named_tables.merge_tables(spark, first, target, storage, log)
    assert content(spark, target) == content(spark, first)
    result = named_tables.merge_tables(spark, second, target, storage, log)
    assert (result.updated, result.inserted) == (2, 2)
    got = sorted((r.ad_id or "", str(r.date), r.clicks) for r in spark.table(target).collect())
    assert got == [
        ("", "2025-01-01", None), ("a", "2025-01-01", 2), ("a", "2025-01-01", 2), ("b", "2025-01-05", None),
        ("c", "None", None), ("d", "2025-01-09", None),
    ]
    assert [r.succeeded for r in spark.read.parquet(log).collect()] == [True, True]


def test_failed_merge_leaves_the_target(spark, stored, tmp_path):
    target, twice = stored({**A, "clicks": 1}), stored({**A, "clicks": 2}, {**A, "clicks": 3})
    before, log = content(spark, target), f"{tmp_path}/log"
    with pytest.raises(MergeConflict):
        named_tables.merge_tables(spark, twice, target, f"{tmp_path}/storage", log)
    with pytest.raises(Exception, match="TABLE_OR_VIEW_NOT_FOUND"):
        named_tables.merge_tables(spark, "no_such_table", target, f"{tmp_path}/storage", log)
    with pytest.raises(Exception, match="TABLE_OR_VIEW_NOT_FOUND"):
        named_tables.merge_tables(spark, "no_such_table", "still_absent", f"{tmp_path}/storage", log)
    assert content(spark, target) == before and not spark.catalog.tableExists("still_absent")
    assert [r.succeeded for r in spark.read.parquet(log).collect()] == [False] * 3


ROWS = [
    {**A, "clicks": 1, "hour": 1}, {**A, "clicks": 5}, {**A, "clicks": None, "hour": 1}, {**A, "clicks": 1, "hour": 1},
    {"ad_id": "A", "date": "2025-01-01"}, {"date": "2025-01-01", "cost": 2.0}, {"date": "2025-01-01", "cost": 2.0, "hour": 3},
    {"date": "2025-01-01", "cost": 3.0}, {"ad_id": "a", "cost": 1.0}, {"ad_id": "a", "cost": 1.0, "hour": 2}, {},
]


def test_repair_keeps_or_quarantines_every_row(spark, stored, tmp_path):
    table, quarantine = stored(*ROWS), f"{tmp_path}/quarantine"
    before = content(spark, table)
    result = named_tables.repair_history(spark, table, quarantine, f"{tmp_path}/storage")
    assert (result.kept, result.removed) == (6, 5)
    got = {(r.ad_id, str(r.date), r.clicks, r.cost, r._loaded_at.hour) for r in spark.table(table).collect()}
    assert got == {
        ("a", "2025-01-01", 1, None, 1), ("A", "2025-01-01", None, None, 0), (None, "2025-01-01", None, 2.0, 3),
        (None, "2025-01-01", None, 3.0, 0), ("a", "None", None, 1.0, 2), (None, "None", None, None, 0),
    }
    removed = spark.read.parquet(quarantine).drop("version")
    assert sorted(content(spark, table) + list(map(str, removed.collect()))) == before
    repaired = content(spark, table)
    again = named_tables.repair_history(spark, table, quarantine, f"{tmp_path}/storage")
    assert again.removed == 0 and content(spark, table) == repaired and removed.count() == 5


def test_failed_repair_leaves_history_and_can_run_again(spark, stored, tmp_path, monkeypatch):
    table, quarantine = stored(*ROWS), f"{tmp_path}/quarantine"
    before = content(spark, table)

    def fail(*args):
        raise OSError("made-up failure of the catalog")

    with monkeypatch.context() as broken:
        broken.setattr(named_tables, "adopt_version", fail)
        with pytest.raises(OSError):
            named_tables.repair_history(spark, table, quarantine, f"{tmp_path}/storage")
    assert content(spark, table) == before
    named_tables.repair_history(spark, table, quarantine, f"{tmp_path}/storage")
    assert spark.table(table).count() == 6 and spark.read.parquet(quarantine).count() == 5
