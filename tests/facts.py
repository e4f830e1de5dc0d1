"""Small fact tables for tests: every column NULL unless it is given."""

from __future__ import annotations

import datetime as dt

from adledger.schema import FACT_COLUMNS, FACT_SCHEMA


def day(text: str | None) -> dt.date | None:
    return dt.date.fromisoformat(text) if text else None


def facts(spark, *rows: dict):
    """A fact table of these rows; dates are given as text, load instants as an hour of one day."""
    full = []
    for row in rows:
        row = {"_source": "test", "hour": 0, **row}
        row["_loaded_at"] = dt.datetime(2025, 2, 1, row.pop("hour"))
        row["date"] = day(row.get("date"))
        full.append(tuple(row.get(c) for c in FACT_COLUMNS))
    return spark.createDataFrame(full, FACT_SCHEMA)
