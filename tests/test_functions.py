"""Column expressions on small hand-made values, including odd ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from adledger.functions import metrics


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_count_and_double_from_text(spark):
    values = ["12", "12.0", "12.5", "-12.5", "1e3", " 12", "n/a", "NaN", "1d", None, "9" * 30, "0.4999999999", "-0.5", "7." + "4" * 40]
    rows = one_column(spark, values).select(
        metrics.count_from_text("v").alias("n"), metrics.double_from_text("v").alias("d")
    ).collect()
    assert [r["n"] for r in rows] == [12, 12, 13, -13, 1000, None, None, None, None, None, None, 0, -1, 7]
    assert [r["d"] for r in rows][:5] == [12.0, 12.0, 12.5, -12.5, 1000.0]
    assert [r["d"] for r in rows][5:10] == [None] * 5


def test_lenient_numeric_turns_bad_text_and_nan_into_null(spark):
    rows = one_column(spark, ["7", "7.25", "n/a", "NaN", "", None]).select(
        metrics.lenient_numeric("v").alias("x")
    ).collect()
    assert [r["x"] for r in rows] == [7.0, 7.25, None, None, None, None]


def test_parse_iso_date_rejects_impossible_and_loose_dates(spark):
    rows = one_column(spark, ["2024-02-29", "2025-02-29", "2025-13-45", "2024-1-5", "2024", None]).select(
        metrics.parse_iso_date("v").alias("d")
    ).collect()
    assert [r["d"] for r in rows] == [dt.date(2024, 2, 29), None, None, None, None, None]


def test_rates_are_null_for_zero_or_null_sides(spark):
    df = spark.createDataFrame([(10, 1000, 2500.0), (0, 0, 700.0), (None, 10, 1.0)], "c long, i long, cost double")
    rows = df.select(
        metrics.ctr("c", "i").alias("ctr"),
        metrics.cpc_dollars("cost", "c").alias("cpc"),
        metrics.cpm_dollars("cost", "i").alias("cpm"),
    ).collect()
    assert [tuple(r) for r in rows] == [(0.01, 2.5, 25.0), (None, None, None), (None, None, 1.0)]


def test_lookback_and_epoch_millis(spark):
    assert metrics.lookback_bounds(dt.date(2025, 3, 1), 30) == (dt.date(2025, 1, 30), dt.date(2025, 3, 1))
    lo, hi = metrics.lookback_columns(F.lit("2025-03-01"), 30)
    row = spark.range(1).select(lo.alias("lo"), hi.alias("hi"), metrics.epoch_millis(F.lit(86_400_000)).alias("t")).first()
    assert (row["lo"], row["hi"]) == ("2025-01-30", "2025-03-01")
    assert row["t"] == dt.datetime(1970, 1, 2)


def test_week_and_month_start(spark):
    row = spark.range(1).select(
        metrics.week_start_monday(F.lit(dt.date(2025, 1, 5))).alias("w"),
        metrics.month_start(F.lit(dt.date(2025, 1, 5))).alias("m"),
    ).first()
    assert (row["w"], row["m"]) == (dt.date(2024, 12, 30), dt.date(2025, 1, 1))
