"""Catch-up after failed requests: pull again what was never answered, and merge it into history.

A source is a function that takes the list of gaps (advertiser_id, date_from, date_to) and returns the
landed responses of the second pull.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.operators.gaps import REFETCH_PLAN_SQL, asked_windows, open_ranges
from adledger.operators.merge import UPSERT_HISTORY_SQL
from adledger.operators.responses import RECORDS_CTE_SQL, records
from adledger.operators.restatements import newest_per_key
from adledger.plans.sync import MergeResult, merge_or_create, stamp
from adledger.schema import DEFAULT_SOURCE, FACT_COLUMNS, FACT_DATA_COLUMNS
from adledger.session import new_work_dir
from adledger.sources.tables import replace_table

GapSource = Callable[[DataFrame], DataFrame]


@dataclass
class GapResult:
    gaps: DataFrame  # what was pulled again
    still_open: DataFrame  # what the second pull didn't answer either
    merge: MergeResult | None  # None when nothing was staged


def fill_gaps(
    spark: SparkSession,
    responses: DataFrame,
    source: GapSource,
    staging_path: str,
    history_path: str,
    label: str = DEFAULT_SOURCE,
    quarantine_path: str | None = None,
    work_dir: str | None = None,
) -> GapResult:
    """Pull the gaps that ``responses`` left and bring history up to date with them.

    Only valid records of an advertiser-day inside a gap are staged, the newest of each ad and date, with the
    instant at which it was fetched as its load instant. Other advertiser-days keep what history has, even if
    the source sends them too. Without such records staging and history stay as they were. All rejected
    records of the second pull go to the quarantine, which is replaced.
    """
    work_dir = work_dir or new_work_dir(spark, "gaps")
    windows = asked_windows(responses)
    open_ranges(windows).write.parquet(f"{work_dir}/gaps")
    gaps = spark.read.parquet(f"{work_dir}/gaps")
    if gaps.isEmpty():
        return GapResult(gaps, gaps, None)
    landed = source(gaps)
    records(landed).write.parquet(f"{work_dir}/records")
    parsed = spark.read.parquet(f"{work_dir}/records")
    if quarantine_path:
        rejects = parsed.where(F.col("reason").isNotNull())
        replace_table(rejects.select("request_id", "run_id", "position", "reason"), quarantine_path)

    gap = gaps.select("advertiser_id", F.col("date_from").alias("first"), F.col("date_to").alias("last"))
    candidates = parsed.where(F.col("reason").isNull() & F.col("in_window")).alias("r").join(
        gap.alias("g"), F.expr("r.advertiser_id = g.advertiser_id AND r.date BETWEEN g.first AND g.last"), "left_semi"
    )
    newest = newest_per_key(candidates, [*FACT_DATA_COLUMNS, "advertiser_id", "advertiser_name", "fetched_at"])
    stamp(newest, F.col("fetched_at"), label).write.parquet(f"{work_dir}/staged")
    staged = spark.read.parquet(f"{work_dir}/staged")
    merged = None
    if not staged.isEmpty():
        replace_table(staged, staging_path)
        merged = merge_or_create(spark, staging_path, history_path, f"{work_dir}/merge")

    answers = asked_windows(landed).where("answered")
    open_ranges(windows.unionByName(answers)).write.parquet(f"{work_dir}/still_open")
    return GapResult(gaps, spark.read.parquet(f"{work_dir}/still_open"), merged)


def _fill_gaps_sql() -> str:
    added = {"_loaded_at": "fetched_at", "_source": f"'{DEFAULT_SOURCE}'"}
    cols = ", ".join(f"{added[c]} AS {c}" if c in added else f"rec.{c}" for c in FACT_COLUMNS)
    return f"""
WITH gap AS ({REFETCH_PLAN_SQL}), staged AS ({RECORDS_CTE_SQL.replace("insight_responses", "pull_single")}
  SELECT {cols} FROM rec
  JOIN gap ON rec.advertiser_id = gap.advertiser_id AND rec.date BETWEEN gap.date_from AND gap.date_to
  WHERE reason IS NULL AND rec.date BETWEEN rec.date_from AND rec.date_to
  QUALIFY ROW_NUMBER() OVER (
    PARTITION BY rec.ad_id, rec.date ORDER BY fetched_at DESC, request_id DESC, position DESC) = 1
)""" + UPSERT_HISTORY_SQL.replace("ad_staging", "staged")


# History after the gaps of ``insight_responses`` are filled from ``pull_single``, in DuckDB SQL.
FILL_GAPS_SQL = _fill_gaps_sql()
