"""One run from pull to merged history.

The run works out its look-back window, asks a source for the roster and the insights of that window,
stages the records of listed advertisers and merges them into history. A source is a function
``source(date_from, date_to)`` that returns landed roster pages and landed responses: ``landed_source``
takes them from tables, ``api_source`` fetches them with the caller's API client and lands them first.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.functions.metrics import lookback_bounds
from adledger.operators.merge import UPSERT_HISTORY_SQL
from adledger.operators.responses import RECORDS_CTE_SQL, records
from adledger.operators.roster import listed_ids
from adledger.plans.sync import MergeResult, merge_or_create, stage_records
from adledger.schema import DEFAULT_SOURCE, FACT_COLUMNS, INSIGHT_LANDING_SCHEMA
from adledger.session import new_work_dir
from adledger.sources.extract import Fetch, extract_all

Source = Callable[[dt.date, dt.date], tuple[DataFrame, DataFrame]]


def landed_source(roster_pages: DataFrame, responses: DataFrame) -> Source:
    """A source that answers with the landed responses that were asked for exactly the window."""

    def pull(date_from: dt.date, date_to: dt.date) -> tuple[DataFrame, DataFrame]:
        asked = (F.col("date_from") == F.lit(date_from)) & (F.col("date_to") == F.lit(date_to))
        return roster_pages, responses.where(asked)

    return pull


def api_source(
    spark: SparkSession, roster_pages: DataFrame, run_id: int, fetch: Fetch, landing_path: str, bulk: bool = False
) -> Source:
    """A source that calls the API for every advertiser of the run's roster, at once or one by one."""

    def pull(date_from: dt.date, date_to: dt.date) -> tuple[DataFrame, DataFrame]:
        landed = extract_all(spark, roster_pages, run_id, fetch, landing_path, date_from, date_to, bulk)
        return roster_pages, spark.createDataFrame([], INSIGHT_LANDING_SCHEMA) if landed is None else landed

    return pull


@dataclass
class LookbackResult:
    date_from: dt.date
    date_to: dt.date
    staged: int
    rejected: int
    merge: MergeResult | None  # None when nothing was staged


def lookback_sync(
    spark: SparkSession,
    source: Source,
    staging_path: str,
    history_path: str,
    as_of: dt.date,
    days_back: int = 30,
    label: str = DEFAULT_SOURCE,
    quarantine_path: str | None = None,
    work_dir: str | None = None,
) -> LookbackResult:
    """Pull the ``days_back`` days before ``as_of`` and that day, and bring history up to date with them.

    Staged are the valid records inside the window whose advertiser the roster of the same run lists. The
    greatest fetched_at of the pull is their load instant. Rejected records go to the quarantine. History is
    created from staging when it is absent; a pull without records changes neither staging nor history, and
    a merge that would fail leaves history as it was.
    """
    work_dir = work_dir or new_work_dir(spark, "lookback")
    date_from, date_to = lookback_bounds(as_of, days_back)
    roster_pages, responses = source(date_from, date_to)
    pulled = {r.run_id: r.at for r in responses.groupBy("run_id").agg(F.max("fetched_at").alias("at")).collect()}
    if not pulled:
        return LookbackResult(date_from, date_to, 0, 0, None)
    runs = F.col("run_id").isin(list(pulled))
    listed = listed_ids(roster_pages.where(runs)).withColumn("listed", F.lit(True))
    wanted = records(responses).join(listed, ["run_id", "advertiser_id"], "left")
    wanted = wanted.withColumn("in_window", F.col("in_window") & F.col("listed").isNotNull()).drop("listed")
    staged, rejected = stage_records(
        spark, wanted, list(pulled), staging_path, max(pulled.values()), label, quarantine_path, f"{work_dir}/stage"
    )
    merged = merge_or_create(spark, staging_path, history_path, f"{work_dir}/merge") if staged else None
    return LookbackResult(date_from, date_to, staged, rejected, merged)


def _lookback_sql(days_back: int = 30) -> str:
    last = "(SELECT MAX(date_to) FROM pull_bulk)"
    pull = f"(SELECT * FROM pull_bulk WHERE date_to = {last} AND date_from = {last} - {days_back})"
    added = {"_loaded_at": f"(SELECT MAX(fetched_at) FROM {pull})", "_source": f"'{DEFAULT_SOURCE}'"}
    cols = ", ".join(f"{added[c]} AS {c}" if c in added else c for c in FACT_COLUMNS)
    return RECORDS_CTE_SQL.replace("insight_responses", pull) + f"""
, listed AS (
  SELECT DISTINCT run_id, unnest(body->>'$.data.advertisers.edges[*].node.id') AS advertiser_id FROM pull_roster
  WHERE json_valid(body)
), staged AS (
  SELECT {cols} FROM rec JOIN listed USING (run_id, advertiser_id)
  WHERE reason IS NULL AND date BETWEEN date_from AND date_to
)""" + UPSERT_HISTORY_SQL.replace("ad_staging", "staged")


# History after the pull of the last 31 landed days, in DuckDB SQL over the landed tables and ``ad_history``.
LOOKBACK_SYNC_SQL = _lookback_sql()
