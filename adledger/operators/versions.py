"""What held when: campaigns by date, and reported facts by the time they were known."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adledger.operators.pull_modes import COMPARED
from adledger.operators.responses import stage_candidates
from adledger.operators.restatements import CANDIDATES_CTE_SQL

ATTRIBUTES = [
    "campaign_name", "campaign_group_id", "campaign_group_name", "goalType", "advertiser_id", "advertiser_name",
]


def campaign_versions(history: DataFrame) -> DataFrame:
    """One row per period in which a campaign's names, group, goal and advertiser stayed the same.

    A date's attributes are those of its row loaded last, ties going to the greater values. From a campaign's
    first stored date on, every date lies in exactly one version; the last version is open. Rows are reduced to
    one per campaign and date before the exchange, so the window sees no more than a campaign's dates.
    """
    known = history.where(F.col("campaign_id").isNotNull() & F.col("date").isNotNull())
    days = known.groupBy("campaign_id", "date").agg(F.max(F.struct("_loaded_at", *ATTRIBUTES)).alias("last"))
    days = days.select("campaign_id", "date", F.struct(*[f"last.{c}" for c in ATTRIBUTES]).alias("now"))
    by_date = Window.partitionBy("campaign_id").orderBy("date")
    starts = days.withColumn("before", F.lag("now").over(by_date)).where(~F.col("now").eqNullSafe(F.col("before")))
    until = F.lead("date").over(by_date)
    return starts.select(
        "campaign_id",
        F.row_number().over(by_date).alias("version"),
        *[F.col(f"now.{c}").alias(c) for c in ATTRIBUTES],
        F.col("date").alias("valid_from"),
        F.date_sub(until, 1).alias("valid_to"),
        until.isNull().alias("is_current"),
    )


_ATTRIBUTES = ", ".join(ATTRIBUTES)
CAMPAIGN_VERSIONS_SQL = f"""
WITH days AS (
  SELECT campaign_id, date, {_ATTRIBUTES} FROM ad_history WHERE campaign_id IS NOT NULL AND date IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY campaign_id, date
    ORDER BY _loaded_at DESC, {', '.join(f'{c} DESC NULLS LAST' for c in ATTRIBUTES)}) = 1
), runs AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY campaign_id ORDER BY date)
    - ROW_NUMBER() OVER (PARTITION BY campaign_id, {_ATTRIBUTES} ORDER BY date) AS run FROM days
), versions AS (
  SELECT campaign_id, {_ATTRIBUTES}, MIN(date) AS valid_from FROM runs GROUP BY campaign_id, {_ATTRIBUTES}, run
)
SELECT campaign_id, CAST(ROW_NUMBER() OVER w AS INTEGER) AS version, {_ATTRIBUTES}, valid_from,
  LEAD(valid_from) OVER w - 1 AS valid_to, LEAD(valid_from) OVER w IS NULL AS is_current
FROM versions WINDOW w AS (PARTITION BY campaign_id ORDER BY valid_from)
"""


def fact_versions(responses: DataFrame) -> DataFrame:
    """Every version of each ad-day that the platform reported, and from when to when it was the current one.

    The rows that are open at an instant give the facts as a report would have shown them then. Reports that
    arrive at the same moment count as one, the last by request and position; a repeated value starts no
    version, a return to an earlier one does. An ad-day has few reports, so the window's groups stay small.
    """
    reports = stage_candidates(responses).groupBy("ad_id", "date", "fetched_at").agg(
        F.max_by(F.struct(*COMPARED), F.struct("request_id", "position")).alias("now")
    )
    by_time = Window.partitionBy("ad_id", "date").orderBy("fetched_at")
    first = reports.withColumn("before", F.lag("now").over(by_time)).where(~F.col("now").eqNullSafe(F.col("before")))
    return first.select(
        "ad_id", "date", F.row_number().over(by_time).alias("version"), *[F.col(f"now.{c}").alias(c) for c in COMPARED],
        F.col("fetched_at").alias("known_from"), F.lead("fetched_at").over(by_time).alias("known_to"),
    )


_VALUES = ", ".join(COMPARED)
FACT_VERSIONS_SQL = CANDIDATES_CTE_SQL + f"""
, reports AS (
  SELECT ad_id, date, fetched_at, {_VALUES} FROM cand
  QUALIFY ROW_NUMBER() OVER (PARTITION BY ad_id, date, fetched_at ORDER BY request_id DESC, position DESC) = 1
), runs AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY ad_id, date ORDER BY fetched_at)
    - ROW_NUMBER() OVER (PARTITION BY ad_id, date, {_VALUES} ORDER BY fetched_at) AS run FROM reports
), versions AS (
  SELECT ad_id, date, {_VALUES}, MIN(fetched_at) AS known_from FROM runs GROUP BY ad_id, date, {_VALUES}, run
)
SELECT ad_id, date, CAST(ROW_NUMBER() OVER w AS INTEGER) AS version, {_VALUES}, known_from,
  LEAD(known_from) OVER w AS known_to
FROM versions WINDOW w AS (PARTITION BY ad_id, date ORDER BY known_from)
"""
