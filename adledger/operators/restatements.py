"""Views across all landed runs: newest version of each ad-day, freshness, run outcomes.

Pulls overlap, so one ad-day arrives from several runs, restated upward for
recent days. The newest version is the candidate whose response arrived last
(ties to the greater request id, then position); one ``max_by`` aggregation
per key finds it, partially in each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.operators.responses import (
    RECORDS_CTE_SQL,
    decode_responses,
    records,
    stage_candidates,
    valid_records,
)
from adledger.operators.roster import response_advertisers
from adledger.schema import FACT_DATA_COLUMNS

NEWEST_ORDER = ["fetched_at", "request_id", "position"]


def newest_per_key(candidates: DataFrame, value_columns: list[str], key: list[str] | None = None) -> DataFrame:
    """One row per key: the newest candidate's values and the number of candidates."""
    key = key or ["ad_id", "date"]
    order = F.struct(*NEWEST_ORDER)
    agg = candidates.groupBy(*key).agg(
        F.max_by(F.struct(*value_columns), order).alias("v"),
        F.count(F.lit(1)).alias("versions"),
    )
    return agg.select(*key, *[F.col(f"v.{c}").alias(c) for c in value_columns if c not in key], "versions")


def latest_restatement(responses: DataFrame) -> DataFrame:
    """Newest reported version of every ad-day across all runs."""
    values = FACT_DATA_COLUMNS + ["advertiser_id", "run_id", "request_id", "fetched_at"]
    out = newest_per_key(stage_candidates(responses), values)
    return out.select(*values, "versions")


def landing_freshness(responses: DataFrame) -> DataFrame:
    """Per advertiser asked for: requests, failures, last attempt, last success, newest date."""
    asked = response_advertisers(responses)
    failed = F.col("status").isin("failed", "invalid")
    per = asked.groupBy("advertiser_id").agg(
        F.count_distinct("request_id").alias("responses"),
        F.count_distinct(F.when(failed, F.col("request_id"))).alias("failed"),
        F.max("fetched_at").alias("last_attempt_at"),
        F.max(F.when(F.col("status") == "ok", F.col("fetched_at"))).alias("last_ok_at"),
    )
    newest = (
        valid_records(responses)
        .where(F.col("advertiser_id").isNotNull())
        .groupBy("advertiser_id")
        .agg(F.max("date").alias("latest_date"))
    )
    return per.join(newest, "advertiser_id", "left").select(
        "advertiser_id", "responses", "failed", "last_attempt_at", "last_ok_at", "latest_date"
    )


def run_report(responses: DataFrame) -> DataFrame:
    """One row per landed run: window, response outcomes, staged and rejected records."""
    decoded = decode_responses(responses)
    windows = decoded.groupBy("run_id").agg(
        F.min("date_from").alias("date_from"),
        F.max("date_to").alias("date_to"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    per_response = decoded.select("request_id", "run_id", "status").dropDuplicates(["request_id"])
    outcomes = per_response.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("responses"),
        *[F.count_if(F.col("status") == s).alias(s) for s in ["failed", "invalid", "empty", "ok"]],
    )
    advertisers = (
        decoded.select("run_id", F.explode("advertiser_ids").alias("advertiser_id"))
        .groupBy("run_id")
        .agg(F.count_distinct("advertiser_id").alias("advertisers"))
    )
    recs = records(responses).groupBy("run_id").agg(
        F.count_if(F.col("reason").isNull() & F.col("in_window")).alias("records"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )
    out = (
        windows.join(outcomes, "run_id", "left")
        .join(advertisers, "run_id", "left")
        .join(recs, "run_id", "left")
    )
    return out.select(
        "run_id",
        "date_from",
        "date_to",
        "responses",
        "failed",
        "invalid",
        "empty",
        "ok",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
        F.coalesce("advertisers", F.lit(0)).cast("bigint").alias("advertisers"),
        "first_fetched_at",
        "last_fetched_at",
        F.when(F.coalesce("records", F.lit(0)) > 0, "success").otherwise("no_data").alias("status"),
    )


# DuckDB reference query, on the DuckDB decoding of the landed responses.

CANDIDATES_CTE_SQL = RECORDS_CTE_SQL + """
, cand AS (SELECT * FROM rec WHERE reason IS NULL AND date BETWEEN date_from AND date_to)
, ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY ad_id, date ORDER BY fetched_at DESC, request_id DESC, position DESC) AS rn,
    COUNT(*) OVER (PARTITION BY ad_id, date) AS versions
  FROM cand
), winner AS (SELECT * FROM ranked WHERE rn = 1)"""

LATEST_RESTATEMENT_SQL = CANDIDATES_CTE_SQL + f"""
SELECT {", ".join(FACT_DATA_COLUMNS)}, advertiser_id, run_id, request_id, fetched_at, versions FROM winner
"""
