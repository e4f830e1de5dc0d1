"""Which advertiser-days were asked for but never answered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adledger.operators.responses import RESPONSES_CTE_SQL, decode_responses


def asked_windows(responses: DataFrame) -> DataFrame:
    """One row per distinct response and advertiser it asked for: the window, and whether it was answered."""
    once = decode_responses(responses).dropDuplicates(["request_id"]).where(F.col("date_from") <= F.col("date_to"))
    return once.select(
        F.explode(F.array_distinct("advertiser_ids")).alias("advertiser_id"),
        "date_from",
        "date_to",
        F.col("status").isin("ok", "empty").alias("answered"),
        "fetched_at",
    ).where(F.col("advertiser_id").isNotNull())


def refetch_plan(responses: DataFrame) -> DataFrame:
    """Per advertiser, the date ranges that were asked for but that no response of any run answered."""
    return open_ranges(asked_windows(responses))


def open_ranges(windows: DataFrame) -> DataFrame:
    """The date ranges inside ``asked_windows`` that none of them answered.

    Windows are subtracted by their ends: each adds one at its first date and takes one away after its last,
    so running sums tell how many windows, and how many answered ones, cover the dates up to the next end. No
    window is spread over its dates.
    """
    step = F.explode(
        F.array(
            F.struct(F.col("date_from").alias("date"), F.lit(1).alias("step")),
            F.struct(F.date_add("date_to", 1).alias("date"), F.lit(-1).alias("step")),
        )
    ).alias("end")
    ends = windows.select("advertiser_id", "answered", step).groupBy("advertiser_id", "end.date").agg(
        F.sum("end.step").alias("asked"),
        F.sum(F.when(F.col("answered"), F.col("end.step")).otherwise(0)).alias("answered"),
    )
    by_date = Window.partitionBy("advertiser_id").orderBy("date")
    covered = ends.select(
        "advertiser_id",
        "date",
        ((F.sum("asked").over(by_date) > 0) & (F.sum("answered").over(by_date) == 0)).alias("open"),
    )
    # Neighbouring stretches of the same kind are one range: only changes stay, and each lasts until the next.
    changes = covered.withColumn("before", F.lag("open", 1, False).over(by_date)).where("open <> before")
    ranges = changes.withColumn("date_to", F.date_sub(F.lead("date").over(by_date), 1)).where("open")
    ranges = ranges.select("advertiser_id", F.col("date").alias("first"), F.col("date_to").alias("last"))
    # An answered window can't reach into an open range, so only failed ones are looked up.
    failed = windows.where(~F.col("answered"))
    tried = ranges.join(failed, "advertiser_id").where("date_from <= last and date_to >= first")
    return tried.groupBy("advertiser_id", F.col("first").alias("date_from"), F.col("last").alias("date_to")).agg(
        (F.datediff("last", "first") + 1).alias("days"),
        F.count(F.lit(1)).alias("attempts"),
        F.max("fetched_at").alias("last_attempt_at"),
    )


# The same by spreading every window over its dates, in DuckDB SQL over ``insight_responses``.
REFETCH_PLAN_SQL = RESPONSES_CTE_SQL + """
, ids AS (
  SELECT DISTINCT request_id, unnest(advertiser_ids) AS advertiser_id FROM insight_responses
), asked AS (
  SELECT st.request_id, advertiser_id, status IN ('ok', 'empty') AS answered, fetched_at,
    CAST(unnest(generate_series(date_from, date_to, INTERVAL 1 DAY)) AS DATE) AS date
  FROM st JOIN ids ON st.request_id = ids.request_id WHERE advertiser_id IS NOT NULL
), missing AS (
  SELECT advertiser_id, date FROM asked GROUP BY ALL HAVING NOT bool_or(answered)
), runs AS (
  SELECT *, date - CAST(ROW_NUMBER() OVER (PARTITION BY advertiser_id ORDER BY date) AS INTEGER) AS run FROM missing
)
SELECT runs.advertiser_id, MIN(date) AS date_from, MAX(date) AS date_to,
  CAST(COUNT(DISTINCT date) AS INTEGER) AS days, COUNT(DISTINCT request_id) AS attempts, MAX(fetched_at) AS last_attempt_at
FROM runs JOIN asked USING (advertiser_id, date) GROUP BY runs.advertiser_id, run
"""
