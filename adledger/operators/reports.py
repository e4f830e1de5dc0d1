"""Delivery and spend reports over a fact table (staging or history).

Every report is one declarative plan: a grouped aggregation (partial
aggregation before the shuffle, final after it), then rates computed from the
group's sums. Rates are ratios of sums, so a row with NULL clicks still adds
its impressions and cost. Sums skip NULLs and are NULL when every value is
NULL, except in the batch totals, which read 0 there.

Each report has a DuckDB query of the same result beside it (the ``*_SQL``
constants), over views named after the tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adledger.functions.metrics import (
    cents_to_dollars,
    cpc_dollars,
    cpm_dollars,
    ctr,
    format_count,
    format_money,
    month_start,
    safe_divide,
    sum_or_zero,
    week_start_monday,
)

SUMMARY_GROUP = ["date", "campaign_group_name", "campaign_name"]
SUMMARY_COLUMNS = [
    "date",
    "campaign_group_name",
    "campaign_name",
    "num_ads",
    "total_impressions",
    "total_clicks",
    "total_cost_cents",
    "total_cost_dollars",
    "ctr",
    "cpc_dollars",
    "cpm_dollars",
]


def _sum(c: str, alias: str | None = None) -> Column:
    return F.sum(c).alias(alias or c)


def campaign_daily_totals(facts: DataFrame, group_by: list[str] | None = None) -> DataFrame:
    """Totals and rates per date, campaign group name and campaign name.

    Names are compared exactly, NULL is a group value, and two campaigns that
    share both names form one group. ``num_ads`` counts distinct non-null ad ids.
    """
    keys = group_by or SUMMARY_GROUP
    agg = facts.groupBy(*keys).agg(
        F.count_distinct("ad_id").alias("num_ads"),
        _sum("impressions", "total_impressions"),
        _sum("clicks", "total_clicks"),
        F.sum(F.col("cost").cast("double")).alias("total_cost_cents"),
    )
    return agg.select(
        *keys,
        "num_ads",
        "total_impressions",
        "total_clicks",
        "total_cost_cents",
        cents_to_dollars("total_cost_cents").alias("total_cost_dollars"),
        ctr("total_clicks", "total_impressions").alias("ctr"),
        cpc_dollars("total_cost_cents", "total_clicks").alias("cpc_dollars"),
        cpm_dollars("total_cost_cents", "total_impressions").alias("cpm_dollars"),
    )


def performance_summary(facts: DataFrame, limit: int = 20) -> DataFrame:
    """Top campaign-days: newest date first, then highest cost, ``limit`` rows overall.

    Ties are broken by campaign group name, then campaign name. The sort and
    limit plan as a top-k (TakeOrderedAndProject): each task keeps only its
    best ``limit`` groups, so nothing close to the full result meets in one task.
    """
    return campaign_daily_totals(facts).orderBy(
        F.col("date").desc_nulls_last(),
        F.col("total_cost_cents").desc_nulls_last(),
        F.col("campaign_group_name").asc_nulls_last(),
        F.col("campaign_name").asc_nulls_last(),
    ).limit(limit)


def batch_totals(facts: DataFrame) -> DataFrame:
    """Grand totals of a pull; all-NULL columns and an empty table total 0."""
    return facts.agg(
        sum_or_zero(F.col("cost").cast("double")).cast("double").alias("total_cost_cents"),
        sum_or_zero("impressions").cast("bigint").alias("total_impressions"),
        sum_or_zero("clicks").cast("bigint").alias("total_clicks"),
        sum_or_zero("clickConversions").cast("bigint").alias("total_conversions"),
    ).select(
        "total_cost_cents",
        cents_to_dollars("total_cost_cents").alias("total_cost_dollars"),
        "total_impressions",
        "total_clicks",
        "total_conversions",
    )


def formatted_batch_totals(facts: DataFrame) -> DataFrame:
    """The batch totals as display text: thousands separators, dollars to cents."""
    t = batch_totals(facts)
    return t.select(
        format_count("total_cost_cents").alias("total_cost_cents"),
        format_money("total_cost_dollars").alias("total_cost_dollars"),
        format_count("total_impressions").alias("total_impressions"),
        format_count("total_clicks").alias("total_clicks"),
        format_count("total_conversions").alias("total_conversions"),
    )


def coverage_profile(facts: DataFrame) -> DataFrame:
    """Date range, distinct days, rows, and distinct group, campaign and ad ids."""
    return facts.agg(
        F.min("date").alias("earliest_date"),
        F.max("date").alias("latest_date"),
        F.count_distinct("date").alias("days_of_data"),
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("campaign_group_id").alias("num_campaign_groups"),
        F.count_distinct("campaign_id").alias("num_campaigns"),
        F.count_distinct("ad_id").alias("num_ads"),
    )


def sample_record(facts: DataFrame) -> DataFrame:
    """The first row by date, then ad id (NULLs last), for a person checking a run."""
    return (
        facts.orderBy(F.col("date").asc_nulls_last(), F.col("ad_id").asc_nulls_last())
        .select("date", "ad_id", "ad_name", "campaign_name", "impressions", "clicks", "cost")
        .limit(1)
    )


def ad_day_rates(facts: DataFrame) -> DataFrame:
    """Each stored row's own dollars, CTR, CPC and CPM."""
    return facts.select(
        "ad_id",
        "date",
        cents_to_dollars("cost").alias("cost_dollars"),
        ctr("clicks", "impressions").alias("ctr"),
        cpc_dollars("cost", "clicks").alias("cpc_dollars"),
        cpm_dollars("cost", "impressions").alias("cpm_dollars"),
    )


def _delivery(conversions: bool = True) -> list[Column]:
    cols = [_sum("impressions"), _sum("clicks")]
    if conversions:
        cols.append(F.sum("clickConversions").alias("conversions"))
    cols.append(F.sum(F.col("cost").cast("double")).alias("cost_cents"))
    return cols


def _rates(dollars: bool = False) -> list[Column]:
    cols = []
    if dollars:
        cols.append(cents_to_dollars("cost_cents").alias("cost_dollars"))
    cols += [
        ctr("clicks", "impressions").alias("ctr"),
        cpc_dollars("cost_cents", "clicks").alias("cpc_dollars"),
        cpm_dollars("cost_cents", "impressions").alias("cpm_dollars"),
    ]
    return cols


def advertiser_daily_spend(facts: DataFrame) -> DataFrame:
    """Spend, delivery and rates per advertiser and date (NULL is a group value)."""
    return (
        facts.groupBy("advertiser_id", "date")
        .agg(F.count_distinct("ad_id").alias("ads"), *_delivery())
        .select("advertiser_id", "date", "ads", "impressions", "clicks", "conversions", "cost_cents", *_rates(True))
    )


def advertiser_monthly_report(facts: DataFrame) -> DataFrame:
    """Monthly spend, delivery, conversions and rates per advertiser."""
    return (
        facts.where(F.col("date").isNotNull())
        .withColumn("month", month_start("date"))
        .groupBy("advertiser_id", "month")
        .agg(
            F.count_distinct("ad_id").alias("ads"),
            F.count_distinct("campaign_id").alias("campaigns"),
            *_delivery(),
        )
        .select(
            "advertiser_id", "month", "ads", "campaigns", "impressions", "clicks", "conversions",
            "cost_cents", *_rates(True),
        )
    )


def goal_type_performance(facts: DataFrame) -> DataFrame:
    """Monthly delivery, spend and rates per campaign goal type."""
    return (
        facts.where(F.col("date").isNotNull())
        .withColumn("month", month_start("date"))
        .groupBy("goalType", "month")
        .agg(F.count_distinct("campaign_id").alias("campaigns"), *_delivery())
        .select(
            "goalType", "month", "campaigns", "impressions", "clicks", "conversions", "cost_cents",
            safe_divide("conversions", "clicks").alias("conversion_rate"),
            *_rates(),
        )
    )


def campaign_lifetime_totals(facts: DataFrame) -> DataFrame:
    """Lifetime totals per campaign id, with its latest name and active days.

    The latest name is that of the row with the greatest date (NULL dates
    last), then the greatest load instant, then the greatest name; one
    ``max_by`` in the same aggregation finds it.
    """
    order = F.struct(
        F.col("date").isNotNull(),
        F.col("date"),
        F.col("_loaded_at"),
        F.col("campaign_name").isNotNull(),
        F.col("campaign_name"),
    )
    return (
        facts.where(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id")
        .agg(
            F.max_by("campaign_name", order).alias("latest_name"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count_distinct("date").alias("active_days"),
            F.count_distinct("ad_id").alias("ads"),
            *_delivery(),
        )
        .select(
            "campaign_id", "latest_name", "first_date", "last_date", "active_days", "ads",
            "impressions", "clicks", "conversions", "cost_cents", *_rates(),
        )
    )


def video_funnel(facts: DataFrame) -> DataFrame:
    """Video quartile funnel per campaign, over rows that report video starts."""
    agg = (
        facts.where(F.col("campaign_id").isNotNull() & F.col("videoStarts").isNotNull())
        .groupBy("campaign_id")
        .agg(
            F.sum("videoStarts").alias("starts"),
            F.sum("videoQ1Playbacks").alias("q1"),
            F.sum("videoQ2Playbacks").alias("q2"),
            F.sum("videoQ3Playbacks").alias("q3"),
            F.sum("videoCompletions").alias("completions"),
        )
    )
    return agg.select(
        "campaign_id", "starts", "q1", "q2", "q3", "completions",
        safe_divide("q1", "starts").alias("q1_rate"),
        safe_divide("q2", "starts").alias("q2_rate"),
        safe_divide("q3", "starts").alias("q3_rate"),
        safe_divide("completions", "starts").alias("completion_rate"),
    )


def conversion_rates(facts: DataFrame) -> DataFrame:
    """Conversions, conversion rate, cost per conversion and engagement rate per campaign."""
    agg = (
        facts.where(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id")
        .agg(
            _sum("clicks"),
            F.sum("clickConversions").alias("conversions"),
            _sum("engagements"),
            _sum("impressions"),
            F.sum(F.col("cost").cast("double")).alias("cost_cents"),
        )
    )
    return agg.select(
        "campaign_id", "clicks", "conversions", "engagements", "impressions", "cost_cents",
        safe_divide("conversions", "clicks").alias("conversion_rate"),
        (safe_divide("cost_cents", "conversions") / F.lit(100.0)).alias("cost_per_conversion_dollars"),
        safe_divide("engagements", "impressions").alias("engagement_rate"),
    )


def weekly_campaign_totals(facts: DataFrame) -> DataFrame:
    """Weekly delivery, spend and rates per campaign; weeks start on Monday."""
    return (
        facts.where(F.col("campaign_id").isNotNull() & F.col("date").isNotNull())
        .withColumn("week_start", week_start_monday("date"))
        .groupBy("campaign_id", "week_start")
        .agg(F.count_distinct("date").alias("days"), *_delivery(conversions=False))
        .select(
            "campaign_id", "week_start", "days", "impressions", "clicks", "cost_cents",
            ctr("clicks", "impressions").alias("ctr"),
            cpm_dollars("cost_cents", "impressions").alias("cpm_dollars"),
        )
    )


# DuckDB reference queries of the same results, over views named after the tables.

_RATES_SQL = """
  CAST(SUM(cost) AS DOUBLE) / 100 AS {dollars},
  CAST(SUM(clicks) AS DOUBLE) / NULLIF(CAST(SUM(impressions) AS DOUBLE), 0) AS ctr,
  CAST(SUM(cost) AS DOUBLE) / NULLIF(CAST(SUM(clicks) AS DOUBLE), 0) / 100 AS cpc_dollars,
  CAST(SUM(cost) AS DOUBLE) / NULLIF(CAST(SUM(impressions) AS DOUBLE), 0) * 10 AS cpm_dollars"""

CAMPAIGN_DAILY_TOTALS_SQL = f"""
SELECT date, campaign_group_name, campaign_name,
  COUNT(DISTINCT ad_id) AS num_ads,
  CAST(SUM(impressions) AS BIGINT) AS total_impressions,
  CAST(SUM(clicks) AS BIGINT) AS total_clicks,
  CAST(SUM(cost) AS DOUBLE) AS total_cost_cents,{_RATES_SQL.format(dollars="total_cost_dollars")}
FROM ad_history
GROUP BY date, campaign_group_name, campaign_name
"""

PERFORMANCE_SUMMARY_SQL = f"""
SELECT date, campaign_group_name, campaign_name,
  COUNT(DISTINCT ad_id) AS num_ads,
  CAST(SUM(impressions) AS BIGINT) AS total_impressions,
  CAST(SUM(clicks) AS BIGINT) AS total_clicks,
  CAST(SUM(cost) AS DOUBLE) AS total_cost_cents,{_RATES_SQL.format(dollars="total_cost_dollars")}
FROM ad_staging
GROUP BY date, campaign_group_name, campaign_name
ORDER BY date DESC NULLS LAST, total_cost_cents DESC NULLS LAST,
  campaign_group_name ASC NULLS LAST, campaign_name ASC NULLS LAST
LIMIT 20
"""

HISTORY_PERFORMANCE_SUMMARY_SQL = PERFORMANCE_SUMMARY_SQL.replace("FROM ad_staging", "FROM ad_history")

BATCH_TOTALS_SQL = """
SELECT CAST(COALESCE(SUM(cost), 0) AS DOUBLE) AS total_cost_cents,
  CAST(COALESCE(SUM(cost), 0) AS DOUBLE) / 100 AS total_cost_dollars,
  CAST(COALESCE(SUM(impressions), 0) AS BIGINT) AS total_impressions,
  CAST(COALESCE(SUM(clicks), 0) AS BIGINT) AS total_clicks,
  CAST(COALESCE(SUM(clickConversions), 0) AS BIGINT) AS total_conversions
FROM ad_staging
"""

COVERAGE_PROFILE_SQL = """
SELECT MIN(date) AS earliest_date, MAX(date) AS latest_date,
  COUNT(DISTINCT date) AS days_of_data, COUNT(*) AS total_rows,
  COUNT(DISTINCT campaign_group_id) AS num_campaign_groups,
  COUNT(DISTINCT campaign_id) AS num_campaigns, COUNT(DISTINCT ad_id) AS num_ads
FROM ad_staging
"""

AD_DAY_RATES_SQL = """
SELECT ad_id, date, cost / 100 AS cost_dollars,
  CAST(clicks AS DOUBLE) / NULLIF(impressions, 0) AS ctr,
  cost / NULLIF(clicks, 0) / 100 AS cpc_dollars,
  cost / NULLIF(impressions, 0) * 10 AS cpm_dollars
FROM ad_history
"""

ADVERTISER_DAILY_SPEND_SQL = f"""
SELECT advertiser_id, date, COUNT(DISTINCT ad_id) AS ads,
  CAST(SUM(impressions) AS BIGINT) AS impressions, CAST(SUM(clicks) AS BIGINT) AS clicks,
  CAST(SUM(clickConversions) AS BIGINT) AS conversions, CAST(SUM(cost) AS DOUBLE) AS cost_cents,{_RATES_SQL.format(dollars="cost_dollars")}
FROM ad_history GROUP BY advertiser_id, date
"""

ADVERTISER_MONTHLY_REPORT_SQL = f"""
SELECT advertiser_id, CAST(date_trunc('month', date) AS DATE) AS month,
  COUNT(DISTINCT ad_id) AS ads, COUNT(DISTINCT campaign_id) AS campaigns,
  CAST(SUM(impressions) AS BIGINT) AS impressions, CAST(SUM(clicks) AS BIGINT) AS clicks,
  CAST(SUM(clickConversions) AS BIGINT) AS conversions, CAST(SUM(cost) AS DOUBLE) AS cost_cents,{_RATES_SQL.format(dollars="cost_dollars")}
FROM ad_history WHERE date IS NOT NULL GROUP BY 1, 2
"""

GOAL_TYPE_PERFORMANCE_SQL = """
SELECT goalType, CAST(date_trunc('month', date) AS DATE) AS month,
  COUNT(DISTINCT campaign_id) AS campaigns,
  CAST(SUM(impressions) AS BIGINT) AS impressions, CAST(SUM(clicks) AS BIGINT) AS clicks,
  CAST(SUM(clickConversions) AS BIGINT) AS conversions, CAST(SUM(cost) AS DOUBLE) AS cost_cents,
  CAST(SUM(clickConversions) AS DOUBLE) / NULLIF(CAST(SUM(clicks) AS DOUBLE), 0) AS conversion_rate,
  CAST(SUM(clicks) AS DOUBLE) / NULLIF(CAST(SUM(impressions) AS DOUBLE), 0) AS ctr,
  CAST(SUM(cost) AS DOUBLE) / NULLIF(CAST(SUM(clicks) AS DOUBLE), 0) / 100 AS cpc_dollars,
  CAST(SUM(cost) AS DOUBLE) / NULLIF(CAST(SUM(impressions) AS DOUBLE), 0) * 10 AS cpm_dollars
FROM ad_history WHERE date IS NOT NULL GROUP BY 1, 2
"""

CAMPAIGN_LIFETIME_TOTALS_SQL = """
SELECT campaign_id,
  arg_max(campaign_name, (date IS NOT NULL, date, _loaded_at, campaign_name IS NOT NULL, campaign_name)) AS latest_name,
  MIN(date) AS first_date, MAX(date) AS last_date,
  COUNT(DISTINCT date) AS active_days, COUNT(DISTINCT ad_id) AS ads,
  CAST(SUM(impressions) AS BIGINT) AS impressions, CAST(SUM(clicks) AS BIGINT) AS clicks,
  CAST(SUM(clickConversions) AS BIGINT) AS conversions, CAST(SUM(cost) AS DOUBLE) AS cost_cents,
  CAST(SUM(clicks) AS DOUBLE) / NULLIF(CAST(SUM(impressions) AS DOUBLE), 0) AS ctr,
  CAST(SUM(cost) AS DOUBLE) / NULLIF(CAST(SUM(clicks) AS DOUBLE), 0) / 100 AS cpc_dollars,
  CAST(SUM(cost) AS DOUBLE) / NULLIF(CAST(SUM(impressions) AS DOUBLE), 0) * 10 AS cpm_dollars
FROM ad_history WHERE campaign_id IS NOT NULL GROUP BY campaign_id
"""

VIDEO_FUNNEL_SQL = """
SELECT campaign_id,
  CAST(SUM(videoStarts) AS BIGINT) AS starts, CAST(SUM(videoQ1Playbacks) AS BIGINT) AS q1,
  CAST(SUM(videoQ2Playbacks) AS BIGINT) AS q2, CAST(SUM(videoQ3Playbacks) AS BIGINT) AS q3,
  CAST(SUM(videoCompletions) AS BIGINT) AS completions,
  CAST(SUM(videoQ1Playbacks) AS DOUBLE) / NULLIF(CAST(SUM(videoStarts) AS DOUBLE), 0) AS q1_rate,
  CAST(SUM(videoQ2Playbacks) AS DOUBLE) / NULLIF(CAST(SUM(videoStarts) AS DOUBLE), 0) AS q2_rate,
  CAST(SUM(videoQ3Playbacks) AS DOUBLE) / NULLIF(CAST(SUM(videoStarts) AS DOUBLE), 0) AS q3_rate,
  CAST(SUM(videoCompletions) AS DOUBLE) / NULLIF(CAST(SUM(videoStarts) AS DOUBLE), 0) AS completion_rate
FROM ad_history WHERE campaign_id IS NOT NULL AND videoStarts IS NOT NULL GROUP BY campaign_id
"""

CONVERSION_RATES_SQL = """
SELECT campaign_id,
  CAST(SUM(clicks) AS BIGINT) AS clicks, CAST(SUM(clickConversions) AS BIGINT) AS conversions,
  CAST(SUM(engagements) AS BIGINT) AS engagements, CAST(SUM(impressions) AS BIGINT) AS impressions,
  CAST(SUM(cost) AS DOUBLE) AS cost_cents,
  CAST(SUM(clickConversions) AS DOUBLE) / NULLIF(CAST(SUM(clicks) AS DOUBLE), 0) AS conversion_rate,
  CAST(SUM(cost) AS DOUBLE) / NULLIF(CAST(SUM(clickConversions) AS DOUBLE), 0) / 100 AS cost_per_conversion_dollars,
  CAST(SUM(engagements) AS DOUBLE) / NULLIF(CAST(SUM(impressions) AS DOUBLE), 0) AS engagement_rate
FROM ad_history WHERE campaign_id IS NOT NULL GROUP BY campaign_id
"""

WEEKLY_CAMPAIGN_TOTALS_SQL = """
SELECT campaign_id, CAST(date_trunc('week', date) AS DATE) AS week_start,
  COUNT(DISTINCT date) AS days,
  CAST(SUM(impressions) AS BIGINT) AS impressions, CAST(SUM(clicks) AS BIGINT) AS clicks,
  CAST(SUM(cost) AS DOUBLE) AS cost_cents,
  CAST(SUM(clicks) AS DOUBLE) / NULLIF(CAST(SUM(impressions) AS DOUBLE), 0) AS ctr,
  CAST(SUM(cost) AS DOUBLE) / NULLIF(CAST(SUM(impressions) AS DOUBLE), 0) * 10 AS cpm_dollars
FROM ad_history WHERE campaign_id IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2
"""
