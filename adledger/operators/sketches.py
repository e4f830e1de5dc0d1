"""Approximate aggregates over the history table.

Distinct ads use DataSketches HyperLogLog sketches and quantiles use
Spark's mergeable quantile summaries (``percentile_approx``); both aggregate
partially in each task and merge small sketches after the shuffle, so their
cost does not depend on how rows are spread over keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.functions.metrics import month_start

# Log2 of the sketch's registers: a standard error below 1%, and near-exact counts of small groups.
DISTINCT_BITS = 14
# Accuracy of the quantile summary: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def approx_distinct_ads(facts: DataFrame) -> DataFrame:
    """Approximate distinct ads and exact rows per advertiser and month."""
    return (
        facts.where(F.col("ad_id").isNotNull() & F.col("date").isNotNull())
        .withColumn("month", month_start("date"))
        .groupBy("advertiser_id", "month")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("ad_id", DISTINCT_BITS)).alias("approx_ads"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def approx_cpc_quantiles(facts: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile cost per click (dollars) by goal type."""
    rows = facts.where((F.col("clicks") > 0) & F.col("cost").isNotNull()).withColumn(
        "cpc", F.col("cost").cast("double") / F.col("clicks").cast("double") / F.lit(100.0)
    )
    q = F.percentile_approx("cpc", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = rows.groupBy("goalType").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("goalType", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def heavy_advertisers(facts: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Advertisers holding at least ``min_share`` of all rows.

    Per-advertiser counts are aggregated in each task before the shuffle, so
    a hot advertiser costs one partial row per task; the counts are exact,
    which is tighter than the estimate bound a heavy-hitter sketch gives.
    The total is a scalar subquery.
    """
    total = facts.agg(F.count(F.lit(1))).scalar()
    counts = facts.groupBy("advertiser_id").agg(F.count(F.lit(1)).alias("rows_estimate"))
    share = F.col("rows_estimate").cast("double") / total.cast("double")
    return counts.withColumn("share", share).where(F.col("share") >= min_share)
