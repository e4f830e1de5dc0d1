"""Comparing the ads of a campaign by click rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adledger.functions.metrics import ctr


def creative_test(facts: DataFrame, threshold: float = 1.96) -> DataFrame:
    """Each ad against the other ads of its campaign: click rates, z score of their difference, and a verdict.

    The test is the two-proportion z test with a pooled rate. It has no score, and the verdict is 'unclear',
    where one side has no impressions or nobody or everybody clicked. Rows are summed to one per ad before a
    campaign's total is taken.
    """
    known = facts.dropna(subset=["ad_id", "campaign_id", "impressions", "clicks"])
    ads = known.groupBy("campaign_id", "ad_id").agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))
    campaign = Window.partitionBy("campaign_id")
    n, c = F.col("impressions"), F.col("clicks")
    ads = ads.select("*", (F.sum(n).over(campaign) - n).alias("m"), (F.sum(c).over(campaign) - c).alias("d"))
    m, rate = F.col("m"), (c + F.col("d")) / F.nullif(n + F.col("m"), F.lit(0))
    rated = ads.select("*", ctr(c, n).alias("ctr"), ctr("d", m).alias("others_ctr"), rate.alias("p"))
    possible = (n > 0) & (m > 0) & (F.col("p") > 0) & (F.col("p") < 1)
    error = F.sqrt(F.expr("p * (1 - p) * (1 / impressions + 1 / m)"))
    rated = rated.withColumn("z", F.when(possible, (F.col("ctr") - F.col("others_ctr")) / error))
    verdict = F.when(F.col("z") >= threshold, "better").when(F.col("z") <= -threshold, "worse").otherwise("unclear")
    return rated.select("campaign_id", "ad_id", "impressions", "clicks", "ctr", "others_ctr", "z", verdict.alias("verdict"))


CREATIVE_TEST_SQL = """
WITH ads AS (
  SELECT campaign_id, ad_id, CAST(SUM(impressions) AS BIGINT) AS n, CAST(SUM(clicks) AS BIGINT) AS c FROM ad_history
  WHERE ad_id IS NOT NULL AND campaign_id IS NOT NULL AND impressions IS NOT NULL AND clicks IS NOT NULL GROUP BY ALL
), sides AS (
  SELECT a.campaign_id, a.ad_id, a.n, a.c, COALESCE(SUM(o.n), 0) AS m, COALESCE(SUM(o.c), 0) AS d
  FROM ads a LEFT JOIN ads o ON o.campaign_id = a.campaign_id AND o.ad_id <> a.ad_id GROUP BY ALL
), rates AS (
  SELECT *, c / NULLIF(n, 0) AS ctr, d / NULLIF(m, 0) AS others_ctr, (c + d) / NULLIF(n + m, 0) AS p FROM sides
), scores AS (
  SELECT *, CASE WHEN n > 0 AND m > 0 AND p > 0 AND p < 1 THEN (ctr - others_ctr) / sqrt(p * (1 - p) * (1 / n + 1 / m)) END AS z
  FROM rates
)
SELECT campaign_id, ad_id, n AS impressions, c AS clicks, ctr, others_ctr, z,
  CASE WHEN z >= 1.96 THEN 'better' WHEN z <= -1.96 THEN 'worse' ELSE 'unclear' END AS verdict
FROM scores
"""
