"""Audits of a stored fact table: repeated keys, NULLs, gaps, renames, hierarchy.

These feed the daily health check of the history table. Each is a grouped
aggregation or a window over a partition that is small by construction (one
ad's dates, one campaign's names), never a collection of a whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adledger.schema import FACT_COLUMNS


def duplicate_key_audit(facts: DataFrame) -> DataFrame:
    """Ad-day keys stored more than once, and whether the copies are identical.

    Grouping by all 23 columns first gives one row per distinct version
    (grouping treats NULL as equal to NULL); the second grouping counts
    copies and versions per key.
    """
    keyed = facts.where(F.col("ad_id").isNotNull() & F.col("date").isNotNull())
    versions = keyed.groupBy(*FACT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_key = versions.groupBy("ad_id", "date").agg(
        F.sum("n").alias("copies"), F.count(F.lit(1)).alias("versions")
    )
    return per_key.where(F.col("copies") >= 2).select(
        "ad_id", "date", "copies", "versions", (F.col("versions") == 1).alias("identical")
    )


def data_quality_profile(facts: DataFrame) -> DataFrame:
    """One row per column: total rows, NULL count and fraction, and rows with a NULL key, from one scan."""
    counts = facts.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("ad_id").isNull() | F.col("date").isNull()).alias("null_key_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in FACT_COLUMNS],
    )
    long = counts.unpivot(
        ids=["total_rows", "null_key_rows"], values=FACT_COLUMNS, variableColumnName="column_name", valueColumnName="null_count"
    )
    return long.select(
        "column_name",
        "total_rows",
        F.col("null_count").cast("bigint").alias("null_count"),
        F.try_divide(F.col("null_count").cast("double"), F.col("total_rows").cast("double")).alias(
            "null_fraction"
        ),
        "null_key_rows",
    )


def missing_days(facts: DataFrame) -> DataFrame:
    """Runs of calendar dates missing between an ad's stored dates."""
    days = (
        facts.where(F.col("ad_id").isNotNull() & F.col("date").isNotNull())
        .select("ad_id", "date")
        .distinct()
    )
    prev = F.lag("date").over(Window.partitionBy("ad_id").orderBy("date"))
    with_prev = days.withColumn("prev", prev)
    gaps = with_prev.where(F.datediff("date", "prev") > 1)
    return gaps.select(
        "ad_id",
        F.date_add("prev", 1).alias("gap_start"),
        F.date_sub("date", 1).alias("gap_end"),
        (F.datediff("date", "prev") - 1).cast("int").alias("gap_days"),
    )


def renamed_campaigns(facts: DataFrame) -> DataFrame:
    """Campaign ids seen under two or more names, with first and latest name.

    Names are first reduced to one row per (campaign, name) with its first
    and last date. Ordering those rows by (first date, name) puts the first
    name at rank 1, and the earliest date of any other name at rank 2.
    """
    names = (
        facts.where(
            F.col("campaign_id").isNotNull() & F.col("date").isNotNull() & F.col("campaign_name").isNotNull()
        )
        .groupBy("campaign_id", "campaign_name")
        .agg(F.min("date").alias("first_seen"), F.max("date").alias("last_seen"))
    )
    rank = F.row_number().over(Window.partitionBy("campaign_id").orderBy("first_seen", "campaign_name"))
    ranked = names.withColumn("rn", rank)
    per_campaign = ranked.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("names"),
        F.max(F.when(F.col("rn") == 1, F.col("campaign_name"))).alias("first_name"),
        F.max_by("campaign_name", F.struct("last_seen", "campaign_name")).alias("latest_name"),
        F.min(F.when(F.col("rn") == 2, F.col("first_seen"))).alias("renamed_on"),
    )
    return per_campaign.where(F.col("names") >= 2)


def shared_campaign_names(facts: DataFrame) -> DataFrame:
    """(group name, campaign name) pairs used by two or more campaign ids."""
    pairs = (
        facts.where(F.col("campaign_id").isNotNull())
        .select("campaign_group_name", "campaign_name", "campaign_id")
        .distinct()
    )
    return (
        pairs.groupBy("campaign_group_name", "campaign_name")
        .agg(
            F.count(F.lit(1)).alias("campaigns"),
            F.array_sort(F.collect_list("campaign_id")).alias("campaign_ids"),
        )
        .where(F.col("campaigns") >= 2)
    )


def _parents(facts: DataFrame, level: str, child: str, parent: str) -> DataFrame:
    links = (
        facts.where(F.col(child).isNotNull() & F.col(parent).isNotNull())
        .select(F.col(child).alias("child_id"), F.col(parent).alias("parent"))
        .distinct()
    )
    return (
        links.groupBy("child_id")
        .agg(F.count(F.lit(1)).alias("parent_count"), F.array_sort(F.collect_list("parent")).alias("parents"))
        .where(F.col("parent_count") >= 2)
        .select(F.lit(level).alias("level"), "child_id", "parent_count", "parents")
    )


def hierarchy_conflicts(facts: DataFrame) -> DataFrame:
    """Ads under two or more campaigns, and campaigns under two or more groups."""
    return _parents(facts, "ad", "ad_id", "campaign_id").unionByName(
        _parents(facts, "campaign", "campaign_id", "campaign_group_id")
    )


def ad_dimension_latest(facts: DataFrame) -> DataFrame:
    """Current attributes of each ad: those of its latest row (greatest date, then load)."""
    attrs = [
        "ad_name", "campaign_id", "campaign_name", "campaign_group_id", "campaign_group_name",
        "goalType", "advertiser_id",
    ]
    order = F.struct(F.col("date").isNotNull(), F.col("date"), F.col("_loaded_at"))
    agg = (
        facts.where(F.col("ad_id").isNotNull())
        .groupBy("ad_id")
        .agg(
            F.max_by(F.struct(*attrs), order).alias("latest"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count(F.lit(1)).alias("rows"),
        )
    )
    return agg.select("ad_id", *[F.col(f"latest.{a}").alias(a) for a in attrs], "first_date", "last_date", "rows")


DUPLICATE_KEY_AUDIT_SQL = """
WITH v AS (
  SELECT ad_id, date, COUNT(*) AS n FROM ad_history
  WHERE ad_id IS NOT NULL AND date IS NOT NULL
  GROUP BY ALL_COLUMNS
)
SELECT ad_id, date, CAST(SUM(n) AS BIGINT) AS copies, COUNT(*) AS versions, COUNT(*) = 1 AS identical
FROM v GROUP BY ad_id, date HAVING SUM(n) >= 2
""".replace("ALL_COLUMNS", ", ".join(FACT_COLUMNS))

DATA_QUALITY_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(*) AS total_rows, "
    f"CAST(COUNT(*) - COUNT({c}) AS BIGINT) AS null_count, "
    f"CAST(COUNT(*) - COUNT({c}) AS DOUBLE) / NULLIF(COUNT(*), 0) AS null_fraction, "
    f"COUNT(*) FILTER (ad_id IS NULL OR date IS NULL) AS null_key_rows FROM ad_history"
    for c in FACT_COLUMNS
)

MISSING_DAYS_SQL = """
WITH d AS (SELECT DISTINCT ad_id, date FROM ad_history WHERE ad_id IS NOT NULL AND date IS NOT NULL),
p AS (SELECT ad_id, date, LAG(date) OVER (PARTITION BY ad_id ORDER BY date) AS prev FROM d)
SELECT ad_id, CAST(prev + INTERVAL 1 DAY AS DATE) AS gap_start, CAST(date - INTERVAL 1 DAY AS DATE) AS gap_end,
  CAST(date_diff('day', prev, date) - 1 AS INTEGER) AS gap_days
FROM p WHERE date_diff('day', prev, date) > 1
"""

RENAMED_CAMPAIGNS_SQL = """
WITH n AS (
  SELECT campaign_id, campaign_name, MIN(date) AS first_seen, MAX(date) AS last_seen
  FROM ad_history
  WHERE campaign_id IS NOT NULL AND date IS NOT NULL AND campaign_name IS NOT NULL
  GROUP BY 1, 2
), r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY campaign_id ORDER BY first_seen, campaign_name) AS rn FROM n
)
SELECT campaign_id, COUNT(*) AS names,
  MAX(CASE WHEN rn = 1 THEN campaign_name END) AS first_name,
  arg_max(campaign_name, (last_seen, campaign_name)) AS latest_name,
  MIN(CASE WHEN rn = 2 THEN first_seen END) AS renamed_on
FROM r GROUP BY campaign_id HAVING COUNT(*) >= 2
"""

SHARED_CAMPAIGN_NAMES_SQL = """
WITH p AS (SELECT DISTINCT campaign_group_name, campaign_name, campaign_id FROM ad_history WHERE campaign_id IS NOT NULL)
SELECT campaign_group_name, campaign_name, COUNT(*) AS campaigns, list_sort(list(campaign_id)) AS campaign_ids
FROM p GROUP BY 1, 2 HAVING COUNT(*) >= 2
"""

HIERARCHY_CONFLICTS_SQL = """
WITH a AS (SELECT DISTINCT ad_id AS child_id, campaign_id AS parent FROM ad_history
           WHERE ad_id IS NOT NULL AND campaign_id IS NOT NULL),
c AS (SELECT DISTINCT campaign_id AS child_id, campaign_group_id AS parent FROM ad_history
      WHERE campaign_id IS NOT NULL AND campaign_group_id IS NOT NULL)
SELECT 'ad' AS level, child_id, COUNT(*) AS parent_count, list_sort(list(parent)) AS parents
FROM a GROUP BY child_id HAVING COUNT(*) >= 2
UNION ALL
SELECT 'campaign' AS level, child_id, COUNT(*) AS parent_count, list_sort(list(parent)) AS parents
FROM c GROUP BY child_id HAVING COUNT(*) >= 2
"""
