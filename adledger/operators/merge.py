"""Planning the merge of staged facts into history on (ad_id, date).

The merge is one shuffle: target and source rows are unioned and a window
over the key decides each row's fate. Keys compare with plain equality, so a
row with a NULL ad_id or date never matches: it passes straight through
(source rows are inserted, target rows kept). Such rows carry a salt (a hash
of the row) in the window's partition key, so NULL keys, however many, are
spread over tasks instead of piling into one; every keyed row has salt 0.

Upsert rules: a target row whose key has exactly one source row takes all 21
non-key columns from it, NULLs included; each target copy of a key is
updated; a source row whose key no target row has is inserted, every copy
included; target rows without a match stay; nothing is deleted. A target
row matching two or more source rows is a conflict, flagged per row so the
caller can fail before anything is published.

The newest-wins rules (used by streaming) take a source that holds at most
one row per key: it replaces every target row of its key unless that row is
already newer, and is inserted once when the key is absent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adledger.schema import FACT_COLUMNS, KEY, NON_KEY_COLUMNS

SIDE = "_side"
CONFLICT = "_conflict"
OUTCOME = "_outcome"
TARGET, SOURCE = 0, 1


def _keyed(df: DataFrame | None = None) -> Column:
    return F.col("ad_id").isNotNull() & F.col("date").isNotNull()


KEYED = "_keyed"
SALT = "_salt"
# Spread of NULL-key rows over window partitions.
NULL_KEY_SPREAD = 4096


def _tagged(target: DataFrame, source: DataFrame, extra: list[str] | None = None) -> DataFrame:
    cols = FACT_COLUMNS + (extra or [])
    t = target.select(*cols).withColumn(SIDE, F.lit(TARGET))
    s = source.select(*cols).withColumn(SIDE, F.lit(SOURCE))
    both = t.unionByName(s).withColumn(KEYED, _keyed())
    salt = F.when(F.col(KEYED), F.lit(0)).otherwise(F.pmod(F.xxhash64(*cols, SIDE), F.lit(NULL_KEY_SPREAD)))
    return both.withColumn(SALT, salt)


def _window() -> Window:
    return Window.partitionBy(*KEY, SALT)


def plan_upsert(target: DataFrame, source: DataFrame) -> DataFrame:
    """The target after merging the source, with ``_conflict`` and ``_outcome`` per row.

    ``_outcome`` is ``updated``, ``inserted`` or ``kept``. Only the target
    rows whose date the source touches need to be passed in; the result then
    replaces exactly those dates.
    """
    w = _window()
    is_source = F.col(SIDE) == SOURCE
    src_values = F.struct(*[F.col(c) for c in NON_KEY_COLUMNS])
    scored = _tagged(target, source).select(
        *FACT_COLUMNS,
        SIDE,
        KEYED,
        F.sum(F.col(SIDE)).over(w).alias("_n_src"),
        F.min(F.col(SIDE)).over(w).alias("_min_side"),
        F.first(F.when(is_source, src_values), ignorenulls=True).over(w).alias("_src"),
    )
    keyed = F.col(KEYED)
    is_target = F.col(SIDE) == TARGET
    has_target = keyed & (F.col("_min_side") == TARGET)
    n_src = F.col("_n_src")
    # Source rows survive only when no target row has their key.
    kept = scored.where(is_target | ~has_target)
    update = keyed & is_target & (n_src == 1)
    out_cols = [
        F.col(c) if c in KEY else F.when(update, F.col(f"_src.{c}")).otherwise(F.col(c)).alias(c)
        for c in FACT_COLUMNS
    ]
    return kept.select(
        *out_cols,
        (keyed & is_target & (n_src >= 2)).alias(CONFLICT),
        F.when(update, "updated").when(is_source, "inserted").otherwise("kept").alias(OUTCOME),
    )


RUN = "run_id"
REPLACED_BY = "replaced_by"
COPIES = "copies"


def first_conflict(target: DataFrame, source: DataFrame) -> int | None:
    """The least run whose upsert would fail, when the runs in ``source`` are merged in ascending ``run_id`` order.

    A run that repeats a key fails unless it is the one that brings the key in.
    """
    keys = target.where(_keyed()).select(*KEY, F.lit(TARGET).alias(SIDE), F.lit(None).cast("bigint").alias(RUN))
    keys = keys.unionByName(source.where(_keyed()).select(*KEY, F.lit(SOURCE).alias(SIDE), F.col(RUN).cast("bigint")))
    seen = F.struct(SIDE, RUN)
    counted = keys.groupBy(*KEY, SIDE, RUN).count().withColumn("_first", F.min(seen).over(Window.partitionBy(*KEY)))
    failing = (F.col(SIDE) == SOURCE) & (F.col("count") > 1) & (F.col("_first") < seen)
    return counted.where(failing).agg(F.min(RUN)).first()[0]


def plan_replay(target: DataFrame, source: DataFrame) -> DataFrame:
    """Every version the target's rows take while the runs in ``source`` are merged in ascending ``run_id`` order.

    Each run is merged by the upsert rules; none may conflict. A version is a fact row with the run that wrote it
    (NULL: the target held it before), the run that replaced it (NULL: it stands after the last run), and how many
    equal rows it stands for. So the target after run R is the versions written up to R and not replaced up to R.
    """
    both = _tagged(target.withColumn(RUN, F.lit(None).cast("bigint")), source, [RUN])
    w, keyed, is_source = _window(), F.col(KEYED), F.col(SIDE) == SOURCE
    later = w.orderBy(F.desc(RUN)).rangeBetween(Window.unboundedPreceding, -1)  # for a NULL run: all runs
    scored = both.select(
        "*",
        F.min(RUN).over(later).alias("_next"),
        F.min(RUN).over(w).alias("_first"),
        F.count_if(~is_source).over(w).alias("_stored"),
    ).withColumn("_brought", F.count_if(F.col(RUN) == F.col("_first")).over(w))
    # A run that finds its key updates every row of it: those stored, or else those the key's first run inserted.
    found = F.when(F.col("_stored") > 0, F.col("_stored")).when(F.col(RUN) > F.col("_first"), F.col("_brought"))
    return scored.select(
        *FACT_COLUMNS,
        RUN,
        F.when(keyed, F.col("_next")).alias(REPLACED_BY),
        F.coalesce(F.when(keyed & is_source, found), F.lit(1)).cast("int").alias(COPIES),
    )


def standing(versions: DataFrame) -> DataFrame:
    """The fact rows that stand after the last run of a planned replay."""
    rows = versions.where(F.col(REPLACED_BY).isNull())
    return rows.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col(COPIES)))).select(*FACT_COLUMNS)


def plan_newest(target: DataFrame, source: DataFrame, order: list[str] | None = None) -> DataFrame:
    """The target after applying a one-row-per-key source under newest-wins.

    ``order`` names the columns (present in both) whose struct decides which
    version is newer; the default is the load instant. A target row is
    replaced when its order is not greater than the source's, so replaying
    the same source changes nothing.
    """
    order = order or ["_loaded_at"]
    extra = [c for c in order if c not in FACT_COLUMNS]
    w = _window()
    is_source = F.col(SIDE) == SOURCE
    value_cols = NON_KEY_COLUMNS + extra
    scored = _tagged(target, source, extra).select(
        *FACT_COLUMNS,
        *extra,
        SIDE,
        KEYED,
        F.min(F.col(SIDE)).over(w).alias("_min_side"),
        F.first(F.when(is_source, F.struct(*[F.col(c) for c in value_cols])), ignorenulls=True)
        .over(w)
        .alias("_src"),
    )
    keyed = F.col(KEYED)
    is_target = F.col(SIDE) == TARGET
    has_target = keyed & (F.col("_min_side") == TARGET)
    kept = scored.where(is_target | ~has_target)
    newer = F.struct(*[F.col(f"_src.{c}") for c in order]) >= F.struct(*[F.col(c) for c in order])
    update = keyed & is_target & F.col("_src").isNotNull() & newer
    out_cols = [
        F.col(c) if c in KEY else F.when(update, F.col(f"_src.{c}")).otherwise(F.col(c)).alias(c)
        for c in FACT_COLUMNS + extra
    ]
    return kept.select(
        *out_cols,
        F.lit(False).alias(CONFLICT),
        F.when(update, "updated").when(is_source, "inserted").otherwise("kept").alias(OUTCOME),
    )


def upsert_matched(source: DataFrame, target: DataFrame) -> DataFrame:
    """Target rows the upsert updates, shown after the update.

    Running it fails when any target row matches two or more source rows, as
    the merge itself does.
    """
    merged = plan_upsert(_on_dates_of(source, target), source)
    conflict = F.raise_error(F.lit("a history row matches two or more staged rows")).cast("boolean")
    return merged.where(F.when(F.col(CONFLICT), conflict).otherwise(F.col(OUTCOME) == "updated")).select(*FACT_COLUMNS)


def _on_dates_of(source: DataFrame, target: DataFrame) -> DataFrame:
    """Target rows between the source's first and last date: no others can match."""
    first, last = source.agg(F.min("date")).scalar(), source.agg(F.max("date")).scalar()
    return target.where((F.col("date") >= first) & (F.col("date") <= last))


def upsert_inserted(source: DataFrame, target: DataFrame) -> DataFrame:
    """Source rows whose key no target row has; NULL keys are always listed."""
    target = _on_dates_of(source, target)
    keys = target.where(_keyed(target)).select(*KEY).distinct()
    keyed = source.where(_keyed(source)).join(keys, KEY, "left_anti")
    return keyed.unionByName(source.where(~_keyed(source))).select(*FACT_COLUMNS)


def unrefreshed_rows(source: DataFrame, target: DataFrame) -> DataFrame:
    """Target rows in the source's date window whose key the source no longer carries."""
    in_window = _on_dates_of(source, target).where(F.col("ad_id").isNotNull())
    keys = source.where(_keyed(source)).select(*KEY).distinct()
    return in_window.join(keys, KEY, "left_anti").select(*FACT_COLUMNS)


_AUDITED = ["impressions", "clicks", "clickConversions", "cost"]


def _pairs(source: DataFrame, target: DataFrame) -> DataFrame:
    target = _on_dates_of(source, target)
    t = target.where(_keyed(target)).select(*KEY, *[F.col(c).alias(f"old_{c}") for c in _AUDITED])
    s = source.where(_keyed(source)).select(*KEY, *[F.col(c).alias(f"new_{c}") for c in _AUDITED])
    return t.join(s, KEY, "inner")


def _changed() -> Column:
    diff = F.lit(False)
    for c in _AUDITED:
        diff = diff | ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    return diff


def restatement_audit(source: DataFrame, target: DataFrame) -> DataFrame:
    """Old and new metric values wherever the source restates a stored ad-day."""
    cols = ["ad_id", "date"] + [f"{p}_{c}" for c in _AUDITED for p in ("old", "new")]
    return _pairs(source, target).where(_changed()).select(*cols)


def restatement_by_lag(source: DataFrame, target: DataFrame, as_of=None) -> DataFrame:
    """How much the source changes stored ad-days, by days from the fact's date to ``as_of``."""
    as_of_col = F.lit(as_of).cast("date") if as_of is not None else source.agg(F.max("date")).scalar()
    pairs = _pairs(source, target).withColumn("lag", F.datediff(as_of_col, F.col("date")).cast("int"))

    def delta(c: str) -> Column:
        both = F.col(f"old_{c}").isNotNull() & F.col(f"new_{c}").isNotNull()
        return F.coalesce(F.sum(F.when(both, F.col(f"new_{c}") - F.col(f"old_{c}"))), F.lit(0))

    return pairs.groupBy("lag").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(_changed()).alias("changed"),
        delta("impressions").cast("bigint").alias("impressions_delta"),
        delta("clicks").cast("bigint").alias("clicks_delta"),
        delta("clickConversions").cast("bigint").alias("conversions_delta"),
        delta("cost").cast("double").alias("cost_delta_cents"),
    )


SETTLING = {"clicks": "clicks", "clickConversions": "conversions", "cost": "cost_cents"}


def settled_forecast(source: DataFrame, target: DataFrame) -> DataFrame:
    """Where each date of a pull will settle, judged by how much the pull restates dates of each age.

    ``target`` holds the values of the day before the pull. A date of lag k-1 is expected to grow, metric by
    metric, as the dates of lag k have just grown, then as those of lag k+1, up to the oldest lag of the pull.
    Everything is summed to one row per date before the factors are multiplied.
    """
    both = {c: F.col(f"old_{c}").isNotNull() & F.col(f"new_{c}").isNotNull() for c in SETTLING}
    sums = _pairs(source, target).groupBy("date").agg(
        *[F.sum(F.when(both[c], F.col(f"{side}_{c}"))).alias(f"{side}_{c}") for c in SETTLING for side in ("old", "new")]
    )
    growth = sums.select(
        "date", *[F.coalesce(F.try_divide(f"new_{c}", f"old_{c}"), F.lit(1.0)).alias(f"growth_{c}") for c in SETTLING]
    )
    dated = source.where(F.col("date").isNotNull())
    reported = dated.groupBy("date").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in SETTLING])
    older = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)  # one row per date of the pull

    def factor(c: str) -> Column:
        return F.coalesce(F.product(F.coalesce(f"growth_{c}", F.lit(1.0))).over(older), F.lit(1.0))

    return reported.join(growth, "date", "left").select(
        "date",
        F.datediff(F.max("date").over(Window.partitionBy()), "date").alias("lag"),
        *[F.col(c).alias(f"reported_{name}") for c, name in SETTLING.items()],
        *[(F.col(c) * factor(c)).alias(f"settled_{name}") for c, name in SETTLING.items()],
    )


def _settled_sql() -> str:
    growth = ", ".join(
        f"COALESCE(SUM(s.{c}) FILTER (h.{c} IS NOT NULL) / NULLIF(CAST(SUM(h.{c}) FILTER (s.{c} IS NOT NULL) AS DOUBLE), 0), 1) AS g_{c}"
        for c in SETTLING
    )
    settled = ", ".join(
        f"r.{c} * COALESCE((SELECT PRODUCT(g_{c}) FROM growth g WHERE g.date < r.date), 1) AS settled_{name}"
        for c, name in SETTLING.items()
    )
    return f"""
WITH growth AS (
  SELECT s.date, {growth} FROM ad_staging s JOIN ad_history h ON h.ad_id = s.ad_id AND h.date = s.date GROUP BY s.date
), r AS (
  SELECT date, {', '.join(f'COALESCE(SUM({c}), 0) AS {c}' for c in SETTLING)} FROM ad_staging
  WHERE date IS NOT NULL GROUP BY date
)
SELECT date, CAST((SELECT MAX(date) FROM r) - date AS INTEGER) AS lag,
  CAST(clicks AS BIGINT) AS reported_clicks, CAST(clickConversions AS BIGINT) AS reported_conversions,
  cost AS reported_cost_cents, {settled}
FROM r
"""


# Correlated by date: the growth of all older dates of the pull, multiplied.
SETTLED_FORECAST_SQL = _settled_sql()

_FACT_LIST = ", ".join(FACT_COLUMNS)
_KEYED_SQL = "ad_id IS NOT NULL AND date IS NOT NULL"

UPSERT_INSERTED_SQL = f"""
SELECT {_FACT_LIST} FROM ad_staging s
WHERE s.ad_id IS NULL OR s.date IS NULL
   OR NOT EXISTS (SELECT 1 FROM ad_history h WHERE h.ad_id = s.ad_id AND h.date = s.date)
"""

UNREFRESHED_ROWS_SQL = f"""
SELECT {_FACT_LIST} FROM ad_history h
WHERE h.ad_id IS NOT NULL
  AND h.date BETWEEN (SELECT MIN(date) FROM ad_staging) AND (SELECT MAX(date) FROM ad_staging)
  AND NOT EXISTS (SELECT 1 FROM ad_staging s WHERE s.ad_id = h.ad_id AND s.date = h.date)
"""

RESTATEMENT_AUDIT_SQL = """
SELECT h.ad_id, h.date,
  h.impressions AS old_impressions, s.impressions AS new_impressions,
  h.clicks AS old_clicks, s.clicks AS new_clicks,
  h.clickConversions AS old_clickConversions, s.clickConversions AS new_clickConversions,
  h.cost AS old_cost, s.cost AS new_cost
FROM ad_history h JOIN ad_staging s ON h.ad_id = s.ad_id AND h.date = s.date
WHERE h.impressions IS DISTINCT FROM s.impressions OR h.clicks IS DISTINCT FROM s.clicks
   OR h.clickConversions IS DISTINCT FROM s.clickConversions OR h.cost IS DISTINCT FROM s.cost
"""

RESTATEMENT_BY_LAG_SQL = """
SELECT CAST(date_diff('day', h.date, (SELECT MAX(date) FROM ad_staging)) AS INTEGER) AS lag,
  COUNT(*) AS pairs,
  COUNT(*) FILTER (WHERE h.impressions IS DISTINCT FROM s.impressions OR h.clicks IS DISTINCT FROM s.clicks
    OR h.clickConversions IS DISTINCT FROM s.clickConversions OR h.cost IS DISTINCT FROM s.cost) AS changed,
  CAST(COALESCE(SUM(s.impressions - h.impressions), 0) AS BIGINT) AS impressions_delta,
  CAST(COALESCE(SUM(s.clicks - h.clicks), 0) AS BIGINT) AS clicks_delta,
  CAST(COALESCE(SUM(s.clickConversions - h.clickConversions), 0) AS BIGINT) AS conversions_delta,
  CAST(COALESCE(SUM(s.cost - h.cost), 0) AS DOUBLE) AS cost_delta_cents
FROM ad_history h JOIN ad_staging s ON h.ad_id = s.ad_id AND h.date = s.date
GROUP BY 1
"""

# The merge result, stated with DuckDB's own MERGE semantics: updated target
# rows, untouched target rows, and inserted source rows.
UPSERT_HISTORY_SQL = f"""
SELECT h.ad_id, s.ad_name, h.date, s.campaign_id, s.campaign_name, s.campaign_group_id, s.campaign_group_name,
  s.goalType, s.clicks, s.clickConversions, s.engagements, s.videoStarts, s.videoQ1Playbacks, s.videoQ2Playbacks,
  s.videoQ3Playbacks, s.videoCompletions, s.impressions, s.frequency, s.cost, s._loaded_at, s._source,
  s.advertiser_id, s.advertiser_name
FROM ad_history h JOIN ad_staging s ON h.ad_id = s.ad_id AND h.date = s.date
UNION ALL
SELECT {_FACT_LIST} FROM ad_history h
WHERE NOT EXISTS (SELECT 1 FROM ad_staging s WHERE s.ad_id = h.ad_id AND s.date = h.date)
UNION ALL
SELECT {_FACT_LIST} FROM ad_staging s
WHERE s.ad_id IS NULL OR s.date IS NULL
   OR NOT EXISTS (SELECT 1 FROM ad_history h WHERE h.ad_id = s.ad_id AND h.date = s.date)
"""

UPSERT_MATCHED_SQL = f"""
SELECT h.ad_id, s.ad_name, h.date, s.campaign_id, s.campaign_name, s.campaign_group_id, s.campaign_group_name,
  s.goalType, s.clicks, s.clickConversions, s.engagements, s.videoStarts, s.videoQ1Playbacks, s.videoQ2Playbacks,
  s.videoQ3Playbacks, s.videoCompletions, s.impressions, s.frequency, s.cost, s._loaded_at, s._source,
  s.advertiser_id, s.advertiser_name
FROM ad_history h JOIN ad_staging s ON h.ad_id = s.ad_id AND h.date = s.date
WHERE NOT EXISTS (
  SELECT 1 FROM ad_history h2 JOIN (SELECT ad_id, date FROM ad_staging WHERE {_KEYED_SQL}
                                    GROUP BY 1, 2 HAVING COUNT(*) >= 2) d
  ON h2.ad_id = d.ad_id AND h2.date = d.date)
"""
