"""Comparing two extractions of the same runs, record by record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.operators.responses import RECORDS_CTE_SQL, stage_candidates
from adledger.operators.restatements import NEWEST_ORDER
from adledger.schema import FACT_COLUMNS, KEY, LOAD_COLUMNS

COMPARED = [c for c in FACT_COLUMNS if c not in KEY + LOAD_COLUMNS]


def compare_pulls(bulk: DataFrame, single: DataFrame) -> DataFrame:
    """Whether responses landed in bulk and per advertiser deliver the same ad-days, run by run.

    One row per (run_id, ad_id, date) that either side would stage: ``outcome``, and the names of the columns
    that differ. Of several records of one key, a side's newest counts. Both sides go through one aggregation
    by key, so records shuffle once and are reduced before that; no join is needed.
    """
    def side(responses: DataFrame, name: str):
        order = F.struct(*NEWEST_ORDER)
        return stage_candidates(responses).select("run_id", *KEY, F.struct(*COMPARED).alias(name), order.alias(f"{name}_order"))

    both = side(bulk, "bulk").unionByName(side(single, "single"), allowMissingColumns=True)
    newest = both.groupBy("run_id", *KEY).agg(*[F.max_by(s, f"{s}_order").alias(s) for s in ("bulk", "single")])
    differs = [F.when(~F.col(f"bulk.{c}").eqNullSafe(F.col(f"single.{c}")), F.lit(c)) for c in COMPARED]
    differing = F.array_compact(F.array(*differs))
    found = newest.withColumn(
        "differing", F.when(F.col("bulk").isNotNull() & F.col("single").isNotNull(), differing)
    )
    outcome = (
        F.when(F.col("single").isNull(), "bulk_only")
        .when(F.col("bulk").isNull(), "single_only")
        .when(F.size("differing") == 0, "equal")
        .otherwise("different")
    )
    return found.select("run_id", *KEY, outcome.alias("outcome"), "differing")


def _side_sql(name: str, table: str) -> str:
    records = RECORDS_CTE_SQL.strip().removeprefix("WITH").replace("insight_responses", table)
    return f"""{name} AS (
  WITH {records}
  SELECT * FROM rec WHERE reason IS NULL AND date BETWEEN date_from AND date_to
  QUALIFY ROW_NUMBER() OVER (PARTITION BY run_id, ad_id, date
    ORDER BY fetched_at DESC, request_id DESC, position DESC) = 1
)"""


_DIFFERING = ", ".join(f"CASE WHEN b.{c} IS DISTINCT FROM s.{c} THEN '{c}' END" for c in COMPARED)
COMPARE_PULLS_SQL = f"""
WITH {_side_sql('b', 'pull_bulk')}, {_side_sql('s', 'pull_single')}
SELECT run_id, ad_id, date,
  CASE WHEN s.position IS NULL THEN 'bulk_only' WHEN b.position IS NULL THEN 'single_only'
       WHEN len(names) = 0 THEN 'equal' ELSE 'different' END AS outcome,
  CASE WHEN s.position IS NOT NULL AND b.position IS NOT NULL THEN names END AS differing
FROM b FULL JOIN s USING (run_id, ad_id, date), LATERAL (
  SELECT list_filter([{_DIFFERING}], lambda x: x IS NOT NULL) AS names
)
"""
