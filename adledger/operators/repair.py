"""Which rows of a history table are left over from repeated merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adledger.schema import FACT_COLUMNS

KEPT = "kept"


def mark_leftovers(history: DataFrame) -> DataFrame:
    """``history`` with ``kept``: true for one row of each fact, false for the rows that repeat it.

    An ad-day keeps its row with the latest ``_loaded_at``. A row with a NULL key has no ad-day; it repeats
    the rows that agree with it in everything but ``_loaded_at``, and the latest of those stays. Ties go to
    the greater values in stored order, NULL least, so the outcome doesn't depend on the order of rows.

    One exchange by key. The window needs only the rank, so a large group of copies is streamed from its
    sorted task, not held in memory. Rows leave it sorted by date, which lets later scans skip row groups.
    """
    keyed = F.col("ad_id").isNotNull() & F.col("date").isNotNull()
    rest = F.struct(*[c for c in FACT_COLUMNS if c not in ("ad_id", "date", "_loaded_at")])
    same_fact = Window.partitionBy("date", "ad_id", F.when(~keyed, rest)).orderBy(
        *[F.col(c).desc_nulls_last() for c in ["_loaded_at", *FACT_COLUMNS]]
    )
    return history.select(*FACT_COLUMNS, (F.row_number().over(same_fact) == 1).alias(KEPT))


# The repaired table, in DuckDB SQL over a view named ``ad_history``.
_DESC = ", ".join(f"{c} DESC NULLS LAST" for c in ["_loaded_at", *FACT_COLUMNS])
_REST = ", ".join(c for c in FACT_COLUMNS if c not in ("ad_id", "date", "_loaded_at"))
REPAIRED_HISTORY_SQL = f"""
SELECT {', '.join(FACT_COLUMNS)} FROM ad_history WHERE ad_id IS NOT NULL AND date IS NOT NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY ad_id, date ORDER BY {_DESC}) = 1
UNION ALL
SELECT {', '.join(FACT_COLUMNS)} FROM ad_history WHERE ad_id IS NULL OR date IS NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY ad_id, date, {_REST} ORDER BY _loaded_at DESC NULLS LAST) = 1
"""
