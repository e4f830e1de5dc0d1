"""Jobs on tables given by name: merging one into another, and repairing a history.

Both write the table's new content aside and let the name move to it at the end. A failure leaves the
table as it was.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from adledger.operators.merge import plan_upsert
from adledger.operators.repair import KEPT, mark_leftovers
from adledger.plans.sync import MergeResult, merge_to_side
from adledger.schema import FACT_SCHEMA
from adledger.session import new_work_dir
from adledger.sources.landing import conform
from adledger.sources.named import adopt_version, version_id, write_version
from adledger.sources.tables import append_rows, remove_folder

MERGE_LOG_SCHEMA = (
    "source string, target string, succeeded boolean, message string, updated long, inserted long, kept long"
)


def merge_tables(
    spark: SparkSession, source: str, target: str, storage: str | None = None, log_path: str | None = None
) -> MergeResult:
    """Merge the table ``source`` into the table ``target``; create the target as a copy when it is absent.

    The rules are those of ``sync.upsert_history``; a history row that matches several source rows fails the
    merge. New content goes to a folder under ``storage``, by default the warehouse. With ``log_path``, one
    row there says whether the call succeeded; errors are raised all the same.
    """
    try:
        result = _merge(spark, spark.table(source), target, storage)
    except Exception as e:
        _log(spark, log_path, source, target, False, f"{type(e).__name__}: {e}", MergeResult(0, 0, 0))
        raise
    _log(spark, log_path, source, target, True, "", result)
    return result


def _merge(spark: SparkSession, source: DataFrame, target: str, storage: str | None) -> MergeResult:
    source = conform(source, FACT_SCHEMA)
    if not spark.catalog.tableExists(target):
        folder = write_version(source, target, storage)
        adopt_version(spark, target, folder)
        return MergeResult(0, spark.table(target).count(), 0)
    held = conform(spark.table(target), FACT_SCHEMA)
    # One value per date of the source, bounded by the window it covers.
    dates = [r.date for r in source.where("date is not null").select("date").distinct().collect()]
    touched = F.coalesce(F.col("date").isin(dates), F.lit(False))
    side = f"{new_work_dir(spark, 'merge-tables')}/merged"
    result = merge_to_side(spark, plan_upsert(held.where(touched), source), side, "merge-tables")
    changed = conform(spark.read.parquet(side), FACT_SCHEMA)
    folder = write_version(held.where(~touched).unionByName(changed), target, storage)
    adopt_version(spark, target, folder)
    return result


def _log(spark, path: str | None, source: str, target: str, succeeded: bool, message: str, r: MergeResult) -> None:
    if path:
        row = (source, target, succeeded, message, r.updated, r.inserted, r.kept)
        append_rows(spark.createDataFrame([row], MERGE_LOG_SCHEMA), path)


@dataclass
class RepairResult:
    kept: int
    removed: int


def repair_history(
    spark: SparkSession, table: str, quarantine_path: str, storage: str | None = None
) -> RepairResult:
    """Keep one row of each fact in the history table; move the rest to the quarantine.

    Each stored row ends up in exactly one of the two. The quarantine is partitioned by the table version
    that was repaired, so a repair that failed and is run again stores its removed rows once. A table without
    leftovers stays as it is.
    """
    seen = Observation("repair")
    marked = mark_leftovers(conform(spark.table(table), FACT_SCHEMA)).observe(
        seen, F.count_if(KEPT).alias("kept"), F.count_if(~F.col(KEPT)).alias("removed")
    )
    folder = write_version(marked, table, storage, split_by=KEPT)
    result = RepairResult(int(seen.get["kept"]), int(seen.get["removed"]))
    if not result.removed:
        remove_folder(spark, folder)
        return result
    removed = spark.read.schema(FACT_SCHEMA).parquet(f"{folder}/{KEPT}=false")
    removed.write.mode("overwrite").parquet(f"{quarantine_path}/version={version_id(spark, table)}")
    adopt_version(spark, table, f"{folder}/{KEPT}=true")
    return result
