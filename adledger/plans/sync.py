"""The sync jobs: stage a landed run, merge it into history, replay runs, log outcomes.

Every step writes what it computed before the next step reads it, so lineage
is cut at each table and a lost executor only re-runs tasks of the current
step. A merge is written in full to a side folder first and only then
published into history, date partition by date partition; a merge that would
fail (a history row matching two staged rows) is detected while writing the
side folder, before history is touched.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adledger.operators.merge import (
    CONFLICT,
    OUTCOME,
    UPSERT_HISTORY_SQL,
    first_conflict,
    plan_newest,
    plan_replay,
    plan_upsert,
    standing,
)
from adledger.operators.reports import coverage_profile, performance_summary
from adledger.operators.responses import records
from adledger.operators.restatements import CANDIDATES_CTE_SQL
from adledger.schema import DEFAULT_SOURCE, FACT_COLUMNS, FACT_DATA_COLUMNS, FACT_SCHEMA
from adledger.session import new_work_dir
from adledger.sources.tables import (
    append_rows,
    create_history,
    overwrite_dates,
    read_dates,
    read_table,
    replace_table,
    table_exists,
)


class MergeConflict(RuntimeError):
    """A history row matches two or more staged rows; the merge is refused."""


@dataclass
class StageResult:
    run_id: int
    records: int
    rejected: int


@dataclass
class MergeResult:
    updated: int
    inserted: int
    kept: int


def stamp(df: DataFrame, loaded_at: dt.datetime, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Fact columns in stored order with the load instant and source label."""
    return df.select(
        *FACT_DATA_COLUMNS,
        F.lit(loaded_at).cast("timestamp").alias("_loaded_at"),
        F.lit(source).alias("_source"),
        "advertiser_id",
        "advertiser_name",
    )


def stage_run(
    spark: SparkSession,
    responses: DataFrame,
    run_id: int,
    staging_path: str,
    loaded_at: dt.datetime,
    source: str = DEFAULT_SOURCE,
    quarantine_path: str | None = None,
    work_dir: str | None = None,
) -> StageResult:
    """Stage one landed run: decode, classify, quarantine, type, stamp, replace staging.

    The run's records are decoded once into a side table; staging and the
    quarantine are both read from it. When the run yields no valid in-window
    record nothing is written to staging, so the previous staging table stays.
    """
    work_dir = work_dir or new_work_dir(spark, "stage")
    landed = records(responses.where(F.col("run_id") == F.lit(run_id)))
    counts = stage_records(spark, landed, [run_id], staging_path, loaded_at, source, quarantine_path, work_dir)
    return StageResult(run_id, *counts)


def stage_records(
    spark: SparkSession,
    landed: DataFrame,
    run_ids: list[int],
    staging_path: str,
    loaded_at: dt.datetime,
    source: str,
    quarantine_path: str | None,
    work_dir: str,
) -> tuple[int, int]:
    """Stage decoded records; returns how many were staged and how many rejected.

    The quarantine of each run is replaced even when the run has no reject any more.
    """
    parsed_path = f"{work_dir}/records"
    valid = F.col("reason").isNull() & F.col("in_window")
    obs = Observation("stage")
    (
        landed.observe(
            obs,
            F.count_if(valid).alias("records"),
            F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        )
        .write.mode("overwrite")
        .parquet(parsed_path)
    )
    staged, rejected = int(obs.get["records"]), int(obs.get["rejected"])
    parsed = spark.read.parquet(parsed_path)
    if quarantine_path:
        for run_id in run_ids:
            of_run = F.col("reason").isNotNull() & (F.col("run_id") == F.lit(run_id))
            rejects = parsed.where(of_run).select("request_id", "position", "reason")
            rejects.write.mode("overwrite").parquet(f"{quarantine_path}/run_id={run_id}")
    if staged:
        replace_table(stamp(parsed.where(valid), loaded_at, source), staging_path)
    return staged, rejected


def _touched(spark: SparkSession, source: DataFrame, history_path: str) -> DataFrame:
    """History rows on the dates the source carries; the date list prunes partitions.

    The list holds one value per distinct date of the source, bounded by the
    pull window, not by the number of rows.
    """
    dates = [r["date"] for r in source.select("date").distinct().collect()]
    known = [d for d in dates if d is not None]
    return read_dates(spark, history_path, known, include_null=len(known) < len(dates))


def merge_to_side(
    spark: SparkSession, merged: DataFrame, side_path: str, name: str
) -> MergeResult:
    """Write a planned merge to ``side_path``; raise if it holds a conflict."""
    obs = Observation(name)
    (
        merged.observe(
            obs,
            F.count_if(F.col(CONFLICT)).alias("conflicts"),
            F.count_if(F.col(OUTCOME) == "updated").alias("updated"),
            F.count_if(F.col(OUTCOME) == "inserted").alias("inserted"),
            F.count_if(F.col(OUTCOME) == "kept").alias("kept"),
        )
        .drop(CONFLICT, OUTCOME)
        .write.mode("overwrite")
        .parquet(side_path)
    )
    m = obs.get
    if m["conflicts"]:
        raise MergeConflict(f"{m['conflicts']} history rows match two or more staged rows")
    return MergeResult(int(m["updated"]), int(m["inserted"]), int(m["kept"]))


def publish(spark: SparkSession, side_path: str, history_path: str, extra: list[str] | None = None) -> None:
    """Replace history's touched dates with the merged side table; idempotent."""
    schema = FACT_SCHEMA
    if extra:
        side_schema = spark.read.parquet(side_path).schema
        schema = T.StructType(FACT_SCHEMA.fields + [side_schema[c] for c in extra])
    overwrite_dates(read_table(spark, side_path, schema), history_path)


def upsert_history(
    spark: SparkSession, staging: DataFrame, history_path: str, work_dir: str | None = None
) -> MergeResult:
    """Merge staging into history on (ad_id, date): update matches, insert the rest.

    Only the dates staging carries are read and rewritten. If any history row
    matches two or more staged rows, MergeConflict is raised and history is
    unchanged.
    """
    work_dir = work_dir or new_work_dir(spark, "merge")
    side = f"{work_dir}/merged"
    result = merge_to_side(spark, plan_upsert(_touched(spark, staging, history_path), staging), side, "upsert")
    publish(spark, side, history_path)
    return result


def merge_newest(
    spark: SparkSession,
    source: DataFrame,
    target_path: str,
    order: list[str] | None = None,
    work_dir: str | None = None,
) -> MergeResult:
    """Apply a one-row-per-key source to a date-partitioned table under newest-wins."""
    work_dir = work_dir or new_work_dir(spark, "newest")
    side = f"{work_dir}/merged"
    order = order or ["_loaded_at"]
    extra = [c for c in order if c not in FACT_COLUMNS]
    if table_exists(spark, target_path):
        schema = FACT_SCHEMA
        if extra:
            stored = spark.read.parquet(target_path).schema
            schema = T.StructType(FACT_SCHEMA.fields + [stored[c] for c in extra])
        dates = [r["date"] for r in source.select("date").distinct().collect()]
        target = read_dates(spark, target_path, [d for d in dates if d is not None], schema=schema)
    else:
        target = source.limit(0)
    result = merge_to_side(spark, plan_newest(target, source, order), side, "newest")
    publish(spark, side, target_path, extra)
    return result


def merge_or_create(spark: SparkSession, staging_path: str, history_path: str, work_dir: str) -> MergeResult:
    """Merge staging into history, or create history from it when there is none."""
    staging = read_table(spark, staging_path)
    if table_exists(spark, history_path):
        return upsert_history(spark, staging, history_path, work_dir)
    history_bootstrap(staging, history_path)
    return MergeResult(0, staging.count(), 0)


def history_bootstrap(staging: DataFrame, history_path: str) -> None:
    """Create history as a full copy of staging; refuses to overwrite an existing table."""
    create_history(staging, history_path)


@dataclass
class SyncOutcome:
    status: str
    message: str
    records_synced: int
    merged: bool
    date_from: dt.date | None
    date_to: dt.date | None
    days_back: int | None
    execution_seconds: float
    run_id: int | None = None


SYNC_OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("records_synced", T.LongType()),
        T.StructField("merged", T.BooleanType()),
        T.StructField("date_from", T.DateType()),
        T.StructField("date_to", T.DateType()),
        T.StructField("days_back", T.IntegerType()),
        T.StructField("execution_seconds", T.DoubleType()),
    ]
)


def outcome_frame(spark: SparkSession, outcome: SyncOutcome) -> DataFrame:
    row = (
        outcome.status,
        outcome.message,
        outcome.records_synced,
        outcome.merged,
        outcome.date_from,
        outcome.date_to,
        outcome.days_back,
        outcome.execution_seconds,
    )
    return spark.createDataFrame([row], SYNC_OUTCOME_SCHEMA)


def outcome_report(spark: SparkSession, outcome: SyncOutcome, history: DataFrame, staging: DataFrame) -> DataFrame:
    """A sync's outcome in one row, with the coverage of both tables and the top campaign-days of staging."""
    top = performance_summary(staging).select(F.struct("*").alias("day"))
    return outcome_frame(spark, outcome).select(
        "*",
        coverage_profile(history).select(F.struct("*")).scalar().alias("history"),
        coverage_profile(staging).select(F.struct("*")).scalar().alias("staging"),
        top.agg(F.collect_list("day")).scalar().alias("summary"),
    )


def run_window(responses: DataFrame, run_id: int) -> tuple[dt.date | None, dt.date | None]:
    """Least date_from and greatest date_to among a run's landed rows."""
    r = (
        responses.where(F.col("run_id") == F.lit(run_id))
        .agg(F.min("date_from").alias("lo"), F.max("date_to").alias("hi"))
        .first()
    )
    return r["lo"], r["hi"]


def incremental_sync(
    spark: SparkSession,
    responses: DataFrame,
    run_id: int,
    staging_path: str,
    history_path: str,
    loaded_at: dt.datetime | None = None,
    source: str = DEFAULT_SOURCE,
    quarantine_path: str | None = None,
    run_log_path: str | None = None,
    work_dir: str | None = None,
    raise_errors: bool = True,
) -> SyncOutcome:
    """The scheduled job: stage one run, then create or merge history when rows were staged.

    The outcome is appended to the run log when one is given. With
    ``raise_errors`` false a failure is reported in the outcome instead of
    raised; history is unchanged either way.
    """
    started = time.monotonic()
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc)
    work_dir = work_dir or new_work_dir(spark, f"sync-{run_id}")
    date_from = date_to = days_back = None
    status, message, synced, merged, error = "success", "", 0, False, None
    try:
        date_from, date_to = run_window(responses, run_id)
        days_back = (date_to - date_from).days if date_from and date_to else None
        staged = stage_run(
            spark, responses, run_id, staging_path, loaded_at, source, quarantine_path, f"{work_dir}/stage"
        )
        synced = staged.records
        if synced == 0:
            message = "no rows staged; staging and history unchanged"
        else:
            r = merge_or_create(spark, staging_path, history_path, f"{work_dir}/merge")
            message = f"merged: {r.updated} updated, {r.inserted} inserted, {r.kept} kept"
            merged = True
    except Exception as e:
        status, message, error = "error", f"{type(e).__name__}: {e}", e
    outcome = SyncOutcome(
        status, message, synced, merged, date_from, date_to, days_back, time.monotonic() - started, run_id
    )
    if run_log_path:
        log = outcome_frame(spark, outcome).withColumn("run_id", F.lit(run_id).cast("bigint"))
        append_rows(log.withColumn("logged_at", F.current_timestamp()), run_log_path)
    if error is not None and raise_errors:
        raise error
    return outcome


def answered(spark: SparkSession, job: Callable[[], SyncOutcome]) -> DataFrame:
    """The outcome of a sync job as one row; an error anywhere in the job becomes a row that reports it."""
    started = time.monotonic()
    try:
        outcome = job()
    except Exception as e:
        message = f"{type(e).__name__}: {e}"
        outcome = SyncOutcome("error", message, 0, False, None, None, None, time.monotonic() - started)
    return outcome_frame(spark, outcome)


def http_sync_trigger(spark: SparkSession, responses: DataFrame, run_id: int, **kwargs) -> DataFrame:
    """One incremental sync on request, answered with a one-row run summary; never raises."""
    return answered(spark, lambda: incremental_sync(spark, responses, run_id, raise_errors=False, **kwargs))


PROGRESS_SCHEMA = T.StructType(
    [T.StructField("run_id", T.LongType()), T.StructField("step", T.StringType())]
)


@dataclass
class ReplayResult:
    applied: list[int]
    failed_run_id: int | None
    message: str = ""


REPLAY_STEPS = 4  # history is read and rewritten at most this often, however many runs there are


def replay_runs(
    spark: SparkSession,
    responses: DataFrame,
    history_path: str,
    work_dir: str,
    source: str = DEFAULT_SOURCE,
) -> ReplayResult:
    """Apply every landed run to history in ascending run_id order, each by the upsert rules.

    All runs are decoded once, into a side table. Consecutive runs are then merged in one step, which writes every
    version that a run gave a history row (``plan_replay``), so history after each single run is kept under
    ``work_dir``. Each run is stamped with its greatest fetched_at as load instant. The progress log records the
    decode, and for each run when its merge is written and when it is published, so a restarted replay re-publishes
    written merges or resumes at the next run, and never merges a run twice. A run whose merge would fail stops the
    replay with history as after the previous run.
    """
    progress_path = f"{work_dir}/progress"
    parsed_path = f"{work_dir}/records"
    done: set[tuple[int, str]] = set()
    if table_exists(spark, progress_path):
        done = {(r["run_id"], r["step"]) for r in spark.read.schema(PROGRESS_SCHEMA).parquet(progress_path).collect()}

    def mark(runs: list[int], step: str) -> None:
        append_rows(spark.createDataFrame([(run, step) for run in runs], PROGRESS_SCHEMA).coalesce(1), progress_path)

    # One row per run: the run ids and their load instants.
    stamps = responses.groupBy("run_id").agg(F.max("fetched_at").alias("_loaded_at")).collect()
    loaded = F.broadcast(spark.createDataFrame(stamps, "run_id long, _loaded_at timestamp"))
    if (0, "decoded") not in done:
        staged = records(responses).where(F.col("reason").isNull() & F.col("in_window"))
        staged.select("run_id", *FACT_DATA_COLUMNS, "advertiser_id", "advertiser_name").write.mode("overwrite").parquet(
            parsed_path
        )
        mark([0], "decoded")
    parsed = spark.read.parquet(parsed_path).join(loaded, "run_id").withColumn("_source", F.lit(source))

    runs = sorted(r["run_id"] for r in stamps)
    applied = [run for run in runs if (run, "published") in done]
    written = [run for run in runs if (run, "merged") in done and (run, "published") not in done]
    rest = [run for run in runs if not {(run, "merged"), (run, "published")} & done]
    size = -(-len(runs) // REPLAY_STEPS)
    steps = [written] if written else []
    for step in steps + [rest[i : i + size] for i in range(0, len(rest), size)]:
        side, failed = f"{work_dir}/runs/{step[0]}/merged", None
        if step != written:
            staged = parsed.where(F.col("run_id").between(step[0], step[-1]))
            target = _touched(spark, staged, history_path)
            failed = first_conflict(target, staged)
            if failed is not None:
                step = [run for run in step if run < failed]
                staged = staged.where(F.col("run_id") < failed)
            if step:
                plan_replay(target, staged).write.mode("overwrite").parquet(side)
                mark(step, "merged")
        if step:
            merged = standing(spark.read.parquet(side))
            if not merged.isEmpty():
                overwrite_dates(merged, history_path)
            mark(step, "published")
            applied += step
        if failed is not None:
            mark([failed], "failed")
            return ReplayResult(applied, failed, f"run {failed} stages two or more rows for a history row")
    return ReplayResult(applied, None)


# DuckDB reference queries for the jobs over a folder, which stage the first
# landed run with its greatest fetched_at as load instant.

_FIRST_RUN_SQL = "(SELECT MIN(run_id) FROM insight_responses)"
_FIRST_RUN_STAMP_SQL = (
    f"(SELECT MAX(fetched_at) FROM insight_responses WHERE run_id = {_FIRST_RUN_SQL})"
)


def _staged_cte_sql(source: str = DEFAULT_SOURCE) -> str:
    cols = ", ".join(
        f"CAST({_FIRST_RUN_STAMP_SQL} AS TIMESTAMPTZ) AS _loaded_at" if c == "_loaded_at"
        else f"'{source}' AS _source" if c == "_source"
        else c
        for c in FACT_COLUMNS
    )
    return CANDIDATES_CTE_SQL + f"""
, staged AS (SELECT {cols} FROM cand WHERE run_id = {_FIRST_RUN_SQL})"""


SYNC_TO_STAGE_SQL = _staged_cte_sql() + "\nSELECT * FROM staged\n"

INCREMENTAL_SYNC_SQL = _staged_cte_sql() + UPSERT_HISTORY_SQL.replace("ad_staging", "staged")
