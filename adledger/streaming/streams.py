"""Structured Streaming over the landing folder.

Landed response files are read as a file stream with an explicit schema and
processed with ``trigger(availableNow=True)``: every file present is
processed, in micro-batches, and the query stops. The checkpoint records
which files each batch took, so a restart neither loses nor re-reads input.

Micro-batches are applied to tables with newest-wins merges, which give the
same table whatever the file order or batch boundaries, and whether or not a
batch is applied twice after a failure. Where a stream must count a landed
response once even when its file lands twice, the dedup on ``request_id`` is
Spark's streaming state (the ids seen so far), not a scan of the output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adledger.operators.responses import (
    RESPONSES_CTE_SQL,
    decode_responses,
    records,
    typed_records,
)
from adledger.operators.restatements import CANDIDATES_CTE_SQL, newest_per_key
from adledger.plans.sync import merge_newest
from adledger.schema import (
    DEFAULT_SOURCE,
    FACT_COLUMNS,
    FACT_DATA_COLUMNS,
    FACT_SCHEMA,
    INSIGHT_LANDING_SCHEMA,
)
from adledger.sources.tables import overwrite_dates, read_dates

LANDED_FILE = "_landed_file"
NEWEST = ["fetched_at", "request_id", "position"]
RECORD_SINK_COLUMNS = ["request_id", "position", "run_id", *FACT_DATA_COLUMNS, "_loaded_at", "_source", "advertiser_id"]
RECORD_SINK_SCHEMA = T.StructType(
    [T.StructField("request_id", T.StringType()), T.StructField("position", T.IntegerType()),
     T.StructField("run_id", T.LongType())]
    + [f for f in FACT_SCHEMA.fields if f.name in FACT_DATA_COLUMNS]
    + [T.StructField("_loaded_at", T.TimestampType()), T.StructField("_source", T.StringType()),
       T.StructField("advertiser_id", T.StringType())]
)
TOTALS_COLUMNS = ["date", "ads", "impressions", "clicks", "conversions", "cost_cents"]


def landing_stream(
    spark: SparkSession, landing_dir: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Landed insight responses as a stream of Parquet files."""
    reader = spark.readStream.schema(INSIGHT_LANDING_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _run(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> dict[int, dict]:
    """Run the stream over everything that has landed; returns the progress event of each micro-batch.

    A query keeps only its latest events, so they are gathered while it runs.
    """
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    events: dict[int, dict] = {}
    ended = False
    while not ended:
        ended = query.awaitTermination(1)
        for event in query.recentProgress:
            if "addBatch" in event.durationMs:  # a trigger that found nothing has no batch
                events[event.batchId] = {"started_at": event.timestamp, "milliseconds": dict(event.durationMs)}
    if query.exception() is not None:
        raise query.exception()
    return events


def _quarantine(batch_records: DataFrame, path: str | None, epoch: int) -> None:
    if not path:
        return
    (
        batch_records.where(F.col("reason").isNotNull())
        .select("request_id", "run_id", "position", "reason", F.lit(epoch).alias("_batch"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("_batch")
        .parquet(path)
    )


def sync_stream(
    spark: SparkSession,
    landing: DataFrame,
    history_path: str,
    checkpoint: str,
    work_dir: str,
    quarantine_path: str | None = None,
    source: str = DEFAULT_SOURCE,
    state_path: str | None = None,
) -> list[dict]:
    """Keep history current from the landing stream; the newest restatement of each ad-day wins.

    Per micro-batch: decode, quarantine rejects, and keep the newest valid
    in-window version per (ad_id, date): latest fetched_at, then request_id,
    then position. Those versions are merged into the stream's state table
    (newest version per key, with its fetched_at, request_id and position),
    and only versions that win there are applied to history, stamped with
    their fetched_at, unless a stored row is newer. The state table makes
    ties between batches resolve by the full order, not by arrival.

    Returns what each micro-batch took in and merged, and its progress event, for ``latency``.
    """
    state_path = state_path or f"{work_dir}/latest"
    taken: dict[int, dict] = {}

    def apply(batch: DataFrame, epoch: int) -> None:
        batch_dir = f"{work_dir}/batch-{epoch}"
        taken[epoch] = batch.agg(
            F.count_distinct(LANDED_FILE).alias("files"), F.count_distinct("request_id").alias("responses")
        ).first().asDict()
        records(batch).write.mode("overwrite").parquet(f"{batch_dir}/records")
        recs = spark.read.parquet(f"{batch_dir}/records")
        _quarantine(recs, quarantine_path, epoch)
        cands = recs.where(F.col("reason").isNull() & F.col("in_window"))
        if cands.isEmpty():
            return
        winners = _stamped_winners(cands, source)
        winners.write.mode("overwrite").parquet(f"{batch_dir}/winners")
        winners = spark.read.parquet(f"{batch_dir}/winners")
        merge_newest(spark, winners, state_path, NEWEST, f"{batch_dir}/state")
        dates = [r["date"] for r in winners.select("date").distinct().collect()]
        held = read_dates(spark, state_path, dates, schema=_state_schema(spark, state_path))
        effective = winners.join(held.select("ad_id", "date", *NEWEST), ["ad_id", "date", *NEWEST], "left_semi")
        merged = merge_newest(spark, effective.select(*FACT_COLUMNS), history_path, ["_loaded_at"], f"{batch_dir}/merge")
        taken[epoch] |= {"updated_rows": merged.updated, "inserted_rows": merged.inserted}

    events = _run(landing.select("*", F.col("_metadata.file_path").alias(LANDED_FILE)), apply, checkpoint)
    return [{"batch_id": epoch, **events[epoch], **taken.get(epoch, {})} for epoch in sorted(events)]


LATENCY_SCHEMA = (
    "batch_id long, started_at timestamp, files long, responses long, updated_rows long, inserted_rows long, "
    "planning_seconds double, processing_seconds double, total_seconds double"
)


def latency(spark: SparkSession, batches: list[dict]) -> DataFrame:
    """One row per micro-batch: files taken, distinct responses decoded, history rows merged, and times.

    ``planning_seconds`` covers finding new files and logging what the batch takes, ``processing_seconds`` the
    work on the batch.
    """
    rows = []
    for b in batches:
        spent = b["milliseconds"]
        rows.append((
            b["batch_id"], dt.datetime.fromisoformat(b["started_at"]), b.get("files", 0), b.get("responses", 0),
            b.get("updated_rows", 0), b.get("inserted_rows", 0),
            (spent["triggerExecution"] - spent["addBatch"]) / 1000, spent["addBatch"] / 1000, spent["triggerExecution"] / 1000,
        ))
    return spark.createDataFrame(rows, LATENCY_SCHEMA)


def _stamped_winners(cands: DataFrame, source: str) -> DataFrame:
    """The newest candidate per (ad_id, date), stamped with its fetched_at, with its order columns."""
    values = FACT_DATA_COLUMNS + ["advertiser_id", "advertiser_name", *NEWEST]
    return (
        newest_per_key(cands, values)
        .withColumn("_loaded_at", F.col("fetched_at"))
        .withColumn("_source", F.lit(source))
        .select(*FACT_COLUMNS, *NEWEST)
    )


def _state_schema(spark: SparkSession, state_path: str) -> T.StructType:
    stored = spark.read.parquet(state_path).schema
    return T.StructType(FACT_SCHEMA.fields + [stored[c] for c in NEWEST])


def records_sink_stream(
    spark: SparkSession,
    landing: DataFrame,
    sink_path: str,
    checkpoint: str,
    quarantine_path: str | None = None,
    source: str = DEFAULT_SOURCE,
) -> None:
    """Append every valid in-window record of each ok response to a fact folder, once per response.

    A response whose file lands twice is dropped by streaming dedup on
    ``request_id`` (state: the ids seen). Each micro-batch writes its own
    ``_batch`` partition with an overwrite, so a batch re-run after a failure
    replaces its own output instead of adding to it.
    """
    recs = typed_records(landing.dropDuplicates(["request_id"]))

    def apply(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()  # read twice: rejects, then facts
        _quarantine(batch, quarantine_path, epoch)
        out = batch.where(F.col("reason").isNull() & F.col("in_window")).select(
            "request_id",
            "position",
            "run_id",
            *FACT_DATA_COLUMNS,
            F.col("fetched_at").alias("_loaded_at"),
            F.lit(source).alias("_source"),
            "advertiser_id",
            F.lit(epoch).alias("_batch"),
        )
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("_batch")
            .parquet(sink_path)
        )
        batch.unpersist()

    _run(recs, apply, checkpoint)


def read_record_sink(spark: SparkSession, sink_path: str) -> DataFrame:
    return spark.read.parquet(sink_path).select(*RECORD_SINK_COLUMNS)


def response_counts_stream(spark: SparkSession, landing: DataFrame, output_path: str, checkpoint: str) -> None:
    """Hourly counts of landed responses by status, kept current as files arrive.

    Dedup on ``request_id`` and the hourly aggregation are both streaming
    state, checkpointed; no watermark is set, so no response is ever dropped
    as late. Each batch rewrites the complete (small, one row per hour and
    status) result.
    """
    per_response = (
        decode_responses(landing)
        .select("request_id", "fetched_at", "status", "record_count")
        .dropDuplicates(["request_id"])
    )
    counts = per_response.groupBy(F.window("fetched_at", "1 hour"), "status").agg(
        F.count(F.lit(1)).alias("responses"),
        F.coalesce(F.sum("record_count"), F.lit(0)).cast("bigint").alias("records"),
    )

    def apply(batch: DataFrame, epoch: int) -> None:
        batch.select(
            F.col("window.start").alias("window_start"), "status", "responses", "records"
        ).write.mode("overwrite").parquet(output_path)

    _run(counts, apply, checkpoint, output_mode="complete")


def restated_daily_totals_stream(
    spark: SparkSession,
    landing: DataFrame,
    latest_path: str,
    totals_path: str,
    checkpoint: str,
    work_dir: str,
    source: str = DEFAULT_SOURCE,
) -> None:
    """Daily totals over the newest version of each ad-day, updated as pulls arrive.

    The newest version per key is kept as a date-partitioned table (the
    stream's state, with the fetched_at, request_id and position that order
    versions). Each batch merges its winners into it and recomputes the
    totals of only the dates it touched.
    """

    def apply(batch: DataFrame, epoch: int) -> None:
        batch_dir = f"{work_dir}/batch-{epoch}"
        records(batch).write.mode("overwrite").parquet(f"{batch_dir}/records")
        recs = spark.read.parquet(f"{batch_dir}/records")
        cands = recs.where(F.col("reason").isNull() & F.col("in_window"))
        if cands.isEmpty():
            return
        winners = _stamped_winners(cands, source)
        merge_newest(spark, winners, latest_path, NEWEST, f"{batch_dir}/merge")
        dates = [r["date"] for r in winners.select("date").distinct().collect()]
        latest = read_dates(spark, latest_path, [d for d in dates if d is not None])
        overwrite_dates(daily_totals(latest), totals_path)

    _run(landing, apply, checkpoint)


def daily_totals(latest: DataFrame) -> DataFrame:
    """One row per date over one version per ad-day."""
    return latest.groupBy("date").agg(
        F.count(F.lit(1)).alias("ads"),
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("clickConversions").alias("conversions"),
        F.sum(F.col("cost").cast("double")).alias("cost_cents"),
    )


def read_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    return spark.read.parquet(totals_path).select(*TOTALS_COLUMNS)


# DuckDB reference queries of each stream's final result, decoding the landed
# responses with DuckDB's own JSON functions.


def _sync_stream_sql(source: str = DEFAULT_SOURCE) -> str:
    def pick(c: str) -> str:
        if c == "_loaded_at":
            new = "w.fetched_at"
        elif c == "_source":
            new = f"'{source}'"
        else:
            new = f"w.{c}"
        return f"CASE WHEN w.ad_id IS NOT NULL AND h._loaded_at <= w.fetched_at THEN {new} ELSE h.{c} END AS {c}"

    cols = ",\n  ".join(f"h.{c}" if c in ("ad_id", "date") else pick(c) for c in FACT_COLUMNS)
    inserted = ", ".join(
        "fetched_at AS _loaded_at" if c == "_loaded_at" else f"'{source}' AS _source" if c == "_source" else c
        for c in FACT_COLUMNS
    )
    return CANDIDATES_CTE_SQL + f"""
SELECT {cols}
FROM ad_history h LEFT JOIN winner w ON h.ad_id = w.ad_id AND h.date = w.date
UNION ALL
SELECT {inserted} FROM winner w
WHERE NOT EXISTS (SELECT 1 FROM ad_history h WHERE h.ad_id = w.ad_id AND h.date = w.date)
"""


SYNC_STREAM_SQL = _sync_stream_sql()

STREAM_RESTATED_DAILY_TOTALS_SQL = CANDIDATES_CTE_SQL + """
SELECT date, COUNT(*) AS ads, CAST(SUM(impressions) AS BIGINT) AS impressions, CAST(SUM(clicks) AS BIGINT) AS clicks,
  CAST(SUM(clickConversions) AS BIGINT) AS conversions, CAST(SUM(cost) AS DOUBLE) AS cost_cents
FROM winner GROUP BY date
"""

STREAM_RECORDS_SINK_SQL = CANDIDATES_CTE_SQL + f"""
SELECT request_id, position, run_id, {", ".join(FACT_DATA_COLUMNS)}, fetched_at AS _loaded_at,
  '{DEFAULT_SOURCE}' AS _source, advertiser_id
FROM cand
"""

STREAM_RESPONSE_COUNTS_SQL = RESPONSES_CTE_SQL + """
SELECT CAST(date_trunc('hour', fetched_at) AS TIMESTAMP) AS window_start, status, COUNT(*) AS responses,
  CAST(COALESCE(SUM(CASE WHEN status IN ('ok', 'empty') THEN json_array_length(edges) END), 0) AS BIGINT) AS records
FROM st GROUP BY 1, 2
"""
