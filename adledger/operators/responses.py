"""Decoding landed insight responses into typed ad-day records.

A response body is decoded once, with an explicit schema whose leaves are all
strings. From the decoded document come the response's status, its records
(one per element of ``data.campaignGroupInsight.records.edges``, numbered from
0), each record's reject reason, and its typed fact columns.

Rows that share a ``request_id`` are copies of one landed file; every
per-response and per-record output counts such a response once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adledger.functions.documents import is_json, nested, with_document, with_elements
from adledger.functions.metrics import (
    count_from_text,
    double_from_text,
    is_numeric_text,
    parse_iso_date,
)
from adledger.schema import (
    COUNT_METRICS,
    DOUBLE_METRICS,
    FACT_DATA_COLUMNS,
    INSIGHT_RESPONSE_SCHEMA,
    METRICS,
)

STATUSES = ["failed", "invalid", "empty", "ok"]
REJECT_REASONS = ["null_ad_id", "bad_date", "null_campaign", "null_metrics", "bad_metric"]

_EDGES = "data.campaignGroupInsight.records.edges"
_COUNTED_SCHEMA = T.StructType(
    [*nested(_EDGES.split("."), T.ArrayType(T.StringType())).fields, T.StructField("errors", T.StringType())]
)


def decode_responses(responses: DataFrame) -> DataFrame:
    """Decode each landed row's body and classify it.

    ``status`` is ``failed`` when the body is NULL or not JSON, ``invalid``
    when the records path is absent or not an array, ``empty`` when it has no
    element, else ``ok``. A top-level ``errors`` member never changes the
    status; it only sets ``has_errors``. Records are counted as texts, not
    decoded. The JSON validity check only runs on bodies whose records path
    did not decode, so a good body is parsed once.
    """
    decoded = with_document(responses, "body", _COUNTED_SCHEMA).withColumn("edges", F.col(f"doc.{_EDGES}"))
    edges = F.col("edges")
    not_json = edges.isNull() & ~is_json("body")
    status = (
        F.when(not_json, "failed")
        .when(edges.isNull(), "invalid")
        .when(F.size(edges) == 0, "empty")
        .otherwise("ok")
    )
    return (
        decoded.withColumn("status", status)
        .withColumn(
            "record_count",
            F.when(F.col("status").isin("ok", "empty"), F.size(edges)).cast("int"),
        )
        .withColumn(
            "has_errors",
            F.when(F.col("status") != "failed", F.col("doc.errors").isNotNull()),
        )
        .drop("body", "doc", "edges")
    )


def response_status(responses: DataFrame) -> DataFrame:
    """One row per distinct request_id: status, record count and errors flag."""
    return (
        decode_responses(responses)
        .select("request_id", "run_id", "fetched_at", "status", "record_count", "has_errors")
        .dropDuplicates(["request_id"])
    )


def _reject_reason(node: Column) -> Column:
    ad = node["attributes"]["ad"]
    metrics = node["metrics"]
    bad_metric = F.exists(F.array(*[metrics[m] for m in METRICS]), lambda v: ~is_numeric_text(v))
    return (
        F.when(ad["id"].isNull(), "null_ad_id")
        .when(parse_iso_date(node["attributes"]["date"]).isNull(), "bad_date")
        .when(ad["campaign"].isNull() | ad["campaign"]["campaignGroup"].isNull(), "null_campaign")
        .when(metrics.isNull(), "null_metrics")
        .when(F.coalesce(bad_metric, F.lit(False)), "bad_metric")
    )


def _typed_columns(node: Column) -> list[Column]:
    attrs = node["attributes"]
    ad = attrs["ad"]
    campaign = ad["campaign"]
    group = campaign["campaignGroup"]
    metrics = node["metrics"]
    dims = [
        ad["id"].alias("ad_id"),
        ad["name"].alias("ad_name"),
        parse_iso_date(attrs["date"]).alias("date"),
        campaign["id"].alias("campaign_id"),
        campaign["name"].alias("campaign_name"),
        group["id"].alias("campaign_group_id"),
        group["name"].alias("campaign_group_name"),
        campaign["goalType"].alias("goalType"),
    ]
    counts = [count_from_text(metrics[m]).alias(m) for m in COUNT_METRICS]
    doubles = [double_from_text(metrics[m]).alias(m) for m in DOUBLE_METRICS]
    extra = [
        group["advertiser"]["id"].alias("advertiser_id"),
        group["advertiser"]["name"].alias("advertiser_name"),
        F.get(campaign["campaignGoal"]["goalsConnection"]["edges"], 0)["node"]["goalType"].alias(
            "first_goal_type"
        ),
    ]
    return dims + counts + doubles + extra


RESPONSE_IDENTITY = ["request_id", "run_id", "fetched_at", "date_from", "date_to"]


def typed_records(responses: DataFrame) -> DataFrame:
    """Decode responses and explode them into typed records with their reject reason.

    Columns: the response identity, ``position``, ``reason`` (NULL for a valid
    record), the 19 typed fact columns, the owning advertiser, the first
    campaign goal, and ``in_window`` (date within the request's window).
    Runs row by row, without a shuffle.

    The outer explode keeps Spark from adding a filter on ``edges`` below it, which would
    decode the body again; responses without records go afterwards, by their NULL position.
    """
    decoded = with_elements(responses, "body", _EDGES, INSIGHT_RESPONSE_SCHEMA)
    exploded = decoded.select(*RESPONSE_IDENTITY, F.posexplode_outer("edges").alias("position", "edge"))
    exploded = exploded.where(F.col("position").isNotNull())
    node = F.col("edge.node")
    typed = exploded.select(
        *RESPONSE_IDENTITY,
        F.col("position").cast("int").alias("position"),
        _reject_reason(node).alias("reason"),
        *_typed_columns(node),
    )
    in_window = F.col("date").between(F.col("date_from"), F.col("date_to"))
    return typed.withColumn("in_window", F.coalesce(in_window, F.lit(False)))


MANY_REPEATS = 10_000  # repeated request ids, from which on copies are found among the records


def records(responses: DataFrame) -> DataFrame:
    """Every record of every ok response, once per (request_id, position).

    Copies of a landed file are rare. Their request ids are found first, from that column alone, and only
    the responses with such an id pass through an exchange, before they are decoded. If there are too many
    ids for a filter, all typed records are exchanged instead, with the same result.
    """
    repeated = responses.groupBy("request_id").count().where("count > 1").select("request_id")
    ids = [r.request_id for r in repeated.limit(MANY_REPEATS + 1).collect()]
    if len(ids) > MANY_REPEATS:
        return typed_records(responses).dropDuplicates(["request_id", "position"])
    if ids:
        unnamed = F.col("request_id").isNull() & F.lit(None in ids)
        copied = F.coalesce(unnamed | F.col("request_id").isin([i for i in ids if i is not None]), F.lit(False))
        copies = responses.where(copied).dropDuplicates(["request_id"])
        responses = responses.where(~copied).unionByName(copies)
    return typed_records(responses)


def record_rejects(responses: DataFrame) -> DataFrame:
    """Quarantine: records of ok responses that cannot become a fact row, with the reason."""
    return records(responses).where(F.col("reason").isNotNull()).select(
        "request_id", "run_id", "position", "reason"
    )


def valid_records(responses: DataFrame) -> DataFrame:
    return records(responses).where(F.col("reason").isNull())


def flatten_records(responses: DataFrame) -> DataFrame:
    """Every valid record as a typed ad-day row with its response's identity.

    No window filter and no dedup across responses: the same ad-day may come
    from several responses.
    """
    return valid_records(responses).select(
        "request_id", "run_id", "fetched_at", "position", *FACT_DATA_COLUMNS
    )


def window_violations(responses: DataFrame) -> DataFrame:
    """Valid records dated outside the window their request asked for."""
    return (
        valid_records(responses)
        .where(~F.col("in_window"))
        .select("request_id", "position", "run_id", "ad_id", "date", "date_from", "date_to")
    )


def first_goal(responses: DataFrame) -> DataFrame:
    """The campaign's first goal next to its own goal type, per valid record."""
    return valid_records(responses).select(
        "request_id", "position", "campaign_id", "goalType", "first_goal_type"
    )


def advertiser_columns(responses: DataFrame) -> DataFrame:
    """The owning advertiser of each valid record."""
    return valid_records(responses).select(
        "request_id", "position", "ad_id", "date", "advertiser_id", "advertiser_name"
    )


def stage_candidates(responses: DataFrame) -> DataFrame:
    """Valid, in-window records: what a sync stages (before the load stamp)."""
    return records(responses).where(F.col("reason").isNull() & F.col("in_window"))


def response_record_counts(responses: DataFrame) -> DataFrame:
    """Number of records in each distinct response (NULL unless ok or empty)."""
    return response_status(responses).select("request_id", "status", "record_count")


def sync_counts(responses: DataFrame) -> DataFrame:
    """Advertisers asked for, usable responses and their records, as one row.

    One aggregation over the union of two narrow inputs (asked advertiser
    ids, and one status row per distinct response), so no join is needed.
    """
    decoded = decode_responses(responses)
    asked = decoded.select(
        F.explode("advertiser_ids").alias("advertiser_id"),
        F.lit(None).cast("string").alias("status"),
        F.lit(None).cast("int").alias("record_count"),
    )
    status = (
        decoded.select("request_id", "status", "record_count")
        .dropDuplicates(["request_id"])
        .select(F.lit(None).cast("string").alias("advertiser_id"), "status", "record_count")
    )
    ok = F.col("status") == "ok"
    return asked.unionByName(status).agg(
        F.count_distinct("advertiser_id").alias("advertisers"),
        F.count_if(ok).alias("usable_responses"),
        F.coalesce(F.sum(F.when(ok, F.col("record_count"))), F.lit(0)).cast("bigint").alias("records"),
    )


# DuckDB reference queries of the same results, decoding bodies with DuckDB's
# own JSON functions, over a view named ``insight_responses``.

_NUMERIC_SQL = r"'^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$'"

RESPONSES_CTE_SQL = """
WITH r AS (
  SELECT DISTINCT request_id, run_id, fetched_at, date_from, date_to, body FROM insight_responses
), d AS (
  SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) THEN body END AS doc FROM r
), s AS (
  SELECT *, json_extract(doc, '$.data.campaignGroupInsight.records.edges') AS edges FROM d
), st AS (
  SELECT *,
    CASE WHEN doc IS NULL THEN 'failed'
         WHEN edges IS NULL OR json_type(edges) <> 'ARRAY' THEN 'invalid'
         WHEN json_array_length(edges) = 0 THEN 'empty'
         ELSE 'ok' END AS status
  FROM s
)"""

RESPONSE_STATUS_SQL = RESPONSES_CTE_SQL + """
SELECT request_id, run_id, fetched_at, status,
  CAST(CASE WHEN status IN ('ok', 'empty') THEN json_array_length(edges) END AS INTEGER) AS record_count,
  CASE WHEN status <> 'failed' THEN COALESCE(json_type(json_extract(doc, '$.errors')), 'NULL') <> 'NULL' END AS has_errors
FROM st
"""


def _metric_sql(m: str) -> str:
    return f"e->>'$.node.metrics.{m}'"


_BAD_METRIC_SQL = " OR ".join(
    f"({_metric_sql(m)} IS NOT NULL AND NOT regexp_full_match({_metric_sql(m)}, {_NUMERIC_SQL}))"
    for m in METRICS
)

_COUNT_COLUMNS_SQL = ",\n    ".join(
    f"CAST(ROUND(CAST({_metric_sql(m)} AS DECIMAL(38, 9))) AS BIGINT) AS {m}" for m in COUNT_METRICS
)
_DOUBLE_COLUMNS_SQL = ",\n    ".join(f"CAST({_metric_sql(m)} AS DOUBLE) AS {m}" for m in DOUBLE_METRICS)

RECORDS_CTE_SQL = RESPONSES_CTE_SQL + f"""
, x AS (
  SELECT request_id, run_id, fetched_at, date_from, date_to,
    unnest(json_extract(edges, '$[*]')) AS e,
    CAST(generate_subscripts(json_extract(edges, '$[*]'), 1) - 1 AS INTEGER) AS position
  FROM st WHERE status = 'ok'
), y AS (
  SELECT *, e->>'$.node.attributes.date' AS date_text FROM x
), rec AS (
  SELECT request_id, run_id, fetched_at, date_from, date_to, position,
    CASE
      WHEN e->>'$.node.attributes.ad.id' IS NULL THEN 'null_ad_id'
      WHEN date_text IS NULL OR NOT regexp_full_match(date_text, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
           OR try_strptime(date_text, '%Y-%m-%d') IS NULL THEN 'bad_date'
      WHEN COALESCE(json_type(e, '$.node.attributes.ad.campaign'), 'NULL') = 'NULL'
           OR COALESCE(json_type(e, '$.node.attributes.ad.campaign.campaignGroup'), 'NULL') = 'NULL' THEN 'null_campaign'
      WHEN COALESCE(json_type(e, '$.node.metrics'), 'NULL') = 'NULL' THEN 'null_metrics'
      WHEN {_BAD_METRIC_SQL} THEN 'bad_metric'
    END AS reason,
    e->>'$.node.attributes.ad.id' AS ad_id,
    e->>'$.node.attributes.ad.name' AS ad_name,
    CAST(try_strptime(date_text, '%Y-%m-%d') AS DATE) AS date,
    e->>'$.node.attributes.ad.campaign.id' AS campaign_id,
    e->>'$.node.attributes.ad.campaign.name' AS campaign_name,
    e->>'$.node.attributes.ad.campaign.campaignGroup.id' AS campaign_group_id,
    e->>'$.node.attributes.ad.campaign.campaignGroup.name' AS campaign_group_name,
    e->>'$.node.attributes.ad.campaign.goalType' AS goalType,
    {_COUNT_COLUMNS_SQL},
    {_DOUBLE_COLUMNS_SQL},
    e->>'$.node.attributes.ad.campaign.campaignGroup.advertiser.id' AS advertiser_id,
    e->>'$.node.attributes.ad.campaign.campaignGroup.advertiser.name' AS advertiser_name,
    e->>'$.node.attributes.ad.campaign.campaignGoal.goalsConnection.edges[0].node.goalType' AS first_goal_type
  FROM y
)"""

RECORD_REJECTS_SQL = RECORDS_CTE_SQL + """
SELECT request_id, run_id, position, reason FROM rec WHERE reason IS NOT NULL
"""

FLATTEN_RECORDS_SQL = RECORDS_CTE_SQL + f"""
SELECT request_id, run_id, fetched_at, position, {", ".join(FACT_DATA_COLUMNS)}
FROM rec WHERE reason IS NULL
"""

WINDOW_VIOLATIONS_SQL = RECORDS_CTE_SQL + """
SELECT request_id, position, run_id, ad_id, date, date_from, date_to
FROM rec WHERE reason IS NULL AND NOT (date BETWEEN date_from AND date_to)
"""

FIRST_GOAL_SQL = RECORDS_CTE_SQL + """
SELECT request_id, position, campaign_id, goalType, first_goal_type FROM rec WHERE reason IS NULL
"""

ADVERTISER_COLUMNS_SQL = RECORDS_CTE_SQL + """
SELECT request_id, position, ad_id, date, advertiser_id, advertiser_name FROM rec WHERE reason IS NULL
"""
