"""The advertiser roster: who each run listed, and how that meets the insight pulls.

Roster pages are decoded with an explicit schema; each page yields its
advertisers in order. Everything else is grouping, a window over one run's
roster, or a join on (run_id, advertiser_id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adledger.functions.documents import with_elements
from adledger.operators.responses import decode_responses, stage_candidates
from adledger.schema import FACT_DATA_COLUMNS, ROSTER_RESPONSE_SCHEMA

ROSTER_COLUMNS = ["request_id", "run_id", "page", "position", "advertiser_id", "advertiser_name"]


def advertiser_roster(pages: DataFrame, keep_fetched_at: bool = False) -> DataFrame:
    """One row per listed advertiser, in page order, without dedup.

    A page whose body is NULL, not JSON, or lacks ``data.advertisers.edges``
    gives no rows.
    """
    doc = with_elements(pages, "body", "data.advertisers.edges", ROSTER_RESPONSE_SCHEMA)
    listed = doc.select(
        "request_id",
        "run_id",
        "page",
        "fetched_at",
        F.posexplode("edges").alias("position", "edge"),
    )
    cols = [
        "request_id",
        "run_id",
        "page",
        F.col("position").cast("int").alias("position"),
        F.col("edge.node.id").alias("advertiser_id"),
        F.col("edge.node.name").alias("advertiser_name"),
    ]
    if keep_fetched_at:
        cols.append("fetched_at")
    return listed.select(*cols)


def roster_limit(pages: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` advertisers of each run's roster, by page then position."""
    w = Window.partitionBy("run_id").orderBy("page", "position")
    return (
        advertiser_roster(pages)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("run_id", "rank", "advertiser_id", "advertiser_name")
    )


def advertiser_dimension(pages: DataFrame) -> DataFrame:
    """One row per advertiser id: latest name and the runs that listed it."""
    rows = advertiser_roster(pages, keep_fetched_at=True).where(F.col("advertiser_id").isNotNull())
    return rows.groupBy("advertiser_id").agg(
        F.max_by("advertiser_name", F.struct("fetched_at", "page", "position")).alias("latest_name"),
        F.min("run_id").alias("first_run_id"),
        F.max("run_id").alias("last_run_id"),
        F.count_distinct("run_id").alias("runs_listed"),
    )


def listed_ids(pages: DataFrame) -> DataFrame:
    """The advertisers that each run's roster lists, each once."""
    return (
        advertiser_roster(pages)
        .where(F.col("advertiser_id").isNotNull())
        .select("run_id", "advertiser_id")
        .distinct()
    )


def roster_changes(pages: DataFrame) -> DataFrame:
    """Advertisers added to or removed from the roster between consecutive listing runs.

    The run sequence is one row per run (a window over the run ids only);
    each run's set is then compared with its predecessor's by a full outer
    join on (run_id, advertiser_id).
    """
    roster = advertiser_roster(pages)
    ids = listed_ids(pages)
    runs = roster.select("run_id").distinct()
    pairs = runs.select(
        "run_id", F.lag("run_id").over(Window.orderBy("run_id")).alias("previous_run_id")
    ).where(F.col("previous_run_id").isNotNull())
    current = ids.join(pairs, "run_id").withColumn("cur", F.lit(True))
    previous = (
        ids.withColumnRenamed("run_id", "previous_run_id")
        .join(pairs, "previous_run_id")
        .withColumn("prev", F.lit(True))
    )
    both = current.join(previous, ["run_id", "previous_run_id", "advertiser_id"], "full_outer")
    return both.where(F.col("cur").isNull() | F.col("prev").isNull()).select(
        "run_id",
        "previous_run_id",
        "advertiser_id",
        F.when(F.col("prev").isNull(), "added").otherwise("removed").alias("change"),
    )


_STATUS_RANK = {"ok": 0, "empty": 1, "invalid": 2, "failed": 3}


def response_advertisers(responses: DataFrame) -> DataFrame:
    """One row per (distinct response, advertiser it asked for), with the response's status."""
    return (
        decode_responses(responses)
        .select("request_id", "run_id", "fetched_at", "status", "advertiser_ids")
        .dropDuplicates(["request_id"])
        .select(
            "request_id", "run_id", "fetched_at", "status", F.explode("advertiser_ids").alias("advertiser_id")
        )
    )


def roster_coverage_gap(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Listed advertisers for which the same run landed no ok response."""
    rank = F.lit(None).cast("int")
    for status, r in _STATUS_RANK.items():
        rank = F.when(F.col("status") == status, F.lit(r)).otherwise(rank)
    best = (
        response_advertisers(responses)
        .groupBy("run_id", "advertiser_id")
        .agg(F.min(rank).alias("best"))
    )
    names = F.lit(None).cast("string")
    for status, r in _STATUS_RANK.items():
        names = F.when(F.col("best") == r, F.lit(status)).otherwise(names)
    gaps = listed_ids(pages).join(best, ["run_id", "advertiser_id"], "left")
    return gaps.where(F.col("best").isNull() | (F.col("best") > 0)).select(
        "run_id",
        "advertiser_id",
        F.when(F.col("best").isNull(), "no_response").otherwise(names).alias("outcome"),
    )


def advertiser_filter(responses: DataFrame, pages: DataFrame, run_id: int) -> DataFrame:
    """A run's stage candidates, kept only for advertisers the same run's roster listed.

    The roster side is the distinct ids of one run; adaptive execution turns
    the semi join into a broadcast when that side proves small at run time.
    """
    candidates = stage_candidates(responses.where(F.col("run_id") == run_id))
    listed = listed_ids(pages.where(F.col("run_id") == run_id)).select("advertiser_id")
    return candidates.join(listed, "advertiser_id", "left_semi").select(
        "run_id", *FACT_DATA_COLUMNS, "advertiser_id"
    )
