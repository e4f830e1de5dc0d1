"""Fetching insights from the reporting API and landing the responses.

The API client is the caller's: a function ``fetch(advertiser_ids,
date_from, date_to)`` that returns the response body text, or raises or
returns None when the request fails. Requests are a DataFrame (one row per
advertiser, or one bulk row naming all of them); ``mapInPandas`` calls the
function once per request on the executors, with the partition count
bounding how many requests run at once. A failed request lands as a row with
a NULL body, so one advertiser's failure never stops the others.

Responses are landed (written) before anything reads them: a retried task
calls the API again, but only the committed attempt's rows are kept. Each
run lands in its own ``run_id=`` partition, replaced as a whole when the run
is landed again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.operators.roster import advertiser_roster
from adledger.schema import INSIGHT_LANDING_SCHEMA
from adledger.sources.landing import conform, read_insight_responses

Fetch = Callable[[list, dt.date, dt.date], "str | None"]


def insight_requests(
    advertisers: DataFrame, run_id: int, date_from: dt.date, date_to: dt.date, bulk: bool = False
) -> DataFrame:
    """Request rows for a run: one per distinct advertiser id, or one bulk request.

    Request ids are derived from the run, the advertisers and the window, so
    a retried task lands the same ids.
    """
    ids = advertisers.where(F.col("advertiser_id").isNotNull()).select("advertiser_id").distinct()
    if bulk:
        reqs = ids.agg(F.array_sort(F.collect_list("advertiser_id")).alias("advertiser_ids")).where(
            F.size("advertiser_ids") > 0
        )
    else:
        reqs = ids.select(F.array("advertiser_id").alias("advertiser_ids"))
    key = F.concat_ws("|", F.lit(str(run_id)), F.array_join("advertiser_ids", ","), F.lit(str(date_from)), F.lit(str(date_to)))
    h = F.sha2(key, 256)
    request_id = F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12)
    )
    return reqs.select(
        request_id.alias("request_id"),
        F.lit(run_id).cast("bigint").alias("run_id"),
        "advertiser_ids",
        F.lit(date_from).cast("date").alias("date_from"),
        F.lit(date_to).cast("date").alias("date_to"),
    )


def _caller(fetch: Fetch):
    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            bodies, fetched = [], []
            for ids, lo, hi in zip(pdf["advertiser_ids"], pdf["date_from"], pdf["date_to"]):
                try:
                    body = fetch(list(ids), lo, hi)
                except Exception:
                    body = None
                bodies.append(body)
                fetched.append(pd.Timestamp.now(tz="UTC"))
            yield pdf.assign(fetched_at=fetched, body=bodies)[[f.name for f in INSIGHT_LANDING_SCHEMA.fields]]

    return call


def land_insights(requests: DataFrame, fetch: Fetch, landing_path: str, concurrency: int = 8) -> DataFrame:
    """Call the API once per request row and land the responses; returns the landed run."""
    landed = requests.repartition(concurrency).mapInPandas(_caller(fetch), INSIGHT_LANDING_SCHEMA)
    (
        landed.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(landing_path)
    )
    run_ids = [r["run_id"] for r in requests.select("run_id").distinct().collect()]
    landed_runs = read_insight_responses(requests.sparkSession, landing_path).where(F.col("run_id").isin(run_ids))
    return conform(landed_runs, INSIGHT_LANDING_SCHEMA)


def extract_all(
    spark: SparkSession,
    roster_pages: DataFrame,
    run_id: int,
    fetch: Fetch,
    landing_path: str,
    date_from: dt.date,
    date_to: dt.date,
    bulk: bool = False,
    concurrency: int = 8,
) -> DataFrame | None:
    """One run's extract: its landed roster, then insights in bulk or per advertiser.

    Every landed roster page of the run is read. An empty roster lands
    nothing and returns None.
    """
    pages = roster_pages.where(F.col("run_id") == F.lit(run_id))
    requests = insight_requests(advertiser_roster(pages), run_id, date_from, date_to, bulk)
    if requests.isEmpty():
        return None
    return land_insights(requests, fetch, landing_path, concurrency)
