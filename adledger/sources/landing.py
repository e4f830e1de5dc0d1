"""Reading the landed tables with explicit schemas.

Landed API responses and roster pages are Parquet (one folder per run in
production); facts are Parquet too, optionally partitioned by ``date``.
Reads never infer a schema: the columns the jobs rely on are selected by name
and cast to their declared types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adledger.schema import FACT_SCHEMA, INSIGHT_LANDING_SCHEMA, ROSTER_LANDING_SCHEMA


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_insight_responses(spark: SparkSession, *paths: str) -> DataFrame:
    """Landed insight responses: one row per request (copies of a file may repeat).

    Several landing folders (one per run, say) are read as one multi-file
    scan: the union of their responses, duplicates kept.
    """
    return spark.read.schema(INSIGHT_LANDING_SCHEMA).parquet(*paths)


def read_roster_pages(spark: SparkSession, *paths: str) -> DataFrame:
    """Landed advertiser roster pages: one row per page of a run."""
    return spark.read.schema(ROSTER_LANDING_SCHEMA).parquet(*paths)


def read_facts(spark: SparkSession, path: str) -> DataFrame:
    """A staging or history fact table, columns in stored order.

    Works for a flat Parquet folder and for one partitioned by ``date``,
    where the partition column would otherwise come back last.
    """
    return conform(spark.read.parquet(path), FACT_SCHEMA)
