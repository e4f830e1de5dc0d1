"""Intermediate tables in the session's shared folder, so that a lost executor costs no recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from adledger.session import new_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and return the written table."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
