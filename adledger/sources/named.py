"""Tables addressed by name, replaced as a whole in one catalog change.

The new content is written to a folder of its own. Only when it is complete does the name move to that folder,
so a reader sees either the old table or the new one, and a job that fails before leaves the table as it was.
The folder with the old content stays for readers still at work; whoever keeps the storage removes it.

A replacement writes the whole table. Where a merge touches few dates of a very large history, a table
partitioned by date and kept by path (``sync.upsert_history``) writes less.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def _new_folder(spark: SparkSession, name: str, storage: str | None) -> str:
    root = storage or spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/{name.replace('`', '')}-{uuid.uuid4().hex[:12]}"


def _quoted(name: str) -> str:
    return ".".join(f"`{part.strip('`')}`" for part in name.split("."))


def write_version(df: DataFrame, name: str, storage: str | None = None, split_by: str | None = None) -> str:
    """Write ``df`` as possible new content of the table ``name``; returns its folder.

    With ``split_by``, each value of that column gets a folder ``<column>=<value>`` of its own in it.
    """
    folder = _new_folder(df.sparkSession, name, storage)
    df.write.mode("errorifexists").parquet(folder, partitionBy=split_by)
    return folder


def _described(spark: SparkSession, name: str) -> dict[str, str]:
    return {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {_quoted(name)}").collect()}


def version_id(spark: SparkSession, name: str) -> str:
    """A name for the table's present content; it changes whenever the table is replaced."""
    return hashlib.sha256(_described(spark, name)["Location"].encode()).hexdigest()[:16]


def adopt_version(spark: SparkSession, name: str, folder: str) -> None:
    """Let ``name`` stand for the Parquet data in ``folder``, whether or not the table exists yet.

    A table whose partitions the catalog itself lists is refused: its partitions would still lead to the old
    data.
    """
    place = folder.replace("\\", "\\\\").replace("'", "\\'")
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE TABLE {_quoted(name)} USING parquet LOCATION '{place}'")
        return
    facts = _described(spark, name)
    if facts.get("Partition Provider") == "Catalog" or facts.get("Provider", "parquet").lower() != "parquet":
        raise ValueError(f"{name} is not a Parquet table that can be replaced as a whole")
    spark.sql(f"ALTER TABLE {_quoted(name)} SET LOCATION '{place}'")
