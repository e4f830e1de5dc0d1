"""Stored tables: staging, history, logs and their metadata.

Tables are Parquet folders addressed by path (a catalog name works where
noted). History is partitioned by ``date``, so a merge reads and rewrites
only the dates it touches; every other date keeps its files.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adledger.schema import FACT_SCHEMA
from adledger.sources.landing import conform


class TableExists(RuntimeError):
    """Raised when a job would overwrite a table that must be created only once."""


def _is_missing(e: AnalysisException) -> bool:
    return (e.getCondition() or "") == "PATH_NOT_FOUND"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder in whichever file system it names."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(where) and files.getFileStatus(where).isDirectory()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job has just written itself."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    where.getFileSystem(spark._jsc.hadoopConfiguration()).delete(where, True)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table exists at ``path``; other read errors raise."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as e:
        if _is_missing(e):
            return False
        raise


def read_table(spark: SparkSession, path: str, schema: T.StructType = FACT_SCHEMA) -> DataFrame:
    """A stored table with its declared schema and column order (partition columns included)."""
    return conform(spark.read.schema(schema).parquet(path), schema)


NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_dates(
    spark: SparkSession, path: str, dates: list, include_null: bool = False, schema: T.StructType = FACT_SCHEMA
) -> DataFrame:
    """Only the given date partitions of a date-partitioned table.

    The partition folders are named in one glob, so only the table's top
    folder and those partitions are listed; reading the whole path would
    list the files of every date before pruning. Dates without a folder are
    simply absent.
    """
    names = [str(d) for d in dates] + ([NULL_PARTITION] if include_null else [])
    empty = spark.createDataFrame([], schema)
    if not names:
        return conform(empty, schema)
    pattern = f"{path.rstrip('/')}/date={{{','.join(names)}}}"
    try:
        df = spark.read.option("basePath", path).schema(schema).parquet(pattern)
    except AnalysisException as e:
        if _is_missing(e):
            return conform(empty, schema)
        raise
    return conform(df, schema)


def replace_table(df: DataFrame, path: str) -> None:
    """Wholly replace the table at ``path`` (the staging table)."""
    df.write.mode("overwrite").parquet(path)


def create_history(df: DataFrame, path: str) -> None:
    """Create the history table, partitioned by date; fails if it already exists."""
    if table_exists(df.sparkSession, path):
        raise TableExists(path)
    by_date(df).write.mode("errorifexists").partitionBy("date").parquet(path)


def by_date(df: DataFrame) -> DataFrame:
    """Cluster rows by date for a date-partitioned write.

    The rebalance hint hash-partitions by date, then adaptive execution
    splits a date larger than the advisory partition size over several
    tasks and merges small ones: few files per date, and no single task
    holding a whole hot date.
    """
    return df.hint("rebalance", "date")


def overwrite_dates(df: DataFrame, path: str) -> None:
    """Replace exactly the date partitions present in ``df``; other dates stay.

    The dynamic overwrite swaps only those partitions.
    """
    (
        by_date(df)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(path)
    )


def append_rows(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows to a log table."""
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def table_load(
    df: DataFrame,
    name: str,
    format: str = "parquet",
    mode: str = "append",
    partition_by: list[str] | None = None,
    **options: str,
) -> None:
    """Load any frame into a catalog table with the caller's format, mode and options."""
    w = df.write.format(format).mode(mode).options(**options)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.saveAsTable(name)


def table_query(spark: SparkSession, sql: str, **args) -> DataFrame:
    """Run SQL with bound parameters; table names bind through ``IDENTIFIER(:name)``."""
    return spark.sql(sql, args=args or None)


TABLE_INFO_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("num_rows", T.LongType()),
        T.StructField("num_bytes", T.LongType()),
        T.StructField("created", T.TimestampType()),
        T.StructField("modified", T.TimestampType()),
    ]
)


def table_info(spark: SparkSession, table: str) -> DataFrame:
    """Name, rows, bytes, created and last modified time of a table; no row when absent.

    Bytes and times come from a listing of the data files, so a table without
    rows is described too. ``created`` is NULL for a path, because plain
    storage keeps no creation time. A catalog table also reports the time
    its catalog entry was created. Errors other than absence raise.
    """
    is_catalog = "/" not in table and spark.catalog.tableExists(table)
    try:
        df = spark.table(table) if is_catalog else spark.read.parquet(table)
    except AnalysisException as e:
        if _is_missing(e):
            return spark.createDataFrame([], TABLE_INFO_SCHEMA)
        raise
    created, location = F.lit(None).cast("timestamp"), table
    if is_catalog:
        described = spark.sql("DESCRIBE TABLE EXTENDED IDENTIFIER(:t)", args={"t": table})
        facts = {r.col_name: r.data_type for r in described.where("col_name in ('Created Time', 'Location')").collect()}
        location = facts["Location"]
        if "Created Time" in facts:
            created = F.to_timestamp(F.lit(facts["Created Time"][4:]), "MMM dd HH:mm:ss zzz yyyy")  # without the weekday
    files = spark.read.format("binaryFile").load(location).select("length", "modificationTime")
    counted = df.agg(F.count(F.lit(1)).alias("rows"))
    total = counted.unionByName(files, allowMissingColumns=True).agg(
        F.sum("rows").alias("num_rows"),
        F.coalesce(F.sum("length"), F.lit(0)).alias("num_bytes"),
        F.max("modificationTime").alias("modified"),
    )
    return total.select(
        F.lit(table).alias("table_name"), "num_rows", "num_bytes", created.alias("created"), "modified"
    )
