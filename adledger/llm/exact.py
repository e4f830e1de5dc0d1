"""Exact duplicates of texts, with the frequent ones settled before any exchange."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adledger.llm.storage import stored

FREQUENT = 1000  # a text is frequent if it makes up one row in so many
TRACKED = 10_000  # counters of the Misra-Gries summary


def normalized(text: str) -> F.Column:
    """``text`` with each run of spaces and controls 9 to 13 as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text).cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal if they are the same after ``normalized``; the digest is that of the normalised text.
    The smallest doc_id of equal texts is keep_id and stays; group_size counts their rows. A Misra-Gries
    summary finds frequent digests. Those are counted exactly with partial sums, and the outcome, at most
    ``FREQUENT`` rows, is broadcast, so that only the other digests are exchanged. Repeated rows are kept
    or dropped together. A null doc_id never stays beside a text with an id; other columns are ignored.
    """
    digest = F.unhex(F.sha2(normalized("text"), 256)).alias("digest")
    rows = stored(docs.select(F.col("doc_id").cast("long"), digest), "digests")
    outcome = [F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")]

    rows = rows.withColumn("code", F.xxhash64("digest"))
    summary = rows.agg(F.expr(f"approx_top_k(code, {FREQUENT}, {TRACKED})").alias("top"), F.count("*").alias("n"))
    suspects = summary.select("n", F.inline("top")).where(F.col("count") * FREQUENT > F.col("n")).select(F.col("item").alias("code"))
    winners = rows.join(F.broadcast(suspects), "code", "left_semi").groupBy("digest").agg(*outcome)

    marked = rows.drop("code").join(F.broadcast(winners), "digest", "left")
    same = Window.partitionBy("digest")
    others = marked.where("group_size is null").select("doc_id", "digest", *[
        x.over(same).alias(name) for x, name in ((F.min("doc_id"), "keep_id"), (F.count("*"), "group_size"))
    ])
    found = marked.where("group_size is not null").select(others.columns).union(others)
    return found.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents repeat an earlier text, and which one stays."""
    return exact_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
