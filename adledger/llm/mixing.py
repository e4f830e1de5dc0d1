"""Mixing of sources by temperature.

A source's share of the mix is its share of all words to the power of an exponent between 0 (all alike)
and 1 (as they come). The exponent is found by bisection: the smallest that repeats no source more often
than allowed, or the one that gives the mix a target entropy. The mix has as many words as it takes
for the least repeated source to appear once in full.

Shares are realised by blocks. A source's documents are dealt into blocks by hash; each pass over the
source takes the blocks in an order of its own until its word budget is used. Whole blocks are decided
from block totals; only the one block at the edge of the budget is looked at row by row.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCKS = 256  # per source


def temper(sizes: dict[str, int], exponent: float) -> dict[str, float]:
    """Shares of the mix for sources with positive sizes."""
    total = sum(sizes.values())
    powers = {s: (n / total) ** exponent for s, n in sizes.items()}
    return {s: p / sum(powers.values()) for s, p in powers.items()}


def passes(sizes: dict[str, int], exponent: float) -> dict[str, float]:
    """How often each source is read so that its share is right and none is read less than once."""
    rates = {s: w / sizes[s] for s, w in temper(sizes, exponent).items()}
    least = min(rates.values(), default=1)
    return {s: r / least for s, r in rates.items()}


def find_exponent(sizes: dict[str, int], max_passes: float | None = None, entropy: float | None = None) -> float:
    """Bisect the exponent for a repetition limit, or else for a target entropy in bits."""

    def too_flat(exponent: float) -> bool:
        if entropy is not None:
            return -sum(w * math.log2(w) for w in temper(sizes, exponent).values() if w > 0) > entropy
        return max(passes(sizes, exponent).values(), default=1) > max_passes

    low, high = 0.0, 1.0
    if not too_flat(low):
        return low
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if too_flat(middle) else (low, middle)
    return high


def mix_sources(docs: DataFrame, max_passes: float | None = 2.0, entropy: float | None = None, seed: int = 0) -> DataFrame:
    """The rows of the mix: all columns of ``docs`` and mix_pass (0 for the first reading of a row).

    ``docs`` needs doc_id, text and source. A null source is a source of its own. Texts without words
    cost nothing and appear once per started pass of their block. Every row appears at least once;
    repeated rows count as rows of their own. A column named mix_pass is replaced. The sources' sizes
    pass through the driver, one number for each source.
    """
    docs = docs.drop("mix_pass")
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("s")
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    block = F.pmod(F.xxhash64(F.col("doc_id"), F.lit(seed)), F.lit(BLOCKS)).alias("block")
    rows = docs.select(key, block, F.col("doc_id").alias("id"), words.alias("n"))
    totals = rows.groupBy("s", "block").agg(F.sum("n").alias("n"))
    sizes = {r.s: r.n for r in totals.groupBy("s").agg(F.sum("n").alias("n")).collect() if r.n}
    exponent = find_exponent(sizes, max_passes, entropy)
    again = [(s, k, int(sizes[s] * min(1.0, p - k))) for s, p in passes(sizes, exponent).items() for k in range(1, math.ceil(p - 1e-9))]
    spark = docs.sparkSession
    plan = spark.createDataFrame(again, "s string, mix_pass int, budget long")  # a few rows per source

    order = Window.partitionBy("s", "mix_pass").orderBy(F.xxhash64("block", "mix_pass", F.lit(seed)), "block")
    blocks = totals.join(F.broadcast(plan), "s").withColumn("before", F.sum("n").over(order) - F.col("n"))
    blocks = blocks.where("before < budget").select("s", "block", "mix_pass", (F.col("budget") - F.col("before")).alias("room"), "n")
    whole = blocks.where("n <= room").select("s", "block", "mix_pass")
    edge = blocks.where("n > room").select("s", "block", "mix_pass", "room")

    within = Window.partitionBy("s", "block", "mix_pass").orderBy(F.xxhash64("id", "mix_pass", F.lit(seed)), "id")
    cut = rows.join(F.broadcast(edge), ["s", "block"]).withColumn("used", F.sum("n").over(within))
    cut = cut.where("used <= room").select("s", "id", "mix_pass").distinct()

    once = docs.withColumn("mix_pass", F.lit(0))
    tagged = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), key, block)
    by_block = tagged.join(F.broadcast(whole), ["s", "block"])
    by_row = tagged.withColumn("id", F.col("doc.doc_id")).join(cut, ["s", "id"])
    return once.unionByName(by_block.select("doc.*", "mix_pass")).unionByName(by_row.select("doc.*", "mix_pass"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents table as a mix in which small sources are read up to twice."""
    mixed = mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return mixed.select("doc_id", "source", "mix_pass")
