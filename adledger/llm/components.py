"""Connected components of a link table, by alternating star contractions on the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.llm.storage import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie the greater neighbours of every node to the least node around it."""
    both = edges.union(edges.select("b", "a")).toDF("u", "v")
    least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie every node and its smaller neighbours to the least of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    tied = edges.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
    return tied.where("a > b")


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b), with the least node as component.

    Self-links and repeated links change nothing; an empty table gives an empty result. Each round is
    written to the shared folder, which keeps the lineage short.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    before = None
    while True:
        edges = stored(edges, "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        edges = _small_star(_large_star(edges).distinct()).distinct()
    roots = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return edges.toDF("node", "component").union(roots)
