"""Exact top-k search by inner product over a bit-sliced index.

Vectors are quantised to integers and dealt into blocks. Within a block, slice (j, b) is a bitmap of the
rows whose j-th component has bit b set. A query's scores are the sum of slices times powers of two,
added column by column with full adders on whole bitmaps. The top rows are then read off from the most
significant slice of the sum downward; rows that tie at the boundary are settled by their id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ROWS = 16_384  # of a block of candidates
QUERIES = 256  # of a block of queries


def _slices(x: np.ndarray) -> np.ndarray:
    """Bitmaps [component, bit, word] of non-negative integers x[row, component]."""
    bits = max(1, int(x.max(initial=0)).bit_length())
    planes = (x.T[:, None, :] >> np.arange(bits)[None, :, None]) & 1
    packed = np.packbits(planes.astype(np.uint8), axis=2, bitorder="little")
    packed = np.pad(packed, ((0, 0), (0, 0), (0, -packed.shape[2] % 8)))
    return packed.view(np.uint64)


def _sum(maps: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
    """Slices, least significant first, of the sum of bitmaps times 2**weight."""
    out, carried, top = [], maps[:0], int(weight.max(initial=-1))
    column = 0
    while column <= top or len(carried):
        now, carried = np.concatenate([maps[weight == column], carried]), []
        while len(now) > 1:
            if len(now) == 2:
                carried.append(now[:1] & now[1:])
                now = now[:1] ^ now[1:]
                break
            k = len(now) // 3
            a, b, c = now[:k], now[k : 2 * k], now[2 * k : 3 * k]
            half = a ^ b
            carried.append(a & b | half & c)
            now = np.concatenate([half ^ c, now[3 * k :]])
        out.append(now[0] if len(now) else np.zeros(maps.shape[1], np.uint64))
        carried = np.concatenate(carried) if carried else maps[:0]
        column += 1
    return out


def _top(slices: list[np.ndarray], among: np.ndarray, k: int) -> np.ndarray:
    """Rows of the k greatest sums in ``among``; of equal ones, the first rows."""
    sure, open_ = np.zeros_like(among), among
    for s in reversed(slices):
        more = sure | open_ & s
        count = int(np.bitwise_count(more).sum())
        if count >= k:
            open_ = open_ & s
        else:
            sure, open_ = more, open_ & ~s
        if count == k:
            break
    rows = [np.flatnonzero(np.unpackbits(m.view(np.uint8), bitorder="little")) for m in (sure, open_)]
    return np.concatenate(rows)[:k]


def _search(k: int):
    def block(queries: pa.Table, rows: pa.Table) -> pa.Table:
        """The k best candidates of one block for every query of one block."""
        rows = rows.sort_by("vec_id")
        ids, asked = rows["vec_id"].to_numpy(), queries["query_id"].to_numpy()
        matrix = lambda t: np.array(t["vector"].combine_chunks().flatten()).reshape(len(t), -1)
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(ids) and len(asked) and matrix(rows).shape[1]:
            x, q = matrix(rows), matrix(queries)
            slices = _slices(x - x.min(axis=0))  # a shift moves all scores of a query alike
            size, bits, words = slices.shape
            both = np.stack([slices, ~slices]).reshape(-1, words)  # complements serve negative factors
            everyone = _slices(np.ones((len(ids), 1), np.int64))[0, 0]
            for query_id, factor in zip(asked, q):
                wide = int(np.abs(factor).max()).bit_length()
                j, b = np.nonzero(np.abs(factor)[:, None] >> np.arange(wide)[None, :] & 1)
                at = ((factor[j] < 0) * size + j)[:, None] * bits + np.arange(bits)
                weight = b[:, None] + np.arange(bits)
                others = everyone.copy()
                for own in np.flatnonzero(ids == query_id).tolist():
                    others[own // 64] &= ~np.uint64(1 << own % 64)
                best = _top(_sum(both[at.ravel()], weight.ravel()), others, k)
                out.append((np.full(len(best), query_id), ids[best], x[best] @ factor))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    return block


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """Each query's k greatest inner products with all other vectors: query_id, rank, vec_id, score.

    Both tables need vec_id and embedding; other columns are ignored. Components become
    floor(``scale`` * x); scores must fit in 64 bits. Equal scores go to the smaller vec_id. A vector
    never matches its own id. Null ids, null vectors, vectors that hold null, NaN or infinite components
    and vectors of another length than the query take no part. Repeated rows count once.
    """
    spark = vectors.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
        fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.where(F.col("vec_id").isNotNull() & fine).select(F.col("vec_id").cast("long"), whole.alias("vector"))

    def parts(df: DataFrame, size: int) -> int:
        return -(-max(1, df.count()) // size)

    n_rows, n_queries = parts(vectors, ROWS), parts(queries, QUERIES)
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    width = F.size("vector").alias("width")
    rows = usable(vectors).dropDuplicates(["vec_id"]).select("*", width, block(n_rows).alias("i"), every(n_queries).alias("j"))
    asked = usable(queries).dropDuplicates(["vec_id"]).withColumnRenamed("vec_id", "query_id")
    asked = asked.select("*", width, F.pmod(F.xxhash64("query_id"), F.lit(n_queries)).cast("int").alias("j"), every(n_rows).alias("i"))
    keys = ["i", "j", "width"]
    found = asked.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(
        _search(k), "query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches of every vector whose id is divisible by 50, among all vectors."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return top_k(vectors, vectors.where("vec_id % 50 = 0"))
