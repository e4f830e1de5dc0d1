"""Groups of documents whose word n-gram sets overlap strongly, by vertical partitioning.

1. All n-grams get one global order, rarest first. It comes from a table of counts with a fixed number
   of cells, filled from every text.
2. Documents with equal sets form a class, and its smallest id stands for it.
3. Two sets with a Jaccard similarity of at least ``percent`` share an n-gram among the first of each.
   These lists of representatives give the candidate pairs; set sizes and a bound on the difference of
   the sets, taken from parity bitmaps, rule most of them out without reading a set.
4. The global order is cut into fragments of equal mass. Each pair's overlap is counted separately in
   every fragment and summed, which decides exactly.

Groups of near copies never give all their pairs: the first pass proposes for every document only its
closest partner. Pairs still open after that, between documents not yet connected, are
then all tested, so that no link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.llm import repeats
from adledger.llm.components import components
from adledger.llm.storage import stored
from adledger.llm.words import Chunk, chunks, mix, run_fingerprints

CELL_BITS = 20  # cells of the count table that gives the global order
KEY_BITS = 52  # 20 bits of rank, 32 of fingerprint
PARITY_BITS = 512
FRAGMENTS = 8
LIST_BLOCK = 4096  # long candidate lists are dealt out in blocks of this size


def _shingles(chunk: Chunk, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(fingerprint, row) of every n-gram; a row with fewer words has its whole sequence as one."""
    words = chunk.fingerprints()
    code, first = run_fingerprints(words, chunk.row, size)
    codes, rows, n_words = [code], [chunk.row[first]], chunk.counts()
    begin = np.cumsum(n_words) - n_words
    for short in range(1, size):
        row = np.flatnonzero(n_words == short)
        code = np.full(len(row), short, np.uint64)
        for k in range(short):
            code = mix(code + words[begin[row] + k])
        codes.append(code)
        rows.append(row)
    return np.concatenate(codes), np.concatenate(rows)


def _ordered_sets(chunk: Chunk, size: int, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(key, row) of each row's distinct n-grams in the global order."""
    code, row = _shingles(chunk, size)
    key = rank[code >> np.uint64(64 - CELL_BITS)] << np.uint64(32) | code & np.uint64(0xFFFFFFFF)
    both = np.sort(row.astype(np.uint64) << np.uint64(KEY_BITS) | key)
    both = both[np.append(True, both[1:] != both[:-1])[: len(both)]]
    return both & np.uint64((1 << KEY_BITS) - 1), (both >> np.uint64(KEY_BITS)).astype(np.int64)


def _lists(values: np.ndarray, row: np.ndarray, rows: int) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=rows))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _signatures(docs: DataFrame, size: int, percent: int, rank: Broadcast) -> DataFrame:
    """Per row: set size, two digests of the set, its first n-grams in the global order, parity bitmap."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"], lower=True):
                key, row = _ordered_sets(chunk, size, rank.value)
                n = np.bincount(row, minlength=chunk.rows)
                end = np.cumsum(n)
                spread = mix(key + np.uint64(1))
                digests = []
                for part in (spread, mix(spread ^ np.uint64(0xA5A5A5A5))):
                    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part, dtype=np.uint64)])
                    digests.append(pa.array((sums[end] - sums[end - n]).view(np.int64)))
                first = np.arange(len(key)) - (end - n)[row] < (n - (percent * n + 99) // 100 + 1)[row]
                cell = row * PARITY_BITS + (spread & np.uint64(PARITY_BITS - 1)).astype(np.int64)
                odd = np.bincount(cell, minlength=chunk.rows * PARITY_BITS) & 1
                bits = np.packbits(odd.astype(np.uint8)).tobytes()
                wide = PARITY_BITS // 8
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(chunk.first, chunk.rows), pa.array(n), *digests,
                     _lists(key[first], row[first], chunk.rows),
                     pa.array([bits[i : i + wide] for i in range(0, len(bits), wide)], pa.binary())],
                    ["doc_id", "n", "d1", "d2", "head", "bits"],
                )

    return docs.mapInArrow(sign, "doc_id long, n long, d1 long, d2 long, head array<long>, bits binary")


def _bit_length(n: np.ndarray) -> np.ndarray:
    return np.maximum(np.frexp(n)[1], 6)  # a bitmap fills at least one long


def _bitmaps(key: np.ndarray, row: np.ndarray, length: np.ndarray) -> pa.ListArray:
    """Per row, the parity bitmap of its set over 2**length cells."""
    cells = np.left_shift(1, length.astype(np.int64))
    begin = np.cumsum(cells) - cells
    at = begin[row] + (mix(key + np.uint64(1)) & (cells - 1)[row].view(np.uint64)).astype(np.int64)
    odd = np.bincount(at, minlength=int(cells.sum())) & 1
    offsets = np.append(begin, cells.sum()) // 64
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(np.packbits(odd.astype(np.uint8)).view(np.int64)))


def _fragment_sets(docs: DataFrame, size: int, rank: Broadcast, pivots: np.ndarray) -> DataFrame:
    """(doc_id, fragment, keys): each set cut where the global order is cut.

    From fragment ``FRAGMENTS`` on, keys is a parity bitmap of the whole set: of 2**k cells in fragment
    FRAGMENTS + k. A set of n has those with the bit length of n and with one more as k.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for chunk in chunks(batch["text"], lower=True):
                key, row = _ordered_sets(chunk, size, rank.value)
                own = ids[chunk.first : chunk.first + chunk.rows]
                part = row * FRAGMENTS + np.searchsorted(pivots, (key >> np.uint64(32)).astype(np.int64), side="right")
                used, at = np.unique(part, return_inverse=True)
                tables = [(own[used // FRAGMENTS], used % FRAGMENTS, _lists(key, at, len(used)))]
                length = _bit_length(np.bincount(row, minlength=chunk.rows))
                tables += [(own, FRAGMENTS + k, _bitmaps(key, row, k)) for k in (length, length + 1)]
                for doc, fragment, keys in tables:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc), pa.array(fragment.astype(np.int32)), keys], ["doc_id", "fragment", "keys"]
                    )

    return docs.mapInArrow(cut, "doc_id long, fragment int, keys array<long>")


def _list_pairs(percent: int, closest: bool):
    """A function over rows sorted by list: pairs that sizes and bitmaps allow.

    ``closest``: for each row only the most similar earlier one, or the most similar later one if there
    is none, as its partner. Otherwise every pair of two components.
    """

    def scan(rows: pa.Table) -> pa.RecordBatch:
        token, block = rows["token"].to_numpy(), rows["block"].to_numpy()
        doc, n, group = (rows[c].to_numpy() for c in ("doc_id", "n", "component"))
        side = rows["side"].to_numpy()
        bits = np.frombuffer(b"".join(rows["bits"].to_pylist()), np.uint64).reshape(len(doc), -1)
        new = np.append(True, (token[1:] != token[:-1]) | (block[1:] != block[:-1]))
        which = np.cumsum(new) - 1
        at = np.arange(len(doc))
        end = np.append(np.flatnonzero(new)[1:], len(doc))[which]
        best = np.full((2, len(doc)), 1 << 30)
        partner = np.full((2, len(doc)), -1)
        found = []
        for step in range(1, int(np.bincount(which).max(initial=0))):
            at = at[at + step < end[at]]
            a, b = at, at + step
            open_ = (group[a] != group[b]) & ((side[a] != side[b]) | (side[a] < 0))
            small, large = np.minimum(n[a], n[b]), np.maximum(n[a], n[b])
            open_ &= 100 * small >= percent * large
            a, b = a[open_], b[open_]
            apart = np.bitwise_count(bits[a] ^ bits[b]).sum(axis=1, dtype=np.int64)
            near = apart * (100 + percent) <= (100 - percent) * (n[a] + n[b])
            a, b, apart = a[near], b[near], apart[near]
            if not closest:
                found.append((a, b))
                continue
            for k, (own, other) in enumerate(((b, a), (a, b))):
                better = apart < best[k][own]
                best[k][own[better]], partner[k][own[better]] = apart[better], other[better]
        if closest:
            later = partner[0] < 0
            pick = np.where(later, partner[1], partner[0])
            own = np.flatnonzero(pick >= 0)
            later, apart, pick = later[own], np.where(later, best[1], best[0])[own], pick[own]
            columns = [doc[own], later, apart, doc[pick], n[own], n[pick]]
            return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["own", "later", "apart", "partner", "n", "np"])
        a = np.concatenate([x[0] for x in found]) if found else np.zeros(0, np.int64)
        b = np.concatenate([x[1] for x in found]) if found else np.zeros(0, np.int64)
        a, b = np.where(doc[a] < doc[b], a, b), np.where(doc[a] < doc[b], b, a)
        _, once = np.unique(np.stack([doc[a], doc[b]]), axis=1, return_index=True) if len(a) else (0, a)
        a, b = a[once], b[once]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (doc[a], n[a], doc[b], n[b])], ["a", "na", "b", "nb"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # the rows so far of the last list, which may go on
        key = None
        for batch in batches:
            if not len(batch):
                continue
            token, block = batch["token"].to_numpy(), batch["block"].to_numpy()
            begin = int(np.append(0, np.flatnonzero((token[1:] != token[:-1]) | (block[1:] != block[:-1])) + 1)[-1])
            if begin or key != (token[0], block[0]):
                done = [*held, batch.slice(0, begin)]
                if sum(map(len, done)):
                    yield scan(pa.Table.from_batches(done))
                held, key = [batch.slice(begin)], (token[-1], block[-1])
            else:
                held.append(batch)
        if held:
            yield scan(pa.Table.from_batches(held))

    return run


def _candidates(heads: DataFrame, percent: int, closest: bool) -> DataFrame:
    """Pairs (a, na, b, nb) of documents on a common list. ``heads``: doc_id, n, bits, head, common, component."""
    scan = "own long, later boolean, apart long, partner long, n long, np long" if closest else "a long, na long, b long, nb long"
    own = ["doc_id", "n", "component", "bits"]
    rows = heads.select(*own, F.explode("head").alias("token"), F.lit(0).alias("block"), F.lit(-1).alias("side"))
    found = (
        rows.repartition("token").sortWithinPartitions("token", "doc_id").mapInArrow(_list_pairs(percent, closest), scan)
    )
    # Lists that may be long: each row goes to one of k parts, and each pair of parts is a list of its own.
    rows = heads.select(*own, F.explode("common").alias("token"))
    parts = rows.groupBy("token").agg(F.ceil(F.count("*") * 2 / LIST_BLOCK).cast("int").alias("k"))
    dealt = (
        rows.join(parts, "token").withColumn("part", F.pmod(F.xxhash64("doc_id"), "k").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("k") - 1)))
        .withColumn("block", F.least("part", "other") * F.col("k") + F.greatest("part", "other"))
        .withColumn("side", F.when(F.col("part") == F.col("other"), -1).otherwise((F.col("part") > F.col("other")).cast("int")))
        .select(*own, "token", "block", "side")
    )
    blocks = (
        dealt.repartition("token", "block").sortWithinPartitions("token", "block", "doc_id")
        .mapInArrow(_list_pairs(percent, closest), scan)
    )
    found = found.union(blocks)
    if closest:  # one partner for each document, over all its lists
        best = found.groupBy("own").agg(F.min(F.struct("later", "apart", "partner", "n", "np")).alias("best"))
        first, second = F.struct("own", "best.n"), F.struct(F.col("best.partner").alias("own"), F.col("best.np").alias("n"))
        found = best.select(F.least(first, second).alias("x"), F.greatest(first, second).alias("y"))
        found = found.selectExpr("x.own AS a", "x.n AS na", "y.own AS b", "y.n AS nb")
    return found.distinct()


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs that reach the threshold: overlaps are counted fragment by fragment and summed.

    Bitmaps as long as the sets come first. They are small beside the sets, and where they differ too much,
    the sets do as well. Few pairs below the threshold are left after that.
    """

    def side(name: str, of: DataFrame) -> DataFrame:
        return of.select(F.col("doc_id").alias(name), "fragment", F.col("keys").alias(f"of_{name}"))

    bitmaps = sets.where(F.col("fragment") >= FRAGMENTS)
    length = F.greatest(F.length(F.bin(F.greatest("na", "nb"))), F.lit(6))
    near = pairs.withColumn("fragment", FRAGMENTS + length)
    near = near.join(side("a", bitmaps), ["a", "fragment"], "left").join(side("b", bitmaps), ["b", "fragment"], "left")
    apart = F.aggregate(
        F.zip_with("of_a", "of_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, x: total + x
    )
    close = apart * (100 + percent) <= (100 - percent) * (F.col("na") + F.col("nb"))
    near = stored(near.where(F.coalesce(close, F.lit(True))).select("a", "na", "b", "nb"), "near")

    ids = near.select(F.explode(F.array("a", "b")).alias("doc_id"))
    sets = sets.where(F.col("fragment") < FRAGMENTS).join(ids, "doc_id", "left_semi")  # most are no longer needed
    common = near.join(side("a", sets), "a").join(side("b", sets), ["b", "fragment"])
    common = common.select("a", "na", "b", "nb", F.size(F.array_intersect("of_a", "of_b")).alias("common"))
    total = common.groupBy("a", "na", "b", "nb").agg(F.sum("common").alias("common"))
    return total.where(F.col("common") * (100 + percent) >= percent * (F.col("na") + F.col("nb"))).select("a", "b")


def similar_documents(docs: DataFrame, size: int = 4, percent: int = 85) -> DataFrame:
    """One row per document: doc_id, n_shingles (distinct n-grams of ``size`` words), component_id.

    Documents link when 100 * |intersection| >= ``percent`` * |union| of their n-gram sets, compared in
    lower case (A to Z). component_id is the smallest doc_id reachable by links, itself included. A text
    of fewer words counts as one n-gram; a null, empty or blank text has none and links with nothing.
    Other columns are ignored. Repeated rows are returned as often as they come; a doc_id is expected to
    name one text. A row with a null doc_id gets a null component_id and links with nothing.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    counts = repeats.cell_counts(
        docs.select("text"), lambda batch: (_shingles(c, size)[0] for c in chunks(batch["text"], lower=True)), CELL_BITS
    )
    order = np.argsort(counts, kind="stable")
    rank = np.empty(len(order), np.uint64)
    rank[order] = np.arange(len(order), dtype=np.uint64)
    mass = np.cumsum(counts[order])
    pivots = np.searchsorted(mass, mass[-1] * np.arange(1, FRAGMENTS) / FRAGMENTS)
    rank = spark.sparkContext.broadcast(rank)

    signed = stored(_signatures(docs, size, percent, rank), "signatures")
    sets = signed.where("n > 0 and doc_id is not null")
    classes = sets.groupBy("n", "d1", "d2").agg(F.min("doc_id").alias("rep"))

    cells = repeats.repeated_cells(
        sets.select("head"), lambda batch: iter([mix(batch["head"].flatten().to_numpy().view(np.uint64))])
    )

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            head = batch["head"].flatten().to_numpy().view(np.uint64)
            row = np.repeat(np.arange(len(batch)), batch["head"].value_lengths().to_numpy())
            keep, often = repeats.may_repeat(mix(head), cells.value), repeats.may_be_frequent(mix(head), cells.value)
            lists = [_lists(head[x], row[x], len(batch)) for x in (keep & ~often, keep & often)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *lists], ["doc_id", "n", "bits", "head", "common"])

    heads = sets.select("doc_id", "n", "bits", "head").mapInArrow(
        shared, "doc_id long, n long, bits binary, head array<long>, common array<long>"
    )
    heads = heads.where("size(head) + size(common) > 0").join(classes.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi")
    heads = stored(heads, "heads")
    cells.unpersist()

    first = stored(_candidates(heads.withColumn("component", F.col("doc_id")), percent, closest=True), "pairs")
    open_ids = first.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    # Texts are too large to be moved for a join: each task picks those of open ids by a bitmap. The few
    # that it picks by mistake are in no pair.
    wanted = repeats.marked_ids(open_ids)
    once = repeats.where_marked(docs.where("doc_id is not null"), wanted)
    # One set per id, or overlaps would count repeatedly.
    again = signed.groupBy("doc_id").count().where("doc_id is not null and count > 1")
    if not again.isEmpty():
        several = once.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id"])
        once = several.union(once.join(again, "doc_id", "left_anti"))
    fragments = stored(_fragment_sets(once, size, rank, pivots), "fragments")
    wanted.unpersist()
    linked = stored(_links(first, fragments, percent), "links")
    groups = components(linked).toDF("doc_id", "component")

    still = heads.join(open_ids, "doc_id", "left_semi").join(groups, "doc_id", "left")
    still = still.withColumn("component", F.coalesce("component", "doc_id"))
    rest = _candidates(still, percent, closest=False).join(first.select("a", "b"), ["a", "b"], "left_anti")
    linked = groups.union(_links(rest, fragments, percent)).toDF("a", "b")  # the groups stand for their links

    groups = components(linked).toDF("rep", "component")
    members = signed.select("doc_id", F.col("n").alias("n_shingles"), "n", "d1", "d2").join(
        classes.join(groups, "rep", "left"), ["n", "d1", "d2"], "left"
    )
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "rep", "doc_id"))
    return members.select("doc_id", "n_shingles", own.alias("component_id"))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-copy groups of the documents table: 4-word shingles, Jaccard similarity of 0.85 and more."""
    return similar_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
