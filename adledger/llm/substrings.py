"""Removal of passages that already stand in an earlier document.

Every run of ``length`` consecutive words is a window. A word goes when a window over it has the same
words as a window of a document with a smaller id; windows are judged on the input texts.

A count-min sketch comes first, so that only windows that may repeat are shuffled. Equal windows hold
equal 5-word runs, in particular the same smallest one by fingerprint. Its count is therefore at least
the window's, and neighbouring windows share it, which leaves a fifth of the entries to count. Those neighbours
also travel as one row, by the fingerprint that they share.

Texts from which nothing goes are not moved; only the others meet the places of their repeated windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adledger.llm import repeats
from adledger.llm.storage import stored
from adledger.llm.words import chunks, joined_words, run_fingerprints

ANCHOR = 5


def _anchors(words: np.ndarray, first: np.ndarray, length: int) -> np.ndarray:
    """For the windows that start at ``first``, their smallest fingerprint of a short run of words."""
    size = min(ANCHOR, length)
    short, _ = run_fingerprints(words, np.zeros(len(words), np.int8), size)
    least = short[: len(words) - length + 1].copy()
    for k in range(1, length - size + 1):
        np.minimum(least, short[k : k + len(least)], out=least)
    return least[first]


def remove_repeated_passages(docs: DataFrame, length: int = 13, sketch_bits: int = repeats.DEFAULT_BITS) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept_text (kept words joined by one space).

    ``docs`` needs doc_id and text; other columns are ignored. A null or empty text has no words and
    gives an empty kept_text. Texts shorter than ``length`` words stay whole. Of documents with equal
    text, the one with the smallest id keeps it. Repeated rows are judged alike, and each is returned; a
    doc_id is expected to name one text. Rows with a null doc_id are kept whole and take nothing from others.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def anchors(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for chunk in chunks(batch["text"]):
            words = chunk.fingerprints()
            _, first = run_fingerprints(words, chunk.row, length)
            if len(first):
                least, row = _anchors(words, first, length), chunk.row[first]
                # each once per row; CHUNK_ROWS rows fit in 12 bits, a cell in the others
                once = np.unique(row.astype(np.uint64) << np.uint64(52) | least >> np.uint64(12))
                yield once << np.uint64(12)

    known = docs.where("doc_id is not null")
    cells = repeats.repeated_cells(known, anchors, sketch_bits)

    def windows(batches: Iterator[pa.RecordBatch], frequent: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for chunk in chunks(batch["text"]):
                words = chunk.fingerprints()
                code, first = run_fingerprints(words, chunk.row, length)
                if not len(first):
                    continue
                anchor = _anchors(words, first, length)
                keep = repeats.may_repeat(anchor, cells.value)
                keep &= repeats.may_be_frequent(anchor, cells.value) == frequent
                first, anchor = first[keep], anchor[keep]
                row = chunk.row[first]
                at = first - np.searchsorted(chunk.row, row)
                apart = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]) | (np.diff(at) != 1)
                begin = np.flatnonzero(np.append(True, apart)[: len(at)])
                codes = pa.ListArray.from_arrays(
                    pa.array(np.append(begin, len(at)).astype(np.int32)), pa.array(code[keep].view(np.int64))
                )
                yield pa.RecordBatch.from_arrays(
                    [pa.array((anchor[begin] >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                     pa.array(ids[row[begin] + chunk.first]), pa.array(at[begin].astype(np.int32)), codes],
                    ["anchor", "doc_id", "begin", "windows"],
                )

    schema = "anchor int, doc_id long, begin int, windows array<long>"
    single = lambda rows: rows.select("anchor", "doc_id", "begin", F.posexplode("windows").alias("nth", "window")).select(
        "anchor", "window", "doc_id", (F.col("begin") + F.col("nth")).alias("at")
    )
    # Most windows stand in few documents: one exchange brings each group together.
    few = single(known.mapInArrow(partial(windows, frequent=False), schema).repartition("anchor"))
    few = few.withColumn("owner", F.min("doc_id").over(Window.partitionBy("anchor", "window"))).drop("anchor")
    # A frequent one may stand in most documents: aggregate before the exchange, let a skewed join split.
    many = single(known.mapInArrow(partial(windows, frequent=True), schema)).drop("anchor")
    many = many.join(many.groupBy("window").agg(F.min("doc_id").alias("owner")), "window")
    covered = few.unionByName(many).where("owner < doc_id").groupBy("doc_id").agg(F.collect_set("at").alias("at"))
    covered = stored(covered, "covered")
    cells.unpersist()
    touched = repeats.marked_ids(covered)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"]):
                n_words = chunk.counts()
                at = batch["at"].slice(chunk.first, chunk.rows)
                hit = np.repeat(np.arange(chunk.rows), at.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                at = at.flatten().to_numpy()
                inside = at + length <= n_words[hit]  # a repeated doc_id may stand for another text
                begin = (np.cumsum(n_words) - n_words)[hit[inside]] + at[inside]
                edge = np.zeros(len(chunk.row) + 1, np.int64)
                np.add.at(edge, begin, 1)
                np.add.at(edge, begin + length, -1)
                keep = np.cumsum(edge)[:-1] == 0
                removed = np.bincount(chunk.row[~keep], minlength=chunk.rows)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(chunk.first, chunk.rows), pa.array(n_words), pa.array(removed),
                     joined_words(chunk, keep)],
                    ["doc_id", "n_words", "n_removed", "kept_text"],
                )

    whole, changed = (repeats.where_marked(docs, touched, marked) for marked in (False, True))
    whole = whole.withColumn("at", F.lit(None).cast("array<int>"))
    return whole.unionByName(changed.join(covered, "doc_id", "left")).mapInArrow(
        rewrite, "doc_id long, n_words long, n_removed long, kept_text string"
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents table without passages of 13 words and more that stand in earlier documents."""
    kept = remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
