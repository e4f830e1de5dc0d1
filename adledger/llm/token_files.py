"""Token ids of whole texts, stored word-aligned in 64-bit words (Simple-8b) and read back.

A word's top four bits select how many ids it holds and how wide each slot is. An id too wide for any
shared slot escapes to a word of its own. Packing restarts every ``BLOCK`` ids, and a row stores where
each block's words begin, so that blocks are packed, and words unpacked, side by side.

The files are Parquet, in ascending doc_id order: doc_id, shard, n_tokens, block_ends, words.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adledger.llm.storage import stored
from adledger.llm.words import Chunk, chunks

BLOCK = 128
SLOTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])  # ids per word, by selector
WIDTHS = 60 // SLOTS
SEPARATOR = "<|startoftext|>"


def pack(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words, block ends, blocks per row) of rows of ids that lie one after another.

    Ids are non-negative and below 2**60. Block ends count words from the start of the row.
    """
    per_row = -(-lengths // BLOCK)
    row = np.repeat(np.arange(len(lengths)), per_row)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(per_row) - per_row, per_row)
    begin = (np.cumsum(lengths) - lengths)[row] + nth * BLOCK
    end = np.minimum(begin + BLOCK, np.cumsum(lengths)[row])
    need = np.frexp(ids.astype(np.float64))[1]  # bits of each id
    need[need > 53] = 60
    widest, fits = np.maximum(need, 1), np.zeros(len(ids), np.int64)
    reach = {1: widest}
    for size in range(2, 61):  # greatest width among the next ``size`` ids, for each slot count
        if size in SLOTS:
            half = max(k for k in reach if k <= size)
            while half < size:
                step = min(half, size - half)
                wider = reach[half].copy()
                np.maximum(wider[: len(ids) - step], reach[half][step:], out=wider[: len(ids) - step])
                half += step
                reach[half] = wider
    for s in range(len(SLOTS) - 1, -1, -1):
        fits[reach[int(SLOTS[s])] <= WIDTHS[s]] = s  # the most ids that fit wins
    at, made, owner = begin.copy(), [], []
    padded = np.append(ids.astype(np.uint64), np.zeros(60, np.uint64))
    live = np.flatnonzero(at < end)
    while len(live):  # one word of every unfinished block at a time
        here = at[live]
        selector = fits[here]
        left = end[live] - here
        tail = SLOTS[selector] > left  # the last word of a block may have empty slots
        selector[tail] = np.searchsorted(-SLOTS, -left[tail], side="right") - 1
        word = selector.astype(np.uint64) << np.uint64(60)
        for s in np.unique(selector):
            mine = selector == s
            slots = np.arange(SLOTS[s])
            value = padded[here[mine][:, None] + slots]
            value[slots >= left[mine][:, None]] = 0
            shifted = value << (slots * WIDTHS[s]).astype(np.uint64)
            word[mine] |= np.bitwise_or.reduce(shifted, axis=1)
        made.append(word)
        owner.append(live)
        at[live] = here + np.minimum(SLOTS[selector], left)
        live = live[at[live] < end[live]]
    words = np.concatenate(made) if made else np.zeros(0, np.uint64)
    owner = np.concatenate(owner) if owner else np.zeros(0, np.int64)
    size = np.bincount(owner, minlength=len(begin))
    ends = np.cumsum(size)
    first = np.concatenate([[0], ends])[np.cumsum(per_row) - per_row]
    return words[np.argsort(owner, kind="stable")], ends - first[row], per_row


def unpack(words: np.ndarray, block_words: np.ndarray, block_ids: np.ndarray) -> np.ndarray:
    """The ids in ``words``; each block's number of words and of ids is given."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    count = SLOTS[selector]
    last = np.cumsum(block_words) - 1
    total = np.concatenate([[0], np.cumsum(count)])
    count[last] -= total[last + 1] - total[last + 1 - block_words] - block_ids
    to = np.cumsum(count) - count
    out = np.zeros(int(count.sum()), np.uint64)
    for s in np.unique(selector):
        mine = np.flatnonzero(selector == s)
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for slot in range(SLOTS[s]):
            mine = mine[count[mine] > slot]
            out[to[mine] + slot] = words[mine] >> np.uint64(slot * WIDTHS[s]) & mask
    return out


class WordEncoder:
    """Ids of texts by a tokenizer that never joins text across white space: each word is encoded once."""

    LIMIT = 2_000_000  # words remembered

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.separator = self.tokenizer.token_to_id(SEPARATOR)
        self.forget()

    def forget(self) -> None:
        self.codes, self.start, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int64)

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids, ids per word)."""
        several = 1 if any(SEPARATOR in w for w in words) else 20  # short strings are normalised fastest
        texts = [SEPARATOR.join(words[k : k + several]) for k in range(0, len(words), several)]
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        if several == 1:
            return np.array([i for e in found for i in e.ids], np.int64), np.array([len(e.ids) for e in found], np.int64)
        ids = np.array([i for e in found for i in (*e.ids, self.separator)], np.int64)
        cuts = np.flatnonzero(ids == self.separator)
        return ids[ids != self.separator], np.diff(cuts, prepend=-1) - 1

    def encode(self, chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all words in order, ids per row)."""
        if not len(chunk.row):
            return np.zeros(0, np.int64), np.zeros(chunk.rows, np.int64)
        if len(self.codes) > self.LIMIT:
            self.forget()
        code, sample, which = np.unique(chunk.fingerprints(), return_index=True, return_inverse=True)
        new = ~np.isin(code, self.codes, assume_unique=True)
        if new.any():
            ids, size = self._encode([w.decode() for w in chunk.texts(sample[new])])
            start = np.cumsum(size) - size + len(self.ids)
            self.ids = np.concatenate([self.ids, ids])
            codes = np.concatenate([self.codes, code[new]])
            order = np.argsort(codes, kind="stable")
            self.codes = codes[order]
            self.start = np.concatenate([self.start, start])[order]
            self.size = np.concatenate([self.size, size])[order]
        at = np.searchsorted(self.codes, code)[which]
        size = self.size[at]
        to = np.cumsum(size) - size
        ids = self.ids[np.repeat(self.start[at] - to, size) + np.arange(int(size.sum()))]
        return ids, np.bincount(chunk.row, weights=size, minlength=chunk.rows).astype(np.int64)


@lru_cache(maxsize=1)
def _word_encoder(path: str) -> WordEncoder:
    """A Python worker keeps the words it has encoded from task to task."""
    return WordEncoder(path)


def write_token_ids(docs: DataFrame, tokenizer: str, end_id: int = 1) -> DataFrame:
    """Encode every whole text, add ``end_id`` to each, write the files and return them as a table.

    ``docs`` needs doc_id and text; other columns are ignored. A null or empty text has the end id alone.
    Rows with a null doc_id come first, repeated rows side by side. ``tokenizer`` is the path of a file of
    the tokenizers library whose pre-tokenizer drops white space.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = _word_encoder(tokenizer), TaskContext.get().partitionId()
        for batch in batches:
            for chunk in chunks(batch["text"]):
                ids, size = encoder.encode(chunk)
                ids = np.insert(ids, np.cumsum(size), end_id)
                words, ends, blocks = pack(ids, size + 1)
                last = np.cumsum(blocks) - 1
                words_at = np.concatenate([[0], np.cumsum(ends[last])]).astype(np.int32)
                blocks_at = np.concatenate([[0], np.cumsum(blocks)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(chunk.first, chunk.rows), pa.array(np.full(chunk.rows, shard, np.int32)),
                     pa.array(size + 1),
                     pa.ListArray.from_arrays(pa.array(blocks_at), pa.array(ends.astype(np.int32))),
                     pa.Array.from_buffers(pa.binary(), chunk.rows, [None, pa.py_buffer(words_at * 8), pa.py_buffer(words)])],
                    ["doc_id", "shard", "n_tokens", "block_ends", "words"],
                )

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    schema = "doc_id long, shard int, n_tokens long, block_ends array<int>, words binary"
    return stored(ordered.mapInArrow(encode, schema), "token-ids")


def read_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """(ids of all rows, first id of each row and the end) of a batch of the files."""
    n_tokens = batch["n_tokens"].to_numpy()
    blocks = batch["block_ends"].value_lengths().to_numpy()
    ends = batch["block_ends"].flatten().to_numpy()
    block_words = np.diff(ends, prepend=0)
    first = np.cumsum(blocks) - blocks
    block_words[first] = ends[first]
    block_ids = np.full(len(ends), BLOCK)
    block_ids[first + blocks - 1] = n_tokens - (blocks - 1) * BLOCK
    words = np.frombuffer(b"".join(batch["words"].to_pylist()), np.uint64)
    return unpack(words, block_words, block_ids), np.concatenate([[0], np.cumsum(n_tokens)])


def token_index(files: DataFrame) -> DataFrame:
    """Per document of the files: doc_id, start (ids before it), n_tokens, ids_crc32 (32-bit ids)."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 500):
                some = batch.slice(k, 500)
                ids, edge = read_batch(some)
                raw = memoryview(ids.astype("<u4").tobytes())
                crc = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(edge[:-1].tolist(), edge[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [some["doc_id"], some["shard"], some["n_tokens"], pa.array(crc, pa.int64())],
                    ["doc_id", "shard", "n_tokens", "ids_crc32"],
                )

    sizes = files.groupBy("shard").agg(F.sum("n_tokens").alias("size"))  # one row per file
    before = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    within = F.sum("n_tokens").over(Window.partitionBy("shard").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1))
    rows = files.mapInArrow(check, "doc_id long, shard int, n_tokens long, ids_crc32 long")
    rows = rows.withColumn("within", F.coalesce(within, F.lit(0))).join(sizes.select("shard", before.alias("before")), "shard")
    return rows.select("doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")


def document_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token files of the documents table, with the tokenizer in the folder TOKENIZER_DIR names."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_index(write_token_ids(spark.read.parquet(f"{sf_dir}/documents.parquet"), path))
