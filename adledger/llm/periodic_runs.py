"""Stretches of a text that repeat one passage over and over, found by exact convolution.

A run is a stretch of words with a period q: words q apart are equal. At each dyadic scale the words are
cut into half-overlapping blocks. A run whose period fits the scale holds a whole block and, one period later, its
copy. The sum of squared differences between a block and every position of the window after it comes from one
convolution, computed exactly by number-theoretic transforms; where it is zero the block occurs again. That
distance seeds the run, which is then extended word by word to both sides.

The transforms work modulo a prime. A true match always gives zero; the rare false zero ends at the extension.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.llm.words import Chunk, chunks, joined_words

LEAST = 12  # words of the shortest run
PRIME, ROOT = 2_013_265_921, 31  # 15 * 2**27 + 1 and a generator: transforms of up to 2**27 words
CELLS = 1 << 20  # most numbers in one batch of transforms

RUN = "struct<start:long,length:long,period:long>"


def _twiddles(size: int, inverse: bool) -> list[np.ndarray]:
    """For each half-length size/2, size/4, ..., 1: the powers of its root of unity."""
    out, half = [], size // 2
    while half:
        root = pow(ROOT, (PRIME - 1) // (2 * half), PRIME)
        step, powers = pow(root, -1, PRIME) if inverse else root, np.ones(1, np.uint64)
        while len(powers) < half:
            powers = np.concatenate([powers, powers * np.uint64(pow(step, len(powers), PRIME)) % PRIME])
        out.append(powers)
        half //= 2
    return out


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row, in bit-reversed order."""
    count, size = rows.shape
    for powers in _twiddles(size, inverse=False):
        pairs = rows.reshape(count, -1, 2, len(powers))
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([(a + b) % PRIME, (a + PRIME - b) * powers % PRIME], axis=2)
    return rows.reshape(count, size)


def restore(rows: np.ndarray) -> np.ndarray:
    """The inverse of ``transform``."""
    count, size = rows.shape
    for powers in reversed(_twiddles(size, inverse=True)):
        pairs = rows.reshape(count, -1, 2, len(powers))
        a, b = pairs[:, :, 0], pairs[:, :, 1] * powers % PRIME
        rows = np.stack([(a + b) % PRIME, (a + PRIME - b) % PRIME], axis=2)
    return rows.reshape(count, size) * np.uint64(pow(size, -1, PRIME)) % PRIME


def _occurrences(words: np.ndarray, at: np.ndarray, length: int, near: int, far: int) -> tuple[np.ndarray, np.ndarray]:
    """(block start, distance) wherever ``length`` words from ``at`` occur again ``near`` to ``far`` words later."""
    window, size = far - near + length, 4 * length
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for first in range(0, len(at), max(1, CELLS // size)):
        start = at[first : first + max(1, CELLS // size)]
        block = words[start[:, None] + np.arange(length)]
        after = words[start[:, None] + near + np.arange(window)]
        turned, padded = np.zeros((2, len(start), size), np.uint64)
        turned[:, :length], padded[:, :window] = block[:, ::-1], after
        products = restore(transform(turned) * transform(padded) % PRIME)[:, length - 1 : window]
        squares = np.zeros((len(start), window + 1), np.uint64)
        np.cumsum(after * after % PRIME, axis=1, out=squares[:, 1:])
        own = (block * block % PRIME).sum(axis=1, keepdims=True)
        total = own + squares[:, length:] - squares[:, : window - length + 1]
        row, shift = np.nonzero(total % PRIME == 2 * products % PRIME)
        found.append((start[row], shift + near))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def _reach(words: np.ndarray, at: int, distance: int, step: int) -> int:
    """How many words from ``at`` on, going by ``step``, equal the word ``distance`` later."""
    room = len(words) - distance - at if step > 0 else at + 1
    done, size = 0, 32
    while done < room:
        size = min(2 * size, room - done)
        first = at + done if step > 0 else at - done - size + 1
        unequal = words[first : first + size] != words[first + distance : first + distance + size]
        if unequal.any():
            return done + int(unequal.argmax() if step > 0 else unequal[::-1].argmax())
        done += size
    return done


def find_runs(words: np.ndarray, longest: int, least: int = LEAST) -> np.ndarray:
    """(start, length, period) of every maximal run of ``least`` words and two periods or more, by start and period.

    ``words`` holds small codes, equal for equal words. No text is longer than ``longest`` words.
    """
    if least < 4:
        raise ValueError("runs need four words or more")
    n = len(words)
    order = np.argsort(words, kind="stable")
    same = words[order[1:]] == words[order[:-1]]
    gap = np.full(n, n + 1)
    gap[order[:-1][same]] = (order[1:] - order[:-1])[same]  # to the next equal word
    runs: dict[tuple[int, int], int] = {}  # (start, end): smallest period
    length, widest, near = 2, np.maximum(gap[:-1], gap[1:]), 1
    while 3 * length - 1 <= (least + 1) // 2:  # the first scale: its blocks fit into every run
        widest = np.maximum(widest[:-length], widest[length:])
        length *= 2
    while 2 * near <= longest:
        far = 3 * length - 2
        # A block can occur again only if each of its words does. Texts end with a word of their own.
        at = np.arange(0, len(widest), length // 2)
        at = at[widest[at] <= far]
        at = at[at + far + length <= n]
        held = np.zeros(n, np.int64)  # end of a known run of a period that the block covers: nothing new lies inside
        for (start, end), period in runs.items():
            if period <= length and end - start > near + length:
                held[start:end] = np.maximum(held[start:end], end)
        at = at[held[at] < at + far + length]
        start, distance = _occurrences(words, at, length, near, far)
        fresh = held[start] < start + distance + length
        by_distance = np.lexsort((start[fresh], distance[fresh]))
        known = (0, 0)  # the last distance, and how far its equal words go
        for s, d in zip(start[fresh][by_distance].tolist(), distance[fresh][by_distance].tolist()):
            if known[0] == d and s < known[1]:
                continue
            ahead = _reach(words, s, d, 1)
            known = (d, s + ahead)
            first, end = s - (_reach(words, s - 1, d, -1) if s else 0), s + ahead + d
            if ahead >= length and end - first >= max(least, 2 * d):
                runs[first, end] = min(d, runs.get((first, end), d))
        near = far + 1
        if len(widest) <= length:
            break
        widest = np.maximum(widest[:-length], widest[length:])
        length *= 2
    rows = sorted((first, end - first, period) for (first, end), period in runs.items())
    return np.array(sorted(rows, key=lambda r: (r[0], r[2])), np.int64).reshape(-1, 3)


def _chunk_runs(chunk: Chunk, least: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, start in the row, length, period) of all runs in a chunk, and which words stay without them."""
    counts = chunk.counts()
    # One word of its own after each text keeps runs inside texts; padding lets every window be read whole.
    code = np.unique(chunk.fingerprints(), return_inverse=True)[1] + 1
    ends = np.cumsum(counts)
    place = np.arange(len(code)) + chunk.row
    longest = int(counts.max(initial=0))
    padding = 2 * longest + 8 * least
    words = np.arange(len(code) + chunk.rows + padding, dtype=np.uint64) + np.uint64(len(code) + 1)
    words[place] = code
    runs = find_runs(words, longest, least)
    row = np.searchsorted(ends + np.arange(chunk.rows), runs[:, 0], side="right")
    begin = (ends - counts + np.arange(chunk.rows))[row]
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    found = np.column_stack([row, runs[:, 0] - begin, runs[:, 1:]])
    return found, np.cumsum(change)[place] == 0


def periodic_runs(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """doc_id, n_words, runs and collapsed of every row of ``docs``, which needs doc_id and text.

    ``runs`` lists all maximal stretches of ``least`` words or more that hold their smallest period at least
    twice, by start (a word number from 0) and period. ``collapsed`` is the text without the repeats: of each run
    only the first period stays, and the words are joined by one space. A null text has no words, no runs and an
    empty ``collapsed``. Texts are read whole, in chunks of rows, and no row leaves its partition; repeated rows
    give repeated results, and other columns are ignored.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"]):
                found, keep = _chunk_runs(chunk, least)
                fields = [pa.array(found[:, k]) for k in (1, 2, 3)]
                offsets = np.searchsorted(found[:, 0], np.arange(chunk.rows + 1)).astype(np.int32)
                runs = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
                ids = batch["doc_id"].slice(chunk.first, chunk.rows)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(chunk.counts()), runs, joined_words(chunk, keep)], ["doc_id", "n_words", "runs", "collapsed"]
                )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(find, f"doc_id long, n_words long, runs array<{RUN}>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """One row per document: how many runs it has, its longest one, and digests of all runs and of what stays.

    Without a run the four columns of the longest are null. ``exponent_milli`` is its length in periods, times 1000.
    """
    parts = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    rank = F.transform(
        "runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("early"), (-r.period).alias("short"))
    )
    found = periodic_runs(docs).withColumn("top", F.array_max(rank))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("top.early")).alias("start"),
        "top.length",
        (-F.col("top.short")).alias("period"),
        F.expr("1000 * top.length div -top.short").alias("exponent_milli"),
        F.sha2(F.concat_ws("", parts), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
