"""A count-min prefilter: which fingerprints may stand in more than one document.

Every partition counts its fingerprints in a sketch with one hash row, keeping only the cells in use.
The sketches are summed cell by cell on the executors. A cell holds at least the count of each
fingerprint in it, so one whose cell stays below two occurs once; none that repeats is lost.
The merged result has a few bits per cell: its size depends on the chosen width alone, never on the data.
With more input than cells, more fingerprints pass by mistake; exact grouping afterwards removes them.

The same counts tell which fingerprints may be frequent, so that their groups can be split over tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from adledger.llm.words import mix

BLOCK_BITS = 16
DEFAULT_BITS = 28
MARK_BITS = 26
FREQUENT = 4096  # a group of fewer rows is handled by one task
HELD = 1 << 23  # fingerprints that a task gathers before it passes their sketch on
AT_ONCE = 256  # packed blocks in one batch
COARSE = 16  # cells that share one bit of the frequent map


class Cells(NamedTuple):
    """Bitmaps over the cells: 32 MiB and 2 MiB at 28 bits."""

    repeated: np.ndarray
    frequent: np.ndarray


def repeated_cells(
    df: DataFrame, keys_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], bits: int = DEFAULT_BITS
) -> Broadcast:
    """Broadcast ``Cells`` for the fingerprints that ``keys_of`` finds in the batches of ``df``."""
    shift, per_block = np.uint64(64 - bits), 1 << BLOCK_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, size = [], 0
        for keys in (keys for batch in batches for keys in keys_of(batch)):
            seen.append((keys >> shift).astype(np.uint32))
            size += len(keys)
            if size > HELD:
                yield sketch(np.sort(np.concatenate(seen)))
                seen, size = [], 0
        if size:
            yield sketch(np.sort(np.concatenate(seen)))

    def sketch(cells: np.ndarray) -> pa.RecordBatch:
        block = (cells >> np.uint32(BLOCK_BITS)).astype(np.int32)
        first = np.concatenate([[0], np.flatnonzero(np.diff(block)) + 1])
        low = (cells & np.uint32(per_block - 1)).astype(np.uint16)
        offsets = np.append(first, len(low)).astype(np.int32) * 2
        payload = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(low)])
        return pa.RecordBatch.from_arrays([pa.array(block[first]), payload], ["block", "cells"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sum the sketches; rows come sorted by block, so only one is held unpacked."""
        now, total, done = None, np.zeros(per_block, np.uint16), []
        for batch in batches:
            for block, cells in zip(batch["block"].to_pylist(), batch["cells"]):
                if block != now:
                    if now is not None:
                        done.append(maps(now, total))
                    if len(done) == AT_ONCE:
                        yield table(done)
                        done = []
                    now, total = block, np.zeros(per_block, np.uint16)
                more = np.bincount(np.frombuffer(cells.as_buffer(), np.uint16), minlength=per_block)
                np.minimum(total + more, FREQUENT, out=total, casting="unsafe")
        if now is not None:
            yield table([*done, maps(now, total)])

    def maps(block: int, total: np.ndarray) -> tuple[int, bytes, bytes]:
        often = (total >= FREQUENT).reshape(-1, COARSE).any(axis=1)
        return block, *(np.packbits(x, bitorder="little").tobytes() for x in (total >= 2, often))

    def table(done: list[tuple[int, bytes, bytes]]) -> pa.RecordBatch:
        columns = [pa.array(x, kind) for x, kind in zip(zip(*done), (pa.int32(), pa.binary(), pa.binary()))]
        return pa.RecordBatch.from_arrays(columns, ["block", "repeated", "frequent"])

    merged = (
        df.mapInArrow(count, "block int, cells binary").repartition("block").sortWithinPartitions("block")
        .mapInArrow(merge, "block int, repeated binary, frequent binary")
    )
    found = Cells(np.zeros((1 << bits) // 8, np.uint8), np.zeros((1 << bits) // 8 // COARSE, np.uint8))
    rows = merged.toArrow()  # at most as large as the maps; all blocks are merged side by side
    for block, *parts in zip(*(rows[name] for name in rows.column_names)):
        for whole, part in zip(found, parts):
            part, at = np.frombuffer(part.as_buffer(), np.uint8), block.as_py()
            whole[at * len(part) : (at + 1) * len(part)] = part
    return df.sparkSession.sparkContext.broadcast(found)


def _bits(bitmap: np.ndarray, at: np.ndarray) -> np.ndarray:
    return (bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _cell(keys: np.ndarray, cells: Cells) -> np.ndarray:
    return keys >> np.uint64(65 - (len(cells.repeated) * 8).bit_length())


def may_repeat(keys: np.ndarray, cells: Cells) -> np.ndarray:
    """True for each fingerprint whose cell was counted twice or more."""
    return _bits(cells.repeated, _cell(keys, cells))


def may_be_frequent(keys: np.ndarray, cells: Cells) -> np.ndarray:
    """True for each fingerprint whose cell, or one beside it, was counted ``FREQUENT`` times or more."""
    return _bits(cells.frequent, _cell(keys, cells) // np.uint64(COARSE))


def cell_counts(
    df: DataFrame, keys_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], bits: int
) -> np.ndarray:
    """How many fingerprints fall in each of 2**bits cells, by their top bits; summed on the executors."""
    per_block = 1 << 12

    def rows(total: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        if total:
            cells = pa.array([x.tobytes() for x in total.values()], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), cells], ["block", "cells"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << bits, np.int64)
        for batch in batches:
            for keys in keys_of(batch):
                total += np.bincount((keys >> np.uint64(64 - bits)).astype(np.int64), minlength=len(total))
        yield from rows({k: x for k, x in enumerate(total.reshape(-1, per_block)) if x.any()})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, cells in zip(batch["block"].to_pylist(), batch["cells"]):
                total[block] = total.get(block, 0) + np.frombuffer(cells.as_buffer(), np.int64)
        yield from rows(total)

    schema = "block int, cells binary"
    found = np.zeros(1 << bits, np.int64)
    table = df.mapInArrow(count, schema).repartition("block").mapInArrow(merge, schema).toArrow()
    for block, cells in zip(table["block"].to_pylist(), table["cells"]):
        found[block * per_block : (block + 1) * per_block] = np.frombuffer(cells.as_buffer(), np.int64)
    return found


def _id_keys(batch: pa.RecordBatch) -> np.ndarray:
    return mix(batch["doc_id"].fill_null(0).to_numpy().view(np.uint64))


def marked_ids(ids: DataFrame) -> Broadcast:
    """``Cells`` that mark each doc_id of ``ids``, and few others; 8 MiB."""
    twice = lambda batch: [np.repeat(_id_keys(batch), 2)]  # a key that is named twice counts as repeated
    return repeated_cells(ids.select("doc_id"), twice, MARK_BITS)


def where_marked(docs: DataFrame, marks: Broadcast, marked: bool = True) -> DataFrame:
    """The rows of ``docs`` whose doc_id has a mark, or those without one. No row is moved for that."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_repeat(_id_keys(batch), marks.value) == marked))

    return docs.mapInArrow(pick, docs.schema)
