"""Words of whole texts as numpy arrays, for operators that work on Arrow batches.

A word is a longest run of bytes other than space and the controls 9 to 13. Texts are cut into
chunks of whole rows, so memory follows the longest text and the chunk size, not the batch.

Fingerprints are 64-bit. Two given words or runs of words share one by chance about once in 2**58.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 4096

_IS_BREAK = np.zeros(256, dtype=bool)
_IS_BREAK[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_CODE = np.random.Generator(np.random.PCG64(20_240_229)).integers(1, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15 | 5
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        steps = np.full(max(size, CHUNK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        table = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return table[:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


@dataclass
class Chunk:
    """Rows ``first`` to ``first + rows`` of a batch: their bytes and the words in them."""

    first: int
    rows: int
    data: np.ndarray  # uint8, lower-cased if asked for
    bounds: np.ndarray  # rows + 1 byte offsets
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after each word
    row: np.ndarray  # row of each word, counted from ``first``

    def fingerprints(self) -> np.ndarray:
        """One 64-bit fingerprint per word."""
        size = len(self.data)
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODE[self.data] * _power_table(_BASE, size), out=sums[1:])
        return mix((sums[self.end] - sums[self.start]) * _power_table(_BASE_INVERSE, size + 1)[self.start])

    def counts(self) -> np.ndarray:
        """Number of words per row."""
        return np.bincount(self.row, minlength=self.rows)

    def texts(self, which: np.ndarray) -> list[bytes]:
        """The bytes of the chosen words."""
        raw = self.data.tobytes()
        return [raw[a:b] for a, b in zip(self.start[which].tolist(), self.end[which].tolist())]


def string_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, row offsets) of a string column; a null counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8), offsets


def chunks(
    column: pa.Array, lower: bool = False, breaks: np.ndarray = _IS_BREAK, size: int = CHUNK_BYTES
) -> Iterator[Chunk]:
    """Cut a string column into chunks of whole rows of about ``size`` bytes and find their words.

    ``breaks`` says of each byte value whether it parts words.
    """
    if not len(column):
        return
    data, offsets = string_buffers(column)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), first + CHUNK_ROWS, len(column))
        bounds = offsets[first : last + 1] - offsets[first]
        piece = data[offsets[first] : offsets[last]]
        piece = _LOWER[piece] if lower else piece
        inside = np.zeros(len(piece) + 2, dtype=bool)
        np.logical_not(breaks[piece], out=inside[1:-1])
        turns = inside[1:] != inside[:-1]
        cuts = bounds[1:-1]  # words of neighbouring rows must not join
        cuts = cuts[(cuts > 0) & (cuts < len(piece))]
        cuts = np.unique(cuts[inside[cuts] & inside[cuts + 1]])
        at = np.flatnonzero(turns)
        start, end = at[0::2], at[1::2]
        if len(cuts):
            start, end = np.sort(np.concatenate([start, cuts])), np.sort(np.concatenate([end, cuts]))
        row = np.searchsorted(bounds, start, side="right") - 1
        yield Chunk(first, last - first, piece, bounds, start, end, row)
        first = last


def run_fingerprints(words: np.ndarray, row: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of every run of ``length`` words inside one row, and the index of its first word."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    code = np.zeros(n, dtype=np.uint64)
    for k in range(length):
        code = code * np.uint64(_BASE) + words[k : k + n]
    first = np.flatnonzero(row[:n] == row[length - 1 :])
    return mix(code[first]), first


def joined_words(chunk: Chunk, keep: np.ndarray) -> pa.Array:
    """Each row's words for which ``keep`` is true, joined by one space."""
    start, row = chunk.start[keep], chunk.row[keep]
    size = chunk.end[keep] - start + 1  # with the space after the word
    to = np.cumsum(size)
    source = np.arange(to[-1] if len(to) else 0) + np.repeat(start - (to - size), size)
    out = np.append(chunk.data, np.uint8(32))[source]
    out[to - 1] = 32
    ends = np.flatnonzero(np.append(row[1:] != row[:-1], True)) if len(row) else row
    out = np.delete(out, to[ends] - 1)  # no space after a row's last word
    length = np.bincount(row, weights=size, minlength=chunk.rows).astype(np.int64)
    length[length > 0] -= 1
    offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
    return pa.StringArray.from_buffers(chunk.rows, pa.py_buffer(offsets), pa.py_buffer(out))
