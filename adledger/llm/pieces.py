"""Sampled segmentations of texts into SentencePiece pieces, and their exact decoding.

All ways to cut a text into pieces form a lattice. Forward filtering sums the weights of all ways to
reach each place; backward sampling then draws one segmentation from the end, each piece with its exact
probability. Draws depend on the row's id, the place and a seed alone, so they repeat on any cluster.

Pieces never run from a letter into a following space, so the lattice falls apart into short units, and
equal units of a chunk share one forward pass. A piece's weight falls with its rank in the vocabulary.
Characters without a piece become byte pieces, which keeps decoding lossless.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.llm.words import _BASE, _BASE_INVERSE, _BYTE_CODE, _power_table, mix, string_buffers

UNIT = 256  # longer units are cut after so many bytes, at the next place that no piece can cross
CHUNK = 1 << 19
TABLE_BITS = 20


class Vocabulary:
    """Pieces by fingerprint, with log-weights; bytes stand in for what has no piece."""

    def __init__(self, path: str, sharpness: float):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        text = [model.id_to_piece(i).replace("▁", " ").encode() for i in ids]
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        for value, i in enumerate(self.bytes):
            text[i] = bytes([value])
        for i in set(ids) - set(plain) - set(self.bytes.tolist()):
            text[i] = b""
        self.size = np.array([len(t) for t in text])
        self.start = np.cumsum(self.size) - self.size
        self.text = np.frombuffer(b"".join(text), np.uint8)
        rank = np.empty(len(text))
        rank[sorted(plain, key=lambda i: -model.get_score(i))] = np.arange(len(plain))
        plain = np.array(plain)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_CODE[self.text] * _power_table(_BASE, len(self.text)), dtype=np.uint64)])
        back = _power_table(_BASE_INVERSE, len(self.text))

        def first(n: np.ndarray, some: np.ndarray) -> np.ndarray:  # fingerprints of the first n bytes
            return mix((sums[self.start[some] + n] - sums[self.start[some]]) * back[self.start[some]])

        code = first(self.size[plain], plain)
        order = np.argsort(code)
        self.code, self.id = code[order], plain[order]
        self.weight = -sharpness * np.log(rank[self.id] + 10)
        self.longest = int(self.size[plain].max())
        cell, first_of, count = np.unique(self.code >> np.uint64(64 - TABLE_BITS), return_index=True, return_counts=True)
        self.entry = np.full(1 << TABLE_BITS, -1, np.int32)  # the first entry of each cell
        self.entry[cell] = first_of
        self.crowded = int(count.max())
        self.opens = np.zeros(1 << TABLE_BITS, bool)
        for n in range(1, self.longest + 1):
            self.opens[first(n, plain[self.size[plain] >= n]) >> np.uint64(64 - TABLE_BITS)] = True

    def may_open(self, code: np.ndarray) -> np.ndarray:
        """False where no piece starts with the bytes of the fingerprint."""
        return self.opens[code >> np.uint64(64 - TABLE_BITS)]

    def find(self, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position in ``code``, entry) of the fingerprints that are pieces."""
        at = self.entry[code >> np.uint64(64 - TABLE_BITS)]
        maybe = np.flatnonzero(at >= 0)
        at, code = at[maybe], code[maybe]
        for _ in range(self.crowded - 1):
            at = np.minimum(at + (self.code[at] < code), len(self.code) - 1)
        fits = self.code[at] == code
        return maybe[fits], at[fits]


@lru_cache(maxsize=4)
def _vocabulary(path: str, sharpness: float) -> Vocabulary:
    """A Python worker keeps its vocabulary from task to task."""
    return Vocabulary(path, sharpness)


def _matches(
    source: np.ndarray, left: np.ndarray, fits: np.ndarray, sums: np.ndarray, back: np.ndarray, vocabulary: Vocabulary
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, where in ``source``, entry) of all pieces that start at ``fits`` and take at most ``left`` bytes."""
    for n in range(1, vocabulary.longest + 1):
        fits = fits[left[fits] >= n]
        code = mix((sums[source[fits] + n] - sums[source[fits]]) * back[source[fits]])
        some = vocabulary.may_open(code)
        fits, code = fits[some], code[some]
        if not len(fits):
            break
        at, entry = vocabulary.find(code)
        yield n, fits[at], entry


def _units(data: np.ndarray, bounds: np.ndarray, sums: np.ndarray, back: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """First bytes of the units: rows, and spaces after other characters; long ones are cut where no piece crosses."""
    space = data == 32
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = space[1:] & ~space[:-1]
    cut[bounds] = True
    start = np.flatnonzero(cut[:-1])
    size = np.diff(np.append(start, len(data)))
    for s, n in zip(start[size > UNIT].tolist(), size[size > UNIT].tolist()):
        lead = (data[s : s + n] & 0xC0) != 0x80
        crossing = np.zeros(n + 1, np.int64)  # changes in the number of pieces that cross each place
        for length, at, _ in _matches(np.arange(s, s + n), np.arange(n, 0, -1), np.flatnonzero(lead), sums, back, vocabulary):
            crossing[at + 1] += 1
            crossing[at + length] -= 1
        free = s + np.flatnonzero(lead & (np.cumsum(crossing)[:-1] == 0))
        cut[free[np.searchsorted(free, np.arange(s + UNIT, s + n, UNIT)) % len(free)]] = True
    return np.flatnonzero(cut[:-1])


def _sample(data: np.ndarray, bounds: np.ndarray, key: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """(piece ids in order, pieces per row) of rows of bytes that lie one after another."""
    rows = len(bounds) - 1
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(rows, np.int64)
    powers, back = _power_table(_BASE, len(data)), _power_table(_BASE_INVERSE, len(data) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_CODE[data] * powers, dtype=np.uint64)])
    start = _units(data, bounds, sums, back, vocabulary)
    size = np.diff(np.append(start, len(data)))
    row = np.searchsorted(bounds, start, side="right") - 1
    code = mix((sums[start + size] - sums[start]) * back[start])
    _, sample, unit = np.unique(code, return_index=True, return_inverse=True)

    # The distinct units one after another: byte i of unit u leads from place first[u] + i to the next.
    length = size[sample]
    first = np.cumsum(length + 1) - length - 1
    of = np.repeat(np.arange(len(sample)), length)
    inner = np.arange(len(of)) - np.repeat(np.cumsum(length) - length, length)
    source, place, left = start[sample][of] + inner, first[of] + inner, length[of] - inner
    begin, step, piece, weight = [], [], [], []
    head = np.where(data[source] < 0x80, 1, np.where(data[source] < 0xE0, 2, np.where(data[source] < 0xF0, 3, 4)))
    lead = (data[source] & 0xC0) != 0x80
    bare = lead.copy()  # characters without a piece of their own
    for n, at, entry in _matches(source, left, np.flatnonzero(lead), sums, back, vocabulary):
        bare[at[head[at] == n]] = False
        begin.append(place[at])
        step.append(np.full(len(at), n))
        piece.append(vocabulary.id[entry])
        weight.append(vocabulary.weight[entry])
    character = np.maximum.accumulate(np.where(lead, np.arange(len(lead)), 0))
    raw = np.flatnonzero(bare[character])
    begin.append(place[raw])
    step.append(np.ones(len(raw), np.int64))
    piece.append(vocabulary.bytes[data[source[raw]]])
    weight.append(np.full(len(raw), vocabulary.weight.min()))
    begin, step, piece, weight = map(np.concatenate, (begin, step, piece, weight))
    order = np.argsort(begin + step, kind="stable")
    begin, piece, weight = begin[order], piece[order], weight[order]
    end = begin + step[order]

    # Forward filtering: log-weight of all ways to each place, nearest places of all units first.
    total = np.full(int(first[-1] + length[-1] + 1), -np.inf)
    inner_end = (np.arange(len(total)) - np.repeat(first, length + 1))[end]
    order = np.argsort(inner_end.astype(np.min_scalar_type(int(length.max()))), kind="stable")
    total[first] = 0
    turns = np.searchsorted(inner_end[order], np.arange(1, int(length.max()) + 2))
    for a, b in zip(turns[:-1], turns[1:]):
        if a < b:
            edge = order[a:b]
            new = np.flatnonzero(np.append(True, end[edge][1:] != end[edge][:-1]))
            total[end[edge[new]]] = np.logaddexp.reduceat(total[begin[edge]] + weight[edge], new)

    # Backward sampling: from the end of every unit, one piece of each at a time.
    chance = np.exp(total[begin] + weight - total[end])
    run = np.cumsum(chance)
    new = np.append(True, end[1:] != end[:-1])
    opening = np.maximum.accumulate(np.where(new, np.arange(len(end)), 0))
    reach = end + np.minimum(run - run[opening] + chance[opening], 1.0)  # rises from place to place
    final = np.searchsorted(end, np.arange(len(total)), side="right") - 1
    now = first[unit] + length[unit]
    nth = np.arange(len(unit)) - np.searchsorted(row, row)
    seed = mix(key[row] + mix(nth.astype(np.uint64)))
    live, turn, drawn, owner = np.arange(len(unit)), 0, [], []
    while len(live):
        draw = (mix(seed[live] + np.uint64(turn)) >> np.uint64(11)) * 2.0**-53
        edge = final[now[live]]  # the longest piece, often the likeliest
        aim, back = now[live] + draw, np.arange(len(live))
        while len(back := back[(edge[back] > 0) & (reach[edge[back] - 1] > aim[back])]):
            edge[back] -= 1
        drawn.append(piece[edge])
        owner.append(live)
        now[live] = begin[edge]
        live = live[now[live] > first[unit[live]]]
        turn += 1
    drawn, owner = np.concatenate(drawn[::-1]), np.concatenate(owner[::-1])
    return drawn[np.argsort(owner, kind="stable")], np.bincount(row[owner], minlength=rows)


def _encoder(path: str, seed: int, sharpness: float):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(path, sharpness)
        for batch in batches:
            data, offsets = string_buffers(batch["text"])
            key = mix(batch["doc_id"].fill_null(0).to_numpy().view(np.uint64) + mix(np.full(1, seed, np.uint64)))
            first = 0
            while first < len(batch):
                last = int(np.searchsorted(offsets, offsets[first] + CHUNK, side="right")) - 1
                last = min(max(last, first + 1), len(batch))
                size = np.diff(offsets[first : last + 1])
                full = size > 0  # a space before each text, as the model's own encoder puts it
                bytes_ = np.insert(data[offsets[first] : offsets[last]], (offsets[first:last] - offsets[first])[full], 32)
                bounds = np.concatenate([[0], np.cumsum(size + full)])
                ids, count = _sample(bytes_, bounds[np.append(full, True)] if not full.all() else bounds, key[first:last][full], vocabulary)
                per_row = np.zeros(last - first, np.int64)
                per_row[full] = count
                edges = np.concatenate([[0], np.cumsum(per_row)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, last - first), pa.ListArray.from_arrays(pa.array(edges), pa.array(ids.astype(np.int32)))],
                    ["doc_id", "pieces"],
                )
                first = last

    return encode


def _decoder(path: str):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(path, 1.0)
        for batch in batches:
            ids = batch["pieces"].flatten().to_numpy()
            row = np.repeat(np.arange(len(batch)), batch["pieces"].value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            size = vocabulary.size[ids]
            to = np.cumsum(size) - size
            out = vocabulary.text[np.repeat(vocabulary.start[ids] - to, size) + np.arange(int(size.sum()))]
            length = np.bincount(row, size, len(batch)).astype(np.int64)
            begin = (np.cumsum(length) - length)[length > 0]
            out = np.delete(out, begin)  # the space that encoding put first
            length[length > 0] -= 1
            edges = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
            text = pa.StringArray.from_buffers(len(batch), pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(out)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["pieces"], text], ["doc_id", "pieces", "text"])

    return decode


def encode_texts(docs: DataFrame, model: str, seed: int = 0, sharpness: float = 1.0) -> DataFrame:
    """doc_id and pieces, an array of piece ids, for every row of ``docs`` (doc_id, text).

    ``model`` is the path of a SentencePiece model with byte pieces. A greater ``sharpness`` favours
    frequent and fewer pieces. Null and empty texts have no pieces. Rows of the same id and text get the
    same pieces; a null id counts as 0. Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(_encoder(model, seed, sharpness), "doc_id long, pieces array<int>")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """doc_id, pieces and the text they spell; no or null pieces spell the empty text."""
    return encoded.select("doc_id", "pieces").mapInArrow(_decoder(model), "doc_id long, pieces array<int>, text string")


def encode_and_decode(docs: DataFrame, model: str, seed: int = 0, sharpness: float = 1.0) -> DataFrame:
    """doc_id, pieces and the text decoded from them, in one pass over ``docs``."""
    encode, decode = _encoder(model, seed, sharpness), _decoder(model)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(lambda batches: decode(encode(batches)), "doc_id long, pieces array<int>, text string")


def model_path() -> str:
    """The piece model in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A sampled segmentation of every document, with a digest of the text decoded from it."""
    coded = encode_and_decode(spark.read.parquet(f"{sf_dir}/documents.parquet"), model_path())
    return coded.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"), F.sha2("text", 256).alias("text_sha256"))
