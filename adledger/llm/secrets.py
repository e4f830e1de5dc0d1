"""Secrets in texts: known forms by pattern, others by how random their characters look.

Two character Markov models are learned from labelled strings, one of random strings and one of ordinary
identifiers. A long string of key characters is a secret if the first explains it better by a margin of
the log-likelihood ratio.

Secrets found by pattern are too few and too alike to learn from: most are hexadecimal. Long strings beside
them may be secrets themselves. So ``labelled_strings`` writes both samples: identifiers from the words of the
texts by the usual naming conventions, and random strings in several alphabets.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGN = re.compile(
    r"""(?:(?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
THREE_WORDS = re.compile(r"([A-Za-z]+)[^A-Za-z]+([A-Za-z]+)[^A-Za-z]+([A-Za-z]+)")
KINDS = ("assign", "access", "hex", "random")
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-"
MARGIN = 10.0  # natural log of the odds that a string must reach
EVEN = 0.05  # share of evenly spread characters in both models, so that no single rare pair decides
TRAINING_TEXTS = 20_000  # about so many texts give the labelled samples; the models have few parameters
RANDOM_ALPHABETS = (
    ALPHABET[:62],
    ALPHABET[:64],
    ALPHABET[:62] + "_-",
    ALPHABET[26:62],
    ALPHABET[:26] + "234567",
    "0123456789ABCDEF",
)
CONVENTIONS = (
    lambda a, b, c, n: f"{a}_{b}_{c}".lower(),
    lambda a, b, c, n: f"{a}{b.capitalize()}{c.capitalize()}",
    lambda a, b, c, n: f"{a}_{b}_{c}".upper(),
    lambda a, b, c, n: f"/{a}/{b}/{c}{n % 10}",
    lambda a, b, c, n: f"{a}-{b}-{c}-{n % 1000}".lower(),
    lambda a, b, c, n: f"{a.capitalize()}{b.capitalize()}/{c.lower()}_v{n % 100}",
    lambda a, b, c, n: f"{a}={b}+{c}----====____////++++{1900 + n % 200}-{n % 12 + 1:02}-{n % 28 + 1:02}",
)

_SYMBOL = np.full(128, len(ALPHABET))  # other characters, and the place before the first
_SYMBOL[[ord(c) for c in ALPHABET]] = np.arange(len(ALPHABET))
_SIZE = len(ALPHABET) + 1
_SPELL = [bytes(ord(letters[k % len(letters)]) for k in range(256)) for letters in RANDOM_ALPHABETS]


def known_secrets(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) by pattern, sorted; each kind is leftmost and non-overlapping."""
    spans = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if m.end() - m.start(1) >= 12]
    if "AKIA" in text:
        spans += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    spans += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def _pairs(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(transition code, string number) of all neighbouring characters."""
    raw = np.frombuffer(("\x00" + "\x00".join(strings)).encode("ascii", "replace"), np.uint8)
    symbol = _SYMBOL[raw & 127]
    return (symbol[:-1] * _SIZE + symbol[1:])[raw[1:] != 0], np.repeat(np.arange(len(strings)), [len(s) for s in strings])


def train(samples: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of every character transition, from all rows of (text, random).

    ``random`` is true for secrets and false for ordinary identifiers. Rows with a null are ignored, and
    a label without rows counts as evenly spread characters. ``EVEN`` of each model is an even spread.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, _SIZE * _SIZE), np.int64)
        for batch in batches:
            label = batch["random"].to_numpy(zero_copy_only=False).astype(bool)
            pair, which = _pairs(batch["text"].to_pylist())
            for k in (0, 1):
                total[k] += np.bincount(pair[label[which] == k], minlength=_SIZE * _SIZE)
        label, pair = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(label), pa.array(pair), pa.array(total[label, pair])], ["label", "pair", "n"])

    rows = samples.select(F.col("text").cast("string"), F.col("random").cast("boolean")).dropna()
    table = np.zeros((2, _SIZE * _SIZE))
    for label, pair, n in rows.mapInArrow(count, "label long, pair long, n long").groupBy("label", "pair").agg(F.sum("n")).collect():
        table[label, pair] += n
    table = table.reshape(2, _SIZE, _SIZE)
    single = table.sum(axis=1, keepdims=True) + 0.5  # what follows a rare character follows the frequencies of all
    table += 0.5 * _SIZE * single / single.sum(axis=2, keepdims=True)
    share = np.log((1 - EVEN) * table / table.sum(axis=2, keepdims=True) + EVEN / _SIZE)
    return (share[1] - share[0]).ravel()


def labelled_strings(docs: DataFrame) -> DataFrame:
    """(text, random) from all texts: an identifier from every three neighbouring words, and as many random strings.

    Identifiers follow ``CONVENTIONS`` in turn. The random string beside one is as long, up to 64 characters: a
    digest of the text and the place, written in one of ``RANDOM_ALPHABETS``, so a task that runs again gives the
    same rows. Values of known secrets are random too. Null and empty texts give nothing.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            random: list[str] = []
            ordinary: list[str] = []
            for text in batch["text"].to_pylist():
                text = text or ""
                for start, end, kind in known_secrets(text):
                    value = text[start:end]
                    random.append(ASSIGN.match(value)[1] if kind == "assign" else value)
                seed = zlib.crc32(text.encode())
                for k, words in enumerate(THREE_WORDS.findall(text)):
                    digest = hashlib.sha512(b"%d:%d" % (seed, k)).digest()
                    name = CONVENTIONS[k % len(CONVENTIONS)](*words, digest[0] * 256 + digest[1])
                    ordinary.append(name)
                    random.append(digest[: len(name)].translate(_SPELL[digest[2] % len(_SPELL)]).decode())
            labels = np.arange(len(random) + len(ordinary)) < len(random)
            yield pa.RecordBatch.from_arrays([pa.array(random + ordinary, pa.string()), pa.array(labels)], ["text", "random"])

    return docs.select(F.col("text").cast("string")).mapInArrow(label, "text string, random boolean")


def training_texts(docs: DataFrame, about: int = TRAINING_TEXTS) -> DataFrame:
    """A sample of about so many rows, chosen by a hash of id and text; all rows if there are no more."""
    rows = docs.count()
    return docs if rows <= about else docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(rows)) < about)


def _others(text: str, spans: list[tuple[int, int, str]]) -> list[re.Match]:
    """Candidate strings that touch no span."""
    found = list(CANDIDATE.finditer(text))
    return [m for m in found if not any(s < m.end() and m.start() < e for s, e, _ in spans)] if spans else found


def find_secrets(docs: DataFrame, ratio: np.ndarray) -> DataFrame:
    """One row per document: doc_id and spans, an array of (start, end, kind) in code points, end exclusive.

    ``ratio`` is the result of ``train``. Spans are sorted by start, then kind; kind random marks strings
    that only the models found. Null and empty texts have none; repeated rows are scanned each, and other
    columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            known = [known_secrets(t) for t in texts]
            other = [(i, m) for i, t in enumerate(texts) for m in _others(t, known[i])]
            pair, which = _pairs([m[0] for _, m in other]) if other else (np.zeros(0, int), np.zeros(0, int))
            odds = np.bincount(which, ratio[pair], len(other))
            for k in np.flatnonzero(odds > MARGIN).tolist():
                i, m = other[k]
                known[i].append((m.start(), m.end(), "random"))
            spans = [[dict(zip(("start", "end", "kind"), s)) for s in sorted(x, key=lambda s: (s[0], KINDS.index(s[2])))] for x in known]
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, kind)], ["doc_id", "spans"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(scan, "doc_id long, spans array<struct<start:int,end:int,kind:string>>")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of those found by pattern, and all spans.

    Every text is scanned; only the models learn from a sample.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = find_secrets(docs, train(labelled_strings(training_texts(docs))))
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    base = F.filter("spans", lambda s: s.kind != "random")
    return found.select(
        "doc_id", *map(count, KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )
