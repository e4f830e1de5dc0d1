"""Toxicity as a severity grade, by ordinal regression on the words of a text.

A cumulative-link model has one weight per feature and one threshold between neighbouring grades:
P(grade <= k) = sigmoid(threshold[k] - weights . features). Features say which words occur. Only words
whose occurrence depends clearly on the grade get a weight, which keeps long clean texts at grade 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.llm.words import chunks

SAMPLE = 20_000  # most labelled rows used for fitting
FEATURES = 512  # most words with a weight
CLEAR = 6.0  # standard errors between a word's rates in toxic and clean texts
GRADES = 4  # clean, and toxic in three steps

_BREAKS = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])


@dataclass
class OrdinalModel:
    features: np.ndarray  # sorted word fingerprints
    weights: np.ndarray
    thresholds: np.ndarray  # ascending

    def severity(self, total: np.ndarray) -> np.ndarray:
        """Expected grade for sums of weights: the sum over k of P(grade > k)."""
        return _sigmoid(total[:, None] - self.thresholds).sum(axis=1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _words(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, rows, fingerprint, row): the distinct lower-case words of each row."""
    for chunk in chunks(batch["text"], lower=True, breaks=_BREAKS):
        yield chunk.first, chunk.rows, chunk.fingerprints(), chunk.row


def fit_ordinal(
    x: np.ndarray, grade: np.ndarray, grades: int, steps: int = 400, times: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """(weights, thresholds) of the cumulative-link model with a small ridge, by gradient steps (Adam).

    ``times`` says how often each row counts.
    """
    width, times = x.shape[1], np.ones(len(x)) if times is None else times
    n = times.sum()
    above = np.array([times[grade > k].sum() / n for k in range(grades - 1)])
    above = np.clip(above, 1 / (n + 2), 1 - 1 / (n + 2))
    start = np.maximum.accumulate(np.log((1 - above) / above) + 1e-3 * np.arange(grades - 1))
    free = np.concatenate([np.zeros(width), start[:1], np.log(np.maximum(np.diff(start), 1e-2))])
    first, second = np.zeros_like(free), np.zeros_like(free)

    def thresholds(v: np.ndarray) -> np.ndarray:
        return np.cumsum(np.concatenate([v[width : width + 1], np.exp(v[width + 1 :])]))

    for t in range(1, steps + 1):
        edge = np.concatenate([[-np.inf], thresholds(free), [np.inf]])
        total = x @ free[:width]
        high, low = _sigmoid(edge[grade + 1] - total), _sigmoid(edge[grade] - total)
        # d log(high - low): each side contributes its own density
        scale = times / np.maximum(high - low, 1e-9)
        up, down = high * (1 - high) * scale, low * (1 - low) * scale
        by_edge = np.bincount(grade + 1, up, grades + 1) - np.bincount(grade, down, grades + 1)
        by_edge = by_edge[1:-1]
        tail = np.cumsum(by_edge[::-1])[::-1]
        slope = np.concatenate([x.T @ (down - up), tail[:1], tail[1:] * np.exp(free[width + 1 :])]) / n
        slope[:width] -= 1e-4 * free[:width]
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        free = free + 0.1 * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.99**t)) + 1e-8)
    return free[:width], thresholds(free)


def _telling_words(texts: DataFrame, toxic: int, clean: int) -> np.ndarray:
    """Sorted fingerprints of the words that occur in toxic texts far more often than in clean ones.

    Texts are counted on the executors; only the chosen words reach the driver, at most ``FEATURES``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marked = batch["toxic"].to_numpy() > 0
            for first, _, code, row in _words(batch):
                once = np.unique(np.stack([code, row.astype(np.uint64)]), axis=1)
                name, which = np.unique(once[0], return_inverse=True)
                among = np.bincount(which, marked[first + once[1].astype(np.int64)], len(name)).astype(np.int64)
                columns = [name.view(np.int64), among, np.bincount(which, minlength=len(name)) - among]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["code", "among", "others"])

    counts = texts.mapInArrow(count, "code long, among long, others long").groupBy("code").agg(
        ((F.sum("among") + 0.5) / (toxic + 1)).alias("a"), ((F.sum("others") + 0.5) / (clean + 1)).alias("b")
    )
    error = F.sqrt(F.expr(f"a * (1 - a) / {toxic} + b * (1 - b) / {clean}"))
    rated = counts.select("code", "a", "b", ((F.col("a") - F.col("b")) / F.greatest(error, F.lit(1e-9))).alias("clear"))
    telling = rated.where((F.col("a") > 4 * F.col("b")) & (F.col("clear") > min(CLEAR, toxic**0.5 / 3)))
    best = telling.orderBy(F.desc("clear"), "code").limit(FEATURES).select("code").toArrow()
    return np.sort(best["code"].to_numpy().view(np.uint64))


def _hits(batch: pa.RecordBatch, names: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, rows, row, feature): which of the words in ``names`` occur in each row, each once."""
    for first, rows, code, row in _words(batch):
        if not len(names):
            yield first, rows, row[:0], row[:0]
            continue
        at = np.minimum(np.searchsorted(names, code), len(names) - 1)
        hit = np.unique(np.stack([row[names[at] == code], at[names[at] == code]]), axis=1)
        yield first, rows, hit[0], hit[1]


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> OrdinalModel:
    """Fit on at most ``sample`` labelled documents, chosen by a hash of their id.

    ``labels`` has doc_id and toxic (0 or 1; nulls are ignored). A column ``severity`` gives the grades, from
    0 for clean texts to 3; without it, a toxic text is graded 1 to 3 by how many different words typical of
    toxic texts it holds. Without toxic labels the model gives every text a severity near 0.
    """
    graded = "severity" in labels.columns
    severity = F.col("severity" if graded else "toxic").cast("long").alias("severity")
    chosen = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("long"), severity).dropna()
    chosen = chosen.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)  # bounded, so it may be broadcast
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id")
    toxic, n = texts.agg(F.count_if(F.col("toxic") > 0), F.count("*")).first()
    if toxic in (0, n):
        return OrdinalModel(np.zeros(0, np.uint64), np.zeros(0), np.full(GRADES - 1, -40.0 if toxic else 40.0))
    names = _telling_words(texts.select("text", "toxic"), toxic, n - toxic)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, rows, row, feature in _hits(batch, names):
                offsets = np.searchsorted(row, np.arange(rows + 1)).astype(np.int32)
                found = pa.ListArray.from_arrays(offsets, pa.array(feature.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch["severity"].slice(first, rows), found], ["severity", "found"])

    # Texts with the same grade and features count as one row with a weight.
    rows = texts.select("text", "severity").mapInArrow(features, "severity long, found array<int>")
    rows = rows.groupBy("severity", "found").count().collect()
    x = np.zeros((len(rows), len(names)), np.float32)
    for one, r in zip(x, rows):
        one[r.found] = 1
    grade = np.array([r.severity for r in rows])
    if not graded:
        grade = np.where(grade > 0, np.maximum(x.sum(axis=1), 1), 0)
    grade = np.clip(grade, 0, GRADES - 1).astype(np.int64)
    weights, thresholds = fit_ordinal(x, grade, GRADES, times=np.array([r["count"] for r in rows], float))
    return OrdinalModel(names, weights, thresholds)


def grade_toxicity(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """All columns of ``docs`` and toxic_severity, the expected grade from 0 (clean) to 3.

    A null or empty text has no words and gets the severity of a text without toxic words. A column
    named toxic_severity is replaced.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("toxic_severity")

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = held.value.features
        for batch in batches:
            total = np.zeros(len(batch))
            for first, rows, row, feature in _hits(batch, names):
                total[first : first + rows] = np.bincount(row, held.value.weights[feature], rows)
            yield batch.append_column("toxic_severity", pa.array(held.value.severity(total)))

    text = "text string" if dict(docs.dtypes).get("text") == "string" else None
    if text is None:
        raise ValueError("docs needs a string column named text")
    schema = docs.withColumn("toxic_severity", F.lit(0.0)).schema
    return docs.mapInArrow(grade, schema)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Severity of every document, and whether it counts as toxic (expected grade of 0.5 and more)."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    graded = grade_toxicity(docs, model)
    return graded.select("doc_id", "toxic_severity", (F.col("toxic_severity") >= 0.5).alias("toxic"))
