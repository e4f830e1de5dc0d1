"""From raw documents to token pieces: the stages of a training-data pipeline.

Each stage takes (spark, docs, sf_dir) and returns the documents that it keeps, with the columns of
``docs``; the last returns pieces. ``run`` writes every stage's result as Parquet in the session's shared
folder and reads it back, so that a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.llm import exact, mixing, ngram_join, pieces, toxicity
from adledger.llm.storage import stored

TOXIC = 0.5  # expected grade from which a document goes


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic, by a model fitted to the labelled ones."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.grade_toxicity(docs, model).where(F.col("toxic_severity") < TOXIC).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal text."""
    copies = exact.exact_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by a similarity of 0.8 on 5-word shingles."""
    groups = ngram_join.similar_documents(docs, size=5, percent=80)
    copies = groups.where("component_id < doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, those of small sources up to twice, in the shares of a tempered mix."""
    return mixing.mix_sources(docs, max_passes=2.0).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id and sampled pieces of every row of the mix."""
    return pieces.encode_texts(docs, pieces.model_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing", mix),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
