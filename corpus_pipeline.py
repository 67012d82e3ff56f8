"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that the
one before kept. Its result is stored as Parquet and read again, so a lost
executor never reaches back beyond a stage. All stages but the last return the
columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstream.llm import mixing, near_duplicates, packing, personal_data, toxicity
from cabstream.llm.jobs import tokenizer_model
from cabstream.llm.stored import store
from cabstream.sources.tables import read_table

TOXIC = 0.5


def _measured(docs: DataFrame) -> DataFrame:
    """Bring n_chars in line with a changed text."""
    return docs.withColumn("n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars")) if "n_chars" in docs.columns else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose toxicity is below one half; the model learns from the labels table."""
    model = toxicity.train(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score_toxicity(docs, model).where(F.col("toxicity") < TOXIC).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data and secrets by their kind."""
    return _measured(personal_data.redact(docs, personal_data.train(docs)))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources reach their target weights."""
    return _measured(mixing.mix_sources(docs, mixing.in_turns))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place all documents, tokenised, in sequences of 2,048 tokens; ids holds each piece's tokens as little-endian 32-bit numbers."""
    return packing.pack_documents(docs, tokenizer_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("personal data", redact_personal_data),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
