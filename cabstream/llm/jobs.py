"""Jobs over the tables of a data folder, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstream.llm import (
    archives, mixing, near_duplicates, packing, personal_data, quality_rules, repeated_lines, toxicity, url_rules, vector_search, weak_labels, whitening)
from cabstream.llm.tokens import read_tokenizer
from cabstream.llm.url_rules import ALLOW, BLOCK, UrlRule
from cabstream.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
SITE_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def tokenizer_model(folder: str | None = None) -> str:
    """The tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return read_tokenizer(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mixing.plan_mix(docs, mixing.in_turns).select(
        "doc.doc_id", "size", "source_size", "target",
        F.expr("aggregate(takes, 0L, (n, x) -> n + x.words)").alias("taken"), F.expr("takes.shard").alias("shards"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of each document: 85% of its three-word shingles in common."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"), words=3, percent=85)
    return groups.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def vector_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector."""
    return vector_search.top_matches(read_table(spark, data_dir, "embeddings"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of each document."""
    return quality_rules.judge_quality(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of each piece of all documents in sequences of 2,048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_model(), keep_ids=False)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages the site rules and the patterns of unwanted pages let through."""
    return url_rules.judge_urls(read_table(spark, data_dir, "pages"), SITE_RULES)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and list what reading them back gives.

    The digest and size of a stored payload are taken from its bytes as read.
    """
    records = archives.read_records(archives.write_archives(read_table(spark, data_dir, "pages")))
    stored = F.col("record_type") == "response"
    return records.select(
        "page_id", F.when(stored, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("bigint").alias("payload_bytes"),
        F.when(stored, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"), "record_type", "refers_to")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity; a fifth of the labels, by id, is left out of training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = toxicity.train(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxic_spans")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts and a digest of the strict finds, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.train(docs))

    def joined(spans: str) -> Column:
        return F.expr(f"array_join(transform({spans}, x -> concat(x.kind, ':', x.start, ':', x.end)), ',')")

    counts = [F.expr(f"size(filter(personal_data, x -> x.strict and x.kind = '{kind}'))").cast("bigint").alias(f"n_{kind}")
              for kind in personal_data.STRICT]
    return found.select("doc_id", *counts, F.sha2(joined("filter(personal_data, x -> x.strict)"), 256).alias("base_sha256"),
                        joined("personal_data").alias("spans"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document by a scorer that learns from agreeing heuristics; under one half it goes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    _, scorer = weak_labels.train(docs)
    return weak_labels.score_quality(docs, scorer).select("doc_id", F.col("quality").alias("score"), (F.col("quality") >= 0.5).alias("kept"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's share of each of the 32 strongest components, with what the components explain."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    model = whitening.fit_whitening(vectors)
    if model is None:
        kind = vectors.schema["vec_id"].dataType.simpleString()
        return spark.createDataFrame([], f"vec_id {kind}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")
    entries = whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    explained = F.array(*(F.lit(float(share)) for share in model.explained))
    return entries.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"),
        F.col("deviation").try_cast("bigint").alias("deviation"), "whitened", explained[F.col("place")].alias("explained"),
        F.lit(whitening.identity_error(vectors, model)).alias("identity_error"))


def kept_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document has and loses to others with the same long lines, and a digest of what stays."""
    docs = repeated_lines.drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
