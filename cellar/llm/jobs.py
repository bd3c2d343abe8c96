"""Jobs over the text tables, each a function of (spark, data_dir) that returns one row per input row."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.llm import (bit_plane_clusters, chat_snapshots, decontaminate, embedding_dedup, importance_draw, line_dedup,
                        ngram_scoring, pii_votes, rule_quality, simhash_dedup, source_mix, token_counts, toxic_segments)
from cellar.llm.common import fold
from cellar.session import read_table


def _sha256(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that a mix of the sources by weights 1, 2 and 3 takes."""
    return source_mix.mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out."""
    docs, held_out = read_table(spark, data_dir, "documents"), fold(F.col("doc_id")) == 0
    model = toxic_segments.fit(docs, read_table(spark, data_dir, "labels"), ~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxic_segments.toxicity(F.col("text"), model)["score"].alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def common_line_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document, how many of them at least 10 documents share, and a digest of the rest."""
    cut = line_dedup.drop_common_lines(read_table(spark, data_dir, "documents"))
    return cut.select("row.doc_id", "n_lines", "n_dropped", _sha256(F.coalesce("text", F.lit(""))).alias("kept_sha256"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash_dedup.near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in passages of the benchmark, and the items they come from."""
    hits = decontaminate.benchmark_hits(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return hits.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       _sha256(F.array_join("items", ",")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every vector."""
    return embedding_dedup.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def chat_training_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged conversations as training texts, without snapshots of longer ones."""
    return chat_snapshots.chat_texts(read_table(spark, data_dir, "conversations"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document, learned from four fifths of them."""
    scores = ngram_scoring.score_texts(read_table(spark, data_dir, "documents"), fold(F.col("doc_id")) != 1)
    return scores.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out."""
    docs, held_out = read_table(spark, data_dir, "documents"), fold(F.col("doc_id")) == 0
    model = rule_quality.fit(docs, read_table(spark, data_dir, "labels"), ~held_out)
    return rule_quality.quality(docs, model).select(
        "row.doc_id", (fold(F.col("row.doc_id")) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and secrets in every document: counts, spans, and a digest of the exact ones."""
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", pii_votes.personal_data(F.col("text"), pii_votes.fit(docs)).alias("found"))
    count = lambda kind: F.size(F.filter("found.exact", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")],
                        _sha256(pii_votes.joined_spans(F.col("found.exact"))).alias("base_sha256"),
                        pii_votes.joined_spans(F.col("found.every")).alias("spans"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every vector of 64 components, with a digest of its centroid."""
    found = bit_plane_clusters.cluster_vectors(read_table(spark, data_dir, "embeddings"))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        _sha256(F.array_join(F.col("centroid").cast("array<string>"), ",")).alias("centroid_sha256"))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by their likeness to the benchmark; the others have no rank."""
    drawn = importance_draw.draw_like_target(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return drawn.select("row.doc_id", "n_features", "weight", "score", "rank")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens.

    ``tokenizer`` is a vocabulary file, by default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokens = token_counts.prefix_counts(F.col("text"), path)["n_tokens"]
    return read_table(spark, data_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), tokens.alias("n_tokens")).withColumn(
        "over_limit", F.col("n_tokens") > limit)
