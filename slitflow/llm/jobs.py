"""The operators applied to a folder with the tables documents, labels and embeddings."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slitflow.llm import (bpe, embeddings, filter_audit, mixing, neardup, packing, quality, secret_scan, sharding, toxicity,
                          vector_clusters)
from slitflow.session import materialize

VOCABULARY_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(folder: str | None = None) -> str:
    """The vocabulary file's content, from ``folder`` or the folder named by TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE).read_text(encoding="utf-8")


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept out of training, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of each document, and its source's target."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return mixing.mix_plan(docs).select("doc_id", "source", "size", "source_size", "target", "taken")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of each document, and checksums of its ids and of the decoded text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    coded = bpe.with_tokens(docs, vocabulary(), decoded="decoded", keep_text=False)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is of good quality, learned from labels that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = quality.fit_from_table(docs, read_table(spark, folder, "labels").where(~held_out(3, 1)))
    return _scored(quality.with_quality(docs, model), held_out(3, 1))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic, learned from labels that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit_from_table(docs, read_table(spark, folder, "labels").where(~held_out(5, 0)))
    return _scored(toxicity.with_toxicity(docs, model), held_out(5, 0))


def _scored(docs: DataFrame, held: Column) -> DataFrame:
    return docs.select("doc_id", held.alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of each document."""
    return neardup.near_duplicates(read_table(spark, folder, "documents").select("doc_id", "text"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates for credentials in all documents, with the forest's verdict; values appear as checksums."""
    found = scan_secrets(read_table(spark, folder, "documents"))
    return found.select("doc_id", "start", "length", "value_sha256", "probability", "secret")


def scan_secrets(docs: DataFrame) -> DataFrame:
    """All candidates of ``docs``, judged by a forest that is trained on those whose context is clear.

    Where the context shows one label only, there is nothing to learn, and it decides by itself.
    """
    found = materialize(secret_scan.candidates(docs, secret_scan.common_words(docs)), "secret-candidates")
    labelled = found.where("label is not null")
    if len(labelled.select("label").distinct().take(2)) < 2:  # nothing to tell apart
        judged = found.withColumn("probability", F.coalesce("label", F.lit(0.0)))
        return judged.withColumn("secret", F.col("probability") >= 0.5).drop("label")
    return secret_scan.find_secrets(found, secret_scan.train(labelled)).drop("label")


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of each document among 16 shards, and its shard among 17."""
    placed = sharding.shard_documents(read_table(spark, folder, "documents").select("doc_id", "text"), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def vector_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of near-duplicate vectors."""
    return embeddings.near_duplicate_vectors(read_table(spark, folder, "embeddings").select("vec_id", "embedding"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove of each language, step by step in every order."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    return filter_audit.audit_documents(docs, read_table(spark, folder, "labels"))


def centroid_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of all vectors of 64 finite components around 16 centroids, after three rounds."""
    vectors = vector_clusters.integer_vectors(read_table(spark, folder, "embeddings").select("vec_id", "embedding"))
    return vector_clusters.cluster_vectors(vectors)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The sequence of at most 2048 tokens that each document, or piece of a long one, goes to."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    pieces = packing.token_pieces(docs, vocabulary())
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
