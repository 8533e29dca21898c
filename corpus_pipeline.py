"""From raw documents to a mixed, tokenised training corpus, in five stages.

``run`` sends the documents table through all stages; each stage's result is
written to the shared checkpoint folder and read by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slitflow.llm import bpe, jobs, mixing, neardup, secret_scan, toxicity
from slitflow.session import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the classifier, trained on the folder's labels, finds toxic."""
    examples = toxicity.balanced_sample(docs, jobs.read_table(spark, sf_dir, "labels"), "toxic")
    texts, labels = [r["text"] for r in examples], [r["label"] for r in examples]
    if len(set(labels)) < 2:
        return docs  # no examples of both kinds: nothing to learn, nothing to reject
    model = toxicity.fit(texts, labels)
    return docs.where(toxicity.score_column(model, F.col("text")) < 0.5)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return neardup.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts, and count the characters anew."""
    masked = secret_scan.mask_secrets(docs, materialize(jobs.scan_secrets(docs), "secret-findings"))
    return masked.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars"))
                             .otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources stand in their target proportions."""
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the packed token ids of each text and their number."""
    coded = bpe.with_tokens(docs, jobs.vocabulary())
    return coded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "corpus-" + name.replace(" ", "-"))
    return docs
