"""Toxicity classifier that does not punish the mere mention of a group of people.

A logistic regression over words and word beginnings is fitted to labelled
texts. Labelled sentences that mention a group are copied with the group's name
swapped for others, and the fit pays for every difference between the scores of
a sentence and its copy (counterfactual regularisation). A group's name thus
earns no weight of its own, even where the labelled texts often insult it.

Defined results: null and empty texts get the score of a text without any
known feature; repeated rows get equal scores; extra columns are kept, and a
column named like an output is replaced.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slitflow.llm.batches import PIECE_ROWS, bound_batches
from slitflow.llm.words import blocks, words

# Names of groups, by kind. A name is swapped for the others of its kind.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("gay", "straight", "lesbian", "bisexual"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino"),
    ("immigrants", "citizens"),
    ("old", "young"),
)

PREFIX_BYTES = (4, 5, 6, 7, 8, 10, 12)
BUCKETS = 1 << 22


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature numbers with their weights, and the score offset."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability of toxicity of each text."""
        row, at, value = _inputs(texts, self.features)
        out = np.bincount(row, value * self.weights[at], len(texts))
        return 1 / (1 + np.exp(-np.clip(out + self.bias, -30, 30)))


def _features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct features of each text as (text, feature, value); value grows with the count."""
    found = words(texts)
    row = np.repeat(np.arange(len(texts)), found.counts())
    hashes, rows = [found.hashes], [row]
    for size in PREFIX_BYTES:
        part, at = found.prefixes(size)
        hashes.append(part + np.uint64(size))
        rows.append(row[at])
    feature = (np.concatenate(hashes) % np.uint64(BUCKETS)).astype(np.int64)
    pairs, counts = np.unique(np.concatenate(rows) * BUCKETS + feature, return_counts=True)
    row, feature = pairs // BUCKETS, pairs % BUCKETS
    length = np.maximum(found.counts(), 20)[row]
    return row, feature, np.log1p(counts * 200 / length)


def swap_identity_terms(text: str, terms=IDENTITY_TERMS) -> list[str]:
    """Copies of ``text`` in which every group's name is replaced by another of its kind."""
    following = {name: [kind[(i + k) % len(kind)] for k in range(1, len(kind))]
                 for kind in terms for i, name in enumerate(kind)}
    pattern = re.compile(r"\b(" + "|".join(map(re.escape, following)) + r")\b", re.IGNORECASE)
    if not pattern.search(text):
        return []
    turns = max(len(following[m.lower()]) for m in pattern.findall(text))
    return [pattern.sub(lambda m: following[m[0].lower()][k % len(following[m[0].lower()])], text)
            for k in range(turns)]


def _selected(texts: list[str], y: np.ndarray, most: int) -> np.ndarray:
    """The features whose share of texts differs most between the labels, in ascending order."""
    found = np.zeros((2, BUCKETS), np.int32)
    for first, block in blocks(texts):
        row, feature, _ = _features(block)
        np.add.at(found, (y[first + row].astype(int), feature), 1)
    kinds = np.flatnonzero(found.sum(axis=0) >= 3)
    clean, toxic = found[:, kinds]
    p, q = toxic / y.sum(), clean / (1 - y).sum()
    strength = np.abs(p - q) / np.sqrt((p + q) / 2 + 5 / len(y))
    return np.sort(kinds[np.argsort(-strength, kind="stable")[:most]])


def _inputs(texts: list[str], keep: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The kept features of the texts as (text, position in ``keep``, value)."""
    parts = [(np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.float32))]
    for first, block in blocks(texts):
        row, feature, value = _features(block)
        at = np.searchsorted(keep, feature)
        known = np.append(keep, -1)[at] == feature
        parts.append(((row[known] + first).astype(np.int32), at[known].astype(np.int32),
                      value[known].astype(np.float32)))
    return tuple(map(np.concatenate, zip(*parts, strict=True)))


def _changes(texts: list[str], keep: np.ndarray, terms) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """How swapped group names change the inputs: number of copies, and (copy, position, difference).

    A copy differs from its text in the features of a few words only, so the
    differences stay small where the copies themselves would not.
    """
    total, parts = 0, [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for text in texts:
        copies = swap_identity_terms(text, terms)
        if not copies:
            continue
        row, column, value = _inputs([text, *copies], keep)
        x = np.zeros((len(copies) + 1, len(keep)), np.float32)
        x[row, column] = value
        change = x[1:] - x[0]
        row, column = np.nonzero(change)
        parts.append((row + total, column, change[row, column]))
        total += len(copies)
    return total, *map(np.concatenate, zip(*parts, strict=True))


def fit(texts: list[str], labels: list[int], terms=IDENTITY_TERMS, fairness: float = 5.0,
        max_features: int = 3_000, steps: int = 300) -> ToxicityModel:
    """Fit the classifier to labelled texts; ``fairness`` weighs the swapped copies' differences."""
    y = np.asarray(labels, float)
    if not 0 < y.sum() < len(y):
        raise ValueError("the labelled texts need both labels")
    keep = _selected(texts, y, max_features)
    row, column, value = _inputs(texts, keep)
    copies, copy, changed, change = _changes(texts, keep, terms)

    # Gradient steps with momentum and a step size per weight.
    balance = np.where(y > 0, 0.5 / y.mean(), 0.5 / (1 - y).mean()) / len(y)
    w, bias = np.zeros(len(keep)), 0.0
    speed, power = np.zeros(len(keep) + 1), np.zeros(len(keep) + 1)
    for step in range(1, steps + 1):
        margin = np.bincount(row, value * w[column], len(y)) + bias
        pull = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - y) * balance
        slope = np.bincount(column, value * pull[row], len(keep)) + 1e-5 * w
        if copies:
            gap = np.bincount(copy, change * w[changed], copies) * fairness / copies
            slope += np.bincount(changed, change * gap[copy], len(keep))
        slope = np.append(slope, pull.sum())
        speed = 0.9 * speed + 0.1 * slope
        power = 0.99 * power + 0.01 * slope ** 2
        move = 0.05 * speed / (1 - 0.9 ** step) / (np.sqrt(power / (1 - 0.99 ** step)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    return ToxicityModel(keep, w, float(bias))


def fit_from_table(docs: DataFrame, labels: DataFrame, label: str = "toxic", text: str = "text",
                   doc_id: str = "doc_id", sample_rows: int = 8_000, seed: int = 7, **options) -> ToxicityModel:
    """Fit to the texts of about ``sample_rows`` labelled documents, drawn evenly over both labels.

    The sample is the only part of the corpus that reaches the driver; its
    size follows from ``sample_rows`` whatever the size of the table.
    """
    rows = balanced_sample(docs, labels, label, text, doc_id, sample_rows, seed)
    if len({r["label"] for r in rows}) < 2:
        return OneLabel(rows)
    return fit([r["text"] for r in rows], [r["label"] for r in rows], **options)


class OneLabel:
    """Stands in for a model where the labelled texts do not show both labels: every text gets the one known, or 0.5."""

    def __init__(self, rows: list):
        self.value = float(rows[0]["label"]) if rows else 0.5

    def score(self, texts: list[str]) -> np.ndarray:
        return np.full(len(texts), self.value)


def balanced_sample(docs: DataFrame, labels: DataFrame, label: str, text: str = "text", doc_id: str = "doc_id",
                    rows: int = 8_000, seed: int = 7) -> list:
    """Text and label of about ``rows`` documents, half of each label (1 or 0) where there are as many.

    Documents are drawn from the table of labels by a hash of their id. Only
    the drawn ids, about ``rows`` of them, are sent to the scan of the texts, so
    texts are never shuffled. Equal texts of a label are taken once. Reruns agree.
    """
    known = labels.select(F.col(doc_id).alias("_drawn"), F.col(label).cast("int").alias("label")).where(
        "label in (0, 1) and _drawn is not null")
    share = {r["label"]: rows / 2 / r["count"] for r in known.groupBy("label").count().collect()}
    draw = F.shiftrightunsigned(F.xxhash64("_drawn", F.lit(seed)), 1) / F.lit(2.0 ** 63)  # from 0 to 1
    drawn = known.where(draw <= F.when(F.col("label") == 1, share.get(1, 0.0)).otherwise(share.get(0, 0.0))).distinct()
    found = docs.join(F.broadcast(drawn), F.col(doc_id) == F.col("_drawn")).select(
        F.coalesce(F.col(text), F.lit("")).alias("text"), drawn["label"])
    return sorted(found.distinct().collect(), key=lambda r: (r["label"], r["text"]))


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text",
                  score: str = "score") -> DataFrame:
    """Add ``score``, the probability (0 to 1) that the whole text is toxic."""
    return docs.withColumn(score, score_column(model, F.col(text)))


def score_column(model, text: Column) -> Column:
    """Apply a fitted model's ``score`` to a text column, batch by batch."""
    from pyspark.sql import SparkSession

    spark = SparkSession.active()
    bound_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(T.DoubleType())
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fitted = shared.value
        for batch in batches:
            scores = [fitted.score([t or "" for t in batch.slice(at, PIECE_ROWS).to_pylist()])
                      for at in range(0, len(batch), PIECE_ROWS)]
            yield pa.array(np.concatenate([np.zeros(0), *scores]), pa.float64())

    return score(text)
