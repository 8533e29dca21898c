"""Group documents that are exact or near copies of each other.

Two documents are near copies if the multisets of their five-word runs have a
weighted Jaccard similarity of at least 0.8, without regard to case and
punctuation. Groups are the connected components of these links.

1. Texts are hashed to BagMinHash signatures; documents with equal multisets
   become one node.
2. Signatures are cut into bands, and nodes with an equal band share a bucket.
   Every node is compared with its buckets' centre, the node that is found in
   the fullest buckets, and links are verified on the full multisets.
3. Buckets that still hold several components are searched completely: nodes
   outside the bucket's main component are compared with all others by
   signature, in pairs of blocks, and the likely links are verified.

Defined results: null and empty texts are copies of each other, and texts
without a word are compared as they are; repeated rows fall into one group; a
group is named by its smallest id, null if it has none. An empty table gives an
empty result.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slitflow.llm.bagminhash import band_keys, multisets, signatures
from slitflow.llm.batches import map_texts, paired_blocks, two_blocks
from slitflow.llm.components import connected_components, smallest_members
from slitflow.llm.words import mix, shingles, words
from slitflow.session import materialize

SHINGLE_WORDS = 5
BANDS, BAND_SLOTS = 24, 6
BLOCK_ROWS = 512
# Signatures that agree less than the threshold by 2.4 standard errors are no links.
SIGNATURE_MARGIN = 0.08
# Rows of 16 bytes that may be sent to every executor; longer lists are joined by a shuffle.
BROADCAST_ROWS = 2_000_000


def _sets(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles with counts, as (text, shingle, count), and the identity of each text."""
    row, element, count = multisets(*shingles(words(texts), SHINGLE_WORDS))
    node = np.zeros(len(texts), np.uint64)
    np.add.at(node, row, mix(element ^ mix(count.astype(np.uint64))))
    for i in np.flatnonzero(np.bincount(row, minlength=len(texts)) == 0):
        digest = hashlib.blake2b(texts[i].encode("utf-8", "surrogatepass"), digest_size=8).digest()
        node[i] = int.from_bytes(digest, "little")
    return row, element, count, node


def _fingerprint(texts: list[str]) -> list[pa.Array]:
    row, element, count, node = _sets(texts)
    signature = signatures(row, element, count, len(texts), BANDS * BAND_SLOTS)
    bands = band_keys(signature, BANDS)
    short = (signature.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype("<u2")
    filled = np.isfinite(signature[:, 0])
    return [pa.array(node.view(np.int64)),
            pa.array([s.tobytes() if f else None for s, f in zip(short, filled, strict=True)], pa.binary()),
            pa.array([b if f else None for b, f in zip(bands, filled, strict=True)], pa.list_(pa.int64()))]


def _elements(texts: list[str]) -> list[pa.Array]:
    """Each multiset as a set of 32-bit numbers: a shingle's k-th copy has a number of its own."""
    row, element, count, node = _sets(texts)
    start = np.cumsum(count) - count
    copy = np.arange(count.sum()) - np.repeat(start, count)
    numbers = mix(np.repeat(element, count) + copy.astype(np.uint64)).astype(np.uint32).view(np.int32)
    bounds = np.concatenate([[0], np.cumsum(np.bincount(row, count, len(texts)))]).astype(np.int32)
    return [pa.array(node.view(np.int64)), pa.ListArray.from_arrays(bounds, numbers)]


def _likely_links(table: pa.Table, threshold: float) -> pa.Table:
    """Pairs of nodes from two blocks whose signatures agree and whose components differ."""
    left, right = two_blocks(table)
    slots = BANDS * BAND_SLOTS
    x, y = (np.frombuffer(b"".join(t["signature"].to_pylist()), "<u2").reshape(-1, slots) for t in (left, right))
    a, b = left["node"].to_numpy(), right["node"].to_numpy()
    apart = left["component"].to_numpy()[:, None] != right["component"].to_numpy()[None, :]
    apart &= (left["stray"].to_numpy()[:, None] | right["stray"].to_numpy()[None, :])
    i, j = [], []
    band = table["band"][0].as_py()
    for k in np.flatnonzero(apart.any(axis=1)):
        agree = x[k] == y
        near = apart[k] & (agree.mean(axis=1) >= threshold - SIGNATURE_MARGIN)
        # Nodes may share several buckets; the first of them reports the pair.
        near = np.flatnonzero(near & (agree.reshape(len(y), BANDS, -1).all(axis=2).argmax(axis=1) == band))
        i.append(np.full(len(near), a[k]))
        j.append(b[near])
    i, j = (np.concatenate([np.zeros(0, np.int64), *v]) for v in (i, j))
    return pa.table({"a": np.minimum(i, j), "b": np.maximum(i, j)})


def _verified(pairs: DataFrame, elements: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose full multisets are similar enough."""
    side = lambda name: elements.select(F.col("node").alias(name), F.col("elements").alias(f"_{name}"))
    shared = F.size(F.array_intersect("_a", "_b"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(shared >= threshold * (F.size("_a") + F.size("_b") - shared)).select("a", "b"))


def near_duplicates(docs: DataFrame, threshold: float = 0.8, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """One row for each document: doc_id, class_id (the group's smallest id) and kept."""
    source = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    prints = materialize(map_texts(source, "text", _fingerprint, {
        "node": "bigint", "signature": "binary", "bands": "array<bigint>"}, keep_text=False), "near-prints")
    distinct = materialize(prints.where("bands is not null").groupBy("node").agg(
        F.any_value("signature").alias("signature"), F.any_value("bands").alias("bands"),
        F.min("id").alias("id")), "near-nodes")

    keys = distinct.select("node", "id", F.posexplode("bands").alias("band", "key"))
    sizes = keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    shared = materialize(keys.join(sizes, "key"), "near-buckets")
    elements = _elements_of(source, shared.select("node", "id").distinct())

    fullness = shared.groupBy("node").agg(F.sum("size").alias("fullness"))
    centres = shared.join(fullness, "node").groupBy("key").agg(
        F.max_by("node", F.struct("fullness", "node")).alias("centre"))
    spokes = shared.join(centres, "key").where("node != centre").select(
        F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct()
    links = materialize(_verified(spokes, elements, threshold), "near-links")

    placed = (shared.where("size > 2").join(connected_components(links), "node", "left")
              .withColumn("component", F.coalesce("component", "node")).select("band", "key", "node", "component"))
    placed = materialize(placed, "near-placed")
    parts = placed.groupBy("key", "component").agg(F.count("*").alias("n"))
    mixed = (parts.groupBy("key").agg(F.max_by("component", F.struct("n", "component")).alias("main"),
                                      F.count("*").alias("parts")).where("parts > 1").drop("parts"))
    rest = (placed.join(mixed, "key").withColumn("stray", F.col("component") != F.col("main"))
            .join(distinct.select("node", "signature"), "node"))
    likely = (paired_blocks(rest, "key", "node", BLOCK_ROWS, F.col("stray")).groupBy("key", "_a", "_b")
              .applyInArrow(lambda t: _likely_links(t, threshold), "a long, b long").distinct())
    more = materialize(_verified(likely, elements, threshold), "near-more-links")

    groups = smallest_members(prints.select("node", "id"), connected_components(links.union(more)))
    return (prints.select("node", "id").join(groups, "node")
            .select(F.col("id").alias("doc_id"), F.col("smallest").alias("class_id"),
                    F.col("id").eqNullSafe(F.col("smallest")).alias("kept")))


def _elements_of(source: DataFrame, wanted: DataFrame) -> DataFrame:
    """The full multisets of the wanted nodes, from one document each."""
    wanted = materialize(wanted, "near-wanted")
    ids = wanted.select(F.col("id").alias("_wanted")).distinct()
    small = F.broadcast(ids) if wanted.count() <= BROADCAST_ROWS else ids
    texts = source.join(small, F.col("id").eqNullSafe(F.col("_wanted")), "left_semi")
    made = map_texts(texts, "text", _elements, {"node": "bigint", "elements": "array<int>"}, keep_text=False)
    # Ids may repeat: only wanted nodes stay, once each.
    return materialize(made.join(wanted.select("node"), "node", "left_semi").groupBy("node").agg(
        F.any_value("elements").alias("elements")), "near-elements")


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8, doc_id: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """The documents without near copies: one of each group stays, that with the smallest id.

    Rows that share an id stay or go together, and equal rows stay once.
    """
    rows = materialize(near_duplicates(docs, threshold, doc_id, text), "near-classes")
    ids = rows.groupBy("doc_id").agg(F.max("kept").alias("kept"), F.count("*").alias("n"))
    gone = materialize(ids.where("not kept").select(F.col("doc_id").alias("_gone")), "near-gone")
    small = F.broadcast(gone) if gone.count() <= BROADCAST_ROWS else gone
    kept = docs.join(small, F.col(doc_id).eqNullSafe(F.col("_gone")), "left_anti")
    return kept.dropDuplicates() if ids.where("kept and n > 1").head() else kept
