"""Find near-duplicate vectors with a pivot-permutation index.

A vector is described by its nearest reference points (pivots), a sample of the
vectors themselves. Vectors at a small angle share most of their nearest pivots,
so an inverted list is kept for each pivot and two vectors are compared if they
share at least ``SHARED`` of them. Each vector length has pivots and lists of its
own; of a length with few vectors, all are compared. The comparison is exact: links have a cosine
of at least the threshold, in double precision.

Long lists are compared in pairs of blocks, and a task returns a count and a
group label for each vector rather than the links themselves, so dense groups
cost no more rows than others.

Defined results: vectors that are null, zero, or hold null or non-finite
components link with nothing and are components of their own. Vectors of
different lengths are never linked. Equal vectors are linked and compared once. An empty
table gives an empty result.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slitflow.llm.batches import paired_blocks, two_blocks
from slitflow.llm.components import connected_components, smallest_members
from slitflow.session import materialize

PIVOTS = 128
NEAREST = 7
SHARED = 2
BLOCK_ROWS = 4_096
TILE_ROWS = 512


def unit_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A matrix of the vectors of an array column, each scaled to length 1."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # keeps squares of tiny and huge components in range
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _spread(points: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` points that are not close to each other, so a dense group holds one pivot."""
    chosen = [0]
    for i in range(1, len(points)):
        if len(chosen) < most and (points[chosen] @ points[i]).max() < 0.6:
            chosen.append(i)
    # Where all vectors are close together, any sample of them serves.
    return points[chosen] if len(chosen) > 2 * NEAREST else points[:most]


def choose_pivots(vectors: DataFrame, most: int) -> dict[int, np.ndarray]:
    """Up to ``most`` pivots for each length that more than ``most`` vectors have."""
    rows = vectors.select("vector", F.size("vector").alias("length"), F.xxhash64("node").alias("order"))
    counts = rows.groupBy("length").agg(F.count("*").alias("n")).where(F.col("n") > most)
    # The lowest hashes of each length: a few more than needed, then exactly 4 * most.
    share = F.col("order") / 2.0 ** 64 + 0.5
    sample = rows.join(F.broadcast(counts), "length").where(share * F.col("n") < 6 * most + 50).drop("n").toArrow()
    pivots = {}
    for length in sorted(set(sample["length"].to_pylist())):
        same = sample.filter(pc.equal(sample["length"], length)).sort_by("order").slice(0, 4 * most)
        pivots[length] = _spread(unit_vectors(same["vector"]), most)
    return pivots


def with_nearest_pivots(vectors: DataFrame, pivots: dict[int, np.ndarray], nearest: int = NEAREST) -> DataFrame:
    """Add ``near``, the sorted numbers of each vector's nearest pivots; 0 alone for lengths without pivots."""
    schema = T.StructType([*vectors.schema.fields, *T.StructType.fromDDL("near array<int>").fields])

    def describe(batches):
        for whole in batches:
            lengths = pc.list_value_length(whole.column("vector"))
            for length in pc.unique(lengths).to_pylist():
                batch = whole.filter(pc.equal(lengths, length))
                near = np.zeros((batch.num_rows, 1), int)
                if length in pivots:
                    likeness = unit_vectors(batch.column("vector")) @ pivots[length].T
                    near = np.sort(np.argsort(-likeness, axis=1, kind="stable")[:, :nearest], axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near.tolist(), pa.list_(pa.int32()))],
                                                 schema.names)

    return vectors.mapInArrow(describe, schema)


def index_size(vectors: int) -> tuple[int, int]:
    """How many pivots an index of so many vectors has, and how many of them describe a vector.

    Pivots grow with the square root of the table, so lists hold an ever smaller
    share of it. Among more pivots, two near vectors agree on fewer; one more
    nearest pivot for each doubling makes up for that.
    """
    pivots = max(PIVOTS, math.isqrt(vectors))
    return pivots, NEAREST + round(math.log2(pivots / PIVOTS))


def _meet_here(x: np.ndarray, y: np.ndarray, pivot: int) -> np.ndarray:
    """Which rows of nearest pivots share at least ``SHARED``, ``pivot`` being the first of them."""
    seen = np.unique(x)  # pivots that only y has are never shared

    def members(near: np.ndarray) -> np.ndarray:
        place = np.minimum(np.searchsorted(seen, near), len(seen) - 1)
        row, column = np.nonzero(seen[place] == near)
        out = np.zeros((len(near), len(seen)), np.float32)
        out[row, place[row, column]] = 1
        return out

    mx, my, first = members(x), members(y), np.searchsorted(seen, pivot)
    return (mx @ my.T >= min(SHARED, x.shape[1])) & (mx[:, :first] @ my[:, :first].T == 0)


def _compare(table: pa.Table, threshold: float) -> pa.Table:
    """Linked copies and group label of each vector in two blocks of one pivot's list."""
    left, right = two_blocks(table)
    pivot, same = table["pivot"][0].as_py(), table["_a"][0] == table["_b"][0]
    x, y = unit_vectors(left["vector"]), unit_vectors(right["vector"])
    near_x, near_y = (np.array(t["near"].to_pylist()) for t in (left, right))
    wx, wy = (t["copies"].to_numpy().astype(float) for t in (left, right))
    a, b = (t["node"].to_numpy() for t in (left, right))
    links_x, links_y = np.zeros(len(a)), np.zeros(len(b))
    pairs_x, pairs_y = [], []
    for at in range(0, len(a), TILE_ROWS):
        tile = slice(at, at + TILE_ROWS)
        linked = x[tile] @ y.T >= threshold
        linked &= a[tile, None] != b[None, :]
        rows, columns = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
        if len(rows):  # vectors that also share an earlier pivot are counted in that pivot's list
            linked[np.ix_(rows, columns)] &= _meet_here(near_x[tile][rows], near_y[columns], pivot)
        links_x[tile] = linked @ wy
        if not same:
            links_y += wx[tile] @ linked
        i, j = _forest(linked)
        pairs_x.append(a[tile][i])
        pairs_y.append(b[j])
    node, links = (a, links_x) if same else (np.concatenate([a, b]), np.concatenate([links_x, links_y]))
    found = links > 0
    i, j = np.concatenate(pairs_x), np.concatenate(pairs_y)
    return pa.table({"node": np.concatenate([node[found], i]),
                     "links": np.concatenate([links[found].astype(np.int64), np.zeros(len(i), np.int64)]),
                     "other": pa.array(np.concatenate([node[found], j]))})


def _forest(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Few links (row, column) that connect all that ``linked`` connects."""
    rows, columns = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
    if not len(rows):
        return rows, rows
    first_column = linked[rows].argmax(axis=1)
    first_row = linked[:, columns].argmax(axis=0)
    i, j = np.concatenate([rows, first_row]), np.concatenate([first_column, columns])
    # Join the trees made so far that some link still connects.
    label = np.arange(sum(linked.shape))
    size = linked.shape[0]
    extra_i, extra_j = [], []

    def settle(p: np.ndarray, q: np.ndarray) -> None:
        while True:
            low = np.minimum(label[p], label[q])
            before = label.copy()
            np.minimum.at(label, p, low)
            np.minimum.at(label, q, low)
            np.copyto(label, label[label])
            if (before == label).all():
                return

    settle(i, j + size)
    while True:
        open_links = linked & (label[:size, None] != label[None, size:])
        p = np.flatnonzero(open_links.any(axis=1))
        if not len(p):
            return np.concatenate([i, *extra_i]), np.concatenate([j, *extra_j])
        q = open_links[p].argmax(axis=1)
        extra_i.append(p)
        extra_j.append(q)
        settle(np.concatenate([i, *extra_i]), np.concatenate([j, *extra_j]) + size)


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9, vec_id: str = "vec_id",
                           embedding: str = "embedding", pivots: int | None = None,
                           nearest: int | None = None) -> DataFrame:
    """Links and components of all vectors: vec_id, n_links, component_id and kept, one row each.

    Unless given, ``pivots`` and ``nearest`` follow the number of different
    vectors (``index_size``); a list holds about nearest / pivots of them.
    """
    finite = F.coalesce(F.forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(embedding).cast("array<double>").alias("vector"),
                          (finite & F.exists(embedding, lambda x: x != 0)).alias("valid"))
    rows = rows.withColumn("node", F.xxhash64("vector"))
    distinct = materialize(rows.where("valid").groupBy("node").agg(
        F.any_value("vector").alias("vector"), F.count("*").alias("copies")), "vectors")
    count = distinct.count()
    if not count:
        return rows.select(F.col("id").alias("vec_id"), F.lit(0).cast("long").alias("n_links"),
                           F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    usual = index_size(count)
    pivots, nearest = pivots or usual[0], nearest or usual[1]
    described = with_nearest_pivots(distinct, choose_pivots(distinct, pivots), nearest)
    # Two vectors with SHARED pivots in common meet at the first, which is never their last.
    lists = described.withColumn("pivot", F.explode(F.slice("near", 1, F.greatest(
        F.size("near") - (SHARED - 1), F.lit(1)))))
    lists = lists.withColumn("list", F.size("vector").cast("long") * pivots + F.col("pivot"))
    found = materialize(
        paired_blocks(lists, "list", "node", BLOCK_ROWS).groupBy("list", "_a", "_b")
        .applyInArrow(lambda t: _compare(t, threshold), "node long, links long, other long"), "vector-links")

    components = connected_components(found, "node", "other")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    members = rows.where("valid").select("node", "id")
    nodes = smallest_members(members, components).join(links, "node", "left").join(
        distinct.select("node", "copies"), "node")
    result = (rows.join(nodes.withColumn("valid", F.lit(True)), ["node", "valid"], "left")
              .select(F.col("id").alias("vec_id"),
                      (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
                      F.coalesce("smallest", "id").alias("component_id")))
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
