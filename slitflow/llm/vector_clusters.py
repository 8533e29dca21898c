"""Cluster vectors around centroids with exact integer arithmetic and a vector-approximation file.

Every vector is stored with its approximation: four bits for each component tell
in which of 16 cells the component lies. For a given centroid, a table holds the
smallest and the largest squared distance of each cell, so a few look-ups bound a
vector's distance to every centroid. Only where the bounds of several centroids
overlap are distances computed from the full vector, and only to those centroids.
A centroid's exact mean does need each of its vectors, so a round reads them once,
in the same task, and sends one sum for each centroid and task.

Cells are cut at quantiles of a sample of ``SAMPLE`` vectors. A component outside the
sampled range has no cell, and its vector is always compared in full. So the
sample changes the speed and never the result.

Defined results: vectors of another length and those with null or non-finite
components are left out; components are held within ``LARGEST``; equal vectors get
equal clusters; with fewer vectors than centroids there are as many centroids as
vectors; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slitflow.session import materialize

CELLS = 16
SAMPLE = 4_096
BLOCK = 4_096
LARGEST = 1 << 27


def integer_vectors(vectors: DataFrame, components: int = 64, scale: int = 64, vec_id: str = "vec_id",
                    vector: str = "embedding") -> DataFrame:
    """Keep finite vectors of the given length, as vec_id and integers floor(scale * x)."""
    x = F.col(vector)
    odd = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    whole = lambda v: F.greatest(F.least(F.floor(v.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST))
    return (vectors.where((F.size(x) == components) & ~odd)
            .select(F.col(vec_id).alias("vec_id"), F.transform(x, whole).alias("vector")))


class Cells:
    """The cell borders of each component, and the approximation of vectors by them."""

    def __init__(self, sample: np.ndarray):
        self.low = np.quantile(sample, np.arange(CELLS) / CELLS, axis=0, method="lower")
        self.high = np.vstack([self.low[1:] - 1, sample.max(axis=0)])

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Four bits for each component, and which vectors lie within the cells."""
        cell = np.zeros(vectors.shape, np.uint8)
        for border in self.low[1:]:
            cell += vectors >= border
        if cell.shape[1] % 2:
            cell = np.pad(cell, ((0, 0), (0, 1)))
        return cell[:, ::2] << 4 | cell[:, 1::2], ((vectors >= self.low[0]) & (vectors <= self.high[-1])).all(axis=1)

    def bounds(self, codes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Smallest and largest possible squared distance of each vector to each centroid."""
        centre = centroids.T[:, None, :]  # component, cell, centroid
        below, above = self.low.T[:, :, None] - centre, centre - self.high.T[:, :, None]
        nearest = np.maximum(np.maximum(below, above), 0) ** 2
        farthest = np.maximum(np.abs(below), np.abs(above)) ** 2
        least = np.zeros((len(codes), len(centroids)), np.int64)
        most = np.zeros_like(least)
        for k in range(len(nearest)):
            cell = codes[:, k // 2] >> 4 if k % 2 == 0 else codes[:, k // 2] & 15
            least += nearest[k][cell]
            most += farthest[k][cell]
        return least, most


def nearest_centroids(vectors: np.ndarray, codes: np.ndarray, inside: np.ndarray, cells: Cells,
                      centroids: np.ndarray) -> np.ndarray:
    """The nearest centroid of each vector, the first of equally near ones."""
    least, most = cells.bounds(codes, centroids)
    possible = (least <= most.min(axis=1, keepdims=True)) | ~inside[:, None]
    cluster = possible.argmax(axis=1)
    open_rows = np.flatnonzero(possible.sum(axis=1) > 1)
    row, centre = np.nonzero(possible[open_rows])
    distance = np.full((len(open_rows), len(centroids)), np.iinfo(np.int64).max)
    distance[row, centre] = ((vectors[open_rows[row]] - centroids[centre]) ** 2).sum(axis=1)
    cluster[open_rows] = distance.argmin(axis=1)
    return cluster


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple]:
    """The columns of an approximation file as arrays, in blocks of bounded size."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            part = batch.slice(at, BLOCK)
            vectors = np.frombuffer(b"".join(part.column("vector").to_pylist()), "<i4").reshape(-1, width).astype(np.int64)
            codes = np.frombuffer(b"".join(part.column("cells").to_pylist()), np.uint8).reshape(len(vectors), -1)
            yield part.column("vec_id"), vectors, codes, part.column("inside").to_numpy(zero_copy_only=False)


def approximation_file(vectors: DataFrame, cells: Cells) -> DataFrame:
    """Store each vector in full and as cells; returns the table read back."""
    kind = vectors.schema["vec_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                full = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)
                codes, inside = cells.encode(full)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), pa.array([v.tobytes() for v in full.astype("<i4")], pa.binary()),
                     pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(inside)],
                    ["vec_id", "vector", "cells", "inside"])

    return materialize(vectors.mapInArrow(encode, f"vec_id {kind}, vector binary, cells binary, inside boolean"),
                       "vector-cells")


def _means(stored: DataFrame, cells: Cells, centroids: np.ndarray) -> np.ndarray:
    """The componentwise floor of each cluster's mean; a centroid without vectors stays."""
    count, width = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros((count, width), np.int64), np.zeros(count, np.int64)
        for _, vectors, codes, inside in _blocks(batches, width):
            cluster = nearest_centroids(vectors, codes, inside, cells, centroids)
            order = np.argsort(cluster, kind="stable")
            found, first = np.unique(cluster[order], return_index=True)
            sums[found] += np.add.reduceat(vectors[order], first)
            sizes += np.bincount(cluster, minlength=count)
        yield pa.RecordBatch.from_pydict({"cluster": np.arange(count, dtype=np.int32), "n": sizes, "sums": sums.tolist()})

    partial = stored.mapInArrow(add, "cluster int, n long, sums array<long>").where("n > 0")
    totals = partial.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("sums")[k]) for k in range(width))).alias("sums"))
    moved = centroids.copy()
    for row in totals.collect():  # one row for each centroid
        moved[row["cluster"]] = [total // row["n"] for total in row["sums"]]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, seed: str = "1") -> DataFrame:
    """Assign integer vectors (vec_id, vector) to centroids moved over ``rounds`` rounds.

    The first centroids are the vectors whose ids have the smallest digests with
    ``seed``. Returns vec_id, cluster, distance (squared), cluster_inertia, inertia
    and the digest of the final centroid.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    sample = [r["vector"] for r in vectors.orderBy(digest, "vector").limit(max(SAMPLE, clusters)).collect()]
    results = "vec_id {}, cluster int, distance long".format(vectors.schema["vec_id"].dataType.simpleString())
    if not sample:
        empty = vectors.sparkSession.createDataFrame([], results)
        return empty.selectExpr("*", "0L as cluster_inertia", "0L as inertia", "'' as centroid_sha256")
    sample = np.array(sample, np.int64)
    cells, centroids = Cells(sample), sample[:clusters]
    stored = approximation_file(vectors, cells)
    for _ in range(rounds):
        centroids = _means(stored, cells, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, full, codes, inside in _blocks(batches, centroids.shape[1]):
            cluster = nearest_centroids(full, codes, inside, cells, centroids)
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)),
                                              pa.array(((full - centroids[cluster]) ** 2).sum(axis=1))],
                                             ["vec_id", "cluster", "distance"])

    assigned = materialize(stored.mapInArrow(assign, results), "vector-clusters")
    inertia = {r["cluster"]: r["n"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("n")).collect()}
    rows = [(k, inertia.get(k, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
            for k, c in enumerate(centroids.tolist())]
    described = vectors.sparkSession.createDataFrame(
        rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(described), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
