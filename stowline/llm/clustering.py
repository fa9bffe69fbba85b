"""Vectors clustered around centroids, each found by the threshold algorithm.

For every dimension the centroids are sorted by their value there. A vector walks each
of these lists outward from its own value, all lists in step, and measures its exact
distance to every centroid it meets. A centroid not met yet is at least as far away in
each dimension as the next one on that list; once the sum of these distances exceeds the
best exact one, no other centroid can be nearer, or as near, and the walk ends.

Components are integers, so distances and means are exact and do not depend on how the
rows are spread. Only sums for each centroid leave the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.llm.stored import stored

#: Components must be smaller than this, so that squared distances fit 64 bits at up to 128 dimensions.
LARGEST = 1 << 27
#: Vectors that walk together.
AT_ONCE = 1000


class ComponentRangeError(ValueError):
    """A component is too large for exact distances."""


class CentroidLists:
    """Centroids (rows of integers) sorted by value in each dimension, with a far end on both sides of every list."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        far = np.full((1, centroids.shape[1]), 4 * LARGEST)
        order = np.argsort(centroids, axis=0, kind="stable")
        self.values = np.concatenate([-far, np.take_along_axis(centroids, order, axis=0), far])
        self.numbers = np.concatenate([far * 0, order, far * 0])

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each vector's nearest centroid, the smaller one if two are as near, and the squared distance."""
        count, dims = self.centroids.shape
        exact = np.full((len(vectors), count), np.iinfo(np.int64).max)
        met = np.zeros((len(vectors), count), bool)
        column = np.arange(dims)
        above = np.stack([np.searchsorted(self.values[:, d], vectors[:, d]) for d in column], axis=1)
        below = above - 1
        walking = np.arange(len(vectors))
        for _ in range(count):
            own = vectors[walking]
            down = own - self.values[below, column] <= self.values[above, column] - own
            fresh = np.zeros((len(walking), count), bool)
            fresh[np.arange(len(walking))[:, None], self.numbers[np.where(down, below, above), column]] = True
            row, number = np.nonzero(fresh & ~met[walking])
            gap = own[row] - self.centroids[number]
            exact[walking[row], number] = np.einsum("ij,ij->i", gap, gap)
            met[walking[row], number] = True
            below, above = below - down, above + ~down
            going = np.flatnonzero(~met[walking].all(axis=1))
            below, above, walking, own = below[going], above[going], walking[going], own[going]
            frontier = np.minimum(own - self.values[below, column], self.values[above, column] - own)
            going = np.flatnonzero(np.einsum("ij,ij->i", frontier, frontier) <= exact[walking].min(axis=1))
            below, above, walking = below[going], above[going], walking[going]
            if not len(walking):
                break
        best = exact.argmin(axis=1)
        return best, exact[np.arange(len(vectors)), best]


def whole_vectors(vectors: DataFrame, dims: int, scale: int) -> DataFrame:
    """``vec_id`` and ``whole``: the components of ``embedding`` times ``scale``, rounded down.

    Vectors with another number of components, or one that is NULL or not finite, are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    fits = vectors.where((F.size("embedding") == dims) & finite)

    def round_down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.floor(batch["embedding"].flatten().to_numpy().astype(np.float64) * scale)
            if (np.abs(values) >= LARGEST).any():
                raise ComponentRangeError(f"components times {scale} must be below {LARGEST}")
            whole = pa.ListArray.from_arrays(np.arange(0, len(values) + 1, dims, dtype=np.int32), pa.array(values.astype(np.int32)))
            yield pa.record_batch([batch["vec_id"], whole], ["vec_id", "whole"])

    return fits.select("vec_id", "embedding").mapInArrow(round_down, f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, whole array<int>")


def _rows(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, AT_ONCE):
            own = batch.slice(at, AT_ONCE)
            yield own, own["whole"].flatten().to_numpy().astype(np.int64).reshape(-1, dims)


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the mean of the vectors it is nearest to, rounded down; one without vectors stays."""
    count, dims = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = CentroidLists(centroids)
        sums, sizes = np.zeros((count, dims), np.int64), np.zeros(count, np.int64)
        for _, own in _rows(batches, dims):
            nearest, _ = lists.nearest(own)
            np.add.at(sums, nearest, own)
            sizes += np.bincount(nearest, minlength=count)
        some = np.flatnonzero(sizes)
        yield pa.record_batch([pa.array(some), pa.array(sizes[some]), pa.array(sums[some].tolist(), pa.list_(pa.int64()))], ["cluster", "size", "sums"])

    parts = vectors.select("whole").mapInArrow(add_up, "cluster long, size long, sums array<long>")
    totals = parts.groupBy("cluster").agg(F.sum("size").alias("size"), F.array(*(F.sum(F.col("sums")[d].cast("decimal(38,0)")) for d in range(dims))).alias("sums"))
    centroids = centroids.copy()
    for row in totals.collect():  # one row a centroid
        centroids[row["cluster"]] = [int(s) // row["size"] for s in row["sums"]]
    return centroids


def cluster_vectors(vectors: DataFrame, count: int = 40, rounds: int = 5, dims: int = 64, scale: int = 256, seed: str = "2") -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``cluster`` and ``distance`` (squared) of every usable row of ``vectors``, and the centroids.

    The centroids begin as the ``count`` vectors whose ids hash lowest with ``seed`` and
    move ``rounds`` times. Rows that share an id are ordered by their components; rows
    without one are clustered but never start a centroid. Rows that ``whole_vectors`` cannot
    use are left out. Without any id there are no centroids and no rows come back.
    """
    whole = stored(whole_vectors(vectors, dims, scale), "clustering")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.where("vec_id is not null").orderBy(order, "whole").limit(count).select("whole").collect()
    centroids = np.array([r["whole"] for r in first], np.int64).reshape(-1, dims)
    if not len(centroids):
        return whole.limit(0).select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    for _ in range(rounds):
        centroids = moved(whole, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = CentroidLists(centroids)
        for batch, own in _rows(batches, dims):
            nearest, distance = lists.nearest(own)
            yield pa.record_batch([batch["vec_id"], pa.array(nearest, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    schema = f"vec_id {whole.schema['vec_id'].dataType.simpleString()}, cluster int, distance long"
    return stored(whole.mapInArrow(assign, schema), "clustering"), centroids
