"""Clusters against plain loops over all vectors and centroids."""

import hashlib
import math
import os
from collections import Counter

import numpy as np
import pytest

from stowline.llm import clustering, queries


def plain_clusters(rows, count=40, rounds=5, dims=64):
    """(vec_id, cluster, distance) of the usable rows, and the centroids."""
    kept = [(i, [math.floor(256 * float(x)) for x in v]) for i, v in rows
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted((hashlib.sha256(f"2:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None)
    centroids = [v for _, v in order[:count]]
    vectors = np.array([v for _, v in kept], dtype=object).reshape(-1, dims)

    def nearest():
        far = np.stack([((vectors - np.array(c, dtype=object)) ** 2).sum(axis=1) for c in centroids], axis=1).astype(np.int64)
        return far.argmin(axis=1), far.min(axis=1)

    for _ in range(rounds):
        at, _ = nearest()
        centroids = [[int(s) // int((at == n).sum()) for s in vectors[at == n].sum(axis=0)] if (at == n).any() else c for n, c in enumerate(centroids)]
    at, far = nearest()
    return [(i, int(a), int(d)) for (i, _), a, d in zip(kept, at, far)], centroids


def test_lists_find_the_nearest_centroid_and_the_smaller_number():
    rng = np.random.default_rng(8)
    for dims, spread in ((1, 5), (2, 4), (3, 50), (64, 200)):
        centroids, vectors = rng.integers(-spread, spread, (17, dims)), rng.integers(-2 * spread, 2 * spread, (500, dims))
        far = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        nearest, distance = clustering.CentroidLists(centroids).nearest(vectors)
        assert (nearest == far.argmin(axis=1)).all() and (distance == far.min(axis=1)).all()


def made_up_vectors(seed=2):
    rng = np.random.default_rng(seed)
    rows = [(i, rng.normal(i % 5, 0.3, 4).tolist()) for i in range(300)]
    odd = [(7, rows[7][1]), (7, rows[8][1]), (None, rows[9][1]), (900, None), (901, []), (902, [1.0, 2.0, 3.0]), (903, [1.0, None, 2.0, 3.0]),
           (904, [1.0, math.nan, 2.0, 3.0]), (905, [1.0, math.inf, 2.0, 3.0]), (906, [0.0, -0.0, 1e-9, -1e-9])]
    return rows + odd + [(1000 + i, [0.5] * 4) for i in range(200)]


def test_any_rows_are_clustered_exactly(spark):
    rows = made_up_vectors()
    frame = spark.createDataFrame([(*r, "a", 1) for r in rows], "vec_id long, embedding array<float>, cluster string, distance int").repartition(5)
    narrow = [(i, v and [None if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    want, centres = plain_clusters(narrow, count=12, rounds=3, dims=4)
    got, centroids = clustering.cluster_vectors(frame, count=12, rounds=3, dims=4)
    assert Counter(map(tuple, got.collect())) == Counter(want) and centroids.tolist() == centres
    none, _ = clustering.cluster_vectors(frame.limit(0), dims=4)
    assert none.count() == 0 and none.columns == got.columns


def test_components_too_large_for_exact_distances_stop_the_job(spark):
    frame = spark.createDataFrame([(1, [1e30, 0.0])], "vec_id long, embedding array<float>")
    with pytest.raises(Exception, match="ComponentRangeError"):
        clustering.cluster_vectors(frame, dims=2)


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_query_equals_plain_version(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()]
    found, centroids = plain_clusters(rows)
    sums = Counter()
    for _, cluster, distance in found:
        sums[cluster] += distance
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    want = Counter((i, c, d, sums[c], sum(sums.values()), digests[c]) for i, c, d in found)
    assert Counter(map(tuple, queries.vector_clusters(spark, folder).collect())) == want
