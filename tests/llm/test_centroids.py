"""Clusters of vectors against plain k-means in whole numbers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from vistara.llm.centroids import SortedCentroids, cluster_vectors


def test_nearest_centroid_equals_comparing_all():
    rng = np.random.default_rng(3)
    for k, dimensions, spread in ((1, 3, 5), (7, 2, 3), (16, 64, 60), (40, 5, 2), (200, 3, 1000)):
        centroids = rng.integers(-spread, spread + 1, (k, dimensions))
        vectors = rng.integers(-2 * spread, 2 * spread + 1, (6000, dimensions))
        cluster, distance = SortedCentroids(centroids).nearest(vectors)
        every = np.square(vectors[:, None] - centroids[None]).sum(axis=2)
        assert (cluster == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def plain_clusters(rows: list[tuple], k: int, rounds: int, dimensions: int) -> dict:
    """Cluster, distance and centroid per id, one vector after the other."""
    vectors = {
        i: [math.floor(64 * x) for x in v]
        for i, v in rows
        if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)
    }
    centroids = [vectors[i] for i in sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]]

    def nearest(v: list[int]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        groups: dict[int, list] = {}
        for v in vectors.values():
            groups.setdefault(nearest(v)[1], []).append(v)
        for n, group in groups.items():
            centroids[n] = [sum(x) // len(group) for x in zip(*group, strict=True)]
    return {i: (*nearest(v)[::-1], centroids[nearest(v)[1]]) for i, v in vectors.items()}


def test_equals_plain_clusters(spark):
    # Vectors made up for the test: some equal, some that cannot be used.
    rng = random.Random(4)
    rows = [(i, [rng.gauss(i % 5, 0.6) for _ in range(4)]) for i in range(300)]
    rows += [(300 + i, rows[i % 3][1]) for i in range(40)]
    rows += [(400, None), (401, []), (402, [1.0] * 3), (403, [1.0, None, 1.0, 1.0]), (404, [math.nan] * 4), (405, [-math.inf, 1.0, 1.0, 1.0])]
    df = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, cluster int")
    for k in (6, 400):
        got = cluster_vectors(df, k=k, dimensions=4).collect()
        want = plain_clusters(rows, k, 3, 4)
        assert {r.vec_id: (r.cluster, r.distance, r.centroid) for r in got} == want
        for r in got:
            assert r.inertia == sum(d for _, d, _ in want.values())
            assert r.cluster_inertia == sum(d for c, d, _ in want.values() if c == r.cluster)
    assert cluster_vectors(df.limit(0), dimensions=4).collect() == []
