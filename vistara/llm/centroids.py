"""K-means over whole-number vectors with exact results."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from vistara.llm.tables import map_batches, stored

# Vectors compared at once.
BLOCK = 4096


class SortedCentroids:
    """Centroids sorted along every dimension, to find each vector's nearest one without comparing all of them."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.order = np.argsort(centroids, axis=0, kind="stable")
        self.values = np.take_along_axis(centroids, self.order, axis=0)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid (the smallest of equals) and its squared distance, for each vector.

        This is the threshold algorithm. In every dimension the sorted centroids
        are walked outward from the vector's own value, nearest first. A centroid
        met for the first time is compared exactly. What has not been met
        is at least as far as the sum of the distances at the frontier, so a vector is
        done once that sum exceeds its best distance.
        """
        clusters = np.zeros(len(vectors), np.int64)
        distances = np.zeros(len(vectors), np.int64)
        for start in range(0, len(vectors), BLOCK):
            block = slice(start, start + BLOCK)
            clusters[block], distances[block] = self._nearest(vectors[block])
        return clusters, distances

    def _nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        k, dimensions = self.centroids.shape
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        cluster = np.full(len(vectors), k)
        met = np.zeros((len(vectors), k), bool)
        above = np.stack([np.searchsorted(self.values[:, d], vectors[:, d]) for d in range(dimensions)], axis=1)
        below = above - 1
        rows, column = np.arange(len(vectors)), np.arange(dimensions)
        far = np.iinfo(np.int64).max
        while len(rows):
            own = vectors[rows]
            up, down = above[rows], below[rows]
            to_upper = np.where(up < k, self.values[np.minimum(up, k - 1), column] - own, far)
            to_lower = np.where(down >= 0, own - self.values[np.maximum(down, 0), column], far)
            rising = to_upper <= to_lower
            at = np.where(rising, up, down)
            frontier = np.minimum(to_upper, to_lower)
            above[rows] = up + rising
            below[rows] = down - ~rising

            new = np.zeros((len(rows), k), bool)
            new[np.arange(len(rows))[:, None], self.order[at, column]] = True
            new &= ~met[rows]
            met[rows] |= new
            for c in np.flatnonzero(new.any(axis=0)):
                which = rows[new[:, c]]
                distance = np.square(vectors[which] - self.centroids[c]).sum(axis=1)
                closer = (distance < best[which]) | ((distance == best[which]) & (c < cluster[which]))
                best[which[closer]] = distance[closer]
                cluster[which[closer]] = c
            rows = rows[(np.square(frontier).sum(axis=1) <= best[rows]) & ~met[rows].all(axis=1)]
        return cluster, best


def whole_vectors(embeddings: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """``vec_id`` and ``vector``: each component times ``scale``, rounded down to a whole number.

    Vectors with another number of components, or with NULL or non-finite ones, are left out.
    """
    x = F.transform("embedding", lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    kept = embeddings.filter((F.size("embedding") == dimensions) & finite)
    return kept.select(F.col("vec_id").cast("long"), F.transform(x, lambda v: F.floor(v * scale)).alias("vector"))


def first_centroids(vectors: DataFrame, k: int) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest SHA-256 digests, the start of every run."""
    digest = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.select("vector", digest.alias("digest")).orderBy(F.col("digest").asc_nulls_last(), "vector").limit(k).collect()
    return np.array([r.vector for r in rows], np.int64)


def _assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add ``cluster`` and ``distance`` to every vector."""

    def run(batch: pa.RecordBatch, index: SortedCentroids) -> pa.RecordBatch:
        values = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)
        cluster, distance = index.nearest(values)
        return pa.record_batch([*batch.columns, pa.array(cluster), pa.array(distance)], [*batch.schema.names, "cluster", "distance"])

    added = StructType([*vectors.schema.fields, StructField("cluster", LongType()), StructField("distance", LongType())])
    return map_batches(vectors, run, added, setup=lambda: SortedCentroids(centroids))


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids moved to the mean of their vectors, rounded down; those without vectors stay.

    Each batch adds up its vectors per cluster first, so only one row per batch and cluster is shuffled.
    """

    def run(batch: pa.RecordBatch, index: SortedCentroids) -> pa.RecordBatch:
        values = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)
        cluster, _ = index.nearest(values)
        found, sizes = np.unique(cluster, return_counts=True)
        sums = [values[cluster == c].sum(axis=0) for c in found]
        return pa.record_batch([pa.array(found), pa.array(sizes), pa.array(sums, pa.list_(pa.int64()))], ["cluster", "size", "sums"])

    parts = StructType([StructField("cluster", LongType()), StructField("size", LongType()), StructField("sums", ArrayType(LongType()))])
    sums = (
        map_batches(vectors.select("vector"), run, parts, setup=lambda: SortedCentroids(centroids))
        .select("cluster", "size", F.posexplode("sums").alias("dimension", "sum"))
        .groupBy("cluster", "dimension")
        .agg(F.sum(F.col("sum").cast("decimal(38,0)")).alias("sum"), F.sum("size").alias("size"))
    )
    moved = centroids.copy()
    for row in sums.collect():
        moved[row.cluster, row.dimension] = int(row.sum) // row.size
    return moved


def cluster_vectors(embeddings: DataFrame, k: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64) -> DataFrame:
    """Group vectors around ``k`` centroids by squared Euclidean distance, in whole numbers throughout.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (distances
    summed over the cluster and over all) and ``centroid``. Vectors that are NULL, have another number of components or
    NULL or non-finite ones are left out; repeated rows count as often as they come; equally near centroids
    give the one with the smaller number; with fewer than ``k`` vectors there are as many clusters as
    vectors; an empty table gives an empty result. Components must stay below 2^27 once scaled, so that distances fit a long.

    Only the centroids and their sums reach the driver: ``k`` times ``dimensions`` numbers.
    """
    vectors = stored(whole_vectors(embeddings, dimensions, scale), "whole_vectors")
    centroids = first_centroids(vectors, k)
    if not len(centroids):
        centroids = np.zeros((1, dimensions), np.int64)
    for _ in range(rounds):
        centroids = _moved(vectors, centroids)
    assigned = stored(_assign(vectors, centroids).drop("vector"), "clusters")
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    clusters = assigned.sparkSession.createDataFrame(
        [(r.cluster, r.cluster_inertia, sum(x.cluster_inertia for x in inertia), centroids[r.cluster].tolist()) for r in inertia],
        "cluster long, cluster_inertia long, inertia long, centroid array<long>",
    )
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", F.col("cluster").cast("int"), "distance", "cluster_inertia", "inertia", "centroid"
    )
