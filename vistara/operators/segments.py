"""Groups of viewers who behave alike."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Segments:
    """Fitted segments: how each metric is scaled, and the centre of each segment in scaled metrics."""

    metrics: list[str]
    means: list[float]
    deviations: list[float]
    centres: list[list[float]]


SEGMENTS_SCHEMA = "metrics array<string>, means array<double>, deviations array<double>, centres array<array<double>>"


def save_segments(spark: SparkSession, fitted: Segments, path: str) -> None:
    row = (fitted.metrics, fitted.means, fitted.deviations, fitted.centres)
    spark.createDataFrame([row], SEGMENTS_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(path)


def load_segments(spark: SparkSession, path: str) -> Segments:
    return Segments(**spark.read.schema(SEGMENTS_SCHEMA).parquet(path).first().asDict())


def _log_metric(name: str) -> Column:
    """ln(1 + x), with NULL and negative values as 0: heavy viewers would otherwise decide every segment."""
    return F.log1p(F.greatest(F.coalesce(F.col(name), F.lit(0)), F.lit(0)).cast("double"))


def _scaled(users: DataFrame, metrics: Sequence[str], means: Sequence[float], deviations: Sequence[float]) -> DataFrame:
    columns = [
        ((_log_metric(m) - mean) / deviation if deviation else F.lit(0.0)).alias(m)
        for m, mean, deviation in zip(metrics, means, deviations)
    ]
    return users.select("user_id", *columns)


def _squared_distances(metrics: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    return F.array(*[sum(((F.col(m) - x) * (F.col(m) - x) for m, x in zip(metrics, centre)), F.lit(0.0)) for centre in centres])


def _nearest(distances: Column) -> Column:
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def assign_segments(users: DataFrame, fitted: Segments) -> DataFrame:
    """The nearest segment of each user, also of users the segments were not fitted on, with the distance to its centre."""
    near = _scaled(users, fitted.metrics, fitted.means, fitted.deviations).withColumn("_d", _squared_distances(fitted.metrics, fitted.centres))
    return near.select("user_id", _nearest(F.col("_d")).alias("segment"), F.sqrt(F.array_min("_d")).alias("distance"))


def fit_segments(users: DataFrame, metrics: Sequence[str], k: int, seed: int = 42, tolerance: float = 1e-5) -> tuple[Segments, DataFrame]:
    """Divide users into ``k`` segments by k-means over their scaled metrics.

    Returns the fitted segments and one row per user: user_id, segment, and the distance to the mean of the segment's
    members. K-means may leave a segment empty. Such a segment is moved to the user farthest from its own centre, and
    the centres are then moved on until the summed squared distance falls by less than ``tolerance``. With fewer than ``k`` different
    users some segments stay empty. Only sums per segment reach the driver.
    """
    metrics = list(metrics)
    stats = users.agg(*[f(_log_metric(m)) for f in (F.avg, F.stddev_pop) for m in metrics]).first()
    means, deviations = ([x or 0.0 for x in part] for part in (stats[: len(metrics)], stats[len(metrics) :]))
    scaled = _scaled(users, metrics, means, deviations).checkpoint()
    centres = [[0.0] * len(metrics)]
    if not scaled.isEmpty():
        vectors = VectorAssembler(inputCols=metrics, outputCol="features").transform(scaled)
        centres = [[float(x) for x in c] for c in KMeans(k=k, seed=seed, maxIter=50).fit(vectors).clusterCenters()]
    before = float("inf")
    while True:
        near = scaled.withColumn("_d", _squared_distances(metrics, centres))
        rows = (
            near.select(*metrics, _nearest(F.col("_d")).alias("segment"), F.array_min("_d").alias("_d"))
            .groupBy("segment")
            .agg(
                F.array(*[F.avg(m) for m in metrics]).alias("centre"),
                F.sum("_d").alias("total"),
                F.max(F.struct("_d", F.array(*metrics).alias("row"))).alias("farthest"),
            )
            .collect()
        )
        total = sum(r.total for r in rows)
        moved = {r.segment: list(r.centre) for r in rows}
        apart = sorted((r.farthest for r in rows if r.farthest["_d"] > 1e-12), reverse=True)
        seeds = [list(f["row"]) for f in apart[: k - len(rows)]]
        if not seeds and total >= before * (1 - tolerance):
            break
        before = total
        centres = [*moved.values(), *seeds] or centres
    member_means = [moved.get(i, centre) for i, centre in enumerate(centres)]
    own = F.get(_squared_distances(metrics, member_means), F.col("segment"))
    result = near.withColumn("segment", _nearest(F.col("_d"))).select("user_id", "segment", F.sqrt(own).alias("distance"))
    return Segments(metrics, means, deviations, member_means), result
