"""Near-duplicate embeddings, found by counting collisions of one-dimensional projections."""

from __future__ import annotations

from functools import lru_cache
from math import acos, comb, log2, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from vistara.llm.grouping import comparison_blocks, spanning_links
from vistara.llm.tables import map_batches, stored
from vistara.operators.graph import connected_components

CELL_ROWS = 64
WINDOW_SIGMAS = 3.0


class Projections:
    """Random lines that unit vectors are projected on, and how many of them must bring a pair together.

    Each order places the vectors along one random line, within cells given by
    the signs of ``bits`` other projections. Around a query, the window of an
    order holds the vectors of its cell that lie close by on the line. A pair
    at exactly ``min_cosine`` falls into one window with probability ``hit``; there
    are as many orders as it takes for two such collisions with probability
    ``recall``, and closer pairs collide more often.
    """

    def __init__(self, bits: int, min_cosine: float, recall: float):
        self.bits, self.min_cosine = bits, min_cosine
        self.reach = sqrt(2 - 2 * min_cosine) * WINDOW_SIGMAS
        hit = (1 - acos(min_cosine) / pi) ** bits * 0.9973
        self.orders = 2
        while self.collision_chance(hit, 2) < recall:
            self.orders += 1
        self.needed = max(c for c in range(2, self.orders + 1) if self.collision_chance(hit, c) >= recall)

    def collision_chance(self, hit: float, count: int) -> float:
        """Probability of at least ``count`` collisions."""
        return 1 - sum(comb(self.orders, c) * hit**c * (1 - hit) ** (self.orders - c) for c in range(count))

    @lru_cache(maxsize=8)
    def lines(self, dimensions: int) -> np.ndarray:
        return np.random.default_rng(dimensions).standard_normal((dimensions, self.orders * (self.bits + 1)))

    def places(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cell and place on the line of each vector in each order."""
        values = (unit @ self.lines(unit.shape[1])).reshape(len(unit), self.orders, self.bits + 1)
        cells = (values[:, :, 1:] > 0) @ (1 << np.arange(self.bits, dtype=np.int64))
        return cells, values[:, :, 0]

    def links(self, unit: np.ndarray, order: int, apart: np.ndarray | None = None) -> np.ndarray:
        """Symmetric matrix of the verified pairs whose first collision is in ``order``.

        ``apart`` gives a part for each row when only pairs of different parts are wanted.
        """
        cells, at = self.places(unit)
        linked = np.zeros((len(unit), len(unit)), bool)
        step = max(1, 2_000_000 // (len(unit) * self.orders))
        for start in range(0, len(unit), step):
            own = slice(start, start + step)
            met = cells[own, None, :] == cells[None, :, :]
            met &= np.abs(at[own, None, :] - at[None, :, :]) <= self.reach
            chosen = met[:, :, order] & ~met[:, :, :order].any(axis=2) & (met.sum(axis=2) >= self.needed)
            linked[own] = chosen & (unit[own] @ unit.T >= self.min_cosine)
        if apart is not None:
            linked &= apart[:, None] != apart[None, :]
        np.fill_diagonal(linked, False)
        return linked


def _packed(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and the vector as bytes; NULL where it is missing, zero, empty or holds NULL or non-finite values."""
    single = isinstance(embeddings.schema["embedding"].dataType.elementType, FloatType)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        packed = []
        for vector in batch.column("embedding"):
            values = vector.values.to_numpy(zero_copy_only=False) if vector.is_valid else np.empty(0)
            values = values.astype("<f4" if single else "<f8")
            packed.append(values.tobytes() if values.any() and np.isfinite(values).all() else None)
        return pa.record_batch([batch.column("vec_id"), pa.array(packed, pa.binary())], ["vec_id", "vector"])

    return map_batches(embeddings.select(F.col("vec_id").cast("long"), "embedding"), run, "vec_id long, vector binary")


def _unit(vectors: list[bytes], kind: str) -> np.ndarray:
    values = np.frombuffer(b"".join(vectors), kind).reshape(len(vectors), -1).astype(np.float64)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.sqrt((values * values).sum(axis=1, keepdims=True))


def _links(distinct: DataFrame, projections: Projections, kind: str) -> DataFrame:
    """For each vector and block that links it: how many vectors (copies counted), and a linked vector to join."""

    def place(batch: pa.RecordBatch) -> pa.RecordBatch:
        vectors = batch.column("vector").to_pylist()
        cells: list = [None] * len(vectors)
        for size in {len(v) for v in vectors}:
            rows = [i for i, v in enumerate(vectors) if len(v) == size]
            for i, own in zip(rows, projections.places(_unit([vectors[i] for i in rows], kind))[0].tolist(), strict=True):
                cells[i] = own
        return batch.append_column("cells", pa.array(cells, pa.list_(pa.int64())))

    placed = stored(map_batches(distinct, place, "vector binary, vec_id long, copies long, cells array<long>"), "projections")
    keyed = placed.select(
        "vec_id", "copies", "vector", F.length("vector").alias("size"), F.posexplode("cells").alias("order", "cell")
    )
    blocks = comparison_blocks(keyed, ["size", "order", "cell"], "vec_id", ["vec_id", "copies", "vector", "order"])

    def link(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [np.empty((3, 0), np.int64)]
        for rows, pair in zip(batch.column("rows"), batch.column("pair").to_pylist(), strict=True):
            own = rows.values
            ids, copies = own.field("vec_id").to_numpy(), own.field("copies").to_numpy()
            unit = _unit(own.field("vector").to_pylist(), kind)
            linked = projections.links(unit, own.field("order")[0].as_py(), own.field("part").to_numpy() if pair else None)
            if linked.any():
                nodes, roots = spanning_links(linked)
                found.append(np.stack([ids[nodes], ids[roots], linked[nodes] @ copies]))
        columns = np.concatenate(found, axis=1)
        return pa.record_batch([pa.array(c) for c in columns], ["a", "b", "n_links"])

    return map_batches(blocks, link, "a long, b long, n_links long")


def near_duplicates(embeddings: DataFrame, min_cosine: float = 0.95, recall: float = 0.9999) -> DataFrame:
    """Link all pairs of vectors with a cosine of at least ``min_cosine`` and group what is linked.

    Equal vectors are handled as one with a number of copies. The others meet
    in the windows of many one-dimensional projections. Pairs that meet
    in enough of them are verified in double precision, once, where they first
    meet; ``recall`` is the chance of that for a pair just at the threshold.
    Vectors travel to the windows, pairs never leave a task, and large cells
    are dealt over many tasks.

    Returns one row per row of the input: ``vec_id``, ``n_links`` (other rows
    linked directly), ``component_id`` (smallest ``vec_id`` of the group) and ``kept``
    (whether that is the row itself). Vectors that are NULL, empty, zero or
    hold NULL or non-finite values link with nothing, and vectors of different lengths never link.
    """
    kind = "<f4" if isinstance(embeddings.schema["embedding"].dataType.elementType, FloatType) else "<f8"
    vectors = stored(_packed(embeddings), "vectors")
    distinct = (
        vectors.filter(F.col("vector").isNotNull() & F.col("vec_id").isNotNull())
        .groupBy("vector")
        .agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"))
    )
    distinct = stored(distinct, "distinct")
    bits = max(4, round(log2(max(1, distinct.count()) / CELL_ROWS)))
    links = stored(_links(distinct, Projections(bits, min_cosine, recall), kind), "links")
    groups = connected_components(links.select("a", "b"))
    totals = links.groupBy(F.col("a").alias("vec_id")).agg(F.sum("n_links").alias("n_links"))
    by_vector = (
        distinct.join(totals, "vec_id", "left")
        .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(
            "vector",
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        )
    )
    component = F.coalesce("component_id", "vec_id")
    return vectors.join(by_vector, "vector", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
