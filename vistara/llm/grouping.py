"""Comparing the rows that share a key, however many they are."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def comparison_blocks(rows: DataFrame, keys: list[str], row_id: str, values: list[str], block_rows: int = 1024) -> DataFrame:
    """Gather rows that share ``keys`` into blocks small enough for one task.

    Every pair of rows with equal keys meets in at least one block. A key with
    up to ``block_rows`` rows makes one block; a larger one is dealt into k
    parts by a hash of ``row_id``, and each pair of parts makes a block, so no
    block holds many more than twice ``block_rows`` rows and a hot key spreads
    over all tasks. Keys with one row are left out. Returns one row per block:
    ``rows``, an array of structs of ``values`` and ``part``, and ``pair``, true where only
    rows of different ``part`` still have to be compared.
    """
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    parts = F.ceil(F.col("_n") / block_rows)
    return (
        rows.join(sizes, keys)
        .withColumn("_parts", parts)
        .withColumn("part", F.pmod(F.xxhash64(row_id), F.col("_parts")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), (F.col("_parts") - 1).cast("int"))))
        .groupBy(*keys, F.least("part", "_other").alias("_i"), F.greatest("part", "_other").alias("_j"))
        .agg(F.collect_list(F.struct(*values, "part")).alias("rows"))
        .select("rows", (F.col("_i") != F.col("_j")).alias("pair"))
    )


def spanning_links(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every linked node (roots too) and the root of its component, from a symmetric matrix of links."""
    free = near.any(axis=1)
    nodes, roots = [], []
    for root in np.flatnonzero(free):
        if not free[root]:
            continue
        free[root] = False
        frontier = np.array([root])
        while len(frontier):
            nodes.append(frontier)
            roots.append(np.full(len(frontier), root))
            reached = near[frontier].any(axis=0) & free
            free[reached] = False
            frontier = np.flatnonzero(reached)
    if not nodes:
        return np.empty(0, int), np.empty(0, int)
    return np.concatenate(nodes), np.concatenate(roots)
