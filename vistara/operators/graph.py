"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Label every node of ``edges`` (columns ``a``, ``b``) with the smallest node it can reach.

    Returns ``node`` and ``component`` (and ``keys``, which split the table into
    independent graphs). Edges with a NULL end are ignored; a self-loop makes
    its node a component of its own; no edges give an empty table.

    Alternating large-star / small-star rounds (Kiveris et al., 2014) converge
    in O(log n) rounds. Each round is aggregations and joins on the node key,
    and its edge table is checkpointed to shared storage, so neither the plan
    nor the driver grows with the graph. Adaptive execution splits the joins at
    nodes with very many neighbours.
    """
    keys = list(keys)
    edges = edges.filter(F.col("a").isNotNull() & F.col("b").isNotNull()).select(*keys, "a", "b")
    links = edges.select(*keys, F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    nodes = links.select(*keys, F.col("a").alias("node")).union(links.select(*keys, F.col("b").alias("node"))).distinct()
    stars = links.filter(F.col("a") != F.col("b"))
    while not _is_star_forest(stars, keys):
        stars = _small_star(_large_star(stars, keys), keys).checkpoint()
    roots = stars.select(*keys, F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.join(roots, [*keys, "node"], "left").select(
        *keys, "node", F.coalesce("component", "node").alias("component")
    )


def _is_star_forest(e: DataFrame, keys: list[str]) -> bool:
    """True when every node has at most one edge and every edge ends at a node without one."""
    sources = e.groupBy(*keys, "a").agg(F.count(F.lit(1)).alias("_edges"))
    several = sources.filter(F.col("_edges") > 1).select("a")
    targets = e.select(*keys, F.col("b").alias("a")).distinct()
    return several.union(targets.join(sources, [*keys, "a"], "left_semi").select("a")).isEmpty()


def _with_smallest(e: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``_m``, the smallest ``b`` that the row's ``a`` is linked to.

    The hash as a second join key has both sides shuffled for the join itself.
    Otherwise the minima would stay as their aggregation left them, and then
    adaptive execution could not split the edges of a hub over several tasks.
    """
    smallest = e.groupBy(*keys, "a").agg(F.min("b").alias("_m")).withColumn("_h", F.xxhash64("a"))
    return e.withColumn("_h", F.xxhash64("a")).join(smallest, [*keys, "a", "_h"]).drop("_h")


def _large_star(e: DataFrame, keys: list[str]) -> DataFrame:
    """Link every strictly larger neighbour of a node to the node's smallest neighbour (or itself)."""
    both_ways = e.union(e.select(*keys, F.col("b").alias("a"), F.col("a").alias("b")))
    return (
        _with_smallest(both_ways, keys)
        .filter(F.col("b") > F.col("a"))
        .select(*keys, F.col("b").alias("a"), F.least("a", "_m").alias("b"))
        .distinct()
    )


def _small_star(e: DataFrame, keys: list[str]) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    return (
        _with_smallest(e, keys)
        .select(*keys, F.when(F.col("b") == F.col("_m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("_m").alias("b"))
        .distinct()
    )
