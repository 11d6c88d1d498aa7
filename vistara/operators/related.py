"""Assets that the same users watch."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vistara.operators.joins import bounded_broadcast


def pairs_watched(watched: DataFrame, assets: DataFrame, cell_pairs: int) -> DataFrame:
    """Pairs of assets (numbers ``a`` and ``b``) with a viewer in common, their ``common_viewers`` and the sum of their ``viewers``.

    Assets are dealt into groups, and each pair of groups is a cell that counts its own pairs in one task. A user's
    assets travel to the cells as lists and pairs never leave their cell. There are so many groups that a cell
    forms about ``cell_pairs`` pairs, however much is watched.
    """
    per_user = watched.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    formed = per_user.agg(F.sum(F.col("n") * (F.col("n") - 1) / 2)).first()[0] or 0
    groups = max(1, math.ceil(math.sqrt(2 * formed / cell_pairs)))
    lists = (
        watched.join(bounded_broadcast(assets), "asset_id")
        .groupBy("user_id", F.pmod(F.xxhash64("asset"), F.lit(groups)).alias("group"))
        .agg(F.collect_list(F.struct("asset", "viewers")).alias("members"))
        .groupBy("user_id")
        .agg(F.array_sort(F.collect_list(F.struct("group", "members"))).alias("lists"))
    )
    cells = (
        lists.select("lists", F.posexplode("lists").alias("i", "left"))
        .select("left", F.explode(F.slice("lists", F.col("i") + 1, F.size("lists"))).alias("right"))
        .filter((F.col("left.group") < F.col("right.group")) | (F.size("left.members") > 1))
        .select((F.expr("right.group * (right.group + 1) div 2") + F.col("left.group")).cast("int").alias("cell"), "left", "right")
        .repartitionById(groups * (groups + 1) // 2, "cell")
    )
    same = F.col("left.group") == F.col("right.group")
    return (
        cells.select("cell", same.alias("same"), F.explode("left.members").alias("a"), "right.members")
        .select("cell", "same", "a", F.explode("members").alias("b"))
        .filter(~F.col("same") | (F.col("a.asset") < F.col("b.asset")))
        .groupBy("cell", F.col("a.asset").alias("a"), F.col("b.asset").alias("b"))
        .agg(F.count(F.lit(1)).alias("common_viewers"), F.max(F.col("a.viewers") + F.col("b.viewers")).alias("viewers"))
    )


def related_assets(views: DataFrame, top: int, cell_pairs: int = 1_000_000) -> DataFrame:
    """For each asset, the ``top`` other assets with the most similar viewers, best first.

    Similarity is the share of users who watched both among those who watched either; equal ones go by
    asset id. Only pairs with a viewer in common are ever formed, about ``cell_pairs`` in a task.
    """
    watched = views.filter(F.col("user_id").isNotNull()).select("user_id", "asset_id").distinct()
    # Numbers follow the order of the ids, so they also decide between equally similar assets.
    viewers = watched.groupBy("asset_id").agg(F.count(F.lit(1)).alias("viewers"))
    assets = viewers.orderBy("asset_id").withColumn("asset", F.monotonically_increasing_id()).checkpoint()

    either = F.col("viewers") - F.col("common_viewers")
    both_ways = F.array(
        F.struct(F.col("a").alias("asset"), F.col("b").alias("related")),
        F.struct(F.col("b").alias("asset"), F.col("a").alias("related")),
    )
    best = Window.partitionBy("asset").orderBy(F.desc("similarity"), "related")
    ranked = (
        pairs_watched(watched, assets, cell_pairs)
        .select("common_viewers", (F.col("common_viewers") / either).alias("similarity"), F.inline(both_ways))
        .withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= top)
    )
    names = assets.select(F.col("asset").alias("related"), F.col("asset_id").alias("related_asset_id"))
    return (
        ranked.join(assets.select("asset", "asset_id"), "asset")
        .join(names, "related")
        .select("asset_id", "rank", "related_asset_id", "common_viewers", "similarity")
    )
