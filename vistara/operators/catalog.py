"""Catalogue operators: highlight shows and genre lists per asset."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vistara.functions.columns import like_any


def highlight_keys(assets: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Assets whose lower-cased title is LIKE any highlight pattern.

    One row per matching asset, keyed by media id, else programme-guide id.
    Repeated keys stay as separate rows, because every copy multiplies the
    counts of the views it matches.
    """
    return assets.filter(like_any(F.lower(F.col("show_title")), patterns)).select(
        F.coalesce("media_id", "epg_id").alias("key"), "show_title"
    )


def highlight_key_counts(keys: DataFrame) -> DataFrame:
    """(key, copies) for each non-NULL highlight key: the weight one match adds."""
    return keys.filter(F.col("key").isNotNull()).groupBy("key").agg(F.count(F.lit(1)).alias("copies"))


def highlight_key_duplicates(keys: DataFrame) -> DataFrame:
    """Non-NULL highlight keys found on more than one asset, with their titles."""
    return (
        keys.filter(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("show_title").alias("titles"))
        .filter(F.col("rows") > 1)
    )


def genre_lists(asset_genres: DataFrame, sep: str = ", ") -> DataFrame:
    """One row per asset with its distinct genre names sorted and joined.

    Names are kept as stored (case and spaces), sorted by code point; an
    asset with only NULL genres gets the empty string.
    """
    return asset_genres.groupBy("asset_id").agg(
        F.array_join(F.array_sort(F.collect_set("genre_name")), sep).alias("genre_list")
    )
