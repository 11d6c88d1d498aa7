"""Roll-ups and reconciliations of the raw view-segment table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def playback_rollup(views: DataFrame) -> DataFrame:
    """One row per (playback, user, asset): segments, watch time and first and last day."""
    return (
        views.filter(F.col("entitlement_id").isNotNull())
        .groupBy("entitlement_id", "user_id", "asset_id")
        .agg(
            F.count(F.lit(1)).alias("segments"),
            F.sum("total_duration_sec").alias("watch_time_sec"),
            F.min("base_date").alias("first_date"),
            F.max("base_date").alias("last_date"),
        )
    )


def owner_daily_totals(views: DataFrame) -> DataFrame:
    """Per day and content owner: segment views, playbacks, watch time and ads."""
    return views.groupBy("base_date", "content_owner").agg(
        F.count(F.lit(1)).alias("views"),
        F.count_distinct("entitlement_id").alias("playbacks"),
        F.sum("total_duration_sec").alias("watch_time_sec"),
        (F.sum("started_ads_preroll") + F.sum("started_ads_midroll")).alias("ads"),
    )


def views_factsheet_reconcile(factsheet: DataFrame, views: DataFrame, counting_rule: str) -> DataFrame:
    """Factsheet totals of one counting rule beside totals recomputed from the view rows."""
    facts = (
        factsheet.filter((F.col("take_seconds_rule") == counting_rule) & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.max("total_video_views").alias("factsheet_views"),
            F.max("total_watchtime_sec").alias("factsheet_watchtime"),
        )
    )
    seen = (
        views.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("view_rows"), F.sum("total_duration_sec").alias("view_watchtime"))
    )
    both = facts.join(seen, "user_id", "full_outer")
    return both.select(
        "user_id",
        "factsheet_views",
        "factsheet_watchtime",
        F.coalesce(F.col("view_rows"), F.lit(0)).cast("bigint").alias("view_rows"),
        "view_watchtime",
    )


def watch_time_percentiles_approx(views: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per platform: segment count and approximate 50th, 90th and 99th duration percentiles.

    ``percentile_approx`` keeps a bounded sketch per group and merges the
    sketches map-side; with accuracy 10,000 the rank error is at most 0.01%.
    """
    q = F.percentile_approx("total_duration_sec", [0.5, 0.9, 0.99], accuracy)
    return (
        views.groupBy("device_platform")
        .agg(F.count("total_duration_sec").alias("segments"), q.alias("q"))
        .select(
            "device_platform",
            "segments",
            F.col("q")[0].cast("bigint").alias("p50"),
            F.col("q")[1].cast("bigint").alias("p90"),
            F.col("q")[2].cast("bigint").alias("p99"),
        )
    )
