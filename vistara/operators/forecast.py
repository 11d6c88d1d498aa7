"""Forecast of which viewers come back, from what was known of them on a cut-off date."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vistara.functions.columns import day_floor

TRAILING_DAYS = (7, 14, 28, 56)


def viewing_history(views: DataFrame, after: dt.date, cutoff: dt.date, trailing_days: Sequence[int] = TRAILING_DAYS) -> DataFrame:
    """One row per user with a view after the floor and up to the cut-off: how recent, regular and long their viewing was.

    Views of later dates are never read. They are summed per user and day first, so no task
    holds more of a user than one row per day.
    """
    day, last = F.col("base_date"), day_floor(cutoff)
    daily = (
        views.filter(F.col("user_id").isNotNull() & (day > day_floor(after)) & (day <= last))
        .groupBy("user_id", "base_date")
        .agg(
            F.count(F.lit(1)).alias("views"),
            F.coalesce(F.sum("total_duration_sec"), F.lit(0)).alias("seconds"),
            F.count_if(F.col("livestream_type").isNotNull()).alias("live"),
            F.count_if(F.lower("device_platform") == "ott").alias("tv"),
        )
    )
    age = F.datediff(last, day)
    features = {
        "days_since_last": F.min(age),
        "days_since_first": F.max(age),
        "active_days": F.count(F.lit(1)),
        "mean_gap": (F.max(age) - F.min(age)) / F.greatest(F.count(F.lit(1)) - 1, F.lit(1)),
        "live_share": F.sum("live") / F.sum("views"),
        "tv_share": F.sum("tv") / F.sum("views"),
    }
    for n in trailing_days:
        recent = age < n
        features[f"active_days_{n}d"] = F.count_if(recent)
        features[f"views_{n}d"] = F.sum(F.when(recent, F.col("views")).otherwise(0))
        features[f"hours_{n}d"] = F.sum(F.when(recent, F.col("seconds")).otherwise(0)) / 3600
    return daily.groupBy("user_id").agg(*[F.coalesce(e.cast("double"), F.lit(0.0)).alias(name) for name, e in features.items()])


def with_return(history: DataFrame, views: DataFrame, cutoff: dt.date, until: dt.date) -> DataFrame:
    """Add ``returned``: 1 for users with a view after the cut-off and up to ``until``, else 0."""
    day = F.col("base_date")
    back = views.filter((day > day_floor(cutoff)) & (day <= day_floor(until))).select("user_id", F.lit(1).alias("returned")).distinct()
    return history.join(back, "user_id", "left").withColumn("returned", F.coalesce("returned", F.lit(0)))
