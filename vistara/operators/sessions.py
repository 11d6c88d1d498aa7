"""App sessions and daily activity from the warehouse screen model.

A session is an (installation_id, session_id) pair, NULLs forming their own
group. Its first row is the one with the smallest ingestion time, ties to the
smaller log offset; repeated rows (same offset) are the same row, so they
never change which row is first. The first row is taken with ``min_by``, an
aggregate that combines map-side, rather than a window that sorts every
session in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vistara.functions.columns import month_end

SESSION_KEY = ("installation_id", "session_id")


def _first_row(*cols: str):
    return F.min_by(F.struct(*[F.col(c) for c in cols]), F.struct("ingested_at", "seq"))


def session_first_rows(screens: DataFrame) -> DataFrame:
    """One row per session with the date, screen and market of its first row."""
    return screens.groupBy(*SESSION_KEY).agg(_first_row("base_date", "screen_name", "market").alias("f")).select(
        *SESSION_KEY,
        F.col("f.base_date").alias("base_date"),
        F.col("f.screen_name").alias("screen_name"),
        F.col("f.market").alias("market"),
    )


def entry_screen_counts(first_rows: DataFrame, screen_name: str) -> DataFrame:
    """Per day, sessions whose first screen is exactly ``screen_name``."""
    return (
        first_rows.filter(F.col("screen_name") == screen_name)
        .groupBy("base_date")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )


def session_entry_screens(screens: DataFrame, screen_name: str) -> DataFrame:
    """Per day, sessions that start on ``screen_name``; days without any are absent."""
    return entry_screen_counts(session_first_rows(screens), screen_name)


def session_entry_screen_mix(screens: DataFrame) -> DataFrame:
    """Per day and entry screen, the number of sessions starting there."""
    return (
        session_first_rows(screens)
        .groupBy("base_date", "screen_name")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )


def session_summary(screens: DataFrame) -> DataFrame:
    """One row per session: market and screen of its first row, span, screens and users."""
    return screens.groupBy(*SESSION_KEY).agg(
        _first_row("market", "screen_name").alias("f"),
        F.min("ingested_at").alias("started_at"),
        F.max("ingested_at").alias("ended_at"),
        F.count_distinct("seq").alias("screens"),
        F.count_distinct("user_id").alias("users"),
    ).select(
        *SESSION_KEY,
        F.col("f.market").alias("market"),
        "started_at",
        "ended_at",
        "screens",
        "users",
        F.col("f.screen_name").alias("entry_screen"),
    )


def _non_arbitrage(screens: DataFrame) -> DataFrame:
    return screens.filter(F.col("is_arbitrage_traffic") == F.lit(False))


def daily_active_users(screens: DataFrame) -> DataFrame:
    """Distinct user-else-installation per market and day, without arbitrage traffic."""
    return (
        _non_arbitrage(screens)
        .groupBy("market", "base_date")
        .agg(F.count_distinct(F.coalesce("user_id", "installation_id")).alias("users"))
    )


def daily_active_users_approx(screens: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated daily active users from a mergeable HLL sketch per market and day.

    The DataSketches HLL sketch keeps small sets exactly and has a relative
    error of about 1.04/sqrt(2^lg_k) (0.8% for 14) on large ones, in at most
    2^lg_k half-bytes per group; daily sketches can be merged into weeks or
    months with ``hll_union_agg`` without rescanning.
    """
    return (
        _non_arbitrage(screens)
        .groupBy("market", "base_date")
        .agg(F.hll_sketch_agg(F.coalesce("user_id", "installation_id"), lg_k).alias("_sketch"))
        .select("market", "base_date", F.hll_sketch_estimate("_sketch").cast("double").alias("users"))
    )


def late_screen_views(screens: DataFrame) -> DataFrame:
    """Per event day: rows, rows ingested on a later day, and the largest delay in days."""
    delay = F.datediff(F.to_date("ingested_at"), F.col("base_date"))
    return screens.groupBy("base_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > 0).alias("late_rows"),
        F.coalesce(F.max(F.greatest(delay, F.lit(0))), F.lit(0)).cast("int").alias("max_delay_days"),
    )


def signup_retention(signups: DataFrame, screens: DataFrame) -> DataFrame:
    """How many users of each sign-up month were active in that month and in the ones after.

    A user belongs to the month of the earliest known sign-up and is active in a
    month with a screen view under the same id. Months are given as their last day; ``signed_up`` counts the whole
    cohort. Both sides are one row per user (and month) before they meet.
    """
    cohort = (
        signups.filter(F.col("distinct_id").isNotNull() & F.col("created_at").isNotNull())
        .groupBy(F.col("distinct_id").alias("user_id"))
        .agg(month_end(F.min("created_at")).alias("signup_month"))
    )
    active = screens.select("user_id", month_end(F.col("base_date")).alias("active_month")).distinct()
    counts = (
        cohort.join(active, "user_id")
        .filter(F.col("active_month") >= F.col("signup_month"))
        .groupBy("signup_month", "active_month")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    sizes = cohort.groupBy("signup_month").agg(F.count(F.lit(1)).alias("signed_up"))
    return counts.join(sizes, "signup_month").select("signup_month", "active_month", "signed_up", "active_users")


def rolling_active_users(screens: DataFrame, windows: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """Distinct users active in the days up to each calendar day, per market and, with market NULL, for all markets.

    Counts the same rows as ``daily_active_users``. An active day keeps its user in an n-day window for n days or until
    the next active day takes over; so each day adds one user and takes one off later, and running sums over
    the days give exact distinct counts without looking at a user once per window day. No task sorts more than one user's days.
    """
    user = F.coalesce("user_id", "installation_id")
    days = (
        screens.filter((F.col("is_arbitrage_traffic") == F.lit(False)) & user.isNotNull())
        .select(F.explode(F.array("market", F.lit(None))).alias("market"), user.alias("user"), F.col("base_date").alias("day"))
        .distinct()
        .withColumn("next", F.lead("day").over(Window.partitionBy("market", "user").orderBy("day")))
    )
    names = [f"users_{n}d" for n in windows]
    gone = {name: F.least(F.date_add("day", n), F.col("next")) for n, name in zip(windows, names, strict=True)}
    events = {"came": F.col("day"), **gone}
    steps = F.array(*[F.struct(day.alias("at"), F.lit(event).alias("event")) for event, day in events.items()])
    changes = (
        days.select("market", F.inline(steps))
        .groupBy("market", "at")
        .agg(*[(F.count_if(F.col("event") == "came") - F.count_if(F.col("event") == name)).alias(name) for name in names])
    )
    calendar = days.groupBy("market").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = calendar.select("market", F.explode(F.sequence("first", "last")).alias("day"))
    matched = calendar["market"].eqNullSafe(changes["market"]) & (calendar["day"] == changes["at"])
    so_far = Window.partitionBy("market").orderBy("day")
    return calendar.join(changes, matched, "left").select(
        calendar["market"], "day", *[F.coalesce(name, F.lit(0)).alias(name) for name in names]
    ).select("market", "day", *[F.sum(name).over(so_far).alias(name) for name in names])
