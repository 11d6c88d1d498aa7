"""Audiences: heavy viewers, the cross-check, changes to send to channels, and reach per show."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vistara.functions.columns import as_of_date, day_floor, month_end
from vistara.operators.joins import bounded_broadcast


def heavy_viewers(
    views: DataFrame,
    as_of: dt.date | str | None,
    *,
    days: int,
    platform: str,
    id_prefix: str,
    min_seconds: int,
) -> DataFrame:
    """Prefixed users who watched at least ``min_seconds`` on one platform in the last ``days`` days.

    The window is strict (dates after as_of - days) with no upper bound; the
    platform is compared case-sensitively and repeated rows count each time.
    """
    return (
        views.filter(
            (F.col("device_platform") == platform)
            & F.col("user_id").startswith(id_prefix)
            & (F.col("base_date") > F.date_sub(as_of_date(as_of), days))
        )
        .groupBy("user_id")
        .agg(F.sum("total_duration_sec").alias("duration"))
        .filter(F.col("duration") >= min_seconds)
    )


def audience_check(viewers: DataFrame, consents: DataFrame, profiles: DataFrame, channel: str) -> DataFrame:
    """Heavy viewers beside their recent consent messages and their profile rows.

    Keeps profiles that allow ``channel``; message columns are prefixed
    ``event_`` so the single ``user_id`` is unambiguous. Message user ids are
    matched as stored, so a space-padded id finds no profile. Distinct rows;
    the log offset is left out, so messages that say the same give one row.
    """
    consents = consents.drop("seq")
    msg = consents.select(
        "user_id", *[F.col(c).alias(f"event_{c}") for c in consents.columns if c != "user_id"]
    )
    prof = profiles.filter(F.col(channel) == F.lit(True))
    prof = prof.select("user_id", *[F.col(c).alias(f"profile_{c}") for c in prof.columns if c != "user_id"])
    return viewers.join(msg, "user_id").join(prof, "user_id").distinct()


def audience_changes(members: DataFrame, states: DataFrame, channels: Sequence[str], old: str, new: str) -> DataFrame:
    """What to send to each advertising channel so that its audience follows the users' consent.

    ``members`` holds the (user_id, email_hash) pairs that may be addressed, ``states`` a struct of consent flags per
    user for each of the dates ``old`` and ``new``. A pair is in a channel's audience while the flag is TRUE; FALSE, NULL and no
    message at all keep it out. Returns one row per channel and pair that joins ('add') or leaves ('remove').
    """
    inside = {x: {ch: F.coalesce(F.col(x)[ch], F.lit(False)) for ch in channels} for x in (old, new)}
    changes = [
        F.when(inside[old][ch] != inside[new][ch], F.struct(F.lit(ch).alias("channel"), F.when(inside[new][ch], "add").otherwise("remove").alias("action")))
        for ch in channels
    ]
    # Only users with a change go into the join.
    changed = states.select("user_id", F.array_compact(F.array(*changes)).alias("changes")).filter(F.size("changes") > 0)
    return (
        members.select("user_id", "email_hash")
        .distinct()
        .join(changed, "user_id")
        .select("user_id", "email_hash", F.inline("changes"))
        .select("channel", "user_id", "email_hash", "action")
    )


def show_viewers(views: DataFrame, keys: DataFrame, after: dt.date | str, *kept: Column) -> DataFrame:
    """Distinct (user_id, show_title, and any ``kept`` columns of the view) for the views after a floor.

    A view belongs to every title that has its media id or its guide id among its ``keys``. Titles are gathered
    per key first (a part of the catalogue, broadcast after a size check), so views are matched without being multiplied by repeated keys.
    """
    titles = bounded_broadcast(keys.filter(F.col("key").isNotNull()).groupBy("key").agg(F.collect_set("show_title").alias("titles")))
    seen = views.filter((F.col("base_date") > day_floor(after)) & F.col("user_id").isNotNull()).select("user_id", "media_id", "epg_id", *kept)
    extra = [c for c in seen.columns if c not in ("user_id", "media_id", "epg_id")]
    for column in ("media_id", "epg_id"):
        seen = seen.join(titles.select(F.col("key").alias(column), F.col("titles").alias(f"_by_{column}")), column, "left")
    none = F.array().cast("array<string>")
    matched = F.array_union(F.coalesce("_by_media_id", none), F.coalesce("_by_epg_id", none))
    return seen.select("user_id", *extra, F.explode(matched).alias("show_title")).distinct()


def show_reach(views: DataFrame, keys: DataFrame, members: DataFrame, channels: Sequence[str], after: dt.date | str) -> DataFrame:
    """Per show title and channel: how many users watched the show, and how many of them the channel may address.

    A user counts once per title however many views, keys and e-mail hashes there are.
    """
    allowed = members.groupBy("user_id").agg(*[F.bool_or(ch).alias(ch) for ch in channels])
    counts = show_viewers(views, keys, after).join(allowed, "user_id", "left").groupBy("show_title").agg(
        F.count(F.lit(1)).alias("viewers"), *[F.count_if(ch).alias(ch) for ch in channels]
    )
    return counts.unpivot(["show_title", "viewers"], list(channels), "channel", "reachable").select("show_title", "channel", "viewers", "reachable")


def audience_sketches(
    views: DataFrame, keys: DataFrame, consents: DataFrame, channels: Sequence[str], after: dt.date | str, lg_k: int = 14
) -> DataFrame:
    """A set sketch of each show's monthly viewers whom a channel may address: month, channel, show_title, sketch.

    ``consents`` holds each user's newest flags. Sketches have a fixed size whatever the audience, and can be united, intersected
    and subtracted later without reading the views again. Below 2^``lg_k`` users they are exact, above it the standard error is about 0.8% at 14.
    """
    month = month_end(F.col("base_date")).alias("month")
    viewers = show_viewers(views, keys, after, month).join(consents.select("user_id", *channels), "user_id")
    sketches = viewers.groupBy("month", "show_title").agg(*[F.theta_sketch_agg(F.when(F.col(ch), F.col("user_id")), lg_k).alias(ch) for ch in channels])
    by_channel = F.array(*[F.struct(F.lit(ch).alias("channel"), F.col(ch).alias("sketch")) for ch in channels])
    return (
        sketches.select("month", "show_title", F.inline(by_channel))
        .filter(F.theta_sketch_estimate("sketch") > 0)
        .select("month", "channel", "show_title", "sketch")
    )


def audience_overlaps(sketches: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated sizes of the audiences of every two shows with one in the same month and channel, of their overlap and of their union."""
    a, b = (
        sketches.select("month", "channel", F.col("show_title").alias(f"title_{x}"), F.col("sketch").alias(f"sketch_{x}")) for x in "ab"
    )
    pairs = a.join(b, ["month", "channel"]).filter(F.col("title_a") < F.col("title_b"))
    sizes = {
        "audience_a": F.col("sketch_a"),
        "audience_b": F.col("sketch_b"),
        "in_both": F.theta_intersection("sketch_a", "sketch_b"),
        "in_either": F.theta_union("sketch_a", "sketch_b", lg_k),
    }
    return pairs.select("month", "channel", "title_a", "title_b", *[F.theta_sketch_estimate(s).cast("double").alias(n) for n, s in sizes.items()])
