"""Consent operators: latest state, history, recent messages, bad records, e-mail hashes."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vistara.functions.columns import as_of_date, day_floor
from vistara.sources.messages import CONSENT_FLAGS, is_json_object, parse_account_records

LATEST_CONSENT_COLUMNS = ("user_id", *CONSENT_FLAGS, "ingestion_date", "device_platform")


def usable_messages(parsed: DataFrame, after: dt.date | str, exclude_url: str) -> DataFrame:
    """Messages that may set a user's state: a user, a time after the floor and an allowed url."""
    return parsed.filter(
        F.col("user_id").isNotNull()
        & (F.col("ingestion_date") > day_floor(after))
        & (F.col("url").isNull() | ~F.col("url").like(exclude_url))
    )


def latest_consent(parsed: DataFrame, after: dt.date | str, exclude_url: str) -> DataFrame:
    """Each user's newest usable consent message.

    Newest is the latest ingestion time, ties to the larger log offset. The
    whole message wins, NULL flags included; an excluded newer message
    leaves an older one in force. ``max_by`` is an aggregate, so Spark
    combines it per partition before the shuffle and a user with millions of
    messages sends one row per map task.
    """
    payload = F.struct(*[F.col(c) for c in LATEST_CONSENT_COLUMNS[1:]])
    order = F.struct("ingestion_time", "seq")
    return (
        usable_messages(parsed, after, exclude_url)
        .groupBy("user_id")
        .agg(F.max_by(payload, order).alias("s"))
        .select("user_id", *[F.col(f"s.{c}").alias(c) for c in LATEST_CONSENT_COLUMNS[1:]])
    )


def consent_as_of(parsed: DataFrame, after: dt.date | str, exclude_url: str, dates: Mapping[str, dt.date]) -> DataFrame:
    """Each user's consent flags as they stood at the end of several dates, from one pass over the log.

    One struct of flags per key of ``dates``: those of the message that ``latest_consent`` would choose had
    the log ended on that date, NULL where the user had sent none by then.
    """
    flags, order = F.struct(*CONSENT_FLAGS), F.struct("ingestion_time", "seq")
    by_date = {name: F.when(F.col("ingestion_date") <= day_floor(day), order) for name, day in dates.items()}
    return (
        usable_messages(parsed, after, exclude_url)
        .groupBy("user_id")
        .agg(*[F.max_by(flags, known).alias(name) for name, known in by_date.items()])
    )


def recent_consents(
    parsed: DataFrame, as_of: dt.date | str | None, days: int, platform: str
) -> DataFrame:
    """Every message from one platform ingested strictly within the last ``days`` days.

    The user id is kept exactly as stored, and re-delivered messages repeat.
    """
    return parsed.filter(
        (F.col("ingestion_date") > F.date_sub(as_of_date(as_of), days)) & (F.col("device_platform") == platform)
    ).select(
        "seq",
        F.col("raw_user_id").alias("user_id"),
        "amazon_audiences",
        "google_enhanced_audiences",
        "meta_custom_audiences",
        "google_ads_audiences",
        "device_platform",
    )


def bad_consent_messages(log: DataFrame, parsed: DataFrame) -> DataFrame:
    """Messages that cannot be used, once per log offset, with the reason.

    'unparseable' when the text is not a JSON object, else 'no_user' when the
    trimmed user id is missing or empty, else 'bad_time' when the time is
    missing or in no accepted form.
    """
    reason = (
        F.when(~F.coalesce(is_json_object(F.col("record_content")), F.lit(False)), F.lit("unparseable"))
        .when(F.col("user_id").isNull() | (F.col("user_id") == ""), F.lit("no_user"))
        .when(F.col("ingestion_time").isNull(), F.lit("bad_time"))
    )
    return (
        parsed.dropDuplicates(["seq"])
        .select("seq", "record_content", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def good_consent_messages(parsed: DataFrame) -> DataFrame:
    """Typed messages that pass every check in ``bad_consent_messages``."""
    ok = (
        F.coalesce(is_json_object(F.col("record_content")), F.lit(False))
        & F.col("user_id").isNotNull()
        & (F.col("user_id") != "")
        & F.col("ingestion_time").isNotNull()
    )
    return parsed.filter(ok).select(
        "seq", "user_id", "ingestion_time", "device_platform", "url", *CONSENT_FLAGS
    )


def consent_history(parsed: DataFrame) -> DataFrame:
    """Validity periods of each user's consent states.

    Each message is valid from its ingestion time until the user's next
    message (ordered by time, then log offset). To keep a user with a huge
    history from landing in one task, the successor is found within each
    (user, hour) group, and the last message of an hour takes the first time
    of the user's next active hour, found on a per-(user, hour) summary that
    holds at most 24 rows per user and day.
    """
    msgs = (
        parsed.filter(F.col("user_id").isNotNull() & F.col("ingestion_time").isNotNull())
        .dropDuplicates(["seq"])
        .withColumn("_hour", F.date_trunc("hour", F.col("ingestion_time")))
    )
    hour_w = Window.partitionBy("user_id", "_hour").orderBy("ingestion_time", "seq")
    within = msgs.withColumn("_next_in_hour", F.lead("ingestion_time").over(hour_w))
    hours = msgs.groupBy("user_id", "_hour").agg(F.min("ingestion_time").alias("_first"))
    user_w = Window.partitionBy("user_id").orderBy("_hour")
    next_hour = hours.select("user_id", "_hour", F.lead("_first").over(user_w).alias("_next_hour_first"))
    joined = within.join(next_hour, ["user_id", "_hour"], "left")
    return joined.select(
        "user_id",
        "seq",
        F.col("ingestion_time").alias("valid_from"),
        F.coalesce("_next_in_hour", "_next_hour_first").alias("valid_to"),
        *CONSENT_FLAGS,
    ).withColumn("is_current", F.col("valid_to").isNull())


def email_hashes(records: DataFrame) -> DataFrame:
    """Distinct (trimmed account id, stored e-mail hash) pairs; hashes are read, never computed."""
    return parse_account_records(records).filter(F.col("email_hash").isNotNull()).distinct()


def consent_change_counts(history: DataFrame) -> DataFrame:
    """Users whose consent changed, per day and flag, from the rows of ``consent_history``.

    A flag changes when it differs from the user's previous message, NULL being
    a value of its own; a first message changes nothing. The previous message
    is looked for within the same hour, and for the first of an hour among the last ones
    of the user's earlier hours, so no task sorts a user's whole history.
    """
    flags = F.struct(*CONSENT_FLAGS)
    order = ["valid_from", "seq"]
    rows = history.withColumn("_hour", F.date_trunc("hour", "valid_from")).withColumn("_flags", flags)
    hours = rows.groupBy("user_id", "_hour").agg(F.max_by("_flags", F.struct(*order)).alias("_last"))
    carried = hours.select(
        "user_id", "_hour", F.lag("_last").over(Window.partitionBy("user_id").orderBy("_hour")).alias("_carried")
    )
    within = F.lag("_flags").over(Window.partitionBy("user_id", "_hour").orderBy(*order))
    compared = rows.withColumn("_within", within).join(carried, ["user_id", "_hour"])
    compared = compared.withColumn("_before", F.coalesce("_within", "_carried")).filter(F.col("_before").isNotNull())
    changed = [F.when(~F.col(f).eqNullSafe(F.col(f"_before.{f}")), F.lit(f)) for f in CONSENT_FLAGS]
    return (
        compared.select("user_id", F.to_date("valid_from").alias("change_date"), F.explode(F.array_compact(F.array(*changed))).alias("flag"))
        .groupBy("change_date", "flag")
        .agg(F.count_distinct("user_id").alias("users"))
    )


def views_by_consent(views: DataFrame, parsed: DataFrame, after: dt.date | str, exclude_url: str, channels: Sequence[str]) -> DataFrame:
    """Views, watch time and ads per day and channel, by the consent that was in force on the day of the view.

    In force is what ``latest_consent`` would give had the log ended with that day: TRUE counts as 'allowed', FALSE
    as 'refused', NULL and no message as 'unknown', as do views without a user.

    Views and messages are first brought down to one row per user and day. Each day then takes over the newest earlier
    state, so the largest sort holds a user's days, however many views or messages there are.
    """
    amounts = ("total_duration_sec", "started_ads_preroll", "started_ads_midroll")
    daily = (
        views.filter(F.col("base_date") > day_floor(after))
        .groupBy("user_id", F.col("base_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("views"), *[F.sum(c).alias(c) for c in amounts])
    )
    flags = F.struct(*channels)
    states = (
        usable_messages(parsed, after, exclude_url)
        .groupBy("user_id", F.col("ingestion_date").alias("day"))
        .agg(F.max_by(F.struct("ingestion_time", "seq", flags.alias("flags")), F.struct("ingestion_time", "seq")).alias("state"))
    )
    known = daily.filter(F.col("user_id").isNotNull()).join(states, ["user_id", "day"], "full")
    so_far = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_force = known.withColumn("flags", F.last("state", ignorenulls=True).over(so_far)["flags"]).filter(F.col("views").isNotNull())
    anonymous = daily.filter(F.col("user_id").isNull())
    by_state = in_force.unionByName(anonymous, allowMissingColumns=True).groupBy("day", "flags").agg(
        F.sum("views").alias("views"), *[F.sum(c).alias(c) for c in amounts]
    )
    per_channel = F.array(*[F.struct(F.lit(ch).alias("channel"), F.col("flags")[ch].alias("flag")) for ch in channels])
    consent = F.when(F.col("flag"), "allowed").when(~F.col("flag"), "refused").otherwise("unknown")
    return (
        by_state.select("day", "views", *amounts, F.inline(per_channel))
        .groupBy(F.col("day").alias("base_date"), "channel", consent.alias("consent"))
        .agg(
            F.sum("views").alias("views"),
            F.sum("total_duration_sec").alias("watch_time_sec"),
            (F.sum("started_ads_preroll") + F.sum("started_ads_midroll")).alias("ads"),
        )
    )
