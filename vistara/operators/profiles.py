"""The user profile table and the checks made on it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Consent flags carried into the profile table (the sixth, hightouch, is not).
PROFILE_CONSENT_FLAGS = (
    "amazon_audiences",
    "google_ads_audiences",
    "google_enhanced_audiences",
    "meta_custom_audiences",
    "braze",
)

# Channels whose audience sizes are reported.
AUDIENCE_CHANNELS = PROFILE_CONSENT_FLAGS


def profile_members(
    factsheet: DataFrame, hashes: DataFrame, consent: DataFrame, *, id_prefix: str, counting_rule: str
) -> DataFrame:
    """Who has a profile: prefixed users with factsheet totals, a non-empty e-mail hash and a consent record.

    One row per (user, e-mail hash) with the totals of one counting rule and the consent flags.
    """
    prefixed = F.col("user_id").startswith(id_prefix)
    facts = (
        factsheet.filter((F.col("take_seconds_rule") == counting_rule) & prefixed)
        .select("user_id", "total_video_views", "total_watchtime_sec")
        .distinct()
    )
    h = hashes.filter(prefixed & (F.length("email_hash") > 0)).select("user_id", "email_hash")
    c = consent.filter(prefixed).select("user_id", *PROFILE_CONSENT_FLAGS)
    return facts.join(h, "user_id").join(c, "user_id")


def user_profiles(
    factsheet: DataFrame,
    hashes: DataFrame,
    consent: DataFrame,
    active: DataFrame,
    new_users: DataFrame,
    engagement: DataFrame,
    *,
    id_prefix: str,
    counting_rule: str,
) -> DataFrame:
    """One row per (user, e-mail hash) of prefixed users with a factsheet, a hash and a consent record.

    Factsheet totals of one counting rule are inner-joined to the non-empty
    e-mail hashes and the latest consent, then active days, the new-user flag
    and the window metrics are left-joined. Consent flags are carried, not
    enforced: a user who refused everything stays in the table. A user with
    two hashes has two rows.

    Every side is one row per user (or per user and hash), so removing
    repeated factsheet rows up front leaves the join result free of repeats;
    the prefix filter is applied to every side so each input shrinks before
    its shuffle on user_id, and all joins share that one partitioning.
    """
    prefixed = F.col("user_id").startswith(id_prefix)
    a = active.filter(prefixed)
    n = new_users.filter(prefixed)
    e = engagement.filter(prefixed)
    members = profile_members(factsheet, hashes, consent, id_prefix=id_prefix, counting_rule=counting_rule)
    joined = members.join(a, "user_id", "left").join(n, "user_id", "left").join(e, "user_id", "left")
    metric_cols = [x for x in e.columns if x != "user_id"]
    first = ["user_id", "email_hash", "total_video_views", "total_watchtime_sec"]
    activity = [x for x in a.columns if x != "user_id"] + [x for x in n.columns if x != "user_id"]
    return joined.select(*first, *activity, *metric_cols, *PROFILE_CONSENT_FLAGS)


def profile_key_check(profiles: DataFrame, key: str = "user_id") -> DataFrame:
    """Row count beside the distinct key count; equal exactly when the table is unique per key."""
    return profiles.agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_distinct(key).alias("distinct_users")
    )


def profile_duplicate_users(profiles: DataFrame) -> DataFrame:
    """Users with more than one profile row, with their row and hash counts."""
    return (
        profiles.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("profile_rows"), F.count_distinct("email_hash").alias("email_hashes"))
        .filter(F.col("profile_rows") > 1)
    )


def audience_sizes(profiles: DataFrame, channels: tuple[str, ...] = AUDIENCE_CHANNELS) -> DataFrame:
    """Per channel, distinct users who allow it, refuse it or leave it unset.

    The profile is unpivoted to (channel, user, flag) and made distinct, so
    each user counts once per value; the per-channel counts are plain
    conditional counts that combine map-side.
    """
    stacked = profiles.select(
        "user_id",
        F.explode(
            F.array(*[F.struct(F.lit(ch).alias("channel"), F.col(ch).alias("flag")) for ch in channels])
        ).alias("p"),
    ).select("user_id", "p.channel", "p.flag")
    distinct = stacked.filter(F.col("user_id").isNotNull()).distinct()
    counts = distinct.groupBy("channel").agg(
        F.count_if(F.col("flag")).alias("allowed"),
        F.count_if(~F.col("flag")).alias("refused"),
        F.count_if(F.col("flag").isNull()).alias("unknown"),
    )
    # A channel without users still has a row.
    every = profiles.sparkSession.createDataFrame([(ch,) for ch in channels], "channel string")
    sizes = [F.coalesce(c, F.lit(0)).alias(c) for c in ("allowed", "refused", "unknown")]
    return every.join(counts, "channel", "left").select("channel", *sizes)


def profile_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Users added, removed, changed or the same between two builds of the profile table.

    Rows are compared as multisets over every column, NULL equal to NULL.
    """
    builds = old.withColumn("_side", F.lit(0)).unionByName(new.withColumn("_side", F.lit(1)))
    return _changes(builds)


def profile_changes_between(wide: DataFrame, dates: Sequence[str]) -> DataFrame:
    """As ``profile_changes``, for one table that holds the columns of both builds side by side.

    Columns that depend on the reference date end in one of the two suffixes
    ``dates``, old and new; the others are the same in both builds. Each row is
    split in two only after all its joins, so the inputs are read once.
    """
    old, _ = dates
    dated = [c.removesuffix(old) for c in wide.columns if c.endswith(old)]
    shared = [c for c in wide.columns if not c.endswith(tuple(dates))]
    sides = [F.struct(F.lit(i).alias("_side"), *[F.col(f"{c}{x}").alias(c) for c in dated]) for i, x in enumerate(dates)]
    return _changes(wide.select(*shared, F.inline(F.array(*sides))))


def _changes(builds: DataFrame) -> DataFrame:
    """Compare the rows with ``_side`` 0 to those with 1.

    One aggregate over all columns counts every distinct row on each side; a
    user with any row whose two counts differ has changed. A second, per-user
    aggregate over those counts gives the row totals.
    """
    side = F.col("_side")
    per_row = builds.groupBy(*[F.col(f"`{c}`") for c in builds.columns if c != "_side"]).agg(
        F.count_if(side == 0).alias("_old"), F.count_if(side == 1).alias("_new")
    )
    per_user = per_row.groupBy("user_id").agg(
        F.sum("_old").alias("old_rows"),
        F.sum("_new").alias("new_rows"),
        F.max((F.col("_old") != F.col("_new")).cast("int")).alias("_differs"),
    )
    old_rows = F.col("old_rows").cast("bigint")
    new_rows = F.col("new_rows").cast("bigint")
    status = (
        F.when(old_rows == 0, F.lit("added"))
        .when(new_rows == 0, F.lit("removed"))
        .when(F.col("_differs") == 1, F.lit("changed"))
        .otherwise(F.lit("same"))
    )
    return per_user.select("user_id", status.alias("status"), old_rows.alias("old_rows"), new_rows.alias("new_rows"))
