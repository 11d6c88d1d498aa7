"""Batch jobs over the source tables in one folder.

Each job takes a SparkSession and the folder holding the source tables and
returns its result as a lazy DataFrame. Little runs before the caller acts on
it: small counts that decide whether a dimension is broadcast, and the rounds of jobs
that need several passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vistara.operators import audiences, catalog, consent, engagement, identity, profiles, quality, related, sessions, views
from vistara.plans.params import DEFAULT, AudienceParams
from vistara.plans.workspace import run_folder, shared_root
from vistara.sources.messages import parse_consent_messages
from vistara.sources.sinks import create_table_as, publish_snapshot
from vistara.sources.tables import SOURCE_TABLES, read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# Catalogue


def highlight_keys_job(spark: SparkSession, tables_dir: str, p: AudienceParams = DEFAULT) -> DataFrame:
    """Highlight-show assets keyed by media id, else guide id."""
    return catalog.highlight_keys(_t(spark, tables_dir, "assets"), p.highlight_patterns)


def highlight_key_duplicates_job(spark: SparkSession, tables_dir: str, p: AudienceParams = DEFAULT) -> DataFrame:
    """Highlight keys on several assets; each copy multiplies matching view counts."""
    return catalog.highlight_key_duplicates(highlight_keys_job(spark, tables_dir, p))


def genre_lists_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted, comma-separated genre list per asset."""
    return catalog.genre_lists(_t(spark, tables_dir, "asset_genres"))


# Consent


def _consent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_consent_messages(_t(spark, tables_dir, "consent_log"))


def latest_consent_job(spark: SparkSession, tables_dir: str, p: AudienceParams = DEFAULT) -> DataFrame:
    """Each user's newest usable consent message after the floor."""
    return consent.latest_consent(_consent(spark, tables_dir), p.consent_floor, p.excluded_consent_url)


def recent_consents_job(spark: SparkSession, tables_dir: str, p: AudienceParams = DEFAULT) -> DataFrame:
    """Every consent message from TV devices in the last week."""
    return consent.recent_consents(
        _consent(spark, tables_dir), p.as_of, p.recent_consent_days, p.recent_consent_platform
    )


def consent_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user validity periods of each consent state."""
    return consent.consent_history(_consent(spark, tables_dir))


def consent_change_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose consent changed, per day and flag."""
    return consent.consent_change_counts(consent_history_job(spark, tables_dir))


def consent_bad_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consent messages set aside as unusable, with the reason."""
    log = _t(spark, tables_dir, "consent_log")
    return consent.bad_consent_messages(log, parse_consent_messages(log))


def email_hashes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (account id, stored e-mail hash) pairs."""
    return consent.email_hashes(_t(spark, tables_dir, "user_records"))


# Engagement and profiles


def new_user_flags_job(spark: SparkSession, tables_dir: str, p: AudienceParams = DEFAULT) -> DataFrame:
    """Users who signed up in the trailing 14 days."""
    return engagement.new_user_flags(_t(spark, tables_dir, "account_created"), p.as_of, p.new_user_days)


def active_days_job(spark: SparkSession, tables_dir: str, p: AudienceParams = DEFAULT) -> DataFrame:
    """Distinct days with a screen view in the trailing 14 days, per user."""
    return engagement.active_days(_t(spark, tables_dir, "screen_views"), p.as_of, p.active_days_window)


def _enriched_with_flags(spark: SparkSession, tables_dir: str, p: AudienceParams) -> DataFrame:
    return engagement.enrich_views_with_flags(
        _t(spark, tables_dir, "video_views"),
        _t(spark, tables_dir, "asset_genres"),
        highlight_keys_job(spark, tables_dir, p),
        p.view_floor,
    )


def enrich_views_job(spark: SparkSession, tables_dir: str, p: AudienceParams = DEFAULT) -> DataFrame:
    """Views after the floor with genre list and highlight weight."""
    return engagement.enrich_views(
        _t(spark, tables_dir, "video_views"),
        _t(spark, tables_dir, "asset_genres"),
        highlight_keys_job(spark, tables_dir, p),
        p.view_floor,
    )


def engagement_windows_job(spark: SparkSession, tables_dir: str, p: AudienceParams = DEFAULT) -> DataFrame:
    """Twelve viewing metrics per user for each trailing window."""
    return engagement.engagement_windows(_enriched_with_flags(spark, tables_dir, p), p.as_of, p.windows)


def user_profile_refresh_job(
    spark: SparkSession, tables_dir: str, p: AudienceParams = DEFAULT, screens: DataFrame | None = None
) -> DataFrame:
    """The 70-column user profile table for the reference date; ``screens`` replaces the folder's screen views."""
    screens = _t(spark, tables_dir, "screen_views") if screens is None else screens
    return _profiles(spark, tables_dir, p, p.as_of, screens)


def _profiles(
    spark: SparkSession, tables_dir: str, p: AudienceParams, as_of: engagement.Dates, screens: DataFrame
) -> DataFrame:
    return profiles.user_profiles(
        _t(spark, tables_dir, "user_factsheet"),
        email_hashes_job(spark, tables_dir),
        latest_consent_job(spark, tables_dir, p),
        engagement.active_days(screens, as_of, p.active_days_window),
        engagement.new_user_flags(_t(spark, tables_dir, "account_created"), as_of, p.new_user_days),
        engagement.engagement_windows(_enriched_with_flags(spark, tables_dir, p), as_of, p.windows),
        id_prefix=p.id_prefix,
        counting_rule=p.counting_rule,
    )


def profile_key_check_job(spark: SparkSession, tables_dir: str, p: AudienceParams = DEFAULT) -> DataFrame:
    """Profile rows beside distinct profile users."""
    return profiles.profile_key_check(user_profile_refresh_job(spark, tables_dir, p))


def profile_duplicate_users_job(spark: SparkSession, tables_dir: str, p: AudienceParams = DEFAULT) -> DataFrame:
    """Users with more than one profile row."""
    return profiles.profile_duplicate_users(user_profile_refresh_job(spark, tables_dir, p))


def audience_sizes_job(spark: SparkSession, tables_dir: str, p: AudienceParams = DEFAULT) -> DataFrame:
    """Profile users who allow, refuse or leave unset each channel."""
    return profiles.audience_sizes(user_profile_refresh_job(spark, tables_dir, p))


def profile_refresh_diff_job(spark: SparkSession, tables_dir: str, p: AudienceParams = DEFAULT) -> DataFrame:
    """Users added, removed or changed between the previous and the current profile build."""
    dates = {"_old": p.previous_as_of, "_new": p.as_of}
    both = _profiles(spark, tables_dir, p, dates, _t(spark, tables_dir, "screen_views"))
    return profiles.profile_changes_between(both, list(dates))


# Audiences


def heavy_viewers_job(spark: SparkSession, tables_dir: str, p: AudienceParams = DEFAULT) -> DataFrame:
    """Prefixed users with at least four hours on TV devices in the last week."""
    return audiences.heavy_viewers(
        _t(spark, tables_dir, "video_views"),
        p.as_of,
        days=p.heavy_viewer_days,
        platform=p.heavy_viewer_platform,
        id_prefix=p.id_prefix,
        min_seconds=p.heavy_viewer_seconds,
    )


def audience_check_job(spark: SparkSession, tables_dir: str, p: AudienceParams = DEFAULT) -> DataFrame:
    """Heavy viewers with their recent consent messages and profiles that allow the channel."""
    return audiences.audience_check(
        heavy_viewers_job(spark, tables_dir, p),
        recent_consents_job(spark, tables_dir, p),
        user_profile_refresh_job(spark, tables_dir, p),
        p.audience_channel,
    )


def _members(spark: SparkSession, tables_dir: str, p: AudienceParams) -> DataFrame:
    """The (user, e-mail hash) pairs of the profile table with their consent flags, without the viewing metrics."""
    return profiles.profile_members(
        _t(spark, tables_dir, "user_factsheet"),
        email_hashes_job(spark, tables_dir),
        latest_consent_job(spark, tables_dir, p),
        id_prefix=p.id_prefix,
        counting_rule=p.counting_rule,
    )


def audience_sync_job(spark: SparkSession, tables_dir: str, p: AudienceParams = DEFAULT) -> DataFrame:
    """Hashed e-mails to add to or remove from each channel since the last sync."""
    dates = {"old": p.previous_as_of, "new": p.as_of}
    states = consent.consent_as_of(_consent(spark, tables_dir), p.consent_floor, p.excluded_consent_url, dates)
    return audiences.audience_changes(_members(spark, tables_dir, p), states, profiles.AUDIENCE_CHANNELS, *dates)


def show_audience_reach_job(spark: SparkSession, tables_dir: str, p: AudienceParams = DEFAULT) -> DataFrame:
    """Viewers of each highlight show and how many of them each channel may address."""
    return audiences.show_reach(
        _t(spark, tables_dir, "video_views"),
        highlight_keys_job(spark, tables_dir, p),
        _members(spark, tables_dir, p),
        profiles.AUDIENCE_CHANNELS,
        p.view_floor,
    )


def show_audience_overlap_job(
    spark: SparkSession, tables_dir: str, p: AudienceParams = DEFAULT, *, folder: str | None = None
) -> DataFrame:
    """Estimated overlap of the addressable audiences of every two highlight shows, per month and channel.

    The audiences are stored once as sketches under ``folder``, where other combinations can be read from them.
    """
    path = f"{run_folder(spark, 'audience_sketches', folder)}/sketches"
    sketches = audiences.audience_sketches(
        _t(spark, tables_dir, "video_views"),
        highlight_keys_job(spark, tables_dir, p),
        latest_consent_job(spark, tables_dir, p),
        profiles.AUDIENCE_CHANNELS,
        p.view_floor,
    )
    create_table_as(sketches, path)
    return audiences.audience_overlaps(spark.read.schema(sketches.schema).parquet(path))


def ads_by_consent_job(spark: SparkSession, tables_dir: str, p: AudienceParams = DEFAULT) -> DataFrame:
    """Views, watch time and ads per day and channel, by the consent in force on that day."""
    return consent.views_by_consent(
        _t(spark, tables_dir, "video_views"), _consent(spark, tables_dir), p.view_floor, p.excluded_consent_url, profiles.AUDIENCE_CHANNELS
    )


# Identity


def device_user_map_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged-in (user, device) pairs with first-seen time."""
    return identity.device_user_map(_t(spark, tables_dir, "tracker_views"))


def stitch_identity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracker events with a resolved identity."""
    tracker = _t(spark, tables_dir, "tracker_views")
    return identity.stitch_identity(tracker, identity.device_user_map(tracker))


def monthly_users_resolved_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly users per market by tracker id and by resolved identity."""
    tracker = _t(spark, tables_dir, "tracker_views")
    return identity.monthly_users_resolved(tracker, identity.device_user_map(tracker))


def monthly_users_baseline_job(spark: SparkSession, tables_dir: str, p: AudienceParams = DEFAULT) -> DataFrame:
    """Monthly users per market in the warehouse screen model."""
    return identity.monthly_users_baseline(_t(spark, tables_dir, "screen_views"), p.baseline_floor)


def identity_report_job(spark: SparkSession, tables_dir: str, p: AudienceParams = DEFAULT) -> DataFrame:
    """Monthly users before and after resolution beside the warehouse count."""
    return identity.identity_report(
        monthly_users_resolved_job(spark, tables_dir), monthly_users_baseline_job(spark, tables_dir, p)
    )


def identity_report_first_seen_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly resolved users when anonymous events take the device's first user."""
    tracker = _t(spark, tables_dir, "tracker_views")
    return identity.monthly_users_first_seen(tracker, identity.device_user_map(tracker))


def monthly_users_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated monthly users before and after resolution."""
    tracker = _t(spark, tables_dir, "tracker_views")
    return identity.monthly_users_approx(tracker, identity.device_user_map(tracker))


def resolved_user_total_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All people in the tracker export."""
    return identity.resolved_user_total(_t(spark, tables_dir, "tracker_views"))


def single_user_installations_job(spark: SparkSession, tables_dir: str, p: AudienceParams = DEFAULT) -> DataFrame:
    """Installations with exactly one logged-in user since the floor."""
    return identity.single_user_installations(_t(spark, tables_dir, "screen_views"), p.single_user_floor)


def installation_buckets_job(spark: SparkSession, tables_dir: str, p: AudienceParams = DEFAULT) -> DataFrame:
    """Installations bucketed by number of logged-in users."""
    return identity.installation_buckets(_t(spark, tables_dir, "screen_views"), p.bucket_floor)


def shared_devices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracker devices used by more than one logged-in user."""
    return identity.shared_devices(_t(spark, tables_dir, "tracker_views"))


def identity_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person clusters of users linked through shared devices, over any number of hops."""
    shared_root(spark)
    return identity.identity_components(_t(spark, tables_dir, "tracker_views"))


def person_id_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person ids that vanish month by month, with the ids that replace them."""
    shared_root(spark)
    return identity.person_id_changes(_t(spark, tables_dir, "tracker_views"))


# Sessions and activity


def session_entry_screens_job(spark: SparkSession, tables_dir: str, p: AudienceParams = DEFAULT) -> DataFrame:
    """Per day, sessions whose first screen is the entry screen."""
    return sessions.session_entry_screens(_t(spark, tables_dir, "screen_views"), p.entry_screen)


def session_entry_screen_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, sessions by the screen they start on."""
    return sessions.session_entry_screen_mix(_t(spark, tables_dir, "screen_views"))


def session_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per app session."""
    return sessions.session_summary(_t(spark, tables_dir, "screen_views"))


def daily_active_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily active users per market without arbitrage traffic."""
    return sessions.daily_active_users(_t(spark, tables_dir, "screen_views"))


def daily_active_users_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated daily active users per market."""
    return sessions.daily_active_users_approx(_t(spark, tables_dir, "screen_views"))


def rolling_active_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users active on each day and in the 7 and 30 days up to it."""
    return sessions.rolling_active_users(_t(spark, tables_dir, "screen_views"))


def signup_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users of each sign-up month who are still active in the months after."""
    return sessions.signup_retention(_t(spark, tables_dir, "account_created"), _t(spark, tables_dir, "screen_views"))


def late_screen_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event day, screen views ingested later and the largest delay."""
    return sessions.late_screen_views(_t(spark, tables_dir, "screen_views"))


# Views


def playback_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per playback, user and asset."""
    return views.playback_rollup(_t(spark, tables_dir, "video_views"))


def owner_daily_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily views, playbacks, watch time and ads per content owner."""
    return views.owner_daily_totals(_t(spark, tables_dir, "video_views"))


def views_factsheet_reconcile_job(spark: SparkSession, tables_dir: str, p: AudienceParams = DEFAULT) -> DataFrame:
    """Factsheet totals beside totals recomputed from raw views, per user."""
    return views.views_factsheet_reconcile(
        _t(spark, tables_dir, "user_factsheet"), _t(spark, tables_dir, "video_views"), p.counting_rule
    )


def also_watched_job(spark: SparkSession, tables_dir: str, p: AudienceParams = DEFAULT) -> DataFrame:
    """The assets whose viewers overlap most with those of each asset."""
    shared_root(spark)
    return related.related_assets(_t(spark, tables_dir, "video_views"), p.related_assets)


def watch_time_percentiles_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate duration percentiles per device platform."""
    return views.watch_time_percentiles_approx(_t(spark, tables_dir, "video_views"))


# Table quality


def table_preview_job(spark: SparkSession, tables_dir: str, p: AudienceParams = DEFAULT) -> DataFrame:
    """A preview of the view table under its own column names."""
    return quality.table_preview(_t(spark, tables_dir, "video_views"), p.preview_rows)


def table_describe_job(spark: SparkSession, tables_dir: str, p: AudienceParams = DEFAULT) -> DataFrame:
    """Exact numeric summary of the view table's numeric columns."""
    shared_root(spark)
    return quality.table_describe(_t(spark, tables_dir, "video_views"), p.describe_columns)


def table_describe_approx_job(spark: SparkSession, tables_dir: str, p: AudienceParams = DEFAULT) -> DataFrame:
    """Numeric summary with approximate quartiles."""
    return quality.table_describe_approx(_t(spark, tables_dir, "video_views"), p.describe_columns)


def table_null_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, NULLs and distinct values of every column of every source table."""
    return quality.table_null_counts({n: _t(spark, tables_dir, n) for n in SOURCE_TABLES})


def duplicate_rows_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeated rows in every source table."""
    return quality.duplicate_rows_report({n: _t(spark, tables_dir, n) for n in SOURCE_TABLES})


# Scheduled refresh


def require_unique_users(profiles_table: DataFrame) -> None:
    """Fail when the profile table holds a user more than once (users with two e-mail hashes)."""
    row = profiles.profile_key_check(profiles_table).first()
    if row["total_rows"] != row["distinct_users"]:
        raise ValueError(f"profile table is not unique per user: {row['total_rows']} rows, {row['distinct_users']} users")


def require_rows(profiles_table: DataFrame) -> None:
    """Fail when a rebuilt profile table is empty, which means an input was missing."""
    if profiles_table.isEmpty():
        raise ValueError("rebuilt profile table is empty")


def publish_user_profiles(
    spark: SparkSession,
    tables_dir: str,
    table_root: str,
    p: AudienceParams = DEFAULT,
    *,
    fail_on_repeated_users: bool = False,
) -> str:
    """Rebuild the profile table and publish it as the new current version.

    The previous version stays current unless the new one is written, read
    back and passes its checks: it must not be empty and, when asked, must
    hold each user once. Returns the path of the published version.
    """

    def check(table: DataFrame) -> None:
        require_rows(table)
        if fail_on_repeated_users:
            require_unique_users(table)

    return publish_snapshot(spark, user_profile_refresh_job(spark, tables_dir, p), table_root, check=check)
