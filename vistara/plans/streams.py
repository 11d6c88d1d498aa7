"""Streaming and loading jobs over the source tables in one folder.

Each streaming job runs its query over everything that has landed
(``availableNow``) and returns the resulting table. Given the same ``folder``
again, a job goes on where it stopped; without one it starts anew under the
session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vistara.operators.catalog import highlight_keys
from vistara.plans.params import DEFAULT, AudienceParams
from vistara.plans.workspace import run_folder
from vistara.sources.sinks import append_partition_load, read_partition_loads
from vistara.sources.tables import TABLE_SCHEMAS, read_table, table_path
from vistara.streaming import jobs


def landed_files(tables_dir: str, name: str) -> str:
    """A path pattern that matches a table's Parquet data, one file or a folder of files."""
    return table_path(tables_dir, name) + "*"


def consent_log_ingest_job(spark: SparkSession, tables_dir: str, *, folder: str | None = None) -> DataFrame:
    """Typed consent messages, each log offset once, after streaming the whole log."""
    work = run_folder(spark, "consent_log_ingest", folder)
    jobs.ingest_consent_log(spark, landed_files(tables_dir, "consent_log"), work)
    return jobs.typed_consent_table(spark, work)


def consent_latest_stream_job(spark: SparkSession, tables_dir: str, p: AudienceParams = DEFAULT, *, folder: str | None = None) -> DataFrame:
    """The published current consent state after streaming the whole log."""
    work = run_folder(spark, "consent_latest_stream", folder)
    jobs.track_latest_consent(
        spark, landed_files(tables_dir, "consent_log"), work, p.consent_floor, p.excluded_consent_url
    )
    return jobs.published_consent_state(spark, work)


def entry_screens_stream_job(spark: SparkSession, tables_dir: str, p: AudienceParams = DEFAULT, *, folder: str | None = None) -> DataFrame:
    """Daily sessions entering on the entry screen, from the streamed session state."""
    work = run_folder(spark, "entry_screens_stream", folder)
    jobs.track_session_entries(spark, landed_files(tables_dir, "screen_views"), work)
    return jobs.streamed_entry_screens(spark, work, p.entry_screen)


def engagement_windows_stream_job(spark: SparkSession, tables_dir: str, p: AudienceParams = DEFAULT, *, folder: str | None = None) -> DataFrame:
    """Trailing-window metrics from the streamed per-day state."""
    work = run_folder(spark, "engagement_windows_stream", folder)
    jobs.track_view_partials(
        spark,
        landed_files(tables_dir, "video_views"),
        work,
        read_table(spark, tables_dir, "asset_genres"),
        highlight_keys(read_table(spark, tables_dir, "assets"), p.highlight_patterns),
        p.view_floor,
        p.windows,
    )
    return jobs.streamed_window_metrics(spark, work, p.as_of, p.windows)


def load_video_views(spark: SparkSession, views: DataFrame, target: str, load_key: str = "all") -> DataFrame:
    """Load view segments into a day-partitioned table; a rerun under the same key replaces that load.

    Range partitioning on (day, user) gives each task a contiguous slice of
    days, so a day becomes few files, and a very large day is split across
    tasks instead of landing in one.
    """
    laid_out = views.repartitionByRange("base_date", "user_id")
    append_partition_load(laid_out, target, "base_date", load_key)
    return read_partition_loads(spark, target, TABLE_SCHEMAS["video_views"])


def video_views_load_job(spark: SparkSession, tables_dir: str, *, folder: str | None = None) -> DataFrame:
    """Raw view segments loaded into a day-partitioned table and read back."""
    target = run_folder(spark, "video_views_load", folder) + "/video_views"
    return load_video_views(spark, read_table(spark, tables_dir, "video_views"), target)


def load_screen_views(spark: SparkSession, screens: DataFrame, target: str, load_key: str = "all") -> DataFrame:
    """Add the screen views that are not stored yet to a day-partitioned table, each log offset once.

    Offsets that other loads hold are left out, and a rerun under the same key
    replaces that load. Rows sharing an offset are copies of one ingested row, so they share
    their day: range partitioning on (day, offset) puts copies in one task,
    where they are removed without a second shuffle.
    """
    stored = read_partition_loads(spark, target, TABLE_SCHEMAS["screen_views"], except_key=load_key)
    new = screens.join(stored.select("seq"), "seq", "left_anti").select(*screens.columns)
    laid_out = new.repartitionByRange("base_date", "seq").dropDuplicates(["base_date", "seq"])
    append_partition_load(laid_out, target, "base_date", load_key)
    return read_partition_loads(spark, target, TABLE_SCHEMAS["screen_views"])


def screen_views_load_job(spark: SparkSession, tables_dir: str, *, folder: str | None = None) -> DataFrame:
    """Screen views loaded once per offset into a day-partitioned table and read back."""
    target = run_folder(spark, "screen_views_load", folder) + "/screen_views"
    return load_screen_views(spark, read_table(spark, tables_dir, "screen_views"), target)
