"""Streaming jobs over landed Parquet files.

Each job reads a folder (or glob) of Parquet files as a stream with a
declared schema, keeps its state in a checkpoint under ``work_root``, and
writes exactly-once result tables there. With ``available_now=True`` a run
processes everything that has landed and stops, so the same code serves a
scheduled catch-up run and a continuously running query; a rerun after a
stop resumes from the checkpoint without losing or repeating rows.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vistara.operators.consent import LATEST_CONSENT_COLUMNS, bad_consent_messages, good_consent_messages, usable_messages
from vistara.operators.engagement import (
    WindowSpec,
    daily_view_partials,
    enrich_views_with_flags,
    value_columns,
    view_values,
    window_metrics,
)
from vistara.operators.sessions import SESSION_KEY, entry_screen_counts
from vistara.sources.messages import parse_consent_messages
from vistara.sources.sinks import path_exists
from vistara.sources.tables import TABLE_SCHEMAS
from vistara.streaming.merged_tables import MergedTable
from vistara.streaming.state_tables import batch_writer, read_batches, run_until_caught_up


def landed_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read landed Parquet files of a source table as a stream with its declared schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _start(df_writer, work_root: str, name: str, available_now: bool):
    w = df_writer.option("checkpointLocation", f"{work_root}/{name}/_checkpoint")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


# Consent ingestion


def _new_offsets(batch: DataFrame, batch_id: int, roots: list[str]) -> DataFrame:
    """Rows of ``batch`` whose log offset no earlier batch stored under ``roots``, each offset once."""
    rows = batch.dropDuplicates(["seq"])
    low, high = batch.agg(F.min("seq"), F.max("seq")).first()
    for root in roots:
        if path_exists(batch.sparkSession, root):
            stored = batch.sparkSession.read.schema("seq bigint, batch_id bigint").parquet(root)
            stored = stored.filter((F.col("batch_id") < batch_id) & (F.col("seq").between(low, high) | F.col("seq").isNull()))
            stored = stored.select(F.col("seq").alias("_stored"))
            rows = rows.join(stored, F.col("seq").eqNullSafe(F.col("_stored")), "left_anti")
    return rows


def ingest_consent_log(
    spark: SparkSession, source: str, work_root: str, *, available_now: bool = True, max_files_per_trigger: int | None = None
):
    """Stream the consent log into a typed table and a quarantine table, each log offset once.

    Re-delivered messages share their log offset. Each batch leaves out the
    offsets that earlier batches stored, looked up in its own range of offsets.
    """
    stream = landed_stream(spark, source, "consent_log", max_files_per_trigger)
    typed_root, bad_root = f"{work_root}/consent_typed", f"{work_root}/consent_quarantine"

    def write(batch: DataFrame, batch_id: int) -> None:
        new = _new_offsets(batch, batch_id, [typed_root, bad_root]).persist()
        parsed = parse_consent_messages(new)
        batch_writer(typed_root)(good_consent_messages(parsed), batch_id)
        batch_writer(bad_root)(bad_consent_messages(new, parsed), batch_id)
        new.unpersist()

    query = _start(stream.writeStream.foreachBatch(write), work_root, "consent_ingest", available_now)
    if available_now:
        run_until_caught_up(query)
    return query


TYPED_CONSENT_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("ingestion_time", T.TimestampNTZType()),
        T.StructField("device_platform", T.StringType()),
        T.StructField("url", T.StringType()),
    ]
    + [T.StructField(f, T.BooleanType()) for f in LATEST_CONSENT_COLUMNS[1:7]]
    + [T.StructField("batch_id", T.LongType())]
)

QUARANTINE_SCHEMA = "seq bigint, record_content string, reason string, batch_id bigint"


def typed_consent_table(spark: SparkSession, work_root: str) -> DataFrame:
    return read_batches(spark, f"{work_root}/consent_typed", TYPED_CONSENT_SCHEMA).drop("batch_id")


def consent_quarantine_table(spark: SparkSession, work_root: str) -> DataFrame:
    return read_batches(spark, f"{work_root}/consent_quarantine", QUARANTINE_SCHEMA).drop("batch_id")


# Current consent state


def newest_consents(messages: DataFrame) -> DataFrame:
    """Each user's newest message by ingestion time, ties to the larger log offset."""
    payload = F.struct(*LATEST_CONSENT_COLUMNS[1:], "ingestion_time", "seq")
    newest = messages.groupBy("user_id").agg(F.max_by(payload, F.struct("ingestion_time", "seq")).alias("s"))
    return newest.select("user_id", "s.*")


def track_latest_consent(
    spark: SparkSession,
    source: str,
    work_root: str,
    after: dt.date | str,
    exclude_url: str,
    *,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Keep each user's newest usable consent message current and published.

    A batch writes about as much as it holds, however many users there are. A late
    message older than the held one never replaces it.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        consent_state(work_root).add(usable_messages(parse_consent_messages(batch), after, exclude_url), batch_id)

    stream = landed_stream(spark, source, "consent_log", max_files_per_trigger)
    query = _start(stream.writeStream.foreachBatch(write), work_root, "consent_state", available_now)
    if available_now:
        run_until_caught_up(query)
    return query


CONSENT_STATE_SCHEMA = T.StructType(
    [T.StructField("user_id", T.StringType())]
    + [T.StructField(f, T.BooleanType()) for f in LATEST_CONSENT_COLUMNS[1:7]]
    + [
        T.StructField("ingestion_date", T.DateType()),
        T.StructField("device_platform", T.StringType()),
        T.StructField("ingestion_time", T.TimestampNTZType()),
        T.StructField("seq", T.LongType()),
    ]
)


def consent_state(work_root: str) -> MergedTable:
    return MergedTable(f"{work_root}/current_consent", CONSENT_STATE_SCHEMA, newest_consents)


def published_consent_state(spark: SparkSession, work_root: str) -> DataFrame:
    """The current state per user, as of the last finished batch."""
    return consent_state(work_root).read(spark).select(*LATEST_CONSENT_COLUMNS)


# Session entry screens


def session_firsts(screens: DataFrame) -> DataFrame:
    """Each session's first row by ingestion time, ties to the smaller log offset; repeated rows change nothing."""
    payload = F.struct("base_date", "screen_name", "market", "ingested_at", "seq")
    first = screens.groupBy(*SESSION_KEY).agg(F.min_by(payload, F.struct("ingested_at", "seq")).alias("s"))
    return first.select(*SESSION_KEY, "s.*")


def track_session_entries(
    spark: SparkSession, source: str, work_root: str, *, available_now: bool = True, max_files_per_trigger: int | None = None
):
    """Keep each session's first row current as screen views land, late and repeated rows included."""
    stream = landed_stream(spark, source, "screen_views", max_files_per_trigger)
    query = _start(stream.writeStream.foreachBatch(session_state(work_root).add), work_root, "session_entries", available_now)
    if available_now:
        run_until_caught_up(query)
    return query


SESSION_FIRST_SCHEMA = (
    "installation_id string, session_id string, base_date date, screen_name string, market string, "
    "ingested_at timestamp_ntz, seq bigint"
)


def session_state(work_root: str) -> MergedTable:
    return MergedTable(f"{work_root}/session_first_rows", SESSION_FIRST_SCHEMA, session_firsts)


def current_session_first_rows(spark: SparkSession, work_root: str) -> DataFrame:
    return session_state(work_root).read(spark)


def streamed_entry_screens(spark: SparkSession, work_root: str, screen_name: str) -> DataFrame:
    """Daily sessions entering on ``screen_name`` from the streamed session state."""
    return entry_screen_counts(current_session_first_rows(spark, work_root), screen_name)


# Trailing-window viewing metrics


def track_view_partials(
    spark: SparkSession,
    source: str,
    work_root: str,
    asset_genres: DataFrame,
    highlights: DataFrame,
    after: dt.date | str,
    spec: WindowSpec = WindowSpec(),
    *,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Add up the window metrics' values per (user, playback, day) as segments land, however late.

    The catalogue tables join each batch as broadcast dimensions. Windows are
    applied when the sums are read, so one table serves any reference date.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        enriched = enrich_views_with_flags(batch, asset_genres, highlights, after)
        view_sums(work_root, spec).add(view_values(enriched, spec), batch_id)

    stream = landed_stream(spark, source, "video_views", max_files_per_trigger)
    query = _start(stream.writeStream.foreachBatch(write), work_root, "view_partials", available_now)
    if available_now:
        run_until_caught_up(query)
    return query


def view_partials_schema(spec: WindowSpec = WindowSpec()) -> T.StructType:
    sums = ", ".join(f"{c} bigint" for c in value_columns(spec))
    return T.StructType.fromDDL(f"user_id string, entitlement_id string, base_date date, {sums}")


def view_sums(work_root: str, spec: WindowSpec = WindowSpec()) -> MergedTable:
    return MergedTable(f"{work_root}/view_day_partials", view_partials_schema(spec), partial(daily_view_partials, spec=spec))


def current_view_partials(spark: SparkSession, work_root: str, spec: WindowSpec = WindowSpec()) -> DataFrame:
    return view_sums(work_root, spec).read(spark)


def streamed_window_metrics(
    spark: SparkSession, work_root: str, as_of: dt.date | str | None, spec: WindowSpec = WindowSpec()
) -> DataFrame:
    """Trailing-window metrics for ``as_of`` from the streamed sums per day."""
    return window_metrics(current_view_partials(spark, work_root, spec), as_of, spec)
