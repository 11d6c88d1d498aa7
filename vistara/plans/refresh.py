"""The scheduled refresh of the user profile table."""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vistara.plans.batch import user_profile_refresh_job
from vistara.plans.params import DEFAULT, AudienceParams
from vistara.plans.streams import load_screen_views
from vistara.plans.workspace import run_folder
from vistara.sources.sinks import path_exists, publish_snapshot, read_snapshot
from vistara.sources.tables import read_table

RUN_SCHEMA = "run_date date, new_screens bigint, stored_screens bigint, total_rows bigint, distinct_users bigint, active_days bigint"


def refresh_profiles(spark: SparkSession, tables_dir: str, root: str, run_date: dt.date, p: AudienceParams = DEFAULT) -> None:
    """One run: store the screen views that have come since, then rebuild and publish the profile table.

    A run that finished is on record and is not repeated. One that stopped is
    done again: its load replaces what it had stored, and readers keep the
    last published profile table until the new one is complete.
    """
    if path_exists(spark, f"{root}/runs/_SUCCESS") and not refresh_runs(spark, root).filter(F.col("run_date") == F.lit(run_date)).isEmpty():
        return
    arrived = read_table(spark, tables_dir, "screen_views").filter(F.to_date("ingested_at") <= F.lit(run_date))
    before = _stored_rows(spark, root, run_date)
    screens = load_screen_views(spark, arrived, f"{root}/screen_views", load_key=run_date.isoformat())
    stored = screens.count()
    publish_snapshot(spark, user_profile_refresh_job(spark, tables_dir, dataclasses.replace(p, as_of=run_date), screens), f"{root}/user_profiles")
    row = read_snapshot(spark, f"{root}/user_profiles").agg(
        F.count(F.lit(1)), F.count_distinct("user_id"), F.sum("active_days_last_14d").cast("bigint")
    )
    result = spark.createDataFrame([(run_date, stored - before, stored, *row.first())], RUN_SCHEMA)
    result.coalesce(1).write.mode("append").parquet(f"{root}/runs")


def _stored_rows(spark: SparkSession, root: str, run_date: dt.date) -> int:
    """Screen views stored by the runs before this one."""
    if not path_exists(spark, f"{root}/runs/_SUCCESS"):
        return 0
    return refresh_runs(spark, root).filter(F.col("run_date") < F.lit(run_date)).agg(F.max("stored_screens")).first()[0] or 0


def refresh_runs(spark: SparkSession, root: str) -> DataFrame:
    """One row per finished run."""
    return spark.read.schema(RUN_SCHEMA).parquet(f"{root}/runs")


def scheduled_profile_refresh_job(
    spark: SparkSession, tables_dir: str, p: AudienceParams = DEFAULT, *, folder: str | None = None
) -> DataFrame:
    """The weekly runs of the refresh one after the other, going on after the last finished run in ``folder``."""
    root = run_folder(spark, "scheduled_profile_refresh", folder)
    for run_date in p.refresh_dates:
        refresh_profiles(spark, tables_dir, root, run_date, p)
    return refresh_runs(spark, root)
