"""Erasure of users from every table that holds their id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vistara.operators.erasure import erasure_requests, without_users
from vistara.plans.batch import latest_consent_job
from vistara.plans.params import DEFAULT, AudienceParams
from vistara.plans.workspace import run_folder, shared_root
from vistara.sources.messages import message_field
from vistara.sources.sinks import publish_snapshot
from vistara.sources.tables import read_table

# The columns that hold a user id, per table.
USER_COLUMNS = {
    "video_views": ("user_id",),
    "screen_views": ("user_id",),
    "tracker_views": ("user_id", "distinct_id"),
    "user_factsheet": ("user_id",),
    "account_created": ("distinct_id",),
}
# The field of the JSON text that holds it, per message table.
USER_FIELDS = {"user_records": "account_id", "consent_log": "user_id"}

REPORT_SCHEMA = "table_name string, rows_before bigint, rows_erased bigint, rows_unreadable bigint, rows_kept bigint"


def erase_users(spark: SparkSession, tables_dir: str, requests: DataFrame, root: str) -> DataFrame:
    """Publish each table under ``root`` without the requested users, and report what was removed.

    The source tables are only read: kept rows become the newest version of ``<root>/<table>``, and messages that name
    no user, which nobody can match with a request, that of ``<root>/unreadable/<table>``. A table that fails half way keeps its last version.
    """
    report = []
    for name in (*USER_COLUMNS, *USER_FIELDS):
        rows, unreadable = read_table(spark, tables_dir, name), 0
        before = rows.count()
        if name in USER_FIELDS:
            user = message_field(F.col("record_content"), USER_FIELDS[name])
            unreadable = _publish(spark, rows.filter(user.isNull()), f"{root}/unreadable/{name}")
            kept = without_users(rows.withColumn("_user", user).filter(F.col("_user").isNotNull()), [F.col("_user")], requests).drop("_user")
        else:
            kept = without_users(rows, [F.col(c) for c in USER_COLUMNS[name]], requests)
        left = _publish(spark, kept, f"{root}/{name}")
        report.append((name, before, before - left - unreadable, unreadable, left))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def _publish(spark: SparkSession, rows: DataFrame, root: str) -> int:
    return spark.read.schema(rows.schema).parquet(publish_snapshot(spark, rows, root)).count()


def user_erasure_job(spark: SparkSession, tables_dir: str, p: AudienceParams = DEFAULT, *, folder: str | None = None) -> DataFrame:
    """Erase the users whose newest consent message refuses both messaging purposes; one report row per table."""
    root = run_folder(spark, "user_erasure", folder)
    shared_root(spark)
    requests = erasure_requests(latest_consent_job(spark, tables_dir, p), p.erasure_flags).checkpoint()
    return erase_users(spark, tables_dir, requests, root)
