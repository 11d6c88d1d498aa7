"""Declared schemas and readers for the source tables.

Each table is Parquet under ``<tables_dir>/<name>.parquet`` (a file or a
directory of files). Reading with a declared schema skips footer inference
and lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
_DATE, _TS, _B = T.DateType(), T.TimestampNTZType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TABLE_SCHEMAS: dict[str, T.StructType] = {
    "assets": _schema(("asset_id", _S), ("media_id", _S), ("epg_id", _S), ("show_title", _S)),
    "asset_genres": _schema(("asset_id", _S), ("genre_name", _S)),
    "video_views": _schema(
        ("user_id", _S),
        ("entitlement_id", _S),
        ("total_duration_sec", _L),
        ("content_owner", _S),
        ("media_id", _S),
        ("epg_id", _S),
        ("livestream_type", _S),
        ("started_ads_preroll", _L),
        ("started_ads_midroll", _L),
        ("asset_id", _S),
        ("base_date", _DATE),
        ("device_platform", _S),
    ),
    "consent_log": _schema(("seq", _L), ("record_content", _S)),
    "user_records": _schema(("record_content", _S)),
    "user_factsheet": _schema(
        ("user_id", _S), ("take_seconds_rule", _S), ("total_video_views", _L), ("total_watchtime_sec", _L)
    ),
    "account_created": _schema(("distinct_id", _S), ("created_at", _TS)),
    "screen_views": _schema(
        ("seq", _L),
        ("market", _S),
        ("user_id", _S),
        ("installation_id", _S),
        ("session_id", _S),
        ("ingested_at", _TS),
        ("base_date", _DATE),
        ("screen_name", _S),
        ("is_arbitrage_traffic", _B),
    ),
    "tracker_views": _schema(
        ("market", _S), ("user_id", _S), ("device_id", _S), ("distinct_id", _S), ("event_time", _TS)
    ),
    "passengers": _schema(
        ("row_id", _L),
        ("survived", _I),
        ("travel_class", _I),
        ("full_name", _S),
        ("sex", _S),
        ("age", _D),
        ("siblings_spouses", _I),
        ("parents_children", _I),
        ("ticket", _S),
        ("fare", _D),
        ("cabin", _S),
        ("embarked", _S),
    ),
}

SOURCE_TABLES: tuple[str, ...] = tuple(TABLE_SCHEMAS)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))
