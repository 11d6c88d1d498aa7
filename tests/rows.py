"""Small hand-built tables with the source schemas."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from vistara.sources.tables import TABLE_SCHEMAS

D = dt.date
T = dt.datetime


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    names = TABLE_SCHEMAS[name].names
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], TABLE_SCHEMAS[name])


def view(**kw) -> dict:
    base = {
        "user_id": "DE-1",
        "entitlement_id": "E1",
        "total_duration_sec": 10,
        "content_owner": "OTHER",
        "media_id": None,
        "epg_id": None,
        "livestream_type": None,
        "started_ads_preroll": 0,
        "started_ads_midroll": 0,
        "asset_id": "A1",
        "base_date": D(2024, 9, 10),
        "device_platform": "ott",
    }
    base.update(kw)
    return base
