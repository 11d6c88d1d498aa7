"""Typed views of the JSON message tables (consent changes, account records).

Each message is parsed once with a declared struct: keys are case-sensitive,
text that is not a JSON object yields NULL fields, and a flag is read only
from a JSON boolean (a quoted "true" is not a flag).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vistara.functions.columns import parse_zoneless_time

# The six advertising and messaging consent flags carried by a consent message.
CONSENT_FLAGS: tuple[str, ...] = (
    "amazon_audiences",
    "google_ads_audiences",
    "google_enhanced_audiences",
    "meta_custom_audiences",
    "braze",
    "hightouch",
)

CONSENT_MESSAGE = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("ingestion_time", T.StringType()),
        T.StructField("device_platform", T.StringType()),
        T.StructField("url", T.StringType()),
    ]
    + [T.StructField(f, T.BooleanType()) for f in CONSENT_FLAGS]
)

ACCOUNT_RECORD = T.StructType(
    [
        T.StructField("account_id", T.StringType()),
        T.StructField("account", T.StructType([T.StructField("email_hash", T.StringType())])),
    ]
)


def is_json_object(text: Column) -> Column:
    """True when the text is one well-formed JSON object and nothing else."""
    return F.json_object_keys(text).isNotNull() & _only_object(text, T.StructType()).isNotNull()


def _only_object(text: Column, schema: T.StructType) -> Column:
    """The JSON object that makes up the whole text; NULL if anything else stands beside it.

    Read as an array of one: on its own, text after an object would be ignored.
    """
    objects = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schema))
    return F.when(F.size(objects) == 1, objects[0])


def parse_consent_messages(log: DataFrame) -> DataFrame:
    """Consent log rows as typed columns.

    Output: seq, record_content, raw_user_id (as stored), user_id (trimmed of
    surrounding spaces), ingestion_time (TIMESTAMP_NTZ, NULL when unreadable),
    ingestion_date, device_platform, url and the six flags.
    """
    msg = _only_object(F.col("record_content"), CONSENT_MESSAGE)
    parsed = log.select("seq", "record_content", msg.alias("m"))
    return parsed.select(
        "seq",
        "record_content",
        F.col("m.user_id").alias("raw_user_id"),
        F.trim(F.col("m.user_id")).alias("user_id"),
        parse_zoneless_time(F.col("m.ingestion_time")).alias("ingestion_time"),
        F.col("m.device_platform").alias("device_platform"),
        F.col("m.url").alias("url"),
        *[F.col(f"m.{f}").alias(f) for f in CONSENT_FLAGS],
    ).withColumn("ingestion_date", F.to_date("ingestion_time"))


def parse_account_records(records: DataFrame) -> DataFrame:
    """Account record versions as (user_id trimmed, email_hash as stored)."""
    rec = _only_object(F.col("record_content"), ACCOUNT_RECORD)
    return records.select(rec.alias("r")).select(
        F.trim(F.col("r.account_id")).alias("user_id"),
        F.col("r.account.email_hash").alias("email_hash"),
    )


def message_field(text: Column, name: str) -> Column:
    """One text field of a JSON message; NULL when the text is no single object, or the field is missing or null."""
    return _only_object(text, T.StructType([T.StructField(name, T.StringType())]))[name]
