"""Table sinks: create-as, partitioned loads and safe snapshot refresh.

Sinks only add files. A rerun or a rebuild writes a new version next to the
old ones, and readers pick the newest committed one, so a failure never
leaves a table missing or half replaced and nothing written earlier is
deleted; removing old versions is left to the storage's retention policy.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def create_table_as(df: DataFrame, path: str) -> None:
    """Store a query result as a new Parquet table; fail if one already exists there."""
    df.write.mode("errorifexists").parquet(path)


def new_version_id() -> str:
    """A version id that sorts by creation time (UTC timestamp, then a random suffix)."""
    return dt.datetime.now(dt.UTC).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def latest_version_rows(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Rows of ``df`` whose ``version_col`` is the newest one for their ``keys``.

    The (key, newest version) list has one row per key value, such as one
    per day, and is broadcast after a size check; filters on the keys and
    version then prune whole partition folders.
    """
    from vistara.operators.joins import bounded_broadcast

    newest = df.groupBy(*keys).agg(F.max(version_col).alias(version_col))
    return df.join(bounded_broadcast(newest), [*keys, version_col], "left_semi").select(*df.columns)


LOAD_SCHEMA = "load_key string, load_id string"


def append_partition_load(df: DataFrame, path: str, partition_col: str, load_key: str) -> str:
    """Add ``df`` to a table partitioned by ``partition_col``, as the load named ``load_key``.

    The rows are written first; the load counts only once a commit row naming
    it has been appended, so one that stopped half way is never served.
    Loading again under the same key replaces that load and no other: late
    rows loaded under a new key join the earlier rows of their day.
    """
    load_id = new_version_id()
    root = path.rstrip("/")
    df.withColumn("load_id", F.lit(load_id)).write.mode("append").partitionBy("load_id", partition_col).parquet(f"{root}/rows")
    commit = df.sparkSession.createDataFrame([(load_key, load_id)], LOAD_SCHEMA)
    commit.coalesce(1).write.mode("append").parquet(f"{root}/loads")
    return load_id


def read_partition_loads(
    spark: SparkSession, path: str, schema: T.StructType, except_key: str | None = None
) -> DataFrame:
    """All rows of the committed loads at ``path``, but for those loaded as ``except_key``; no rows before the first load."""
    root = path.rstrip("/")
    if not path_exists(spark, f"{root}/loads/_SUCCESS"):
        return spark.createDataFrame([], schema)
    loads = spark.read.schema(LOAD_SCHEMA).parquet(f"{root}/loads")
    newest = loads.groupBy("load_key").agg(F.max("load_id").alias("load_id"))
    if except_key is not None:
        newest = newest.filter(F.col("load_key") != except_key)
    full = T.StructType([*schema.fields, T.StructField("load_id", T.StringType())])
    rows = spark.read.schema(full).parquet(f"{root}/rows")
    return rows.join(newest.select("load_id"), "load_id", "left_semi").select(*schema.names)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever store ``path`` names."""
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(file)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly under ``path``; none if it does not exist."""
    if not path_exists(spark, path):
        return []
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    return [status.getPath().getName() for status in found]


POINTER_SCHEMA = "version string, path string, published_at timestamp_ntz"


def publish_snapshot(
    spark: SparkSession, df: DataFrame, root: str, check: Callable[[DataFrame], None] | None = None
) -> str:
    """Rebuild a snapshot table without a window in which it is missing or half written.

    The new version is written to its own folder, read back and checked, and
    only then is a pointer row naming it appended under ``<root>/_pointers``.
    Readers follow the newest pointer, so a failed build or check leaves the
    previous version in force; no earlier version is removed.
    """
    version = new_version_id()
    path = f"{root.rstrip('/')}/version={version}"
    df.write.mode("errorifexists").parquet(path)
    if check is not None:
        check(spark.read.parquet(path))
    pointer = spark.createDataFrame(
        [(version, path, dt.datetime.now(dt.UTC).replace(tzinfo=None))], POINTER_SCHEMA
    )
    pointer.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/_pointers")
    return path


def read_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The version of a snapshot table that the newest pointer names."""
    pointers = spark.read.schema(POINTER_SCHEMA).parquet(f"{root.rstrip('/')}/_pointers")
    path = pointers.orderBy(F.col("version").desc()).first()["path"]
    return spark.read.parquet(path)
