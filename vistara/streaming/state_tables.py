"""Exactly-once result tables for streaming queries without a transactional table format.

A micro-batch writes its rows to ``<root>/batch_id=<n>/attempt=<id>``, a new
folder for every attempt, and readers take only the newest attempt of each
batch. Spark re-runs a batch with the same id and the same input after a
failure, so a replay supersedes the earlier attempt instead of adding rows
twice, and the checkpointed offsets make a restarted query resume after the
last committed batch. Nothing written earlier is removed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vistara.sources.sinks import latest_version_rows, new_version_id


def batch_writer(root: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to its own folder under ``root``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"{root.rstrip('/')}/batch_id={batch_id}/attempt={new_version_id()}"
        batch.write.mode("errorifexists").parquet(folder)

    return write


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """Rows of the newest attempt of every batch written by ``batch_writer``, with their ``batch_id``."""
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    full = T.StructType(list(schema.fields) + [T.StructField("attempt", T.StringType())])
    df = spark.read.schema(full).option("basePath", root).parquet(f"{root.rstrip('/')}/batch_id=*/attempt=*")
    return latest_version_rows(df, ["batch_id"], "attempt").drop("attempt")


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything that has landed, then stop."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
