"""Reading source tables and keeping intermediate ones."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vistara.plans.workspace import run_folder


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the session's shared storage and read it back.

    This cuts the lineage: whatever uses the result later re-reads files that
    every executor can reach instead of computing it again.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(
    df: DataFrame, function: Callable[..., pa.RecordBatch], schema: str | StructType, setup: Callable[[], Any] | None = None
) -> DataFrame:
    """Apply a function from one Arrow batch to another over all of ``df``.

    What ``setup`` returns, such as an index or a cache, is made once per task
    and passed to the function with every batch.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = (setup(),) if setup else ()
        for batch in batches:
            if batch.num_rows:
                yield function(batch, *own)

    return df.mapInArrow(run, schema)


def utf8(column: pa.Array) -> list[bytes | None]:
    """The strings of a column as UTF-8 bytes, which are faster to split and hash than text."""
    return column.cast(pa.binary()).to_pylist()
