"""Header CSV files with inferred column types."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_header_csv(spark: SparkSession, path: str, column_types: Mapping[str, str] | None = None, *, multi_line: bool = False) -> DataFrame:
    """Read UTF-8 CSV with a header line, inferring column types.

    Fields holding a comma or a quote are double-quoted with inner quotes
    doubled; an empty unquoted field is NULL. ``column_types`` declares the
    types of some columns on top of the inferred ones. Inference reads the
    files once more, so for very large inputs pass a full schema instead.
    ``multi_line`` allows line breaks inside quoted fields; each file is then read by one task.
    """
    df = (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("encoding", "UTF-8")
        .csv(path)
    )
    for name, dtype in (column_types or {}).items():
        df = df.withColumn(name, F.col(name).cast(dtype))
    return df


def write_header_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as header CSV that ``read_header_csv`` reads back unchanged."""
    (
        df.write.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", None)
        .option("emptyValue", '""')
        .mode("errorifexists")
        .csv(path)
    )
