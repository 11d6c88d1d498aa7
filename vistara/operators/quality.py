"""Table profiling: previews, numeric summaries, NULL and distinct counts, repeated rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DESCRIBE_COLUMNS = ("column_name", "count", "mean", "stddev", "min", "q1", "median", "q3", "max")


def table_preview(table: DataFrame, n: int) -> DataFrame:
    """Up to ``n`` rows of a table, any of them, under the table's own column names and types."""
    return table.select(*[F.col(f"`{c}`") for c in table.columns]).limit(n)


def _describe(table: DataFrame, columns: Sequence[str], quartiles) -> DataFrame:
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"sd{i}"),
            F.min(x).alias(f"min{i}"),
            quartiles(x).alias(f"q{i}"),
            F.max(x).alias(f"max{i}"),
        ]
    wide = table.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").alias("count"),
                F.col(f"mean{i}").alias("mean"),
                F.col(f"sd{i}").alias("stddev"),
                F.col(f"min{i}").alias("min"),
                F.col(f"q{i}")[0].alias("q1"),
                F.col(f"q{i}")[1].alias("median"),
                F.col(f"q{i}")[2].alias("q3"),
                F.col(f"max{i}").alias("max"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return wide.select(F.inline(rows)).select(*DESCRIBE_COLUMNS)


def exact_quartiles(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact ``q1``, ``median`` and ``q3`` of each column, interpolated linearly at position p·(count−1).

    The rows of each distinct value are counted and the values sorted into
    slices, one per task. The totals of the slices tell which of them hold the
    wanted positions, and only those are searched: no task ever holds all the
    values of a column. The sorted counts are checkpointed, so every step sees
    the same slices. Columns without values are left out.
    """
    value = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns]))
    counts = table.select(value.alias("x")).select("x.*").filter("value IS NOT NULL").groupBy("column_name", "value").count()
    slices = counts.repartitionByRange("column_name", "value").withColumn("slice", F.spark_partition_id()).checkpoint()

    # One row per slice and column, then at most two per quartile and column.
    column = Window.partitionBy("column_name")
    totals = slices.groupBy("column_name", "slice").agg(F.sum("count").alias("total"))
    totals = totals.withColumn("first", F.sum("total").over(column.orderBy("slice")) - F.col("total"))
    totals = totals.withColumn("all", F.sum("total").over(column))
    position = F.array(*[(F.col("all") - 1) * p for p in (0.25, 0.5, 0.75)])
    wanted = totals.select("column_name", "slice", "first", "total", F.posexplode(position).alias("quartile", "position"))
    below = F.floor("position")
    above_share = F.col("position") - below
    ranks = F.array(
        F.struct(below.alias("rank"), (1 - above_share).alias("share")), F.struct((below + 1).alias("rank"), above_share.alias("share"))
    )
    wanted = (
        wanted.select("column_name", "slice", "first", "total", "quartile", F.explode(ranks).alias("r"))
        .select("column_name", "slice", "first", "quartile", "r.rank", "r.share", "total")
        .filter((F.col("share") > 0) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("first") + F.col("total")))
    )
    searched = slices.join(F.broadcast(wanted.select("column_name", "slice").distinct()), ["column_name", "slice"])
    upto = F.sum("count").over(Window.partitionBy("column_name", "slice").orderBy("value"))
    found = (
        searched.withColumn("upto", upto)
        .join(F.broadcast(wanted), ["column_name", "slice"])
        .filter(F.col("rank") - F.col("first") >= F.col("upto") - F.col("count"))
        .filter(F.col("rank") - F.col("first") < F.col("upto"))
    )
    part = F.col("share") * F.col("value")
    return found.groupBy("column_name").agg(
        *[F.sum(F.when(F.col("quartile") == i, part)).alias(q) for i, q in enumerate(("q1", "median", "q3"))]
    )


def table_describe(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per numeric column, over the whole table."""
    moments = _describe(table, columns, lambda x: F.lit(None).cast("array<double>")).drop("q1", "median", "q3")
    return moments.join(F.broadcast(exact_quartiles(table, columns)), "column_name", "left").select(*DESCRIBE_COLUMNS)


def table_describe_approx(table: DataFrame, columns: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """As ``table_describe`` with quartiles from a bounded sketch, for very large tables."""
    return _describe(table, columns, lambda x: F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).cast("array<double>"))


def column_profile(table_name: str, table: DataFrame) -> DataFrame:
    """Rows, NULLs and exact distinct non-NULL values of every column of one table, in one scan."""
    cols = table.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs += [F.count(F.col(f"`{c}`")).alias(f"nn{i}"), F.count_distinct(F.col(f"`{c}`")).alias(f"d{i}")]
    wide = table.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                (F.col("_rows") - F.col(f"nn{i}")).alias("nulls"),
                F.col(f"d{i}").alias("distinct_values"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return wide.select(F.lit(table_name).alias("table_name"), "_rows", F.inline(rows)).select(
        "table_name", "column_name", F.col("_rows").alias("rows"), "nulls", "distinct_values"
    )


def table_null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``column_profile`` of every table, stacked."""
    return reduce(DataFrame.unionByName, [column_profile(n, t) for n, t in tables.items()])


def repeated_rows(table_name: str, table: DataFrame) -> DataFrame:
    """All rows, distinct rows (NULLs equal) and the rows that repeat another, for one table."""
    grouped = table.groupBy(*[F.col(f"`{c}`") for c in table.columns]).agg(F.count(F.lit(1)).alias("_n"))
    return grouped.agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")).select(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.col("distinct_rows").cast("bigint"),
        (F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
    )


def duplicate_rows_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``repeated_rows`` of every table, stacked."""
    return reduce(DataFrame.unionByName, [repeated_rows(n, t) for n, t in tables.items()])
