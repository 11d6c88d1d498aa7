"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped whole to every task. A catalogue
# of a few hundred thousand assets is far below Spark's broadcast limits.
BROADCAST_ROW_LIMIT = 2_000_000
# Largest dimension in bytes of its values, whatever its rows.
BROADCAST_BYTE_LIMIT = 256 * 1024**2


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Mark a dimension for a broadcast join only after checking its size.

    Rows and bytes are measured (one small job over the dimension). Above either
    limit the dimension is returned unchanged and Spark plans a shuffled
    sort-merge join instead, so a dimension that grows never overwhelms the
    driver or the executors.
    """
    size = F.octet_length(F.to_json(F.struct(*[F.col(f"`{c}`") for c in dim.columns])))
    rows, total = dim.agg(F.count(F.lit(1)), F.coalesce(F.sum(size), F.lit(0))).first()
    return F.broadcast(dim) if rows <= max_rows and total <= max_bytes else dim


def salted_left_join(
    left: DataFrame, right: DataFrame, keys: list[str], *, hot_rows: int = 1_000_000, salts: int = 64
) -> DataFrame:
    """Left equi-join that splits keys whose join yields more than ``hot_rows`` rows over ``salts`` tasks or more.

    A key's rows are its left rows times its right rows, so a key with few of either can still
    yield most of the result. A key is split into so many parts that each yields about ``hot_rows``
    rows, at least ``salts``. The list of hot keys is broadcast after a
    size check. Each left row of a hot key gets a salt from a hash of the
    row, so a retried task assigns the same salts, and the right rows of hot
    keys are repeated once per salt. Other keys join with salt 0 exactly as
    an ordinary left join; NULL keys match nothing.
    """
    yielded = F.col("_left_rows") * F.coalesce("_right_rows", F.lit(1))
    hot = (
        left.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_left_rows"))
        .join(right.groupBy(*keys).agg(F.count(F.lit(1)).alias("_right_rows")), keys, "left")
        .filter(yielded > hot_rows)
        .select(*keys, F.greatest(F.lit(salts), F.least("_left_rows", F.ceil(yielded / hot_rows))).alias("_salts"))
    )
    hot = bounded_broadcast(hot)
    parts = F.coalesce("_salts", F.lit(1))
    salted_left = left.join(hot, keys, "left").withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), parts))
    salted_right = right.join(hot, keys, "left").withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1)))
    joined = salted_left.drop("_salts").join(salted_right.drop("_salts"), [*keys, "_salt"], "left")
    return joined.drop("_salt")
