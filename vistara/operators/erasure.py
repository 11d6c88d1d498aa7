"""Removal of users who asked for it."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vistara.operators.joins import bounded_broadcast


def erasure_requests(latest: DataFrame, refused: Sequence[str]) -> DataFrame:
    """Users whose newest consent message refuses every one of the given purposes."""
    return latest.filter(reduce(and_, [F.col(flag) == F.lit(False) for flag in refused])).select("user_id")


def without_users(rows: DataFrame, ids: Sequence[Column], requests: DataFrame) -> DataFrame:
    """Rows none of whose ``ids``, surrounding spaces removed, is a requested user; columns and repeated rows stay as they are.

    Rows without an id stay. The requests are broadcast only if they are few.
    """
    wanted = bounded_broadcast(requests.select(F.col("user_id").alias("_requested")).distinct())
    for user in ids:
        rows = rows.join(wanted, F.trim(user) == F.col("_requested"), "left_anti")
    return rows
