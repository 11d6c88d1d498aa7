"""Current state per key, kept as a few segments that merge with each other.

Each micro-batch adds one small segment. Once ``fan`` segments of a level have gathered, they
are merged into one of the next level, so a row is rewritten only when its level fills up: after n batches
about log(n) times, whatever the number of keys. Readers merge what is left, at most ``fan`` - 1
segments per level.

After every batch a manifest lists the segments in force. A batch starts from the manifest of the batches before it, so
one that Spark runs again after a failure supersedes its first attempt instead of counting twice. Nothing is
overwritten or removed; segments that no late manifest names are left to the storage's retention policy.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vistara.sources.sinks import child_names, new_version_id, path_exists

# Manifests per folder, so that finding the newest one never lists them all.
FOLDER_BATCHES = 1000


@dataclass(frozen=True)
class MergedTable:
    """A table under ``root`` whose rows ``merge`` brings down to one per key, in any order and grouping."""

    root: str
    schema: StructType | str
    merge: Callable[[DataFrame], DataFrame]
    fan: int = 8

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Add a micro-batch, merging the levels that it fills up."""
        spark = rows.sparkSession
        segments = [*self.segments(spark, before=batch_id), (0, self._write(self.merge(rows)))]
        while full := [level for level, n in Counter(level for level, _ in segments).items() if n >= self.fan]:
            level = min(full)
            merged = self.merge(self._read(spark, [name for own, name in segments if own == level]))
            segments = [s for s in segments if s[0] != level] + [(level + 1, self._write(merged))]
        manifest = spark.createDataFrame(segments, "level int, name string")
        manifest.coalesce(1).write.parquet(f"{self._folder(batch_id)}/{batch_id:012d}-{new_version_id()}")

    def read(self, spark: SparkSession) -> DataFrame:
        """One row per key, as of the last finished batch; no rows before the first."""
        return self.merge(self._read(spark, [name for _, name in self.segments(spark)]))

    def segments(self, spark: SparkSession, before: int | None = None) -> list[tuple[int, str]]:
        """Level and name of the segments in force, after the last batch or after those before ``before``."""
        root = f"{self.root}/manifests"
        for folder in sorted(child_names(spark, root), reverse=True):
            for name in sorted(child_names(spark, f"{root}/{folder}"), reverse=True):
                if (before is None or int(name.partition("-")[0]) < before) and path_exists(spark, f"{root}/{folder}/{name}/_SUCCESS"):
                    rows = spark.read.schema("level int, name string").parquet(f"{root}/{folder}/{name}").collect()
                    return [(r.level, r.name) for r in rows]
        return []

    def _folder(self, batch_id: int) -> str:
        return f"{self.root}/manifests/{batch_id // FOLDER_BATCHES:09d}"

    def _write(self, rows: DataFrame) -> str:
        name = new_version_id()
        rows.write.parquet(f"{self.root}/segments/{name}")
        return name

    def _read(self, spark: SparkSession, names: list[str]) -> DataFrame:
        if not names:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*[f"{self.root}/segments/{name}" for name in names])
