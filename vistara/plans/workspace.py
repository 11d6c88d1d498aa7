"""Where jobs keep their own tables, checkpoints and models.

Everything goes under the folder the session names in
``spark.checkpoint.dir``, which on a cluster is shared storage every executor
reaches. Each run takes a fresh sub-folder, so runs never collide.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = current.rsplit("/", 1)[0]
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str, folder: str | None = None) -> str:
    """``folder`` if one is given, so that a job goes on where it stopped there, else a new one."""
    return folder or f"{shared_root(spark)}/vistara/{job}/{uuid.uuid4().hex}"
