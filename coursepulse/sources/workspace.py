"""Shared scratch space for jobs that write intermediate or output tables.

The folder comes from the cluster's ``spark.checkpoint.dir`` (set by whoever
owns the session), because it must be visible to every executor and survive the
loss of any one of them. Each call gets a fresh sub-folder, so concurrent runs
never write into each other's tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; an error when it is unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        found = spark.sparkContext.getCheckpointDir()
        root = found.rsplit("/", 1)[0] if found else None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for this run's ``name`` tables."""
    return f"{shared_root(spark)}/coursepulse/{name}-{uuid.uuid4().hex[:12]}"
