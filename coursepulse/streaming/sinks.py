"""An idempotent sink for running aggregates written in update mode.

Each micro-batch's updated rows are written to ``<path>/batch=<id>``,
overwriting that folder. A batch that is replayed after a failure has the same
id and the same rows, so it replaces its own output and nothing is counted
twice. Running counts only grow, so the current value of a key is its
largest value over all batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path}/batch={batch_id}"


class BatchCounts:
    """Each micro-batch's own row counts per key, summed over all batches on reading.

    Needs no state and no watermark, so a row counts however late it arrives.
    """

    def __init__(self, path: str, keys: list[str], count: str):
        self.path = path.rstrip("/")
        self.keys = keys
        self.count = count

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(*self.keys).agg(F.count(F.lit(1)).alias(self.count))
        counts.write.mode("overwrite").parquet(batch_folder(self.path, batch_id))

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path).groupBy(*self.keys).agg(F.sum(self.count).alias(self.count))


class UpdateLog:
    """Per-batch folders of updated aggregate rows, read back as the latest value per key."""

    def __init__(self, path: str, keys: list[str], values: list[str]):
        self.path = path.rstrip("/")
        self.keys = keys
        self.values = values

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.select(*self.keys, *self.values).write.mode("overwrite").parquet(batch_folder(self.path, batch_id))

    def read(self, spark: SparkSession) -> DataFrame:
        """The latest (largest) value of every key over all batches written so far."""
        rows = spark.read.parquet(self.path)
        return rows.groupBy(*self.keys).agg(*[F.max(v).alias(v) for v in self.values])
