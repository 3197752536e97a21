"""Streaming sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coursepulse.schemas import ACCESS_LOG

FILES_PER_TRIGGER = 1000


def access_log_stream(spark: SparkSession, path: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Access-log rows as they land in ``path`` (Parquet files with the access-log schema).

    Files are taken oldest first, ``files_per_trigger`` per micro-batch.
    """
    return (
        spark.readStream.schema(ACCESS_LOG)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", "false")
        .parquet(path)
    )
