"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES = 16 << 20
"""Bytes of an Arrow batch handed to a Python worker, so that very long texts never meet by the thousand."""


def bound_batches(spark: SparkSession, limit: int = BATCH_BYTES) -> None:
    """Limit the bytes of each Arrow batch in this session, unless a smaller limit is set already."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    now = str(spark.conf.get(key)).rstrip("bB")
    if not now.isdigit() or int(now) > limit:
        spark.conf.set(key, str(limit))


def utf8(text: str | Column) -> Column:
    """The text's UTF-8 bytes; a null text counts as empty."""
    return F.coalesce((F.col(text) if isinstance(text, str) else text).cast("string"), F.lit("")).cast("binary")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with ``place``, their number from 0 in ``order`` over the whole table.

    The rows are sorted in ranges, one to a task, and numbered there; the rows of the ranges before are added.
    """
    placed = rows.sort(*order).withColumn("__at", F.monotonically_increasing_id()).checkpoint()
    task = F.shiftright("__at", 33)  # the number counts a task's rows in the lower 33 bits
    sizes = placed.groupBy(task.alias("__task")).agg(F.count("*").alias("__n"))
    before = sizes.selectExpr("__task", "sum(__n) over (order by __task) - __n as __before")  # one row for each task
    return placed.withColumn("__task", task).join(F.broadcast(before), "__task").withColumn(
        "place", F.col("__before") + F.col("__at").bitwiseAND((1 << 33) - 1)).drop("__at", "__task", "__before")
