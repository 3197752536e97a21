"""Write and read the clean log and reject tables.

The clean log is Parquet partitioned by ``day``. It is written without a
shuffle: lines arrive roughly in day order, so each task holds few days, and
Spark's partitioned writer sorts each task's rows by day locally. A shuffle
on the day would move the whole log only to change file sizes, and would send
every row of a day to the same few tasks.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.schemas import CLEAN_COLUMNS, CLEAN_LOG, REJECTS

NUMBERED_CLEAN_LOG = "file STRING, line_no BIGINT, " + ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in CLEAN_LOG)

NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
"""How Spark names the partition of null and empty values."""

DAY_SHAPE = re.compile(r"\d{4}-\d{2}-\d{2}")


def check_day(day: str) -> str:
    """``day`` if it is a ``yyyy-MM-dd`` text; it becomes part of a path, so nothing else passes."""
    if not isinstance(day, str) or not DAY_SHAPE.fullmatch(day):
        raise ValueError(f"not a yyyy-MM-dd day: {day!r}")
    return day


def write_clean_log(clean: DataFrame, path: str) -> None:
    """Replace the whole clean table at ``path`` with ``clean`` (partitioned by day)."""
    clean.select(*CLEAN_COLUMNS).write.mode("overwrite").partitionBy("day").parquet(path)


def replace_clean_day(clean_day: DataFrame, path: str, day: str) -> None:
    """Replace partition ``day`` of the clean table at ``path``; other days stay as they are.

    The partition folder is overwritten directly, so a day with no rows is
    cleared as well (a dynamic partition overwrite would leave it untouched).
    """
    check_day(day)
    clean_day.select(*[c for c in CLEAN_COLUMNS if c != "day"]).write.mode("overwrite").parquet(
        f"{path}/day={day}"
    )


def read_clean_log(spark: SparkSession, path: str) -> DataFrame:
    """The clean table at ``path``, ``day`` kept as text, columns in their fixed order.

    An empty ``day`` is stored as a null partition value and read back as empty.
    """
    return _with_days(spark.read.schema(CLEAN_LOG).parquet(path)).select(*CLEAN_COLUMNS)


def read_numbered_clean_log(spark: SparkSession, path: str) -> DataFrame:
    """A clean table that also says each row's ``file`` and ``line_no``."""
    rows = spark.read.schema(NUMBERED_CLEAN_LOG).parquet(path)
    return _with_days(rows).select("file", "line_no", *CLEAN_COLUMNS)


def _with_days(rows: DataFrame) -> DataFrame:
    return rows.withColumn("day", F.coalesce("day", F.lit("")))


def write_rejects(rejects: DataFrame, path: str) -> None:
    """Replace the rejects at ``path`` (partitioned by reason)."""
    rejects.select("line", "reason").write.mode("overwrite").partitionBy("reason").parquet(path)


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REJECTS).parquet(path)


def erase_rows(rows: DataFrame, gone: Column, path: str, by: list[str]) -> None:
    """Remove the rows for which ``gone`` holds from the table at ``path``, of which ``rows`` are all rows.

    Only partitions (columns ``by``) that hold such a row are written again. New files take the
    old ones' place once all are written. ``gone`` must be true or false for every row.
    """
    name = F.concat_ws("/", *[F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit(NO_VALUE))) for c in by])
    held = rows.groupBy(name.alias("name")).agg(F.bool_or(gone).alias("hit"), F.bool_and(gone).alias("whole")).where("hit").collect()
    partly = [r.name for r in held if not r.whole]
    if partly:
        rows.where(name.isin(partly) & ~gone).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)
    for r in held:
        if r.whole:
            rows.limit(0).drop(*by).write.mode("overwrite").parquet(f"{path}/{r.name}")
