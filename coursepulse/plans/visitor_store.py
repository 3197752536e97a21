"""Stored sketches of each course's visitors, from which any range of days is answered without the logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.operators.reports import DEFAULT_TYPE, filter_day_type
from coursepulse.plans.visitors import all_clean_rows
from coursepulse.sources.logstore import check_day
from coursepulse.sources.workspace import fresh_folder

SKETCH_BITS = 13
"""2^13 registers: a standard error of 1.2 %, in at most 8 KB for each day and course."""
STORED = "courseId BIGINT, visitors BINARY, day STRING"


def day_sketches(rows: DataFrame) -> DataFrame:
    """``courseId, visitors, day``: a mergeable sketch of the distinct ``ip`` of each day and course."""
    return rows.groupBy("courseId", "day").agg(F.hll_sketch_agg("ip", SKETCH_BITS).alias("visitors")).select("courseId", "visitors", "day")


def write_sketches(rows: DataFrame, path: str) -> None:
    """Store the sketches of all days of ``rows`` (``day, courseId, ip``) in the new folder ``path``."""
    day_sketches(rows).write.partitionBy("day").parquet(path)


def reload_day(rows: DataFrame, path: str, day: str) -> None:
    """Replace the sketches of ``day`` with those of its ``rows``; a day without rows is cleared, others stay as they are."""
    check_day(day)
    day_sketches(rows.where(F.col("day") == day)).drop("day").write.mode("overwrite").parquet(f"{path}/day={day}")


def read_sketches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORED).parquet(path)


def visitors_between(stored: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """``courseId, visitors_est``: distinct visitors of each course from ``first_day`` to ``last_day``, both included."""
    return stored.where(F.col("day").between(first_day, last_day)).groupBy("courseId").agg(
        F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias("visitors_est"))


def running_visitors(stored: DataFrame, days: int = 7) -> DataFrame:
    """``day, courseId, week_visitors_est, total_visitors_est`` for each stored day and course.

    Distinct visitors over the last ``days`` calendar days, and since the first day. A course has one sketch a day, so
    its days are merged in one pass however many visitors it has.
    """
    return stored.withColumn("number", F.unix_date(F.to_date("day"))).selectExpr(
        "day", "courseId",
        "hll_sketch_estimate(hll_union_agg(visitors) over "
        f"(partition by courseId order by number range between {days - 1} preceding and current row)) as week_visitors_est",
        "hll_sketch_estimate(hll_union_agg(visitors) over (partition by courseId order by number)) as total_visitors_est",
    )


def visitor_sketch_store(spark: SparkSession, folder: str, course_type: str = DEFAULT_TYPE) -> DataFrame:
    """Store daily sketches of each article course's addresses, then read weekly and total visitors off them."""
    path = fresh_folder(spark, "visitor-sketches")
    write_sketches(filter_day_type(all_clean_rows(spark, folder), None, course_type), path)
    return running_visitors(read_sketches(spark, path))
