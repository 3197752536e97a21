"""Sketch-based estimates that stay cheap for every course and day at once.

Each estimate is a mergeable sketch built by partial aggregation, so memory
per group is fixed whatever the group's size and a hot course costs no more
than a quiet one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.operators.reports import DEFAULT_TYPE, filter_day_type
from coursepulse.plans.clean_log import clean_rows

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.01
TRACKED_ITEMS = 10_000


def _rows(spark: SparkSession, folder: str, course_type: str = DEFAULT_TYPE) -> DataFrame:
    return filter_day_type(clean_rows(spark, folder, with_city=False), None, course_type)


def approx_unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct client addresses (HyperLogLog++) with exact requests per article course and day."""
    return _rows(spark, folder).groupBy("day", "courseId").agg(
        F.count(F.lit(1)).alias("requests"),
        F.approx_count_distinct("ip", rsd=DISTINCT_RSD).cast("bigint").alias("visitors_est"),
    )


def approx_traffic_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median and 95th percentile of response size per article course and day.

    The quantile summary keeps rank error under ``n / QUANTILE_ACCURACY`` and
    always returns sizes that occur in the data.
    """
    q = F.percentile_approx("traffic", [0.5, 0.95], QUANTILE_ACCURACY)
    return _rows(spark, folder).groupBy("day", "courseId").agg(q.alias("q")).select(
        "day", "courseId", F.col("q")[0].alias("p50_est"), F.col("q")[1].alias("p95_est")
    )


def approx_top_courses(spark: SparkSession, folder: str, share: float = HEAVY_SHARE,
                       tracked: int = TRACKED_ITEMS) -> DataFrame:
    """Courses holding at least ``share`` of a day's article requests, from a frequent-items sketch.

    The sketch tracks ``tracked`` items, so its count error is a small
    fraction of the day's requests (well under ``share / 4``); reporting
    items whose estimate reaches ``0.75 * share`` of the day therefore keeps
    every course at ``share`` and none below ``share / 2``.
    """
    k = int(1 / share) * 2
    per_day = _rows(spark, folder).groupBy("day").agg(
        F.count(F.lit(1)).alias("_n"),
        F.expr(f"approx_top_k(courseId, {k}, {tracked})").alias("_top"),
    )
    items = per_day.select("day", "_n", F.explode("_top").alias("_t"))
    return items.where(F.col("_t.count") >= F.col("_n") * F.lit(0.75 * share)).select(
        "day", F.col("_t.item").cast("bigint").alias("courseId"), F.col("_t.count").cast("bigint").alias("times_est")
    )
