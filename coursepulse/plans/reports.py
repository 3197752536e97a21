"""The daily reports computed from the raw log for one day and course type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.operators import reports as R
from coursepulse.operators.parse import clean_columns
from coursepulse.plans.clean_log import clean_rows, over_clean_log

REPORT_DAY = "2024-03-05"
"""Site day the single-day reports run for unless another is given."""


def day_rows(spark: SparkSession, folder: str, day: str = REPORT_DAY, course_type: str = R.DEFAULT_TYPE,
             with_city: bool = False) -> DataFrame:
    return R.filter_day_type(clean_rows(spark, folder, with_city=with_city), day, course_type)


def filter_day_type(spark: SparkSession, folder: str, day: str = REPORT_DAY,
                    course_type: str = R.DEFAULT_TYPE) -> DataFrame:
    """Clean rows of one day and course type: the input of every daily report."""
    return clean_columns(day_rows(spark, folder, day, course_type, with_city=True))


def course_visits(spark: SparkSession, folder: str, day: str = REPORT_DAY,
                  course_type: str = R.DEFAULT_TYPE) -> DataFrame:
    """Requests per course on the day."""
    return R.course_visits(day_rows(spark, folder, day, course_type))


def day_top(spark: SparkSession, folder: str, day: str = REPORT_DAY, course_type: str = R.DEFAULT_TYPE) -> DataFrame:
    """Daily report: every course of the day by requests, most visited first."""
    return R.day_top(R.course_visits(day_rows(spark, folder, day, course_type)))


def city_course_visits(spark: SparkSession, folder: str, day: str = REPORT_DAY,
                       course_type: str = R.DEFAULT_TYPE) -> DataFrame:
    """Requests per course and city on the day."""
    return R.city_course_visits(day_rows(spark, folder, day, course_type, with_city=True))


def city_course_rank(spark: SparkSession, folder: str, day: str = REPORT_DAY,
                     course_type: str = R.DEFAULT_TYPE) -> DataFrame:
    """Every city's courses numbered by requests, ties by course id."""
    return R.city_course_rank(city_course_visits(spark, folder, day, course_type))


def city_top(spark: SparkSession, folder: str, day: str = REPORT_DAY, course_type: str = R.DEFAULT_TYPE,
             n: int = R.CITY_TOP_N) -> DataFrame:
    """City report: each city's ``n`` most visited courses."""
    return R.city_top(city_course_visits(spark, folder, day, course_type), n)


def course_traffic(spark: SparkSession, folder: str, day: str = REPORT_DAY,
                   course_type: str = R.DEFAULT_TYPE) -> DataFrame:
    """Summed response bytes per course on the day."""
    return R.course_traffic(day_rows(spark, folder, day, course_type))


def traffic_top(spark: SparkSession, folder: str, day: str = REPORT_DAY,
                course_type: str = R.DEFAULT_TYPE) -> DataFrame:
    """Traffic report: every course by summed size, largest first."""
    return R.traffic_top(R.course_traffic(day_rows(spark, folder, day, course_type)))


def top_k_courses(spark: SparkSession, folder: str, day: str = REPORT_DAY, course_type: str = R.DEFAULT_TYPE,
                  k: int = R.TOP_K) -> DataFrame:
    """The day's ``k`` most visited courses."""
    return R.top_k(R.course_visits(day_rows(spark, folder, day, course_type)), k)


def top_course_share(spark: SparkSession, folder: str, day: str = REPORT_DAY,
                     course_type: str = R.DEFAULT_TYPE, k: int = R.TOP_K) -> DataFrame:
    """The top ``k`` courses with each one's percentage of the top-``k`` total."""
    top = R.top_k_per_day(R.course_visits(day_rows(spark, folder, day, course_type)), k)
    return R.with_share_of_total(top).orderBy("rank").select("day", "courseId", "times", "pct")


def all_type_day_top(spark: SparkSession, folder: str, k: int = 10,
                     course_types: tuple[str, ...] = ("article", "video", "code")) -> DataFrame:
    """For every day and each course type, the ``k`` most visited courses with their rank."""
    rows = clean_rows(spark, folder, with_city=False).where(F.col("courseType").isin(*course_types))
    counts = rows.groupBy("day", "courseType", "courseId").agg(F.count(F.lit(1)).alias("times"))
    ranked = R.rank_within(counts, ["day", "courseType"], "times", "rank").where(F.col("rank") <= k)
    return ranked.select("day", "courseType", F.col("rank").cast("int"), "courseId", "times")


DAY_TOP_SQL = """
SELECT day, courseId, count(1) AS times
FROM clean_log
WHERE day = :day AND courseType = :course_type
GROUP BY day, courseId
ORDER BY times DESC, courseId
"""
"""The daily report as one Spark SQL statement over a ``clean_log`` view; day and type are bound."""


def day_top_sql(spark: SparkSession, folder: str, day: str = REPORT_DAY,
                course_type: str = R.DEFAULT_TYPE) -> DataFrame:
    """The daily report written in SQL over the clean log registered as a view."""
    clean_columns(clean_rows(spark, folder)).createOrReplaceTempView("clean_log")
    return spark.sql(DAY_TOP_SQL, args={"day": day, "course_type": course_type})


# DuckDB statements of the same reports, over the raw tables.

_ARTICLE_DAY = "day = '2024-03-05' AND courseType = 'article'"

FILTER_DAY_TYPE_DUCKDB = over_clean_log(
    f'SELECT url, courseType, courseId, traffic, ip, city, "time", "day" FROM clean WHERE {_ARTICLE_DAY}'
)
COURSE_VISITS_DUCKDB = over_clean_log(
    f"SELECT day, courseId, count(*) AS times FROM clean WHERE {_ARTICLE_DAY} GROUP BY day, courseId"
)
DAY_TOP_DUCKDB = over_clean_log(
    f"SELECT day, courseId, count(*) AS times FROM clean WHERE {_ARTICLE_DAY} GROUP BY day, courseId "
    "ORDER BY times DESC, courseId"
)
CITY_COURSE_VISITS_DUCKDB = over_clean_log(
    f"SELECT day, courseId, city, count(*) AS times FROM clean WHERE {_ARTICLE_DAY} GROUP BY day, courseId, city"
)
CITY_COURSE_RANK_DUCKDB = over_clean_log(
    f"SELECT day, courseId, city, times, CAST(row_number() OVER (PARTITION BY day, city ORDER BY times DESC, courseId) AS INTEGER) AS timesRank "
    f"FROM (SELECT day, courseId, city, count(*) AS times FROM clean WHERE {_ARTICLE_DAY} GROUP BY day, courseId, city)"
)
CITY_TOP_DUCKDB = over_clean_log(
    f"SELECT * FROM (SELECT day, courseId, city, times, CAST(row_number() OVER (PARTITION BY day, city ORDER BY times DESC, courseId) AS INTEGER) AS timesRank "
    f"FROM (SELECT day, courseId, city, count(*) AS times FROM clean WHERE {_ARTICLE_DAY} GROUP BY day, courseId, city)) WHERE timesRank <= 3"
)
COURSE_TRAFFIC_DUCKDB = over_clean_log(
    f"SELECT day, courseId, CAST(sum(traffic) AS BIGINT) AS traffics FROM clean WHERE {_ARTICLE_DAY} GROUP BY day, courseId"
)
TRAFFIC_TOP_DUCKDB = over_clean_log(
    f"SELECT day, courseId, CAST(sum(traffic) AS BIGINT) AS traffics FROM clean WHERE {_ARTICLE_DAY} "
    "GROUP BY day, courseId ORDER BY traffics DESC, courseId"
)
TOP_K_COURSES_DUCKDB = over_clean_log(
    f"SELECT day, courseId, count(*) AS times FROM clean WHERE {_ARTICLE_DAY} GROUP BY day, courseId "
    "ORDER BY times DESC, courseId LIMIT 5"
)
TOP_COURSE_SHARE_DUCKDB = over_clean_log(
    f"SELECT day, courseId, times, round(100.0 * times / sum(times) OVER (), 2) AS pct FROM ("
    f"SELECT day, courseId, count(*) AS times FROM clean WHERE {_ARTICLE_DAY} GROUP BY day, courseId "
    "ORDER BY times DESC, courseId LIMIT 5) ORDER BY times DESC, courseId"
)
ALL_TYPE_DAY_TOP_DUCKDB = over_clean_log(
    "SELECT day, courseType, rank, courseId, times FROM (SELECT day, courseType, courseId, times, "
    "CAST(row_number() OVER (PARTITION BY day, courseType ORDER BY times DESC, courseId) AS INTEGER) AS rank "
    "FROM (SELECT day, courseType, courseId, count(*) AS times FROM clean "
    "WHERE courseType IN ('article', 'video', 'code') GROUP BY ALL)) WHERE rank <= 10"
)
