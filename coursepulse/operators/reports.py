"""The daily course reports, as aggregations and window functions over the clean log.

All reports count requests, not visitors: repeated lines count every time.
Ties are broken by ascending ``courseId`` so every ranking is deterministic.
Each aggregation is partial before the shuffle, so a course holding a large
share of all lines costs one partial row per task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_TYPE = "article"
CITY_TOP_N = 3
TOP_K = 5


def filter_day_type(clean: DataFrame, day: str | None, course_type: str = DEFAULT_TYPE) -> DataFrame:
    """One day's rows of one course type (exact, case-sensitive); ``day=None`` keeps all days."""
    cond = F.col("courseType") == F.lit(course_type)
    if day is not None:
        cond = cond & (F.col("day") == F.lit(day))
    return clean.where(cond)


def course_visits(rows: DataFrame) -> DataFrame:
    """Requests per ``(day, courseId)``: ``day, courseId, times``."""
    return rows.groupBy("day", "courseId").agg(F.count(F.lit(1)).alias("times"))


def city_course_visits(rows: DataFrame) -> DataFrame:
    """Requests per ``(day, courseId, city)``: ``day, courseId, city, times``."""
    return rows.groupBy("day", "courseId", "city").agg(F.count(F.lit(1)).alias("times"))


def course_traffic(rows: DataFrame) -> DataFrame:
    """Summed response bytes per ``(day, courseId)``: ``day, courseId, traffics``."""
    return rows.groupBy("day", "courseId").agg(F.sum("traffic").cast("bigint").alias("traffics"))


def rank_within(
    counts: DataFrame, group: list[str], measure: str = "times", name: str = "timesRank"
) -> DataFrame:
    """Number the rows of each ``group`` 1, 2, ... by ``measure`` descending, then courseId."""
    w = Window.partitionBy(*group).orderBy(F.col(measure).desc(), F.col("courseId").asc())
    return counts.withColumn(name, F.row_number().over(w))


def city_course_rank(city_counts: DataFrame) -> DataFrame:
    """Every ``(day, courseId, city, times)`` row with its rank inside ``(day, city)``."""
    return rank_within(city_counts, ["day", "city"]).select(
        "day", "courseId", "city", "times", "timesRank"
    )


def city_top(city_counts: DataFrame, n: int = CITY_TOP_N) -> DataFrame:
    """Each city's ``n`` most visited courses of each day.

    The literal bound lets Spark cut each ``(day, city)`` group to ``n`` rows on
    both sides of the shuffle (a window group limit).
    """
    return city_course_rank(city_counts).where(F.col("timesRank") <= n)


def day_top(counts: DataFrame) -> DataFrame:
    """All courses by visits, most visited first."""
    return counts.select("day", "courseId", "times").orderBy(F.col("times").desc(), "courseId")


def traffic_top(traffic: DataFrame) -> DataFrame:
    """All courses by summed size, largest first."""
    return traffic.select("day", "courseId", "traffics").orderBy(F.col("traffics").desc(), "courseId")


def top_k(counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` most visited courses, ties by smaller courseId, in that order."""
    return day_top(counts).limit(k)


def top_k_per_day(counts: DataFrame, k: int = TOP_K, measure: str = "times") -> DataFrame:
    """The ``k`` best courses of every day with their ``rank`` (a window group limit)."""
    return rank_within(counts, ["day"], measure, "rank").where(F.col("rank") <= k)


def with_share_of_total(top: DataFrame, decimals: int = 2) -> DataFrame:
    """``pct``: each row's percentage of the total ``times`` of its day's rows, rounded
    half away from zero."""
    total = F.sum("times").over(Window.partitionBy("day"))
    pct = F.round(F.col("times").cast("decimal(38,10)") * 100 / total, decimals).cast("double")
    return top.withColumn("pct", pct)


def reports_table(day_counts: DataFrame, city_rows: DataFrame, traffic: DataFrame) -> DataFrame:
    """The three reports in one table ``report, day, courseId, city, value, timesRank``."""
    null_city = F.lit(None).cast("string")
    null_rank = F.lit(None).cast("int")
    return (
        day_counts.select(
            F.lit("day_top").alias("report"), "day", "courseId", null_city.alias("city"),
            F.col("times").alias("value"), null_rank.alias("timesRank"),
        )
        .unionByName(
            city_rows.select(
                F.lit("city_top").alias("report"), "day", "courseId", "city",
                F.col("times").alias("value"), F.col("timesRank").cast("int"),
            )
        )
        .unionByName(
            traffic.select(
                F.lit("traffic_top").alias("report"), "day", "courseId", null_city.alias("city"),
                F.col("traffics").alias("value"), null_rank.alias("timesRank"),
            )
        )
    )


def all_reports(rows: DataFrame, n: int = CITY_TOP_N) -> DataFrame:
    """The three reports of every day in ``rows`` (already filtered to one course type).

    Rows are first reduced to one count and byte sum per ``(day, courseId,
    city)``; the daily and traffic reports roll that up by course, and the city
    report ranks it. The log is therefore aggregated once for all three.
    """
    per_city = rows.groupBy("day", "courseId", "city").agg(
        F.count(F.lit(1)).alias("times"), F.sum("traffic").alias("traffics")
    )
    by_course = per_city.groupBy("day", "courseId").agg(
        F.sum("times").cast("bigint").alias("times"),
        F.sum("traffics").cast("bigint").alias("traffics"),
    )
    city_rows = city_top(per_city.select("day", "courseId", "city", "times"), n)
    return reports_table(
        by_course.select("day", "courseId", "times"), city_rows, by_course.select("day", "courseId", "traffics")
    )
