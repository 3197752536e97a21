"""How visitors move: visits, course transitions, co-visited courses and their clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursepulse import SITE_ZONE
from coursepulse.functions.logline import site_day
from coursepulse.operators.graph import connected_components
from coursepulse.operators.reports import DEFAULT_TYPE, filter_day_type
from coursepulse.operators.sessions import sessions, transitions
from coursepulse.plans.clean_log import clean_rows, over_clean_log

MIN_CO_VISITS = 5
BASKET_PART = 50
"""Courses of one basket that a task pairs with the rest."""


def visitor_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each client address's visits: requests separated by more than thirty minutes of silence."""
    return sessions(clean_rows(spark, folder, with_city=False))


def session_summary(spark: SparkSession, folder: str, zone: str = SITE_ZONE) -> DataFrame:
    """Per site day of the visit start: visits, their mean size and length, and the bounce rate."""
    s = visitor_sessions(spark, folder)
    duration = F.unix_micros("session_end") - F.unix_micros("session_start")
    return s.groupBy(site_day(F.col("session_start"), zone).alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("requests").alias("avg_requests"),
        F.avg(duration / 1_000_000).alias("avg_duration_s"),
        F.avg((F.col("requests") == 1).cast("double")).alias("bounce_rate"),
    )


def course_transitions(spark: SparkSession, folder: str, course_type: str = DEFAULT_TYPE) -> DataFrame:
    """How often a visitor moves from one article course straight to another within half an hour."""
    rows = filter_day_type(clean_rows(spark, folder, with_city=False), None, course_type)
    return transitions(rows)


def co_visits(rows: DataFrame, min_support: int = MIN_CO_VISITS) -> DataFrame:
    """Pairs of courses requested by the same address on the same day, in at least
    ``min_support`` address-days: ``course_a < course_b, ip_days``.

    Baskets are de-duplicated first (repeats add no weight), and a course seen
    in fewer than ``min_support`` address-days is dropped before pairing, since
    no pair holding it can reach the support. A large basket, such as a
    crawler's, is dealt into parts by its first course, and each part is paired
    with the whole basket in a task of its own.
    """
    baskets = rows.select("ip", "day", "courseId").distinct().checkpoint()  # the log is read once
    frequent = baskets.groupBy("courseId").agg(F.count(F.lit(1)).alias("_support")).where(
        F.col("_support") >= min_support
    )
    kept = baskets.join(frequent.select("courseId"), "courseId", "left_semi")
    parts = kept.groupBy("ip", "day").agg((1 + F.floor(F.count(F.lit(1)) / BASKET_PART)).alias("_parts"))
    sized = kept.join(parts.where("_parts > 1"), ["ip", "day"], "left").fillna(1, ["_parts"])
    a = sized.select("ip", "day", F.pmod(F.xxhash64("courseId"), "_parts").alias("_part"), F.col("courseId").alias("course_a"))
    b = sized.select("ip", "day", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_parts") - 1)).alias("_part"),
                     F.col("courseId").alias("course_b"))
    pairs = a.join(b, ["ip", "day", "_part"]).where(F.col("course_a") < F.col("course_b"))
    counts = pairs.groupBy("course_a", "course_b").agg(F.count(F.lit(1)).alias("ip_days"))
    return counts.where(F.col("ip_days") >= min_support)


def course_co_visits(spark: SparkSession, folder: str, min_support: int = MIN_CO_VISITS,
                     course_type: str = DEFAULT_TYPE) -> DataFrame:
    """Pairs of article courses requested by the same address on the same day, with support."""
    rows = filter_day_type(clean_rows(spark, folder, with_city=False), None, course_type)
    return co_visits(rows, min_support)


def course_similarity_components(spark: SparkSession, folder: str, min_support: int = MIN_CO_VISITS) -> DataFrame:
    """Clusters of article courses connected by frequent co-visits, labelled by their least id."""
    edges = course_co_visits(spark, folder, min_support)
    comps = connected_components(edges, "course_a", "course_b")
    size = F.count(F.lit(1)).over(Window.partitionBy("component"))
    return comps.select(F.col("node").alias("courseId"), "component", size.alias("size"))


# DuckDB statements of the same views, over the raw tables (one ordered pass per address).

VISITOR_SESSIONS_DUCKDB = over_clean_log(
    ", g AS (SELECT ip, event_time, courseType, courseId, CASE WHEN lag(event_time) OVER w IS NULL OR "
    "epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 1800000000 THEN 1 ELSE 0 END AS new_session "
    "FROM clean WINDOW w AS (PARTITION BY ip ORDER BY event_time)), "
    "s AS (SELECT *, sum(new_session) OVER (PARTITION BY ip ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sid FROM g) "
    "SELECT ip, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS requests, "
    "count(DISTINCT (courseType, courseId)) AS courses FROM s GROUP BY ip, sid"
)
SESSION_SUMMARY_DUCKDB = (
    VISITOR_SESSIONS_DUCKDB.replace("SELECT ip, min(event_time) AS session_start", ", v AS (SELECT ip, min(event_time) AS session_start")
    + ") SELECT strftime(timezone('Asia/Shanghai', session_start), '%Y-%m-%d') AS day, count(*) AS sessions, "
    "avg(requests) AS avg_requests, avg((epoch_us(session_end) - epoch_us(session_start)) / 1e6) AS avg_duration_s, "
    "avg(CASE WHEN requests = 1 THEN 1.0 ELSE 0.0 END) AS bounce_rate FROM v GROUP BY 1"
)
COURSE_TRANSITIONS_DUCKDB = over_clean_log(
    ", p AS (SELECT courseId AS to_course, lag(courseId) OVER w AS from_course, "
    "epoch_us(event_time) - epoch_us(lag(event_time) OVER w) AS gap FROM clean WHERE courseType = 'article' "
    "WINDOW w AS (PARTITION BY ip ORDER BY event_time, file, line_no)) "
    "SELECT from_course, to_course, count(*) AS transitions FROM p WHERE from_course IS NOT NULL "
    "AND gap <= 1800000000 AND from_course <> to_course GROUP BY ALL"
)
COURSE_CO_VISITS_DUCKDB = over_clean_log(
    ", b AS (SELECT DISTINCT ip, day, courseId FROM clean WHERE courseType = 'article') "
    "SELECT a.courseId AS course_a, c.courseId AS course_b, count(*) AS ip_days FROM b a JOIN b c "
    "ON a.ip = c.ip AND a.day = c.day AND a.courseId < c.courseId GROUP BY ALL HAVING count(*) >= 5"
)
