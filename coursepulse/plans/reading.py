"""How readers move between courses: ordered paths, the funnel from reading to practice, and influential courses."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursepulse import SITE_ZONE
from coursepulse.functions.logline import site_day
from coursepulse.operators.reports import DEFAULT_TYPE, filter_day_type
from coursepulse.operators.sessions import ordered_steps, transitions
from coursepulse.operators.sizing import DIMENSION_BROADCAST_ROWS
from coursepulse.plans.clean_log import PARSED_LOG_DUCKDB_CTES
from coursepulse.plans.visitors import all_clean_rows, user_number

MIN_READERS = 3
MIN_READER_SHARE = 0.001
SHORTEST_PATH = 3
FUNNEL = ["article", "video", "code"]
DAMPING = 0.85
PRECISION = 0.0002
"""Largest error of a course's influence, as a share of it."""
STEPS = 4
"""Steps between two checkpoints."""


def reading_paths(first_reads: DataFrame, min_users: int = MIN_READERS, min_share: float = MIN_READER_SHARE,
                  shortest: int = SHORTEST_PATH) -> DataFrame:
    """``path, users``: orders of ``shortest`` or more courses in which many users took them up.

    ``first_reads`` holds one row ``user, courseId, at`` for each course that a user requested, with the first time.
    Courses first requested at the same instant are in no order. A path needs ``min_users`` users and ``min_share`` of
    those who requested ``shortest`` courses.
    """
    instants = first_reads.groupBy("user", "at").agg(F.collect_list("courseId").alias("courses"))
    readers = instants.groupBy("user").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("at", "courses"))), lambda i: i["courses"]).alias("sequence"),
        F.sum(F.size("courses")).alias("n"),
    ).where(F.col("n") >= shortest).select("sequence").checkpoint()
    n = readers.count()
    if not n:
        return readers.sparkSession.createDataFrame([], "path array<bigint>, users bigint")
    needed = max(min_users, -(-n * min_share // 1))
    mined = PrefixSpan(minSupport=(needed - 0.5) / n, maxPatternLength=2**31 - 1).findFrequentSequentialPatterns(readers)
    steps = F.col("sequence")
    return mined.where((F.size(steps) >= shortest) & F.forall(steps, lambda s: F.size(s) == 1)).select(
        F.flatten(steps).alias("path"), F.col("freq").alias("users"))


def frequent_reading_paths(spark: SparkSession, folder: str, course_type: str = DEFAULT_TYPE) -> DataFrame:
    """Orders in which many signed-in users take up three or more articles, as a basis for course series."""
    rows = filter_day_type(all_clean_rows(spark, folder), None, course_type).withColumn("user", user_number())
    return reading_paths(rows.where("user is not null").groupBy("user", "courseId").agg(F.min("event_time").alias("at")))


def visit_funnel(spark: SparkSession, folder: str, steps: list[str] = FUNNEL, zone: str = SITE_ZONE) -> DataFrame:
    """Visits of each day that go on from an article to a video and then to code, and their share of all visits."""
    visits = ordered_steps(all_clean_rows(spark, folder), steps)
    days = visits.groupBy(site_day(F.col("session_start"), zone).alias("day")).agg(
        F.count("*").alias("all"), *[F.count_if(F.col("reached") > i).alias(f"s{i}") for i in range(len(steps))])
    reached = F.array(*[F.struct(F.lit(i + 1).alias("step"), F.col(f"s{i}").alias("visits")) for i in range(len(steps))])
    return days.select("day", "all", F.inline(reached)).select("day", "step", "visits", (F.col("visits") / F.col("all")).alias("share"))


def influence(moves: DataFrame, damping: float = DAMPING, precision: float = PRECISION) -> DataFrame:
    """``courseId, score``: the share of readers that a course has in the long run if all follow the ``moves``.

    ``moves`` holds ``from_course, to_course, transitions``. A reader goes on in proportion to them with probability
    ``damping``, and else, or where no move leads on, to any course. Scores add up to 1.

    Readers who go anywhere reach all courses alike, so it is enough to start one reader at each course and follow the
    moves, letting all but ``damping`` of them go at each step. Steps are taken until those still on their way can't
    change a score by more than ``precision`` of itself.
    """
    shares = moves.select("from_course", "to_course", (
        F.col("transitions") / F.sum("transitions").over(Window.partitionBy("from_course"))).alias("share")).checkpoint()
    courses = shares.select(F.explode(F.array("from_course", "to_course")).alias("courseId")).distinct().checkpoint()
    small = courses.count() <= DIMENSION_BROADCAST_ROWS
    readers = courses.withColumn("readers", F.lit(1.0))
    while True:
        for _ in range(STEPS):
            side = F.broadcast(readers) if small else readers
            led = shares.join(side, F.col("from_course") == F.col("courseId")).groupBy("to_course").agg(
                F.sum(F.col("share") * F.col("readers")).alias("led"))
            readers = readers.join(led, F.col("courseId") == F.col("to_course"), "left").select(
                "courseId", F.col("readers").alias("before"), (1 + damping * F.coalesce("led", F.lit(0.0))).alias("readers"))
            last, readers = readers, readers.drop("before")
        last = last.checkpoint()
        readers = last.drop("before")
        moved, total = last.agg(F.sum(F.col("readers") - F.col("before")), F.sum("readers")).first()
        if not total or moved * damping / (1 - damping) <= precision:  # each course has one reader or more
            return readers.select("courseId", (F.col("readers") / F.lit(total or 1.0)).alias("score"))


def course_influence(spark: SparkSession, folder: str, course_type: str = DEFAULT_TYPE) -> DataFrame:
    """Article courses scored by how much reading leads to them, directly and through other courses."""
    return influence(transitions(filter_day_type(all_clean_rows(spark, folder), None, course_type)))


VISIT_FUNNEL_DUCKDB = "WITH" + PARSED_LOG_DUCKDB_CTES.replace(
    "FROM access_log\n", "FROM (SELECT * FROM access_log UNION ALL BY NAME SELECT * FROM member_log)\n") + """
, g AS (SELECT ip, event_time AS t, courseType, CASE WHEN epoch_us(event_time) - epoch_us(lag(event_time) OVER w) <= 1800000000
               THEN 0 ELSE 1 END AS fresh FROM parsed WHERE reason IS NULL WINDOW w AS (PARTITION BY ip ORDER BY event_time))
, s AS (SELECT *, sum(fresh) OVER (PARTITION BY ip ORDER BY t ROWS UNBOUNDED PRECEDING) AS visit FROM g)
, one AS (SELECT ip, visit, min(t) AS start, min(t) FILTER (courseType = 'article') AS a FROM s GROUP BY ALL)
, two AS (SELECT ip, visit, start, a, min(t) FILTER (courseType = 'video' AND t > a) AS v FROM s JOIN one USING (ip, visit) GROUP BY ALL)
, three AS (SELECT ip, visit, start, a, v, min(t) FILTER (courseType = 'code' AND t > v) AS c FROM s JOIN two USING (ip, visit) GROUP BY ALL)
, days AS (SELECT strftime(timezone('Asia/Shanghai', start), '%Y-%m-%d') AS day, count(*) AS n, [count(a), count(v), count(c)] AS reached
           FROM three GROUP BY 1)
SELECT day, CAST(step AS INTEGER) AS step, reached[step] AS visits, reached[step] / n AS share
FROM days, (SELECT unnest([1, 2, 3]) AS step)"""
