"""Who comes back: retention of courses and active signed-in users, over the site's and the members' logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursepulse import SITE_ZONE
from coursepulse.functions import logline as L
from coursepulse.operators.parse import parse_access_lines, valid
from coursepulse.operators.reports import DEFAULT_TYPE, filter_day_type
from coursepulse.plans.clean_log import PARSED_LOG_DUCKDB_CTES
from coursepulse.sources import tables

RETURN_DAYS = 7


def all_clean_rows(spark: SparkSession, folder: str, zone: str = SITE_ZONE) -> DataFrame:
    """Valid rows of the access log and the members' log together, without cities."""
    log = tables.access_log(spark, folder).unionByName(tables.member_log(spark, folder))
    return valid(parse_access_lines(log, zone))


def course_retention(spark: SparkSession, folder: str, within: int = RETURN_DAYS,
                     course_type: str = DEFAULT_TYPE) -> DataFrame:
    """Per day and article course, the share of its addresses that request it again within ``within`` days."""
    rows = filter_day_type(all_clean_rows(spark, folder), None, course_type)
    seen = rows.select("day", "courseId", "ip").distinct()
    following = F.lead("day").over(Window.partitionBy("courseId", "ip").orderBy("day"))
    again = F.coalesce(F.datediff(following, F.col("day")) <= within, F.lit(False))
    return seen.withColumn("again", again).groupBy("day", "courseId").agg(
        F.count(F.lit(1)).alias("visitors"), F.count_if("again").alias("returned")
    ).withColumn("share", F.col("returned") / F.col("visitors"))


def user_number(line: str = "line") -> F.Column:
    """The member's number from the parameters at the end of a line, null if there is none."""
    params = F.regexp_replace(F.element_at(L.tokens(F.col(line)), -1), r"\r\z", "")
    uid = F.get(F.filter(F.split(params, "&", -1), lambda p: p.startswith("uid=")), 0)
    digits = F.substring(uid, 5, 2**31 - 1)
    return F.when(digits.rlike(r"\A[0-9]+\z"), digits.try_cast("bigint"))


def active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Signed-in users per day and over the week that ends with it.

    Each user's day counts towards seven weeks, so the distinct users of a day are expanded sevenfold, not the log.
    """
    seen = all_clean_rows(spark, folder).select("day", user_number().alias("user")).distinct()
    ends = F.sequence(F.to_date("day"), F.date_add(F.to_date("day"), 6))
    weeks = seen.where(F.col("user").isNotNull()).select(
        F.explode(ends).alias("end"), "user", (F.to_date("day") == F.col("end")).alias("same"))
    users = weeks.groupBy("end", "user").agg(F.max("same").alias("same")).groupBy(
        F.date_format("end", "yyyy-MM-dd").alias("day")
    ).agg(F.count_if("same").alias("users"), F.count(F.lit(1)).alias("week_users"))
    return seen.select("day").distinct().join(users, "day", "left").fillna(0)


# DuckDB statements of the same queries.

_BOTH = "WITH" + PARSED_LOG_DUCKDB_CTES.replace(
    "FROM access_log\n", "FROM (SELECT * FROM access_log UNION ALL BY NAME SELECT * FROM member_log)\n"
) + ", clean AS (SELECT * FROM parsed WHERE reason IS NULL)"

COURSE_RETENTION_DUCKDB = _BOTH + """
, seen AS (SELECT DISTINCT day, courseId, ip FROM clean WHERE courseType = 'article')
SELECT day, courseId, count(*) AS visitors, count(*) FILTER (back) AS returned,
       count(*) FILTER (back) / count(*) AS share
FROM (SELECT *, EXISTS (FROM seen b WHERE b.courseId = a.courseId AND b.ip = a.ip AND b.day::DATE > a.day::DATE
                        AND b.day::DATE <= a.day::DATE + 7) AS back FROM seen a)
GROUP BY day, courseId"""
ACTIVE_USERS_DUCKDB = _BOTH + r"""
, params AS (SELECT day, list_filter(string_split(regexp_replace(string_split(rtrim(line, ' '), ' ')[-1], '\r$', ''), '&'),
                                     lambda p: starts_with(p, 'uid='))[1][5:] AS uid FROM clean)
, seen AS (SELECT DISTINCT day::DATE AS day, CASE WHEN regexp_full_match(uid, '[0-9]+') THEN TRY_CAST(uid AS BIGINT) END AS u FROM params)
SELECT strftime(d.day, '%Y-%m-%d') AS day, count(DISTINCT s.u) FILTER (s.day = d.day) AS users, count(DISTINCT s.u) AS week_users
FROM (SELECT DISTINCT day FROM seen) d JOIN seen s ON s.day BETWEEN d.day - 6 AND d.day GROUP BY d.day"""
