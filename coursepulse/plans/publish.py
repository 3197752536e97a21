"""Publish the daily reports into the report store and export leaderboards from it.

The reports of a day are recomputed from the clean log and replace that day
in all three report tables; other days are untouched, so any day can be rerun
(for example after late lines arrive) and a rerun changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse import SITE_ZONE
from coursepulse.operators.leaderboard import leaderboards
from coursepulse.operators import reports as R
from coursepulse.operators.sizing import broadcast_if_small
from coursepulse.plans.clean_log import clean_rows, over_clean_log
from coursepulse.plans.ingest import ingest, load_day
from coursepulse.sources import logstore, tables
from coursepulse.sources.report_store import REPORTS, ReportStore, import_store
from coursepulse.sources.workspace import fresh_folder

PUBLISH_DAY = "2024-03-02"
EMPTY_DAY = "2024-02-20"
LATE_LAG_HOURS = 2


# Reports <-> store tables.


def report_rows(reports: DataFrame, report: str) -> DataFrame:
    """The rows of one report from the combined table, in the store's schema."""
    rows = reports.where(F.col("report") == F.lit(report))
    if report == "day_top":
        return rows.select("day", "courseId", F.col("value").alias("times"))
    if report == "traffic_top":
        return rows.select("day", "courseId", F.col("value").alias("traffics"))
    return rows.select("day", "courseId", "city", F.col("value").alias("times"), "timesRank")


def store_reports(store: ReportStore) -> DataFrame:
    """All three store tables as one ``report, day, courseId, city, value, timesRank`` table."""
    return R.reports_table(store.read("day_top"), store.read("city_top"), store.read("traffic_top"))


def publish_day(store: ReportStore, day: str, reports: DataFrame) -> None:
    """Replace ``day`` in all three tables with that day's rows of ``reports`` (possibly none).

    The reports are computed once and kept in the shared folder for the three writes.
    """
    reports = reports.checkpoint()
    for report in REPORTS:
        store.replace_day(report, day, report_rows(reports, report))


def publish_days(store: ReportStore, reports: DataFrame, days: Iterable[str] = ()) -> None:
    """Replace every day present in ``reports`` in all three tables, in one write per table.

    Those of ``days`` that have no reports are cleared.
    """
    reports = reports.checkpoint()
    for report in REPORTS:
        store.replace_days(report, report_rows(reports, report))
    if days:
        for day in set(days) - {r.day for r in reports.select("day").distinct().collect()}:
            for report in REPORTS:
                store.replace_day(report, day, report_rows(reports, report))


def republish(store: ReportStore, clean: DataFrame, days: list[str], course_type: str = R.DEFAULT_TYPE,
              n: int = R.CITY_TOP_N) -> DataFrame:
    """Recompute the reports of ``days`` from clean rows and replace them; returns these days as now stored.

    The days are few enough to be listed in the plan, so only their partitions are read.
    """
    wanted = F.col("day").isin(days)
    if days:
        publish_days(store, R.all_reports(R.filter_day_type(clean, None, course_type).where(wanted), n), days)
    return store_reports(store).where(wanted)


def run_report(spark: SparkSession, clean_path: str, day: str, store: ReportStore,
               course_type: str = R.DEFAULT_TYPE, n: int = R.CITY_TOP_N) -> DataFrame:
    """Recompute ``day``'s three reports from the clean table at ``clean_path`` and publish them.

    Only the day's partition of the clean table is read. Returns the day as
    now stored.
    """
    clean = logstore.read_clean_log(spark, clean_path)
    rows = R.filter_day_type(clean, logstore.check_day(day), course_type)
    publish_day(store, day, R.all_reports(rows, n))
    return store_reports(store).where(F.col("day") == F.lit(day))


# Queries over the site's tables (the store is imported into a fresh folder).


def prepare(spark: SparkSession, folder: str, day: str | None = None) -> tuple[str, ReportStore]:
    """Write the clean log (of one ``day`` if given) and copy the stored reports into a fresh store."""
    out = fresh_folder(spark, "reports")
    clean_path = f"{out}/clean_log"
    log, ranges = tables.access_log(spark, folder), tables.ip_ranges(spark, folder)
    if day is None:
        ingest(log, ranges, out)
    else:
        load_day(log, ranges, clean_path, day)
    store = import_store(
        spark,
        f"{out}/store",
        tables.stored_report(spark, folder, "day_top"),
        tables.stored_report(spark, folder, "city_top"),
        tables.stored_report(spark, folder, "traffic_top"),
    )
    return clean_path, store


def report_job(spark: SparkSession, folder: str, day: str = PUBLISH_DAY) -> DataFrame:
    """Recompute one day's three reports and replace that day in the report store."""
    clean_path, store = prepare(spark, folder, day)
    return run_report(spark, clean_path, day, store)


def backfill_reports(spark: SparkSession, folder: str, course_type: str = R.DEFAULT_TYPE,
                     n: int = R.CITY_TOP_N) -> DataFrame:
    """Recompute and republish the reports of every day in the logs, each day on its own."""
    clean_path, store = prepare(spark, folder)
    rows = R.filter_day_type(logstore.read_clean_log(spark, clean_path), None, course_type)
    publish_days(store, R.all_reports(rows, n))
    days = rows.select("day").distinct()
    stored = store_reports(store)
    return stored.join(days, "day", "left_semi").select(*stored.columns)


def _publish_one(spark: SparkSession, folder: str, report: str, day: str) -> DataFrame:
    clean_path, store = prepare(spark, folder, day)
    rows = R.filter_day_type(logstore.read_clean_log(spark, clean_path), logstore.check_day(day))
    store.replace_day(report, day, report_rows(R.all_reports(rows), report))
    return store.read(report)


def publish_day_top(spark: SparkSession, folder: str, day: str = PUBLISH_DAY) -> DataFrame:
    """The stored daily report after replacing ``day`` with its recomputed rows."""
    return _publish_one(spark, folder, "day_top", day)


def publish_city_top(spark: SparkSession, folder: str, day: str = PUBLISH_DAY) -> DataFrame:
    """The stored city report after replacing ``day`` with its recomputed rows."""
    return _publish_one(spark, folder, "city_top", day)


def publish_traffic_top(spark: SparkSession, folder: str, day: str = PUBLISH_DAY) -> DataFrame:
    """The stored traffic report after replacing ``day`` with its recomputed rows."""
    return _publish_one(spark, folder, "traffic_top", day)


def replace_report_day(spark: SparkSession, folder: str, day: str = EMPTY_DAY) -> DataFrame:
    """Republish a day whose recomputed reports are empty: the day disappears from all three."""
    clean_path, store = prepare(spark, folder, day)
    run_report(spark, clean_path, day, store)
    return store_reports(store)


def scan_report_store(spark: SparkSession, folder: str, day: str = PUBLISH_DAY) -> DataFrame:
    """One day of the stored daily report; the day filter is pushed into the Parquet scan."""
    stored = tables.stored_report(spark, folder, "day_top")
    return stored.where(F.col("day") == F.lit(logstore.check_day(day))).select("courseId", "times")


# Leaderboards.


def leaderboard_json_query(spark: SparkSession, folder: str, day: str = PUBLISH_DAY, k: int = R.TOP_K) -> DataFrame:
    """A day's named top-``k`` leaderboard from the stored daily report."""
    stored = tables.stored_report(spark, folder, "day_top").where(F.col("day") == F.lit(day))
    days = spark.range(1).select(F.lit(day).alias("day"))
    return leaderboards(stored, tables.course_catalog(spark, folder), days, k)


def leaderboard_from_log(spark: SparkSession, folder: str, day: str = "2024-03-05",
                         course_type: str = R.DEFAULT_TYPE, k: int = R.TOP_K) -> DataFrame:
    """A day's named top-``k`` leaderboard computed straight from the raw log."""
    rows = R.filter_day_type(clean_rows(spark, folder, with_city=False), day, course_type)
    days = spark.range(1).select(F.lit(day).alias("day"))
    return leaderboards(R.course_visits(rows), tables.course_catalog(spark, folder), days, k)


def publish_all_leaderboards(spark: SparkSession, folder: str, out: str | None = None,
                             k: int = R.TOP_K) -> DataFrame:
    """The named leaderboard of every day in the stored daily report, one JSON document per
    day written under ``out/day=<day>/``."""
    out = out or fresh_folder(spark, "leaderboards")
    stored = tables.stored_report(spark, folder, "day_top")
    boards = leaderboards(stored, tables.course_catalog(spark, folder), stored.select("day").distinct(), k)
    boards.write.mode("overwrite").partitionBy("day").text(out)
    written = spark.read.text(out)
    day = F.col("day") if "day" in written.columns else F.lit(None)  # an empty store leaves no folder for a day
    return written.select(day.cast("string").alias("day"), F.col("value").alias("leaderboard"))


def enrich_course_name(spark: SparkSession, folder: str) -> DataFrame:
    """The stored daily report with each course's display name (null when it has none)."""
    stored = tables.stored_report(spark, folder, "day_top")
    names = broadcast_if_small(tables.course_catalog(spark, folder).select("courseId", "name"))
    return stored.join(names, "courseId", "left").select("day", "courseId", "times", "name")


# Reconciliation.


def report_drift(spark: SparkSession, folder: str, course_type: str = R.DEFAULT_TYPE) -> DataFrame:
    """Stored daily counts that differ from a recomputation, on days both sides have."""
    stored = tables.stored_report(spark, folder, "day_top").select(
        "day", "courseId", F.col("times").alias("stored_times")
    )
    rows = R.filter_day_type(clean_rows(spark, folder, with_city=False), None, course_type)
    computed = R.course_visits(rows).select("day", "courseId", F.col("times").alias("computed_times")).checkpoint()
    both_days = stored.select("day").distinct().join(computed.select("day").distinct(), "day")
    joined = stored.join(computed, ["day", "courseId"], "full").join(both_days, "day", "left_semi")
    differs = ~F.col("stored_times").eqNullSafe(F.col("computed_times"))
    return joined.where(differs).select("day", "courseId", "stored_times", "computed_times")


def store_consistency_check(spark: SparkSession, folder: str, n: int = R.CITY_TOP_N) -> DataFrame:
    """Stored city-report rows that break its ranking rule or disagree with the daily report."""
    city = tables.stored_report(spark, folder, "city_top")
    day_top = tables.stored_report(spark, folder, "day_top").select(
        "day", "courseId", F.col("times").alias("day_times")
    )
    ranked = R.rank_within(city, ["day", "city"], "times", "_position")
    joined = ranked.join(day_top, ["day", "courseId"], "left")
    problems = F.array_compact(
        F.array(
            F.when(F.col("timesRank") != F.col("_position"), F.lit("rank_mismatch")),
            F.when(F.col("timesRank") > n, F.lit("over_limit")),
            F.when(F.col("day_times").isNull(), F.lit("missing_in_day_top")),
            F.when(F.col("day_times") < F.col("times"), F.lit("exceeds_day_top")),
        )
    )
    return joined.select("day", "courseId", "city", F.explode(problems).alias("problem")).distinct()


def late_days(clean: DataFrame, lag_hours: int = LATE_LAG_HOURS, zone: str = SITE_ZONE,
              course_type: str = R.DEFAULT_TYPE) -> DataFrame:
    """Days whose reports, published ``lag_hours`` after the site day ends, missed lines.

    ``clean`` needs ``day``, ``courseType`` and ``received_at``. The
    publication instant of a day is midnight after it, in the site zone, plus
    the lag; ``make_timestamp`` with an explicit zone keeps it independent of
    the session zone.
    """
    rows = R.filter_day_type(clean, None, course_type)
    next_day = F.date_add(F.to_date("day"), 1)
    published = F.make_timestamp(
        F.year(next_day), F.month(next_day), F.dayofmonth(next_day), F.lit(lag_hours), F.lit(0), F.lit(0),
        F.lit(zone),
    )
    late = rows.where(F.col("received_at") > published)
    return late.groupBy("day").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def late_day_rerun(spark: SparkSession, folder: str, lag_hours: int = LATE_LAG_HOURS) -> DataFrame:
    """Find the days whose published reports missed late lines and republish those days."""
    clean_path, store = prepare(spark, folder)
    days = late_days(clean_rows(spark, folder, with_city=False), lag_hours).checkpoint()
    clean = logstore.read_clean_log(spark, clean_path)
    rows = R.filter_day_type(clean, None).join(days.select("day"), "day", "left_semi")
    publish_days(store, R.all_reports(rows))
    return days


# DuckDB statements of the same jobs, over the raw tables.

REPORTS_OF_DUCKDB_CTES = r"""
, arts AS (SELECT * FROM clean WHERE courseType = 'article' {where}),
 per_city AS (SELECT day, courseId, city, count(*) AS times, sum(traffic) AS traffics FROM arts GROUP BY ALL),
 per_course AS (SELECT day, courseId, CAST(sum(times) AS BIGINT) AS times, CAST(sum(traffics) AS BIGINT) AS traffics
                FROM per_city GROUP BY day, courseId),
 ranked AS (SELECT day, courseId, city, times,
            CAST(row_number() OVER (PARTITION BY day, city ORDER BY times DESC, courseId) AS INTEGER) AS timesRank
            FROM per_city),
 reports AS (
  SELECT 'day_top' AS report, day, courseId, CAST(NULL AS VARCHAR) AS city, times AS value, CAST(NULL AS INTEGER) AS timesRank FROM per_course
  UNION ALL SELECT 'city_top', day, courseId, city, times, timesRank FROM ranked WHERE timesRank <= 3
  UNION ALL SELECT 'traffic_top', day, courseId, NULL, traffics, NULL FROM per_course)
"""
STORES_DUCKDB_CTES = """
, stores AS (
  SELECT 'day_top' AS report, day, courseId, CAST(NULL AS VARCHAR) AS city, times AS value, CAST(NULL AS INTEGER) AS timesRank FROM day_top_store
  UNION ALL SELECT 'city_top', day, courseId, city, times, timesRank FROM city_top_store
  UNION ALL SELECT 'traffic_top', day, courseId, NULL, traffics, NULL FROM traffic_top_store)
"""
_DAY = "'2024-03-02'"

REPORT_JOB_DUCKDB = over_clean_log(REPORTS_OF_DUCKDB_CTES.format(where=f"AND day = {_DAY}") + "SELECT * FROM reports")
BACKFILL_REPORTS_DUCKDB = over_clean_log(REPORTS_OF_DUCKDB_CTES.format(where="") + "SELECT * FROM reports")
PUBLISH_DAY_TOP_DUCKDB = over_clean_log(
    REPORTS_OF_DUCKDB_CTES.format(where=f"AND day = {_DAY}")
    + f"SELECT day, courseId, times FROM day_top_store WHERE day <> {_DAY} "
    "UNION ALL SELECT day, courseId, value FROM reports WHERE report = 'day_top'"
)
PUBLISH_CITY_TOP_DUCKDB = over_clean_log(
    REPORTS_OF_DUCKDB_CTES.format(where=f"AND day = {_DAY}")
    + f"SELECT day, courseId, city, times, timesRank FROM city_top_store WHERE day <> {_DAY} "
    "UNION ALL SELECT day, courseId, city, value, timesRank FROM reports WHERE report = 'city_top'"
)
PUBLISH_TRAFFIC_TOP_DUCKDB = over_clean_log(
    REPORTS_OF_DUCKDB_CTES.format(where=f"AND day = {_DAY}")
    + f"SELECT day, courseId, traffics FROM traffic_top_store WHERE day <> {_DAY} "
    "UNION ALL SELECT day, courseId, value FROM reports WHERE report = 'traffic_top'"
)
REPLACE_REPORT_DAY_DUCKDB = "WITH unused_ AS (SELECT 1)" + STORES_DUCKDB_CTES + "SELECT * FROM stores WHERE day <> '2024-02-20'"
SCAN_REPORT_STORE_DUCKDB = f"SELECT courseId, times FROM day_top_store WHERE day = {_DAY}"

_BOARD = """
, top AS (SELECT day, courseId, times, row_number() OVER (PARTITION BY day ORDER BY times DESC, courseId) AS r
          FROM counts QUALIFY r <= 5),
 named AS (SELECT t.*, c.name FROM top t LEFT JOIN course_catalog c ON c.courseId = t.courseId),
 boards AS (SELECT day, to_json(list(struct_pack(name := name, value := times) ORDER BY r)) AS leaderboard
            FROM named GROUP BY day)
"""
LEADERBOARD_JSON_DUCKDB = (
    f"WITH counts AS (SELECT day, courseId, times FROM day_top_store WHERE day = {_DAY})" + _BOARD
    + f"SELECT {_DAY} AS day, coalesce((SELECT any_value(leaderboard) FROM boards), '[]') AS leaderboard"
)
LEADERBOARD_FROM_LOG_DUCKDB = over_clean_log(
    ", counts AS (SELECT day, courseId, count(*) AS times FROM clean WHERE day = '2024-03-05' "
    "AND courseType = 'article' GROUP BY ALL)" + _BOARD
    + "SELECT '2024-03-05' AS day, coalesce((SELECT any_value(leaderboard) FROM boards), '[]') AS leaderboard"
)
PUBLISH_ALL_LEADERBOARDS_DUCKDB = (
    "WITH counts AS (SELECT day, courseId, times FROM day_top_store)" + _BOARD + "SELECT day, leaderboard FROM boards"
)
ENRICH_COURSE_NAME_DUCKDB = (
    "SELECT s.day, s.courseId, s.times, c.name FROM day_top_store s LEFT JOIN course_catalog c ON c.courseId = s.courseId"
)
REPORT_DRIFT_DUCKDB = over_clean_log(
    ", comp AS (SELECT day, courseId, count(*) AS computed_times FROM clean WHERE courseType = 'article' GROUP BY ALL),"
    " days AS (SELECT DISTINCT day FROM day_top_store INTERSECT SELECT DISTINCT day FROM comp) "
    "SELECT coalesce(s.day, c.day) AS day, coalesce(s.courseId, c.courseId) AS courseId, s.times AS stored_times, "
    "c.computed_times FROM day_top_store s FULL JOIN comp c ON c.day = s.day AND c.courseId = s.courseId "
    "WHERE coalesce(s.day, c.day) IN (SELECT day FROM days) AND s.times IS DISTINCT FROM c.computed_times"
)
STORE_CONSISTENCY_CHECK_DUCKDB = """
WITH r AS (SELECT c.*, row_number() OVER (PARTITION BY c.day, c.city ORDER BY c.times DESC, c.courseId) AS pos,
                  d.times AS day_times
           FROM city_top_store c LEFT JOIN day_top_store d ON d.day = c.day AND d.courseId = c.courseId)
SELECT DISTINCT day, courseId, city, problem FROM (
  SELECT day, courseId, city, 'rank_mismatch' AS problem FROM r WHERE timesRank <> pos
  UNION ALL SELECT day, courseId, city, 'over_limit' FROM r WHERE timesRank > 3
  UNION ALL SELECT day, courseId, city, 'missing_in_day_top' FROM r WHERE day_times IS NULL
  UNION ALL SELECT day, courseId, city, 'exceeds_day_top' FROM r WHERE day_times < times)"""
LATE_DAY_RERUN_DUCKDB = over_clean_log(
    ", late AS (SELECT day, received_at FROM clean WHERE courseType = 'article' AND received_at > "
    "timezone('Asia/Shanghai', CAST(day AS DATE) + INTERVAL 1 DAY + INTERVAL 2 HOUR)) "
    "SELECT day, count(*) AS late_rows, min(received_at) AS first_received, max(received_at) AS last_received "
    "FROM late GROUP BY day"
)
