"""Ingest jobs: raw lines to the clean log, directly or through staged text.

Each job writes its tables under an output folder it is given and returns the
result read back from storage, so what callers see is what was written.
The clean rows (with the address lookup) and the rejects are two scans of the
input rather than one copy of it held in memory, which keeps memory flat at any
input size. Only the first pass of the two-step ingest keeps its few short
fields, on disk, so that it reads the raw log once.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse import SITE_ZONE
from coursepulse.functions import logline as L
from coursepulse.operators.geo import CityLocator
from coursepulse.operators.parse import (
    clean_columns,
    parse_access_lines,
    parse_staged_lines,
    rejected,
    staged_fields,
    staged_text,
    valid,
)
from coursepulse.sources import logstore, tables
from coursepulse.sources.text import read_lines
from coursepulse.sources.workspace import fresh_folder
from coursepulse.plans.clean_log import IP_CITY_DUCKDB_CTES, PARSED_ONCE_DUCKDB_CTES, clean_rows, over_clean_log

DAILY_LOAD_DAY = "2024-03-07"


def ingest(log: DataFrame, ranges: DataFrame, out: str, zone: str = SITE_ZONE) -> None:
    """Write ``out/clean_log`` (Parquet by day) and ``out/rejects`` from raw log rows."""
    parsed = parse_access_lines(log, zone)
    logstore.write_clean_log(CityLocator(ranges).locate(valid(parsed)), f"{out}/clean_log")
    logstore.write_rejects(rejected(parsed), f"{out}/rejects")


def ingest_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Raw access log to the typed, geolocated clean log partitioned by day, with rejects.

    Returns the clean table as written. Rerunning replaces both tables with
    the same content.
    """
    out = out or fresh_folder(spark, "ingest")
    ingest(tables.access_log(spark, folder), tables.ip_ranges(spark, folder), out)
    return logstore.read_clean_log(spark, f"{out}/clean_log")


def refuse_rejects(spark: SparkSession, path: str) -> None:
    """Fail the job if ``path`` holds a rejected line; the message shows the first."""
    found = logstore.read_rejects(spark, path).head()
    if found:
        raise ValueError(f"malformed line ({found.reason}): {found.line!r}; see {path}")


def format_logs(log: DataFrame, out: str, zone: str = SITE_ZONE, strict: bool = False) -> None:
    """First pass: ``out/staged`` tab-separated text of lines with enough tokens and a real
    time; ``out/rejects`` for the others (too_few_fields or bad_timestamp).

    With ``strict``, a rejected line fails the job before the text is written."""
    bad = F.col("stage_reason").isNotNull()
    fields = staged_fields(log, zone).select(
        "datetime", "url", "traffic", "ip", "stage_reason", F.when(bad, F.col("line")).alias("line")
    ).persist(StorageLevel.DISK_ONLY)
    try:
        logstore.write_rejects(fields.where(bad).select("line", F.col("stage_reason").alias("reason")), f"{out}/rejects")
        if strict:
            refuse_rejects(log.sparkSession, f"{out}/rejects")
        staged_text(fields.where(~bad)).write.mode("overwrite").text(f"{out}/staged")
    finally:
        fields.unpersist(blocking=True)


def format_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Raw log to staged four-field text; returns the fields of the staged rows.

    They are taken from the log, since a tab inside a value can't be told from one between fields in the text.
    """
    log = tables.access_log(spark, folder)
    format_logs(log, out or fresh_folder(spark, "format"))
    return staged_fields(log).where(F.col("stage_reason").isNull()).select("datetime", "url", "traffic", "ip")


def read_staged_text(spark: SparkSession, path: str) -> DataFrame:
    """Staged text files as ``datetime, url, traffic, ip`` (fields after the fourth ignored)."""
    fields = F.split(F.col("line"), "\t", -1)
    return read_lines(spark, path).select(
        F.get(fields, 0).alias("datetime"),
        F.get(fields, 1).alias("url"),
        F.get(fields, 2).alias("traffic"),
        F.get(fields, 3).alias("ip"),
    )


def clean_staged(staged: DataFrame, ranges: DataFrame, out: str, strict: bool = False) -> None:
    """Second pass: staged lines (column ``line``) to ``out/clean_log`` and ``out/rejects``.

    With ``strict``, a rejected line fails the job before the clean log is written."""
    parsed = parse_staged_lines(staged)
    logstore.write_rejects(rejected(parsed), f"{out}/rejects")
    if strict:
        refuse_rejects(staged.sparkSession, f"{out}/rejects")
    logstore.write_clean_log(CityLocator(ranges).locate(valid(parsed)), f"{out}/clean_log")


def clean_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Staged tab-separated lines to the clean log, replacing the whole table."""
    out = out or fresh_folder(spark, "clean")
    clean_staged(tables.staged_log(spark, folder), tables.ip_ranges(spark, folder), out)
    return logstore.read_clean_log(spark, f"{out}/clean_log")


def load_day(log: DataFrame, ranges: DataFrame, clean_path: str, day: str, zone: str = SITE_ZONE) -> None:
    """Replace only partition ``day`` of the clean table with that day's clean rows."""
    logstore.check_day(day)
    rows = valid(parse_access_lines(log, zone)).where(F.col("day") == F.lit(day))
    logstore.replace_clean_day(CityLocator(ranges).locate(rows), clean_path, day)


def daily_load_job(spark: SparkSession, folder: str, day: str = DAILY_LOAD_DAY,
                   clean_path: str | None = None) -> DataFrame:
    """Load one site day of the raw log into the clean table; returns that day as stored."""
    clean_path = clean_path or f"{fresh_folder(spark, 'daily-load')}/clean_log"
    load_day(tables.access_log(spark, folder), tables.ip_ranges(spark, folder), clean_path, day)
    return logstore.read_clean_log(spark, clean_path).where(F.col("day") == F.lit(day))


def dedup_clean(log: DataFrame, ranges: DataFrame, zone: str = SITE_ZONE) -> DataFrame:
    """The clean log with collector re-deliveries removed: one row per ``(file, line_no)``.

    Copies of a line are identical, so any one is kept. The de-duplication is
    a hash aggregation on the two keys, partial before the shuffle.
    """
    once = log.dropDuplicates(["file", "line_no"])
    rows = CityLocator(ranges).locate(valid(parse_access_lines(once, zone)))
    return rows.select("file", "line_no", *clean_columns(rows).columns)


def dedup_clean_log(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the de-duplicated clean log partitioned by day and return it as written."""
    out = out or fresh_folder(spark, "dedup")
    rows = dedup_clean(tables.access_log(spark, folder), tables.ip_ranges(spark, folder))
    rows.write.mode("overwrite").partitionBy("day").parquet(out)
    return logstore.read_numbered_clean_log(spark, out)


# Field-level views of the parse, one step at a time.


def extract_log_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Address, bracketed time, size and referer URL of every line with enough tokens, as text."""
    toks = tables.access_log(spark, folder).select(L.tokens(F.col("line")).alias("t"))
    t = F.col("t")
    return toks.where(F.size(t) >= L.MIN_TOKENS).select(
        L.token(t, 0).alias("ip"),
        L.raw_log_time(t).alias("time"),
        L.token(t, 9).alias("traffic"),
        L.url_text(t).alias("url"),
    )


def normalize_log_time(spark: SparkSession, folder: str, zone: str = SITE_ZONE) -> DataFrame:
    """Each distinct bracketed time with its site date-time, null when it is not a real instant."""
    toks = tables.access_log(spark, folder).select(L.tokens(F.col("line")).alias("t"))
    raw = toks.where(F.size("t") >= L.MIN_TOKENS).select(L.raw_log_time(F.col("t")).alias("raw_time")).distinct()
    fields = raw.withColumn("_fields", L.log_time_fields(F.col("raw_time")))
    return fields.select("raw_time", L.site_datetime(L.log_instant(F.col("_fields")), zone).alias("datetime"))


def extract_course(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct referer URL with its course type, course id and status (ok, bad_url, bad_course_id)."""
    toks = tables.access_log(spark, folder).select(L.tokens(F.col("line")).alias("t"))
    urls = toks.where(F.size("t") >= L.MIN_TOKENS).select(L.url_text(F.col("t")).alias("url")).distinct()
    parts = urls.withColumn("_parts", L.url_parts(F.col("url")))
    enough = F.size("_parts") >= 4
    typed = parts.withColumns(
        {
            "courseType": F.when(enough, F.get(F.col("_parts"), 2)),
            "courseId": F.when(enough, L.strict_bigint(F.get(F.col("_parts"), 3))),
        }
    )
    status = F.when(~enough, F.lit(L.BAD_URL)).when(F.col("courseId").isNull(), F.lit(L.BAD_COURSE_ID)).otherwise(
        F.lit("ok")
    )
    return typed.select("url", "courseType", "courseId", status.alias("status"))


def quarantine_malformed(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rejected lines with ``file, line_no, line, reason``, written as their own table."""
    out = out or fresh_folder(spark, "quarantine")
    parsed = parse_access_lines(tables.access_log(spark, folder))
    rejected(parsed).select("file", "line_no", "line", "reason").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# DuckDB statements of the same jobs, over the raw tables.

_CLEAN_SELECT = 'SELECT url, courseType, courseId, traffic, ip, city, "time", "day" FROM clean'

INGEST_JOB_DUCKDB = over_clean_log(_CLEAN_SELECT)
DAILY_LOAD_JOB_DUCKDB = over_clean_log(_CLEAN_SELECT + " WHERE day = '2024-03-07'")
DEDUP_CLEAN_LOG_DUCKDB = (
    "WITH" + PARSED_ONCE_DUCKDB_CTES
    + '\nSELECT file, line_no, url, courseType, courseId, traffic, ip, city, "time", "day" FROM clean'
)
QUARANTINE_MALFORMED_DUCKDB = over_clean_log(
    "SELECT file, line_no, line, reason FROM parsed WHERE reason IS NOT NULL"
)
FORMAT_JOB_DUCKDB = over_clean_log(
    "SELECT strftime(timezone('Asia/Shanghai', event_time), '%Y-%m-%d %H:%M:%S') AS datetime, url, "
    "size_text AS traffic, ip FROM typed WHERE n_tokens >= 11 AND event_time IS NOT NULL"
)
EXTRACT_LOG_FIELDS_DUCKDB = over_clean_log(
    "SELECT ip, raw_time AS time, size_text AS traffic, url FROM fields WHERE n_tokens >= 11"
)
NORMALIZE_LOG_TIME_DUCKDB = over_clean_log(
    "SELECT raw_time, any_value(strftime(timezone('Asia/Shanghai', event_time), '%Y-%m-%d %H:%M:%S')) AS datetime "
    "FROM typed WHERE n_tokens >= 11 GROUP BY raw_time"
)
EXTRACT_COURSE_DUCKDB = over_clean_log(
    "SELECT url, any_value(courseType) AS courseType, any_value(courseId) AS courseId, "
    "any_value(CASE WHEN len(parts) < 4 THEN 'bad_url' WHEN courseId IS NULL THEN 'bad_course_id' ELSE 'ok' END) AS status "
    "FROM typed WHERE n_tokens >= 11 GROUP BY url"
)
CLEAN_JOB_DUCKDB = r"""
WITH staged AS (
  SELECT line, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM staged_log
), fields AS (
  SELECT *, len(f) AS n, f[1] AS stamp, f[2] AS url, f[3] AS size_text, f[4] AS ip,
         string_split(regexp_replace(replace(f[2], '//', '/'), '/+$', ''), '/') AS parts
  FROM staged
), typed AS (
  SELECT *, CASE WHEN len(parts) >= 4 THEN parts[3] END AS courseType,
    CASE WHEN len(parts) >= 4 AND regexp_full_match(parts[4], '[+-]?[0-9]+') THEN TRY_CAST(parts[4] AS BIGINT) END AS courseId,
    CASE WHEN regexp_full_match(size_text, '[+-]?[0-9]+') THEN TRY_CAST(size_text AS BIGINT) END AS traffic
  FROM fields
), parsed AS (
  SELECT *, CASE WHEN n < 4 THEN 'too_few_fields' WHEN NOT contains(stamp, ' ') THEN 'bad_timestamp'
    WHEN len(parts) < 4 THEN 'bad_url' WHEN courseId IS NULL THEN 'bad_course_id'
    WHEN traffic IS NULL THEN 'bad_traffic' END AS reason
  FROM typed
),""" + IP_CITY_DUCKDB_CTES + r"""
SELECT url, courseType, courseId, traffic, ip, city,
       substr(stamp, strpos(stamp, ' ') + 1) AS "time", split_part(stamp, ' ', 1) AS "day"
FROM clean"""


# Single steps of the two jobs, over the site's tables.


def scan_staged_log(spark: SparkSession, folder: str) -> DataFrame:
    """Staged lines as their four text fields ``datetime, url, traffic, ip`` (later fields ignored,
    missing ones null)."""
    fields = F.split(F.col("line"), "\t", -1)
    return tables.staged_log(spark, folder).select(
        F.get(fields, 0).alias("datetime"), F.get(fields, 1).alias("url"),
        F.get(fields, 2).alias("traffic"), F.get(fields, 3).alias("ip"),
    )


def derive_day_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct staged date-time with the partition day and time of day it splits into
    (text before and after the first space; null time when there is no space)."""
    stamps = scan_staged_log(spark, folder).where(F.col("ip").isNotNull()).select("datetime").distinct()
    halves = F.split(F.col("datetime"), " ", 2)
    return stamps.select("datetime", F.get(halves, 0).alias("day"), F.get(halves, 1).alias("time"))


def type_clean_log(spark: SparkSession, folder: str) -> DataFrame:
    """Valid raw lines typed and laid out in the eight clean-log columns, without writing them."""
    return clean_columns(clean_rows(spark, folder))


def scan_clean_log(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the clean log, then scan it back with its schema (``day`` stays text)."""
    out = out or fresh_folder(spark, "scan-clean")
    ingest(tables.access_log(spark, folder), tables.ip_ranges(spark, folder), out)
    return logstore.read_clean_log(spark, f"{out}/clean_log")


SCAN_STAGED_LOG_DUCKDB = (
    "SELECT f[1] AS datetime, f[2] AS url, f[3] AS traffic, f[4] AS ip "
    "FROM (SELECT string_split(line, chr(9)) AS f FROM staged_log)"
)
DERIVE_DAY_TIME_DUCKDB = (
    "SELECT DISTINCT f[1] AS datetime, split_part(f[1], ' ', 1) AS day, "
    "CASE WHEN strpos(f[1], ' ') > 0 THEN substr(f[1], strpos(f[1], ' ') + 1) END AS time "
    "FROM (SELECT string_split(line, chr(9)) AS f FROM staged_log) WHERE f[4] IS NOT NULL"
)
