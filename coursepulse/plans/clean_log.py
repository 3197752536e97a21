"""The clean log built straight from the raw access log (parse, check, geolocate).

Parsing and the range lookup are narrow (no shuffle): the address table is
broadcast after its size bound is checked, so building the clean log costs one
pass over the raw lines wherever it is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coursepulse import SITE_ZONE
from coursepulse.operators.geo import CityLocator
from coursepulse.operators.parse import parse_access_lines, rejected, valid
from coursepulse.sources import tables


def parsed_log(spark: SparkSession, folder: str, zone: str = SITE_ZONE) -> DataFrame:
    """Every access-log row, repeats included, with its parsed fields and ``reason``."""
    return parse_access_lines(tables.access_log(spark, folder), zone)


def locator(spark: SparkSession, folder: str) -> CityLocator:
    return CityLocator(tables.ip_ranges(spark, folder))


def clean_rows(spark: SparkSession, folder: str, with_city: bool = True, zone: str = SITE_ZONE) -> DataFrame:
    """Valid access-log rows with the clean columns, ``event_time`` and the row's
    ``file, line_no, received_at, line``; ``city`` added when ``with_city``."""
    rows = valid(parsed_log(spark, folder, zone))
    return locator(spark, folder).locate(rows) if with_city else rows


def rejected_rows(spark: SparkSession, folder: str, zone: str = SITE_ZONE) -> DataFrame:
    """Rejected access-log rows with ``reason``."""
    return rejected(parsed_log(spark, folder, zone))


# DuckDB statements over the raw tables registered as views under their own
# names. They restate the parsing and lookup rules without Spark, so tests can
# compare every query against an independent implementation.

PARSED_LOG_DUCKDB_CTES = r"""
tokens AS (
  SELECT file, line_no, received_at, line, string_split(rtrim(line, ' '), ' ') AS t
  FROM access_log
), fields AS (
  SELECT *, len(t) AS n_tokens, t[4] || ' ' || t[5] AS raw_time,
         replace(t[11], '"', '') AS url, t[10] AS size_text, t[1] AS ip, t[9] AS status
  FROM tokens
), cut AS (
  SELECT *, regexp_extract(raw_time, '(?s)^[^\[]*\[(.*)\][^\]]*$', 1) AS inner_time,
         string_split(regexp_replace(replace(url, '//', '/'), '/+$', ''), '/') AS parts
  FROM fields
), typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(inner_time, '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}')
         THEN try_strptime(inner_time, '%d/%m/%Y:%H:%M:%S %z') END AS event_time,
    CASE WHEN len(parts) >= 4 THEN parts[3] END AS courseType,
    CASE WHEN len(parts) >= 4 AND regexp_full_match(parts[4], '[+-]?[0-9]+')
         THEN TRY_CAST(parts[4] AS BIGINT) END AS courseId,
    CASE WHEN regexp_full_match(size_text, '[+-]?[0-9]+') THEN TRY_CAST(size_text AS BIGINT) END AS traffic
  FROM cut
), parsed AS (
  SELECT file, line_no, received_at, line, event_time, url, courseType, courseId, traffic, ip, status,
    strftime(timezone('Asia/Shanghai', event_time), '%H:%M:%S') AS "time",
    strftime(timezone('Asia/Shanghai', event_time), '%Y-%m-%d') AS "day",
    CASE WHEN n_tokens < 11 THEN 'too_few_fields'
         WHEN event_time IS NULL THEN 'bad_timestamp'
         WHEN len(parts) < 4 THEN 'bad_url'
         WHEN courseId IS NULL THEN 'bad_course_id'
         WHEN traffic IS NULL THEN 'bad_traffic' END AS reason
  FROM typed
)"""
"""DuckDB CTEs ending in ``parsed``: every access-log row with its fields and reject reason."""

IP_CITY_DUCKDB_CTES = r"""
ip_numbers AS (
  SELECT ip, CASE WHEN regexp_full_match(ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
                   AND list_max(list_transform(string_split(ip, '.'), lambda x: CAST(x AS BIGINT))) <= 255
              THEN list_reduce(list_transform(string_split(ip, '.'), lambda x: CAST(x AS BIGINT)), lambda a, b: a * 256 + b)
              END AS ipn
  FROM (SELECT DISTINCT ip FROM parsed WHERE reason IS NULL)
), ip_matches AS (
  SELECT n.ip, r.city, r.ip_start,
         row_number() OVER (PARTITION BY n.ip ORDER BY r.ip_end - r.ip_start, r.ip_start DESC, r.city NULLS LAST) AS pick
  FROM ip_numbers n JOIN ip_ranges r
    ON r.ip_start <= r.ip_end AND n.ipn BETWEEN r.ip_start AND r.ip_end
), ip_city AS (
  SELECT n.ip, coalesce(m.city, 'unknown') AS city,
         CASE WHEN n.ipn IS NULL THEN 'not_address' WHEN m.ip IS NULL THEN 'no_range'
              WHEN m.city IS NULL THEN 'null_city' END AS cause
  FROM ip_numbers n LEFT JOIN (SELECT * FROM ip_matches WHERE pick = 1) m ON m.ip = n.ip
), clean AS (
  SELECT p.*, c.city FROM parsed p JOIN ip_city c ON c.ip = p.ip WHERE p.reason IS NULL
)"""
"""DuckDB CTEs ending in ``clean``: valid rows with their city (after the ``parsed`` CTEs)."""

CLEAN_LOG_DUCKDB_CTES = PARSED_LOG_DUCKDB_CTES + "," + IP_CITY_DUCKDB_CTES

CLEAN_LOG_DUCKDB = (
    "WITH" + CLEAN_LOG_DUCKDB_CTES
    + "\nSELECT url, courseType, courseId, traffic, ip, city, \"time\", \"day\" FROM clean"
)
"""The clean log in DuckDB."""

CLEAN_LOG_DUCKDB_WITH = "WITH" + CLEAN_LOG_DUCKDB_CTES + ",\n"
"""Prefix for DuckDB statements over ``parsed``, ``ip_city`` and ``clean``; add CTEs or a
``_ AS (SELECT 1)`` placeholder, then the final SELECT."""


def over_clean_log(body: str) -> str:
    """A DuckDB statement whose FROM clauses may use ``parsed``, ``ip_city`` and ``clean``."""
    return CLEAN_LOG_DUCKDB_WITH + "unused_ AS (SELECT 1)" + ("" if body.startswith(",") else "\n") + body

PARSED_ONCE_DUCKDB_CTES = (
    "\naccess_log_once AS (SELECT * FROM access_log QUALIFY row_number() OVER (PARTITION BY file, line_no) = 1),"
    + (PARSED_LOG_DUCKDB_CTES + "," + IP_CITY_DUCKDB_CTES).replace("FROM access_log\n", "FROM access_log_once\n")
)
"""The DuckDB CTEs over the access log with one row per ``(file, line_no)``."""
