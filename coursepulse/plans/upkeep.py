"""Keep a clean log and its report store up to date: new lines, erased addresses, small files."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse import SITE_ZONE
from coursepulse.operators import reports as R
from coursepulse.operators.geo import CityLocator
from coursepulse.operators.parse import parse_access_lines, rejected, valid
from coursepulse.plans.clean_log import over_clean_log
from coursepulse.plans.ingest import ingest
from coursepulse.plans.publish import REPORTS_OF_DUCKDB_CTES, STORES_DUCKDB_CTES, republish, store_reports
from coursepulse.schemas import CLEAN_LOG, REJECTS
from coursepulse.sources import logstore, tables
from coursepulse.sources.report_store import REPORTS, ReportStore, import_store
from coursepulse.sources.workspace import fresh_folder

FIRST_RUN_UNTIL = datetime(2024, 3, 9, 16, tzinfo=timezone.utc)
"""Midnight of 10 March 2024 at the site."""
ERASED_ADDRESS = "10.188.7.21"


# New lines.


def last_run(spark: SparkSession, out: str) -> tuple[int, int | None]:
    """Number of the last finished run under ``out`` and up to where it took the log in (microseconds since 1970)."""
    try:
        runs = spark.read.schema("run int, until long").option("recursiveFileLookup", "true").parquet(f"{out}/runs")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, None
    done = runs.agg(F.max("run"), F.max("until")).first()
    return done[0] or 0, done[1]


def update(log: DataFrame, ranges: DataFrame, out: str, store: ReportStore, until: datetime | None = None,
           zone: str = SITE_ZONE, course_type: str = R.DEFAULT_TYPE) -> DataFrame:
    """Take in the lines received since the last run and before ``until``, and republish the days they belong to.

    Without ``until``, all lines that are there are taken in. Each run adds its own folder to
    ``out/clean_log`` and ``out/rejects`` and is noted in ``out/runs`` at its very end. A run that
    failed is therefore repeated under the same number, replaces what it wrote and counts no line
    twice. Lines without a time of receipt are taken in by the first run only. Returns the
    republished days as now stored.
    """
    spark, received = log.sparkSession, F.col("received_at")
    done, since = last_run(spark, out)
    if since is not None:
        log = log.where(received >= F.timestamp_micros(F.lit(since)))
    if until is None:
        newest = log.agg(F.unix_micros(F.max(received))).first()[0]
        if newest is None:
            return republish(store, log, [])
        end = newest + 1
    else:
        end = int(until.timestamp()) * 1_000_000 + until.microsecond
    before = received < F.timestamp_micros(F.lit(end))
    parsed = parse_access_lines(log.where(before if since is not None else before | received.isNull()), zone)
    run = f"run={done + 1}"
    logstore.write_clean_log(CityLocator(ranges).locate(valid(parsed)), f"{out}/clean_log/{run}")
    logstore.write_rejects(rejected(parsed), f"{out}/rejects/{run}")
    new = R.filter_day_type(logstore.read_clean_log(spark, f"{out}/clean_log/{run}"), None, course_type)
    days = [r.day for r in new.select("day").distinct().collect()]
    stored = republish(store, logstore.read_clean_log(spark, f"{out}/clean_log"), days, course_type)
    spark.createDataFrame([(done + 1, max(end, since or end))], "run int, until long").write.mode("overwrite").parquet(
        f"{out}/runs/{run}")
    return stored


# Erased addresses.


def erase_address(spark: SparkSession, out: str, store: ReportStore, address: str) -> DataFrame:
    """Remove a client address from ``out/clean_log`` and ``out/rejects`` and republish the days it was seen on.

    The address is compared as exact text. The reports are replaced first and the clean log last, so a
    failed run can be repeated: it still finds the days. Works on the logs of :func:`update` too.
    Returns the republished days as now stored.
    """
    clean = spark.read.schema(CLEAN_LOG).parquet(f"{out}/clean_log")
    rejects = spark.read.schema(REJECTS).parquet(f"{out}/rejects")
    runs = [c for c in clean.columns if c == "run"]
    gone = F.col("ip").eqNullSafe(F.lit(address))
    days = [r.day for r in clean.where(gone).select("day").distinct().collect()]
    stored = republish(store, clean.where(~gone), days)
    logstore.erase_rows(rejects, F.substring_index("line", " ", 1).eqNullSafe(F.lit(address)), f"{out}/rejects", [*runs, "reason"])
    logstore.erase_rows(clean, gone, f"{out}/clean_log", [*runs, "day"])
    return stored


# Queries over the site's tables (the store is imported into a fresh folder).


def _stores(spark: SparkSession, folder: str, root: str) -> ReportStore:
    return import_store(spark, root, *[tables.stored_report(spark, folder, r) for r in ("day_top", "city_top", "traffic_top")])


def incremental_update_job(spark: SparkSession, folder: str, first_until: datetime = FIRST_RUN_UNTIL) -> DataFrame:
    """Take the log in with two runs, parted at ``first_until``; the reports of the days that the second one touched."""
    out = fresh_folder(spark, "update")
    store = _stores(spark, folder, f"{out}/store")
    log, ranges = tables.access_log(spark, folder), tables.ip_ranges(spark, folder)
    update(log, ranges, out, store, first_until)
    return update(log, ranges, out, store)


def erase_address_job(spark: SparkSession, folder: str, address: str = ERASED_ADDRESS) -> DataFrame:
    """Ingest the log, erase one address from it and return the republished reports of the days it was seen on."""
    out = fresh_folder(spark, "erase")
    store = _stores(spark, folder, f"{out}/store")
    ingest(tables.access_log(spark, folder), tables.ip_ranges(spark, folder), out)
    return erase_address(spark, out, store, address)


def report_store_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the three stored reports with one file a day; all their rows, read back."""
    store = _stores(spark, folder, fresh_folder(spark, "compaction"))
    for report in REPORTS:
        store.compact(report)
    return store_reports(store)


# DuckDB statements of the same jobs, over the raw tables.

INCREMENTAL_UPDATE_JOB_DUCKDB = over_clean_log(REPORTS_OF_DUCKDB_CTES.format(
    where="AND day IN (SELECT day FROM clean WHERE courseType = 'article' AND received_at >= TIMESTAMPTZ '2024-03-09 16:00:00+00')"
) + "SELECT * FROM reports")
ERASE_ADDRESS_JOB_DUCKDB = over_clean_log(REPORTS_OF_DUCKDB_CTES.format(
    where=f"AND ip <> '{ERASED_ADDRESS}' AND day IN (SELECT day FROM clean WHERE ip = '{ERASED_ADDRESS}')"
) + "SELECT * FROM reports")
REPORT_STORE_COMPACTION_DUCKDB = "WITH unused_ AS (SELECT 1)" + STORES_DUCKDB_CTES + "SELECT * FROM stores"
