"""From raw log to named leaderboards, each job reading only what the one before it wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coursepulse.operators import reports as R
from coursepulse.operators.leaderboard import leaderboards
from coursepulse.plans.ingest import clean_staged, format_logs
from coursepulse.plans.publish import publish_days
from coursepulse.sources import logstore, tables
from coursepulse.sources.report_store import ReportStore, import_store
from coursepulse.sources.text import read_lines
from coursepulse.sources.workspace import fresh_folder


def backfill(spark: SparkSession, clean_path: str, store: ReportStore, course_type: str = R.DEFAULT_TYPE) -> None:
    """Replace every day of the clean log in all three stored reports."""
    publish_days(store, R.all_reports(R.filter_day_type(logstore.read_clean_log(spark, clean_path), None, course_type)))


def stored_leaderboards(store: ReportStore, catalog: DataFrame, day: str | None = None, k: int = R.TOP_K) -> DataFrame:
    """``day, leaderboard`` for each stored day, or for ``day`` alone, which may hold nothing."""
    if day is None:
        counts = store.read("day_top")
        return leaderboards(counts, catalog, counts.select("day").distinct(), k)
    days = store.spark.createDataFrame([(day,)], "day string")
    return leaderboards(store.read_day("day_top", day), catalog, days, k)


def log_to_leaderboard_job(spark: SparkSession, folder: str, out: str | None = None, strict: bool = False) -> DataFrame:
    """Format the raw log, clean the staged text, publish every day's reports and read the leaderboards.

    With ``strict``, a malformed line in either pass fails the job before anything is published.
    """
    out = out or fresh_folder(spark, "chain")
    store = import_store(spark, f"{out}/store", *[tables.stored_report(spark, folder, r) for r in ("day_top", "city_top", "traffic_top")])
    format_logs(tables.access_log(spark, folder), f"{out}/format", strict=strict)
    clean_staged(read_lines(spark, f"{out}/format/staged"), tables.ip_ranges(spark, folder), f"{out}/clean", strict=strict)
    backfill(spark, f"{out}/clean/clean_log", store)
    return stored_leaderboards(store, tables.course_catalog(spark, folder))
