"""Streaming jobs over a folder of arriving access-log files.

Each ``start_*`` function starts one streaming query and returns it; the
matching ``read_*`` function reads its current result from storage. With
``available_now=True`` a query processes everything that has arrived and
stops, which is how scheduled catch-up runs and tests drive them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coursepulse import SITE_ZONE
from coursepulse.functions.logline import site_datetime
from coursepulse.operators import reports as R
from coursepulse.operators.geo import CityLocator
from coursepulse.operators.leaderboard import leaderboards
from coursepulse.operators.parse import clean_columns, parse_access_lines, rejected, valid
from coursepulse.schemas import CLEAN_COLUMNS
from coursepulse.sources import logstore
from coursepulse.streaming.sinks import BatchCounts, UpdateLog, batch_folder
from coursepulse.streaming.sources import FILES_PER_TRIGGER, access_log_stream

ALERT_THRESHOLD = 20
VISIT_WINDOW = "10 minutes"
VISIT_LATENESS = "2 hours"


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _parsed(spark: SparkSession, source: str, files_per_trigger: int, zone: str) -> DataFrame:
    return parse_access_lines(access_log_stream(spark, source, files_per_trigger), zone)


# Ingest.


def start_ingest(spark: SparkSession, source: str, ranges: DataFrame, out: str,
                 available_now: bool = False, files_per_trigger: int = FILES_PER_TRIGGER,
                 zone: str = SITE_ZONE) -> list[StreamingQuery]:
    """Append clean rows to ``out/clean_log`` (partitioned by day) and rejects to ``out/rejects``.

    Two queries over the same source, each with its own checkpoint; the file
    sink commits every micro-batch exactly once.
    """
    locator = CityLocator(ranges)
    clean = clean_columns(locator.locate(valid(_parsed(spark, source, files_per_trigger, zone))))
    rejects = rejected(_parsed(spark, source, files_per_trigger, zone)).select("line", "reason")
    q1 = _start(
        clean.writeStream.format("parquet").partitionBy("day").option("path", f"{out}/clean_log"),
        f"{out}/_checkpoints/clean_log", available_now,
    )
    q2 = _start(
        rejects.writeStream.format("parquet").option("path", f"{out}/rejects"),
        f"{out}/_checkpoints/rejects", available_now,
    )
    return [q1, q2]


def read_ingest(spark: SparkSession, out: str) -> DataFrame:
    return logstore.read_clean_log(spark, f"{out}/clean_log")


def start_dedup_ingest(spark: SparkSession, source: str, ranges: DataFrame, out: str,
                       available_now: bool = False, files_per_trigger: int = FILES_PER_TRIGGER,
                       zone: str = SITE_ZONE) -> StreamingQuery:
    """Stream clean rows with ``file, line_no`` into ``out/clean_log``, dropping re-delivered copies.

    A copy is dropped within its micro-batch, or because an earlier batch has
    stored its line. A line's copies belong to one day, so only the days of the
    batch are read back. No line is lost, however late it arrives.
    """
    path, locator = f"{out}/clean_log", CityLocator(ranges)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        once = valid(parse_access_lines(batch.dropDuplicates(["file", "line_no"]), zone))
        rows = locator.locate(once).select("file", "line_no", *CLEAN_COLUMNS).checkpoint()
        if batch_id:
            days = [r.day for r in rows.select("day").distinct().collect()]  # one short text for each day of the batch
            stored = session.read.schema(f"{logstore.NUMBERED_CLEAN_LOG}, batch BIGINT").parquet(path).where(
                F.col("day").isin(days) & (F.col("batch") < batch_id))
            rows = rows.join(stored.select("file", "line_no"), ["file", "line_no"], "left_anti")
        rows.select("file", "line_no", *CLEAN_COLUMNS).write.mode("overwrite").partitionBy("day").parquet(
            batch_folder(path, batch_id))

    return _start(access_log_stream(spark, source, files_per_trigger).writeStream.foreachBatch(write_batch),
                  f"{out}/_checkpoints/clean_log", available_now)


def read_dedup_ingest(spark: SparkSession, out: str) -> DataFrame:
    return logstore.read_numbered_clean_log(spark, f"{out}/clean_log")


# Running aggregates.


def _start_update_log(agg: DataFrame, log: UpdateLog, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = agg.writeStream.outputMode("update").foreachBatch(log.write_batch)
    return _start(writer, checkpoint, available_now)


def course_visits_log(out: str) -> UpdateLog:
    return UpdateLog(f"{out}/course_visits", ["day", "courseType", "courseId"], ["times"])


def start_course_visits(spark: SparkSession, source: str, out: str, available_now: bool = False,
                        files_per_trigger: int = FILES_PER_TRIGGER, zone: str = SITE_ZONE) -> StreamingQuery:
    """Running requests per day, course type and course. Late lines count in their own day
    however late they arrive; the state holds one row per day and course."""
    rows = valid(_parsed(spark, source, files_per_trigger, zone))
    agg = rows.groupBy("day", "courseType", "courseId").agg(F.count(F.lit(1)).alias("times"))
    return _start_update_log(agg, course_visits_log(out), f"{out}/_checkpoints/course_visits", available_now)


def read_course_visits(spark: SparkSession, out: str) -> DataFrame:
    return course_visits_log(out).read(spark)


def city_visits_log(out: str) -> UpdateLog:
    return UpdateLog(f"{out}/city_visits", ["day", "city", "courseId"], ["times"])


def start_city_top(spark: SparkSession, source: str, ranges: DataFrame, out: str, available_now: bool = False,
                   files_per_trigger: int = FILES_PER_TRIGGER, course_type: str = R.DEFAULT_TYPE,
                   zone: str = SITE_ZONE) -> StreamingQuery:
    """Running requests per day, city and course of one type, from which the city top three is read."""
    rows = CityLocator(ranges).locate(valid(_parsed(spark, source, files_per_trigger, zone)))
    agg = R.filter_day_type(rows, None, course_type).groupBy("day", "city", "courseId").agg(
        F.count(F.lit(1)).alias("times")
    )
    return _start_update_log(agg, city_visits_log(out), f"{out}/_checkpoints/city_visits", available_now)


def read_city_top(spark: SparkSession, out: str, n: int = R.CITY_TOP_N) -> DataFrame:
    return R.city_top(city_visits_log(out).read(spark), n)


def reject_log(out: str) -> BatchCounts:
    return BatchCounts(f"{out}/reject_monitor", ["received_hour", "reason"], "lines")


def start_reject_monitor(spark: SparkSession, source: str, out: str, available_now: bool = False,
                         files_per_trigger: int = FILES_PER_TRIGGER, zone: str = SITE_ZONE) -> StreamingQuery:
    """Rejected lines per reason and hour of arrival (UTC hours)."""
    rows = rejected(_parsed(spark, source, files_per_trigger, zone)).select(
        F.window("received_at", "1 hour")["start"].alias("received_hour"), "reason")
    return _start(rows.writeStream.foreachBatch(reject_log(out).write_batch), f"{out}/_checkpoints/reject_monitor",
                  available_now)


def read_reject_monitor(spark: SparkSession, out: str) -> DataFrame:
    return reject_log(out).read(spark)


def request_log(out: str) -> BatchCounts:
    return BatchCounts(f"{out}/requests_by_minute", ["ip", "minute"], "requests")


def start_crawler_alerts(spark: SparkSession, source: str, out: str, available_now: bool = False,
                         files_per_trigger: int = FILES_PER_TRIGGER, zone: str = SITE_ZONE) -> StreamingQuery:
    """Timed requests per address and minute, from which alerts are read.

    Counts lines with enough tokens and a real time, whatever their URL or size.
    """
    parsed = _parsed(spark, source, files_per_trigger, zone)
    timed = parsed.where(F.col("event_time").isNotNull() & ~F.col("reason").eqNullSafe("too_few_fields"))
    rows = timed.select("ip", F.substring(site_datetime(F.col("event_time"), zone), 1, 16).alias("minute"))
    return _start(rows.writeStream.foreachBatch(request_log(out).write_batch), f"{out}/_checkpoints/crawler_alerts",
                  available_now)


def read_crawler_alerts(spark: SparkSession, out: str, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Addresses that sent more than ``threshold`` requests in one minute."""
    return request_log(out).read(spark).where(F.col("requests") > threshold)


def start_windowed_visits(spark: SparkSession, source: str, out: str, available_now: bool = False,
                          files_per_trigger: int = FILES_PER_TRIGGER, window: str = VISIT_WINDOW,
                          lateness: str = VISIT_LATENESS, course_type: str = R.DEFAULT_TYPE,
                          zone: str = SITE_ZONE) -> StreamingQuery:
    """Visits per course in event-time windows, each written once when the watermark closes it.

    Lines arriving more than ``lateness`` behind the newest event seen are
    dropped, which bounds the state to the open windows.
    """
    rows = R.filter_day_type(valid(_parsed(spark, source, files_per_trigger, zone)), None, course_type)
    counts = rows.withWatermark("event_time", lateness).groupBy(
        F.window("event_time", window), "courseId"
    ).agg(F.count(F.lit(1)).alias("visits"))
    flat = counts.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "courseId", "visits"
    )
    return _start(
        flat.writeStream.outputMode("append").format("parquet").option("path", f"{out}/windowed_visits"),
        f"{out}/_checkpoints/windowed_visits", available_now,
    )


def read_windowed_visits(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(
        "window_start TIMESTAMP, window_end TIMESTAMP, courseId BIGINT, visits BIGINT"
    ).parquet(f"{out}/windowed_visits")


def daily_counts_log(out: str) -> UpdateLog:
    return UpdateLog(f"{out}/daily_course_visits", ["day", "courseId"], ["times"])


def start_daily_leaderboard(spark: SparkSession, source: str, out: str, available_now: bool = False,
                            files_per_trigger: int = FILES_PER_TRIGGER, course_type: str = R.DEFAULT_TYPE,
                            zone: str = SITE_ZONE) -> StreamingQuery:
    """Running requests per day and course of one type, from which each day's leaderboard is read."""
    rows = R.filter_day_type(valid(_parsed(spark, source, files_per_trigger, zone)), None, course_type)
    agg = rows.groupBy("day", "courseId").agg(F.count(F.lit(1)).alias("times"))
    return _start_update_log(agg, daily_counts_log(out), f"{out}/_checkpoints/daily_course_visits", available_now)


def read_daily_leaderboard(spark: SparkSession, out: str, catalog: DataFrame, k: int = R.TOP_K) -> DataFrame:
    counts = daily_counts_log(out).read(spark)
    return leaderboards(counts, catalog, counts.select("day").distinct(), k)
