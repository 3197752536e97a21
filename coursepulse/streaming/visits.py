"""Visits of each address while the log streams in, corrected when late lines change them.

Each micro-batch first brings requests down to one row for each address, course and half hour. These are linked with the
visits that earlier batches wrote: they extend them, join two, or open another. Every visit that changed is written with its
batch, a row for each of its courses, and one that was joined to another is withdrawn. Visits only grow, so the largest
values of each are its latest. A batch that is repeated after a failure reads what the batches before it wrote and
replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coursepulse import SITE_ZONE
from coursepulse.operators.parse import parse_access_lines, valid
from coursepulse.operators.sessions import SESSION_GAP_SECONDS
from coursepulse.streaming.jobs import _start
from coursepulse.streaming.sinks import batch_folder
from coursepulse.streaming.sources import FILES_PER_TRIGGER, access_log_stream

VERSIONS = "ip STRING, first BIGINT, last BIGINT, course STRING, requests BIGINT, withdrawn BOOLEAN, batch BIGINT, date DATE"


def latest_visits(versions: DataFrame) -> DataFrame:
    """``ip, first, last, course, requests``: each course of the visits that ``versions`` give, without those withdrawn."""
    latest = versions.where("not withdrawn").groupBy("ip", "first", "course").agg(
        F.max("last").alias("last"), F.max("requests").alias("requests"))
    return latest.join(versions.where("withdrawn").select("ip", "first"), ["ip", "first"], "left_anti")


def link(parts: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """``parts`` (``ip, first, last``, which may overlap) with ``visit``, the first second of the visit that each belongs to."""
    by_first = Window.partitionBy("ip").orderBy("first")
    before = F.max("last").over(by_first.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(before.isNull() | (F.col("first") - before > gap_seconds), F.col("first"))
    return parts.withColumn("_opens", opens).withColumn(
        "visit", F.max("_opens").over(by_first.rowsBetween(Window.unboundedPreceding, 0))).drop("_opens")


def start_visits(spark: SparkSession, source: str, out: str, available_now: bool = False,
                 files_per_trigger: int = FILES_PER_TRIGGER, gap_seconds: int = SESSION_GAP_SECONDS,
                 zone: str = SITE_ZONE) -> StreamingQuery:
    """Write the visits that each micro-batch opens, extends or joins to ``out/visits``.

    A visit ends where an address is silent for more than ``gap_seconds``. A late line counts in the visit to which its
    time belongs, however late it comes. Visits are stored by the day they end, and a batch reads those that end on
    the day of its earliest request or later.
    """
    path = f"{out}/visits"

    def day_of(second) -> F.Column:
        return F.date_from_unix_date(F.floor(second / 86400).cast("int"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = valid(parse_access_lines(batch, zone)).select(
            "ip", F.unix_seconds("event_time").alias("at"), F.concat_ws("/", F.col("courseId").cast("string"), "courseType").alias("course"))
        # requests in the same span of gap_seconds are never further apart than that
        new = rows.groupBy("ip", F.floor(F.col("at") / (gap_seconds + 1)).alias("span"), "course").agg(
            F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("requests")
        ).select("ip", "first", "last", "course", "requests", F.lit(True).alias("new"))
        since = None
        if batch_id:
            new = new.checkpoint()
            since = new.agg(F.min("first")).first()[0]
        parts = new
        if since is not None:
            versions = batch.sparkSession.read.schema(VERSIONS).parquet(path).where(
                (F.col("batch") < batch_id) & (F.col("date") >= day_of(F.lit(since - gap_seconds))))
            known = latest_visits(versions.join(new.select("ip"), "ip", "left_semi"))
            parts = new.unionByName(known.withColumn("new", F.lit(False))).checkpoint()
        linked, whole = link(parts, gap_seconds), Window.partitionBy("ip", "first")
        visits = linked.groupBy("ip", F.col("visit").alias("first"), "course").agg(
            F.max("last").alias("last"), F.sum("requests").alias("requests"), F.max("new").alias("new"),
        ).withColumns({"last": F.max("last").over(whole), "new": F.max("new").over(whole)}).where("new").drop("new")
        changed = visits.withColumn("withdrawn", F.lit(False))
        if since is not None:
            joined = linked.where("not new and first != visit").select("ip", "first", "last").distinct()
            changed = changed.unionByName(joined.withColumn("withdrawn", F.lit(True)), allowMissingColumns=True)
        changed.withColumn("date", day_of(F.col("last"))).write.mode("overwrite").partitionBy("date").parquet(batch_folder(path, batch_id))

    lines = access_log_stream(spark, source, files_per_trigger)
    return _start(lines.writeStream.foreachBatch(write_batch), f"{out}/_checkpoints/visits", available_now)


def read_visits(spark: SparkSession, out: str) -> DataFrame:
    """``ip, session_start, session_end, requests, courses`` of all visits so far, those still open included."""
    visits = latest_visits(spark.read.schema(VERSIONS).parquet(f"{out}/visits")).groupBy("ip", "first").agg(
        F.max("last").alias("last"), F.sum("requests").alias("requests"), F.count(F.lit(1)).alias("courses"))
    return visits.select("ip", F.timestamp_seconds("first").alias("session_start"), F.timestamp_seconds("last").alias("session_end"),
                         "requests", "courses")
