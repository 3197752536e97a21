"""Match members' requests with the site's requests from the same address, while both logs stream in.

Both logs are read by one query, so each micro-batch sees what arrived in either. New rows are stored by day, then
matched with each other and with the stored rows of the days around them. Nothing expires: a row finds its
partners however late it comes and whichever log brings it. A repeated batch replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coursepulse import SITE_ZONE
from coursepulse.functions.logline import ip_number_from_octets, ip_octets
from coursepulse.operators.parse import parse_access_lines, valid
from coursepulse.streaming.jobs import _start
from coursepulse.streaming.sinks import batch_folder
from coursepulse.streaming.sources import FILES_PER_TRIGGER, access_log_stream

WITHIN_SECONDS = 1800
STORED = "ip STRING, at BIGINT, file STRING, line_no BIGINT, batch BIGINT, side STRING, date DATE"
MATCHES = "member_file STRING, member_line_no BIGINT, file STRING, line_no BIGINT, gap_s BIGINT, batch BIGINT"


def near_requests(members: DataFrame, site: DataFrame, within: int = WITHIN_SECONDS) -> DataFrame:
    """Pairs of a member's and a site row with the same ``ip`` at most ``within`` seconds apart.

    Rows meet by address and span of time, so a busy address is spread over its spans.
    """
    span = F.floor(F.col("at") / within)
    a = members.select("ip", F.col("at").alias("_at"), F.col("file").alias("member_file"), F.col("line_no").alias("member_line_no"),
                       F.explode(F.sequence(span - 1, span + 1)).alias("_span"))
    gap = F.col("at") - F.col("_at")
    return a.join(site.withColumn("_span", span), ["ip", "_span"]).where(F.abs(gap) <= within).select(
        "member_file", "member_line_no", "file", "line_no", gap.alias("gap_s"))


def read_requests(lines: DataFrame, zone: str = SITE_ZONE) -> DataFrame:
    """``side, file, line_no, ip, at, date`` of each valid request that can match or is a member's, copies once.

    Lines are parsed where they are read, so that copies are found among short rows and no line is shuffled.
    """
    return valid(parse_access_lines(lines, zone)).select(
        F.when(ip_number_from_octets(ip_octets(F.col("ip"))).isNotNull(), F.col("ip")).alias("ip"),
        F.unix_seconds("event_time").alias("at"), "file", "line_no", "side",
    ).where((F.col("side") == "member") | F.col("ip").isNotNull()).dropDuplicates(["side", "file", "line_no"]).withColumn(
        "date", F.date_from_unix_date(F.floor(F.col("at") / 86400).cast("int")))


def start_member_matches(spark: SparkSession, site_log: str, member_log: str, out: str, available_now: bool = False,
                         files_per_trigger: int = FILES_PER_TRIGGER, zone: str = SITE_ZONE) -> StreamingQuery:
    """Write each micro-batch's rows to ``out/rows`` and the matches that they make to ``out/matches``.

    Copies of a line (same log, file and number) count once. Addresses match as exact text, IPv4 addresses only.
    """
    rows_path, site, members = f"{out}/rows", F.col("side") == "site", F.col("side") == "member"
    both = access_log_stream(spark, site_log, files_per_trigger).withColumn("side", F.lit("site")).unionByName(
        access_log_stream(spark, member_log, files_per_trigger).withColumn("side", F.lit("member")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        rows = read_requests(batch, zone).checkpoint()
        earlier = rows.limit(0)
        if batch_id:
            days = [r.date for r in rows.select("date").distinct().collect()]  # one entry for each day of the batch
            around = [F.date_add(F.lit(d), i) for d in days for i in (-1, 0, 1)]
            earlier = session.read.schema(STORED).parquet(rows_path).where(
                (F.col("batch") < batch_id) & F.col("date").isin(around)).drop("batch")
            rows = rows.join(earlier.select("side", "file", "line_no"), ["side", "file", "line_no"], "left_anti").checkpoint()
        rows.write.mode("overwrite").partitionBy("side", "date").parquet(batch_folder(rows_path, batch_id))
        found = near_requests(rows.where(members), earlier.unionByName(rows).where(site)).unionByName(
            near_requests(earlier.where(members), rows.where(site)))
        found.write.mode("overwrite").parquet(batch_folder(f"{out}/matches", batch_id))

    return _start(both.writeStream.foreachBatch(write_batch), f"{out}/_checkpoints/matches", available_now)


def read_member_matches(spark: SparkSession, out: str) -> DataFrame:
    """``member_file, member_line_no, file, line_no, gap_s``: all matches so far, and members' rows without one."""
    found = spark.read.schema(MATCHES).parquet(f"{out}/matches").drop("batch")
    members = spark.read.schema(STORED).parquet(f"{out}/rows").where("side = 'member'").select(
        F.col("file").alias("member_file"), F.col("line_no").alias("member_line_no"))
    return members.join(found, ["member_file", "member_line_no"], "left")
