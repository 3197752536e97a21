"""The jobs one after another, each reading what the one before it wrote."""

import json

import pytest

from coursepulse import cli
from coursepulse.plans import chain, ingest, publish
from coursepulse.sources.jdbc_store import quoted
from coursepulse.sources.report_store import ReportStore

LINE = '1.1.1.1 - - [01/03/2024:10:00:00 +0800] "GET / HTTP/1.1" 200 {size} "http://h/article/{course}"{end}'


def test_text_log_to_leaderboard_through_the_command_line(spark, scratch, small):
    # made up: one line ends in a carriage return right after its URL, one is broken
    lines = [LINE.format(size=1, course=c, end=' "-" -') for c in (20001, 20001, 20002)]
    lines += [LINE.format(size=5, course=20001, end="\r"), "broken"]
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(f"{scratch}/raw")
    cli.main(["format", "--text", f"{scratch}/raw", "--out", f"{scratch}/format"])
    cli.main(["clean", "--text", f"{scratch}/format/staged", "--tables", small, "--out", f"{scratch}/clean"])
    rejects = ingest.logstore.read_rejects(spark, f"{scratch}/clean/rejects").count()
    cli.main(["report", "--clean", f"{scratch}/clean/clean_log", "--store", f"{scratch}/store", "--day", "2024-03-01"])
    cli.main(["leaderboard", "--store", f"{scratch}/store", "--tables", small, "--out", f"{scratch}/boards"])
    boards = spark.read.text(f"{scratch}/boards").collect()
    assert [[e["value"] for e in json.loads(b.value)] for b in boards] == [[3 - rejects, 1]]
    with pytest.raises(ValueError, match="broken"):
        cli.main(["format", "--text", f"{scratch}/raw", "--out", f"{scratch}/strict", "--strict"])


def test_carriage_returns_and_empty_days_come_back_as_written(spark, scratch):
    ingest.format_logs(spark.createDataFrame([(LINE.format(size=5, course=7, end="\r"),)], "line string"), scratch)
    row = ingest.read_staged_text(spark, f"{scratch}/staged").collect()
    assert [(r.url, r.ip) for r in row] == [("http://h/article/7\r", "1.1.1.1")]
    ranges = spark.createDataFrame([(0, 1, "x", None)], "ip_start long, ip_end long, city string, province string")
    ingest.clean_staged(spark.createDataFrame([(" 10:00:00\thttp://h/article/7\t5\t1.1.1.1",)], "line string"), ranges, f"{scratch}/c")
    assert [r.day for r in ingest.logstore.read_clean_log(spark, f"{scratch}/c/clean_log").collect()] == [""]


def test_first_pass_reads_each_line_once(spark, scratch):
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    lines = [(LINE.format(size=5, course=7, end=""),), ("broken",), (None,)]  # made up
    log = spark.createDataFrame(spark.sparkContext.parallelize(lines, 2).map(counted), "line string")
    ingest.format_logs(log, scratch)
    assert read.value == len(lines)
    assert [r.value for r in spark.read.text(f"{scratch}/staged").collect()] == ["2024-03-01 10:00:00\thttp://h/article/7\t5\t1.1.1.1"]
    rejects = ingest.logstore.read_rejects(spark, f"{scratch}/rejects").collect()
    assert {tuple(r) for r in rejects} == {("broken", "too_few_fields"), (None, "bad_timestamp")}


def test_whole_chain_agrees_with_publishing_every_day(spark, small):
    boards = {r.day: json.loads(r.leaderboard) for r in chain.log_to_leaderboard_job(spark, small).collect()}
    stored = {r.day: json.loads(r.leaderboard) for r in publish.publish_all_leaderboards(spark, small).collect()}
    new = {r.day for r in publish.backfill_reports(spark, small).select("day").distinct().collect()}
    assert set(boards) == set(stored) | new
    assert all(boards[d] == stored[d] for d in set(stored) - new)


def test_column_names_are_quoted_for_each_database(spark):
    assert quoted(spark, "jdbc:mysql://h/db", "day") == "`day`"
    assert quoted(spark, "jdbc:postgresql://h/db", "day") == '"day"'
