"""Streaming ingest and running counts: restarts neither lose nor repeat output."""

import datetime as dt

from pyspark.sql import Row

from coursepulse.operators.parse import clean_columns, parse_access_lines, valid
from coursepulse.operators.geo import CityLocator
from coursepulse.streaming import jobs
from coursepulse.streaming.sinks import UpdateLog

RANGES = "ip_start BIGINT, ip_end BIGINT, city STRING, province STRING"
LOG = "file STRING, line_no BIGINT, received_at TIMESTAMP, line STRING"


def _line(i, course, minute):
    """A log line made up for the test."""
    return (f'1.1.1.{i % 4} - - [01/03/2024:10:{minute:02d}:00 +0800] "GET /x HTTP/1.1" 200 {i} '
            f'"http://h/article/{course}" "-" cid=0')


def _batch(spark, start, n, copies=0):
    base = dt.datetime(2024, 3, 1, 2, 0)
    rows = [("a.log", i, base + dt.timedelta(seconds=i), _line(i, i % 3, i % 60)) for i in range(start, start + n)]
    rows += [("a.log", start, base + dt.timedelta(seconds=start), _line(start, start % 3, start % 60))] * copies
    rows += [("a.log", start + n + 100, base, "broken line")]
    return spark.createDataFrame(rows, LOG)


def _ranges(spark):
    return spark.createDataFrame([(16843008, 16843009, "one", None)], RANGES)


def test_ingest_resumes_without_loss_or_repeats(spark, scratch):
    source, out = f"{scratch}/landing", f"{scratch}/out"
    first, second = _batch(spark, 0, 40), _batch(spark, 40, 30)
    first.write.mode("append").parquet(source)
    for q in jobs.start_ingest(spark, source, _ranges(spark), out, available_now=True):
        q.awaitTermination()
    second.write.mode("append").parquet(source)
    for q in jobs.start_ingest(spark, source, _ranges(spark), out, available_now=True):
        q.awaitTermination()
    # A third run with nothing new must not add anything.
    for q in jobs.start_ingest(spark, source, _ranges(spark), out, available_now=True):
        q.awaitTermination()
    expected = clean_columns(CityLocator(_ranges(spark)).locate(valid(parse_access_lines(first.union(second)))))
    got = jobs.read_ingest(spark, out)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    assert spark.read.parquet(f"{out}/rejects").count() == 2


def test_dedup_stream_keeps_one_copy(spark, scratch):
    source, out = f"{scratch}/landing", f"{scratch}/out"
    _batch(spark, 0, 20, copies=3).write.mode("append").parquet(source)
    jobs.start_dedup_ingest(spark, source, _ranges(spark), out, available_now=True).awaitTermination()
    got = jobs.read_dedup_ingest(spark, out)
    assert got.count() == 20
    assert got.select("file", "line_no").distinct().count() == 20


def test_running_counts_resume(spark, scratch):
    source, out = f"{scratch}/landing", f"{scratch}/out"
    _batch(spark, 0, 30).write.mode("append").parquet(source)
    jobs.start_course_visits(spark, source, out, available_now=True).awaitTermination()
    _batch(spark, 30, 30).write.mode("append").parquet(source)
    jobs.start_course_visits(spark, source, out, available_now=True).awaitTermination()
    got = {(r.courseId, r.times) for r in jobs.read_course_visits(spark, out).collect()}
    assert got == {(0, 20), (1, 20), (2, 20)}


def test_update_log_replayed_batch_is_not_counted_twice(spark, scratch):
    log = UpdateLog(scratch, ["k"], ["n"])
    log.write_batch(spark.createDataFrame([Row(k="a", n=1)]), 0)
    log.write_batch(spark.createDataFrame([Row(k="a", n=3), Row(k="b", n=1)]), 1)
    log.write_batch(spark.createDataFrame([Row(k="a", n=3), Row(k="b", n=1)]), 1)
    assert sorted(map(tuple, log.read(spark).collect())) == [("a", 3), ("b", 1)]


def _visit(minute: int, ip: str = "1.2.3.4", url: str = "http://h/article/7") -> str:
    return f'{ip} - - [01/03/2024:10:{minute:02d}:00 +0800] "GET / HTTP/1.1" 200 10 "{url}" "-" -'


def _land(spark, source: str, lines: list[str], hour: int, first: int = 0) -> None:
    """Made-up lines that the collector stored at ``hour``."""
    rows = [("f.log", first + i, dt.datetime(2024, 3, 1, hour), line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, LOG).coalesce(1).write.mode("append").parquet(source)


def test_files_that_land_hours_late_lose_nothing(spark, scratch):
    source, out = f"{scratch}/landing", f"{scratch}/out"
    ranges = _ranges(spark)
    late = [_visit(i) for i in range(5)] + ["broken"]
    for lines, hour, first in [(late, 12, 0), (late, 5, 100), (late, 12, 0)]:  # the last repeats the first
        _land(spark, source, lines, hour, first)
        jobs.start_dedup_ingest(spark, source, ranges, out, available_now=True).awaitTermination()
        jobs.start_reject_monitor(spark, source, out, available_now=True).awaitTermination()
    kept = [(r.file, r.line_no) for r in jobs.read_dedup_ingest(spark, out).collect()]
    assert sorted(kept) == [("f.log", n) for n in [*range(5), *range(100, 105)]]
    rejects = {r.received_hour.hour: r.lines for r in jobs.read_reject_monitor(spark, out).collect()}
    assert sorted(rejects.values()) == [1, 2]


def test_alerts_count_whole_lines_over_all_batches(spark, scratch):
    source, out = f"{scratch}/landing", f"{scratch}/out"
    cut = " ".join(_visit(1).split(" ")[:10])
    for lines, hour in [([_visit(1)] * 15 + [cut] * 10, 3), ([_visit(1)] * 6 + [_visit(2)] * 20, 4)]:
        _land(spark, source, lines, hour)
        jobs.start_crawler_alerts(spark, source, out, available_now=True).awaitTermination()
    assert [tuple(r) for r in jobs.read_crawler_alerts(spark, out).collect()] == [("1.2.3.4", "2024-03-01 10:01", 21)]


def test_windows_close_with_the_counts_of_their_minutes(spark, scratch):
    source, out = f"{scratch}/landing", f"{scratch}/out"
    later = _visit(0).replace("2024:10", "2024:14")
    _land(spark, source, [_visit(m) for m in (1, 2, 9, 11, 11)] + [later], 15)
    jobs.start_windowed_visits(spark, source, out, available_now=True).awaitTermination()
    got = sorted((r.window_start, r.courseId, r.visits) for r in jobs.read_windowed_visits(spark, out).collect())
    assert [(c, v) for _, c, v in got] == [(7, 3), (7, 2)]
