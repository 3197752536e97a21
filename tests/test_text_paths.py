"""Text sources and the two-pass ingest: raw text to staged text to the clean log."""

from coursepulse.operators.geo import CityLocator
from coursepulse.operators.parse import clean_columns, parse_access_lines, valid
from coursepulse.plans.ingest import clean_staged, format_logs
from coursepulse.sources import logstore, tables
from coursepulse.sources.text import read_lines


def test_two_pass_ingest_agrees_with_the_direct_ingest(spark, small, scratch):
    log = tables.access_log(spark, small)
    ranges = tables.ip_ranges(spark, small)
    format_logs(log, f"{scratch}/format")
    staged = read_lines(spark, f"{scratch}/format/staged")
    clean_staged(staged, ranges, f"{scratch}/clean")
    two_pass = logstore.read_clean_log(spark, f"{scratch}/clean/clean_log")
    direct = clean_columns(CityLocator(ranges).locate(valid(parse_access_lines(log))))
    assert sorted(map(tuple, two_pass.collect())) == sorted(map(tuple, direct.collect()))


def test_raw_text_lines_keep_their_file(spark, scratch):
    # Made-up log lines written as text, as a web server would leave them.
    lines = ['10.0.0.1 - - [01/03/2024:09:00:00 +0800] "GET /a HTTP/1.1" 200 40 "http://h/article/7" "-" x',
             "truncated line"]
    spark.createDataFrame([(v,) for v in lines], "value STRING").coalesce(1).write.text(f"{scratch}/raw")
    rows = read_lines(spark, f"{scratch}/raw")
    parsed = parse_access_lines(rows).collect()
    assert sorted(r.reason or "ok" for r in parsed) == ["ok", "too_few_fields"]
    assert all(r.file.startswith("file:") for r in parsed)
