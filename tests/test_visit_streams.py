"""Streams of visits and matches, stopped half way and started again, against the finished logs."""

from pyspark.sql import functions as F

from coursepulse.operators.parse import parse_access_lines, valid
from coursepulse.operators.sessions import sessions
from coursepulse.sources import tables
from coursepulse.sources.workspace import fresh_folder
from coursepulse.streaming import matches, visits


def land(log, path, part):
    """Half of the log by a hash, so that each half holds late lines of the other; repeated lines fall into both."""
    log.where(F.pmod(F.xxhash64("line", "received_at"), F.lit(2)) == part).repartition(2).write.mode("append").parquet(path)


def test_visits_are_corrected_by_late_lines(spark, small):
    log = tables.access_log(spark, small)
    source, out = fresh_folder(spark, "landing"), fresh_folder(spark, "visits")
    for part in (0, 1):
        land(log, source, part)
        visits.start_visits(spark, source, out, available_now=True, files_per_trigger=1).awaitTermination()
        assert visits.read_visits(spark, out).count() > 0
    want = sessions(valid(parse_access_lines(log)))
    assert sorted(map(tuple, visits.read_visits(spark, out).collect())) == sorted(map(tuple, want.collect()))


def test_a_request_between_two_visits_joins_them(spark):
    parts = [("a", 0, 100), ("a", 50, 60), ("a", 1900, 1900), ("a", 3701, 3800), ("b", 1900, 1950), ("b", 1900, 1900)]
    got = visits.link(spark.createDataFrame(parts, "ip string, first long, last long")).collect()
    assert sorted((r.ip, r.first, r.visit) for r in got) == [
        ("a", 0, 0), ("a", 50, 0), ("a", 1900, 0), ("a", 3701, 3701), ("b", 1900, 1900), ("b", 1900, 1900)]


def test_matches_are_found_whichever_log_comes_first(spark, small):
    site, members = tables.access_log(spark, small), tables.member_log(spark, small)
    paths, out = [fresh_folder(spark, "landing") for _ in range(2)], fresh_folder(spark, "matches")
    for part in (0, 1):
        land(site, paths[0], part)
        land(members, paths[1], 1 - part)
        matches.start_member_matches(spark, *paths, out, available_now=True, files_per_trigger=1).awaitTermination()
    rows = lambda log: valid(parse_access_lines(log.dropDuplicates(["file", "line_no"]))).select(
        "ip", F.unix_seconds("event_time").alias("at"), "file", "line_no").collect()
    by_ip, want = {}, []
    for r in rows(site):
        by_ip.setdefault(r.ip, []).append(r)
    for m in rows(members):
        near = [s for s in by_ip.get(m.ip, []) if abs(s.at - m.at) <= 1800 and m.ip.count(".") == 3]
        want += [(m.file, m.line_no, s.file, s.line_no, s.at - m.at) for s in near] or [(m.file, m.line_no, None, None, None)]
    got = [tuple(r) for r in matches.read_member_matches(spark, out).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_copies_are_found_among_short_rows(spark, small):
    log = tables.member_log(spark, small).withColumn("side", F.lit("member"))
    found = matches.read_requests(log.unionByName(log))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan and "first(line#" not in plan and "first(received_at#" not in plan
    want = valid(parse_access_lines(log, matches.SITE_ZONE)).select("file", "line_no").distinct()
    assert ordered_rows(found.select("file", "line_no")) == ordered_rows(want)


def ordered_rows(rows):
    return sorted(map(tuple, rows.collect()))
