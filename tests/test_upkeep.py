"""New lines, erased addresses, compacted reports and recommendations."""

import os
import random
from collections import Counter, defaultdict
from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from coursepulse.operators import reports as R
from coursepulse.plans import ingest, publish, recommend, upkeep
from coursepulse.sources import logstore, tables
from coursepulse.sources.report_store import ReportStore

LOG = "file string, line_no long, received_at timestamp, line string"
RANGES = "ip_start long, ip_end long, city string, province string"


def _log(spark, rows):
    """``(day, hour received, address, course type, course)``; made up for the tests."""
    return spark.createDataFrame([
        ("f", i, datetime(2024, 3, day, hour, tzinfo=timezone.utc),
         f'{ip} - - [{day:02}/03/2024:09:00:00 +0800] "GET / HTTP/1.1" 200 10 "http://h/{kind}/{course}" "-" -')
        for i, (day, hour, ip, kind, course) in enumerate(rows)
    ], LOG)


def _rows(frame):
    return Counter(tuple(r) for r in frame.collect())


def _empty_store(spark, root):
    store = ReportStore(spark, root)
    for report, schema in (("day_top", "day string, courseId long, times long"),
                           ("city_top", "day string, courseId long, city string, times long, timesRank int"),
                           ("traffic_top", "day string, courseId long, traffics long")):
        store.write(report, spark.createDataFrame([("2024-02-01", 1, *(["x", 1, 1] if report == "city_top" else [1]))], schema))
    return store


def _files(path):
    return {str(f): f.stat().st_mtime_ns for f in Path(path).rglob("*.parquet")}


def test_runs_add_up_to_a_single_one_also_after_a_failure(spark, small, scratch, monkeypatch):
    log, ranges = tables.access_log(spark, small), tables.ip_ranges(spark, small)
    store, whole = _empty_store(spark, f"{scratch}/store"), _empty_store(spark, f"{scratch}/whole_store")
    upkeep.update(log, ranges, scratch, store, datetime(2024, 3, 5, 3, 7, tzinfo=timezone.utc))

    with monkeypatch.context() as broken:
        broken.setattr(upkeep, "republish", lambda *_: 1 / 0)  # fails after the rows are written
        with pytest.raises(ZeroDivisionError):
            upkeep.update(log, ranges, scratch, store)
    assert upkeep.update(log, ranges, scratch, store).count() > 0

    ingest.ingest(log, ranges, f"{scratch}/whole")
    clean = logstore.read_clean_log(spark, f"{scratch}/whole/clean_log")
    publish.publish_days(whole, R.all_reports(R.filter_day_type(clean, None)))
    assert _rows(logstore.read_clean_log(spark, f"{scratch}/clean_log")) == _rows(clean)
    assert _rows(logstore.read_rejects(spark, f"{scratch}/rejects").select("line", "reason")) == _rows(
        logstore.read_rejects(spark, f"{scratch}/whole/rejects"))
    assert _rows(publish.store_reports(store)) == _rows(publish.store_reports(whole))

    before = _files(scratch)
    assert upkeep.update(log, ranges, scratch, store).count() == 0
    assert _files(scratch) == before


@pytest.mark.parametrize("in_runs", [False, True])
def test_an_address_disappears_and_nothing_else_does(spark, scratch, in_runs):
    gone, like = "10.0.0.7", "10.0.0.70"
    log = _log(spark, [
        (1, 5, gone, "article", 1), (1, 5, like, "article", 1), (1, 6, like, "video", 2),
        (2, 5, gone, "article", 1), (3, 5, like, "article", 3), (4, 5, gone, "video", 4), (4, 5, like, "article", 4),
    ]).unionByName(spark.createDataFrame(
        [("f", 90, datetime(2024, 3, 1), f"{gone} broken"), ("f", 91, datetime(2024, 3, 1), f"{like} broken")], LOG))
    ranges, store = spark.createDataFrame([], RANGES), _empty_store(spark, f"{scratch}/store")
    if in_runs:
        upkeep.update(log, ranges, scratch, store, datetime(2024, 3, 2, tzinfo=timezone.utc))
        upkeep.update(log, ranges, scratch, store)
    else:
        ingest.ingest(log, ranges, scratch)
        publish.publish_days(store, R.all_reports(R.filter_day_type(logstore.read_clean_log(spark, f"{scratch}/clean_log"), None)))
    clean = _rows(logstore.read_clean_log(spark, f"{scratch}/clean_log"))
    untouched = {f: t for f, t in _files(scratch).items() if "2024-03-03" in f or "2024-02-01" in f}

    assert upkeep.erase_address(spark, scratch, store, "10.0.0").count() == 0
    got = upkeep.erase_address(spark, scratch, store, gone).where("report = 'day_top'").select("day", "courseId", "value")
    assert _rows(got) == Counter({("2024-03-01", 1, 1): 1, ("2024-03-04", 4, 1): 1})
    left = logstore.read_clean_log(spark, f"{scratch}/clean_log")
    assert _rows(left) == Counter({r: n for r, n in clean.items() if gone not in r})
    assert [r.line for r in logstore.read_rejects(spark, f"{scratch}/rejects").collect()] == [f"{like} broken"]
    assert {r.day for r in store.read("day_top").collect()} == {"2024-02-01", "2024-03-01", "2024-03-03", "2024-03-04"}
    assert untouched.items() <= _files(scratch).items()


def test_compaction_leaves_one_file_a_day_and_the_same_rows(spark, scratch):
    store, schema = ReportStore(spark, scratch), "day string, courseId long, times long"
    rows = spark.createDataFrame([(f"2024-03-0{d}", c, 1) for d in (1, 2, 3) for c in (1, 1, 2, 3, 4, 5)] + [("Über ", 1, 2)], schema)
    rows.repartition(4).write.partitionBy("day").parquet(store.path("day_top"))
    assert len(_files(scratch)) > 4
    for _ in range(2):
        store.compact("day_top")
        assert len(_files(scratch)) == len({os.path.dirname(f) for f in _files(scratch)}) == 4
        assert _rows(store.read("day_top")) == _rows(rows)


def test_recommendations_follow_what_similar_users_read(spark):
    read = [(u, c) for u in range(10) for c in range(100, 108) if (u + c) % 8] + [(u, c) for u in range(20, 60) for c in range(200, 208) if (u + c) % 8]
    read += [(70, 100), (71, 200), (72, 999), *[(73, c) for c in [*range(100, 108), *range(200, 206), 999]], (70, 100)]
    got = defaultdict(list)
    for r in recommend.recommend(spark.createDataFrame(read, "user_id long, courseId long")).orderBy("user_id", "rank").collect():
        got[r.user_id].append((r.rank, r.courseId, r.score))
    seen = defaultdict(set)
    for u, c in read:
        seen[u].add(c)
    assert set(got) == set(seen)
    for u, picks in got.items():
        courses, scores = [c for _, c, _ in picks], [s for *_, s in picks]
        assert [r for r, *_ in picks] == list(range(1, min(5, 17 - len(seen[u])) + 1))
        assert len(set(courses)) == len(courses) and not seen[u] & set(courses) and scores == sorted(scores, reverse=True)
    assert all(c < 200 for _, c, _ in got[70]) and all(200 <= c < 300 for _, c, _ in got[71])
    assert {c for _, c, _ in got[73]} == {206, 207}


def test_recommendations_beat_the_most_read_articles(spark):
    """Made-up users who each read 6 of their taste's 20 articles; one of the 6 is held out."""
    rng = random.Random(1)
    read = [(u, 1000 * (u % 5) + c) for u in range(200) for c in rng.sample(range(20), 6)]
    held = {u: c for u, c in read[::6]}
    rest = spark.createDataFrame([(u, c) for u, c in read if held[u] != c], "user_id long, courseId long")
    hits = sum(held[r.user_id] == r.courseId for r in recommend.recommend(rest).collect())
    most = [r.courseId for r in rest.groupBy("courseId").count().orderBy(F.desc("count"), "courseId").limit(5).collect()]
    assert hits > 3 * sum(c in most for c in held.values())


def test_no_readers_no_recommendations(spark):
    assert recommend.recommend(spark.createDataFrame([], "user_id long, courseId long")).count() == 0


def test_recommendations_are_the_same_from_many_small_tasks(spark, monkeypatch):
    rng = random.Random(2)
    read = spark.createDataFrame([(u, c) for u in range(60) for c in rng.sample(range(40), 1 + u % 9)], "user_id long, courseId long")
    want = sorted(map(tuple, recommend.recommend(read).collect()))
    monkeypatch.setattr(recommend, "READ_PER_TASK", 10)
    assert sorted(map(tuple, recommend.recommend(read).collect())) == want and len(want) == 300
