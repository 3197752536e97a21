"""The report store and the clean table: replacing a day, reruns and empty days."""

from pyspark.sql import Row
from pyspark.sql import functions as F

from coursepulse.operators import reports as R
from coursepulse.plans.publish import publish_day, publish_days, store_reports
from coursepulse.sources import logstore
from coursepulse.sources.report_store import ReportStore, import_store

DAY_TOP = "day STRING, courseId BIGINT, times BIGINT"
CITY_TOP = "day STRING, courseId BIGINT, city STRING, times BIGINT, timesRank INT"
TRAFFIC_TOP = "day STRING, courseId BIGINT, traffics BIGINT"


def _store(spark, root):
    return import_store(
        spark, root,
        spark.createDataFrame([("2024-03-01", 1, 9), ("2024-03-02", 1, 99), ("2024-03-02", 7, 1)], DAY_TOP),
        spark.createDataFrame([("2024-03-01", 1, "a-very-long-city-name", 9, 1), ("2024-03-02", 7, "b", 1, 1)], CITY_TOP),
        spark.createDataFrame([("2024-03-01", 1, 90), ("2024-03-02", 1, 990)], TRAFFIC_TOP),
    )


def _rows(spark, day, hits):
    return spark.createDataFrame(
        [Row(day=day, courseType="article", courseId=c, city="x", traffic=10) for c, n in hits for _ in range(n)]
    )


def _snapshot(store):
    return sorted(tuple(r) for r in store_reports(store).collect())


def test_replace_day_keeps_other_days_and_reruns_change_nothing(spark, scratch):
    store = _store(spark, scratch)
    reports = R.all_reports(_rows(spark, "2024-03-02", [(1, 3), (2, 1)]))
    publish_day(store, "2024-03-02", reports)
    first = _snapshot(store)
    publish_day(store, "2024-03-02", reports)
    assert _snapshot(store) == first
    day_top = {(r.day, r.courseId, r.times) for r in store.read("day_top").collect()}
    assert day_top == {("2024-03-01", 1, 9), ("2024-03-02", 1, 3), ("2024-03-02", 2, 1)}
    assert store.read("city_top").where(F.col("day") == "2024-03-01").first().city == "a-very-long-city-name"


def test_empty_day_clears_all_three_reports(spark, scratch):
    store = _store(spark, scratch)
    empty = R.all_reports(_rows(spark, "2024-03-02", [(1, 1)]).limit(0))
    publish_day(store, "2024-03-02", empty)
    for report in ("day_top", "city_top", "traffic_top"):
        assert {r.day for r in store.read(report).collect()} == {"2024-03-01"}


def test_backfill_replaces_only_recomputed_days(spark, scratch):
    store = _store(spark, scratch)
    publish_days(store, R.all_reports(_rows(spark, "2024-03-05", [(4, 2)])))
    got = {(r.day, r.courseId, r.times) for r in store.read("day_top").collect()}
    assert got == {("2024-03-01", 1, 9), ("2024-03-02", 1, 99), ("2024-03-02", 7, 1), ("2024-03-05", 4, 2)}


def test_read_day_prunes_partitions(spark, scratch):
    store = _store(spark, scratch)
    plan = store.read_day("day_top", "2024-03-02")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan and "2024-03-02" in plan


def test_clean_table_day_replacement(spark, scratch):
    path = f"{scratch}/clean"
    cols = "url STRING, courseType STRING, courseId BIGINT, traffic BIGINT, ip STRING, city STRING, time STRING, day STRING"
    rows = [("u", "article", 1, 1, "1.1.1.1", "x", "00:00:00", d) for d in ("2024-03-01", "2024-03-02")]
    logstore.write_clean_log(spark.createDataFrame(rows, cols), path)
    logstore.replace_clean_day(spark.createDataFrame([], cols), path, "2024-03-02")
    assert [r.day for r in logstore.read_clean_log(spark, path).collect()] == ["2024-03-01"]
    assert logstore.read_clean_log(spark, path).columns[-1] == "day"


def test_day_must_look_like_a_day(spark, scratch):
    import pytest

    with pytest.raises(ValueError):
        ReportStore(spark, scratch).replace_day("day_top", "../x", spark.range(0))
