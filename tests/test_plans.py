"""Plan shape: scans read only what a query needs, lookups are broadcast, no Python evaluation."""

import os

import pytest

from coursepulse.operators.parse import staged_fields
from coursepulse.plans import analytics, behaviour, ingest, reports
from coursepulse.sources import tables


def _plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_scan_reads_only_the_line(spark, small):
    plan = _plan(reports.day_top(spark, small))
    assert "ReadSchema: struct<line:string>" in plan


def test_city_report_broadcasts_the_range_lookup(spark, small):
    plan = _plan(reports.city_top(spark, small))
    assert "BroadcastHashJoin" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_store_scan_pushes_the_day_filter(spark, small):
    from coursepulse.plans import publish

    plan = _plan(publish.scan_report_store(spark, small))
    assert "PushedFilters: [IsNotNull(day), EqualTo(day,2024-03-02)]" in plan


def test_city_top_limits_groups_before_the_shuffle(spark, small):
    plan = reports.city_top(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize(
    "query",
    [reports.day_top, reports.city_top, analytics.daily_overview, behaviour.visitor_sessions,
     ingest.extract_course],
)
def test_no_python_evaluation(spark, small, query):
    plan = _plan(query(spark, small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


@pytest.mark.parametrize(
    "query",
    [analytics.course_visits_trend, analytics.new_vs_returning_ips, analytics.crawler_ips, behaviour.visitor_sessions,
     behaviour.course_co_visits],
)
def test_the_log_is_read_once(spark, small, query):
    plan = query(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == (query in (analytics.course_visits_trend, analytics.new_vs_returning_ips))  # others start from a checkpoint


def test_log_times_are_checked_and_cut_once(spark, small):
    plan = ingest.normalize_log_time(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 1


def test_staging_joins_each_log_time_once(spark, small):
    plan = staged_fields(tables.access_log(spark, small))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("concat(") == 1


def test_data_root_has_three_scales(data_root):
    assert {"sf0.001", "sf0.01", "sf0.1"} <= set(os.listdir(data_root))
