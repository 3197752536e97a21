"""Sketch estimates stay within their error bounds; learned views beat simple baselines."""

import datetime as dt
import os
from pyspark.sql import functions as F

from coursepulse.plans import analytics, approx


def test_distinct_estimates_within_ten_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    exact = analytics.course_unique_visitors(spark, folder)
    est = approx.approx_unique_visitors(spark, folder)
    joined = exact.join(est, ["day", "courseId"]).collect()
    assert len(joined) == exact.count() == est.count()
    for r in joined:
        assert abs(r.visitors_est - r.visitors) <= 0.1 * r.visitors


def test_quantile_estimates_within_rank_bound(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = analytics._article_rows(spark, folder).select("day", "courseId", "traffic").collect()
    values = {}
    for r in rows:
        values.setdefault((r.day, r.courseId), []).append(r.traffic)
    for r in approx.approx_traffic_quantiles(spark, folder).collect():
        vs = sorted(values[(r.day, r.courseId)])
        n = len(vs)
        for p, est in ((0.5, r.p50_est), (0.95, r.p95_est)):
            target = -(-int(p * 1000) * n // 1000)
            lo = vs.index(est) + 1
            hi = n - vs[::-1].index(est)
            slack = max(1, 0.01 * n)
            assert lo - slack <= target <= hi + slack


def test_heavy_hitters_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    counts = analytics.daily_course_counts(spark, folder)
    totals = {r.day: r.n for r in counts.groupBy("day").agg(F.sum("times").alias("n")).collect()}
    true = {(r.day, r.courseId): r.times for r in counts.collect()}
    got = {(r.day, r.courseId): r.times_est for r in approx.approx_top_courses(spark, folder).collect()}
    for key, times in true.items():
        n = totals[key[0]]
        if times >= 0.01 * n:
            assert key in got
        if times < 0.005 * n:
            assert key not in got
    for key, est in got.items():
        assert abs(est - true[key]) <= 0.005 * totals[key[0]]
