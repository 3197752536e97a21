"""Daily reports, shares and the leaderboard on a hand-checked example with ties."""

from pyspark.sql import Row

from coursepulse.operators import reports as R
from coursepulse.operators.leaderboard import leaderboards

# (day, courseType, courseId, city, hits, traffic): each row stands for `hits` clean rows.
EXAMPLE = [
    ("2024-03-01", "article", 1, "杭州", 4, 100),
    ("2024-03-01", "article", 2, "杭州", 3, 10),
    ("2024-03-01", "article", 3, "杭州", 2, 500),
    ("2024-03-01", "article", 4, "杭州", 2, 50),
    ("2024-03-01", "article", 2, "Lyon", 2, 10),
    ("2024-03-01", "article", 5, "Lyon", 1, 3000000000),
    ("2024-03-01", "article", 6, "unknown", 1, 100),
    ("2024-03-01", "video", 1, "杭州", 9, 100),
    ("2024-03-02", "article", 4, "杭州", 7, 1),
    ("2024-03-01", "Article", 1, "杭州", 5, 1),
]


def _clean(spark):
    rows = [Row(day=d, courseType=t, courseId=c, city=city, traffic=tr)
            for d, t, c, city, hits, tr in EXAMPLE for _ in range(hits)]
    return spark.createDataFrame(rows)


def test_day_top_and_traffic_top(spark):
    rows = R.filter_day_type(_clean(spark), "2024-03-01")
    assert [(r.courseId, r.times) for r in R.day_top(R.course_visits(rows)).collect()] == [
        (2, 5), (1, 4), (3, 2), (4, 2), (5, 1), (6, 1)]
    assert [(r.courseId, r.traffics) for r in R.traffic_top(R.course_traffic(rows)).collect()] == [
        (5, 3000000000), (3, 1000), (1, 400), (4, 100), (6, 100), (2, 50)]


def test_city_top_breaks_ties_by_course_id(spark):
    rows = R.filter_day_type(_clean(spark), "2024-03-01")
    top = R.city_top(R.city_course_visits(rows)).collect()
    by_city = {}
    for r in sorted(top, key=lambda r: (r.city, r.timesRank)):
        by_city.setdefault(r.city, []).append((r.courseId, r.times, r.timesRank))
    assert by_city == {"杭州": [(1, 4, 1), (2, 3, 2), (3, 2, 3)], "Lyon": [(2, 2, 1), (5, 1, 2)],
                       "unknown": [(6, 1, 1)]}


def test_city_counts_sum_to_course_counts(spark):
    rows = R.filter_day_type(_clean(spark), None)
    per_city = R.city_course_visits(rows).groupBy("day", "courseId").sum("times").collect()
    per_course = R.course_visits(rows).collect()
    assert sorted((r.day, r.courseId, r["sum(times)"]) for r in per_city) == sorted(
        (r.day, r.courseId, r.times) for r in per_course)


def test_all_reports_match_the_single_reports(spark):
    rows = R.filter_day_type(_clean(spark), None)
    combined = R.all_reports(rows).collect()
    day_top = {(r.day, r.courseId, r.value) for r in combined if r.report == "day_top"}
    assert day_top == {(r.day, r.courseId, r.times) for r in R.course_visits(rows).collect()}
    city = {(r.day, r.courseId, r.city, r.value, r.timesRank) for r in combined if r.report == "city_top"}
    assert city == {tuple(r) for r in R.city_top(R.city_course_visits(rows)).collect()}


def test_top_course_share(spark):
    rows = R.filter_day_type(_clean(spark), "2024-03-01")
    top = R.with_share_of_total(R.top_k_per_day(R.course_visits(rows))).orderBy("rank").collect()
    assert [(r.courseId, r.pct) for r in top] == [(2, 35.71), (1, 28.57), (3, 14.29), (4, 14.29), (5, 7.14)]


def test_leaderboard_json(spark):
    rows = R.filter_day_type(_clean(spark), None)
    # Names made up for the test; course 3 and 6 have none, 4 and 5 share one.
    catalog = spark.createDataFrame([(1, "alpha"), (2, "beta"), (4, "delta"), (5, "delta"), (7, 'q"uote\\')],
                                    "courseId BIGINT, name STRING")
    days = spark.createDataFrame([("2024-03-01",), ("2024-03-02",), ("2024-03-09",)], "day STRING")
    got = {r.day: r.leaderboard for r in leaderboards(R.course_visits(rows), catalog, days).collect()}
    assert got["2024-03-01"] == ('[{"name":"beta","value":5},{"name":"alpha","value":4},{"name":null,"value":2},'
                                 '{"name":"delta","value":2},{"name":"delta","value":1}]')
    assert got["2024-03-02"] == '[{"name":"delta","value":7}]'
    assert got["2024-03-09"] == "[]"
