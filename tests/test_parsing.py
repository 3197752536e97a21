"""Parsing of raw and staged log lines: fields, reject reasons, and zone independence."""

import pytest
from pyspark.sql import Row

from coursepulse.operators.parse import parse_access_lines, parse_staged_lines
from coursepulse.plans.ingest import normalize_log_time
from coursepulse.schemas import ACCESS_LOG

# Log lines below are made up for the test, many of them deliberately malformed.
TEMPLATE = '10.0.0.1 - - [{time}] "GET /api HTTP/1.1" 200 {size} "{url}" "-" uid=1'

# (time, size, url) -> (day, time, courseType, courseId, traffic) or a reject reason.
CASES = [
    ("01/03/2024:00:05:09 +0800", "40", "http://h.example/article/7", ("2024-03-01", "00:05:09", "article", 7, 40)),
    ("29/02/2024:16:00:00 +0000", "40", "http://h.example/article/7", ("2024-03-01", "00:00:00", "article", 7, 40)),
    ("29/02/2024:10:59:59 -0500", "40", "http://h.example/article/7", ("2024-02-29", "23:59:59", "article", 7, 40)),
    ("01/03/2024:09:00:00 +0800", "3000000000", "https://h.example/video/007/notes",
     ("2024-03-01", "09:00:00", "video", 7, 3000000000)),
    ("01/03/2024:09:00:00 +0800", "0", "http://h.example//artical/7/", ("2024-03-01", "09:00:00", "artical", 7, 0)),
    ("10/03/2024:02:52:24 +0800", "1", "http://h.example/Article/+5", ("2024-03-10", "02:52:24", "Article", 5, 1)),
    ("31/02/2024:09:00:00 +0800", "40", "http://h.example/article/7", "bad_timestamp"),
    ("01/Mar/2024:09:00:00 +0800", "40", "http://h.example/article/7", "bad_timestamp"),
    ("01/03/2024:09:00:00 +08:00", "40", "http://h.example/article/7", "bad_timestamp"),
    ("1/03/2024:09:00:00 +0800", "40", "http://h.example/article/7", "bad_timestamp"),
    ("01/03/2024:24:00:00 +0800", "40", "http://h.example/article/7", "bad_timestamp"),
    ("01/03/2024:09:00:60 +0800", "40", "http://h.example/article/7", "bad_timestamp"),
    ("01/03/2024:09:00:00 +0800", "-", "-", "bad_url"),
    ("01/03/2024:09:00:00 +0800", "40", "http://h.example/article/", "bad_url"),
    ("01/03/2024:09:00:00 +0800", "40", "http://h.example/article/7?x=1", "bad_course_id"),
    ("01/03/2024:09:00:00 +0800", "40", "http://h.example/article/9223372036854775808", "bad_course_id"),
    ("01/03/2024:09:00:00 +0800", "40", "http://h.example/article/٣", "bad_course_id"),
    ("01/03/2024:09:00:00 +0800", "-", "http://h.example/article/7", "bad_traffic"),
    ("01/03/2024:09:00:00 +0800", "4.5", "http://h.example/article/7", "bad_traffic"),
    ("01/03/2024:09:00:00 +0800", "1e3", "http://h.example/article/7", "bad_traffic"),
]


def _parse(spark, lines):
    df = spark.createDataFrame([Row(line_no=i, line=line) for i, line in enumerate(lines)])
    return {r.line_no: r for r in parse_access_lines(df).collect()}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_goldens_do_not_depend_on_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        lines = [TEMPLATE.format(time=t, size=s, url=u) for t, s, u, _ in CASES]
        got = _parse(spark, lines)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for i, (_, _, _, expected) in enumerate(CASES):
        r = got[i]
        if isinstance(expected, str):
            assert r.reason == expected, (lines[i], r)
        else:
            assert r.reason is None, (lines[i], r)
            assert (r.day, r.time, r.courseType, r.courseId, r.traffic) == expected


def test_too_few_fields_and_trailing_spaces(spark):
    full = TEMPLATE.format(time="01/03/2024:09:00:00 +0800", size="40", url="http://h.example/article/7")
    lines = ["", "   ", "10.0.0.1 - - [01/03/2024:09:00:00 +0800]", full + "   ", " " + full]
    got = _parse(spark, lines)
    assert got[0].reason == "too_few_fields"
    assert got[1].reason == "too_few_fields"
    assert got[2].reason == "too_few_fields"
    assert got[3].reason is None and got[3].courseId == 7
    # A leading space shifts every token: token 3 is then "-" and the time is lost.
    assert got[4].reason == "bad_timestamp"


def test_path_with_space_shifts_tokens(spark):
    line = '10.0.0.1 - - [01/03/2024:09:00:00 +0800] "GET /a b HTTP/1.1" 200 40 "http://h.example/article/7" "-"'
    got = _parse(spark, [line])[0]
    # Token 9 is now the status and token 10 the size: the size is no URL.
    assert got.reason == "bad_url"


def test_event_time_is_the_absolute_instant(spark):
    lines = [TEMPLATE.format(time="29/02/2024:16:00:00 +0000", size="1", url="http://h/article/1"),
             TEMPLATE.format(time="01/03/2024:00:00:00 +0800", size="1", url="http://h/article/1")]
    got = _parse(spark, lines)
    assert got[0].event_time == got[1].event_time


def test_staged_lines(spark):
    lines = [
        "2024-03-13 12:31:45\thttp://h/article/46849\t1479\t2.131.165.101",
        "2024-03-13 12:31:45\thttp://h/article/46849\t1479\t2.131.165.101\textra",
        "2024-03-13 12:31:45\thttp://h/article/46849\t1479\t2.131.165.101\r",
        "2024-03-13 12:31:45\thttp://h/article/46849\t1479\t\t\t",
        "2024-03-08\thttp://h/article/10153\t565\t199.70.250.211",
        "2024-03-13 12:31:45\thttp://h/article/46849\t 512\t1.1.1.1",
        "2024-03-13 12:31:45\thttp://h/video/new\t512\t1.1.1.1",
        "",
    ]
    df = spark.createDataFrame([Row(n=i, line=v) for i, v in enumerate(lines)])
    got = {r.n: r for r in parse_staged_lines(df).collect()}
    assert got[0].reason is None and (got[0].day, got[0].time, got[0].courseId) == ("2024-03-13", "12:31:45", 46849)
    assert got[1].reason is None and got[1].ip == "2.131.165.101"
    assert got[2].reason is None and got[2].ip == "2.131.165.101\r"
    assert got[3].reason == "too_few_fields"
    assert got[4].reason == "bad_timestamp"
    assert got[5].reason == "bad_traffic"
    assert got[6].reason == "bad_course_id"
    assert got[7].reason == "too_few_fields"


def test_each_log_time_comes_once_with_its_site_time(spark, scratch):
    times = ["[10/03/2024:02:30:00 +0000]", "[31/02/2024:09:00:00 +0800]", "[[01/03/2024:09:00:00 +0800]", "- -", "] ["]
    lines = [f'1.1.1.1 - - {t} "GET / HTTP/1.1" 200 5 "http://h/article/7"' for t in times + times[:1]]
    rows = [("f", i, None, line) for i, line in enumerate([*lines, "", "too short", None])]
    spark.createDataFrame(rows, ACCESS_LOG).write.parquet(f"{scratch}/access_log.parquet")
    found = normalize_log_time(spark, scratch).collect()
    assert sorted(map(tuple, found)) == sorted([(times[0], "2024-03-10 10:30:00"), *[(t, None) for t in times[1:]]])
