"""Queries over empty tables, over a log with a gap, and over a value that holds a tab."""

import pytest

from coursepulse.plans import addresses, ingest, levels, publish, reading, visitor_store
from coursepulse.sources import tables
from coursepulse.sources.workspace import fresh_folder

LINE = '10.1.1.{ip} - - [{day:02}/03/2024:09:00:00 +0800] "GET /a HTTP/1.1" 200 40 "{url}" "-" uid=5'


def folder_of(spark, **logs):
    """A folder with all tables, empty except for the given logs."""
    folder = fresh_folder(spark, "tables")
    for name, schema in tables.TABLE_SCHEMAS.items():
        rows = [("f", n, None, line) for n, line in enumerate(logs.get(name, []))]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def empty(spark):
    return folder_of(spark)


QUERIES = [
    addresses.anonymous_clean_log, addresses.busy_address_blocks, levels.traffic_level_shifts,
     publish.publish_all_leaderboards,
    reading.course_influence, reading.frequent_reading_paths, reading.visit_funnel, visitor_store.visitor_sketch_store,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_empty_tables_give_empty_results(spark, empty, query):
    assert query(spark, empty).collect() == []


def test_a_tab_stays_inside_its_value(spark):
    folder = folder_of(spark, access_log=[LINE.format(ip=1, day=4, url="http://h/article/7\tx")])
    row, = ingest.format_job(spark, folder).collect()
    assert (row.url, row.traffic, row.ip) == ("http://h/article/7\tx", "40", "10.1.1.1")
