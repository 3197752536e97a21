"""Read the site's tables from a folder holding one ``<name>.parquet`` per table.

Each reader passes the table's schema, so Parquet needs no inference and the
scan reads only the columns a plan uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from coursepulse import schemas

TABLE_SCHEMAS = {
    "access_log": schemas.ACCESS_LOG,
    "member_log": schemas.ACCESS_LOG,
    "staged_log": schemas.STAGED_LOG,
    "ip_ranges": schemas.IP_RANGES,
    "course_catalog": schemas.COURSE_CATALOG,
    "day_top_store": schemas.DAY_TOP,
    "city_top_store": schemas.CITY_TOP,
    "traffic_top_store": schemas.TRAFFIC_TOP,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def access_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "access_log")


def member_log(spark: SparkSession, folder: str) -> DataFrame:
    """Log lines of the members' app servers, in the access log's layout."""
    return read_table(spark, folder, "member_log")


def staged_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "staged_log")


def ip_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ip_ranges")


def course_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "course_catalog")


def stored_report(spark: SparkSession, folder: str, report: str) -> DataFrame:
    """One of the published report tables ``day_top``, ``city_top`` or ``traffic_top``."""
    return read_table(spark, folder, f"{report}_store")
