"""Schemas of the datasets that flow through the jobs.

Readers are always given these schemas, so no job depends on schema inference
(with inference a ``day=2024-03-01`` partition would come back as a date).
"""

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ACCESS_LOG = _schema(
    ("file", StringType()),
    ("line_no", LongType()),
    ("received_at", TimestampType()),
    ("line", StringType()),
)
"""One row per line as stored by the log collector."""

STAGED_LOG = _schema(("file", StringType()), ("line", StringType()))
"""One row per line of staged tab-separated text."""

CLEAN_LOG = _schema(
    ("url", StringType()),
    ("courseType", StringType()),
    ("courseId", LongType()),
    ("traffic", LongType()),
    ("ip", StringType()),
    ("city", StringType()),
    ("time", StringType()),
    ("day", StringType()),
)
"""The typed, geolocated clean log; stored as Parquet partitioned by ``day``."""

CLEAN_COLUMNS = [f.name for f in CLEAN_LOG.fields]

REJECTS = _schema(("line", StringType()), ("reason", StringType()))
"""Lines set aside by a job, with the first check they fail."""

STAGED_FIELDS = _schema(
    ("datetime", StringType()),
    ("url", StringType()),
    ("traffic", StringType()),
    ("ip", StringType()),
)
"""The four fields of a staged line."""

IP_RANGES = _schema(
    ("ip_start", LongType()),
    ("ip_end", LongType()),
    ("city", StringType()),
    ("province", StringType()),
)

COURSE_CATALOG = _schema(
    ("courseId", LongType()),
    ("courseType", StringType()),
    ("name", StringType()),
    ("onlineDate", DateType()),
)

DAY_TOP = _schema(("day", StringType()), ("courseId", LongType()), ("times", LongType()))
CITY_TOP = _schema(
    ("day", StringType()),
    ("courseId", LongType()),
    ("city", StringType()),
    ("times", LongType()),
    ("timesRank", IntegerType()),
)
TRAFFIC_TOP = _schema(("day", StringType()), ("courseId", LongType()), ("traffics", LongType()))

REPORTS = _schema(
    ("report", StringType()),
    ("day", StringType()),
    ("courseId", LongType()),
    ("city", StringType()),
    ("value", LongType()),
    ("timesRank", IntegerType()),
)
"""The three daily reports in one table, told apart by ``report``."""

LEADERBOARD = _schema(("day", StringType()), ("leaderboard", StringType()))

REPORT_SCHEMAS = {"day_top": DAY_TOP, "city_top": CITY_TOP, "traffic_top": TRAFFIC_TOP}

__all__ = [
    "ACCESS_LOG",
    "STAGED_LOG",
    "CLEAN_LOG",
    "CLEAN_COLUMNS",
    "REJECTS",
    "STAGED_FIELDS",
    "IP_RANGES",
    "COURSE_CATALOG",
    "DAY_TOP",
    "CITY_TOP",
    "TRAFFIC_TOP",
    "REPORTS",
    "REPORT_SCHEMAS",
    "LEADERBOARD",
]
