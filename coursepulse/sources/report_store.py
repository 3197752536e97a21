"""The report store: the three daily reports as Parquet tables partitioned by day.

Publishing a day replaces that day's partition of each table and nothing
else, so rerunning a day is safe and other days are never touched. A day is
replaced by overwriting its partition folder directly, which also clears a
day whose recomputed report is empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.schemas import REPORT_SCHEMAS
from coursepulse.sources.logstore import check_day

REPORTS = ("day_top", "city_top", "traffic_top")


class ReportStore:
    """Report tables ``<root>/day_top``, ``<root>/city_top`` and ``<root>/traffic_top``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, report: str) -> str:
        if report not in REPORT_SCHEMAS:
            raise ValueError(f"unknown report {report!r}")
        return f"{self.root}/{report}"

    def columns(self, report: str) -> list[str]:
        return [f.name for f in REPORT_SCHEMAS[report].fields]

    def write(self, report: str, rows: DataFrame) -> None:
        """Replace the whole ``report`` table with ``rows``."""
        (
            rows.select(*self.columns(report))
            .hint("rebalance", "day")
            .write.mode("overwrite")
            .partitionBy("day")
            .parquet(self.path(report))
        )

    def read(self, report: str) -> DataFrame:
        """The whole ``report`` table, columns in schema order, ``day`` as text."""
        return self.spark.read.schema(REPORT_SCHEMAS[report]).parquet(self.path(report)).select(
            *self.columns(report)
        )

    def read_day(self, report: str, day: str) -> DataFrame:
        """One day of ``report``; only that day's partition is read."""
        return self.read(report).where(F.col("day") == F.lit(check_day(day)))

    def replace_day(self, report: str, day: str, rows: DataFrame) -> None:
        """Replace ``day`` of ``report`` with ``rows`` (which must all belong to that day)."""
        check_day(day)
        cols = [c for c in self.columns(report) if c != "day"]
        rows.where(F.col("day") == F.lit(day)).select(*cols).write.mode("overwrite").parquet(
            f"{self.path(report)}/day={day}"
        )

    def replace_days(self, report: str, rows: DataFrame) -> None:
        """Replace every day present in ``rows``; days absent from ``rows`` stay as stored."""
        (
            rows.select(*self.columns(report))
            .hint("rebalance", "day")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day")
            .parquet(self.path(report))
        )

    def compact(self, report: str) -> None:
        """Rewrite ``report`` so that each day is one file; its rows stay as they are.

        The new files take the old ones' place once all are written, so a failed run leaves the table as it was.
        """
        (
            self.read(report)
            .repartition("day")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("maxRecordsPerFile", 0)
            .partitionBy("day")
            .parquet(self.path(report))
        )


def import_store(spark: SparkSession, root: str, day_top: DataFrame, city_top: DataFrame,
                 traffic_top: DataFrame) -> ReportStore:
    """Create a store at ``root`` holding the given report tables."""
    store = ReportStore(spark, root)
    store.write("day_top", day_top)
    store.write("city_top", city_top)
    store.write("traffic_top", traffic_top)
    return store
