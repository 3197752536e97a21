"""The report store in a relational database, reached through Spark's JDBC source.

Publishing a day first deletes that day from the three report tables and then
inserts the recomputed rows in batches, so rerunning a day never duplicates
rows. The delete and the inserts are separate transactions: if a publish
fails half way, rerun the day. Errors are raised, never swallowed.

The JDBC driver for the database must be on the cluster's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.schemas import REPORT_SCHEMAS
from coursepulse.sources.logstore import check_day

COLUMN_TYPES = {
    "day_top": "day VARCHAR(10), courseId BIGINT, times BIGINT",
    "city_top": "day VARCHAR(10), courseId BIGINT, city VARCHAR(255), times BIGINT, timesRank INT",
    "traffic_top": "day VARCHAR(10), courseId BIGINT, traffics BIGINT",
}
"""Column types used when a table is created; city is wide enough for any stored name."""

BATCH_SIZE = 1000


def quoted(spark: SparkSession, url: str, column: str) -> str:
    """``column`` quoted as the database at ``url`` expects it."""
    return spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier(column)


class JdbcReportStore:
    """Report tables ``day_top``, ``city_top`` and ``traffic_top`` in the database at ``url``."""

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str] | None = None,
                 tables: dict[str, str] | None = None):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.tables = tables or {name: name for name in REPORT_SCHEMAS}

    def read(self, report: str) -> DataFrame:
        cols = [f.name for f in REPORT_SCHEMAS[report].fields]
        return self.spark.read.jdbc(self.url, self.tables[report], properties=self.properties).select(*cols)

    def read_day(self, report: str, day: str) -> DataFrame:
        """One day of ``report``; the filter is sent to the database."""
        return self.read(report).where(F.col("day") == F.lit(check_day(day)))

    def delete_day(self, day: str) -> None:
        """Delete ``day`` from the three tables with one parameterised statement each."""
        check_day(day)
        jvm = self.spark.sparkContext._jvm
        column = quoted(self.spark, self.url, "day")
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            props.setProperty(k, v)
        conn = jvm.java.sql.DriverManager.getConnection(self.url, props)
        try:
            conn.setAutoCommit(False)
            for report in REPORT_SCHEMAS:
                stmt = conn.prepareStatement(f"DELETE FROM {self.tables[report]} WHERE {column} = ?")
                try:
                    stmt.setString(1, day)
                    stmt.executeUpdate()
                finally:
                    stmt.close()
            conn.commit()
        finally:
            conn.close()

    def insert(self, report: str, rows: DataFrame) -> None:
        cols = [f.name for f in REPORT_SCHEMAS[report].fields]
        (
            rows.select(*cols)
            .write.mode("append")
            .option("batchsize", BATCH_SIZE)
            .option("createTableColumnTypes", COLUMN_TYPES[report])
            .jdbc(self.url, self.tables[report], properties=self.properties)
        )

    def publish_day(self, day: str, reports: dict[str, DataFrame]) -> None:
        """Replace ``day`` in the three tables with ``reports[name]`` (rows in each table's schema)."""
        self.delete_day(day)
        for report, rows in reports.items():
            self.insert(report, rows.where(F.col("day") == F.lit(day)))
