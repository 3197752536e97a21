"""Command line for the batch jobs, for use with ``spark-submit``.

    spark-submit --py-files coursepulse.zip coursepulse/cli.py ingest --tables /data/site --out /data/out
    python -m coursepulse.cli report --clean /data/out/clean_log --store /data/reports --day 2024-03-02

The session comes from ``spark-submit`` (or a local one); jobs write under
the paths given and never delete anything else.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from coursepulse.operators import reports as R
from coursepulse.plans import chain, ingest, publish, upkeep
from coursepulse.sources import tables
from coursepulse.sources.report_store import REPORTS, ReportStore
from coursepulse.sources.text import read_lines


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="coursepulse")
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("ingest", "format", "clean"):
        p = sub.add_parser(name)
        p.add_argument("--tables", required=name != "format", help="folder with access_log/staged_log/ip_ranges Parquet")
        p.add_argument("--out", required=True)
        if name != "ingest":
            p.add_argument("--text", help="text files to read instead of the log table")
            p.add_argument("--strict", action="store_true", help="fail on a malformed line")
    p = sub.add_parser("leaderboard")
    p.add_argument("--tables", required=True, help="folder with course_catalog Parquet")
    p.add_argument("--store", required=True)
    p.add_argument("--day", help="one day; all stored days if left out")
    p.add_argument("--out", required=True, help="new folder for the JSON texts, by day")
    p = sub.add_parser("load-day")
    p.add_argument("--tables", required=True)
    p.add_argument("--clean", required=True, help="clean table to update")
    p.add_argument("--day", required=True)
    p = sub.add_parser("report")
    p.add_argument("--clean", required=True)
    p.add_argument("--store", required=True)
    p.add_argument("--day", required=True)
    p.add_argument("--type", default=R.DEFAULT_TYPE)
    p = sub.add_parser("backfill")
    p.add_argument("--clean", required=True)
    p.add_argument("--store", required=True)
    p.add_argument("--type", default=R.DEFAULT_TYPE)
    p = sub.add_parser("update", help="take in the lines received since the last run")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--store", required=True)
    p = sub.add_parser("erase-address", help="remove a client address from the logs and reports")
    p.add_argument("--out", required=True, help="folder with clean_log and rejects")
    p.add_argument("--store", required=True)
    p.add_argument("--address", required=True)
    p = sub.add_parser("compact", help="rewrite the report store with one file a day")
    p.add_argument("--store", required=True)
    args = parser.parse_args(argv)
    if args.job == "format" and not (args.text or args.tables):
        parser.error("format needs --text or --tables")

    spark = SparkSession.builder.appName(f"coursepulse-{args.job}").getOrCreate()
    if args.job == "ingest":
        ingest.ingest(tables.access_log(spark, args.tables), tables.ip_ranges(spark, args.tables), args.out)
    elif args.job == "format":
        log = read_lines(spark, args.text) if args.text else tables.access_log(spark, args.tables)
        ingest.format_logs(log, args.out, strict=args.strict)
    elif args.job == "clean":
        staged = read_lines(spark, args.text) if args.text else tables.staged_log(spark, args.tables)
        ingest.clean_staged(staged, tables.ip_ranges(spark, args.tables), args.out, strict=args.strict)
    elif args.job == "leaderboard":
        boards = chain.stored_leaderboards(ReportStore(spark, args.store), tables.course_catalog(spark, args.tables), args.day)
        boards.write.partitionBy("day").text(args.out)
    elif args.job == "load-day":
        ingest.load_day(tables.access_log(spark, args.tables), tables.ip_ranges(spark, args.tables), args.clean,
                        args.day)
    elif args.job == "report":
        publish.run_report(spark, args.clean, args.day, ReportStore(spark, args.store), args.type)
    elif args.job == "backfill":
        chain.backfill(spark, args.clean, ReportStore(spark, args.store), args.type)
    elif args.job == "update":
        upkeep.update(tables.access_log(spark, args.tables), tables.ip_ranges(spark, args.tables), args.out,
                      ReportStore(spark, args.store))
    elif args.job == "erase-address":
        upkeep.erase_address(spark, args.out, ReportStore(spark, args.store), args.address)
    elif args.job == "compact":
        for report in REPORTS:
            ReportStore(spark, args.store).compact(report)


if __name__ == "__main__":
    main()
