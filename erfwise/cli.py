"""Command line for the batch jobs.

    python -m erfwise.cli etl --leases L --sales S --out DIR [--raw]
    python -m erfwise.cli reports --leases L --sales S --out DIR
    python -m erfwise.cli export --table NAME=PATH [--table ...] --out DIR
    python -m erfwise.cli ingest --listing LAKE_FILES --lines LANDING_LINES --out DIR

Inputs are Parquet tables; with ``--raw``, a folder of lease texts and sales CSV
files.  JSON log records go to standard output; a failed run also prints an
alert line and exits with status 1.
"""

from __future__ import annotations

import argparse
import sys

from erfwise.plans import etl, export, ingest
from erfwise.plans import reports as suite
from erfwise.plans.joblog import JobLog
from erfwise.session import build_session
from erfwise.sources.files import read_lease_files, read_sales_files


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="erfwise")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("etl", "reports"):
        p = sub.add_parser(name)
        p.add_argument("--leases", required=True)
        p.add_argument("--sales", required=True)
        p.add_argument("--out", required=True)
        if name == "etl":
            p.add_argument("--raw", action="store_true",
                           help="read a folder of lease texts and sales CSV files")
    p = sub.add_parser("export")
    p.add_argument("--table", action="append", required=True, help="NAME=PATH")
    p.add_argument("--out", required=True)
    p = sub.add_parser("ingest")
    p.add_argument("--listing", required=True)
    p.add_argument("--lines", required=True)
    p.add_argument("--out", required=True)
    parser.add_argument("--master", default=None)
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(args.master)
    component = {"etl": "BatchETL", "reports": "Insights", "export": "CsvExport",
                 "ingest": "LakeIngest"}[args.command]
    log = JobLog(component)
    try:
        if args.command == "etl":
            readers = (read_lease_files, read_sales_files) if args.raw else ()
            result = etl.run_etl_job(spark, args.leases, args.sales, f"{args.out}/compliance_report",
                                     f"{args.out}/market_analytics", log, *readers)
        elif args.command == "reports":
            result = suite.run_report_suite(spark, args.leases, args.sales, args.out, log)
        elif args.command == "export":
            tables = dict(item.split("=", 1) for item in args.table)
            result = export.export_tables(spark, tables, args.out, log)
        else:
            result = ingest.guarded_ingest(spark, spark.read.parquet(args.listing),
                                           spark.read.parquet(args.lines), args.out, log=log)
        for row in result.collect():
            log.info("Result", **row.asDict())
        return 0
    except Exception as exc:
        if args.command != "etl":
            log.error("ETL Job Failed", error=str(exc), error_type=type(exc).__name__)
            log.alert(f"{component.upper()} FAILURE", str(exc))
        return 1
    finally:
        spark.stop()


if __name__ == "__main__":
    sys.exit(main())
