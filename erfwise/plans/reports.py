"""The dashboard: load both cleaned tables, then compute and store every report.

The region and suburb reports come from one stored rollup of the cleaned
sales (one scan, one shuffle); the compliance audit and the price distribution
read their tables directly.  Every report is written as a gold table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from erfwise.operators import reports
from erfwise.plans.etl import LEASE_TABLE, SALES_TABLE, load_leases, load_sales
from erfwise.plans.joblog import JobLog
from erfwise.plans.storage import read_table_at, replace_table

SUITE_SCHEMA = T.StructType([T.StructField("report", T.StringType()),
                             T.StructField("row_count", T.LongType()),
                             T.StructField("path", T.StringType())])


def _store(df: DataFrame, dest: str, name: str, log: JobLog) -> int:
    replace_table(df, dest)
    n = read_table_at(df.sparkSession, dest).count()
    log.info(f"Report {name}: {n} rows", row_count=n, destination=dest)
    return n


def run_report_suite(spark: SparkSession, leases_source: str, sales_source: str,
                     work: str, log: JobLog | None = None) -> DataFrame:
    """Load the cleaned tables under ``work``, write every report there, and return
    one row per report with its row count and location."""
    log = log or JobLog("Insights")
    log.info("ETL Job Starting")
    leases_dest, sales_dest = f"{work}/silver/compliance_report", f"{work}/silver/market_analytics"
    load_leases(spark, leases_source, leases_dest, grain="document", log=log)
    load_sales(spark, sales_source, sales_dest, log=log)
    leases_silver = read_table_at(spark, leases_dest, LEASE_TABLE)
    sales_silver = read_table_at(spark, sales_dest, SALES_TABLE)
    # The three sales aggregates share one scan: their rollup is stored once and
    # the reports are read from it.
    rollup_dest = f"{work}/gold/sales_rollup"
    _store(reports.sales_rollup(sales_silver), rollup_dest, "sales_rollup", log)
    built = reports.reports_from_rollup(spark.read.parquet(rollup_dest))
    built["compliance_audit"] = reports.compliance_audit(leases_silver)
    built["price_distribution"] = reports.price_distribution(sales_silver)
    rows = []
    for name in ("compliance_audit", "top_suburbs", "luxury_share", "price_distribution",
                 "region_sales_summary"):
        dest = f"{work}/gold/{name}"
        rows.append((name, _store(built[name], dest, name, log), dest))
    log.info("ETL Job Completed Successfully")
    return spark.createDataFrame(rows, SUITE_SCHEMA)
