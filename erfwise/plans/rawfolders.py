"""The batch load from raw files: a folder of lease texts and one of sales CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erfwise.functions.compliance import three_state_status
from erfwise.functions.pricing import is_clean_sale
from erfwise.functions.text import split_lines
from erfwise.plans.etl import run_etl_job
from erfwise.plans.joblog import JobLog
from erfwise.session import stored
from erfwise.sources.files import path_below, read_lease_files, read_manifest, read_sales_files


def lease_file_totals(leases: DataFrame, folder: str) -> DataFrame:
    """Per lease file below ``folder``: its text lines, all of which are loaded, and its status."""
    body = F.col("document_body")
    return leases.select(
        path_below(F.col("source_file"), folder).alias("source_file"),
        F.size(split_lines(body)).cast("bigint").alias("rows_in"),
        F.size(split_lines(body)).cast("bigint").alias("rows_out"),
        F.lit(None).cast("decimal(38,0)").alias("price_total"), three_state_status(body).alias("compliance_status"))


def sales_file_totals(sales: DataFrame, folder: str) -> DataFrame:
    """Per sales file below ``folder``: its records, those that cleaning keeps, and the sum of their prices."""
    price = F.when(is_clean_sale(), F.col("price_zar")).cast("decimal(38,0)")
    return (sales.groupBy(path_below(F.col("source_file"), folder).alias("source_file"))
            .agg(F.count(F.lit(1)).alias("rows_in"), F.count_if(is_clean_sale()).alias("rows_out"),
                 F.sum(price).cast("decimal(38,0)").alias("price_total"),
                 F.lit(None).cast("string").alias("compliance_status")))


def load_raw_folders(spark: SparkSession, leases: str, sales: str, leases_dest: str, sales_dest: str,
                     log: JobLog | None = None) -> DataFrame:
    """Run the batch job on raw files and return control totals for each of them.

    The result has a row for every file in either folder, empty ones included: ``kind``
    ('lease' or 'sales'), ``source_file`` (path below its folder), ``rows_in``,
    ``rows_out``, ``price_total`` and ``compliance_status``.  Per kind, the rows add up to
    what the job reports.  A missing folder stops the run.  Every folder is listed once
    and every file read once; the job and the totals share the stored rows.
    """
    listings, rows = {}, {}

    def read_leases(spark: SparkSession, folder: str) -> DataFrame:
        listings["lease"] = stored(read_manifest(spark, folder), "listing")
        rows["lease"] = stored(read_lease_files(spark, folder, listed=listings["lease"]), "lease-texts")
        return rows["lease"]

    def read_sales(spark: SparkSession, folder: str) -> DataFrame:
        listings["sales"] = read_manifest(spark, folder)
        rows["sales"] = stored(read_sales_files(spark, folder), "sales-rows")
        return rows["sales"]

    run_etl_job(spark, leases, sales, leases_dest, sales_dest, log, read_leases, read_sales)
    totals = None
    for kind, folder, found in (("lease", leases, lease_file_totals(rows["lease"], leases)),
                                ("sales", sales, sales_file_totals(rows["sales"], sales))):
        listed = listings[kind].select(
            F.expr(f"substring(path, {len(folder.rstrip('/')) + 2})").alias("source_file"))
        no_text = F.lit("ERROR_EMPTY" if kind == "lease" else None)
        part = listed.join(found, "source_file", "left").select(
            F.lit(kind).alias("kind"), "source_file", F.coalesce("rows_in", F.lit(0)).alias("rows_in"),
            F.coalesce("rows_out", F.lit(0)).alias("rows_out"), "price_total",
            F.coalesce("compliance_status", no_text).alias("compliance_status"))
        totals = part if totals is None else totals.unionByName(part)
    return totals
