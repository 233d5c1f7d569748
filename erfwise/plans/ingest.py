"""Guarded reload of landed market CSV files into a table.

The run is gated twice: on at least one non-empty landed file, and on at least
one data row in the files that have the market header.  Every count is a
distributed aggregate; only the one-row status reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from erfwise.functions.csvtext import header_names, is_name_set
from erfwise.operators.landing import MARKET_COLUMNS, market_rows
from erfwise.plans.joblog import JobLog
from erfwise.plans.storage import replace_table

SUCCESS = "SUCCESS"
SKIPPED_NO_DATA = "SKIPPED_NO_DATA"

STATUS_SCHEMA = T.StructType([
    T.StructField("status", T.StringType()), T.StructField("files_listed", T.LongType()),
    T.StructField("files_loaded", T.LongType()), T.StructField("files_rejected", T.LongType()),
    T.StructField("rows_processed", T.LongType())])


class ZeroRowsError(ValueError):
    """The landed market files hold no data rows."""

    issue = "ZERO_ROWS"


def guarded_ingest(spark: SparkSession, lake_files: DataFrame, lines: DataFrame, dest: str,
                   prefix: str = "landing/sync_raw/", log: JobLog | None = None) -> DataFrame:
    """Reload landed market files into the table at ``dest``; one status row.

    Raises :class:`ZeroRowsError` when the market files hold no data rows.
    """
    log = log or JobLog("LakeIngest")
    log.info("ETL Job Starting")
    listed = lake_files.where(F.col("path").startswith(prefix) & ~F.col("path").endswith("/"))
    gate = listed.agg(F.count(F.lit(1)).alias("listed"),
                      F.count_if(F.col("length") > 0).alias("non_empty")).first()
    files_listed, non_empty = int(gate["listed"]), int(gate["non_empty"])
    log.info("Input validation", path=prefix, file_count=non_empty)
    if non_empty == 0:
        log.warning("Job skipped - no data", reason="no non-empty landed file", path=prefix)
        return spark.createDataFrame([(SKIPPED_NO_DATA, files_listed, 0, 0, 0)], STATUS_SCHEMA)

    files = listed.where(F.col("length") > 0).select(F.col("path").alias("file_path"))
    line_summary = lines.groupBy("file_path").agg(
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("_header"),
        F.count_if(F.col("line_no") > 1).alias("data_rows"))
    per_file = (files.join(line_summary, "file_path", "left")
                .select("file_path",
                        F.coalesce(is_name_set(header_names(F.col("_header")), MARKET_COLUMNS),
                                   F.lit(False)).alias("is_market"),
                        F.coalesce("data_rows", F.lit(0)).alias("data_rows")))
    summary = per_file.agg(
        F.count_if("is_market").alias("loaded"),
        F.count_if(~F.col("is_market")).alias("rejected"),
        F.sum(F.when(F.col("is_market"), F.col("data_rows")).otherwise(0)).alias("rows")).first()
    loaded, rejected, rows = int(summary["loaded"]), int(summary["rejected"]), int(summary["rows"] or 0)
    if rows == 0:
        log.error("ETL Job Failed", issue=ZeroRowsError.issue, found=0, expected=1)
        log.alert("INGEST FAILURE", "Empty dataset detected")
        raise ZeroRowsError("landed market files hold no data rows")

    market_files = per_file.where("is_market").select("file_path")
    table = market_rows(lines.join(market_files, "file_path", "left_semi"), typed=False)
    replace_table(table, dest)
    log.info("ETL Job Completed", status=SUCCESS, rows_processed=rows, destination=dest)
    return spark.createDataFrame([(SUCCESS, files_listed, loaded, rejected, rows)], STATUS_SCHEMA)
