"""Runnable jobs over a folder of raw tables.

Every function takes a session and the folder holding the raw Parquet tables
(``property_sales``, ``lease_documents``, ``log_lines``, ``landing_csv_lines``,
``lake_files``, ``retention_rules``) and returns the job's result as a
DataFrame.  Jobs that write tables put them in a fresh folder under the
session's shared work area (see :func:`erfwise.session.workspace`) and return
what they wrote, read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from erfwise.functions.pricing import SALES_COLUMNS
from erfwise.operators import (anomalies, landing, leases, logs, quality, reports, revisions,
                               run_steps, runs, sales, snapshots, storage)
from erfwise.operators.prediction import train_price_model
from erfwise.plans import catalog, etl, export, history, ingest, refresh
from erfwise.plans import reports as suite
from erfwise.plans.storage import read_table_at
from erfwise.session import run_folder, stored, use_utc
from erfwise.sources.logs import log_records
from erfwise.sources.tables import INPUT_TABLES, read_table, table_path

SILVER_SALES_COLUMNS = SALES_COLUMNS + ("price_per_sqm", "is_luxury")


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, name)


def _clean(spark, folder):
    return sales.clean_sales(_t(spark, folder, "property_sales"))


# ---- sales reports -------------------------------------------------------------------------

def top_suburbs(spark, folder):
    return reports.top_suburbs(_clean(spark, folder))


def luxury_share(spark, folder):
    return reports.luxury_share(_clean(spark, folder))


def region_sales_summary(spark, folder):
    return reports.region_sales_summary(_clean(spark, folder))


def region_counts(spark, folder):
    """Region counts read from the written cleaned table (a post-load check)."""
    dest = run_folder(spark, "market_analytics")
    etl.load_sales(spark, table_path(folder, "property_sales"), dest)
    return reports.region_counts(read_table_at(spark, dest, etl.SALES_TABLE))


def price_distribution(spark, folder):
    return reports.price_distribution(_clean(spark, folder))


def monthly_region_trend(spark, folder):
    return reports.monthly_region_trend(_clean(spark, folder))


def region_price_quantiles(spark, folder):
    return reports.region_price_quantiles(_clean(spark, folder))


# ---- sales tables --------------------------------------------------------------------------

def sales_silver_load(spark, folder):
    dest = run_folder(spark, "market_analytics")
    etl.load_sales(spark, table_path(folder, "property_sales"), dest)
    return read_table_at(spark, dest, etl.SALES_TABLE, columns=SILVER_SALES_COLUMNS)


def catalog_sales_load(spark, folder):
    dest = run_folder(spark, "market_analytics_catalog")
    catalog.load_sales_catalog(spark, _t(spark, folder, "property_sales"), dest)
    return read_table_at(spark, dest, etl.SALES_TABLE, columns=SILVER_SALES_COLUMNS)


def sales_rejected_rows(spark, folder):
    dest = run_folder(spark, "sales_quarantine")
    sales.rejected_sales(_t(spark, folder, "property_sales")).write.parquet(dest)
    return spark.read.parquet(dest)


def sales_current_state(spark, folder):
    dest = run_folder(spark, "sales_current")
    return history.upsert_current_state(spark, _t(spark, folder, "property_sales"), dest)


def sales_duplicate_keys(spark, folder):
    return sales.duplicate_keys(_t(spark, folder, "property_sales"))


def sales_null_profile(spark, folder):
    return sales.null_profile(_t(spark, folder, "property_sales"))


def table_row_counts(spark, folder):
    counts = [_t(spark, folder, name).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count") for name in INPUT_TABLES]
    stacked = counts[0]
    for df in counts[1:]:
        stacked = stacked.unionByName(df)
    return stacked


def sales_snapshot_append(spark, folder):
    dest = run_folder(spark, "sales_history")
    history.write_sales_history(_t(spark, folder, "property_sales"), dest)
    tagged = T.StructType([*etl.SALES_TABLE.fields, T.StructField("snapshot_ts", T.TimestampType()),
                           T.StructField("snapshot_id", T.IntegerType())])
    return read_table_at(spark, dest, tagged, columns=("snapshot_id", "snapshot_ts", *SILVER_SALES_COLUMNS))


_SNAPSHOT_VIEW = ("snapshot_id", "snapshot_ts", "sale_id", "region", "price_zar", "sq_meters",
                  "landed_at", "is_luxury")


def snapshot_at_version(spark, folder, version: int = 6):
    return snapshots.snapshot_at_version(_t(spark, folder, "property_sales"),
                                         version).select(*_SNAPSHOT_VIEW)


def snapshot_at_time(spark, folder, instant: str = "2024-06-15 00:00:00"):
    return snapshots.snapshot_at_time(_t(spark, folder, "property_sales"),
                                      instant).select(*_SNAPSHOT_VIEW)


def price_prediction(spark, folder):
    return train_price_model(_t(spark, folder, "property_sales")).metrics


# ---- leases --------------------------------------------------------------------------------

def lease_status_three_state(spark, folder):
    return leases.three_state(_t(spark, folder, "lease_documents"))


def lease_compliance_whole_word(spark, folder):
    return leases.document_status(_t(spark, folder, "lease_documents"), whole_word=True)


def compliance_status_counts(spark, folder):
    return reports.status_counts(leases.catalog_contracts(_t(spark, folder, "lease_documents")))


def compliance_audit(spark, folder):
    return reports.compliance_audit(leases.document_status(_t(spark, folder, "lease_documents")))


def compliance_audit_rounded(spark, folder):
    return reports.compliance_audit(leases.document_status(_t(spark, folder, "lease_documents")),
                                    rounded=True)


def lease_header_fields(spark, folder):
    return leases.header_fields(_t(spark, folder, "lease_documents"))


def lease_duplicate_bodies(spark, folder):
    return leases.duplicate_bodies(_t(spark, folder, "lease_documents"))


def lease_follow_up_list(spark, folder):
    return leases.follow_up_list(_t(spark, folder, "lease_documents"))


def lease_file_reconciliation(spark, folder):
    return leases.reconcile_files(_t(spark, folder, "lake_files"),
                                  _t(spark, folder, "lease_documents"))


def lease_compliance_by_month(spark, folder):
    return leases.compliance_by_month(_t(spark, folder, "lease_documents"))


def lease_compliance_lines(spark, folder):
    dest = run_folder(spark, "compliance_report_lines")
    etl.load_leases(spark, table_path(folder, "lease_documents"), dest, grain="line")
    return read_table_at(spark, dest, etl.LEASE_TABLE, columns=("document_body", "source_file", *etl.LEASE_TABLE.names[2:]))


def lease_compliance_documents(spark, folder):
    dest = run_folder(spark, "compliance_report")
    etl.load_leases(spark, table_path(folder, "lease_documents"), dest, grain="document")
    return read_table_at(spark, dest, etl.LEASE_TABLE)


def catalog_contracts_load(spark, folder):
    dest = run_folder(spark, "compliance_report_catalog")
    catalog.load_contracts_catalog(spark, _t(spark, folder, "lease_documents"), dest)
    return spark.read.parquet(dest)


# ---- pipelines -----------------------------------------------------------------------------

def etl_job_run(spark, folder):
    work = run_folder(spark, "etl_job")
    use_utc(spark)
    return etl.run_etl_job(spark, table_path(folder, "lease_documents"),
                           table_path(folder, "property_sales"),
                           f"{work}/compliance_report", f"{work}/market_analytics")


def report_suite(spark, folder):
    use_utc(spark)
    return suite.run_report_suite(spark, table_path(folder, "lease_documents"),
                                  table_path(folder, "property_sales"),
                                  run_folder(spark, "report_suite"))


def silver_csv_export(spark, folder):
    work = run_folder(spark, "csv_export")
    use_utc(spark)
    leases_dest, sales_dest = f"{work}/compliance_report", f"{work}/market_analytics"
    etl.load_leases(spark, table_path(folder, "lease_documents"), leases_dest, grain="document")
    etl.load_sales(spark, table_path(folder, "property_sales"), sales_dest)
    return export.export_tables(spark, {"compliance_data": leases_dest,
                                        "market_data": sales_dest}, f"{work}/export")


def export_sync_round_trip(spark, folder):
    work = run_folder(spark, "sync_round_trip")
    use_utc(spark)
    tables = {name: f"{work}/{name}" for name in export.SYNCED}
    etl.load_leases(spark, table_path(folder, "lease_documents"), tables["compliance_report"], grain="document")
    etl.load_sales(spark, table_path(folder, "property_sales"), tables["market_analytics"])
    return export.sync_round_trip(spark, tables, f"{work}/sync")


def guarded_landing_ingest(spark, folder):
    return ingest.guarded_ingest(spark, _t(spark, folder, "lake_files"),
                                 _t(spark, folder, "landing_csv_lines"),
                                 run_folder(spark, "landing_ingest"))


# ---- logs ----------------------------------------------------------------------------------

def _lines(spark, folder):
    return _t(spark, folder, "log_lines")


def log_records_table(spark, folder):
    dest = run_folder(spark, "parsed_logs")
    log_records(_lines(spark, folder)).write.parquet(dest)
    return spark.read.parquet(dest)


def alert_lines(spark, folder):
    return logs.alert_lines(_lines(spark, folder))


def job_runs(spark, folder):
    return runs.job_runs(_lines(spark, folder))


def job_health(spark, folder):
    return runs.job_health(runs.job_runs(_lines(spark, folder)))


def incident_counts(spark, folder):
    return logs.incident_counts(_lines(spark, folder))


def mount_availability(spark, folder):
    return logs.mount_availability(_lines(spark, folder))


def malformed_log_lines(spark, folder):
    return logs.malformed_lines(_lines(spark, folder))


def log_level_daily_counts(spark, folder):
    return logs.log_level_daily_counts(_lines(spark, folder))


def log_anomaly_detection(spark, folder):
    return anomalies.log_anomalies(_lines(spark, folder))


def logs_at_level(spark, folder, level: str = "ERROR"):
    return logs.logs_at_level(_lines(spark, folder), level)


def latest_critical(spark, folder, n: int = 100):
    return logs.latest_critical(_lines(spark, folder), n)


def errors_by_component(spark, folder):
    return logs.errors_by_component(_lines(spark, folder))


def events_by_component(spark, folder):
    return logs.events_by_component(_lines(spark, folder))


def component_logs(spark, folder, component: str = "LakeIngest"):
    return logs.component_logs(_lines(spark, folder), component)


def row_count_events(spark, folder):
    return logs.row_count_events(_lines(spark, folder))


def rows_per_window(spark, folder):
    return logs.rows_per_window(_lines(spark, folder))


def mount_failures(spark, folder):
    return logs.mount_failures(_lines(spark, folder))


def failures_on_day(spark, folder, day: dt.date | str = "2024-10-15"):
    return logs.failures_on_day(_lines(spark, folder), day)


def exception_traces(spark, folder):
    return logs.exception_traces(_lines(spark, folder))


# ---- storage and landing -------------------------------------------------------------------

def input_gate(spark, folder, prefix: str = "landing/sync_raw/", min_files: int = 1):
    return storage.input_gate(_t(spark, folder, "lake_files"), prefix, min_files)


def file_manifest(spark, folder):
    return storage.file_manifest(_t(spark, folder, "lake_files"))


def arrival_freshness(spark, folder, as_of: str = "2025-02-01 00:00:00",
                      max_age: str = "6 hours"):
    return storage.arrival_freshness(_t(spark, folder, "lake_files"), as_of, max_age)


def storage_usage(spark, folder, quota: int = storage.DEFAULT_QUOTA_BYTES):
    return storage.storage_usage(_t(spark, folder, "lake_files"), quota)


def retention_report(spark, folder, as_of: str = "2025-02-01"):
    return storage.retention_report(_t(spark, folder, "lake_files"),
                                    _t(spark, folder, "retention_rules"), as_of)


def lifecycle_storage_by_day(spark, folder, as_of: str = "2025-02-01", quota: int = storage.DEFAULT_QUOTA_BYTES):
    return storage.stored_by_day(_t(spark, folder, "lake_files"), _t(spark, folder, "retention_rules"), as_of, quota)


def landing_csv_cells(spark, folder):
    return landing.csv_cells(_t(spark, folder, "landing_csv_lines"))


def landing_csv_inferred(spark, folder):
    return landing.infer_types(_t(spark, folder, "landing_csv_lines"))


def landing_schema_violations(spark, folder):
    return landing.schema_violations(_t(spark, folder, "landing_csv_lines"))


def landed_sales_refresh(spark, folder):
    work = run_folder(spark, "landed_sales")
    refresh.refresh_sales(_t(spark, folder, "landing_csv_lines"), f"{work}/sales", f"{work}/quarantine")
    return read_table_at(spark, f"{work}/sales")


def landed_compliance_refresh(spark, folder):
    work = run_folder(spark, "landed_compliance")
    refresh.refresh_compliance(_t(spark, folder, "landing_csv_lines"), f"{work}/statuses",
                               f"{work}/quarantine")
    return read_table_at(spark, f"{work}/statuses")


def landing_file_audit(spark, folder):
    return landing.file_audit(_t(spark, folder, "lake_files"),
                              _t(spark, folder, "landing_csv_lines"))


# ---- data quality --------------------------------------------------------------------------

def sales_price_outliers(spark, folder):
    return quality.price_outliers(_clean(spark, folder))


def landing_duplicate_files(spark, folder):
    return quality.duplicate_landed_files(_t(spark, folder, "landing_csv_lines"))


def log_delivery_lag(spark, folder):
    return quality.log_delivery_lag(_lines(spark, folder))


def lease_landing_lag(spark, folder):
    return leases.landing_lag_by_month(_t(spark, folder, "lease_documents"))


def region_summary_normalized(spark, folder):
    return reports.normalized_region_summary(_clean(spark, folder))


def job_run_durations_by_day(spark, folder):
    return runs.daily_run_durations(runs.job_runs(_lines(spark, folder)))


def job_run_duration_percentiles(spark, folder):
    return runs.daily_duration_percentiles(runs.job_runs(_lines(spark, folder)))


def landing_availability_lag(spark, folder, prefix: str = "landing/sync_raw/",
                             component: str = "LakeIngest"):
    """Minutes from each non-empty file's landing to the end of the ingest run that took it."""
    files = _t(spark, folder, "lake_files").where(
        F.col("path").startswith(prefix) & ~F.col("path").endswith("/") & (F.col("length") > 0))
    ingests = runs.job_runs(_lines(spark, folder)).where(F.col("component") == component)
    return runs.availability_lag(
        files.select(F.col("path").alias("file_path"), F.col("modified_at").alias("landed_at")), ingests)


def critical_last_hour(spark, folder):
    return logs.recent_critical(_lines(spark, folder))


def lease_clause_variants(spark, folder):
    return leases.clause_variants(_t(spark, folder, "lease_documents"))


def sales_file_lineage(spark, folder):
    return sales.file_lineage(_t(spark, folder, "property_sales"))


def run_step_times(spark, folder):
    """Store the trace of all run steps and sum it up."""
    return run_steps.step_times(stored(run_steps.run_steps(_lines(spark, folder)), "run-trace"))


def sales_report_revisions(spark, folder):
    return revisions.report_revisions(_t(spark, folder, "property_sales"))
