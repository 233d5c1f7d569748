"""Flags unusual job behaviour in the logs: odd row counts and bursts of failures.

Both detectors compare an observation with its component's own baseline
(mean and standard deviation) and flag it when its z-score passes a threshold.
Baselines are small per-component aggregates joined back to the observations;
adaptive execution broadcasts them after measuring their size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erfwise.sources.logs import json_records

ANOMALY_COLUMNS = ("anomaly_type", "component", "log_file", "byte_offset", "window_start",
                   "observed", "expected", "z_score")


def _z(observed, mean, std):
    return F.when(std > 0, (observed - mean) / std)


def detector_records(lines: DataFrame) -> DataFrame:
    """Distinct JSON records with the fields both detectors read.

    Both detectors start from this one plan, so its de-duplication shuffle is
    computed once and reused.
    """
    return json_records(lines, columns=["timestamp", "component", "level", "row_count"])


def row_count_anomalies(records: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Reported row counts whose z-score within their component exceeds ``threshold``."""
    events = records.where(F.col("row_count").isNotNull())
    stats = events.groupBy(F.col("component").alias("_component")).agg(
        F.avg("row_count").alias("_mean"), F.stddev_samp("row_count").alias("_std"))
    scored = events.join(stats, F.col("component").eqNullSafe(F.col("_component"))).select(
        "component", "log_file", "byte_offset", "timestamp",
        F.col("row_count").cast("double").alias("observed"), F.col("_mean").alias("expected"),
        _z(F.col("row_count"), F.col("_mean"), F.col("_std")).alias("z_score"))
    return scored.where(F.abs("z_score") > threshold).select(
        F.lit("ROW_COUNT").alias("anomaly_type"), "component", "log_file", "byte_offset",
        F.col("timestamp").alias("window_start"), "observed", "expected", "z_score")


def failure_bursts(records: DataFrame, width: str = "1 hour", threshold: float = 3.0,
                   min_failures: int = 3) -> DataFrame:
    """Windows in which a component logged far more ERROR/CRITICAL records than usual.

    The baseline is the component's failures per active window (windows holding
    any of its records).
    """
    per_window = records.where(F.col("timestamp").isNotNull()).groupBy("component", F.window("timestamp", width).start.alias("ws")).agg(
        F.count_if(F.col("level").isin("ERROR", "CRITICAL")).alias("failures"))
    stats = per_window.groupBy(F.col("component").alias("_component")).agg(
        F.avg("failures").alias("_mean"), F.stddev_samp("failures").alias("_std"))
    scored = per_window.join(stats, F.col("component").eqNullSafe(F.col("_component"))).select(
        "component", "ws", F.col("failures").cast("double").alias("observed"),
        F.col("_mean").alias("expected"),
        _z(F.col("failures"), F.col("_mean"), F.col("_std")).alias("z_score"))
    return scored.where((F.col("z_score") > threshold)
                        & (F.col("observed") >= min_failures)).select(
        F.lit("FAILURE_BURST").alias("anomaly_type"), "component",
        F.lit(None).cast("string").alias("log_file"), F.lit(None).cast("bigint").alias("byte_offset"),
        F.col("ws").alias("window_start"), "observed", "expected", "z_score")


def log_anomalies(lines: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Both detectors over the same records, stacked.

    The distinct records are written once to the shared work folder; each
    detector and its baseline then read that small table instead of parsing
    the logs again.
    """
    from erfwise.session import run_folder

    spark = lines.sparkSession
    stored = run_folder(spark, "anomaly-records")
    detector_records(lines).write.parquet(stored)
    records = spark.read.parquet(stored)
    return row_count_anomalies(records, threshold).unionByName(
        failure_bursts(records, threshold=threshold))
