"""Log analytics over parsed job logs: levels, components, counts, windows,
mount checks, incidents and alert lines.

Every query takes either delivered raw lines or the stored parsed log table.
On raw lines it filters parsed lines first and removes re-delivered copies
second, so only matching lines are shuffled; on the parsed table it is a
pruned, filtered scan.
"""

from __future__ import annotations

import datetime as dt

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erfwise.sources.logs import LINE_KEY, distinct_lines, is_parsed, json_records, parse_lines

MOUNT_PASSED = "Mount check passed"
MOUNT_FAILED = "Mount check failed"


def logs_at_level(lines: DataFrame, level: str = "ERROR") -> DataFrame:
    """Records at exactly ``level`` (case-sensitive)."""
    return json_records(lines, F.col("level") == F.lit(level),
                        ["timestamp", "component", "message"]).select(
        *LINE_KEY, "timestamp", "component", "message")


def latest_critical(lines: DataFrame, n: int = 100, level: str = "CRITICAL") -> DataFrame:
    """The ``n`` newest records at ``level``; ties by file then offset."""
    return (json_records(lines, F.col("level") == F.lit(level),
                         ["timestamp", "component", "message", "error"])
            .select(*LINE_KEY, "timestamp", "component", "message", "error")
            .orderBy(F.desc_nulls_last("timestamp"), F.asc("log_file"), F.asc("byte_offset"))
            .limit(n))


def recent_critical(lines: DataFrame, until: dt.datetime | str | None = None, span: str = "1 hour",
                    level: str = "CRITICAL") -> DataFrame:
    """Every record at ``level`` within the ``span`` that ends at ``until``, newest first.

    Without ``until`` the span ends at the newest of these records.  Records
    exactly one span older are left out.
    """
    records = (json_records(lines, (F.col("level") == F.lit(level)) & F.col("timestamp").isNotNull(),
                            ["timestamp", "component", "message", "error"])
               .select(*LINE_KEY, "timestamp", "component", "message", "error"))
    end = F.lit(until or records.agg(F.max("timestamp")).first()[0]).cast("timestamp")
    return (records.where((F.col("timestamp") > end - F.expr(f"INTERVAL {span}"))
                          & (F.col("timestamp") <= end))
            .orderBy(F.desc("timestamp"), "log_file", "byte_offset"))


def errors_by_component(lines: DataFrame, level: str = "ERROR") -> DataFrame:
    """ERROR records per component (CRITICAL does not count)."""
    return (json_records(lines, F.col("level") == F.lit(level), ["component"])
            .groupBy("component").agg(F.count(F.lit(1)).alias("error_count")))


def events_by_component(lines: DataFrame) -> DataFrame:
    """Records per component, all levels."""
    return (json_records(lines, columns=["component"])
            .groupBy("component").agg(F.count(F.lit(1)).alias("event_count")))


def component_logs(lines: DataFrame, component: str = "LakeIngest") -> DataFrame:
    """Records of one component (exact, case-sensitive)."""
    return json_records(lines, F.col("component") == F.lit(component),
                        ["timestamp", "level", "message"]).select(
        *LINE_KEY, "timestamp", "level", "message")


def row_count_events(lines: DataFrame) -> DataFrame:
    """Records whose ``row_count`` field is an integer, zero included."""
    return json_records(lines, F.col("row_count").isNotNull(),
                        ["timestamp", "component", "row_count"]).select(
        *LINE_KEY, "timestamp", "component", "row_count")


def rows_per_window(lines: DataFrame, width: str = "5 minutes") -> DataFrame:
    """Sum of reported row counts per tumbling window aligned to midnight UTC."""
    records = json_records(lines, F.col("row_count").isNotNull() & F.col("timestamp").isNotNull(),
                           ["timestamp", "row_count"])
    return (records.groupBy(F.window("timestamp", width).start.alias("window_start"))
            .agg(F.sum("row_count").alias("total_rows")))


def mount_failures(lines: DataFrame) -> DataFrame:
    """Failed mount checks, newest first (nulls last), ties by file then offset."""
    return (json_records(lines, F.col("message").contains(MOUNT_FAILED),
                         ["timestamp", "mount_point", "error"])
            .select(*LINE_KEY, "timestamp", "mount_point", "error")
            .orderBy(F.desc_nulls_last("timestamp"), F.asc("log_file"), F.asc("byte_offset")))


def failures_on_day(lines: DataFrame, day: dt.date | str = "2024-10-15") -> DataFrame:
    """ERROR and CRITICAL records whose timestamp falls on the UTC date ``day``."""
    start = F.to_timestamp(F.lit(str(day)))
    end = start + F.expr("INTERVAL 1 DAY")
    cond = (F.col("level").isin("ERROR", "CRITICAL") & (F.col("timestamp") >= start)
            & (F.col("timestamp") < end))
    return json_records(lines, cond, ["timestamp", "level", "component", "message"]).select(
        *LINE_KEY, "timestamp", "level", "component", "message")


def exception_traces(lines: DataFrame) -> DataFrame:
    """Records carrying a stack trace, exactly as decoded."""
    return json_records(lines, F.col("exception").isNotNull(),
                        ["timestamp", "component", "exception"]).select(
        *LINE_KEY, "timestamp", "component", "exception")


def log_level_daily_counts(lines: DataFrame) -> DataFrame:
    """Records per UTC day and level."""
    return (json_records(lines, F.col("timestamp").isNotNull(), ["timestamp", "level"])
            .groupBy(F.to_date("timestamp").alias("day"), "level")
            .agg(F.count(F.lit(1)).alias("record_count")))


#: Alert lines look like ``!! ALERT: <KIND> !! - <detail>``.
ALERT_PATTERN = r"(?s)^!! ALERT: (.*?) !! - (.*)$"


def alert_lines(lines: DataFrame) -> DataFrame:
    """Plain-text alert lines split into kind and detail (case-sensitive)."""
    text = "raw" if is_parsed(lines) else "value"
    hits = lines.where(F.col(text).startswith("!! ALERT: ") & F.col(text).rlike(ALERT_PATTERN))
    found = hits.select(*LINE_KEY,
                        F.regexp_extract(text, ALERT_PATTERN, 1).alias("kind"),
                        F.regexp_extract(text, ALERT_PATTERN, 2).alias("detail"))
    return found if is_parsed(lines) else distinct_lines(found)


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines that are not one complete JSON object."""
    parsed = lines if is_parsed(lines) else parse_lines(lines)
    bad = parsed.where(
        ~F.col("is_json") & (F.regexp_replace("raw", r"^\s+|\s+$", "") != F.lit("")))
    found = bad.select(*LINE_KEY, "raw")
    return found if is_parsed(lines) else distinct_lines(found)


#: Incident categories and the lower-cased text fragments that signal them.
INCIDENT_PATTERNS = {
    "EMPTY_DATASET": ("empty dataset",),
    "PERMISSION": ("permission denied",),
    "FILE_SYSTEM": ("no such file", "path does not exist", "missing directory", "no space left"),
}
JOB_FAILED = "ETL Job Failed"


def incident_counts(lines: DataFrame) -> DataFrame:
    """Records per incident category, always one row per category.

    A record counts in every category it meets; all four counts come from a
    single aggregate over the records that meet any.
    """
    text = F.lower(F.concat_ws(" ", F.coalesce("message", F.lit("")),
                               F.coalesce("error", F.lit("")),
                               F.coalesce("exception", F.lit(""))))

    def any_of(fragments):
        cond = None
        for frag in fragments:
            hit = text.contains(frag)
            cond = hit if cond is None else cond | hit
        return cond

    conditions = {
        "EMPTY_DATASET": (F.col("issue") == F.lit("ZERO_ROWS")) | any_of(
            INCIDENT_PATTERNS["EMPTY_DATASET"]),
        "PERMISSION": any_of(INCIDENT_PATTERNS["PERMISSION"]),
        "FILE_SYSTEM": any_of(INCIDENT_PATTERNS["FILE_SYSTEM"]),
        "JOB_FAILURE": F.col("message") == F.lit(JOB_FAILED),
    }
    met = {name: F.coalesce(cond, F.lit(False)) for name, cond in conditions.items()}
    records = json_records(lines, reduce(or_, met.values()), met)
    totals = records.agg(*(F.count_if(name).alias(name) for name in met))
    stacked = F.explode(F.array(*[
        F.struct(F.lit(name).alias("category"), F.col(name).alias("incident_count"))
        for name in conditions]))
    return totals.select(stacked.alias("_c")).select("_c.category", "_c.incident_count")


def mount_availability(lines: DataFrame) -> DataFrame:
    """Per mount point: checks, passed checks and the passed percentage."""
    checks = json_records(lines, F.col("message").isin(MOUNT_PASSED, MOUNT_FAILED)
                          & F.col("mount_point").isNotNull(), ["mount_point", "message"])
    grouped = checks.groupBy("mount_point").agg(
        F.count(F.lit(1)).alias("checks"),
        F.count_if(F.col("message") == F.lit(MOUNT_PASSED)).alias("passed"))
    return grouped.select("mount_point", "checks", "passed",
                          (F.col("passed") * 100.0 / F.col("checks")).alias("available_pct"))
