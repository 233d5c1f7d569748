"""Live log analytics: parsed records, alert lines, ERROR records, windowed row counts
and running ERROR counts, all from a stream of delivered log lines.

Re-delivered lines (same ``log_file`` and ``byte_offset``) are dropped with
streaming de-duplication; its state is keyed by the line and spread over the
shuffle partitions (a RocksDB state store keeps large state off the heap).
By default the state is kept for every line ever seen, which is exact for any
re-delivery delay.  Given a ``horizon`` (such as ``"7 days"``), state is kept
only that long past the newest arrival time seen, which bounds it; re-deliveries
arriving later than that would pass again.  The windowed totals bound their
state with the event-time watermark instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from erfwise.sources.logs import LINE_KEY, parse_lines

#: Schema of delivered log lines.
LOG_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("log_file", T.StringType()),
    T.StructField("byte_offset", T.LongType()), T.StructField("arrived_at", T.TimestampType()),
    T.StructField("value", T.StringType())])

#: What starts an alert line.
ALERT_START = "!! ALERT: "


def text_file_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of the lines of finished text files below ``folder``: ``log_file``, ``value``.

    ``log_file`` is the URL-encoded path.  A file is read whole in one micro-batch.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(folder).select(F.col("_metadata.file_path").alias("log_file"), "value")


def file_summaries(batch: DataFrame) -> DataFrame:
    """Per log file of one micro-batch: lines, JSON records, errors and alert lines."""
    parsed = parse_lines(batch.withColumn("byte_offset", F.lit(None).cast("long")))
    return parsed.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("line_count"), F.count_if("is_json").alias("json_count"),
        F.count_if(F.col("level") == "ERROR").alias("error_count"),
        F.count_if(F.col("level") == "CRITICAL").alias("critical_count"),
        F.count_if(F.col("raw").startswith(ALERT_START)).alias("alert_count"))


#: Columns kept by the live parsed-log table.
STREAM_RECORD_COLUMNS = ("log_file", "byte_offset", "raw", "is_json", "timestamp", "level",
                         "component", "message", "row_count", "mount_point", "error", "exception")


def once_per_line(rows: DataFrame, horizon: str | None = None) -> DataFrame:
    """Drop re-delivered lines; ``rows`` must still carry ``arrived_at``.

    Without a ``horizon`` every key is remembered; with one, the state is bounded
    by a watermark on ``arrived_at``.
    """
    if horizon is None:
        return rows.dropDuplicates(list(LINE_KEY)).drop("arrived_at")
    return (rows.withWatermark("arrived_at", horizon)
            .dropDuplicatesWithinWatermark(list(LINE_KEY)).drop("arrived_at"))


def parsed_records(lines: DataFrame, columns=STREAM_RECORD_COLUMNS,
                   horizon: str | None = None) -> DataFrame:
    """Parsed records, one per distinct line (re-deliveries dropped)."""
    parsed = parse_lines(lines, keep=("arrived_at",)).select(*columns, "arrived_at")
    return once_per_line(parsed, horizon)


def alert_mentions(lines: DataFrame, horizon: str | None = None) -> DataFrame:
    """Raw lines mentioning ERROR, CRITICAL or ALERT (case-sensitive), once per line."""
    hits = lines.where(F.col("value").contains("ERROR") | F.col("value").contains("CRITICAL")
                       | F.col("value").contains("ALERT"))
    return once_per_line(hits.select(*LINE_KEY, F.col("value").alias("raw"), "arrived_at"),
                         horizon)


def error_records(lines: DataFrame, level: str = "ERROR", horizon: str | None = None) -> DataFrame:
    """JSON records at ``level``, once per line."""
    parsed = parse_lines(lines, keep=("arrived_at",)).where(
        F.col("is_json") & (F.col("level") == F.lit(level)))
    return once_per_line(parsed.select(*LINE_KEY, "timestamp", "component", "message",
                                       "exception", "arrived_at"), horizon)


def row_count_records(lines: DataFrame, lateness: str = "10 minutes") -> DataFrame:
    """Records with a row count and a timestamp, behind an event-time watermark.

    A record exactly ``lateness`` old still counts.  De-duplication includes the event time, so its state is dropped once the
    watermark passes; a re-delivery that late is itself behind the watermark
    and dropped as late.
    """
    parsed = parse_lines(lines).where(F.col("is_json") & F.col("row_count").isNotNull()
                                      & F.col("timestamp").isNotNull())
    return (parsed.select(*LINE_KEY, "timestamp", "row_count")
            .withWatermark("timestamp", f"{lateness} 1 millisecond")
            .dropDuplicates([*LINE_KEY, "timestamp"]))


def window_partials(batch: DataFrame, width: str = "5 minutes") -> DataFrame:
    """Row-count sums per window within one micro-batch."""
    return batch.groupBy(F.window("timestamp", width).start.alias("window_start")).agg(
        F.sum("row_count").alias("total_rows"))


def window_totals(partials: DataFrame, base: DataFrame | None = None,
                  base_through: int | None = None) -> DataFrame:
    """Current totals per window from the stored per-batch partial sums.

    With a ``base`` written by :func:`roll_up` through batch ``base_through``,
    only later batches are read (the ``batch_id`` filter prunes the rest).
    """
    return _totals(partials, base, base_through, "window_start", "total_rows")


def component_partials(batch: DataFrame) -> DataFrame:
    """ERROR records per component within one micro-batch."""
    return batch.groupBy("component").agg(F.count(F.lit(1)).alias("error_count"))


def component_totals(partials: DataFrame, base: DataFrame | None = None,
                     base_through: int | None = None) -> DataFrame:
    """Running ERROR counts per component from the stored per-batch partial counts."""
    return _totals(partials, base, base_through, "component", "error_count")


def _totals(partials, base, base_through, key, value):
    recent = partials if base_through is None else partials.where(F.col("batch_id") > base_through)
    rows = recent.select(key, value)
    if base is not None:
        rows = rows.unionByName(base.select(key, value))
    return rows.groupBy(key).agg(F.sum(value).alias(value))


def roll_up(partials: DataFrame, through_batch: int, key: str, value: str,
            base: DataFrame | None = None, base_through: int | None = None) -> DataFrame:
    """Totals of all partials up to ``through_batch`` (plus an earlier base), to be
    written as the new base so that readers skip the batches it covers.

    Nothing is deleted: covered batch folders stay and are pruned by the
    ``batch_id`` filter of the readers.
    """
    upto = partials.where(F.col("batch_id") <= through_batch)
    return _totals(upto, base, base_through, key, value)


__all__ = ["LOG_LINE_SCHEMA", "once_per_line", "parsed_records", "alert_mentions",
           "error_records", "row_count_records", "window_partials", "window_totals",
           "component_partials", "component_totals", "roll_up"]
