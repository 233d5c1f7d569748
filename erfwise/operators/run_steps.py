"""Where job runs spend their time: the steps between a run's log records.

A log file can be very large, so it is cut into time buckets that are ordered in
parallel.  What a record needs from other buckets, the marker before and after it and the
time of the next record, comes from a summary with one row per bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erfwise.operators.runs import BUCKET_SECONDS, RUN_ENDS, RUN_START
from erfwise.session import stored
from erfwise.sources.logs import json_records


def run_steps(lines: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """The steps of all runs that ended, whatever their outcome.

    A step begins with each log record of a run but its last and lasts until the run's
    next record.  Returns ``log_file, start_offset, component`` of the run, and
    ``byte_offset, started_at, step, seconds``, where ``step`` is the record's message
    with ``#`` for every number in it.
    """
    bucket = F.floor(F.unix_micros("timestamp") / F.lit(bucket_seconds * 1_000_000))
    is_marker = F.col("message").isin(RUN_START, *RUN_ENDS)
    marker = F.when(is_marker, F.struct("timestamp", "byte_offset", "component",
                                        (F.col("message") == RUN_START).alias("opens")))
    # both the steps and the summary read the records, so they are parsed once
    records = stored(json_records(lines, F.col("timestamp").isNotNull(), ["timestamp", "component", "message"])
                     .select("*", bucket.alias("bucket"), marker.alias("marker")), "timed-log-records")

    onwards, back = Window.partitionBy("log_file").orderBy("bucket"), Window.partitionBy("log_file").orderBy(F.desc("bucket"))
    earlier = (Window.unboundedPreceding, -1)
    around = (records.groupBy("log_file", "bucket")
              .agg(F.min("timestamp").alias("first"), F.min("marker").alias("low"), F.max("marker").alias("high"))
              .select("log_file", "bucket", F.lead("first").over(onwards).alias("later"),
                      F.last("high", True).over(onwards.rowsBetween(*earlier)).alias("before"),
                      F.last("low", True).over(back.rowsBetween(*earlier)).alias("after")))

    place = Window.partitionBy("log_file", "bucket")
    up, down = place.orderBy("timestamp", "byte_offset"), place.orderBy(F.desc("timestamp"), F.desc("byte_offset"))
    placed = records.select(
        "log_file", "bucket", "byte_offset", "timestamp", "message", F.lead("timestamp").over(up).alias("next"),
        F.last("marker", True).over(up.rowsBetween(Window.unboundedPreceding, 0)).alias("opened"),
        F.last("marker", True).over(down.rowsBetween(*earlier)).alias("closed"))
    whole = placed.join(around, ["log_file", "bucket"]).select(
        "log_file", "byte_offset", "timestamp", "message", F.coalesce("next", "later").alias("next"),
        F.coalesce("opened", "before").alias("opened"), F.coalesce("closed", "after").alias("closed"))
    seconds = (F.unix_micros("next") - F.unix_micros("timestamp")) / F.lit(1e6)
    return whole.where("opened.opens and not closed.opens").select(
        "log_file", F.col("opened.byte_offset").alias("start_offset"), F.col("opened.component").alias("component"),
        "byte_offset", F.col("timestamp").alias("started_at"),
        F.regexp_replace("message", "[0-9]+", "#").alias("step"), seconds.alias("seconds"))


def step_times(steps: DataFrame) -> DataFrame:
    """Per component and step: how often it ran, its total, mean and longest seconds, and its
    share of the component's time in percent (null if that is zero)."""
    micros = F.sum(F.round(F.col("seconds") * 1e6).cast("long"))
    timed = steps.groupBy("component", "step").agg(
        F.count(F.lit(1)).alias("step_count"), micros.alias("micros"), F.max("seconds").alias("max_seconds"))
    of_all = F.sum("micros").over(Window.partitionBy("component"))
    return timed.select("component", "step", "step_count", (F.col("micros") / F.lit(1e6)).alias("total_seconds"),
                        (F.col("micros") / F.lit(1e6) / F.col("step_count")).alias("avg_seconds"), "max_seconds",
                        F.try_divide(F.col("micros") * F.lit(100.0), of_all).alias("share_pct"))
