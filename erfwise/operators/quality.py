"""Data-quality findings across the raw inputs: implausible sale prices, landed
files that arrived more than once, and late or repeated log deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erfwise.functions.numeric import exact_sum, rounded_mean
from erfwise.operators.landing import file_shapes
from erfwise.sources.logs import parse_lines

#: A sale is flagged when its price per m² is this many times above or below its baseline.
OUTLIER_FACTOR = 10.0
#: Suburbs need this many positively priced clean sales to serve as their own baseline.
MIN_SUBURB_SALES = 5


def price_outliers(clean: DataFrame, factor: float = OUTLIER_FACTOR,
                   min_suburb_sales: int = MIN_SUBURB_SALES) -> DataFrame:
    """Clean sales whose price per m² is implausible for their suburb (or region).

    The baseline is the approximate median price per m² of the (region, suburb)
    group when it has ``min_suburb_sales`` positively priced sales, else of the
    region.  Medians come from mergeable sketches (bounded memory per group,
    pre-aggregated in every task); the small baseline tables are joined back
    with null-safe keys.  Non-positive prices are flagged on their own.
    """
    from erfwise.session import run_folder

    priced = clean.where(F.col("price_zar") > 0)
    # Suburb and region medians come from one rollup (one scan, one shuffle), stored
    # once because both joins read it.
    spark = clean.sparkSession
    stored = run_folder(spark, "price-baselines")
    (priced.rollup("region", "suburb")
     .agg(F.grouping_id().alias("_gid"),
          F.percentile_approx("price_per_sqm", 0.5, 10_000).alias("_median"),
          F.count(F.lit(1)).alias("_n"))
     .where(F.col("_gid") < 3)
     .write.parquet(stored))
    baselines = spark.read.parquet(stored)
    suburb = baselines.where(F.col("_gid") == 0).select(
        F.col("region").alias("_r"), F.col("suburb").alias("_s"),
        F.col("_median").alias("_suburb_median"), F.col("_n").alias("_suburb_n"))
    region = baselines.where(F.col("_gid") == 1).select(
        F.col("region").alias("_rr"), F.col("_median").alias("_region_median"))
    joined = (clean
              .join(suburb, F.col("region").eqNullSafe(F.col("_r"))
                    & F.col("suburb").eqNullSafe(F.col("_s")), "left")
              .join(region, F.col("region").eqNullSafe(F.col("_rr")), "left"))
    baseline = F.when(F.col("_suburb_n") >= min_suburb_sales, F.col("_suburb_median")) \
        .otherwise(F.col("_region_median"))
    ratio = F.try_divide(F.col("price_per_sqm"), baseline)
    reason = (F.when(F.col("price_zar") <= 0, F.lit("NON_POSITIVE_PRICE"))
              .when(ratio > factor, F.lit("HIGH"))
              .when(ratio < 1.0 / factor, F.lit("LOW")))
    return joined.select(
        "sale_id", "region", "suburb", "price_zar", "sq_meters", "price_per_sqm",
        baseline.alias("baseline_price_per_sqm"), ratio.alias("ratio"),
        reason.alias("reason")).where(F.col("reason").isNotNull())


def duplicate_landed_files(lines: DataFrame) -> DataFrame:
    """Groups of landed CSV files with identical lines: the first arrival and every copy.

    File identity is the content key of :func:`erfwise.operators.landing.file_shapes`
    (line count and two exact hash sums), built with partial aggregation in the
    same pass that finds each file's arrival time.
    """
    files = file_shapes(lines).select("file_path", "content_key",
                                      F.col("first_arrival").alias("arrived_at"))
    grouped = files.groupBy("content_key").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("arrived_at", "file_path")).alias("_first"),
        F.collect_list("file_path").alias("_files"))
    return grouped.where(F.col("copies") >= 2).select(
        F.col("_first.file_path").alias("first_file"),
        F.col("_first.arrived_at").alias("first_arrived_at"),
        "copies", F.sort_array("_files").alias("files"))


def log_delivery_lag(lines: DataFrame) -> DataFrame:
    """Per log file: lines delivered, distinct lines, re-deliveries and delivery lag.

    A line's lag is its first arrival minus its record time (JSON records with a
    timestamp).  One scan: lines are reduced per (file, offset) with partial
    aggregation, then per file.
    """
    parsed = parse_lines(lines, keep=("arrived_at",))
    per_line = parsed.groupBy("log_file", "byte_offset").agg(
        F.count(F.lit(1)).alias("_deliveries"),
        F.min("arrived_at").alias("_first"),
        F.max("timestamp").alias("_ts"))
    lag_micros = F.unix_micros("_first") - F.unix_micros("_ts")
    summary = per_line.groupBy("log_file").agg(
        F.sum("_deliveries").alias("delivered_lines"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.count_if(F.col("_deliveries") > 1).alias("redelivered_lines"),
        F.min("_first").alias("first_arrival"),
        F.max("_first").alias("last_first_arrival"),
        (F.max(lag_micros) / 1e6).alias("max_lag_seconds"),
        exact_sum(lag_micros).alias("_lag_sum"),
        F.count(lag_micros).alias("_lag_n"))
    # The mean lag is rounded exactly to the microsecond.
    return summary.select(
        "log_file", "delivered_lines", "distinct_lines", "redelivered_lines", "first_arrival",
        "last_first_arrival", "max_lag_seconds",
        (rounded_mean(F.col("_lag_sum"), F.col("_lag_n")) / 1e6).alias("avg_lag_seconds"))
