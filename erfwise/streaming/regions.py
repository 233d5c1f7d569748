"""The region report, kept current while sales files land and correct earlier ones.

The latest version of every sale is kept in a stored table.  A batch merges its rows into
it and derives the report from the result, so that corrections replace what they correct.
Each batch therefore reads and writes that table once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from erfwise.functions.numeric import exact_percent, exact_sum, rounded_mean
from erfwise.functions.pricing import is_clean_sale, is_luxury
from erfwise.operators.sales import latest_versions
from erfwise.streaming.runner import keep_totals

#: Schema of landed sales rows.
SALE_SCHEMA = T.StructType([
    T.StructField("sale_id", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("region", T.StringType()), T.StructField("suburb", T.StringType()),
    T.StructField("property_type", T.StringType()), T.StructField("price_zar", T.LongType()),
    T.StructField("sq_meters", T.IntegerType()), T.StructField("source_file", T.StringType()),
    T.StructField("landed_at", T.TimestampType())])


def region_report(sales: DataFrame) -> DataFrame:
    """Per region: sales, rounded mean price, luxury sales and their percentage, latest landing."""
    sums = sales.groupBy("region").agg(
        F.count(F.lit(1)).alias("total_sales"), exact_sum("price_zar").alias("price"),
        F.count_if(is_luxury()).alias("luxury_sales"), F.max("landed_at").alias("last_landed_at"))
    return sums.select(
        "region", "total_sales", rounded_mean(F.col("price"), F.col("total_sales")).alias("avg_price"),
        "luxury_sales", exact_percent(F.col("luxury_sales"), F.col("total_sales"), 1, 26).alias("luxury_pct"),
        "last_landed_at")


def keep_region_report(sales: DataFrame, dest: str, checkpoint: str) -> StreamingQuery:
    """Follow a stream of sales and store the region report at ``dest`` after every batch."""
    return keep_totals(sales, lambda batch: batch.where(is_clean_sale()), latest_versions, dest, checkpoint,
                       region_report)
