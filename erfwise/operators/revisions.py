"""How reported monthly sales changed from load to load as late and corrected sales arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erfwise.operators.sales import clean_sales, latest_versions
from erfwise.operators.snapshots import load_calendar


def report_revisions(raw: DataFrame) -> DataFrame:
    """Sales and mean price of every sale month, as each monthly load would have reported them.

    In each load a sale counts once, in its latest version so far.  Sales are not copied
    into the loads that hold them: a version adds to its month in the load that brings it,
    and takes back what the version before it had added, so only changes are summed up.
    Returns ``snapshot_id, snapshot_ts, month, total_sales, avg_price, sales_change``;
    sales without a date form a month of their own.
    """
    calendar = load_calendar(raw)
    numbers = calendar.select(F.col("month").alias("landed"), "snapshot_id",
                              F.max("snapshot_id").over(Window.partitionBy()).alias("last_id"))
    key = F.struct("sale_id", F.trunc(F.to_date("landed_at"), "month").alias("landed"))
    versions = (latest_versions(clean_sales(raw).withColumn("key", key), "key")
                .select("key.*", F.trunc("date", "month").alias("month"), F.col("price_zar").cast("decimal(28,0)").alias("price"))
                .join(numbers, "landed"))
    sale = Window.partitionBy("sale_id").orderBy("snapshot_id")
    added = F.struct("month", F.lit(1).alias("sales"), "price")
    replaced = F.struct(F.lag("month").over(sale).alias("month"), F.lit(-1).alias("sales"),
                        (-F.lag("price").over(sale)).cast("decimal(28,0)").alias("price"))
    first = F.lag("snapshot_id").over(sale).isNull()
    changes = (versions.withColumn("changes", F.when(first, F.array(added)).otherwise(F.array(added, replaced)))
               .select("snapshot_id", "last_id", F.explode("changes").alias("of")))
    by_load = (changes.groupBy("of.month", "snapshot_id")
               .agg(F.sum("of.sales").alias("sales"), F.sum("of.price").alias("price"), F.max("last_id").alias("last_id")))
    # totals stand until the next load that changes the month
    month = Window.partitionBy("month").orderBy("snapshot_id")
    until = F.coalesce(F.lead("snapshot_id").over(month) - 1, "last_id")
    totals = (by_load.select("month", F.sum("sales").over(month).alias("total_sales"), F.sum("price").over(month).alias("price"),
                             F.sequence("snapshot_id", until).alias("loads"))
              .select("month", "total_sales", "price", F.explode("loads").alias("snapshot_id")))
    change = F.col("total_sales") - F.coalesce(F.lag("total_sales").over(month), F.lit(0))
    return (totals.withColumn("sales_change", change).where("total_sales > 0")
            .join(calendar.select("snapshot_id", "snapshot_ts"), "snapshot_id")
            .select("snapshot_id", "snapshot_ts", "month", "total_sales",
                    (F.col("price").cast("double") / F.col("total_sales")).alias("avg_price"), "sales_change"))
