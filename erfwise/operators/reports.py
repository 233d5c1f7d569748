"""Dashboard reports over cleaned sales.

Every report groups by the region (and suburb or month) exactly as written:
case, surrounding spaces and null each form their own group.  Grouping runs as
a two-phase hash aggregate, so a hot region or suburb is pre-reduced in every
task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from erfwise.functions.numeric import exact_percent, exact_sum, rounded_mean
from erfwise.functions.pricing import LUXURY_THRESHOLD_ZAR


def suburb_groups(clean: DataFrame) -> DataFrame:
    """Per (region, suburb): exact price sum, sum of price per m² and sales count."""
    return clean.groupBy("region", "suburb").agg(
        exact_sum("price_zar").alias("_sum"),
        F.sum("price_per_sqm").alias("_ppsqm_sum"),
        F.count(F.lit(1)).alias("sales_volume"))


def top_suburbs_from_groups(groups: DataFrame, min_sales: int = 3, k: int = 10) -> DataFrame:
    """The top-k step of :func:`top_suburbs` over :func:`suburb_groups` rows."""
    kept = groups.where(F.col("sales_volume") >= min_sales)
    mean_ppsqm = F.col("_ppsqm_sum") / F.col("sales_volume")
    return (kept.select(
                "region", "suburb",
                rounded_mean(F.col("_sum"), F.col("sales_volume")).alias("avg_price"),
                F.round(mean_ppsqm, 0).alias("avg_price_per_sqm"),
                "sales_volume")
            .orderBy(F.desc_nulls_last("avg_price_per_sqm"), F.asc_nulls_first("region"),
                     F.asc_nulls_first("suburb"))
            .limit(k))


def top_suburbs(clean: DataFrame, min_sales: int = 3, k: int = 10) -> DataFrame:
    """The ``k`` (region, suburb) groups with the highest rounded mean price per m².

    Only groups with at least ``min_sales`` sales take part.  The per-m² metric
    is a mean of per-row ratios.  Ties go to region, then suburb, ascending with
    nulls first; the sort and limit plan as a single top-k step.
    """
    return top_suburbs_from_groups(suburb_groups(clean), min_sales, k)


def region_groups(clean: DataFrame, threshold: int = LUXURY_THRESHOLD_ZAR) -> DataFrame:
    """Per region: sales, luxury sales, exact price sum, lowest and highest price."""
    return clean.groupBy("region").agg(*_region_measures(threshold))


def _region_measures(threshold: int):
    return (F.count(F.lit(1)).alias("total_sales"),
            F.count_if(F.col("price_zar") > F.lit(threshold)).alias("luxury_sales"),
            exact_sum("price_zar").alias("_sum"),
            F.min("price_zar").alias("min_price"),
            F.max("price_zar").alias("max_price"))


def luxury_share_from_groups(groups: DataFrame) -> DataFrame:
    """The finishing step of :func:`luxury_share` over :func:`region_groups` rows."""
    return (groups.select(
                "region", "total_sales", "luxury_sales",
                exact_percent(F.col("luxury_sales"), F.col("total_sales"), 1, 26)
                .alias("luxury_pct"))
            .orderBy(F.desc_nulls_last("luxury_pct"), F.asc_nulls_first("region")))


def region_summary_from_groups(groups: DataFrame) -> DataFrame:
    """The finishing step of :func:`region_sales_summary` over :func:`region_groups` rows."""
    return (groups.select(
                "region", "total_sales",
                rounded_mean(F.col("_sum"), F.col("total_sales")).alias("avg_price"),
                "min_price", "max_price")
            .orderBy(F.desc("total_sales"), F.asc_nulls_first("region")))


def sales_rollup(clean: DataFrame, threshold: int = LUXURY_THRESHOLD_ZAR) -> DataFrame:
    """Region and (region, suburb) measures in one scan and one shuffle.

    A rollup over (region, suburb); ``level`` is 'suburb' or 'region' (the
    grand-total level is dropped).  Null region or suburb values stay distinct
    from the rollup's own nulls through the grouping level.  The result has one
    row per group, small enough to store and reuse for several reports.
    """
    rolled = clean.rollup("region", "suburb").agg(
        F.grouping_id().alias("_gid"),
        *_region_measures(threshold),
        F.sum("price_per_sqm").alias("_ppsqm_sum"))
    return (rolled.where(F.col("_gid") < 3)
            .select(F.when(F.col("_gid") == 0, F.lit("suburb")).otherwise(F.lit("region"))
                    .alias("level"),
                    "region", "suburb", "total_sales", "luxury_sales", "_sum", "min_price",
                    "max_price", "_ppsqm_sum"))


def reports_from_rollup(rollup: DataFrame) -> dict[str, DataFrame]:
    """Top suburbs, luxury share and region summary from a stored :func:`sales_rollup`."""
    suburbs = rollup.where(F.col("level") == "suburb").select(
        "region", "suburb", "_sum", "_ppsqm_sum", F.col("total_sales").alias("sales_volume"))
    regions = rollup.where(F.col("level") == "region")
    return {"top_suburbs": top_suburbs_from_groups(suburbs),
            "luxury_share": luxury_share_from_groups(regions),
            "region_sales_summary": region_summary_from_groups(regions)}


def luxury_share(clean: DataFrame, threshold: int = LUXURY_THRESHOLD_ZAR) -> DataFrame:
    """Per region: sales, sales above ``threshold`` and their exact percentage (1 place)."""
    return luxury_share_from_groups(region_groups(clean, threshold))


def region_sales_summary(clean: DataFrame) -> DataFrame:
    """Per region: count, rounded mean price, lowest and highest price; busiest first."""
    return region_summary_from_groups(region_groups(clean))


def region_counts(clean: DataFrame) -> DataFrame:
    """Rows per region value, as a post-load check."""
    return clean.groupBy("region").agg(F.count(F.lit(1)).alias("count"))


def price_distribution(clean: DataFrame, threshold: int = LUXURY_THRESHOLD_ZAR) -> DataFrame:
    """Every sale's region, price and luxury flag, by region (nulls first) then price."""
    return (clean.select("region", "price_zar",
                         (F.col("price_zar") > F.lit(threshold)).alias("is_luxury"))
            .orderBy(F.asc_nulls_first("region"), F.asc_nulls_first("price_zar")))


def monthly_region_trend(clean: DataFrame) -> DataFrame:
    """Sales and rounded mean price per region and calendar month of the sale date."""
    dated = clean.where(F.col("date").isNotNull())
    grouped = dated.groupBy("region", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("total_sales"),
        exact_sum("price_zar").alias("_sum"))
    return grouped.select("region", "month", "total_sales",
                          rounded_mean(F.col("_sum"), F.col("total_sales")).alias("avg_price"))


#: Quantiles of the price-distribution summary.
PRICE_QUANTILES = (0.25, 0.5, 0.75, 0.9)


def region_price_quantiles(clean: DataFrame, quantiles=PRICE_QUANTILES,
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate price quantiles per region from a mergeable sketch.

    ``percentile_approx`` keeps a bounded-size summary per group and task, so the
    cost per group does not grow with its rows; the rank error is at most
    ``1 / accuracy``.
    """
    sketch = F.percentile_approx("price_zar", list(quantiles), accuracy)
    grouped = clean.groupBy("region").agg(sketch.alias("_q"))
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return grouped.select("region", *[F.col("_q")[i].cast("bigint").alias(name)
                                      for i, name in enumerate(names)])


def compliance_audit(classified: DataFrame, rounded: bool = False) -> DataFrame:
    """Per compliance status: lease count and exact percentage of all leases (2 places).

    The total is a window sum over the handful of grouped rows (one per
    status), so the table is scanned once.  ``rounded`` gives the wider ``decimal(27,2)`` of the rounding
    variant; otherwise ``decimal(5,2)``.
    """
    counts = classified.groupBy("compliance_status").agg(
        F.count(F.lit(1)).alias("contract_count"))
    total = F.sum("contract_count").over(Window.partitionBy())
    precision = 27 if rounded else 5
    return counts.select(
        "compliance_status", "contract_count",
        exact_percent(F.col("contract_count"), total, 2, precision)
        .cast(DecimalType(precision, 2)).alias("percentage"))


def status_counts(classified: DataFrame) -> DataFrame:
    """Rows per compliance status."""
    return classified.groupBy("compliance_status").agg(F.count(F.lit(1)).alias("count"))


def canonical_region(region: str = "region"):
    """A region name with surrounding spaces removed and words capitalised."""
    return F.initcap(F.trim(F.col(region)))


def normalized_region_summary(clean: DataFrame,
                              threshold: int = LUXURY_THRESHOLD_ZAR) -> DataFrame:
    """Region figures with dirty spellings (case, surrounding spaces) merged.

    Per canonical region: how many spellings were merged, clean sales, the
    rounded mean price and the exact luxury percentage (1 place); null regions
    stay one group.  Largest first.
    """
    grouped = clean.groupBy(canonical_region().alias("region")).agg(
        F.count_distinct("region").alias("spellings"),
        F.count(F.lit(1)).alias("total_sales"),
        exact_sum("price_zar").alias("_sum"),
        F.count_if(F.col("price_zar") > F.lit(threshold)).alias("_lux"))
    return (grouped.select(
                "region", "spellings", "total_sales",
                rounded_mean(F.col("_sum"), F.col("total_sales")).alias("avg_price"),
                exact_percent(F.col("_lux"), F.col("total_sales"), 1, 26).alias("luxury_pct"))
            .orderBy(F.desc("total_sales"), F.asc_nulls_first("region")))
