"""The cleaned tables and the reports on them as views for analysts who prefer SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from erfwise.operators import reports
from erfwise.plans.storage import read_table_at


def register_views(spark: SparkSession, views: dict[str, DataFrame]) -> None:
    """Expose each DataFrame to SQL under its name (session-scoped temporary views)."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def register_cleaned_tables(spark: SparkSession, leases_path: str, sales_path: str) -> None:
    """Register the stored tables as ``clean_leases`` and ``clean_sales``, and each report
    on them under the report's name."""
    leases, sales = read_table_at(spark, leases_path), read_table_at(spark, sales_path)
    register_views(spark, {
        "clean_leases": leases, "clean_sales": sales,
        "compliance_audit": reports.compliance_audit(leases),
        "top_suburbs": reports.top_suburbs(sales), "luxury_share": reports.luxury_share(sales),
        "price_distribution": reports.price_distribution(sales),
        "region_sales_summary": reports.region_sales_summary(sales)})
