"""Catalog loads: write a table, then name it in the session catalog.

Registration is ``CREATE TABLE IF NOT EXISTS ... USING <format> LOCATION``, so
an existing name is left as it is; for a partitioned table the partitions found
in storage are then made visible to the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from erfwise.operators.leases import catalog_contracts
from erfwise.operators.reports import status_counts
from erfwise.operators.sales import enrich_sales
from erfwise.plans.joblog import JobLog
from erfwise.plans.storage import replace_table


def register_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet",
                   partitioned: bool = False) -> None:
    """Name the table stored at ``path`` unless ``name`` is already taken."""
    quoted = ".".join(f"`{part}`" for part in name.split("."))
    location = path.replace("'", "\\'")
    taken = spark.catalog.tableExists(name)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quoted} USING {fmt} LOCATION '{location}'")
    if partitioned and not taken:
        spark.catalog.recoverPartitions(name)


def list_tables(spark: SparkSession, database: str | None = None) -> DataFrame:
    """The tables registered in ``database`` (the current one by default)."""
    return spark.sql(f"SHOW TABLES IN `{database}`" if database else "SHOW TABLES")


def load_sales_catalog(spark: SparkSession, raw: DataFrame, dest: str,
                       table_name: str = "market_analytics", area: str = "sq_meters",
                       log: JobLog | None = None) -> DataFrame:
    """Every sale, uncleaned, with the rounded price per m² and the luxury flag,
    written partitioned by region and registered as ``table_name``."""
    log = log or JobLog("CatalogLoad")
    replace_table(enrich_sales(raw, area=area), dest, partition_by=("region",))
    if raw.isEmpty():
        log.warning("No sales to register; a partitioned table without rows has no columns", path=dest)
        return list_tables(spark)
    register_table(spark, table_name, dest, partitioned=True)
    tables = [r["tableName"] for r in list_tables(spark).collect()]
    log.info("Registered tables", status=",".join(sorted(tables)))
    return list_tables(spark)


def load_contracts_catalog(spark: SparkSession, leases: DataFrame, dest: str,
                           table_name: str = "compliance_report",
                           log: JobLog | None = None) -> dict[str, int]:
    """Line-grain ids and two-term statuses, written and registered as ``table_name``.

    Returns (and logs) the count of lines per status, read from the written table.
    """
    log = log or JobLog("CatalogLoad")
    replace_table(catalog_contracts(leases), dest)
    register_table(spark, table_name, dest)
    counts = {r["compliance_status"]: int(r["count"])
              for r in status_counts(spark.read.parquet(dest)).collect()}
    for status, n in sorted(counts.items()):
        log.info(f"{status}: {n}", status=status, row_count=n)
    return counts
