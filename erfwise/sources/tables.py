"""Readers for the workload's raw tables, stored as one Parquet dataset each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: The raw inputs of the workload.
INPUT_TABLES = ("property_sales", "lease_documents", "log_lines",
                "landing_csv_lines", "lake_files", "retention_rules")


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(folder, name))


def stack_tables(frames: list[DataFrame]) -> DataFrame:
    """Stack tables by column name, keeping duplicates; missing columns become null."""
    if not frames:
        raise ValueError("nothing to stack")
    stacked = frames[0]
    for df in frames[1:]:
        stacked = stacked.unionByName(df, allowMissingColumns=True)
    return stacked
