"""Sales cleaning and keyed sales operations.

Cleaning keeps every row with a price and a positive area (exact repeats and
restatements included) and derives ``price_per_sqm`` and ``is_luxury``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erfwise.functions.pricing import (
    LUXURY_THRESHOLD_ZAR, SALES_COLUMNS, is_clean_sale, is_luxury, price_per_sqm,
    rounded_price_per_sqm)

NULL_PRICE = "NULL_PRICE"
BAD_AREA = "BAD_AREA"


def clean_sales(raw: DataFrame, threshold: int = LUXURY_THRESHOLD_ZAR) -> DataFrame:
    """Usable sales with the unrounded price per m² and the luxury flag.

    A single filter and projection: both fuse into the scan's code-generated stage,
    and the predicate reaches the Parquet reader.
    """
    return (raw.where(is_clean_sale())
            .select(*SALES_COLUMNS,
                    price_per_sqm().alias("price_per_sqm"),
                    is_luxury(threshold=threshold).alias("is_luxury")))


def enrich_sales(raw: DataFrame, area: str = "sq_meters",
                 threshold: int = LUXURY_THRESHOLD_ZAR) -> DataFrame:
    """Every sale, none dropped, with price per m² rounded to 2 places and the flag.

    The ratio is null for a missing operand or a zero area; negative areas give
    negative values.
    """
    return raw.select(*SALES_COLUMNS,
                      rounded_price_per_sqm(area=area).alias("price_per_sqm"),
                      is_luxury(threshold=threshold).alias("is_luxury"))


def rejected_sales(raw: DataFrame) -> DataFrame:
    """The rows cleaning drops, unchanged, each with the reason it was dropped."""
    reason = F.when(F.col("price_zar").isNull(), F.lit(NULL_PRICE)).otherwise(F.lit(BAD_AREA))
    return (raw.where(~F.coalesce(is_clean_sale(), F.lit(False)))
            .select(*SALES_COLUMNS, reason.alias("reject_reason")))


# Newest landing wins; ties go to the greatest remaining values, nulls smallest.
_VERSION_ORDER = ("landed_at", "source_file", "price_zar", "sq_meters", "date", "region",
                  "suburb", "property_type")


def latest_versions(sales: DataFrame, key: str = "sale_id") -> DataFrame:
    """One row per ``key``: the most recently landed version.

    ``max`` over a struct ordered by landing time, then the tie-break columns, is
    a plain hash aggregate: each task pre-reduces its rows before the shuffle,
    so a key holding a large share of the rows costs one row per task.
    """
    ordered = F.struct(*[F.col(c) for c in _VERSION_ORDER],
                       *[F.col(c) for c in sales.columns if c not in _VERSION_ORDER
                         and c != key])
    best = sales.groupBy(key).agg(F.max(ordered).alias("_best"))
    return best.select(*[F.col(key) if c == key else F.col(f"_best.{c}").alias(c)
                         for c in sales.columns])


def current_state(raw: DataFrame, threshold: int = LUXURY_THRESHOLD_ZAR) -> DataFrame:
    """Current table keyed by sale id, from clean rows: the latest landed version."""
    return latest_versions(clean_sales(raw, threshold))


def file_lineage(raw: DataFrame) -> DataFrame:
    """What became of each source file's rows: read, rejected by cleaning, replaced by
    another row of their sale, and still in the current table."""
    read = raw.select("source_file", F.lit(1).alias("_in"),
                      (~F.coalesce(is_clean_sale(), F.lit(False))).cast("int").alias("_rejected"),
                      F.lit(0).alias("_current"))
    current = current_state(raw).select("source_file", F.lit(0).alias("_in"),
                                        F.lit(0).alias("_rejected"), F.lit(1).alias("_current"))
    return (read.unionByName(current).groupBy("source_file")
            .agg(F.sum("_in").alias("rows_in"), F.sum("_rejected").alias("rejected_rows"),
                 F.sum("_current").alias("current_rows"))
            .select("source_file", "rows_in", "rejected_rows",
                    (F.col("rows_in") - F.col("rejected_rows") - F.col("current_rows"))
                    .alias("replaced_rows"), "current_rows"))


def merge_current_state(current: DataFrame | None, updates: DataFrame,
                        threshold: int = LUXURY_THRESHOLD_ZAR) -> DataFrame:
    """Upsert raw ``updates`` into ``current``: new ids are inserted, newer versions replace
    older ones.  Merging the same input again changes nothing."""
    incoming = clean_sales(updates, threshold)
    combined = incoming if current is None else current.unionByName(incoming)
    return latest_versions(combined)


def duplicate_keys(raw: DataFrame, key: str = "sale_id") -> DataFrame:
    """Keys on more than one row: ``copies`` rows, ``versions`` distinct rows.

    Distinct rows are counted with nulls equal to each other.  Repeated keys are
    found first, so only their rows are shuffled whole.
    """
    again = (raw.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_rows"))
             .where("_rows > 1").select("_key"))
    repeated = raw.join(again, F.col(key).eqNullSafe(F.col("_key")), "left_semi")
    versions = repeated.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (versions.groupBy(key)
            .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("copies") > 1))


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: null count and null percentage of all rows, in one scan.

    Empty strings are not null.  The single aggregate is unpivoted to one row
    per column.
    """
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
        for i, c in enumerate(cols)]))
    return (counts.select(F.col("_rows"), stacked.alias("_p"))
            .select(F.col("_p.column_name").alias("column_name"),
                    F.col("_p.null_count").cast("bigint").alias("null_count"),
                    F.try_divide(F.col("_p.null_count") * 100.0, F.col("_rows"))
                    .cast("double").alias("null_pct")))
