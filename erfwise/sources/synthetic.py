"""Synthetic sales and leases of any size, for load tests.

Rows come from ``spark.range`` and every value is a hash of (seed, row id,
field), so the output is the same whatever the partitioning and however many
executors build it.  Leases keep their true label (``has_clause``), so the
compliance rule can be checked against it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Regions, property types and the rand-per-m² range of the generated sales.
REGIONS = ("Eastmoor", "Norwick", "Stonefield", "Harlow Bay", "Westmere")
PROPERTY_TYPES = ("Apartment", "House", "Cluster", "Townhouse")
RATE_RANGE = (8_000, 25_000)
AREA_RANGE = (45, 500)


def _draw(seed: int, field: str, k: int) -> Column:
    """A uniform integer in [0, k) for this row and field."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.lit(field)), F.lit(k))


def _pick(options: tuple[str, ...], seed: int, field: str) -> Column:
    return F.element_at(F.array(*[F.lit(o) for o in options]),
                        (_draw(seed, field, len(options)) + 1).cast("int"))


def _uuid_like(seed: int) -> Column:
    h = F.sha2(F.concat_ws(":", F.lit(seed), F.col("id").cast("string")), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def synthesize_sales(spark: SparkSession, n: int, seed: int = 42,
                     as_of: dt.date = dt.date(2025, 1, 31), suburbs: int = 200,
                     partitions: int | None = None) -> DataFrame:
    """``n`` sales over the last two years before ``as_of``, from a bounded suburb pool."""
    ids = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(n)
    area = (F.lit(AREA_RANGE[0]) + _draw(seed, "area", AREA_RANGE[1] - AREA_RANGE[0] + 1)).cast("int")
    rate = F.lit(RATE_RANGE[0]) + _draw(seed, "rate", RATE_RANGE[1] - RATE_RANGE[0] + 1)
    landed = F.to_timestamp(F.lit(as_of.isoformat())) - F.make_dt_interval(
        days=_draw(seed, "landed", 730).cast("int"))
    return ids.select(
        _uuid_like(seed).alias("sale_id"),
        F.date_sub(F.lit(as_of), _draw(seed, "date", 730).cast("int")).alias("date"),
        _pick(REGIONS, seed, "region").alias("region"),
        F.concat(F.lit("Suburb "), _draw(seed, "suburb", suburbs).cast("string")).alias("suburb"),
        _pick(PROPERTY_TYPES, seed, "type").alias("property_type"),
        (area.cast("bigint") * rate).alias("price_zar"),
        area.alias("sq_meters"),
        F.concat(F.lit("raw/market_data/synthetic_"), F.lit(seed).cast("string"), F.lit(".csv"))
        .alias("source_file"),
        landed.alias("landed_at"))


def synthesize_leases(spark: SparkSession, n: int, seed: int = 42,
                      as_of: dt.date = dt.date(2025, 1, 31),
                      partitions: int | None = None) -> DataFrame:
    """``n`` lease texts; two in three carry the compliance clause, split over two lines."""
    ids = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(n)
    signed = F.date_sub(F.lit(as_of), _draw(seed, "date", 730).cast("int"))
    has_clause = _draw(seed, "clause", 3) < 2
    clause = F.when(has_clause, F.lit("Defect disclosure statement attached.\nFICA documents verified."))\
        .otherwise(F.lit("Draft copy: clauses to follow."))
    body = F.concat_ws(
        "\n",
        F.lit("RESIDENTIAL LEASE AGREEMENT"),
        F.concat(F.lit("Date: "), signed.cast("string")),
        F.concat(F.lit("Landlord: Owner "), _draw(seed, "landlord", 1000).cast("string")),
        F.concat(F.lit("Tenant: Tenant "), _draw(seed, "tenant", 1000).cast("string")),
        F.concat(F.lit("Property: "), (_draw(seed, "number", 400) + 1).cast("string"),
                 F.lit(" Main Road")),
        F.lit(""),
        F.lit("TERMS:"),
        F.concat(F.lit("1. Monthly rent of R"), ((_draw(seed, "rent", 40) + 5) * 1000).cast("string"),
                 F.lit(" is payable in advance.")),
        F.lit("2. A deposit of one month's rent is held in trust."),
        F.lit(""),
        clause)
    return ids.select(
        F.concat(F.lit("raw/contracts/lease_agreement_"), F.col("id").cast("string"), F.lit("_"),
                 signed.cast("string"), F.lit(".txt")).alias("source_file"),
        body.alias("document_body"),
        has_clause.alias("has_clause"))
