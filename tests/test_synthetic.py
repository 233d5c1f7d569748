"""Generated inputs do not depend on partitioning and carry the intended labels."""

from __future__ import annotations

from pyspark.sql import functions as F

from erfwise.operators import leases, sales
from erfwise.sources.synthetic import synthesize_leases, synthesize_sales


def test_sales_independent_of_partitioning(spark):
    a = sorted(tuple(r) for r in synthesize_sales(spark, 300, partitions=1).collect())
    b = sorted(tuple(r) for r in synthesize_sales(spark, 300, partitions=7).collect())
    assert a == b
    df = synthesize_sales(spark, 2000)
    stats = df.agg(F.countDistinct("sale_id"), F.min("sq_meters"), F.max("sq_meters"),
                   F.min(F.col("price_zar") / F.col("sq_meters")),
                   F.max(F.col("price_zar") / F.col("sq_meters"))).first()
    assert stats[0] == 2000 and stats[1] >= 45 and stats[2] <= 500
    assert stats[3] >= 8000 and stats[4] <= 25000
    assert sales.clean_sales(df).count() == 2000


def test_lease_labels_recovered_at_document_grain_only(spark):
    df = synthesize_leases(spark, 600, partitions=3)
    docs = leases.document_status(df).join(df.select("source_file", "has_clause"), "source_file")
    mismatches = docs.where((F.col("compliance_status") == "COMPLIANT") != F.col("has_clause"))
    assert mismatches.count() == 0
    share = df.agg(F.avg(F.col("has_clause").cast("double"))).first()[0]
    assert 0.6 < share < 0.73
    line_compliant = leases.classify_lines(df).where(F.col("compliance_status") == "COMPLIANT")
    assert line_compliant.count() == 0
