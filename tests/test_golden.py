"""Hand-built rows with known answers: cleaning boundaries, rounding, report
contents and the compliance rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from erfwise.functions.compliance import STANDARD_TERMS, TWO_TERMS, compliance_status
from erfwise.operators import leases, reports, sales

SALES_DDL = ("sale_id string, date date, region string, suburb string, property_type string, "
             "price_zar bigint, sq_meters int, source_file string, landed_at timestamp")
LANDED = dt.datetime(2024, 1, 5, 10, 0)


@pytest.fixture()
def golden_sales(spark):
    rows = [
        ("s1", dt.date(2024, 1, 1), "North", "Oak", "House", 3000000, 100),
        ("s2", dt.date(2024, 1, 2), "North", "Oak", "House", 3000001, 200),
        ("s3", dt.date(2024, 1, 3), "North", "Oak", "House", 900000, 50),
        ("s4", dt.date(2024, 1, 4), "North", "Elm", "House", 4000000, 100),
        ("s5", dt.date(2024, 1, 5), "North", "Elm", "House", 5000000, 100),
        ("s6", dt.date(2024, 1, 6), "South", "Oak", "House", 1000000, 80),
        ("s7", dt.date(2024, 1, 7), "South", "Oak", "House", None, 90),
        ("s8", dt.date(2024, 1, 8), "South", "Oak", "House", 2000000, 0),
        ("s9", dt.date(2024, 1, 9), "South", "Oak", "House", 2000000, None),
    ]
    return spark.createDataFrame([r + ("f.csv", LANDED) for r in rows], SALES_DDL)


def test_cleaning_keeps_priced_rows_with_positive_area(golden_sales):
    clean = sales.clean_sales(golden_sales)
    assert sorted(r.sale_id for r in clean.collect()) == ["s1", "s2", "s3", "s4", "s5", "s6"]
    flags = {r.sale_id: r.is_luxury for r in clean.collect()}
    assert flags["s1"] is False and flags["s2"] is True


def test_rejects_carry_reasons(golden_sales):
    got = {r.sale_id: r.reject_reason for r in sales.rejected_sales(golden_sales).collect()}
    assert got == {"s7": "NULL_PRICE", "s8": "BAD_AREA", "s9": "BAD_AREA"}


def test_uncleaned_enrichment_rounds_and_keeps_every_row(golden_sales):
    got = {r.sale_id: (r.price_per_sqm, r.is_luxury)
           for r in sales.enrich_sales(golden_sales).collect()}
    assert got["s2"] == (15000.01, True)
    assert got["s7"] == (None, None)
    assert got["s8"] == (None, False)
    assert got["s9"] == (None, False)
    assert len(got) == 9


def test_top_suburbs_on_golden_rows(golden_sales):
    rows = reports.top_suburbs(sales.clean_sales(golden_sales)).collect()
    assert [tuple(r) for r in rows] == [("North", "Oak", 2300000.0, 21000.0, 3)]


def test_luxury_share_on_golden_rows(golden_sales):
    rows = reports.luxury_share(sales.clean_sales(golden_sales)).collect()
    assert [tuple(r) for r in rows] == [("North", 5, 3, Decimal("60.0")),
                                        ("South", 1, 0, Decimal("0.0"))]


def test_region_summary_on_golden_rows(golden_sales):
    rows = reports.region_sales_summary(sales.clean_sales(golden_sales)).collect()
    assert [tuple(r) for r in rows] == [("North", 5, 3180000.0, 900000, 5000000),
                                        ("South", 1, 1000000.0, 1000000, 1000000)]


def test_rounded_mean_is_exact_at_halves(spark):
    # Means of 2.5 and -2.5 round away from zero; 1/3 rounds down.
    df = spark.createDataFrame(
        [("a", 2), ("a", 3), ("b", -2), ("b", -3), ("c", 0), ("c", 0), ("c", 1)],
        "region string, price_zar bigint").withColumn("sq_meters", F.lit(1)) \
        .withColumn("sale_id", F.lit("x")).withColumn("date", F.lit(None).cast("date")) \
        .withColumn("suburb", F.lit("s")).withColumn("property_type", F.lit("t")) \
        .withColumn("source_file", F.lit("f")).withColumn("landed_at", F.lit(LANDED))
    got = {r.region: r.avg_price
           for r in reports.region_sales_summary(sales.clean_sales(df)).collect()}
    assert got == {"a": 3.0, "b": -3.0, "c": 0.0}


def test_percentages_are_exact_decimals(spark):
    # 1 of 3 is 33.33%, 2 of 3 is 66.67%, rounded half away from zero.
    df = spark.createDataFrame([("COMPLIANT",), ("NON_COMPLIANT",), ("NON_COMPLIANT",)],
                               "compliance_status string")
    got = {r.compliance_status: r.percentage for r in reports.compliance_audit(df).collect()}
    assert got == {"COMPLIANT": Decimal("33.33"), "NON_COMPLIANT": Decimal("66.67")}
    assert reports.compliance_audit(df).schema["percentage"].dataType.simpleString() == \
        "decimal(5,2)"
    assert reports.compliance_audit(df, rounded=True).schema["percentage"].dataType \
        .simpleString() == "decimal(27,2)"


# Invented lease texts covering the rule's edges.
BODIES = [
    ("Defect Disclosure signed.\nFICA done.", "COMPLIANT", "COMPLIANT", "COMPLIANT"),
    ("DEFECT DISCLOSURE, verification", "COMPLIANT", "COMPLIANT", "COMPLIANT"),
    ("Defect disclosure; certificate", "COMPLIANT", "COMPLIANT", "NON_COMPLIANT"),
    ("FICA only", "NON_COMPLIANT", "NON_COMPLIANT", "NON_COMPLIANT"),
    ("defect\ndisclosure fica", "NON_COMPLIANT", "NON_COMPLIANT", "NON_COMPLIANT"),
    ("defect-disclosure: FICA.", "NON_COMPLIANT", "NON_COMPLIANT", "NON_COMPLIANT"),
    ("defect disclosure: FICA.", "COMPLIANT", "COMPLIANT", "COMPLIANT"),
    (" ", "NON_COMPLIANT", "NON_COMPLIANT", "NON_COMPLIANT"),
    ("", "NON_COMPLIANT", "ERROR_EMPTY", "NON_COMPLIANT"),
    (None, "NON_COMPLIANT", "ERROR_EMPTY", "NON_COMPLIANT"),
]


@pytest.fixture()
def golden_leases(spark):
    return spark.createDataFrame(
        [(f"lease_{i}.txt", body, LANDED) for i, (body, *_) in enumerate(BODIES)],
        "source_file string, document_body string, landed_at timestamp")


def test_document_rules(golden_leases):
    two = {r.source_file: r.compliance_status for r in leases.document_status(golden_leases).collect()}
    three = {r.source_file: r.compliance_status for r in leases.three_state(golden_leases).collect()}
    whole = {r.source_file: r.compliance_status
             for r in leases.document_status(golden_leases, whole_word=True).collect()}
    for i, (_, want_two, want_three, want_whole) in enumerate(BODIES):
        key = f"lease_{i}.txt"
        assert (two[key], three[key], whole[key]) == (want_two, want_three, want_whole), key


def test_line_grain_never_joins_phrases_across_lines(golden_leases):
    lines = leases.classify_lines(golden_leases).where(F.col("source_file") == "lease_0.txt")
    assert [r.compliance_status for r in lines.collect()] == ["NON_COMPLIANT", "NON_COMPLIANT"]


def test_two_term_rule_equals_standard_rule_on_lines(spark, small_tables):
    from erfwise.sources.tables import read_table
    lines = leases.lease_lines(read_table(spark, small_tables, "lease_documents"))
    differ = lines.where(compliance_status(F.col("line"), STANDARD_TERMS)
                         != compliance_status(F.col("line"), TWO_TERMS))
    assert differ.count() == 0


def test_line_splitting(spark):
    df = spark.createDataFrame([("a", "x\r\ny\rz\n"), ("b", "\n"), ("c", ""), ("d", None),
                                ("e", "p\n\nq")], "source_file string, document_body string")
    got = {}
    for r in leases.lease_lines(df).collect():
        got.setdefault(r.source_file, []).append((r.line_no, r.line))
    assert got == {"a": [(1, "x"), (2, "y"), (3, "z")], "b": [(1, "")],
                   "e": [(1, "p"), (2, ""), (3, "q")]}


def test_header_fields(spark):
    body = "TITLE\r\n  date: 2024-02-30\r\nLANDLORD:  Zoë Naidoo \r\nTenant:\r\nProperty: 1 Main Rd"
    df = spark.createDataFrame([("a", body)], "source_file string, document_body string")
    r = leases.header_fields(df).first()
    assert (r.lease_date_text, r.lease_date, r.landlord, r.tenant, r.property) == \
        ("2024-02-30", None, "Zoë Naidoo", None, "1 Main Rd")


def test_price_outliers_flag_only_implausible_sales(spark):
    from erfwise.operators.quality import price_outliers

    rows = [(f"n{i}", dt.date(2024, 1, 1), "North", "Oak", "House", 1_500_000 + i * 1000, 100)
            for i in range(6)]
    rows += [("big", dt.date(2024, 1, 1), "North", "Oak", "House", 1_500_000_000, 100),
             ("tiny", dt.date(2024, 1, 1), "North", "Oak", "House", 1_500, 100),
             ("free", dt.date(2024, 1, 1), "North", "Oak", "House", 0, 100),
             ("alone", dt.date(2024, 1, 1), "North", "Elm", "House", 1_450_000, 100)]
    df = spark.createDataFrame([r + ("f.csv", LANDED) for r in rows], SALES_DDL)
    got = {r.sale_id: r.reason for r in price_outliers(sales.clean_sales(df)).collect()}
    assert got == {"big": "HIGH", "tiny": "LOW", "free": "NON_POSITIVE_PRICE"}


def test_reports_from_rollup_equal_direct_reports(spark, odd_tables):
    from erfwise.sources.tables import read_table

    clean = sales.clean_sales(read_table(spark, odd_tables, "property_sales"))
    from_rollup = reports.reports_from_rollup(reports.sales_rollup(clean))
    direct = {"top_suburbs": reports.top_suburbs(clean),
              "luxury_share": reports.luxury_share(clean),
              "region_sales_summary": reports.region_sales_summary(clean)}
    for name, df in direct.items():
        assert [tuple(r) for r in from_rollup[name].collect()] == [tuple(r) for r in df.collect()]
