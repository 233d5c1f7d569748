"""Jobs whose result SQL cannot state exactly: checked by brute force or invariants."""

from __future__ import annotations

import pandas as pd
import pytest

from erfwise import jobs
from erfwise.expected_sql import expected_sql
from erfwise.testing import compare_rows, duckdb_rows


def _folders(small_tables, odd_tables):
    return [small_tables, odd_tables]


def test_price_quantiles_within_rank_error(spark, small_tables, odd_tables):
    for folder in _folders(small_tables, odd_tables):
        got = {r.region: r for r in jobs.region_price_quantiles(spark, folder).collect()}
        _, rows = duckdb_rows(folder, "SELECT region, price_zar FROM property_sales "
                                      "WHERE price_zar IS NOT NULL AND sq_meters > 0")
        prices = pd.DataFrame(rows, columns=["region", "price"])
        for region, group in prices.groupby("region", dropna=False):
            key = None if pd.isna(region) else region
            values = group["price"].to_numpy()
            for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
                v = getattr(got[key], col)
                assert v in set(values.tolist())
                assert (values < v).mean() <= q + 0.01
                assert (values <= v).mean() >= q - 0.01


@pytest.mark.parametrize("job,sql", [
    (jobs.lease_compliance_documents, """
        SELECT source_file, document_body,
               CASE WHEN contains(lower(document_body), 'defect disclosure')
                         AND (contains(lower(document_body), 'fica')
                              OR contains(lower(document_body), 'verification'))
                    THEN 'COMPLIANT' ELSE 'NON_COMPLIANT' END AS compliance_status
        FROM lease_documents"""),
    (jobs.lease_compliance_lines, """
        WITH parts AS (
          SELECT source_file, string_split_regex(document_body, '\\r\\n|\\r|\\n') AS p,
                 regexp_matches(document_body, '(\\r\\n|\\r|\\n)$') AS t
          FROM lease_documents WHERE document_body IS NOT NULL AND document_body <> ''
        ), lines AS (
          SELECT source_file, unnest(CASE WHEN t THEN p[1:len(p) - 1] ELSE p END) AS line FROM parts
        )
        SELECT line AS document_body, source_file,
               CASE WHEN contains(lower(line), 'defect disclosure')
                         AND (contains(lower(line), 'fica') OR contains(lower(line), 'verification'))
                    THEN 'COMPLIANT' ELSE 'NON_COMPLIANT' END AS compliance_status
        FROM lines"""),
])
def test_compliance_loads(spark, small_tables, job, sql):
    df = job(spark, small_tables)
    assert df.columns == ["document_body" if job is jobs.lease_compliance_lines else "source_file",
                          "source_file" if job is jobs.lease_compliance_lines else "document_body",
                          "ingestion_time", "compliance_status"]
    assert df.select("ingestion_time").distinct().count() == 1
    got = [tuple(r) for r in df.drop("ingestion_time").collect()]
    _, want = duckdb_rows(small_tables, sql)
    assert not compare_rows(got, want)


def test_catalog_contract_ids_are_unique_and_statuses_match(spark, small_tables):
    df = jobs.catalog_contracts_load(spark, small_tables)
    rows = df.collect()
    assert len({r.contract_id for r in rows}) == len(rows)
    counts = {}
    for r in rows:
        counts[r.compliance_status] = counts.get(r.compliance_status, 0) + 1
    _, want = duckdb_rows(small_tables, expected_sql("operators/line_status_counts.sql"))
    assert counts == dict(want)


def test_report_suite_stores_every_report(spark, small_tables):
    got = {r.report: r.row_count for r in jobs.report_suite(spark, small_tables).collect()}
    assert set(got) == {"compliance_audit", "top_suburbs", "luxury_share", "price_distribution",
                        "region_sales_summary"}
    assert got["price_distribution"] == jobs.price_distribution(spark, small_tables).count()
    assert got["top_suburbs"] == jobs.top_suburbs(spark, small_tables).count()


def _fits(kind: str, text: str) -> bool:
    import datetime as dt
    import re

    if kind in ("int", "bigint"):
        if not re.fullmatch(r"[+-]?[0-9]+", text):
            return False
        limit = 2 ** 31 if kind == "int" else 2 ** 63
        return -limit <= int(text) < limit
    if kind == "double":
        return re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", text) is not None
    if kind == "boolean":
        return text.lower() in ("true", "false")
    if kind == "date":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
            return False
        try:
            dt.date.fromisoformat(text)
            return True
        except ValueError:
            return False
    return True


def test_inferred_landing_types_are_the_narrowest_that_fit(spark, small_tables):
    import csv

    from erfwise.sources.tables import read_table

    inferred = jobs.landing_csv_inferred(spark, small_tables)
    lines = sorted(tuple(r) for r in read_table(spark, small_tables, "landing_csv_lines")
                   .select("file_path", "line_no", "line").collect())
    headers = {path: [n.strip().lower() for n in line.split(",")] for path, no, line in lines if no == 1}
    rows = [(path, next(csv.reader([line]), [])) for path, no, line in lines if no > 1]
    assert inferred.count() == len(rows)
    types = dict(inferred.dtypes)
    for name in {n for names in headers.values() for n in names}:
        places = [(fields, headers[path].index(name)) for path, fields in rows if name in headers[path]]
        values = [fields[i] for fields, i in places if i < len(fields) and fields[i] != ""]
        want = next((k for k in ("int", "bigint", "double", "boolean", "date")
                     if all(_fits(k, v) for v in values)), "string")
        assert types[name] == want, name
