"""Waiting times, recent records, lineage, clause wordings and refreshed tables on small rows."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from erfwise import jobs
from erfwise.operators import leases, logs, sales
from erfwise.plans.ingest import ZeroRowsError
from erfwise.plans.refresh import refresh_compliance, refresh_sales
from erfwise.plans.storage import read_table_at

START = dt.datetime(2024, 8, 1)
RUNS_DDL = "component string, started_at timestamp, ended_at timestamp, outcome string, seconds double"
LANDED_DDL = "file_path string, line_no int, line string, arrived_at timestamp"


def _random_runs(rng, n=60):
    out = []
    for _ in range(n):
        begin = START + dt.timedelta(minutes=rng.randrange(3000))
        outcome = rng.choice(["SUCCESS", "FAILED", "SKIPPED", "INCOMPLETE"])
        seconds = float(rng.randrange(1, 4000))
        end = None if outcome == "INCOMPLETE" else begin + dt.timedelta(seconds=seconds)
        out.append((rng.choice(["A", None]), begin, end, outcome, seconds if end else None))
    return out


def test_critical_records_of_the_last_hour(spark):
    def line(at, level="CRITICAL"):
        return json.dumps({"timestamp": at, "level": level, "component": "A", "message": "m"})

    values = [line("2024-08-01T10:00:00"), line("2024-08-01T10:00:01"), line("2024-08-01T11:00:00"),
              line("2024-08-01T12:00:00", "ERROR"), line("bad"), "CRITICAL"]
    rows = [(i, "log", i, START, v) for i, v in enumerate([*values, values[1]])]
    rows[-1] = (6, "log", 1, START, values[1])  # delivered again
    lines = spark.createDataFrame(rows, "line_id long, log_file string, byte_offset long, "
                                        "arrived_at timestamp, value string")
    assert [r.byte_offset for r in logs.recent_critical(lines).collect()] == [2, 1]
    assert [r.byte_offset for r in logs.recent_critical(lines, "2024-08-01 10:00:00").collect()] == [0]
    assert logs.recent_critical(lines.limit(0)).collect() == []


def test_clause_wordings(spark):
    bodies = {"Defect disclosure and FICA": ("PLAIN", "WHOLE_WORD"),
              "defect -\n disclosure, a certificate": ("HYPHENATED", "INSIDE_WORD"),
              "defect \ndisclosure verification": ("SPLIT", "WHOLE_WORD"),
              "defects disclosure": ("NONE", "NONE"), "": ("NONE", "NONE"), None: ("NONE", "NONE"),
              "defect" + " -" * 50_000: ("NONE", "NONE")}
    rows = [(START + dt.timedelta(days=31 * i), body) for i, body in enumerate(bodies)]
    found = leases.clause_variants(spark.createDataFrame(rows, "landed_at timestamp, document_body string"))
    assert [(r.disclosure, r.identity, r.lease_count) for r in found.orderBy("month").collect()] == \
        [(*kind, 1) for kind in bodies.values()]


def test_lineage_accounts_for_every_row(spark, small_tables, odd_tables):
    for folder in (small_tables, odd_tables):
        raw = spark.read.parquet(f"{folder}/property_sales.parquet")
        found = jobs.sales_file_lineage(spark, folder).collect()
        assert len(found) == raw.select("source_file").distinct().count()
        assert all(min(r[1:]) >= 0 and r.rows_in == sum(r[2:]) for r in found)
        assert sum(r.rows_in for r in found) == raw.count()
        assert sum(r.rejected_rows for r in found) == sales.rejected_sales(raw).count()
        assert sum(r.current_rows for r in found) == sales.current_state(raw).count()


def _landed(spark, files):
    return spark.createDataFrame([(path, n + 1, line, START + dt.timedelta(hours=hour))
                                  for path, hour, lines in files for n, line in enumerate(lines)], LANDED_DDL)


def test_landed_sales_keep_the_newest_valid_line(spark, scratch):
    head = " Sale_ID ,date,region,suburb,property_type,PRICE_ZAR,sq_meters"
    old = [head, 's1,2024-01-01,,"A, B",House,100,10', "s2,2024-01-01,N,C,House,4000000,100",
           ",2024-01-01,N,C,House,1,1", "s3,2024-13-01,N,C,House,1,1", "s4,,N,C,House,,1"]
    new = ["note,sq_meters,price_zar,property_type,suburb,region,date,sale_id,sale_id",
           "x,20,300,Flat,D,N,2024-02-01,s1,s9", "x,many,300,Flat,D,N,2024-02-01,s2,s9"]
    lines = _landed(spark, [("a", 0, old), ("b", 1, new), ("c", 0, old), ("other", 2, ["sale_id", "s1"])])
    refresh_sales(lines, f"{scratch}/sales", f"{scratch}/bad")
    found = {r.sale_id: r for r in read_table_at(spark, f"{scratch}/sales").collect()}
    assert set(found) == {"s1", "s2"}
    assert (found["s1"].file_path, found["s1"].suburb, found["s1"].price_per_sqm) == ("b", "D", 15.0)
    assert (found["s2"].file_path, found["s2"].line_no, found["s2"].is_luxury) == ("c", 3, True)
    bad = {(r.file_path, r.line_no, r.reason) for r in spark.read.parquet(f"{scratch}/bad").collect()}
    assert bad == {("b", 3, "BAD_SQ_METERS"), *((f, 4, "NO_SALE_ID") for f in "ac"),
                   *((f, 5, "BAD_DATE") for f in "ac")}
    with pytest.raises(ZeroRowsError):
        refresh_sales(_landed(spark, [("a", 0, [head])]), f"{scratch}/sales", f"{scratch}/bad")


def test_landed_statuses_keep_the_latest_valid_one(spark, scratch):
    head = "contract_id,compliance_status"
    lines = _landed(spark, [("a", 0, [head, "1, compliant ", "2,COMPLIANT", "+2,error_empty", "x,COMPLIANT"]),
                            ("b", 1, ["Compliance_Status,contract_id,x", "unknown,1,", "NON_COMPLIANT,3", "COMPLIANT"])])
    refresh_compliance(lines, f"{scratch}/statuses", f"{scratch}/bad")
    found = read_table_at(spark, f"{scratch}/statuses").collect()
    assert {(r.contract_id, r.compliance_status, r.updated_at.hour) for r in found} == \
        {(1, "COMPLIANT", 0), (2, "ERROR_EMPTY", 0), (3, "NON_COMPLIANT", 1)}
    assert spark.read.parquet(f"{scratch}/bad").count() == 3
