"""Inputs the stored tables lack: very long fields, odd JSON, empty tables, taken names."""

from __future__ import annotations

import pytest

from erfwise import jobs
from erfwise.operators import leases, storage
from erfwise.plans.catalog import register_table
from erfwise.sources.logs import parse_lines

LAKE = "path string, length long, modified_at timestamp"


def test_only_one_json_object_is_a_record(spark):
    rows = ['{"level": "INFO"}', ' {"row_count": "x", "b": {"c": 1}} ', '{"a": 1} {"a": 2}', '{"a": 1} x}',
            "{'a': 1}", "{", "[]", ""]
    lines = spark.createDataFrame([("f", i, v) for i, v in enumerate(rows)],
                                  "log_file string, byte_offset long, value string")
    found = {r.byte_offset: r.is_json for r in parse_lines(lines).collect()}
    assert [i for i, ok in sorted(found.items()) if ok] == [0, 1]


def test_empty_listing(spark):
    empty = spark.createDataFrame([], LAKE)
    assert [tuple(r) for r in storage.storage_usage(empty).collect()] == [(None, 0, 0, False)]
    with pytest.raises(Exception, match="missing"):
        storage.input_gate(empty).select("passed").collect()


def test_lease_listed_outside_the_usual_folder(spark):
    lake = spark.createDataFrame([("other/a.txt", 5, None), ("other/b.txt", 5, None)], LAKE)
    texts = spark.createDataFrame([("other/a.txt", "fica and defect disclosure")],
                                  "source_file string, document_body string")
    found = leases.reconcile_files(lake, texts).collect()
    assert [tuple(r) for r in found] == [("other/a.txt", True, True, 5, "COMPLIANT")]


def test_name_taken_by_an_unpartitioned_table(spark, scratch):
    spark.range(2).write.parquet(f"{scratch}/plain")
    register_table(spark, "taken_name", f"{scratch}/plain")
    register_table(spark, "taken_name", f"{scratch}/plain", partitioned=True)
    assert spark.table("taken_name").count() == 2


@pytest.mark.parametrize("job", [jobs.region_counts, jobs.sales_silver_load, jobs.catalog_sales_load,
                                 jobs.sales_snapshot_append, jobs.lease_compliance_lines,
                                 jobs.lease_compliance_documents, jobs.export_sync_round_trip])
def test_loads_of_empty_tables_are_empty(spark, small_tables, scratch, job):
    for name in ("property_sales", "lease_documents"):
        spark.read.parquet(f"{small_tables}/{name}.parquet").where("false").write.parquet(f"{scratch}/{name}.parquet")
    assert job(spark, scratch).collect() == []
    assert job(spark, scratch).columns == job(spark, small_tables).columns
