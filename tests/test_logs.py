"""Log parsing and run reconstruction on hand-built lines."""

from __future__ import annotations

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from erfwise import jobs
from erfwise.operators import logs
from erfwise.sources.logs import json_records, log_records

LINES_DDL = "line_id bigint, log_file string, byte_offset bigint, arrived_at timestamp, value string"
ARRIVED = dt.datetime(2024, 8, 1)


def _lines(spark, values, log_file="logs/A/n1/2024-08-01.log"):
    rows, offset = [], 0
    for i, v in enumerate(values):
        rows.append((i, log_file, offset, ARRIVED, v))
        offset += len(v) + 1
    return spark.createDataFrame(rows, LINES_DDL)


def _rec(ts, message, level="INFO", **extra):
    return json.dumps({"timestamp": ts, "level": level, "component": "A", "message": message,
                       **extra})


def test_parsing_flags_and_types(spark):
    values = [
        _rec("2024-08-01T10:00:00.5Z", "x", row_count=0, line=3),
        _rec("2024-08-01T10:00:00", "y", row_count="12"),
        '{"timestamp": "bad", "level": "INFO"}',
        '{"level": "INFO"} trailing',
        '{"timestamp": "2024-08-01T10:00:00", "level": "INF',
        "!! ALERT: INGEST FAILURE !! - Empty dataset detected",
        "   ",
        "[1, 2]",
    ]
    got = {r.byte_offset: r for r in log_records(_lines(spark, values)).collect()}
    rows = [got[k] for k in sorted(got)]
    assert [r.is_json for r in rows] == [True, True, True, False, False, False, False, False]
    assert rows[0].timestamp == dt.datetime(2024, 8, 1, 10, 0, 0, 500000)
    assert (rows[0].row_count, rows[0].line) == (0, 3)
    assert rows[1].row_count is None
    assert rows[2].timestamp is None and rows[2].level == "INFO"
    malformed = {r.raw for r in logs.malformed_lines(_lines(spark, values)).collect()}
    assert "   " not in malformed and len(malformed) == 4


def test_redelivered_lines_count_once(spark):
    values = [_rec("2024-08-01T10:00:00", "boom", level="ERROR")]
    base = _lines(spark, values)
    again = base.selectExpr("line_id + 100 as line_id", "log_file", "byte_offset",
                            "arrived_at + interval 1 hour as arrived_at", "value")
    both = base.unionByName(again)
    assert [tuple(r) for r in logs.errors_by_component(both).collect()] == [("A", 1)]


def test_alert_split(spark):
    values = ["!! ALERT: EXPORT FAILURE !! - Missing directory: raw/contracts",
              "!! ALERT: X !! - ", "!! ALERT: no separator", "x !! ALERT: Y !! - z"]
    got = sorted((r.kind, r.detail) for r in logs.alert_lines(_lines(spark, values)).collect())
    assert got == [("EXPORT FAILURE", "Missing directory: raw/contracts"), ("X", "")]


def test_parsed_table_queries_push_filters_into_the_scan(spark, odd_tables, scratch):
    from erfwise.sources.tables import read_table

    log_records(read_table(spark, odd_tables, "log_lines")).write.parquet(f"{scratch}/parsed")
    df = logs.logs_at_level(spark.read.parquet(f"{scratch}/parsed"), "ERROR")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(level,ERROR)" in plan
    assert "Exchange" not in plan


def test_fields_of_another_type_are_null(spark):
    """Made-up records whose text fields hold numbers, objects, lists or booleans."""
    values = ['{"message": 5, "level": "ERROR"}', '{"message": {"a": "ETL Job Failed"}, "level": true}',
              '{"message": "x \\"error\\": 5", "error": "5"}', '{"error" :\t["a"], "message": null, "row_count": "7"}',
              '{"context": {"message": 1}, "message": "kept", "timestamp": 20240801}', '[{"message": "no"}]']
    lines = spark.createDataFrame([("f", i, v) for i, v in enumerate(values)],
                                  "log_file string, byte_offset long, value string")
    expected = [(True, None, "ERROR", None), (True, None, None, None), (True, 'x "error": 5', None, "5"),
                (True, None, None, None), (True, "kept", None, None), (False, None, None, None)]
    found = log_records(lines).orderBy("byte_offset").collect()
    assert [(r.is_json, r.message, r.level, r.error) for r in found] == expected
    assert found[3].row_count is None and found[4].timestamp is None
    records = json_records(lines, F.col("message").contains("ETL") | F.col("message").contains("kept"))
    assert [r.message for r in records.collect()] == ["kept"]


def test_each_line_is_parsed_once(spark, small_tables):
    """A filter on a record's field is not moved below the parser, which it would repeat."""
    plan = jobs.logs_at_level(spark, small_tables)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(StructField") == 1
