"""Batch jobs end to end: skip and fail paths, table replacement, CSV round trips,
registration, the landing gate and the sales history."""

from __future__ import annotations

import datetime as dt
import csv
import io
import json
import os

import pytest
from pyspark.sql import functions as F

from erfwise.operators import storage
from erfwise.plans import catalog
from erfwise.sources import files

SALES_DDL = ("sale_id string, date date, region string, suburb string, property_type string, "
             "price_zar bigint, sq_meters int, source_file string, landed_at timestamp")


def _sales(spark, rows):
    return spark.createDataFrame(rows, SALES_DDL)


def _sale(i, price=1_000_000, area=100, region="North", landed=dt.datetime(2024, 1, 5)):
    return (f"s{i}", dt.date(2024, 1, 1), region, "Oak", "House", price, area, "f.csv", landed)


def _listing(spark, rows):
    return spark.createDataFrame(rows, "path string, length bigint").withColumn(
        "modified_at", F.lit(dt.datetime(2024, 1, 1)))


def test_input_gate(spark):
    files = _listing(spark, [("landing/sync_raw/", 0), ("landing/sync_raw/a.csv", 0),
                             ("landing/sync_raw/b.csv", 7)])
    assert tuple(storage.input_gate(files).first()) == (1, True)
    with pytest.raises(Exception, match="missing"):
        storage.input_gate(files, prefix="landing/other/").collect()


def test_stack_tables_by_name(spark):
    from erfwise.sources.tables import stack_tables

    a = spark.createDataFrame([(1, "x")], "id int, v string")
    b = spark.createDataFrame([("y", 2, True)], "v string, id int, extra boolean")
    got = sorted(tuple(r) for r in stack_tables([a, b, a]).collect())
    assert got == [(1, "x", None), (1, "x", None), (2, "y", True)]


def test_command_line_exit_status(scratch):
    import subprocess
    import sys

    ok = subprocess.run([sys.executable, "-m", "erfwise.cli", "--master", "local[2]", "etl",
                         "--leases", f"{scratch}/missing", "--sales", f"{scratch}/missing",
                         "--out", f"{scratch}/out"], capture_output=True, text=True, timeout=300)
    assert ok.returncode == 1
    assert "!! ALERT: ETL FAILURE !! - " in ok.stdout
