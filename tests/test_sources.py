"""Readers of raw files as they land: whole texts, lines, CSV and listings."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

from erfwise.operators import leases
from erfwise.sources import files


def _write(path: str, text: str, newline: str = "") -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline=newline) as fh:
        fh.write(text)


def test_lease_files_are_read_whole(spark, scratch):
    # Invented lease texts: one with CR LF line ends, one with a space in its name, one empty.
    folder = f"{scratch}/contracts"
    _write(f"{folder}/a.txt", "LEASE\r\nDate: 2024-01-01\r\nDefect disclosure given.\r\nFICA ok.\r\n")
    _write(f"{folder}/with space.txt", "LEASE\nDefect disclosure and FICA done.\n")
    _write(f"{folder}/empty.txt", "")
    _write(f"{folder}/notes.md", "not a lease")
    df = files.read_lease_files(spark, folder)
    got = {os.path.basename(r.source_file.replace("%20", " ")): r.document_body for r in df.collect()}
    assert set(got) == {"a.txt", "with space.txt"}
    status = {os.path.basename(r.source_file.replace("%20", " ")): r.compliance_status
              for r in leases.document_status(df).collect()}
    assert status == {"a.txt": "COMPLIANT", "with space.txt": "COMPLIANT"}
    lines = leases.lease_lines(df).where("source_file like '%a.txt'").collect()
    assert [r.line for r in lines] == ["LEASE", "Date: 2024-01-01", "Defect disclosure given.",
                                       "FICA ok."]


def test_manifest_lists_every_file_including_empty_ones(spark, scratch):
    folder = f"{scratch}/lake"
    _write(f"{folder}/raw/x.csv", "a,b\n1,2\n")
    _write(f"{folder}/raw/empty.csv", "")
    _write(f"{folder}/raw/_SUCCESS", "")
    _write(f"{folder}/logs/j/1.log", "{}\n")
    got = {os.path.relpath(r.path.replace("file:", ""), folder): r.length
           for r in files.read_manifest(spark, folder).collect()}
    assert got == {"raw/x.csv": 8, "raw/empty.csv": 0, "raw/_SUCCESS": 0, "logs/j/1.log": 3}


def test_csv_readers(spark, scratch):
    folder = f"{scratch}/landing"
    _write(f"{folder}/p1.csv", 'sale_id,price_zar\ns1,100\n"s,2",200\n')
    _write(f"{folder}/p2.csv", "sale_id,price_zar\ns3,300\n")
    inferred = files.read_csv_inferred(spark, folder)
    assert dict(inferred.dtypes)["price_zar"] == "int"
    assert sorted(r.sale_id for r in inferred.collect()) == ["s,2", "s1", "s3"]
    text = files.read_csv_text(spark, folder)
    assert dict(text.dtypes)["price_zar"] == "string"
    declared = T.StructType([T.StructField("sale_id", T.StringType()),
                             T.StructField("price_zar", T.LongType())])
    assert files.read_csv_text(spark, folder, schema=declared).count() == 3
    _write(f"{folder}/p3.csv", "price_zar,sale_id\n400,s4\n")
    wrong = T.StructType([T.StructField("sale_id", T.StringType()),
                          T.StructField("amount", T.LongType())])
    with pytest.raises(Exception):
        files.read_csv_text(spark, folder, schema=wrong).collect()


def test_text_lines_keep_blank_lines(spark, scratch):
    _write(f"{scratch}/logs/a.log", '{"level": "INFO"}\n\n!! ALERT: X !! - y\n')
    rows = [r.value for r in files.read_text_lines(spark, f"{scratch}/logs").collect()]
    assert rows == ['{"level": "INFO"}', "", "!! ALERT: X !! - y"]


def test_small_lease_files_share_tasks(spark, scratch):
    for i in range(200):
        _write(f"{scratch}/many/{i}.txt", f"made-up lease {i}\n")
    df = files.read_lease_files(spark, f"{scratch}/many")
    assert df.rdd.getNumPartitions() == 1 and df.select("document_body").distinct().count() == 200
