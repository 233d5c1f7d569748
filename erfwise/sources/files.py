"""Readers for raw files as they land: lease texts, CSV exports, logs and listings.

They produce the same shapes as the stored raw tables, so every operator works
on either.  Per-file metadata comes from the scan's hidden ``_metadata`` column.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from fnmatch import fnmatchcase
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from erfwise.session import stored
from erfwise.sources.growing_text import open_folder


#: Small files that one task reads, and bytes of text that it hands on at once.
_FILES_A_TASK = 1000
_TEXT_AT_ONCE = 8 << 20

#: Files that Spark's readers pass over: hidden ones, and those in hidden folders.
_HIDDEN = re.compile(r"(^|/)(\.|_[^=/]*(/|$))")


def _address(path: str) -> str:
    """A plain path encoded as in ``_metadata.file_path``."""
    return re.sub(r"[^\w/.!~'()*,;:$&+=@-]", lambda c: quote(c[0]) if c[0] < "\x7f" else c[0], path)


def read_lease_files(spark: SparkSession, folder: str, pattern: str = "*.txt",
                     listed: DataFrame | None = None) -> DataFrame:
    """One row per text file: ``source_file``, ``document_body`` (whole text), ``landed_at``.

    A task reads many files, as leases are small and numerous.  ``listed`` is the folder's
    stored manifest, if there is one already.  Zero-byte files yield no row; use
    :func:`read_manifest` to find them.
    """
    listed = stored(read_manifest(spark, folder), "listing") if listed is None else listed
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    root = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(root).toUri().toString()
    root = re.sub(r"^(\w+):///", r"\1:/", root)
    skipped = len(folder.rstrip("/"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, plain = open_folder(folder)

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            names, texts, times = zip(*rows)
            return pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), pa.array(texts, pa.binary()).view(pa.string()),
                 pa.array(times, pa.timestamp("us", "UTC"))], ["source_file", "document_body", "landed_at"])

        for batch in batches:
            rows, size = [], 0
            for path, landed in zip(batch["path"].to_pylist(), batch["modified_at"].to_pylist()):
                below = path[skipped:]
                if _HIDDEN.search(below[1:]) or not fnmatchcase(below.rpartition("/")[2], pattern):
                    continue
                with system.open_input_stream(plain + below, compression=None) as text:
                    body = text.read()
                rows.append((root + _address(below), body, landed))
                size += len(body)
                if size > _TEXT_AT_ONCE:
                    yield batch_of(rows)
                    rows, size = [], 0
            if rows:
                yield batch_of(rows)

    tasks = listed.count() // _FILES_A_TASK + 1
    return (listed.where("length > 0").select("path", F.date_trunc("millisecond", "modified_at").alias("modified_at"))
            .repartition(tasks, "path").mapInArrow(read, "source_file string, document_body string, landed_at timestamp"))


def read_text_lines(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """One row per line of every file (blank lines included), with its file path."""
    df = spark.read.text(folder, pathGlobFilter=pattern, recursiveFileLookup=True)
    return df.select(F.col("_metadata.file_path").alias("source_file"), "value")


def read_csv_inferred(spark: SparkSession, path: str, **options) -> DataFrame:
    """CSV files with a header; the reader infers column types (a second pass)."""
    return spark.read.csv(path, header=True, inferSchema=True, **options)


def read_csv_text(spark: SparkSession, path: str, schema: StructType | None = None,
                  **options) -> DataFrame:
    """CSV files with a header and every column as text, or as ``schema`` declares.

    With a declared schema, ``enforceSchema=False`` makes a file whose header
    does not match fail loudly instead of being read by position.
    """
    if schema is not None:
        return spark.read.csv(path, header=True, schema=schema, enforceSchema=False, **options)
    return spark.read.csv(path, header=True, **options)


#: Columns of a raw sales CSV, in file order.
SALES_CSV = ("sale_id string, date date, region string, suburb string, property_type string, "
             "price_zar bigint, sq_meters int")


def read_sales_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw sales CSV files as sales rows, with the file they come from and when it landed.

    Quoted fields may hold commas, doubled quotes and line breaks.
    """
    return read_csv_text(spark, path, StructType.fromDDL(SALES_CSV), multiLine=True, escape='"',
                         recursiveFileLookup=True).select(
        "*", F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("landed_at"))


def path_below(file_path: Column, folder: str) -> Column:
    """A scanned file's path (``_metadata.file_path``, which is encoded as an address) from ``folder`` on."""
    plain = re.sub(r"^\w+:(//[^/]*)?(?=/)", "", folder.rstrip("/"))
    decoded = F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(decoded, r"(?s)\A.*?\Q" + re.sub("/+", "/", plain) + r"/\E", "")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A listing of every file under ``folder``: ``path``, ``length``, ``modified_at``.

    Zero-byte files and ``_SUCCESS`` markers are listed too.  The driver only names the
    sub-folders; tasks list what is in them.  A missing folder is an error.
    """
    system, root = open_folder(folder)
    parts = [(info.path[len(root):], True) for info in system.get_file_info(fs.FileSelector(root))
             if not info.is_file]

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        for row in (row for batch in batches for row in batch.to_pylist()):
            found = [info for info in system.get_file_info(fs.FileSelector(root + row["part"], recursive=row["deep"]))
                     if info.is_file]
            yield pa.RecordBatch.from_arrays(
                [pa.array([folder.rstrip("/") + info.path[len(root):] for info in found], pa.string()),
                 pa.array([info.size for info in found], pa.int64()),
                 pa.array([info.mtime for info in found], pa.timestamp("us", "UTC"))],
                ["path", "length", "modified_at"])

    tasks = spark.createDataFrame([("", False), *parts], "part string, deep boolean").repartition(len(parts) + 1)
    return tasks.mapInArrow(list_files, "path string, length long, modified_at timestamp")
