"""Table writes and reads shared by the batch jobs.

Tables are Parquet folders.  Writes replace the whole table (static overwrite),
or only the partitions present in the data (dynamic overwrite), and are given
as explicit options so that no session default decides it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (any Hadoop-supported scheme)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


#: Start of the names of columns that only name a partitioned table's folders.
FOLDER = "folder_of_"


def replace_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = (),
                  fmt: str = "parquet", rebalance: bool = True) -> None:
    """Replace the table at ``path`` with ``df``, one folder per value of ``partition_by``.

    A folder name cannot tell an empty text from null, so the columns themselves
    stay in the files and a marked copy of each (``folder_of_region=_North``) names
    the folders.  Filters on the column still skip the other folders' files by
    their statistics.

    For a partitioned table the rows are first rebalanced on the partition
    columns, so each task writes to few partitions; adaptive execution splits
    partitions that are too large, so a hot value does not end up in one file.
    """
    folders = [FOLDER + name for name in partition_by]
    out = df.select("*", *(F.concat(F.lit("_"), F.col(name)).alias(FOLDER + name)
                           for name in partition_by))
    if folders and rebalance:
        out = out.hint("rebalance", *folders)
    writer = (out.write.mode("overwrite").format(fmt)
              .option("partitionOverwriteMode", "static"))
    if folders:
        writer = writer.partitionBy(*folders)
    writer.save(path)


def replace_partitions(df: DataFrame, path: str, partition_by: tuple[str, ...],
                       fmt: str = "parquet", rebalance: bool = True) -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for.

    Rows are rebalanced on the partition columns first (adaptive execution
    splits oversized partitions), so each partition gets a few well-sized files
    rather than one small file per upstream task.  Files are compressed with zstd, as
    such tables keep many versions of the same rows.
    """
    out = df.hint("rebalance", *partition_by) if rebalance else df
    (out.write.mode("overwrite").format(fmt).option("partitionOverwriteMode", "dynamic")
     .option("compression", "zstd")
     .partitionBy(*partition_by).save(path))


def read_table_at(spark: SparkSession, path: str, schema: StructType | None = None,
                  fmt: str = "parquet", columns: tuple[str, ...] | None = None) -> DataFrame:
    """Read a table written by :func:`replace_table`, columns in ``columns`` order.

    Columns that only name folders are left out.  With a ``schema`` the partition
    values are read as declared types (no type inference from folder names), and a
    table that was never written, as when there was nothing to load, is empty.
    """
    if schema is not None and not path_exists(spark, path):
        df = spark.createDataFrame([], schema)
        return df.select(*columns) if columns else df
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    df = df.drop(*(name for name in df.columns if name.startswith(FOLDER)))
    return df.select(*columns) if columns else df
