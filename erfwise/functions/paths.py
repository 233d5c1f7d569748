"""Path expressions for storage listings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def top_prefix(path: Column) -> Column:
    """The path up to and including its first '/', or the whole path without one."""
    return F.when(F.instr(path, "/") > 0,
                  F.concat(F.substring_index(path, "/", 1), F.lit("/"))).otherwise(path)


def is_folder(path: Column) -> Column:
    """Listing entries ending in '/' are folders."""
    return path.endswith("/")
