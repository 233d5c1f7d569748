"""Lease files classified as they land (document grain)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from erfwise.operators.leases import document_status

#: Schema of landed lease rows.
LEASE_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()), T.StructField("document_body", T.StringType()),
    T.StructField("landed_at", T.TimestampType())])


def classified_leases(leases: DataFrame) -> DataFrame:
    """``source_file`` and its compliance status; stateless, so it can run continuously."""
    return document_status(leases)
