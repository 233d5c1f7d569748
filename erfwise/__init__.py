"""erfwise: property-sales, lease-compliance and pipeline-log analytics on Spark.

Every job is a function from DataFrames to a DataFrame (``operators``), built
from reusable column expressions (``functions``), fed by readers of the raw
tables (``sources``), chained into batch jobs with writes (``plans``), and kept
current incrementally with Structured Streaming (``streaming``).
"""

__version__ = "0.1.0"
