"""Storage listing reports: file manifest, landing gate, freshness, usage and retention.

All of them are scans of the listing with a filter, a projection or a small
aggregate; the retention rules are matched with equi-joins on path prefixes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erfwise.functions.paths import is_folder, top_prefix

#: Default storage quota: 5 GiB.
DEFAULT_QUOTA_BYTES = 5 * 1024 ** 3


def file_manifest(lake_files: DataFrame) -> DataFrame:
    """Files (not folders) with their top-level prefix, size and modification time."""
    return lake_files.where(~is_folder(F.col("path"))).select(
        "path", top_prefix(F.col("path")).alias("prefix"), "length", "modified_at")


def input_gate(lake_files: DataFrame, prefix: str = "landing/sync_raw/",
               min_files: int = 1) -> DataFrame:
    """One row: non-empty files under ``prefix`` and whether there are at least ``min_files``.

    A prefix with no listed path at all is a missing location: evaluating the
    result raises an error.
    """
    under = F.col("path").startswith(prefix)
    counted = lake_files.agg(
        F.count_if(under).alias("_listed"),
        F.count_if(under & ~is_folder(F.col("path")) & (F.col("length") > 0)).alias("file_count"))
    missing = F.raise_error(F.lit(f"Input location is missing: {prefix}"))
    # a filter, unlike a column, is evaluated whatever is selected from the result
    there = counted.where(F.when(F.col("_listed") == 0, missing.cast("boolean")).otherwise(F.lit(True)))
    return there.select(
        "file_count",
        (F.col("file_count") >= min_files).alias("passed"))


def arrival_freshness(lake_files: DataFrame, as_of: dt.datetime | str = "2025-02-01 00:00:00",
                      max_age: str = "6 hours") -> DataFrame:
    """Per prefix: files, newest modification and whether it is older than ``max_age``."""
    cutoff = F.to_timestamp(F.lit(str(as_of))) - F.expr(f"INTERVAL {max_age}")
    files = file_manifest(lake_files)
    grouped = files.groupBy("prefix").agg(F.count(F.lit(1)).alias("file_count"),
                                          F.max("modified_at").alias("latest"))
    return grouped.select("prefix", "file_count", "latest",
                          (F.col("latest") < cutoff).alias("is_stale"))


def storage_usage(lake_files: DataFrame, quota: int = DEFAULT_QUOTA_BYTES) -> DataFrame:
    """Files and bytes per prefix plus a total row (prefix null), against ``quota``."""
    files = file_manifest(lake_files)
    measures = (F.count(F.lit(1)).alias("file_count"),
                F.coalesce(F.sum("length"), F.lit(0)).alias("bytes"))
    by_prefix = files.groupBy("prefix").agg(*measures)
    # the total has a row even if nothing is listed
    total = files.agg(*measures).select(F.lit(None).cast("string").alias("prefix"), "file_count", "bytes")
    rolled = by_prefix.unionByName(total)
    return rolled.select("prefix", "file_count", "bytes",
                         (F.col("bytes") > F.lit(quota)).alias("over_quota"))


def retention_report(lake_files: DataFrame, rules: DataFrame,
                     as_of: dt.date | str = "2025-02-01") -> DataFrame:
    """Every file with its age in days and the action its longest matching rule calls for.

    Rules are matched on ``substring(path, 1, len(prefix)) = prefix``: one
    equi-join per distinct prefix length (a handful), longest first, so no
    rule/file pairs are enumerated.  Younger files get 'KEEP'; files no rule covers get
    'NONE'.  Nothing is deleted.
    """
    lengths = sorted({r[0] for r in rules.select(F.length("prefix")).distinct().collect()},
                     reverse=True)
    files = lake_files.where(~is_folder(F.col("path"))).select("path", "modified_at")
    matched = files
    for i, n in enumerate(lengths):
        side = rules.where(F.length("prefix") == n).select(
            F.col("prefix").alias(f"_p{i}"), F.col("rule_id").alias(f"_r{i}"),
            F.col("action").alias(f"_a{i}"), F.col("after_days").alias(f"_d{i}"))
        matched = matched.join(side,
                               F.substring(F.col("path"), 1, n) == F.col(f"_p{i}"), "left")
    pick = lambda stem: F.coalesce(*[F.col(f"{stem}{i}") for i in range(len(lengths))]) \
        if lengths else F.lit(None)
    age = F.datediff(F.to_date(F.lit(str(as_of))), F.to_date("modified_at"))
    rule_id = pick("_r").cast("string")
    action = (F.when(rule_id.isNull(), F.lit("NONE"))
              .when(age >= pick("_d"), pick("_a").cast("string"))
              .otherwise(F.lit("KEEP")))
    return matched.select("path", rule_id.alias("rule_id"), age.cast("int").alias("age_days"),
                          action.alias("action"))


#: Lifecycle rules that one store can have.
MOST_RULES = 1000


def stored_by_day(lake_files: DataFrame, rules: DataFrame, as_of: dt.date | str = "2025-02-01",
                  quota: int = DEFAULT_QUOTA_BYTES) -> DataFrame:
    """What would be stored on each day if the lifecycle rules had always run.

    A file counts from the day of its last change until the earliest EXPIRE rule for its
    path removes it; from the earliest TRANSITION rule on it lies in colder storage.  Every
    file only adds its changes to the days on which they happen, so that the running sums
    cover days, not files.  More than MOST_RULES rules are an error.
    """
    given = rules.select("prefix", "action", "after_days").where("after_days is not null").limit(MOST_RULES + 1).collect()
    if len(given) > MOST_RULES:
        raise ValueError(f"more than {MOST_RULES} lifecycle rules")

    def earliest(action: str) -> Column:
        days = [F.when(F.startswith("path", F.lit(r.prefix)), F.lit(r.after_days)) for r in given if r.action == action]
        return F.date_add("day", F.least(*days, F.lit(None), F.lit(None)).cast("int"))

    size = F.col("length")
    files = (lake_files.where(~is_folder(F.col("path")) & (F.to_date("modified_at") <= F.lit(str(as_of)).cast("date")))
             .select("path", "length", F.to_date("modified_at").alias("day"))
             .withColumns({"gone": earliest("EXPIRE"), "cold": earliest("TRANSITION")}))
    cools = F.col("cold").isNotNull() & (F.col("gone").isNull() | (F.col("cold") < F.col("gone")))

    def change(day: str, files_: int, length: Column, cold: Column) -> Column:
        return F.struct(F.col(day).alias("day"), F.lit(files_).alias("files"), length.alias("bytes"), cold.alias("cold"))

    none = F.lit(0).cast("long")
    changes = files.select(F.explode(F.array(
        change("day", 1, size, none), F.when(cools, change("cold", 0, none, size)),
        change("gone", -1, -size, F.when(cools, -size).otherwise(none)))).alias("c")).where("c.day is not null")
    daily = changes.groupBy("c.day").agg(*(F.sum(f"c.{name}").alias(name) for name in ("files", "bytes", "cold")))
    calendar = (files.agg(F.min("day").alias("first")).where("first is not null")
                .select(F.explode(F.sequence("first", F.lit(str(as_of)).cast("date"))).alias("day")))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (calendar.join(daily, "day", "left")
            .select("day", *(F.coalesce(F.sum(name).over(so_far), F.lit(0)).cast("bigint").alias(to) for name, to in
                             (("files", "file_count"), ("bytes", "bytes"), ("cold", "cold_bytes"))))
            .withColumn("over_quota", F.col("bytes") > quota))
