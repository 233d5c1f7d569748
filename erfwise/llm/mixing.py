"""Mixing sources to target weights by weighted sampling without replacement.

Every document draws an exponential key divided by its quality weight; a source's
documents in key order are a weighted random order (Efraimidis and Spirakis).
A source whose target exceeds its size is first taken whole as often as it fits;
the rest of the target is filled in key order by a running sum of sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erfwise.llm.documents import read_documents
from erfwise.session import stored

#: Key ranges a source is cut into, so that no single task sorts a whole source.
RANGES = 4096
#: Sources in code point order weigh this much, repeating.
SOURCE_WEIGHTS = (5, 2, 1)
#: A source is repeated at most this often.
MOST_EPOCHS = 3


def word_count(text: str | Column) -> Column:
    """Words separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS,
                   most: int = MOST_EPOCHS) -> DataFrame:
    """Words each source contributes: ``source, source_size, target``.

    ``sizes`` holds one row per source.  The total of all sizes is shared by
    weight; no source gives more than ``most`` times its size, and what exceeds
    that is shared among the others.  The common level (words per unit of weight)
    follows from the running sums of capped sources in order of their caps.
    One row per source is sorted in one task here, never documents.
    """
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))),
                          ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    earlier = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    later = by_cap.rowsBetween(0, Window.unboundedFollowing)
    everything = by_cap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(earlier), F.lit(0))) \
        / F.sum("weight").over(later)
    return (sizes.withColumn("place", F.row_number().over(by_name))
            .withColumn("weight", weight).withColumn("cap", most * F.col("source_size"))
            .withColumn("full_at", F.col("cap") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level")))
                        .over(everything))
            .select("source", "source_size",
                    F.least(F.col("cap").cast("double"),
                            F.coalesce("level", F.lit(0.0)) * F.col("weight")).alias("target")))


def mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """How many words the mix takes from each document.

    ``docs`` holds ``doc_id, source, size, quality`` (a positive weight).  Returns
    ``doc_id, source, size, source_size, target, taken``, one row per input row.
    The document in which a source reaches its target gives only the missing
    words.  The draw depends on ``seed`` and the row's values alone, so reruns
    agree; equal rows are interchangeable.  Documents without words give none.
    """
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "source", "size"), 11) + 0.5) / 2.0 ** 53
    # exp(-key) for the exponential key -ln(chance) / quality, so high values come first
    drawn = stored(docs.select("doc_id", "source", "size", F.pow(chance, 1 / F.col("quality")).alias("draw"))
                   .withColumn("range", F.floor((1 - F.col("draw")) * RANGES).cast("int")), "mix")
    ranges = drawn.groupBy("source", "range").agg(F.sum("size").alias("words"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")))
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select(F.col("source").alias("of"), F.col("range").alias("at"),
                           F.coalesce(F.sum("words").over(before), F.lit(0)).alias("start"))
    limits = targets.withColumnRenamed("source", "for")
    plan = starts.join(limits, F.col("of").eqNullSafe(F.col("for"))).drop("for")
    within = (Window.partitionBy("source", "range").orderBy(F.desc("draw"), "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    return (drawn.withColumn("ahead", F.coalesce(F.sum("size").over(within), F.lit(0)))
            .join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("at")))
            .withColumn("epochs", epochs)
            .withColumn("left", F.round(F.col("target") - F.col("epochs") * F.col("source_size"))
                        - F.col("start") - F.col("ahead"))
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("epochs") * F.col("size")
                     + F.greatest(F.lit(0), F.least("size", "left"))).cast("long").alias("taken")))


def with_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, source, size, quality`` of documents: good ones are four times likelier
    to be drawn first than bad ones, those without a label lie between."""
    known = (labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("labelled"))
             .agg(F.avg("quality").alias("good")))
    return (docs.select("doc_id", "source", word_count("text").alias("size"))
            .join(known, F.col("doc_id") == F.col("labelled"), "left")
            .select("doc_id", "source", "size",
                    F.pow(F.lit(4.0), F.coalesce("good", F.lit(0.5))).alias("quality")))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents: ``doc_id, size, source_size, target, taken, source``."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return (mix(with_quality(read_documents(spark, folder), labels))
            .select("doc_id", "size", "source_size", "target", "taken", "source"))
