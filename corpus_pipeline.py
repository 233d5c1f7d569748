"""Cleaning a text corpus for training, stage by stage.

Each stage is a function of a session, the documents its predecessor kept and the
folder with the side tables; it returns the documents it keeps, with the same
columns.  The last stage returns how often the mix takes each document.
:func:`run` writes every stage's result as a table and feeds it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erfwise.llm import contamination, language, mixing, secrets, similar
from erfwise.llm.documents import read_documents
from erfwise.session import stored


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents written in a recognised language; texts without a letter or that could
    as well be in another language go.  Learns from the documents' own labels."""
    model = language.train(docs)
    found = language.language_of(spark, model, "text")
    return docs.where((found.lang != language.UNDETERMINED) & ~found.ambiguous)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that five-word shingles link at a similarity of 0.8 or more.
    Documents without words are no copies of each other and stay."""
    return similar.one_of_each(docs, shingle=5, percent=80)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    for benchmark in contamination.benchmark_parts(spark.read.parquet(f"{folder}/benchmark.parquet")):
        docs = docs.where(F.size(contamination.benchmark_matches(spark, benchmark, "text")) == 0)
    return docs


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with the secrets in their texts replaced by a mark."""
    formats = secrets.learn_formats(docs)
    columns = docs.columns
    return (docs.withColumn("text", secrets.without_secrets(spark, formats, "text"))
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
            .select(*columns))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents the mix takes words from, with their number in ``taken``."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return mixing.mix(mixing.with_quality(docs, labels)).where("taken > 0")


STAGES = [
    ("language", known_language),
    ("near copies", without_near_copies),
    ("benchmark passages", without_benchmark),
    ("secrets", without_secrets),
    ("source mix", mixed_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
