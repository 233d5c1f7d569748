"""Toxicity scores from a linear classifier over naive Bayes scaled character n-grams.

A text is the set of its hashed byte n-grams.  Each n-gram has a log-count
ratio: how much likelier toxic texts hold it than others.  A logistic regression
is trained on features scaled by those ratios, so n-grams that tell nothing weigh
nothing, however many of them a long text holds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erfwise.llm.documents import read_documents

#: Hash values for n-grams; a power of two.
FEATURES = 1 << 18
#: n-gram lengths in bytes.
LENGTHS = (4, 6)
#: Labelled texts of each class to learn from at most, chosen by a hash of their id.
SAMPLE_PER_CLASS = 4000
#: Parts in which the driver reads the features of the chosen texts, one after the other.
PARTS_READ = 16
#: n-grams whose log-count ratio is smaller carry no weight.
LEAST_RATIO = 1.0
#: So do n-grams that fewer of the labelled texts hold.
LEAST_TEXTS = 10
#: Bytes of a text hashed at once, to bound memory on very long texts.
CHUNK = 1 << 20

_SPACED = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalnum() else 32
                for b in range(256))


def features(text: str | None) -> np.ndarray:
    """Sorted distinct feature numbers of a whole text; none for null."""
    if not text:
        return np.zeros(0, np.int32)
    data = np.frombuffer(b" " + text.encode("utf-8", "replace").translate(_SPACED) + b" ", np.uint8)
    seen = np.zeros(FEATURES, bool)
    for at in range(0, len(data), CHUNK):
        part = data[at:at + CHUNK + max(LENGTHS) - 1].astype(np.uint64)
        for n in LENGTHS:
            if len(part) >= n:
                packed = np.zeros(len(part) - n + 1, np.uint64)
                for i in range(n):
                    packed = packed << np.uint64(8) | part[i:i + len(packed)]
                packed = (packed + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
                seen[packed >> np.uint64(64 - FEATURES.bit_length() + 1)] = True
    return np.flatnonzero(seen).astype(np.int32)


@dataclass
class ToxicityModel:
    """Weight of each feature, and the intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic."""
        z = self.intercept + float(self.weights[features(text)].sum(dtype=np.float64))
        return float(1 / (1 + np.exp(-np.clip(z, -500, 500))))


def fit(samples: list[np.ndarray], toxic: np.ndarray, steps: int = 150,
        ridge: float = 30.0) -> ToxicityModel:
    """Fit ratios and regression to feature sets and their 0/1 labels.

    With one class only, every text gets that class's score; with no samples, 0.
    """
    if not len(toxic) or toxic.min() == toxic.max():
        return ToxicityModel(np.zeros(FEATURES), 20.0 if len(toxic) and toxic[0] else -20.0)
    counts = np.zeros((2, FEATURES), np.int32)
    for own, label in zip(samples, toxic):
        counts[label, own] += 1
    share = [(counts[label] + 1) / ((toxic == label).sum() + 2) for label in (0, 1)]
    ratio = np.log(share[1] / share[0])
    ratio[(np.abs(ratio) < LEAST_RATIO) | (counts[0] + counts[1] < LEAST_TEXTS)] = 0
    samples = [own[ratio[own] != 0] for own in samples]
    column = np.concatenate(samples)
    row = np.repeat(np.arange(len(samples), dtype=np.int32), [len(own) for own in samples])
    value = ratio[column]
    balance = np.where(toxic == 1, 0.5 / (toxic == 1).mean(), 0.5 / (toxic == 0).mean())
    weight, bias = np.zeros(FEATURES), 0.0
    first, second, first_b, second_b = np.zeros(FEATURES), np.zeros(FEATURES), 0.0, 0.0
    for step in range(1, steps + 1):  # Adam
        z = bias + np.bincount(row, value * weight[column], minlength=len(toxic))
        miss = balance * (1 / (1 + np.exp(-np.clip(z, -50, 50))) - toxic) / len(toxic)
        slope = np.bincount(column, value * miss[row], minlength=FEATURES) \
            + ridge * weight / len(toxic)
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        first_b, second_b = 0.9 * first_b + 0.1 * miss.sum(), 0.99 * second_b + 0.01 * miss.sum() ** 2
        keep, keep2 = 1 - 0.9 ** step, 1 - 0.99 ** step
        weight -= 0.03 * (first / keep) / (np.sqrt(second / keep2) + 1e-8)
        bias -= 0.03 * (first_b / keep) / (np.sqrt(second_b / keep2) + 1e-8)
    return ToxicityModel(ratio * weight, bias)


def train(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Learn from at most ``per_class`` labelled documents of each class.

    ``labels`` holds ``doc_id, toxic``; a document labelled more than once is
    toxic if any of its labels says so.  Rows with a null id or label teach nothing.
    """
    @F.pandas_udf("binary")
    def feature_sets(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t).tobytes() for t in texts], dtype=object)

    known = (labels.where("doc_id is not null and toxic in (0, 1)")
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    chosen = None
    for label in (0, 1):
        part = (known.where(F.col("toxic") == label)
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class))
        chosen = part if chosen is None else chosen.unionByName(part)
    # at most twice per_class pairs of numbers: bounded, so safe to broadcast
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "toxic", feature_sets("text").alias("features"))
            # few parts in a fixed order, however many tasks read the corpus
            .repartition(PARTS_READ, "doc_id").sortWithinPartitions("doc_id", "features"))
    samples, toxic = [], []
    for row in rows.toLocalIterator():  # one partition at a time, to spare the driver's memory
        samples.append(np.frombuffer(row["features"], np.int32))
        toxic.append(row["toxic"])
    return fit(samples, np.array(toxic, np.int64))


def toxicity_of(spark: SparkSession, model: ToxicityModel, text: str | Column) -> Column:
    """Column with the toxicity score of whole texts."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return score(text)


def held_out(doc_id: str) -> Column:
    """Whether a document is kept from learning: a fifth of them, by id; also those without id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(True))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them.

    Returns ``doc_id, held_out, score, predicted``, one row per input row.  Null
    and empty texts get the score of a text without any n-gram.
    """
    docs = read_documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = train(docs, labels.where(~held_out("doc_id")))
    return (docs.select("doc_id", held_out("doc_id").alias("held_out"),
                        toxicity_of(spark, model, "text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
