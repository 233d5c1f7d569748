"""Language identification with error-correcting output codes.

Every language gets a codeword of +1/-1 bits.  For each bit a binary classifier
over hashed character trigrams tells the languages with +1 from those with -1:
its weights are the log ratio of the trigram's frequency in the two sets.  A
text's evidence for all bits is decoded by the logistic loss against each
codeword; the language with the least loss wins, and a runner-up close to it
marks the text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erfwise.llm.documents import read_documents

#: Hash values for trigrams; a power of two.
GRAMS = 1 << 14
#: Bytes of a text turned into trigrams at once, to bound memory on very long texts.
CHUNK = 1 << 20
#: Label of texts without any letter.
UNDETERMINED = "und"

#: ASCII letters in lower case, other ASCII as a space, the bytes of other letters as they are.
_LETTERS = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32
                 for b in range(256))


def trigrams(text: str) -> Iterator[np.ndarray]:
    """Hashed byte trigrams of a whole text, in chunks."""
    data = np.frombuffer(b" " + text.encode("utf-8", "replace").translate(_LETTERS) + b" ",
                         np.uint8).astype(np.uint32)
    for at in range(0, len(data) - 2, CHUNK):
        x = data[at:at + CHUNK + 2]
        mixed = (x[:-2] * np.uint32(0x10001) + x[1:-1] * np.uint32(0x101) + x[2:])
        yield (mixed * np.uint32(2654435761)) >> np.uint32(32 - GRAMS.bit_length() + 1)


def codewords(n: int) -> np.ndarray:
    """One +1/-1 codeword for each of ``n`` languages.

    Up to seven languages get every way to split them in two (any two codewords
    then differ in more than half of the bits); more get rows of a Hadamard
    matrix, which differ in half of the bits.
    """
    if n <= 7:
        splits = np.arange(1, 1 << max(n - 1, 0))
        return np.where(splits[None, :] >> np.arange(n)[:, None] & 1, 1, -1)
    size = 1 << n.bit_length()
    both = np.arange(1, n + 1)[:, None] & np.arange(1, size)[None, :]
    ones = sum(both >> b & 1 for b in range(size.bit_length()))
    return np.where(ones % 2, -1, 1)


@dataclass
class LanguageModel:
    """Languages, their codewords and the trigram weights of each bit."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray

    def identify(self, text: str | None) -> tuple[str, float, bool]:
        """Language, confidence (0 to 1) and whether the choice is ambiguous."""
        if text is None or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, False
        evidence = np.zeros(self.weights.shape[1])
        for grams in trigrams(text):
            evidence += self.weights[grams].sum(axis=0, dtype=np.float64)
        # each character takes part in three trigrams
        loss = np.logaddexp(0, -self.codes * evidence / 3).sum(axis=1)
        likely = np.exp(loss.min() - loss)
        best = int(likely.argmax())
        share = float(likely[best] / likely.sum())
        return self.languages[best], share, share < 0.6


def count_trigrams(docs: DataFrame) -> DataFrame:
    """Trigram counts by language: ``lang, gram, n``; each task sends sums only."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                own = sums.setdefault(lang, np.zeros(GRAMS, np.int64))
                for grams in trigrams(text):
                    own += np.bincount(grams, minlength=GRAMS)
        for lang, own in sums.items():
            seen = np.flatnonzero(own)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(seen), pa.string()),
                                              "gram": seen.astype(np.int32), "n": own[seen]})

    rows = docs.where("lang is not null and text is not null").select("lang", "text")
    return (rows.mapInArrow(count, "lang string, gram int, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


def train(docs: DataFrame) -> LanguageModel:
    """Learn from all rows of ``docs`` (``text``, ``lang``) that have both.

    The driver receives one row per language and trigram hash, whatever the
    size of the corpus.
    """
    counts = count_trigrams(docs).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.full((len(languages), GRAMS), 0.5)
    table[np.searchsorted(languages, counts["lang"]), counts["gram"]] += counts["n"]
    table /= table.sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    weights = np.zeros((GRAMS, codes.shape[1]), np.float32)
    for bit, side in enumerate(codes.T):
        weights[:, bit] = np.log(table[side > 0].mean(axis=0) / table[side < 0].mean(axis=0))
    return LanguageModel(languages, codes, weights)


def language_of(spark: SparkSession, model: LanguageModel, text: str | Column) -> Column:
    """Column of structs ``lang, score, ambiguous`` for whole texts."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, ambiguous boolean")
    def identify(texts: pd.Series) -> pd.DataFrame:
        found = [shared.value.identify(t) for t in texts]
        return pd.DataFrame(found, columns=["lang", "score", "ambiguous"])

    return identify(text)


def held_out(doc_id: str | Column) -> Column:
    """Whether a document is kept from learning: a third of them, by id; also those without id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(True))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labels of two thirds of them.

    Returns ``doc_id, held_out, lang_pred, score, ambiguous``, one row per input
    row.  Null texts and texts without a letter are ``und`` with score 0.
    """
    docs = read_documents(spark, folder)
    model = train(docs.where(~held_out("doc_id")))
    found = language_of(spark, model, "text")
    return (docs.select("doc_id", held_out("doc_id").alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"),
                    "found.score", "found.ambiguous"))
