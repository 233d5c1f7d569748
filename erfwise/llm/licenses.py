"""Recognising licence files by a digest of their canonical text.

Licence texts differ in case, line breaks, punctuation, spelling and the name of
the copyright holder.  All of that is normalised away; documents whose whole
canonical text has the digest of a known licence are that licence.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Lines that name a copyright holder or reserve rights, as opposed to lines about the notice.
_HOLDER_LINE = (r"(?m)^[^\p{L}\p{N}\n©(]*(?:copyright(?![\p{L}\"”]|\s+(?:notice|holder|owner|licen[sc]e"
                r"|(?:laws?|and|on)\b)|\s*$)|\(c\)|©|all rights reserved)[^\n]*$")
#: The same where ``(c)`` can be a list item: only a year or the word makes it a holder's line.
_HOLDER_LINE_BY_LISTS = _HOLDER_LINE.replace(r"\(c\)", r"\(c\)(?=\s*(?:copyright|[\[<{]?(?:\d|year|yyyy)))")
#: Spellings that mean the same in a licence: British, then American.
EQUIVALENT = {"licence": "license", "acknowledgement": "acknowledgment", "analogue": "analog",
              "authoris": "authoriz", "favour": "favor", "fulfil ": "fulfill ", "judgement": "judgment",
              "organis": "organiz", "recognis": "recogniz", "sub license": "sublicense",
              "non infringement": "noninfringement", "per cent": "percent"}


def canonical(text: str | Column) -> Column:
    """Canonical form of whole texts: null for null, empty if nothing is left."""
    out = F.lower(text)
    out = F.when(F.contains(out, F.lit("(b)")), F.regexp_replace(out, _HOLDER_LINE_BY_LISTS, " ")) \
        .otherwise(F.regexp_replace(out, _HOLDER_LINE, " "))
    out = F.trim(F.regexp_replace(out, r"[^\p{L}\p{N}]+", " "))
    for spelling, same in EQUIVALENT.items():
        out = F.replace(out, F.lit(spelling), F.lit(same))
    return out


def known_licenses(spark: SparkSession) -> DataFrame:
    """Texts of common licences, ``license_id, text``, from the files in this package."""
    files = sorted((Path(__file__).parent / "license_texts").glob("*.txt"))
    return spark.createDataFrame([(f.stem, f.read_text("utf-8")) for f in files],
                                 "license_id string, text string")


def document_licenses(docs: DataFrame, licenses: DataFrame) -> DataFrame:
    """``doc_id, license_id``, one row per document; null if its text is no known licence.

    Of licences with the same canonical text the first by id is named.  Texts with
    nothing left (null, empty, only a copyright line) are no licence.
    """
    known = (licenses.select("license_id", canonical("text").alias("canonical"))
             .where("canonical <> ''")
             .groupBy(F.sha2("canonical", 256).alias("known_digest")).agg(F.min("license_id").alias("license_id")))
    return (docs.select("doc_id", F.sha2(canonical("text"), 256).alias("digest"))
            .join(known, F.col("digest") == F.col("known_digest"), "left")
            .select("doc_id", "license_id"))
