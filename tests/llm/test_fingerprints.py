"""Fingerprints against sets of shingles in plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from erfwise.llm import fingerprints

DOCS = "doc_id long, text string, next string, part int, place string"


def _texts() -> list:
    """Made-up texts: copies, near copies, scripts without spaces, characters beyond 16 bits, short and very long."""
    draw = random.Random(2)
    words = ["".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 9))) for _ in range(900)]
    texts = [" ".join(draw.choices(words, k=n)) for n in (3, 9, 40, 40, 200, 200, 900)]
    return texts + [texts[4], texts[4], texts[4][:900] + " changed", None, "", "", "a", "abcd", "abcdefghi", "\n \t",
                    "漢字仮名交じり文の長い例文です。" * 3, "😀😃😄" * 9 + "z", " ".join(draw.choices(words, k=30_000))]


def _shingles(text: str) -> set:
    return {text[i:i + 9] for i in range(max(len(text) - 8, 1))} if text else set()


def _alike(a: str, b: str) -> float:
    a, b = _shingles(a), _shingles(b)
    return len(a & b) / len(a | b) if a | b else 1.0


@pytest.mark.parametrize("order", [1, 7])
def test_edited_texts_and_likeness(spark, tmp_path, order):
    texts = [t or "" for t in _texts()]
    ids = [i * order - 5 for i in range(len(texts))]
    rows = list(zip(ids, _texts(), ["x"] * len(ids), [1] * len(ids), ["y"] * len(ids)))
    random.Random(1).shuffle(rows)
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in fingerprints.document_fingerprints(spark, str(tmp_path)).collect()}
    assert sorted(found) == ids
    for k, (i, text) in enumerate(zip(ids, texts)):
        after, row, cut = texts[(k + 1) % len(texts)], found[i], len(text) // 4
        edited = text[:len(text) - cut] + after[:cut]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        for near, other in ((row.near_edited, edited), (row.near_next, after)):
            small = len(_shingles(text) | _shingles(other)) <= fingerprints.SIZE
            assert near == pytest.approx(_alike(text, other), abs=1e-9 if small else 0.25)
        assert (row.fingerprint == row.edited_fingerprint) == (_shingles(text) == _shingles(edited))
    assert len({found[ids[k]].fingerprint for k in (4, 7, 8)}) == 1


def test_one_document_and_none(spark):
    one = spark.createDataFrame([(None, "abcd" * 9)], "doc_id long, text string")
    assert [r.n_chars for r in fingerprints.edited_fingerprints(one).collect()] == [36]
    assert fingerprints.edited_fingerprints(one.where("false")).collect() == []


def test_repeated_ids_keep_their_rows(spark):
    rows = spark.createDataFrame([(i % 3, f"text number {i // 2}") for i in range(40)], "doc_id int, text string")
    assert fingerprints.edited_fingerprints(rows).count() == 40


def test_parts_merge_into_the_whole(spark):
    text = _texts()[6]
    parts = [text[i:i + 508] for i in range(0, len(text), 500)]
    df = spark.createDataFrame([("a", p) for p in parts] + [("b", text), ("none", None)], "whole string, text string")
    found = {r.whole: list(r.fingerprint) for r in fingerprints.merged_by(
        df.withColumn("fingerprint", fingerprints.fingerprint(F.col("text"))), "whole").collect()}
    assert found.keys() == {"a", "b"} and found["a"] == found["b"]


def test_containment_and_number_of_shingles(spark):
    text = _texts()[-1]
    part = text[:len(text) // 2]
    row = spark.createDataFrame([(part, text, "short text", "")], "part string, all string, short string, none string") \
        .select(*(fingerprints.fingerprint(F.col(c)).alias(c) for c in ("part", "all", "short", "none"))) \
        .select(fingerprints.containment(F.col("part"), F.col("all")).alias("within"),
                fingerprints.containment(F.col("all"), F.col("part")).alias("half"),
                fingerprints.containment(F.col("none"), F.col("all")).alias("nothing"),
                fingerprints.distinct_shingles(F.col("all")).alias("n"),
                fingerprints.distinct_shingles(F.col("short")).alias("few")).first()
    assert (row.within, row.nothing, row.few) == (1, 1, 2)
    assert row.half == pytest.approx(len(_shingles(part)) / len(_shingles(text)), abs=0.25)
    assert row.n == pytest.approx(len(_shingles(text)), rel=0.5)


def test_no_python_on_the_data(spark, small_tables):
    plan = fingerprints.document_fingerprints(spark, small_tables)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
