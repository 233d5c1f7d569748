"""Every stage of the corpus pipeline on odd rows, empty tables and clashing column names."""

from __future__ import annotations

import pytest

import corpus_pipeline

#: Made-up documents: copies, null, empty and very long texts, a row given twice.
TEXT = " ".join(f"the people of this town say that number {i} is a good house to live in" for i in range(12))
ROWS = [(1, TEXT, "en", "a"), (2, TEXT + " today", "en", "a"), (3, None, None, None), (4, "", "en", "b"),
        (5, "la maison est grande et les enfants sont dans le jardin avec nous " * 3, "fr", "b"),
        (6, "some other words stand here alone " * 4000, "en", "c"), (6, "some other words stand here alone " * 4000, "en", "c"),
        (7, " \n ", "en", None)]
DDL = ("doc_id long, text string, lang string, source string, n_chars long, kept_id string, kept_key int, taken_by int, "
       "key string, row int")


@pytest.mark.parametrize("empty", [False, True])
@pytest.mark.parametrize("stage", range(5))
def test_stage_keeps_columns_and_clean_rows(spark, tmp_path, stage, empty):
    rows = [(i, t, lang, source, len(t or ""), f"own {i}", i, 0, "k", 9) for i, t, lang, source in ROWS]
    docs = spark.createDataFrame([] if empty else rows, DDL)
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "nobody wrote these words in any of the documents above")],
                          "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    name, run = corpus_pipeline.STAGES[stage]
    found = run(spark, docs, str(tmp_path))
    assert set(docs.columns) <= set(found.columns) or name == "source mix"
    kept = found.collect()
    assert not kept if empty else kept
    if name != "source mix":
        assert all(r.kept_id == f"own {r.doc_id}" and r.kept_key == r.doc_id for r in kept)
    if name == "near copies" and not empty:
        assert sorted(r.doc_id for r in kept) == [1, 3, 4, 5, 6, 7]
