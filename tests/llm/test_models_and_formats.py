"""Held-out accuracy of the text classifiers, and exact outputs of formatting and licence lookup."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from erfwise.llm import language, licenses, preferences, toxicity


def test_language_of_held_out_documents(spark, small_tables):
    folder = os.path.join(os.path.dirname(small_tables), "sf0.01")
    labels = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, folder).join(labels, "doc_id").where("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in found) > 0.97 * len(found)
    assert all(0 <= r.score <= 1 for r in found)


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([("der hund und die katze", "de"), ("the dog and the cat", "en"),
                                  (None, "en"), ("12 !", None)], "text string, lang string")
    model = language.train(docs)
    assert [model.identify(t)[0] for t in (None, "", "12 ²!", "the cat", "und die")] == \
        ["und", "und", "und", "en", "de"]
    assert language.train(docs.limit(0)).identify("the cat")[0] == "und"
    codes = language.codewords(9)
    assert min((a != b).sum() for i, a in enumerate(codes) for b in codes[:i]) >= codes.shape[1] // 2


def test_toxicity_of_held_out_documents(spark, small_tables):
    folder = os.path.join(os.path.dirname(small_tables), "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = toxicity.document_toxicity(spark, folder).join(labels, "doc_id").where("held_out").collect()
    toxic = [r.predicted for r in found if r.toxic == 1]
    clean = [r.predicted for r in found if r.toxic == 0]
    assert sum(toxic) > 0.75 * len(toxic) and sum(clean) < 0.02 * len(clean)


def test_common_turns_become_the_prompt(spark):
    # invented turns, made up for this test
    schema = "conv_id long, turn long, role string, text string"
    start = [(1, 0, "user", "hi <|end|>"), (1, 0, "user", "hi <|end|>"), (1, 1, "assistant", None)]
    chosen = start + [(1, 2, "user", "and?"), (1, 3, "assistant", "yes"), (2, None, "user", "same"),
                      (None, 0, "user", "lost"), (3, 0, "user", "alone")]
    rejected = start + [(1, 2, "user", "and?"), (1, 3, "assistant", "no"), (2, None, "user", "same")]
    found = {r.conv_id: r for r in preferences.preference_rows(
        spark.createDataFrame(chosen, schema), spark.createDataFrame(rejected, schema)).collect()}
    assert set(found) == {1, 2, 3}
    assert found[1].n_prompt_turns == 3
    assert found[1].prompt == ("<|user|>\nhi < |end|><|end|>\n<|assistant|>\n<|end|>\n<|user|>\nand?<|end|>\n")
    assert [tuple(p) for p in found[1].chosen] == [("<|assistant|>\n", False), ("yes<|end|>\n", True)]
    assert [tuple(p) for p in found[1].rejected] == [("<|assistant|>\n", False), ("no<|end|>\n", True)]
    assert found[2].chosen == found[2].rejected == []
    assert found[3].n_prompt_turns == 0 and found[3].rejected == []


def test_licences_are_recognised_in_other_dress(spark):
    known = licenses.known_licenses(spark)
    texts = {r.license_id: r.text for r in known.collect()}
    mit = texts["MIT"].replace("<year> <copyright holders>", "1999 Ann Example")
    rows = [(1, mit.upper()), (2, mit.replace(". ", ".\n   ").replace("License", "Licence")), (3, mit + " not"),
            (4, None), (5, ""), (6, texts["ISC"]), (None, "Copyright 2020 X")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("license_id", F.lit("other"))
    found = {r.doc_id: r.license_id for r in licenses.document_licenses(docs, known).collect()}
    assert found == {1: "MIT", 2: "MIT", 3: None, 4: None, 5: None, 6: "ISC", None: None}


def test_long_licences_are_recognised_and_list_items_count(spark):
    known = licenses.known_licenses(spark)
    texts = {r.license_id: r.text for r in known.collect()}
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1",
            "MPL-2.0"} < set(texts)
    names = sorted(texts)
    apache = texts["Apache-2.0"]
    item = next(line for line in apache.splitlines() if line.strip().startswith("(c) You must"))
    rows = [(i, texts[name].upper().replace("\n", "  \r\n ")) for i, name in enumerate(names)]
    rows += [(100, apache.replace(item, "")), (101, apache.replace("\n      (c) You must", " (c) You must")),
             (102, "(c) 2020 Ann Example\n" + apache)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.license_id for r in licenses.document_licenses(docs, known).collect()}
    assert found == dict(enumerate(names)) | {100: None, 101: "Apache-2.0", 102: "Apache-2.0"}
