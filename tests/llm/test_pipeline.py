"""The corpus pipeline as a whole, on a few rows with every kind of oddity."""

from __future__ import annotations

import os
import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer")
def test_decisions_take_effect(spark, tmp_path):
    rng = random.Random(12)
    words = [a + b for a in ("ka", "lo", "mi", "ten", "sur") for b in ("ra", "vel", "dor", "n", "pa", "sti")]
    item, one, two = (" ".join(rng.choices(words, k=30)) for _ in range(3))
    rows = [(1, one), (2, one), (3, f"{two}\n{one}"), (4, f"{item} {two[:50]}"), (5, None), (6, ""), (7, "1 2 3"), (8, "kara lovel")]
    docs = [(i, t, None if i == 8 else "xx", None, len(t or "")) for i, t in rows]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(docs, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: r.decoded for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert got == {1: one, 2: "", 3: two, 8: "kara lovel"}


def test_documents_stay_when_none_has_a_language(spark):
    rows = [(1, "kara lovel"), (2, None), (3, ""), (4, "1 2 3"), (5, "7 é")]
    docs = spark.createDataFrame([(i, t, None) for i, t in rows], "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang for r in corpus_pipeline.language(spark, docs, "").collect()}
    assert got == {1: "und", 5: "und"}


def test_each_text_is_identified_once(spark):
    docs = spark.createDataFrame([(1, "kara lovel", "xx"), (2, "miten", None), (3, "1 2 3", "xx")], "doc_id long, text string, lang string")
    found = corpus_pipeline.language(spark, docs, "")
    assert {r.doc_id: r.lang for r in found.collect()} == {1: "xx", 2: "xx"}
    assert found._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer")
def test_repeated_rows_shared_ids_and_an_empty_table(spark, tmp_path):
    one, two, three = ("kara lovel miten surra padorn stika " * 3, "tendor mivel lopan kasti surdor tenra " * 3, "velka pasur dorlo nmi stiten rakar " * 3)
    docs = [(1, one), (1, one), (2, two), (2, three), (None, "rare words without any id"), (3, one)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    table = spark.createDataFrame([(i, t, "xx", None, len(t)) for i, t in docs], schema)
    kept = corpus_pipeline.near_duplicates(spark, table, "")
    assert sorted(((r.doc_id or 0), r.text) for r in kept.collect()) == [(0, docs[4][1]), (1, one), (2, two), (2, three)]
    table.where("false").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, one)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
