"""Language and quality of texts that were not learned from, and odd rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from signalgrade.llm.language import identify_language, train_language_model
from signalgrade.llm.quality import quality_score, train_quality_model
from signalgrade.llm.queries import document_languages, document_quality


def source():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_held_out_languages(spark):
    truth = spark.read.parquet(f"{source()}/documents.parquet").select("doc_id", "lang")
    held = document_languages(spark, source()).where("held_out").join(truth, "doc_id")
    assert held.where(F.col("lang") == F.col("lang_pred")).count() >= 0.97 * held.count() > 100


def test_more_languages_than_bits_in_a_word(spark):
    rows = [(f"l{i:03}", chr(0x4E00 + i) * 5) for i in range(130)]
    df = spark.createDataFrame(rows, "lang string, text string")
    found = df.select("lang", identify_language(df, train_language_model(df)).alias("found")).collect()
    assert len(found) == 130 and all(r.lang == r.found.lang_pred for r in found)


def test_language_of_odd_texts(spark):
    rows = [("the house and the dog", "en", 1), ("das Haus und der Hund", "de", 2), (None, "en", 3), ("", None, 4), ("12 !?", "de", 5)]
    df = spark.createDataFrame(rows, "text string, lang string, score int")
    found = [tuple(r[0]) for r in df.select(identify_language(df, train_language_model(df))).collect()]
    assert [f[0] for f in found] == ["en", "de", "und", "und", "und"] and all(0 <= f[1] <= 1 for f in found)
    nothing = train_language_model(df.limit(0))
    assert df.select(identify_language(df, nothing)).first()[0] == ("und", 0.0)


def test_held_out_quality(spark):
    labels = spark.read.parquet(f"{source()}/labels.parquet").select("doc_id", "quality")
    held = document_quality(spark, source()).where("held_out").join(labels, "doc_id")
    assert held.where(F.col("quality") == F.col("predicted")).count() >= 0.95 * held.count() > 50


def test_quality_of_odd_texts(spark):
    df = spark.createDataFrame([(1, "plain words here"), (2, "LOUD!!! LOUD!!!"), (3, None), (4, ""), (None, "x")], "doc_id int, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 1), (9, 0), (None, 1), (4, None)], "doc_id int, quality int")
    scores = [r[0] for r in df.select(quality_score(df, train_quality_model(df, labels))).collect()]
    assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)
    assert df.select(quality_score(df, train_quality_model(df, labels.limit(0)))).first()[0] == 0.5
