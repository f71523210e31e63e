"""Scores against a plain reading of the same model, word by word."""

from __future__ import annotations

import math
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from signalgrade.llm import language_model
from signalgrade.llm.language_model import score_texts


def test_scores_equal_a_word_by_word_model(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BUCKET_BYTES", 5_000)
    rng = random.Random(9)
    words = ["the", "of", "And", "é", *(f"w{i}" for i in range(3000))]
    texts = [" ".join(rng.choices(words, weights=[400, 300, 200, 100] + [1] * 3000, k=rng.randint(0, 60))) for _ in range(300)]
    texts += [None, "", " \n", "unseen words only", "the " * 3000, texts[0]]
    rows = [(i if i else None, t, i % 3 > 0, "x") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id int, text string, train boolean, score string")
    split = [["<s>", *(t or "").lower().split(), "</s>"] for t in texts]
    learned = [t for t, row in zip(split, rows) if row[2]]
    single = Counter(w for t in learned for w in t[1:])
    total, types = single.total(), len(single)
    pairs = Counter(p for t in learned for p in zip(t, t[1:]))
    follow = Counter(w for t in learned for w in t[:-1])
    kept = Counter()
    for (a, _), n in pairs.items():
        kept[a] += n - 0.75
    got = {r.doc_id: r for r in score_texts(df, F.col("train")).collect()}
    assert len(got) == len(texts)
    for (key, *_), t in zip(rows, split):
        base = [(single[w] + 1) / (total + types + 1) for w in t[1:]]
        full = [max(pairs[a, b] - 0.75, 0) / follow[a] + (1 - kept[a] / follow[a]) * p if a in follow else p
                for a, b, p in zip(t, t[1:], base)]
        r = got[key]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t) - 1, sum(single[w] > 0 for w in t[1:]), total)
        assert r.base_score == pytest.approx(sum(map(math.log10, base)))
        assert r.score == pytest.approx(sum(map(math.log10, full)))


def test_texts_travel_compressed():
    rng = random.Random(4)
    texts = [None, "", *(" ".join(rng.choices(["amber", "lantern", "river", "é"], k=400)) for _ in range(60))]
    batch = pa.record_batch({"key": range(62), "text": texts, "learn": [True] * 62, "bucket": [i % 3 for i in range(62)]})
    packed = pa.Table.from_batches(language_model._pack_texts(iter([batch, batch])))
    assert sorted(packed["bucket"].to_pylist()) == [0, 0, 1, 1, 2, 2]
    assert packed.nbytes < batch.nbytes
    back = language_model._unpack_texts(packed).sort_by("key").to_pylist()
    assert back == [row for row in batch.to_pylist() for _ in range(2)]


def test_rare_words_are_histories(spark):
    common = " ".join(["the"] * 5000)
    df = spark.createDataFrame([(1, common, True), (2, "amber lantern", True), (3, "amber lantern", False), (4, "lantern amber", False)],
                               "doc_id int, text string, train boolean")
    got = {r.doc_id: r for r in score_texts(df, F.col("train")).collect()}
    assert got[3].base_score == pytest.approx(got[4].base_score)
    assert got[3].score > got[4].score + 1


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([(1, "a b")], "doc_id int, text string")
    row = score_texts(df, F.lit(False)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score) == (3, 0, 0, 0.0, 0.0)
    assert score_texts(df.limit(0), F.lit(True)).count() == 0
