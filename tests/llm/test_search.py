"""Ranked search against scores computed one by one."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from signalgrade.llm import search as module
from signalgrade.llm.search import search

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def plain_search(docs, queries, k):
    counts = [(key, Counter(terms(text))) for key, text in docs]
    n_docs = sum(1 for _, c in counts if c)
    total = sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    wanted = {}
    for item, text in queries:
        wanted.setdefault(item, set()).update(terms(text))
    out = []
    for item, asked in wanted.items():
        found = []
        for key, count in counts:
            relative = 50 + 50 * sum(count.values()) * n_docs // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                        * (1_000_000_000 * count[t] // (1000 * count[t] + 20 * relative)) for t in asked if count[t])
            if score > 0 and key is not None:
                found.append((-score, key))
        out += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(found)[:k], 1)]
    return out


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("documents", [4096, 50])
def test_equals_a_full_scan(spark, monkeypatch, documents):
    monkeypatch.setattr(module, "DOCUMENTS", documents)
    monkeypatch.setattr(module, "TERMS", 12)
    monkeypatch.setattr(module, "_FIRST_READ", 2)
    rng = random.Random(3)
    words = [f"w{int(rng.paretovariate(0.7)) % 300}" for _ in range(3000)] + ["Äpfel", "äpfel", "日本", "W1"]
    docs = [(i, " ,\n".join(rng.choices(words, k=rng.choice([0, 1, 5, 40, 300])))) for i in range(600)]
    docs += [(1000 + i, docs[7][1]) for i in range(80)] + [(3, docs[5][1]), (5000, None), (5001, ""), (None, "w1 w2"), (6000, "w9 " * 20000)]
    queries = [(i, " ".join(rng.choices(words, k=rng.randint(1, 12)))) for i in range(30)]
    queries += [(1, "w4 w4 unknown"), (40, None), (41, "..."), (None, "w5"), (42, docs[7][1])]
    got = search(spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
                 spark.createDataFrame(queries, "item_id long, text string"), k=20)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert rows(got) == sorted(plain_search(docs, queries, 20), key=repr)


def test_many_queries_take_turns(spark, monkeypatch):
    monkeypatch.setattr(module, "QUERY_TERMS", 5)
    docs = [(i, f"a{i % 3} b{i % 5} c") for i in range(40)]
    queries = [(i, f"a{i % 3} b{i % 7}") for i in range(12)]
    got = search(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(queries, "item_id long, text string"), k=3)
    assert rows(got) == sorted(plain_search(docs, queries, 3), key=repr)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", "x")], "doc_id long, text string, item_id string")
    queries = spark.createDataFrame([(1, "a", 2.0)], "item_id long, text string, score double")
    assert search(docs, queries).count() == 1
    assert search(docs.where("false"), queries).count() == 0
    assert search(docs, queries.where("false")).count() == 0
