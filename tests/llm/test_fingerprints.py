"""Collision rates against the exact generalised Jaccard similarity."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from signalgrade.llm.fingerprints import fingerprint, likeness, signatures


def test_collision_rate_is_the_weighted_similarity():
    rng = random.Random(7)
    words = [f"w{i}" for i in range(60)]
    for _ in range(6):
        a, b = (rng.choices(words, weights=[rng.random() ** 3 for _ in words], k=200) for _ in "ab")
        b = a[:rng.randint(0, 200)] + b
        x, y = Counter(a), Counter(b)
        want = sum((x & y).values()) / sum((x | y).values())
        left, right = signatures(pa.array([" ".join(a), " ".join(b)]), 4000)
        assert abs((left == right).mean() - want) < 0.04


def test_fingerprints_of_odd_texts(spark):
    texts = [None, "", " \n", "One two", "two  ONE", "one two two", "é " * 30000]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    got = [r[0] for r in df.orderBy("id").select(fingerprint(df, "text")).collect()]
    assert got[0] == got[1] == got[2] == "0" * len(got[0]) and got[3] == got[4] != got[5]
    one = spark.createDataFrame([(got[3], got[3], got[5])], "a string, b string, c string")
    same, other = one.select(likeness(one, "a", "b"), likeness(one, "a", "c")).first()
    assert same == 1 and 0.3 < other < 0.95
    assert spark.createDataFrame([], "text string").select(fingerprint(df, F.col("text"))).count() == 0
