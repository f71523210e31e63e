"""Licence statements: phrases against a plain search, and overlaps against a plain resolution."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from signalgrade.llm.licenses import PHRASES, Signature, license_spans, normalised, phrase_places, signatures, word_count

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def test_phrases_equal_a_plain_search(spark):
    rng = random.Random(4)
    parts = ["GNU", "General", "general", "Public", "License", "license", "Apache", "CC", "by", "BY", "MIT", "x", "é", "mit", "İ", "3"]
    texts = ["".join(w + rng.choice([" ", "-", ", ", "\n", "\x00", " " if w == "é" else " "]) for w in rng.choices(parts, k=rng.randint(0, 30)))
             for _ in range(800)] + [None, "", " . ", "cc by " * 20000, "apache license"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select("text", normalised(F.col("text")).alias("words"))
    for row in df.select("text", word_count(F.col("words")).alias("n"), phrase_places(F.col("words")).alias("places")).collect():
        words = words_of(row.text)
        want = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                if words[i:i + len(phrase.split())] == phrase.split()]
        assert row.n == len(words)
        assert [tuple(p) for p in row.places] == want


def plain_spans(text, rules):
    """All matches; without those inside a longer or earlier one, then without those that a higher rule overlaps."""
    line = " " + " ".join(words_of(text)) + " "
    found = sorted({(line[:m.start()].count(" ") - 1, -(line[:m.end()].count(" ") - 1), rank) for rank, rule in enumerate(rules) if rule.keyword in line
                    for m in re.finditer(f"(?<= )(?:{rule.pattern})(?= )", line)})
    found = [(a, -b, r) for a, b, r in found]
    outer = [d for i, d in enumerate(found) if not any(e[0] <= d[0] and e[1] >= d[1] for e in found[:i])]
    return [d for d in outer if not any(e[2] < d[2] and e[0] <= d[1] and d[0] <= e[1] for e in outer)]


def test_overlaps_equal_a_plain_resolution(spark):
    rules = [Signature("ab", "a", "a b", 1.0), Signature("bc", "b", "b c( d)?", 0.9), Signature("abcd", "c", "a b c d", 0.8),
             Signature("cd", "c", "c d", 0.7), Signature("d", "d", "d", 0.5), Signature("none", "zz", "a", 0.5)]
    rng = random.Random(5)
    texts = [" ".join(rng.choices("abcde", k=rng.randint(0, 25))) for _ in range(500)] + [None, "", "d " * 3000]
    df = spark.createDataFrame([(t,) for t in texts], "text string").select("text", normalised(F.col("text")).alias("words"))
    for row in df.select("text", license_spans(F.col("words"), rules).alias("spans")).collect():
        assert [(s.first, s.last, s.rank) for s in row.spans] == plain_spans(row.text, rules), row.text


def test_known_statements(spark):
    cases = {
        "Licensed under the Apache License, Version 2.0 (the \"License\")": {"apache-2.0"},
        "// SPDX-License-Identifier: GPL-2.0-only": {"gpl-2.0-only"},
        "under the terms of the GNU Lesser General Public\nLicense, version 2.1": {"lgpl-2.1"},
        "GNU General Public License": {"gpl"},
        "Released under the MIT License.": {"mit"},
        "This work is licensed under CC BY-NC-SA 4.0.": {"cc-by-nc-sa-4.0"},
        "https://creativecommons.org/licenses/by/3.0/": {"cc-by-3.0"},
        "Creative Commons Attribution-ShareAlike 4.0 International": {"cc-by-sa-4.0"},
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files": {"mit"},
        "dual licensed: MIT License or Apache License 2.0": {"mit", "apache-2.0"},
        "The summit licensees met the public in an open library.": set(), "Boost your Apache helicopter's general license": set()}
    df = spark.createDataFrame([(t,) for t in cases], "text string").select("text", normalised(F.col("text")).alias("words"))
    for row in df.select("text", license_spans(F.col("words")).alias("spans")).collect():
        assert {s.label for s in row.spans} == cases[row.text], row.text


def test_signatures_can_match_and_are_bounded():
    rules = signatures()
    assert len(rules) > 200
    for rule in rules:
        assert not re.search(r"(?<!\\)[*+]", rule.pattern), rule
        assert re.sub(r"\{\d+,(\d+)\}", "", rule.pattern).count(" ") + sum(int(n) // 2 for n in re.findall(r"\{\d+,(\d+)\}", rule.pattern)) < 96
