"""Near-line search against a plain edit distance over all pairs, and line removal."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from signalgrade.llm.lines import near_line_links, remove_repeated_lines, within_edits


def edited(rng, line, n):
    chars = list(line)
    for _ in range(n):
        at = rng.randrange(len(chars) + 1)
        kind = rng.choice("idr")
        if kind == "i" or at == len(chars):
            chars.insert(at, rng.choice("abcé 7"))
        elif kind == "d":
            del chars[at]
        else:
            chars[at] = rng.choice("xyzñ")
    return "".join(chars)


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_within_edits_equals_levenshtein(spark, edits):
    rng = random.Random(edits)
    words = ["", "a", "ab", "ba", "abcabcabc", "é" * 5, "x" * 40, "ab" * 50, "abcdé" * 13]
    pairs = [(a, edited(rng, a, rng.randint(0, 5))) for a in words * 12] + [(None, "a"), ("a", None)]
    df = spark.createDataFrame(pairs, "a string, b string")
    got = df.select("a", "b", within_edits(F.col("a"), F.col("b"), edits).alias("got"),
                    (F.levenshtein("a", "b") <= edits).alias("want")).collect()
    assert [r for r in got if r.got != r.want] == []


@pytest.mark.parametrize("edits", [1, 2])
def test_links_equal_all_close_pairs(spark, edits):
    rng = random.Random(10 + edits)
    lines = set()
    for _ in range(25):
        base = "".join(rng.choices("abcde é", k=rng.randint(12, 60)))
        lines |= {edited(rng, base, rng.randint(0, 4)) for _ in range(8)}
    lines = sorted(x for x in lines if len(x) >= 10)
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "doc_id int, text string")
    ids = {r.h: r.text for r in df.select("text", F.xxhash64("text").alias("h")).collect()}
    links = near_line_links(df, edits=edits, min_chars=10)
    got = {frozenset((ids[r.a], ids[r.b])) for r in links.collect()}
    other = df.select(F.col("text").alias("other"))
    close = df.join(other, (F.col("text") < F.col("other")) & (F.levenshtein("text", "other") <= edits))
    want = {frozenset((r.text, r.other)) for r in close.collect()}
    assert got and got <= want and groups(got) == groups(want)


def groups(links):
    """Sets of lines that links connect, by a plain merge."""
    found = {}
    for a, b in links:
        joined = found.get(a, {a}) | found.get(b, {b})
        found |= dict.fromkeys(joined, joined)
    return {frozenset(g) for g in found.values()}


def test_texts_that_share_a_key_lose_their_own_repeats_only(spark):
    rows = [(1, "first\nrepeated line"), (2, "other\nrepeated line"), (2, "another\nkept by the second"), (3, "twice\nthe same"), (3, "twice\nthe same")]
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id int, text string"))
    assert sorted((r.doc_id, r.text, r.removed_lines) for r in got.collect()) == [
        (1, rows[0][1], []), (2, "another\nkept by the second", []), (2, "other", [1]), (3, rows[3][1], []), (3, rows[3][1], [])]


def test_first_line_of_a_class_stays(spark):
    long = "This line says something worth reading, number 1."
    rows = [(3, f"short\n{long}\nshort"), (1, f"{long[:-2]}2.\nown words of the first document, quite long"),
            (2, None), (4, ""), (5, f"{long}\n{long}"), (None, long), (6, "short\n\n \n\n \nshore"), (7, long.replace("number", "page"))]
    df = spark.createDataFrame(rows, "doc_id int, text string").withColumn("at", F.lit("x")).withColumn("id", F.lit(1))
    got = {r.doc_id: r for r in remove_repeated_lines(df).collect()}
    assert len(got) == len(rows) and set(df.columns) < set(got[1].asDict())
    assert {k: r.text for k, r in got.items()} == {
        1: rows[1][1], 2: None, 3: "short", 4: "", 5: "", None: long, 6: "\n \n\n \nshore", 7: rows[7][1]}
    assert got[3].removed_lines == [1, 2] and got[5].removed_lines == [0, 1] and got[2].n_lines == 0


def test_empty_table(spark):
    assert remove_repeated_lines(spark.createDataFrame([], "doc_id int, text string")).count() == 0
