"""Fill-in-the-middle arrangements against a plain reading of the rules, and round trips."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from signalgrade.llm.infill import fill_in_middle, restore_text


def plain_arrangement(key, text):
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_a_plain_arrangement_and_restores(spark):
    rng = random.Random(8)
    parts = ["word", " ", "  ", "\n", "\t", "é", "日本", "😀", " ", "<", "<P", "P>", "S>", "<M", ">", "\x0b", "\x1c"]
    docs = [(i, "".join(rng.choices(parts, k=rng.randint(0, 30)))) for i in range(2000)]
    docs += [(i, "a <P> b") for i in range(9000, 9010)] + [(i, None) for i in range(9100, 9104)] + [(i, "") for i in range(9200, 9204)]
    docs += [(i, "long text " * 30000) for i in range(9300, 9310)] + [(None, "no key at all"), (5, "same key"), (5, "same key"), (9400, "   ")]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    got = df.select("doc_id", "text", fill_in_middle(df, "doc_id").alias("p"))
    got = got.select("*", restore_text(df, F.col("p.output"), F.col("p.form")).alias("r")).collect()
    assert len(got) == len(docs) and {"plain", "psm", "spm"} == {r.p.form for r in got}
    for row in got:
        assert (row.p.n, row.p.form, row.p.prefix_chars, row.p.middle_chars, row.p.output) == plain_arrangement(row.doc_id, row.text)
        assert row.r.text == (row.text or "")
        assert row.p.sha256 == hashlib.sha256(row.p.output.encode()).hexdigest()
        assert row.r.sha256 == hashlib.sha256(row.r.text.encode()).hexdigest()


def test_other_marks_and_an_empty_table(spark):
    df = spark.createDataFrame([("a", "one two three <P> four")], "id string, text string")
    marks = ("[pre]", "[mid]", "[suf]")
    row = df.select(fill_in_middle(df, "id", rate=100, suffix_first=0, marks=marks).alias("p")).first().p
    assert row.form == "psm" and row.output.startswith("[pre]")
    assert df.where("false").select(fill_in_middle(df, "id")).count() == 0
    for bad in (("<P>", "", "<S>"), ("<P>", "<P>x", "<S>"), ("ab", "bc", "xx"), ("<P>", "<P>", "<S>")):
        with pytest.raises(ValueError):
            fill_in_middle(df, "id", marks=bad)
