"""SimHash groups against a comparison of all pairs, and the code's distance properties."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from signalgrade.llm.simhash import codewords, simhash_groups, simhash_links


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_words_one_bit_apart_share_a_codeword():
    rng = np.random.default_rng(1)
    words = rng.integers(0, 1 << 23, 2000)
    near = codewords(words)
    for bit in range(23):
        other = codewords(words ^ (1 << bit))
        assert (near[:, :1] == other).any(1).all()
        assert (near == other[:, :1]).any(1).all()


def test_links_equal_all_close_pairs(spark):
    rng = random.Random(2)
    prints = {0}
    for _ in range(60):
        base = rng.getrandbits(64)
        for _ in range(6):
            flipped = base
            for b in rng.sample(range(64), rng.randint(0, 4)):
                flipped ^= 1 << b
            prints.add(flipped)
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    df = spark.createDataFrame([(p,) for p in signed], "print long")
    for bits in (0, 2, 3):
        want = {(a, b) for a in signed for b in signed
                if a < b and ((a ^ b) & ((1 << 64) - 1)).bit_count() <= bits}
        assert {tuple(r) for r in simhash_links(df, bits).collect()} == want


def test_groups_follow_links_and_keep_odd_rows(spark):
    rng = random.Random(3)
    words = [f"w{i}é" for i in range(400)]
    long = " ".join(rng.choices(words, k=3000))
    texts = [None, "", " \t\n", "One", "one", "ONE ", "a b", "A\x0bb", long, long + " tail", long.upper(), "x y z"]
    texts += [" ".join(rng.choices(words, k=40)) for _ in range(20)]
    rows = [(100 - i, t, "kept out", i) for i, t in enumerate(texts)] + [(50, "x y z", "", 0), (None, "x y z", "", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, component long")
    got = simhash_groups(df, "doc_id").collect()
    assert len(got) == len(rows)
    prints = {(r[0], fingerprint(r[1])) for r in rows}
    assert {(r.doc_id, int(r.fingerprint, 16)) for r in got} == prints
    group = {p: p for _, p in prints}
    for _ in group:
        for a in group:
            for b in group:
                if (a ^ b).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    for r in got:
        same = [k for k, p in prints if group[p] == group[int(r.fingerprint, 16)] and k is not None]
        assert r.component_id == min(same)


def test_empty_table(spark):
    assert simhash_groups(spark.createDataFrame([], "doc_id long, text string"), "doc_id").count() == 0
