"""Near-duplicate texts by SimHash, found with Golay-code keys.

A text's 64-bit fingerprint holds, bit by bit, the majority of its shingles' hashes.  Texts
whose fingerprints differ in a few bits are linked, and linked texts form groups.

Candidates come from error-correcting codes instead of bit permutations.  A fingerprint is cut
into three segments of at most 23 bits.  The binary Golay code (23, 12) is perfect: every
23-bit word lies within 3 bits of exactly one codeword, and within 4 bits of at most 6.  Two
words that differ in one bit therefore always share a codeword, the nearest of the one being
within 4 bits of the other.  When two fingerprints differ in 3 bits at most, two of the three
segments differ in at most one bit each, so a join on a pair of codeword numbers finds them.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalgrade.operators.components import connected_components
from signalgrade.llm.workers import workers
from signalgrade.operators.relational import materialize

SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
MAX_BITS = 3
_GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
_VOTES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE = np.arange(8, dtype=np.int64) * 256
_patterns: list[np.ndarray] = []


def fingerprints(texts: pa.Array, words: int) -> pa.Array:
    """SimHash of each text over its shingles of ``words`` words, 0 for texts without words."""
    out = np.zeros(len(texts), np.uint64)
    digest = xxhash.xxh64_intdigest
    for row, text in enumerate(texts):
        parts = (text.as_py() or "").encode("utf-8", "surrogatepass").lower().split()
        if not parts:
            continue
        line = b" ".join(parts)
        stops = list(itertools.accumulate(map(len, parts), lambda end, size: end + 1 + size))
        starts = [0, *(end + 1 for end in stops)]
        spans = zip(starts, stops[min(words, len(parts)) - 1:])
        hashes = np.array([digest(line[i:j], 42) for i, j in spans], np.uint64)
        counts = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE).ravel(), minlength=2048)
        votes = (counts.reshape(8, 256) @ _VOTES).ravel()
        out[row] = np.packbits(votes * 2 > len(hashes), bitorder="little").view(np.uint64)[0]
    return pa.array(out.view(np.int64))


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words modulo the code's generator polynomial."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= ((rest >> bit) & 1) * (_GENERATOR << (bit - 11))
    return rest


def golay_patterns() -> np.ndarray:
    """For each of the 2048 syndromes, the error patterns of at most 4 bits that have it.

    The first is the one of at most 3 bits, which leads to the nearest codeword.  Where there
    is no other, it is repeated, so each row has 6.
    """
    if not _patterns:
        errors = np.array([sum(1 << b for b in bits) for size in range(5)
                           for bits in itertools.combinations(range(23), size)])
        of = _syndrome(errors)
        order = np.argsort(of, kind="stable")
        first = np.searchsorted(of[order], np.arange(2048))
        count = np.bincount(of, minlength=2048)
        take = first[:, None] + np.minimum(np.arange(6), count[:, None] - 1)
        _patterns.append(errors[order][take])
    return _patterns[0]


def codewords(words: np.ndarray) -> np.ndarray:
    """12-bit numbers of the codewords within 4 bits of each 23-bit word, the nearest first."""
    return (words[:, None] ^ golay_patterns()[_syndrome(words)]) >> 11


def _keys(prints: pa.Array) -> pa.Array:
    """Join keys of fingerprints: for each pair of segments, six to probe and six to be found by."""
    bits = prints.to_numpy(zero_copy_only=False).view(np.uint64)
    near = [codewords(((bits >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64))
            for at, width in SEGMENTS]
    ask, offer = [], []
    for pair, (i, j) in enumerate(itertools.combinations(range(len(SEGMENTS)), 2)):
        ask.append((near[i] << 12) + near[j][:, :1] + (pair << 24))
        offer.append((near[i][:, :1] << 12) + near[j] + (pair << 24))
    lists = [pa.FixedSizeListArray.from_arrays(pa.array(np.hstack(k).ravel()), 18).cast(pa.list_(pa.int64()))
             for k in (ask, offer)]
    return pa.StructArray.from_arrays(lists, ["ask", "offer"])


def simhash(text: Column, words: int) -> Column:
    """64-bit SimHash of a text column as a long.

    A-Z counts as a-z, words are split at ASCII white space, and repeated shingles vote each
    time.  A text of fewer words is one shingle; null, empty and blank texts give 0.
    """
    compute = F.arrow_udf(lambda texts: fingerprints(texts, words), "long")
    return compute(text.cast("string"))


def simhash_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a`` < ``b`` of the distinct values of column ``print`` that differ in at most
    ``max_bits`` (0 to 3) bits.

    One fingerprint asks with all nearby codewords of its first segment and the nearest of its
    second, the other offers the reverse, so each emits at most 18 keys instead of 108.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MAX_BITS}")
    workers(prints)
    keys = prints.select("print", F.arrow_udf(_keys, "struct<ask: array<long>, offer: array<long>>")("print").alias("k"))
    ask = keys.select(F.col("print").alias("a"), F.explode(F.array_distinct("k.ask")).alias("key"))
    offer = keys.select(F.col("print").alias("b"), F.explode(F.array_distinct("k.offer")).alias("key"))
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return ask.join(offer, (ask["key"] == offer["key"]) & close).select("a", "b").distinct()


def simhash_groups(df: DataFrame, key: str, text: str = "text", words: int = 3,
                   max_bits: int = MAX_BITS) -> DataFrame:
    """Group of each row of ``df``: its ``key``, ``fingerprint`` (16 hex digits), ``component_id``.

    Rows are linked when their fingerprints differ in at most ``max_bits`` bits, and a group
    holds all rows that links connect; its id is the smallest key in it.  Texts without words,
    nulls included, have fingerprint zero and are linked like any others.  Rows with a null
    key are returned too, but never name a group unless it has no other rows; repeated rows
    stay repeated.  Equal fingerprints are reduced to one before any pair is formed.
    """
    workers(df)
    rows = materialize(df.select(F.col(key).alias("key"), simhash(F.col(text), words).alias("print")))
    firsts = materialize(rows.groupBy("print").agg(F.min("key").alias("first")))
    linked = materialize(connected_components(simhash_links(firsts, max_bits)))
    labelled = firsts.join(linked, firsts["print"] == linked["node"], "left")
    labelled = labelled.select("print", "first", F.coalesce("component", "print").alias("component"))
    lowest = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = labelled.join(lowest, "component").select("print", "component_id")
    return rows.join(groups, "print").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
