"""Document fingerprints by consistent weighted sampling.

For each of K samples every word of a text draws two gamma variates and a uniform one, fixed by
the word and the sample number alone, and the word with the smallest resulting value is kept
together with its quantised weight.  Two texts keep the same pair with a probability equal to
the generalised Jaccard similarity of their word counts: the sum of the smaller counts over the
sum of the larger ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalgrade.llm.text import blocks, mix, word_hashes
from signalgrade.llm.workers import workers

SAMPLES = 64
#: Larger blocks draw for fewer words twice.
BLOCK = 6 << 20
_TERMS_AT_ONCE = 20_000


def _uniform(bits: np.ndarray) -> np.ndarray:
    """Values between 0 and 1, both excluded, from the low 24 bits."""
    return ((bits & np.uint64(0xFFFFFF)).astype(np.float32) + np.float32(0.5)) * np.float32(2.0 ** -24)


def draw(words: np.ndarray, counts: np.ndarray, samples: int) -> tuple[np.ndarray, np.ndarray]:
    """For each weighted word and sample, the value that is minimised and a 16-bit code of the pair."""
    values = np.empty((len(words), samples), np.float32)
    codes = np.empty((len(words), samples), np.uint16)
    seeds = mix(np.arange(1, samples + 1, dtype=np.uint64))
    for at in range(0, len(words), _TERMS_AT_ONCE):
        part = slice(at, at + _TERMS_AT_ONCE)
        a = mix(words[part, None] + seeds)
        b = mix(a ^ np.uint64(0x9E3779B97F4A7C15))
        r = -np.log(_uniform(a) * _uniform(a >> np.uint64(24)))
        log_c = np.log(-np.log(_uniform(b) * _uniform(b >> np.uint64(24))))
        beta = ((a >> np.uint64(48)).astype(np.float32) + np.float32(0.5)) * np.float32(2.0 ** -16)
        step = np.floor(np.log(counts[part, None]).astype(np.float32) / r + beta)
        values[part] = log_c - r * (step - beta) - r
        codes[part] = ((b >> np.uint64(48)) + step.astype(np.int64).astype(np.uint64) * np.uint64(40503)).astype(np.uint16)
    return values, codes


def signatures(texts: pa.Array, samples: int = SAMPLES) -> np.ndarray:
    """One row of codes per text; texts without words have zeros."""
    out = np.zeros((len(texts), samples), np.uint16)
    hashes, ends = word_hashes(texts)
    rows, words, counts = [], [], []
    for row in np.flatnonzero(np.diff(ends)):
        found, times = np.unique(hashes[ends[row]:ends[row + 1]], return_counts=True)
        rows.append(row)
        words.append(found)
        counts.append(times)
    if rows:
        pairs = np.empty(sum(map(len, words)), [("word", np.uint64), ("count", np.int64)])
        pairs["word"], pairs["count"] = np.concatenate(words), np.concatenate(counts)
        weighted = mix(pairs["word"]) + pairs["count"].astype(np.uint64)
        _, first, where = np.unique(weighted, return_index=True, return_inverse=True)
        values, codes = draw(pairs["word"][first], pairs["count"][first], samples)
        start, each = 0, np.arange(samples)
        for row, found in zip(rows, words):
            own = where[start:start + len(found)]
            out[row] = codes[own[values[own].argmin(0)], each]
            start += len(found)
    return out


def fingerprint(df: DataFrame, text: str | Column, samples: int = SAMPLES) -> Column:
    """Fingerprint of each text: ``samples`` codes of four hex digits.

    Equal texts have equal fingerprints, and so have texts that differ only in word order, white
    space or the case of A-Z.  Null, empty and blank texts share one fingerprint of zeros.
    """
    workers(df)

    @F.arrow_udf("string")
    def sign(texts: pa.Array) -> pa.Array:
        return pa.array([row.byteswap().tobytes().hex() for part in blocks(texts, BLOCK) for row in signatures(part, samples)], pa.string())

    return sign(text)


def likeness(df: DataFrame, a: str | Column, b: str | Column) -> Column:
    """Share of equal codes in two fingerprints of one length, an estimate of the similarity."""
    workers(df)

    @F.arrow_udf("double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([None if x is None or y is None else
                         float((np.frombuffer(bytes.fromhex(x), np.uint16) == np.frombuffer(bytes.fromhex(y), np.uint16)).mean())
                         for x, y in zip(left.to_pylist(), right.to_pylist())], pa.float64())

    return compare(a, b)
