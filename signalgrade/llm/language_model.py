"""Log-probabilities of texts under a smoothed model of word pairs, read by a backoff automaton.

A word's probability after the word before it is the pair's discounted share of that word's
occurrences; what the discounts free goes to the single-word probability.  Every pair of the
training texts counts, however rare, so the model grows with the corpus.

The model is an automaton with a state for each word that can come before another, and a root.  An
arc for each pair seen in training leads to the state of its second word.  Where a state has no arc
for the next word, its failure arc leads to the root at the price of its backoff weight, and the
root has an arc for every word.  Each bucket of texts gets the part that its own texts can reach.

Neither pairs nor words fit one machine, so none are broadcast.  Texts are dealt into buckets, and
travel there compressed.
Each bucket sends its distinct keys (hashes of pairs and words) in sorted order, cut by ranges
of the key; each range adds up what all buckets sent, and answers each of them with totals in
the order of its keys, so the keys themselves never travel back.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalgrade.llm.text import blocks, combine, word_hashes
from signalgrade.llm.workers import workers
from signalgrade.operators.relational import materialize

DISCOUNT = 0.75
BUCKET_BYTES = 16 << 20
BLOCK = 6 << 20
_END = np.uint64(0xE0D0E0D0E0D0E0D1)
_START = np.uint64(2 ** 64 - 1)  # sorts after every word
_PAIRS, _WORDS, _FOLLOWERS = range(3)
_ASKED = "bucket long, range long, keys binary, n binary"
_TOTALS = "bucket long, range long, n binary, first binary, sent long, new long"


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, with an end token after each text, and the offsets of the texts."""
    words, ends = word_hashes(texts)
    return np.insert(words, ends[1:], _END), ends + np.arange(len(ends))


def _pack(values: np.ndarray) -> bytes:
    """Integers byte by byte, all lowest bytes first, so that unused high bytes take no room."""
    return zlib.compress(values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack(packed: list[bytes]) -> np.ndarray:
    parts = [np.frombuffer(zlib.decompress(p), np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel() for p in packed]
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def _pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each bucket in a batch, with its texts compressed together."""
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))
    for batch in batches:
        rows = pa.Table.from_batches([batch]).sort_by("bucket")
        used, start = np.unique(rows["bucket"].to_numpy(), return_index=True)
        packed = []
        for a, b in zip(start, np.append(start[1:], len(rows))):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema, options=options) as out:
                out.write_table(rows.slice(a, b - a))
            packed.append(sink.getvalue().to_pybytes())
        yield pa.record_batch({"bucket": used, "texts": pa.array(packed, pa.binary())})


def _unpack_texts(packed: pa.Table) -> pa.Table:
    return pa.concat_tables([pa.ipc.open_stream(x.as_buffer()).read_all() for x in packed["texts"]]).combine_chunks()


class _Bucket:
    """Distinct words and pairs of a bucket's texts, and where each token has its own."""

    def __init__(self, texts: pa.Table):
        parts = [tokens(part) for chunk in texts["text"].chunks for part in blocks(chunk, BLOCK)]
        found = np.concatenate([f for f, _ in parts])
        self.lengths = np.concatenate([np.diff(s) for _, s in parts])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.learned = np.repeat(texts["learn"].to_numpy(), self.lengths)
        self.words, self.word = np.unique(found, return_inverse=True)
        self.before = np.concatenate(([0], self.word[:-1]))
        self.before[self.starts] = len(self.words)
        keys = combine(np.append(self.words, _START)[self.before], found)
        self.pairs, at, self.pair = np.unique(keys, return_index=True, return_inverse=True)
        self.history, self.second = self.before[at], self.word[at]


class BackoffAutomaton:
    """States, arcs and failure arcs for a bucket's texts, with log10 weights."""

    def __init__(self, own: _Bucket, pairs: np.ndarray, times: np.ndarray, followers: np.ndarray, single: np.ndarray, discount: float):
        """From training counts: of pairs, of the words before them, and of what follows these; and
        the single-word probabilities ``single``."""
        free = np.where(times > 0, discount * followers / np.maximum(times, 1), 1.0)
        self.root = np.log10(single)
        self.failure = np.log10(np.maximum(free, np.finfo(float).tiny))
        self.seen = pairs > 0
        share = np.maximum(pairs - discount, 0) / np.maximum(times[own.history], 1)
        self.arcs = np.log10(share + free[own.history] * single[own.second], where=self.seen, out=np.zeros(len(pairs)))

    def read(self, own: _Bucket) -> np.ndarray:
        """Log-probability of each text, read once from left to right.

        The state after a word is the word's own, so the steps of all texts are taken at once.
        """
        state, arc = own.before, own.pair
        steps = np.where(self.seen[arc], self.arcs[arc], self.failure[state] + self.root[own.word])
        return np.add.reduceat(steps, own.starts)


def _ask(bucket: int, kind: int, ranges: int, keys: np.ndarray, n: np.ndarray) -> pa.Table:
    """One row for each range of the sorted ``keys``, with their counts."""
    cut = ((keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
    used, start = np.unique(cut, return_index=True)
    spans = list(zip(start, np.append(start[1:], len(keys))))
    return pa.table({"bucket": pa.array([bucket] * len(used), pa.int64()), "range": used + kind * ranges,
                     "keys": pa.array([_pack(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in spans], pa.binary()),
                     "n": pa.array([_pack(n[a:b]) for a, b in spans], pa.binary())})


def _add_up(asked: pa.Table) -> pa.Table:
    """Totals of one range of keys, for each bucket in the order of its own keys.

    ``first`` marks a key in one of the buckets that count it, so that marks add up to the number
    of distinct keys; ``sent`` and ``new`` are the sums of a bucket's own counts and marks.
    """
    asked = asked.sort_by("bucket")
    keys = [np.cumsum(_unpack([k])) for k in asked["keys"].to_pylist()]
    ends = np.cumsum([len(k) for k in keys])[:-1]
    n = _unpack(asked["n"].to_pylist()).astype(np.int64)
    _, at = np.unique(np.concatenate(keys), return_inverse=True)
    counted = np.flatnonzero(n)
    first = np.zeros(len(n), np.int64)
    first[counted[np.unique(at[counted], return_index=True)[1]]] = 1
    totals = np.bincount(at, n).astype(np.int64)[at]
    return pa.table({"bucket": asked["bucket"], "range": asked["range"],
                     "n": pa.array([_pack(x) for x in np.split(totals, ends)], pa.binary()),
                     "first": pa.array([_pack(x) for x in np.split(first, ends)], pa.binary()),
                     "sent": [int(x.sum()) for x in np.split(n, ends)], "new": [int(x.sum()) for x in np.split(first, ends)]})


def _answers(totals: pa.Table, kind: int, ranges: int, column: str = "n") -> np.ndarray:
    """Answers for all keys of one kind, in the order of the keys."""
    rows = sorted((r, x) for r, x in zip(totals["range"].to_pylist(), totals[column].to_pylist()) if r // ranges == kind)
    return _unpack([x for _, x in rows]).astype(np.int64)


def score_texts(df: DataFrame, learn: Column, key: str = "doc_id", text: str = "text", discount: float = DISCOUNT) -> DataFrame:
    """Score every row of ``df`` under a model of those for which ``learn`` is true.

    Returns ``key``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10, single words with one added to each count, and one
    count for all unseen words) and ``score`` (log10, word pairs).  A null or empty text is its
    end alone.  Rows with a null key are scored, repeated rows stay repeated, and without any
    training text every token has probability 1.
    """
    workers(df)
    rows = df.select(F.col(key).alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
                     F.coalesce(learn, F.lit(False)).alias("learn"))
    kind = rows.schema["key"].dataType.simpleString()
    size, train_texts = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count_if("learn")).first()
    ranges = size // BUCKET_BYTES + 1
    bucket = F.pmod(F.xxhash64("key", F.octet_length("text")), F.lit(ranges))
    placed = (rows.select("key", "text", "learn", bucket.alias("bucket"))
              .mapInArrow(_pack_texts, "bucket long, texts binary").groupBy("bucket"))

    def ask_counts(packed: pa.Table) -> pa.Table:
        texts = _unpack_texts(packed)
        own, number = _Bucket(texts), texts["bucket"][0].as_py()
        return pa.concat_tables([
            _ask(number, _PAIRS, ranges, own.pairs, np.bincount(own.pair, own.learned, len(own.pairs))),
            _ask(number, _WORDS, ranges, own.words, np.bincount(own.word, own.learned, len(own.words)))])

    def ask_followers(packed: pa.Table, totals: pa.Table) -> pa.Table:
        texts = _unpack_texts(packed)
        own = _Bucket(texts)
        followers = np.bincount(own.history, _answers(totals, _PAIRS, ranges, "first"), len(own.words) + 1)
        return _ask(texts["bucket"][0].as_py(), _FOLLOWERS, ranges, np.append(own.words, _START), followers)

    counts = materialize(placed.applyInArrow(ask_counts, _ASKED).groupBy("range").applyInArrow(_add_up, _TOTALS))
    train_tokens, types = (counts.where(F.floor(F.col("range") / ranges) == _WORDS)
                           .agg(F.coalesce(F.sum("sent"), F.lit(0)), F.coalesce(F.sum("new"), F.lit(0))).first())

    def score(packed: pa.Table, totals: pa.Table) -> pa.Table:
        texts = _unpack_texts(packed)
        own = _Bucket(texts)
        words, pairs, followers = (_answers(totals, k, ranges) for k in (_WORDS, _PAIRS, _FOLLOWERS))
        single = (words + 1) / (train_tokens + types + 1)
        automaton = BackoffAutomaton(own, pairs, np.append(words, train_texts), followers, single, discount)
        known, base = (np.add.reduceat(x[own.word], own.starts) for x in ((words > 0).astype(np.int64), automaton.root))
        return pa.table({"key": texts["key"], "n_tokens": own.lengths, "n_known": known, "base_score": base, "score": automaton.read(own)})

    followers = (placed.cogroup(counts.groupBy("bucket")).applyInArrow(ask_followers, _ASKED)
                 .groupBy("range").applyInArrow(_add_up, _TOTALS))
    scored = placed.cogroup(counts.union(followers).groupBy("bucket")).applyInArrow(
        score, f"key {kind}, n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.col("key").alias(key), "n_tokens", "n_known",
                         F.lit(train_tokens).cast("long").alias("train_tokens"), "base_score", "score")
