"""Ranked lexical search: the best documents for each of a set of queries, exactly.

Documents are searched where they lie.  A task turns each group of its documents into impact
lists: for every query term, the documents that hold it, those with the highest score first.  The
Best Position Algorithm reads the lists of a query in parallel.  Every document that it meets is
scored at once by direct accesses to the other lists, which also tell its positions there.  The
best position of a list is the last one up to which all have been seen, however they were met, so
the scores there bound what any unseen document can reach.  Reading stops when this bound is
strictly below the score of the last document wanted; equal scores are still told apart by key.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalgrade.llm.text import blocks, word_hashes
from signalgrade.llm.workers import workers
from signalgrade.operators.relational import first_k, materialize

#: Terms are runs of ASCII letters and digits and of characters outside ASCII.
TERM = np.array([b > 127 or chr(b).isalnum() for b in range(256)])
DOCUMENTS = 4096      # documents that share impact lists
TERMS = 4096          # query terms whose positions are held at once for them
QUERY_TERMS = 1 << 21  # query terms sent to every executor at once; more queries take more passes
MERGED = 64           # groups in which the best documents of all tasks are merged first
_FIRST_READ = 64


def impacts(weight: np.ndarray, tf: np.ndarray, length: np.ndarray, documents: int, total: int) -> np.ndarray:
    """Score of a term in documents of ``length`` terms that hold it ``tf`` times, in whole numbers."""
    relative = 50 + 50 * length * documents // total
    return weight * (1_000_000_000 * tf // (1000 * tf + 20 * relative))


class ImpactLists:
    """Postings of a group of documents, by term and falling impact."""

    def __init__(self, term: np.ndarray, row: np.ndarray, impact: np.ndarray, terms: int, keys: np.ndarray):
        order = np.lexsort((row, -impact, term))
        self.term, self.row, self.keys = term[order], row[order], keys
        self.impact = np.append(impact[order], 0)  # the last one stands for no posting
        self.start = np.searchsorted(self.term, np.arange(terms + 1))

    def positions(self, low: int, high: int) -> np.ndarray:
        """Where the documents stand in the lists of terms ``low`` to ``high``, for direct accesses."""
        first, last = self.start[low], self.start[high]
        place = np.full((high - low, len(self.keys)), len(self.row), np.int32)
        place[self.term[first:last] - low, self.row[first:last]] = np.arange(first, last)
        return place


def best_positions(lists: ImpactLists, terms: np.ndarray, place: np.ndarray, k: int,
                   best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Scores and keys of the ``k`` best documents among ``best`` and those of ``lists``.

    ``place`` has a row of positions for each of the query's ``terms``.
    """
    start, size = lists.start[terms], lists.start[terms + 1] - lists.start[terms]
    seen = [np.zeros(n + 1, bool) for n in size]  # the last one stays unseen
    met = np.zeros(len(lists.keys), bool)
    low, step = 0, _FIRST_READ
    while True:
        rows = np.unique(np.concatenate([lists.row[a + low:a + min(low + step, n)] for a, n in zip(start, size)]))
        rows = rows[~met[rows]]
        met[rows] = True
        at = place[:, rows]
        scores, keys = lists.impact[at].sum(axis=0), lists.keys[rows]
        above = scores > (best[0][-1] - 1 if len(best[0]) == k else 0)
        scores, keys = (np.concatenate(x) for x in zip(best, (scores[above], keys[above])))
        order = np.lexsort((keys, -scores))[:k]
        best = scores[order], keys[order]
        bound = 0
        for i, (a, n) in enumerate(zip(start, size)):
            places = at[i]
            seen[i][places[places < len(lists.row)] - a] = True
            depth = int(np.argmin(seen[i]))
            if depth < n:
                bound += int(lists.impact[a + max(depth - 1, 0)])
        low, step = low + step, 2 * step
        if bound == 0 or low >= size.max(initial=0) or len(best[0]) == k and bound < best[0][-1]:
            return best


def _statistics(docs: DataFrame, terms: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms in all documents, and documents that hold each of ``terms``."""
    shared = workers(docs).broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        held, documents, total = np.zeros(len(known), np.int64), 0, 0
        for batch in batches:
            for part in blocks(batch["text"]):
                rows, found, _, lengths = _postings(part, known)
                held += np.bincount(found, minlength=len(known))
                documents += int(np.count_nonzero(lengths))
                total += int(lengths.sum())
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, [-1, -2])), pa.array(np.append(held[used], [documents, total]))], ["term", "n"])

    counts = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    term, n = (counts[c].to_numpy().astype(np.int64) for c in ("term", "n"))
    held = np.zeros(len(terms) + 2, np.int64)
    held[term] = n
    return int(held[-1]), int(held[-2]), held[:-2]


def _postings(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, number of the term and occurrences for all ``terms`` in each text, and the texts' lengths."""
    words, ends = word_hashes(texts, TERM)
    lengths = np.diff(ends)
    at = np.minimum(np.searchsorted(terms, words), max(len(terms) - 1, 0))
    hit = terms[at] == words if len(terms) else np.zeros(len(words), bool)
    row = np.repeat(np.arange(len(texts)), lengths)[hit]
    pair, tf = np.unique(row * len(terms) + at[hit], return_counts=True)
    return pair // max(len(terms), 1), pair % max(len(terms), 1), tf, lengths


def _groups(batches: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Postings of up to ``DOCUMENTS`` documents at a time, and the documents' keys."""
    held, size = [], 0
    for batch in batches:
        for start in range(0, len(batch), DOCUMENTS):
            rows = batch.slice(start, DOCUMENTS)
            at = 0
            for part in blocks(rows["text"]):
                if held and size + len(part) > DOCUMENTS:
                    yield tuple(map(np.concatenate, zip(*held)))
                    held, size = [], 0
                row, term, tf, lengths = _postings(part, terms)
                held.append((row + size, term, tf, lengths[row], rows["key"].slice(at, len(part)).to_numpy(zero_copy_only=False)))
                at, size = at + len(part), size + len(part)
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def _query_terms(queries: DataFrame) -> DataFrame:
    """Distinct terms of each query, by hash; rows that share a key are one query."""
    workers(queries)

    @F.arrow_udf("array<long>")
    def hashes(texts: pa.Array) -> pa.Array:
        words, ends = word_hashes(texts, TERM)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(words.view(np.int64)))

    return queries.select("query", F.explode(hashes("text")).alias("term")).distinct()


def search(docs: DataFrame, queries: DataFrame, k: int = 50, key: str = "doc_id", text: str = "text",
           query: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query.

    Returns ``query``, ``rank`` from 1, ``key`` and ``score``; equal scores rank by rising key.
    Keys are whole numbers.  A document scores for each distinct term that it shares with the
    query: rare terms weigh more, repeated ones gain less each time, and long documents need more
    of them.  Null texts have no terms.  Rows of ``queries`` with equal keys, null included, are one
    query; rows of ``docs`` are one document each, and those with a null key are left out of the
    results, though they count towards the statistics.

    Nothing but the best documents of each task is shuffled.  The terms of the queries are sent
    to all tasks, at most ``QUERY_TERMS`` at a time; more queries than that are searched in turns.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    asked = materialize(_query_terms(queries.select(F.col(query).alias("query"), F.col(query_text).cast("string").alias("text"))))
    turns = asked.count() // QUERY_TERMS + 1
    found = None
    for turn in range(turns):
        mine = asked.where(F.pmod(F.xxhash64("query"), F.lit(turns)) == turn)
        best = _search(rows, mine, k)
        found = best if found is None else found.union(best)
    merged = found
    for part in (F.pmod(F.xxhash64("key"), F.lit(MERGED)), F.lit(0)):
        merged = first_k(merged.withColumn("part", part), ["query", "part"], [F.col("score").desc(), F.col("key").asc()], k)
    return merged.select(F.col("query").alias(query), "rank", F.col("key").alias(key), "score")


def _search(rows: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """Best documents of each task for the queries with the given terms."""
    pairs = asked.orderBy("query", "term").toArrow()
    names = pairs["query"].combine_chunks()
    terms, term = np.unique(pairs["term"].to_numpy().view(np.uint64), return_inverse=True)
    documents, total, held = _statistics(rows, terms)
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    encoded = names.dictionary_encode(null_encoding="encode")
    number = encoded.indices.to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(number, prepend=-1, append=-1)) if len(number) else np.zeros(1, np.int64)
    wanted = np.split(term, cuts[1:-1]) if len(number) else []
    shared = workers(rows).broadcast((terms, weight, wanted))
    kind = asked.schema["query"].dataType.simpleString()

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, weight, wanted = shared.value
        top = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(wanted)
        for row, term, tf, length, keys in _groups(batches, terms):
            lists = ImpactLists(term, row, impacts(weight[term], tf, length, documents, total), len(terms), keys)
            used = [t[lists.start[t] < lists.start[t + 1]] for t in wanted]
            for first, last in _turns(used):
                own = np.unique(np.concatenate(used[first:last]))
                place = np.concatenate([lists.positions(t, t + 1) for t in own]) if len(own) else None
                for i in range(first, last):
                    if len(used[i]):
                        top[i] = best_positions(lists, used[i], place[np.searchsorted(own, used[i])], k, top[i])
        sizes = [len(scores) for scores, _ in top]
        if sum(sizes):
            scores, keys = (np.concatenate(x) for x in zip(*top))
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(len(top)), sizes)), pa.array(keys), pa.array(scores)], ["number", "key", "score"])

    scored = rows.where(F.col("key").isNotNull()).mapInArrow(best, "number long, key long, score long")
    spark = rows.sparkSession
    numbered = spark.createDataFrame(pa.table({"number": pa.array(range(len(encoded.dictionary)), pa.int64()), "query": encoded.dictionary}),
                                     f"number long, query {kind}")
    return scored.join(F.broadcast(numbered), "number").select("query", "key", "score")


def _turns(used: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Runs of queries with at most ``TERMS`` terms in all, one query at least."""
    first, size = 0, 0
    for i, terms in enumerate(used):
        if i > first and size + len(terms) > TERMS:
            yield first, i
            first, size = i, 0
        size += len(terms)
    if used:
        yield first, len(used)
