"""Benchmark questions in a corpus, also when their numbers, names or units were changed.

Texts are turned into templates: numbers, units and names become typed placeholders, all other
words are compared in lower case.  Windows of five template words are joined by hash between
corpus and benchmark.  A text holds a benchmark item when one alignment, or several next to
each other, covers most of the item's windows and fills its names consistently: a name mostly
stands for the same name.  Numbers and units may change one by one, as equal ones often have
nothing to do with each other.

Items without a window of enough ordinary words, such as short questions and sums, are found
word for word: their whole sequence of words is one window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalgrade.llm.text import LOWER, blocks, combine, mix, span_hashes, spans, utf8
from signalgrade.llm.workers import workers
from signalgrade.operators.relational import materialize

WINDOW = 5
MIN_LITERALS = 3
#: Units of measure and currency, as words after a number.
UNITS = """mm cm m km in ft yd mi mile miles inch inches foot feet metre metres meter meters
mg g kg t lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ton tons
ml l litre litres liter liters gallon gallons cup cups
s sec secs min mins h hr hrs second seconds minute minutes hour hours day days week weeks
month months year years dollar dollars cent cents euro euros usd eur gbp inr rupee rupees
percent degree degrees kmh mph kw kwh w v hz mb gb tb""".split()
FILTER_BITS = 24

_NUMBER, _UNIT, _NAME = (np.uint64(n) for n in (11, 12, 13))
_WORD_BYTE = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])
_SENTENCE_END = np.isin(np.arange(256), [ord(c) for c in ".!?:\n"])
_unit_hashes: list[np.ndarray] = []


def _units() -> np.ndarray:
    if not _unit_hashes:
        data, ends = utf8(pa.array(UNITS))
        _unit_hashes.append(np.sort(span_hashes(data, ends[:-1], ends[1:])))
    return _unit_hashes[0]


def templates(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Template code of every word, its slot value (0 for ordinary words), and its row.

    A name is a capitalised word that does not open a sentence; words in capitals throughout
    are ordinary words.  Accented Latin capitals are folded like A-Z.
    """
    data, ends = utf8(texts)
    if not len(data):
        none = np.zeros(0, np.uint64)
        return none, none, np.zeros(0, np.int64)
    low = LOWER[data]
    accented = np.flatnonzero((data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[:-1] == 0xC3)) + 1
    low[accented] += 32
    first, stop = spans(data, ends, _WORD_BYTE[data])
    words = span_hashes(low, first, stop)
    row = np.searchsorted(ends, first, "right") - 1
    number = (data[first] >= 48) & (data[first] <= 57)
    unit = np.zeros(len(words), bool)
    unit[1:] = number[:-1] & (row[1:] == row[:-1])
    unit &= _units()[np.minimum(np.searchsorted(_units(), words), len(_units()) - 1)] == words
    upper = np.concatenate(([0], np.cumsum(low != data)))
    raised = upper[stop] - upper[first]
    wide = data[first] == 0xC3
    capital = (raised == 1) & (upper[np.minimum(first + 1 + wide, len(data))] > upper[first]) & (stop - first > 1 + wide)
    breaks = np.concatenate(([0], np.cumsum(_SENTENCE_END[data])))
    opens = np.ones(len(words), bool)
    opens[1:] = (row[1:] != row[:-1]) | (breaks[first[1:]] > breaks[stop[:-1]])
    kind = np.select([number, unit, capital & ~opens], [_NUMBER, _UNIT, _NAME], np.uint64(0))
    return np.where(kind > 0, kind, words), np.where(kind > 0, words, np.uint64(0)), row


def _usable(values: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Whether a window with enough ordinary words starts at each word but the last few."""
    n = max(len(values) - WINDOW + 1, 0)
    literal = np.concatenate(([0], np.cumsum(values == 0)))
    return (row[:n] == row[len(row) - n:]) & (literal[len(literal) - n:] - literal[:n] >= MIN_LITERALS)


def _passes(bitmap, window: np.ndarray) -> np.ndarray:
    return (bitmap.value[window & np.uint64(len(bitmap.value) - 1)] >> _bit(window)) & np.uint64(1) == 1


def _windows(key: str, bitmap=None):
    """Task function: template windows of ``text``, of all or of those in the bitmap."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in blocks(batch.column("text")):
                codes, values, row = templates(texts)
                n = len(codes) - WINDOW + 1
                if n > 0:
                    window = codes[:n]
                    for i in range(1, WINDOW):
                        window = combine(window, codes[i:n + i])
                    keep = _usable(values, row)
                    if bitmap is not None:
                        keep &= _passes(bitmap, window)
                    at = np.flatnonzero(keep)
                    names = np.where(codes == _NAME, values, np.uint64(0))
                    slots = names[at[:, None] + np.arange(WINDOW)].view(np.int64)
                    offset = at - np.searchsorted(row, row[at])
                    yield pa.record_batch({
                        key: batch.column(key).take(pa.array(start + row[at])),
                        "at": pa.array(offset, pa.int64()), "window": pa.array(window[at].view(np.int64)),
                        "slots": pa.FixedSizeListArray.from_arrays(pa.array(slots.ravel()), WINDOW).cast(pa.list_(pa.int64()))})
                start += len(texts)
    return cut


def _runs(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` words, put together from runs of 1, 2, 4, ... words."""
    n = max(len(words) - length + 1, 0)
    out, start, size = np.full(n, length, np.uint64), 0, 1
    while n and size <= length:
        if length & size:
            out = combine(out, words[start:start + n])
            start += size
        words = combine(words[:-size], words[size:])
        size *= 2
    return out


def _whole_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Length and hash of the word sequence of each item that has no usable window."""
    for batch in batches:
        start = 0
        for texts in blocks(batch.column("text")):
            codes, values, row = templates(texts)
            words = np.where(values > 0, values, codes)
            size = np.bincount(row, minlength=len(texts))
            first = np.cumsum(size) - size
            usable = np.bincount(row[np.flatnonzero(_usable(values, row))], minlength=len(texts))
            at = np.flatnonzero((size > 0) & (usable == 0))
            hashes = np.array([_runs(words[first[i]:first[i] + size[i]], int(size[i]))[0] for i in at], np.uint64)
            yield pa.record_batch({"item": batch.column("item").take(pa.array(start + at)), "length": pa.array(size[at], pa.int64()),
                                   "window": pa.array(hashes.view(np.int64))})
            start += len(texts)


def _whole_runs(lengths: list[int], bitmap):
    """Task function: runs of words of these lengths that are in the bitmap, once per text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in blocks(batch.column("text")):
                codes, values, row = templates(texts)
                words = np.where(values > 0, values, codes)
                for length in lengths:
                    window = _runs(words, length)
                    n = len(window)
                    at = np.flatnonzero((row[:n] == row[len(row) - n:]) & _passes(bitmap, window))
                    found = np.unique(np.stack((row[at].astype(np.uint64), window[at])), axis=1)
                    yield pa.record_batch({"doc": batch.column("doc").take(pa.array(start + found[0].astype(np.int64))),
                                           "window": pa.array(found[1].view(np.int64))})
                start += len(texts)
    return cut


def _bit(window: np.ndarray) -> np.ndarray:
    return (window >> np.uint64(FILTER_BITS)) & np.uint64(63)


def _bitmap(windows: DataFrame) -> np.ndarray:
    """Bitmap of fixed size over the column ``window``."""
    word = F.col("window").bitwiseAND(F.lit((1 << (FILTER_BITS - 6)) - 1))
    bit = F.shiftrightunsigned("window", FILTER_BITS).bitwiseAND(F.lit(63)).cast("int")
    set_bits = (windows.select(word.alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("bit"))
                .groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas())
    bitmap = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    bitmap[set_bits["word"].to_numpy(np.int64)] = set_bits["bits"].to_numpy(np.int64).view(np.uint64)
    return bitmap


def _map_texts(df: DataFrame, key: str, text: str, name: str, task, columns: str) -> DataFrame:
    rows = df.select(F.col(key).alias(name), F.col(text).cast("string").alias("text")).where(F.col("text").isNotNull())
    return rows.mapInArrow(task, f"{name} {rows.schema[name].dataType.simpleString()}, {columns}")


def _template_windows(df: DataFrame, key: str, text: str, name: str, bitmap=None) -> DataFrame:
    return _map_texts(df, key, text, name, _windows(name, bitmap), "at long, window long, slots array<long>")


def benchmark_matches(df: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                      item_key: str = "item_id", item_text: str = "text", min_share: float = 0.8) -> DataFrame:
    """Texts of ``df`` that hold an item of ``benchmark``: the two keys and ``share``.

    An alignment counts unless more than ``1 - min_share`` of its names clash with another one.

    ``share`` is the part of the item's template windows found in the text, ``min_share`` at
    least; equal item texts all match.  Windows have five words, three of them ordinary; items
    without such a window match word for word only, with share 1, however short they are.  Null
    texts and items without a word never match.  Repeated rows with one key count as one text.

    The benchmark may be of any size: texts are first held against a bitmap of its windows,
    whose size is fixed, and only the windows that pass are joined.
    """
    workers(df)
    items = materialize(_template_windows(benchmark, item_key, item_text, "item").distinct())
    found = _template_windows(df, key, text, "doc", workers(df).broadcast(_bitmap(items)))
    sizes = items.groupBy("item").agg(F.count_distinct("at").alias("windows"))
    asked = items.select("item", "window", F.col("at").alias("item_at"), F.col("slots").alias("item_slots"))
    names = F.filter(F.transform(F.arrays_zip("item_slots", "slots"), lambda s, i: F.struct(
        (F.col("item_at") + i).alias("place"), s["item_slots"].alias("asked"), s["slots"].alias("given"))), lambda s: s["asked"] != 0)
    aligned = (found.join(asked, "window")
               .groupBy("doc", "item", (F.col("at") - F.col("item_at")).alias("shift"))
               .agg(F.collect_set("item_at").alias("places"),
                    F.array_distinct(F.flatten(F.collect_set(names))).alias("names")))
    pairs = F.array_distinct(F.transform("names", lambda s: F.struct(s["asked"], s["given"])))
    clashes = F.size(pairs) - F.size(F.array_distinct("names.asked"))
    consistent = clashes <= F.size("names") * (1 - min_share)
    covered = (aligned.where(consistent).select("doc", "item", F.explode("places").alias("place"))
               .groupBy("doc", "item").agg(F.count_distinct("place").alias("found")))
    share = F.col("found") / F.col("windows")
    matches = covered.join(sizes, "item").where(share >= min_share).select("doc", "item", share.alias("share"))
    whole = materialize(_map_texts(benchmark, item_key, item_text, "item", _whole_items, "length long, window long").distinct())
    lengths = [r.length for r in whole.select("length").distinct().collect()]
    if lengths:
        runs = _map_texts(df, key, text, "doc", _whole_runs(lengths, workers(df).broadcast(_bitmap(whole))), "window long")
        exact = runs.join(whole, "window").select("doc", "item", F.lit(1.0).alias("share"))
        matches = matches.union(exact).groupBy("doc", "item").agg(F.max("share").alias("share"))
    return matches.select(F.col("doc").alias(key), F.col("item").alias(item_key), "share")
