"""Language identification with bit-sliced n-gram filters.

Every learned language owns one bit of a mask of 64-bit words, as many as the languages need.  A
Bloom filter whose cells hold such masks stores, for all languages at once, which letter trigrams are typical of them: one probe
per hash function and an AND give the set of all languages that contain a trigram.  A text
belongs to the language with the most trigrams, after the hits that false positives are
expected to add have been taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalgrade.llm.text import blocks, mix
from signalgrade.llm.workers import workers

UNKNOWN = "und"
_letters: list[np.ndarray] = []


def _letter_table() -> np.ndarray:
    if not _letters:
        _letters.append(np.array([chr(c).isalpha() for c in range(0x110000)]))
    return _letters[0]


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed trigrams around every letter, the row of each, and each row's letter count.

    Texts are lower-cased; whatever is no letter counts as one kind of gap.
    """
    joined = "\n".join(["", *(t or "" for t in texts.to_pylist()), ""])
    lowered = joined.lower()
    codes = np.frombuffer(lowered.encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = [len(t.lower()) if t else 0 for t in texts.to_pylist()]
    rows = np.repeat(np.arange(len(lengths)), np.array(lengths, np.int64) + 1)
    rows = np.concatenate(([0], rows))
    letter = _letter_table()[codes]
    plain = np.where(letter, codes, 0).astype(np.uint64)
    at = np.flatnonzero(letter)
    keys = (plain[at - 1] << np.uint64(42)) | (plain[at] << np.uint64(21)) | plain[at + 1]
    return mix(keys), rows[at], np.bincount(rows[at], minlength=len(lengths))


@dataclass(frozen=True)
class LanguageModel:
    """Languages by bit, the filter's cells (a row for every 64 languages), and each language's false-positive rate."""

    languages: tuple[str, ...]
    cells: np.ndarray
    false_positives: np.ndarray

    def identify(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and score (0 to 1) of each text."""
        hashes, rows, letters = trigrams(texts)
        width = np.uint64(self.cells.shape[1] - 1)
        first, second = _positions(hashes, width)
        found = np.zeros((len(letters), len(self.languages)), np.int64)
        for word, cells in enumerate(self.cells):
            masks = cells[first] & cells[second]
            for i in range(64 * word, min(64 * word + 64, len(self.languages))):
                found[:, i] = np.bincount(rows[(masks >> np.uint64(i % 64)) & np.uint64(1) == 1], minlength=len(letters))
        rate = self.false_positives
        true_hits = np.maximum((found - letters[:, None] * rate) / np.maximum(1 - rate, 1e-9), 0)
        best = true_hits.argmax(1)
        total = true_hits.sum(1)
        score = np.where(total > 0, true_hits[np.arange(len(best)), best] / np.maximum(total, 1e-9), 0)
        named = [self.languages[b] if n else UNKNOWN for b, n in zip(best, letters)]
        return named, np.where(letters > 0, score, 0.0)


def _positions(hashes: np.ndarray, width: np.uint64) -> tuple[np.ndarray, np.ndarray]:
    return hashes & width, (hashes >> np.uint64(32)) & width


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        start = 0
        for texts in blocks(batch.column("text")):
            names = np.array(batch.column("lang").slice(start, len(texts)).to_pylist(), object)
            start += len(texts)
            hashes, rows, _ = trigrams(texts)
            for name in sorted(set(names)):
                grams, counts = np.unique(hashes[(names == name)[rows]], return_counts=True)
                yield pa.record_batch({"lang": pa.array([name] * len(grams), pa.string()),
                                       "gram": grams.view(np.int64), "n": counts})


def train_language_model(df: DataFrame, text: str = "text", lang: str = "lang",
                         cells: int = 1 << 20, typical: float = 0.5) -> LanguageModel:
    """Learn the filter from every row of ``df`` that has a text and a language.

    A trigram is stored for each language in which its share of all trigrams reaches
    ``typical`` times its share in the language where it is most common.  Counting is a
    distributed aggregation; only the filter, at most ``cells`` masks (a power of two) for every
    64 languages, reaches the driver.  Rows with a null text or language teach nothing; without any row the model
    knows no language.
    """
    known = df.select(F.col(text).cast("string").alias("text"), F.col(lang).cast("string").alias("lang"))
    known = known.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    workers(df)
    grams = (known.mapInArrow(_count_trigrams, "lang string, gram long, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    totals = grams.groupBy("lang").agg(F.sum("n").alias("n")).orderBy("lang").toPandas()
    names = tuple(totals["lang"])
    masks = np.zeros((max(-(-len(names) // 64), 1), cells), np.uint64)
    if names:
        numbered = df.sparkSession.createDataFrame(
            [(name, i, float(n)) for i, (name, n) in enumerate(zip(names, totals["n"]))], "lang string, id int, total double")
        shares = grams.join(F.broadcast(numbered), "lang").groupBy("gram").agg(
            F.collect_list(F.struct((F.col("n") / F.col("total")).alias("share"), "id")).alias("shares"))
        top = F.array_max("shares.share")
        position = F.explode(F.array(F.col("gram").bitwiseAND(F.lit(cells - 1)),
                                     F.shiftrightunsigned("gram", 32).bitwiseAND(F.lit(cells - 1))))
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("id") % 64)
        filled = (shares.select("gram", F.explode(F.filter("shares", lambda s: s["share"] >= top * typical)).alias("kept"))
                  .select(position.alias("cell"), F.col("kept.id").alias("id"))
                  .groupBy("cell", F.floor(F.col("id") / 64).alias("word")).agg(F.bit_or(bit).alias("mask")).toPandas())
        masks[filled["word"].to_numpy(np.int64), filled["cell"].to_numpy(np.int64)] = filled["mask"].to_numpy(np.int64).view(np.uint64)
    fill = np.array([((masks[i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean() for i in range(len(names))])
    return LanguageModel(names, masks, fill ** 2)


def identify_language(df: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """Struct column ``lang_pred``, ``score`` for each text of ``df``.

    Null texts, texts without a letter, and all texts when the model knows no language get
    ``und`` and 0.
    """
    shared = workers(df).broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def identify(texts: pa.Array) -> pa.Array:
        names: list[str] = []
        scores: list[float] = []
        for part in blocks(texts):
            if shared.value.languages:
                name, score = shared.value.identify(part)
            else:
                name, score = [UNKNOWN] * len(part), np.zeros(len(part))
            names.extend(name)
            scores.extend(score)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                          ["lang_pred", "score"])

    # Else Spark computes it again, in further Python workers, for a filter on the result.
    identify = identify.asNondeterministic()
    return identify(F.col(text).cast("string"))
