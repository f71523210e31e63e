"""Text quality by a vote of the most similar labelled texts.

A text is described by how its characters and words follow each other: weighted counts of
character-class trigrams, of repeated words and of word lengths.  The labelled texts span a
latent-semantic space of a few dozen dimensions.  Every text is projected into it and compared,
block by block, with all labelled ones; the nearest vote with their cosine similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalgrade.llm.joins import sized
from signalgrade.llm.text import blocks, mix, utf8, word_hashes
from signalgrade.llm.workers import workers

MAX_LABELLED = 5_000
DIMENSIONS = 48
NEIGHBOURS = 25
_TRIGRAMS, _SHARES = 2048, 32
_CLASS = np.full(256, 4, np.uint64)  # bytes above ASCII
_CLASS[:128] = [0 if chr(b).islower() else 1 if chr(b).isupper() else 2 if chr(b).isdigit() else b for b in range(128)]


def describe(texts: pa.Array) -> np.ndarray:
    """One row of raw features per text; rows of empty texts are zero."""
    data, ends = utf8(texts)
    out = np.zeros((len(texts), _TRIGRAMS + 2 * _SHARES), np.float32)
    if not len(data):
        return out
    kinds = _CLASS[data]
    keys = (mix((kinds[:-2] << np.uint64(16)) | (kinds[1:-1] << np.uint64(8)) | kinds[2:]) & np.uint64(_TRIGRAMS - 1)).astype(np.int64)
    row = np.repeat(np.arange(len(texts)), np.diff(ends))
    within = row[:-2] == row[2:]
    counts = np.bincount((row[:-2] * _TRIGRAMS + keys)[within], minlength=len(texts) * _TRIGRAMS)
    out[:, :_TRIGRAMS] = counts.reshape(len(texts), -1)
    out[:, :_TRIGRAMS] = np.sqrt(out[:, :_TRIGRAMS] / np.maximum(out[:, :_TRIGRAMS].sum(1, keepdims=True), 1))
    words, at = word_hashes(texts)
    for i in np.flatnonzero(np.diff(at)):
        own = words[at[i]:at[i + 1]]
        new = len(np.unique(own)) / len(own)
        length = min((ends[i + 1] - ends[i]) / len(own) / 16, 0.999)
        out[i, _TRIGRAMS + int(new * (_SHARES - 1))] = 0.5
        out[i, _TRIGRAMS + _SHARES + int(length * _SHARES)] = 0.3
    return out


@dataclass(frozen=True)
class QualityModel:
    """Latent directions, and the labelled texts' vectors and labels."""

    centre: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def project(self, features: np.ndarray) -> np.ndarray:
        latent = (features - self.centre) @ self.directions
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def score(self, features: np.ndarray, neighbours: int = NEIGHBOURS) -> np.ndarray:
        similar = self.project(features) @ self.vectors.T
        k = min(neighbours, similar.shape[1])
        nearest = np.argpartition(-similar, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(similar, nearest, 1), 0) ** 2 + 1e-6
        return (weight * self.labels[nearest]).sum(1) / weight.sum(1)


def train_quality_model(df: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
                        max_labelled: int = MAX_LABELLED, dimensions: int = DIMENSIONS) -> QualityModel | None:
    """Learn from at most ``max_labelled`` rows of ``labels``, picked evenly by a hash of their key.

    Their feature vectors are all that reaches the driver.  Rows with a null key, label or text
    are left out; without any row there is no model.
    """
    workers(df)
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("double").alias("label")).dropna()
    known = sized(known.orderBy(F.xxhash64("key"), "label").limit(max_labelled))
    vector = F.arrow_udf(lambda texts: pa.array([r.tobytes() for part in blocks(texts) for r in describe(part)], pa.binary()), "binary")
    rows = (df.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).where(F.col("text").isNotNull())
            .join(known, "key").select("key", "label", vector("text").alias("vector")).toPandas().sort_values(["key", "label"]))
    if rows.empty:
        return None
    features = np.stack([np.frombuffer(v, np.float32) for v in rows["vector"]])
    centre = features.mean(0)
    _, directions = np.linalg.eigh((features - centre).T @ (features - centre))
    model = QualityModel(centre, directions[:, ::-1][:, :dimensions].astype(np.float32), np.zeros((0, 0)), rows["label"].to_numpy())
    return QualityModel(centre, model.directions, model.project(features), model.labels)


def quality_score(df: DataFrame, model: QualityModel | None, text: str = "text") -> Column:
    """Score from 0 to 1 of each text, null and empty ones included; 0.5 without a model."""
    shared = workers(df).broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if shared.value is None:
            return pa.array(np.full(len(texts), 0.5))
        parts = [shared.value.score(describe(part)) for part in blocks(texts)]
        return pa.array(np.concatenate(parts).astype(float) if parts else [], pa.float64())

    return score(F.col(text).cast("string"))
