"""The corpus jobs as functions of a session and a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalgrade.llm.decontaminate import benchmark_matches
from signalgrade.llm.infill import fill_in_middle, restore_text
from signalgrade.llm.language import identify_language, train_language_model
from signalgrade.llm.language_model import score_texts
from signalgrade.llm.licenses import license_spans, normalised, phrase_places, word_count
from signalgrade.llm.lines import remove_repeated_lines
from signalgrade.llm.pieces import encode_and_decode, read_pieces
from signalgrade.llm.quality import quality_score, train_quality_model
from signalgrade.llm.search import search
from signalgrade.llm.secrets import FORMATS, joined_spans, secret_spans
from signalgrade.llm.simhash import simhash_groups


def _fold(folds: int) -> Column:
    """Fold of a document, from the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of them."""
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    model = train_language_model(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), identify_language(docs, model).alias("p"))
    return found.select("doc_id", "held_out", "p.lang_pred", "p.score")


def simhash_components(spark: SparkSession, source: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, over three-word shingles."""
    return simhash_groups(spark.read.parquet(f"{source}/documents.parquet"), "doc_id", words=3, max_bits=3)


def contaminated_documents(spark: SparkSession, source: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the share of it found."""
    return benchmark_matches(spark.read.parquet(f"{source}/documents.parquet"),
                             spark.read.parquet(f"{source}/benchmark.parquet"))


def documents_without_repeated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Every document's text without the lines that repeat earlier ones, and which those were."""
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(docs)


def document_pieces(spark: SparkSession, source: str, model: str | None = None) -> DataFrame:
    """Piece ids of every document, and the text that they decode to.

    ``model`` defaults to ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names.
    """
    docs = spark.read.parquet(f"{source}/documents.parquet")
    return encoded_documents(docs, model)


def encoded_documents(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id``, ``ids``, ``n_tokens`` and ``decoded`` for each row of ``docs``."""
    pieces = read_pieces(docs.sparkSession, model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encode_and_decode(docs, pieces, ["doc_id"]).select("doc_id", "ids", F.size("ids").alias("n_tokens"), "decoded")


def document_secrets(spark: SparkSession, source: str) -> DataFrame:
    """Secrets in every document: counts of the known formats, their digest, and all spans."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    found = docs.select("doc_id", secret_spans(F.col("text")).alias("found"))
    known = F.filter("found", lambda s: s["kind"].isin(*FORMATS))
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in FORMATS]
    return found.select("doc_id", *counts, F.sha2(joined_spans(known), 256).alias("base_sha256"), joined_spans(F.col("found")).alias("spans"))


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Quality score of every document, learned from labels of three quarters of them."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    labels = spark.read.parquet(f"{source}/labels.parquet")
    model = train_quality_model(docs, labels.where(_fold(4) != 2))
    scored = docs.select("doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), quality_score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_probabilities(spark: SparkSession, source: str) -> DataFrame:
    """Log-probability of every document under a model of six sevenths of them."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    scored = score_texts(docs, F.coalesce(_fold(7) != 2, F.lit(True)))
    return scored.select("doc_id", F.coalesce(_fold(7) == 2, F.lit(False)).alias("held_out"), *scored.columns[1:])


def ranked_documents(spark: SparkSession, source: str) -> DataFrame:
    """The 50 best documents for every benchmark item, by the terms that they share."""
    return search(spark.read.parquet(f"{source}/documents.parquet"), spark.read.parquet(f"{source}/benchmark.parquet"), k=50)


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Licences that every document names: places of the plain phrases, all labels, and how certain they are.

    ``score`` is the certainty of the clearest statement, 0 without one.
    """
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", normalised(F.col("text")).alias("words"))
    found = docs.select("doc_id", word_count(F.col("words")).alias("n_words"), phrase_places(F.col("words")).alias("places"),
                        license_spans(F.col("words")).alias("spans"))
    base = F.col("places.label")
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min("places.first").cast("long").alias("first_word"),
        F.array_max("places.first").cast("long").alias("last_word"), F.array_join(F.sort_array(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(base, F.col("spans.label"))), ",").alias("labels"),
        F.coalesce(F.array_max("spans.certainty"), F.lit(0.0)).alias("score"))


def infilling_documents(spark: SparkSession, source: str) -> DataFrame:
    """How every document is arranged for fill-in-the-middle training, with digests of the
    arranged text and of the text rebuilt from it."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    arranged = docs.select("doc_id", fill_in_middle(docs, "doc_id").alias("p")).select("doc_id", "p.*")
    return arranged.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.col("sha256").alias("output_sha256"),
                           restore_text(docs, F.col("output"), F.col("form"))["sha256"].alias("restored_sha256"))
