"""From raw documents to token ids: five stages over a corpus, each written before the next.

Every stage takes the documents that the one before kept.  The first drops null and empty texts and
others without a letter.  Of repeated rows one is left, as of other copies; different texts that share
an id are different documents.  Rows without an id are compared like any others.  An empty table
gives an empty result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalgrade.llm.decontaminate import benchmark_matches
from signalgrade.llm.joins import drop_keys, sized
from signalgrade.llm.language import UNKNOWN, identify_language, train_language_model
from signalgrade.llm.lines import remove_repeated_lines
from signalgrade.llm.queries import encoded_documents
from signalgrade.llm.simhash import simhash_groups
from signalgrade.operators.relational import materialize


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter; fill in a missing ``lang``, with ``und`` if no document has one."""
    model = train_language_model(docs)
    found = docs.withColumn("_found", identify_language(docs, model))
    found = found.where(F.col("_found.lang_pred") != UNKNOWN if model.languages else F.col("text").rlike(r"\p{L}"))
    return found.withColumn("lang", F.coalesce("lang", "_found.lang_pred")).drop("_found")


def repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that an earlier document or line already has; every document stays."""
    cut = remove_repeated_lines(docs).select(*docs.columns)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Documents are told apart by id and text, since different texts may share an id.  Of rows that
    share both, one stays; only those rows are compared as a whole.
    """
    known = docs.withColumn("_row", F.struct("doc_id", F.xxhash64("text").alias("text")))
    groups = materialize(simhash_groups(known, "_row", words=3, max_bits=3))
    first = drop_keys(known, groups.where(F.col("_row") != F.col("component_id")), "_row")
    repeated = sized(groups.where(F.col("_row") == F.col("component_id")).groupBy("_row").count().where("count > 1").select("_row"))
    once = first.join(repeated, "_row", "left_anti")
    return once.unionByName(first.join(repeated, "_row", "left_semi").dropDuplicates(["_row"])).drop("_row")


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_keys(docs, benchmark_matches(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")), "doc_id")


def pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the remaining documents, and decode them again."""
    return encoded_documents(docs)


STAGES = [
    ("language", language),
    ("repeated_lines", repeated_lines),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("pieces", pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``.

    Each stage's result is written to a new folder under ``spark.checkpoint.dir``, which all
    executors share, so a lost executor never costs more than the stage at work.
    """
    folder = f"{spark.conf.get('spark.checkpoint.dir').rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
