"""Published snapshot: write and read provider records with short JSON keys.

Layout under a snapshot root::

    <root>/run=<run_id>/records/    JSON lines, one provider per line, absent fields omitted
    <root>/run=<run_id>/meta/       one JSON line of run metadata
    <root>/run=<run_id>/document/   one {meta, data} object: its part files, joined in name order
    <root>/run=<run_id>/complete/   the run id, written last

Run ids sort by time, and the published snapshot is the newest complete run.  A run that fails
or is stopped at any step has no marker, so the snapshot before it stays published.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Record columns and their short JSON keys, in publication order.
SHORT_KEYS = {
    "provider_id": "id", "track": "tr", "active_connections": "cn", "ok_pings": "ok",
    "all_pings": "all", "sla_ok": "sok", "sla_total": "stot", "opening_rate": "op0",
    "weak_count": "wn", "weak_devices": "wk", "open_count": "tn", "open_tickets": "tk",
}

WEAK_ITEM = T.StructType([T.StructField("d", T.StringType()), T.StructField("v", T.LongType()),
                          T.StructField("a", T.StringType())])
TICKET_ITEM = T.StructType([T.StructField("a", T.StringType()), T.StructField("g", T.LongType())])

RECORD_SCHEMA = T.StructType([
    T.StructField("provider_id", T.StringType()), T.StructField("track", T.StringType()),
    T.StructField("active_connections", T.LongType()), T.StructField("ok_pings", T.LongType()),
    T.StructField("all_pings", T.LongType()), T.StructField("sla_ok", T.LongType()),
    T.StructField("sla_total", T.LongType()), T.StructField("opening_rate", T.DoubleType()),
    T.StructField("weak_count", T.LongType()),
    T.StructField("weak_devices", T.ArrayType(WEAK_ITEM)),
    T.StructField("open_count", T.LongType()),
    T.StructField("open_tickets", T.ArrayType(TICKET_ITEM)),
])

SHORT_SCHEMA = T.StructType([T.StructField(SHORT_KEYS[f.name], f.dataType) for f in RECORD_SCHEMA.fields])
DOC_RECORD_SCHEMA = T.StructType([f for f in SHORT_SCHEMA.fields if f.name != "id"])

META_SCHEMA = T.StructType([
    T.StructField("generated_at", T.StringType()), T.StructField("provider_count", T.LongType()),
    T.StructField("track_a", T.LongType()), T.StructField("track_b", T.LongType()),
    T.StructField("track_u", T.LongType()), T.StructField("weak_lists", T.LongType()),
    T.StructField("ticket_lists", T.LongType()), T.StructField("optical_window_days", T.IntegerType()),
    T.StructField("sla_tat_hours", T.IntegerType()), T.StructField("target_pct", T.IntegerType()),
    T.StructField("track_split_pct", T.IntegerType()), T.StructField("weak_dbm_floor", T.IntegerType()),
    T.StructField("weak_liveness_days", T.IntegerType()),
])


def to_short(records: DataFrame) -> DataFrame:
    return records.select([F.col(c).alias(SHORT_KEYS[c]) for c in RECORD_SCHEMA.fieldNames()])


def from_short(df: DataFrame) -> DataFrame:
    return df.select([F.col(SHORT_KEYS[c]).cast(RECORD_SCHEMA[c].dataType).alias(c)
                      for c in RECORD_SCHEMA.fieldNames()])


def run_path(root: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/run={run_id}"


def new_run_id() -> str:
    """An id that sorts after those of all earlier runs."""
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def write_snapshot(records: DataFrame, meta_for, root: str, run_id: str, document: bool = True) -> str:
    """Write one run's records (JSON lines), metadata and optional document, then publish it.

    ``meta_for`` builds the one-row metadata from the records as written, so the refresh
    plan is evaluated once and everything after the first write reads the written table.
    """
    spark = records.sparkSession
    base = run_path(root, run_id)
    # Records are exported in provider order (a range shuffle over one row per provider).
    to_short(records).orderBy("id").write.option("encoding", "UTF-8").json(f"{base}/records")
    meta_for(read_snapshot(spark, base, "lines")).write.json(f"{base}/meta")
    if document:
        _document_lines(spark, base).write.text(f"{base}/document")
    spark.createDataFrame([(run_id,)], "value string").coalesce(1).write.text(f"{base}/complete")
    return base


def _document_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines of one JSON object, in order: the metadata, an entry per provider, and the end."""
    meta = read_meta(spark, base).select(F.lit(0).alias("part"), F.lit("").alias("id"), F.concat(
        F.lit('{"meta":'), F.to_json(F.struct(*META_SCHEMA.fieldNames())), F.lit(',"data":{')).alias("value"))
    short = spark.read.schema(SHORT_SCHEMA).json(f"{base}/records")
    first = short.agg(F.min("id")).first()[0]
    # '"<id>":{record}' - a one-entry JSON map without its outer braces, after a comma but for the first.
    one = F.to_json(F.create_map(F.col("id"), F.struct(*DOC_RECORD_SCHEMA.fieldNames())))
    comma = F.when(F.col("id") == F.lit(first), F.lit("")).otherwise(F.lit(","))
    entries = short.select(F.lit(1).alias("part"), "id", F.concat(comma, one.substr(F.lit(2), F.length(one) - 2)).alias("value"))
    end = spark.createDataFrame([(2, "", "}}")], "part int, id string, value string")
    return meta.unionByName(entries).unionByName(end).orderBy("part", "id").select("value")


def current_run(spark: SparkSession, root: str) -> str:
    """Path of the published run, the newest complete one."""
    return run_path(root, spark.read.text(f"{root.rstrip('/')}/run=*/complete").agg(F.max("value")).first()[0])


def read_snapshot(spark: SparkSession, path: str, form: str = "lines") -> DataFrame:
    """Provider records of a run folder, from the JSON lines or the {meta, data} document.

    The document is read line by line, an entry per provider, never as a whole.
    """
    if form == "lines":
        return from_short(spark.read.schema(SHORT_SCHEMA).json(f"{path}/records"))
    lines = spark.read.text(f"{path}/document").where(F.ltrim("value").rlike('^,?"'))
    entry = F.from_json(F.concat(F.lit("{"), F.regexp_replace("value", "^,", ""), F.lit("}")),
                        T.MapType(T.StringType(), DOC_RECORD_SCHEMA))
    return from_short(lines.select(F.explode(entry).alias("id", "r")).select("id", "r.*"))


def read_meta(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(META_SCHEMA).json(f"{path}/meta")
