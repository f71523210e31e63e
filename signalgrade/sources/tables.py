"""Typed input tables.

Each input is declared once with its Spark schema.  ``read_table`` selects and casts to
that schema, so a plan only ever sees the declared columns and the Parquet scan prunes
everything else.  ``Tables`` bundles a folder of inputs for the pipelines.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _L, _D, _TS, _B, _DB, _I = (
    T.StringType(), T.LongType(), T.DateType(), T.TimestampNTZType(),
    T.BooleanType(), T.DoubleType(), T.IntegerType(),
)


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "metric_snapshots": _schema(
        ("provider_id", _S), ("snapshot_date", _D), ("lookback_start", _TS),
        ("lookback_end", _TS), ("active_connections", _L), ("optical_ok_rate", _DB),
        ("sla_pass_rate", _DB), ("is_current", _B), ("synced_at", _TS)),
    "telemetry_rollups": _schema(
        ("provider_id", _S), ("signal_date", _D), ("ok_pings", _L), ("all_pings", _L),
        ("is_current", _B), ("synced_at", _TS)),
    "complaints": _schema(
        ("complaint_id", _L), ("provider_id", _S), ("connection_id", _L),
        ("primary_class", _S), ("opened_at", _TS), ("resolved_at", _TS),
        ("resolved_within_tat", _B), ("is_current", _B), ("synced_at", _TS)),
    "connections": _schema(
        ("connection_id", _L), ("provider_id", _S), ("device_id", _S),
        ("service_address", _S), ("created_at", _TS), ("is_current", _B), ("synced_at", _TS)),
    "provider_accounts": _schema(
        ("provider_id", _S), ("partner_id", _L), ("is_current", _B), ("synced_at", _TS)),
    "device_pings": _schema(
        ("partner_id", _L), ("device_id", _S), ("reading_date", _D), ("reading_hour", _I),
        ("optical_avg", _DB)),
    "active_devices": _schema(("device_id", _S), ("activated_on", _D)),
    "customer_addresses": _schema(("device_id", _S), ("address", _S), ("added_time", _TS)),
    "enrolments": _schema(("provider_id", _S), ("track", _S), ("joined_on", _D)),
    "page_requests": _schema(("request_id", _L), ("requested_at", _TS), ("url", _S)),
}


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Load input ``name`` from folder ``source`` as its declared, typed columns."""
    schema = SCHEMAS[name]
    raw = spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")
    return raw.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def stream_table(spark: SparkSession, source: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Open input ``name`` as a file stream with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = f"{source.rstrip('/')}/{name}.parquet"
    if _is_directory(spark, path):
        return reader.parquet(path)
    # A table stored as one file: watch its folder, admitting only that file name.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source)


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).isDirectory(p)


@dataclass
class Tables:
    """Lazily loaded inputs of one folder; each table is read at most once per plan."""

    spark: SparkSession
    source: str
    _cache: dict = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.source, name)
        return self._cache[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)
