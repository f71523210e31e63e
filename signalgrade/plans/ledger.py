"""A current complaint ledger maintained by applying replicated versions as upserts.

The ledger is a Parquet table stored as numbered versions.  Applying a
batch reads the newest complete version, keeps per complaint_id the version with the
greatest ``synced_at`` over the ledger and the batch together, and writes version n+1.
Replaying rows already applied changes nothing (the same version wins again), the order
of batches does not matter, and a stopped run leaves version n intact, so the next run
resumes from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalgrade.operators.relational import first_per_key
from signalgrade.sources.parts import complete_parts, write_part
from signalgrade.sources.tables import SCHEMAS

LEDGER_COLUMNS = ["complaint_id", "provider_id", "connection_id", "primary_class", "opened_at",
                  "resolved_at", "resolved_within_tat", "is_current", "synced_at"]


def latest_versions(rows: DataFrame) -> DataFrame:
    """Per complaint_id the row with the greatest synced_at (equal ones are copies)."""
    order = [F.col("synced_at").desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in LEDGER_COLUMNS[1:-1]]
    return first_per_key(rows.select(*LEDGER_COLUMNS), ["complaint_id"], order)


def merge_versions(ledger: DataFrame | None, batch: DataFrame) -> DataFrame:
    rows = batch.select(*LEDGER_COLUMNS)
    return latest_versions(rows if ledger is None else ledger.select(*LEDGER_COLUMNS).unionByName(rows))


def _versions(spark: SparkSession, root: str) -> dict[int, str]:
    """Folder of every complete version, by number."""
    return {int(name.removeprefix("v")): path for name, path in complete_parts(spark, root).items()}


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete ledger version."""
    versions = _versions(spark, root)
    if not versions:
        return spark.createDataFrame([], SCHEMAS["complaints"]).select(*LEDGER_COLUMNS)
    return spark.read.parquet(versions[max(versions)])


def apply_batch(spark: SparkSession, root: str, batch: DataFrame) -> int:
    """Upsert ``batch`` into the ledger at ``root``; returns the new version number."""
    number = max(_versions(spark, root), default=-1) + 1
    write_part(merge_versions(read_ledger(spark, root), batch), root, f"v{number}")
    return number


def current_complaints(ledger: DataFrame) -> DataFrame:
    """Ledger rows as published: each complaint's state and whether its flag says current."""
    return ledger.select(*[c for c in LEDGER_COLUMNS if c != "is_current"],
                         F.coalesce(F.col("is_current"), F.lit(False)).alias("flag_agrees"))
