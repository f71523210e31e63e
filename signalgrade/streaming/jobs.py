"""Incremental versions of batch results, as Structured Streaming queries.

Each job reads an input table as a file stream with its declared schema and keeps everything under
``root``.  Running it again with the same ``root`` resumes from its checkpoint: only new files are
read, and no row is lost or counted twice.

Totals and latest versions need no state store.  A micro-batch is reduced to a small partial result
that is written once, under the batch's number, and partial results are merged when they are read.
So a batch costs what its own rows cost, however much came before, and the same partial results
answer for any business date.  Request attribution drops repeats by id, which does need state, and
appends through the exactly-once file sink.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalgrade.operators.relational import current_rows, trailing_days
from signalgrade.plans import attribution, ledger
from signalgrade.policy import DEFAULT_POLICY, Policy
from signalgrade.sources.parts import read_parts, write_part
from signalgrade.sources.tables import stream_table


def _run(writer, root: str) -> None:
    """Process everything that has arrived since the last run, then stop."""
    writer.option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start().awaitTermination()


def _partial_results(rows: DataFrame, root: str, reduce: Callable[[DataFrame], DataFrame], schema: str) -> DataFrame:
    """Reduce each new micro-batch of ``rows``; return the partial results of all batches so far."""
    parts = f"{root}/parts"
    _run(rows.writeStream.foreachBatch(lambda batch, number: write_part(reduce(batch), parts, f"batch{number}")), root)
    return read_parts(rows.sparkSession, parts, schema)


def telemetry_totals_stream(spark: SparkSession, source: str, root: str, as_of: dt.date, policy: Policy = DEFAULT_POLICY,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Trailing-window ping totals per provider, accepting late rows for dates in the window.

    Partial sums are kept per provider and date, so the window can move on from one run to the next.
    """
    def sums(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.sum("ok_pings").alias("ok_pings"), F.sum("all_pings").alias("all_pings"), F.sum("rollup_rows").alias("rollup_rows"))

    rows = current_rows(stream_table(spark, source, "telemetry_rollups", max_files_per_trigger))
    days = _partial_results(rows, root, lambda batch: sums(batch.withColumn("rollup_rows", F.lit(1).cast("long")), "provider_id", "signal_date"),
                            "provider_id string, signal_date date, ok_pings long, all_pings long, rollup_rows long")
    return sums(trailing_days(days, "signal_date", policy.optical_days, as_of), "provider_id")


def device_last_seen_stream(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """First and last reporting date, rows and non-NULL readings per partner and device."""
    seen = _partial_results(
        stream_table(spark, source, "device_pings", max_files_per_trigger), root,
        lambda batch: batch.groupBy("partner_id", "device_id").agg(
            F.min("reading_date").alias("first_date"), F.max("reading_date").alias("last_date"),
            F.count(F.lit(1)).alias("rows"), F.count("optical_avg").alias("readings")),
        "partner_id long, device_id string, first_date date, last_date date, rows long, readings long")
    return seen.groupBy("partner_id", "device_id").agg(
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
        F.sum("rows").alias("rows"), F.sum("readings").alias("readings"))


def open_ticket_counts_stream(spark: SparkSession, source: str, root: str, policy: Policy = DEFAULT_POLICY,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Open service complaints per provider from the latest version of each complaint.

    Each batch keeps its own latest version per complaint, so a later version replaces an
    earlier one whatever batch it arrives in.
    """
    state = ("provider_id", "primary_class", "opened_at", "resolved_at")

    def latest(rows: DataFrame) -> DataFrame:
        newest = rows.groupBy("complaint_id").agg(F.max("synced_at").alias("synced_at"), F.max_by(F.struct(*state), "synced_at").alias("s"))
        return newest.select("complaint_id", "synced_at", "s.*")

    versions = _partial_results(stream_table(spark, source, "complaints", max_files_per_trigger), root, latest,
                                "complaint_id long, synced_at timestamp_ntz, provider_id string, primary_class string, "
                                "opened_at timestamp_ntz, resolved_at timestamp_ntz")
    waiting = latest(versions).where((F.col("primary_class") == policy.service_class) & F.col("resolved_at").isNull())
    return waiting.groupBy("provider_id").agg(F.count(F.lit(1)).alias("open_count"), F.min("opened_at").alias("oldest_opened_at"))


def request_attribution_stream(spark: SparkSession, source: str, root: str, scores: DataFrame, prefix: str = "Scorecard",
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Attribute scorecard requests as they arrive against a fixed published snapshot.

    Retried requests are dropped by request_id in the streaming de-duplication state; the
    snapshot side of the joins is static.  Output is appended through the file sink.
    """
    requests = stream_table(spark, source, "page_requests", max_files_per_trigger)
    attributed = attribution.attribute_requests(requests, scores, prefix)
    _run(attributed.writeStream.outputMode("append").format("parquet").option("path", f"{root}/result"), root)
    return spark.read.schema(attributed.schema).parquet(f"{root}/result")


def complaint_ledger_stream(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert every new complaint version into the ledger under ``root``; return its current state.

    A batch that is applied again after a stop changes nothing, since the same versions win.
    """
    rows = stream_table(spark, source, "complaints", max_files_per_trigger)
    _run(rows.writeStream.foreachBatch(lambda batch, number: ledger.apply_batch(spark, f"{root}/ledger", batch) and None), root)
    return ledger.current_complaints(ledger.read_ledger(spark, f"{root}/ledger"))
