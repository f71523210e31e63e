"""Streams over several micro-batches and across a restart must equal the batch answer."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from conftest import close, data_dir, rows_of_spark
from signalgrade import jobs
from signalgrade.streaming import jobs as streams

AS_OF = jobs.BUSINESS_DATE


def same(a, b):
    x, y = rows_of_spark(a), rows_of_spark(b)
    assert len(x) == len(y) and all(close(p, q) for p, q in zip(x, y))


def split_copy(spark, folder, name, parts, order):
    """Copy one table into ``parts`` files ordered by ``order`` (each file is one batch)."""
    out = tempfile.mkdtemp(prefix="signalgrade-stream-in-")
    spark.read.parquet(f"{folder}/{name}.parquet").repartitionByRange(parts, order) \
        .write.mode("overwrite").parquet(f"{out}/{name}.parquet")
    return out


def test_telemetry_stream_in_batches_and_restart(spark):
    folder = data_dir("sf0.01")
    # Rows arrive in replication order, so late rows for window dates come in later batches.
    src = split_copy(spark, folder, "telemetry_rollups", 4, "synced_at")
    root = tempfile.mkdtemp(prefix="signalgrade-stream-")
    out = streams.telemetry_totals_stream(spark, src, root, AS_OF, max_files_per_trigger=1)
    want = jobs.telemetry_totals(spark, folder)
    same(out, want)
    # A second run on the same checkpoint finds nothing new and must not count rows again.
    out = streams.telemetry_totals_stream(spark, src, root, AS_OF, max_files_per_trigger=1)
    same(out, want)


def test_open_ticket_stream_with_versions_out_of_order(spark):
    folder = data_dir("sf0.01")
    # Random order: later versions of a complaint may arrive before earlier ones.
    src = split_copy(spark, folder, "complaints", 3, F.xxhash64("complaint_id", "synced_at"))
    root = tempfile.mkdtemp(prefix="signalgrade-stream-")
    out = streams.open_ticket_counts_stream(spark, src, root, max_files_per_trigger=1)
    c = spark.read.parquet(f"{folder}/complaints.parquet")
    latest = c.groupBy("complaint_id").agg(F.max_by(F.struct("provider_id", "primary_class", "opened_at",
                                                             "resolved_at"), "synced_at").alias("s")).select("s.*")
    want = latest.where("primary_class = 'SERVICE_ISSUE' AND resolved_at IS NULL").groupBy("provider_id") \
        .agg(F.count(F.lit(1)), F.min("opened_at"))
    same(out, want)


def test_device_stream_in_batches(spark):
    folder = data_dir("sf0.01")
    src = split_copy(spark, folder, "device_pings", 3, "reading_date")
    root = tempfile.mkdtemp(prefix="signalgrade-stream-")
    out = streams.device_last_seen_stream(spark, src, root, max_files_per_trigger=1)
    p = spark.read.parquet(f"{folder}/device_pings.parquet")
    same(out, p.groupBy("partner_id", "device_id").agg(
        F.min("reading_date"), F.max("reading_date"), F.count(F.lit(1)), F.count("optical_avg")))


def test_jobs_resume_with_new_files_and_a_later_date(spark):
    """Runs with new files in between equal one run over everything, on a later business date too."""
    folder, base = data_dir("sf0.01"), tempfile.mkdtemp(prefix="signalgrade-resume-")
    tables, keys = tempfile.mkdtemp(prefix="signalgrade-stream-in-"), {"telemetry_rollups": "synced_at", "complaints": "synced_at", "device_pings": "reading_date"}
    halves = {name: spark.read.parquet(f"{folder}/{name}.parquet").withColumn("half", F.pmod(F.xxhash64(key, F.lit(1)), F.lit(2)))
              for name, key in keys.items()}
    names = ["stream_telemetry_totals", "stream_open_ticket_counts", "stream_device_last_seen", "complaints_current_merge"]
    spark.conf.set("signalgrade.outputDir", base)
    try:
        for half, day in ((0, "2026-12-18"), (1, "2026-12-20")):
            spark.conf.set("signalgrade.asOf", day)
            for name, rows in halves.items():
                rows.where(F.col("half") == half).drop("half").write.mode("append").parquet(f"{tables}/{name}.parquet")
            results = [getattr(jobs, name)(spark, tables) for name in names]
            for name, got in zip(names, [getattr(jobs, name)(spark, tables) for name in names]):
                same(got, results[names.index(name)])
        spark.conf.unset("signalgrade.outputDir")
        same(results[0], jobs.telemetry_totals(spark, folder))
        for name, got in zip(names[1:], results[1:]):
            same(got, getattr(jobs, name)(spark, folder))
    finally:
        spark.conf.unset("signalgrade.outputDir")
        spark.conf.unset("signalgrade.asOf")
