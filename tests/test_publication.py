"""Publication of snapshots, and small cases worked out by hand."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from signalgrade import jobs
from signalgrade.operators.quantiles import exact_percentiles
from signalgrade.plans import attribution, settlement
from signalgrade.sources import snapshot_io


def records(spark, n):
    rows = [(f"p{i:04d}\"é", "A", i, None, None, 1, 2, 50.0, None, None, None, None) for i in range(n)]
    return spark.createDataFrame(rows, snapshot_io.RECORD_SCHEMA)


def meta(written):
    return written.agg(F.count("*").alias("provider_count")).select(
        *[F.col(f.name) if f.name == "provider_count" else F.lit(None).cast(f.dataType).alias(f.name)
          for f in snapshot_io.META_SCHEMA.fields])


@pytest.mark.parametrize("n", [0, 1, 3000])
def test_document_is_one_json_object_at_every_size(spark, tmp_path, n):
    path = snapshot_io.write_snapshot(records(spark, n).repartition(5), meta, str(tmp_path), snapshot_io.new_run_id())
    parts = sorted(glob.glob(f"{path}/document/part-*"))
    document = json.loads("".join(open(p, encoding="utf-8").read() for p in parts))
    assert document["meta"]["provider_count"] == n and len(document["data"]) == n
    assert snapshot_io.read_snapshot(spark, path, "document").exceptAll(records(spark, n)).count() == 0
    assert snapshot_io.read_snapshot(spark, path, "document").count() == n


def test_a_stopped_run_leaves_the_last_snapshot_published(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    first = snapshot_io.write_snapshot(records(spark, 2), meta, root, snapshot_io.new_run_id())

    def stop(*_):
        raise KeyboardInterrupt

    for step in ("read_snapshot", "_document_lines"):
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(snapshot_io, step, stop)
            snapshot_io.write_snapshot(records(spark, 3), meta, root, snapshot_io.new_run_id())
        assert snapshot_io.current_run(spark, root) == first
    last = snapshot_io.write_snapshot(records(spark, 4), meta, root, snapshot_io.new_run_id(), document=False)
    assert snapshot_io.current_run(spark, root) == last


def test_percentiles_of_groups_with_null_keys(spark):
    df = spark.createDataFrame([(None, 1, float(v)) for v in (5, 1, 3, 9)] + [("a", None, 2.0)], "k string, m int, v double")
    got = exact_percentiles(df, ["k", "m"], "v", [0.5, 0.9], ["p50", "p90"], 0.25).collect()
    assert {tuple(r) for r in got} == {(None, 1, 3.0, 9.0), ("a", None, 2.0, 2.0)}


def test_paid_ids_that_differ_in_case(spark):
    settled = spark.createDataFrame(
        [("P000001", "A", dt.date(2026, 11, 1), 90.0, True, 30, 10000), ("p000001", "B", dt.date(2026, 11, 1), 85.0, True, 15, 5000),
         ("Q000001", "A", dt.date(2026, 11, 1), 10.0, False, 30, 0)],
        "provider_id string, track string, joined_on date, graded_pct double, passed boolean, days int, amount int")
    assert {(r.provider_id, r.amount) for r in settlement.payout_notices(settled).collect()} == {("p000001", 10000), ("p000001", 5000)}
    url = "https://a.test/payout/index.html?cspId="
    requests = spark.createDataFrame([("r1", url + "P000001"), ("r2", url + "q000001"), ("r3", url)], "request_id string, url string")
    requests = requests.withColumn("requested_at", F.current_timestamp())
    got = attribution.payout_page_views(requests, settlement.paid_by_id(settled), "https://s.test/settle.html").collect()
    assert {tuple(r) for r in got} == {
        ("r1", "p000001", "paid", "Scorecard_Celebrate_B", "https://s.test/settle.html?cspId=p000001"),
        ("r2", "q000001", "not_paid", None, "https://s.test/settle.html?cspId=q000001"), ("r3", None, "no_id", None, None)}


def test_settled_cycle_follows_the_business_date(spark):
    assert jobs.settled_cycle_start(spark) == dt.date(2026, 11, 16)
    spark.conf.set("signalgrade.asOf", "2027-01-20")
    try:
        assert jobs.settled_cycle_start(spark) == dt.date(2026, 12, 16)
    finally:
        spark.conf.unset("signalgrade.asOf")


@pytest.mark.parametrize("name", ["band_distribution", "report_links", "attribute_requests", "request_daily_funnel"])
def test_bands_and_links_never_read_device_tables(spark, name, tmp_path):
    for table in ("metric_snapshots", "telemetry_rollups", "complaints", "page_requests"):
        os.symlink(os.path.join(data_dir("sf0.001"), f"{table}.parquet"), tmp_path / f"{table}.parquet")
    assert getattr(jobs, name)(spark, str(tmp_path)).count() > 0
