"""Results that must agree with another computation: streams with batch, backfills with
daily runs, round trips with their source, sketches with exact answers, exact percentiles
with a brute-force ranking, and plans free of Python evaluation and cartesian products."""

from __future__ import annotations

import datetime as dt
import math
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import close, data_dir, rows_of_spark
from signalgrade import jobs
from signalgrade.plans import history, settlement, snapshot
from signalgrade.sources.tables import Tables

AS_OF = jobs.BUSINESS_DATE


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def tables(spark, folder):
    return Tables(spark, folder)


@pytest.fixture()
def out_dir(spark):
    spark.conf.set("signalgrade.outputDir", tempfile.mkdtemp(prefix="signalgrade-out-"))
    yield
    spark.conf.unset("signalgrade.outputDir")


def same(a, b):
    x, y = rows_of_spark(a), rows_of_spark(b)
    assert len(x) == len(y) and all(close(p, q) for p, q in zip(x, y))


def test_streams_equal_batch(spark, folder, tables, out_dir):
    same(jobs.stream_telemetry_totals(spark, folder), jobs.telemetry_totals(spark, folder))
    pings = tables.device_pings
    same(jobs.stream_device_last_seen(spark, folder),
         pings.groupBy("partner_id", "device_id").agg(
             F.min("reading_date"), F.max("reading_date"), F.count(F.lit(1)), F.count("optical_avg")))
    same(jobs.stream_request_attribution(spark, folder), jobs.attribute_requests(spark, folder))


def test_stream_open_counts_equal_latest_versions(spark, folder, out_dir):
    ledger = jobs.complaints_current_merge(spark, folder)
    brute = ledger.where((F.col("primary_class") == "SERVICE_ISSUE") & F.col("resolved_at").isNull()) \
        .groupBy("provider_id").agg(F.count(F.lit(1)), F.min("opened_at"))
    same(jobs.stream_open_ticket_counts(spark, folder), brute)


def test_ledger_is_idempotent_and_order_free(spark, tables, out_dir):
    from signalgrade.plans import ledger
    rows = tables.complaints
    once = ledger.merge_versions(None, rows)
    twice = ledger.merge_versions(once, rows.orderBy(F.rand(7)))
    same(once, twice)
    assert once.count() == rows.select("complaint_id").distinct().count()


def test_snapshot_round_trip(spark, folder, out_dir):
    reload = jobs.snapshot_reload(spark, folder)
    records = jobs.snapshot_records(spark, folder)
    cols = records.columns
    same(reload.where("form = 'lines'").select(cols), records)
    same(reload.where("form = 'document'").select(cols), records)
    same(jobs.snapshot_refresh(spark, folder), records)


def test_upsert_equals_fresh_and_repeats_cleanly(spark, tables):
    before, after = AS_OF - dt.timedelta(days=1), AS_OF
    fresh = snapshot.snapshot_records(tables, after)
    old = snapshot.snapshot_records(tables, before)
    merged = snapshot.snapshot_upsert(old, fresh, before, after)
    same(merged.drop("updated_on"), fresh)
    again = snapshot.snapshot_upsert(merged, fresh, before, after)
    same(again, merged)


def test_history_last_cycle_equals_single_cycle(spark, tables):
    start = dt.date(2026, 11, 16)
    hist = settlement.settle_cycles(tables.enrolments, tables.telemetry_rollups, tables.complaints,
                                    [dt.date(2026, 10, 16), start])
    one = settlement.settle_cycle(tables.enrolments, tables.telemetry_rollups, tables.complaints, start)
    same(hist.where(F.col("cycle_start") == F.lit(start)).select(one.columns),
         one.where(F.col("joined_on") <= F.lit(dt.date(2026, 12, 15))))


def _nearest_rank(values, p):
    v = sorted(values)
    return v[max(1, math.ceil(p * len(v))) - 1]


def test_exact_percentiles_brute_force(spark, folder):
    prof = {(r.provider_id, r.month): r for r in jobs.resolution_time_profile(spark, folder).collect()}
    raw = {}
    from signalgrade.plans.audits import once_per_complaint
    c = once_per_complaint(Tables(spark, folder).complaints.where(
        "is_current AND primary_class = 'SERVICE_ISSUE' AND resolved_at IS NOT NULL AND resolved_at >= opened_at"))
    for r in c.select("provider_id", F.trunc(F.to_date("opened_at"), "month").alias("m"),
                      (F.timestamp_diff("MICROSECOND", "opened_at", "resolved_at") / 3.6e9).alias("h")).collect():
        raw.setdefault((r.provider_id, r.m), []).append(r.h)
    assert set(prof) == set(raw)
    for key, vals in raw.items():
        assert prof[key].resolved == len(vals)
        assert prof[key].p50_hours == pytest.approx(_nearest_rank(vals, 0.5))
        assert prof[key].p90_hours == pytest.approx(_nearest_rank(vals, 0.9))


QUERY_NAMES = ["provider_metrics", "weak_connections", "open_tickets", "scorecard", "settle_cycle",
               "attribute_requests", "metrics_history", "weak_count_history", "resolution_time_profile",
               "input_validation_report", "cycle_settlement_history", "request_daily_funnel",
               "partner_daily_optical", "approx_daily_reach", "duplicate_current_connections"]


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, folder, name):
    plan = getattr(jobs, name)(spark, folder)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
                "SortAggregate", "Expand"):
        assert bad not in plan, bad


def test_date_filters_reach_the_scan(spark, folder):
    plan = jobs.live_device_health(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(reading_date,2026-12-05)" in plan


@pytest.mark.parametrize("name", ["weak_connections", "open_tickets"])
def test_top_k_lists_limit_rows_before_the_shuffle(spark, folder, name):
    """A hot provider sends at most k rows per task: the plan keeps a partial group limit."""
    plan = getattr(jobs, name)(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_exact_percentiles_on_a_hot_group_with_ties(spark):
    """One group holds most rows, many values repeat and some sit on bucket edges."""
    from signalgrade.operators.quantiles import exact_percentiles
    import random
    rnd = random.Random(5)
    rows = [("hot", float(rnd.choice([0.25, 0.5, 4.0, 4.0, 4.0]) if i % 3 else rnd.random() * 50)) for i in range(3000)]
    rows += [("cold", float(v)) for v in (1.0, 2.0, 2.0, 9.5)] + [("one", 7.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in exact_percentiles(df, ["g"], "v", [0.1, 0.5, 0.9], ["p10", "p50", "p90"], 0.25).collect()}
    for g in ("hot", "cold", "one"):
        vals = [v for k, v in rows if k == g]
        assert (got[g].p10, got[g].p50, got[g].p90) == tuple(_nearest_rank(vals, p) for p in (0.1, 0.5, 0.9))


def test_scorecard_history_on_last_date_equals_own_track_scorecard(spark, folder):
    hist = jobs.scorecard_history(spark, folder).where(F.col("as_of") == F.lit(AS_OF))
    own = jobs.scorecard_own_track(spark, folder)
    same(hist.select("provider_id", "view", "value", "band", "gap", "days_left", "in_window"),
         own.select("provider_id", "view", "value", "band", "gap", "days_left", "in_window"))
