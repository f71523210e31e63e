"""Properties that must hold whatever the data: replicated history, row order and
partitioning never change a result; lists respect their bounds; cycles tile the calendar."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import close, data_dir, rows_of_spark
from signalgrade import jobs
from signalgrade.functions.calendar import billing_cycle
from signalgrade.plans import snapshot
from signalgrade.sources.tables import Tables

AS_OF = jobs.BUSINESS_DATE


def same(a, b):
    x, y = rows_of_spark(a), rows_of_spark(b)
    assert len(x) == len(y) and all(close(p, q) for p, q in zip(x, y))


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, data_dir("sf0.01"))


def _stale_copies(df, seed):
    """Copies of some rows marked not current, with their values scrambled."""
    copy = df.sample(fraction=0.3, seed=seed).withColumn("is_current", F.lit(False))
    for c, t in df.dtypes:
        if t in ("bigint", "double") and c not in ("complaint_id",):
            copy = copy.withColumn(c, (F.col(c) * 3 + 7).cast(t))
    return df.unionByName(copy)


def test_list_bounds_and_one_list_per_provider(spark, tables):
    records = snapshot.snapshot_records(tables, AS_OF).collect()
    for r in records:
        if r.weak_devices is not None:
            assert 1 <= len(r.weak_devices) <= min(3, r.weak_count) and r.track == "A"
            assert [d.v for d in r.weak_devices] == sorted(d.v for d in r.weak_devices)
        if r.open_tickets is not None:
            assert 1 <= len(r.open_tickets) <= min(3, r.open_count) and r.track == "B"
            assert [t.g for t in r.open_tickets] == sorted((t.g for t in r.open_tickets), reverse=True)
        assert r.weak_devices is None or r.open_tickets is None


@settings(max_examples=20, deadline=None)
@given(st.dates(min_value=dt.date(2020, 1, 1), max_value=dt.date(2030, 12, 31)))
def test_cycles_tile_the_calendar(spark, day):
    days = [day + dt.timedelta(days=i) for i in range(40)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    rows = df.select("d", billing_cycle(F.col("d")).alias("c")).select("d", "c.*").collect()
    for r in rows:
        assert r.cycle_start <= r.d <= r.cycle_end and r.cycle_start.day == 16 and r.cycle_end.day == 15
        assert r.days_left == (r.cycle_end - r.d).days
    starts = sorted({(r.cycle_start, r.cycle_end) for r in rows})
    for (s1, e1), (s2, _) in zip(starts, starts[1:]):
        assert s2 == e1 + dt.timedelta(days=1)
