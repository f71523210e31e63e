"""Outages, spellings, visits and forecasts against plain computations on small or given tables."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from signalgrade import jobs
from signalgrade.plans import forecast
from signalgrade.plans.attribution import return_visits, scorecard_visits
from signalgrade.plans.network import optical_shifts, shared_outages
from signalgrade.plans.quality import enrolment_lift
from signalgrade.sources.tables import Tables

DAY = dt.date(2026, 12, 20)


def test_outages_equal_an_hourly_count(spark):
    rng, pings = random.Random(2), []
    places = {f"d{i}": rng.choice(["North", "South", None]) for i in range(14)}
    for device in places:
        quiet = rng.choice([(60, 200), (80, 160), (100, 240), (0, 0)])
        for hour in range(24 * 10):
            if not quiet[0] <= hour < quiet[1] and rng.random() < 0.2:
                pings += [(1, device, DAY - dt.timedelta(days=9 - hour // 24), hour % 24, -20.0)] * rng.choice([1, 2])
    pings += [(1, "d0", DAY, 5, None), (2, "d1", DAY, 3, -20.0), (1, "stranger", DAY, 3, -20.0)]
    addresses = [(d, f'{{"address": "x, {p}"}}' if p else "{}", dt.datetime(2026, 1, 1)) for d, p in places.items()]
    got = shared_outages(
        spark.createDataFrame(pings, "partner_id long, device_id string, reading_date date, reading_hour int, optical_avg double"),
        spark.createDataFrame([(d,) for d in places], "device_id string"),
        spark.createDataFrame(addresses, "device_id string, address string, added_time timestamp_ntz"), DAY, silent_hours=30)

    read = defaultdict(set)
    for partner, device, day, hour, value in pings:
        if value is not None and device in places:
            read[partner, device].add((day - DAY).days * 24 + hour)
    silent, size, end = defaultdict(int), defaultdict(int), 24
    for (partner, device), hours in read.items():
        if places[device]:
            size[partner, places[device]] += 1
            for a, b in zip(sorted(hours), [*sorted(hours)[1:], end]):
                for hour in range(a + 1, b) if b - a - 1 >= 30 else ():
                    silent[partner, places[device], hour] += 1
    want, start = [], dt.datetime.combine(DAY, dt.time())
    for partner, place in size:
        out = [h for h in range(-300, end) if silent[partner, place, h] >= max(3, size[partner, place] / 2)]
        for first in (h for h in out if h - 1 not in out):
            last = next(h for h in range(first, end + 1) if h not in out)
            want.append((partner, place, start + dt.timedelta(hours=first), last - first, size[partner, place],
                         max(silent[partner, place, h] for h in range(first, last)), last == end))
    assert want and sorted(map(tuple, got.collect())) == sorted(want)


def _one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_visits_equal_a_sorted_pass(spark):
    rng = random.Random(1)
    requests = [(i, dt.datetime(2026, 12, 15) + dt.timedelta(minutes=15 * rng.randint(0, 600)), f"https://optical.example.test/?cspId=A0000{rng.randint(1, 4)}X")
                for i in range(300)]
    requests += requests[:20]
    table = spark.createDataFrame(requests, "request_id long, requested_at timestamp_ntz, url string")
    bands = spark.createDataFrame([(dt.date(2026, 12, d), f"a0000{i}x", v, "red" if i % 2 else "green") for d in range(14, 20) for i in (1, 2, 3) for v in "AB"],
                                  "business_date date, provider_id string, view string, band string")
    got = {(r.view, r.band): (r.visits, r.providers, r.returned) for r in return_visits(scorecard_visits(table), bands, DAY).collect()}
    local, want = dt.timedelta(minutes=330), defaultdict(lambda: [0, set(), 0])
    for i in (1, 2, 3):
        times = sorted({(t, n) for n, t, url in requests if f"0000{i}X" in url})
        visits = []
        for t, _ in times:
            if visits and t - visits[-1][1] < dt.timedelta(minutes=30):
                visits[-1][1] = t
            else:
                visits.append([t, t])
        for visit, following in zip(visits, [*visits[1:], None]):
            if (visit[1] + local).date() < DAY:
                cell = want["A", "red" if i % 2 else "green"]
                cell[0] += 1
                cell[1].add(i)
                cell[2] += bool(following and following[0] - visit[1] <= dt.timedelta(hours=24))
    assert got == {k: (v[0], len(v[1]), v[2]) for k, v in want.items()}


def test_shifts_are_found_and_level_series_stay_silent(spark):
    rng = random.Random(3)
    days = [DAY - dt.timedelta(days=60 - i) for i in range(60)]
    rows = [("shifted", d, (70 if i < 25 else 82) + rng.uniform(-2, 2)) for i, d in enumerate(days)]
    rows += [("level", d, 80 + rng.uniform(-2, 2)) for d in days] + [("short", d, 50.0 + i * 9) for i, d in enumerate(days[:13])]
    rows += [("shifted", DAY, None), ("higher", DAY, None)] + [("higher", d, x + 10) for n, d, x in rows if n == "shifted"]
    got = optical_shifts(spark.createDataFrame(rows, "provider_id string, signal_date date, optical_pct double")).collect()
    assert {r.provider_id: r.shifted_on for r in got} == {"shifted": days[25], "higher": days[25]}
    assert all(10 < r.shift < 14 for r in got)


def test_a_shared_trend_gives_no_lift(spark):
    """Everyone gains ten points; one enrolled provider gains five more."""
    joined = dt.date(2026, 10, 16)
    rows = [(f"p{i}", joined + dt.timedelta(days=d), (60 if d < 0 else 70) + (5 if i == 0 and d >= 0 else 0), 100, True)
            for i in range(6) for d in range(-28, 28)]
    people = spark.createDataFrame([("p0", "A", joined), ("p1", "A", joined)], "provider_id string, track string, joined_on date")
    rollups = spark.createDataFrame(rows, "provider_id string, signal_date date, ok_pings long, all_pings long, is_current boolean")
    none = spark.createDataFrame([], "provider_id string, primary_class string, opened_at timestamp_ntz, resolved_within_tat boolean, is_current boolean")
    got = {r.provider_id: (r.similar, r.similar_change, r.lift) for r in enrolment_lift(people, rollups, none, DAY).collect()}
    assert got == {"p0": (4, 10.0, 5.0), "p1": (4, 10.0, 0.0)}


@pytest.fixture(scope="module")
def chances(spark):
    return {r.provider_id: (r.track, r.p_pass) for r in jobs.pass_forecast(spark, data_dir("sf0.1")).collect()}


def test_forecast_beats_the_share_of_its_track(spark, chances):
    passed = {r.provider_id: float(r.passed) for r in jobs.settle_cycle(spark, data_dir("sf0.1")).collect()}
    shares = {r.track: r.share for r in jobs.cycle_settlement_history(spark, data_dir("sf0.1")).where(F.col("cycle_end") < "2026-12-01")
              .groupBy("track").agg(F.avg(F.col("passed").cast("int")).alias("share")).collect()}
    error = sum((p - passed[i]) ** 2 for i, (_, p) in chances.items())
    assert error < sum((shares[t] - passed[i]) ** 2 for i, (t, _) in chances.items())


def test_forecast_reads_nothing_later(spark, chances):
    t, day = Tables(spark, data_dir("sf0.1")), dt.date(2026, 11, 30)
    starts = [dt.date(2026, m, 16) for m in (8, 9, 10, 11)]
    early = forecast.pass_forecast(t.enrolments, t.telemetry_rollups.where(F.col("signal_date") <= day),
                                   t.complaints.where(F.to_date("opened_at") <= day), starts[3], starts[:3], day).collect()
    assert len(early) == len(chances)
    assert all(0 <= r.p_pass <= 1 and abs(r.p_pass - chances[r.provider_id][1]) < 0.001 for r in early)
