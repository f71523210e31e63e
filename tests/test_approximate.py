"""Merged sketches against exact ranks."""

from __future__ import annotations

import datetime as dt
import random

from signalgrade.plans.approximate import daily_power_sketches, partner_power_quantiles

DAY = dt.date(2026, 12, 20)


def test_merged_days_lie_near_exact_ranks(spark):
    rng = random.Random(4)
    rows = [(rng.choice([1, 1, 2]), DAY - dt.timedelta(days=age), rng.gauss(-20 - age / 4, 3)) for age in range(-1, 35) for _ in range(900)]
    odd = [(1, DAY, None), (1, DAY, -40.0), (3, DAY, 0.0), (4, DAY - dt.timedelta(days=6), -21.0), (None, DAY, -22.0)]
    pings = spark.createDataFrame(rows + odd, "partner_id long, reading_date date, optical_avg double")
    got = {(r.partner_id, r.days): r for r in partner_power_quantiles(daily_power_sketches(pings), DAY).collect()}
    assert set(got) == {(p, d) for p in (1, 2, None) for d in (1, 7, 30)} | {(4, 7), (4, 30)}
    assert got[4, 7][2:] == (1, -21.0, -21.0, -21.0)
    for partner in (1, 2):
        for days in (1, 7, 30):
            own = [v for p, day, v in rows if p == partner and 0 <= (DAY - day).days < days]
            r = got[partner, days]
            assert r.readings == len(own)
            for value, rank in ((r.p10, 0.1), (r.p50, 0.5), (r.p90, 0.9)):
                assert abs(sum(v <= value for v in own) / len(own) - rank) < 0.015
    assert partner_power_quantiles(daily_power_sketches(pings.limit(0)), DAY).count() == 0
