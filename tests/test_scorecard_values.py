"""Message codes, complaint windows and the daily settlement map on small tables with worked results."""

from __future__ import annotations

import datetime as dt
from signalgrade.plans.settlement import settlement_daily_map


def test_daily_settlement_map(spark):
    start = dt.date(2026, 11, 16)
    people = spark.createDataFrame([("a", "A", start), ("b", "B", start), ("u", None, start)], "provider_id string, track string, joined_on date")
    rollups = spark.createDataFrame([("a", dt.date(2026, 12, 10), 1, 10, True), ("a", dt.date(2026, 12, 11), 8, 10, True), ("a", dt.date(2026, 12, 12), 9, 10, True)],
                                    "provider_id string, signal_date date, ok_pings long, all_pings long, is_current boolean")
    complaints = spark.createDataFrame([("b", "SERVICE_ISSUE", dt.datetime(2026, 12, 1, 9), True, True), ("b", "SERVICE_ISSUE", dt.datetime(2026, 12, 1, 23), None, True)],
                                       "provider_id string, primary_class string, opened_at timestamp_ntz, resolved_within_tat boolean, is_current boolean")
    rows = {(r.provider_id, r.day.isoformat()): (r.days_left, r.in_window, r.day_pct, r.window_pct) for r in
            settlement_daily_map(people, rollups, complaints, start).collect()}
    assert len(rows) == 90
    assert rows["a", "2026-12-10"] == (5, False, 10.0, None)
    assert rows["a", "2026-12-11"] == (4, True, 80.0, 80.0)
    assert rows["a", "2026-12-12"] == (3, True, 90.0, 85.0)
    assert rows["b", "2026-11-30"] == (15, False, None, None)
    assert rows["b", "2026-12-01"] == (14, True, 50.0, 50.0)
    assert rows["u", "2026-12-12"][2:] == (None, None)
