"""Late data after a payout, and campaigns, on small tables with hand-worked results."""

from __future__ import annotations

import datetime as dt

from signalgrade.plans.attribution import campaign_report
from signalgrade.plans.settlement import settlement_corrections

START = dt.date(2026, 11, 16)
COMPLAINT = ("complaint_id long, provider_id string, primary_class string, opened_at timestamp_ntz, "
             "resolved_within_tat boolean, is_current boolean, synced_at timestamp_ntz")


def test_late_data_changes_a_settled_cycle(spark):
    early, late = dt.datetime(2026, 12, 16, 23), dt.datetime(2026, 12, 17)
    day, opened = dt.date(2026, 12, 15), dt.datetime(2026, 12, 10, 9)
    people = spark.createDataFrame([("Optical", "A", START), ("Service", "B", START), ("Same", "A", START)],
                                   "provider_id string, track string, joined_on date")
    rollups = spark.createDataFrame([("Optical", day, 9, 10, True, early), ("Optical", day, 0, 10, True, late),
                                     ("Same", day, 9, 10, True, early)],
                                    "provider_id string, signal_date date, ok_pings long, all_pings long, is_current boolean, synced_at timestamp_ntz")
    # The only current version came after the payout, which therefore saw the older one.
    complaints = spark.createDataFrame([(1, "Service", "SERVICE_ISSUE", opened, False, False, early),
                                        (1, "Service", "SERVICE_ISSUE", opened, True, True, late)], COMPLAINT)
    rows = settlement_corrections(people, rollups, complaints, START).collect()
    assert sorted(tuple(r) for r in rows) == [("Optical", "A", 90.0, 45.0, 10_000, 0, -10_000),
                                              ("Service", "B", 0.0, 100.0, 0, 10_000, 10_000)]


def test_campaigns_count_the_wrong_metric(spark):
    url = "https://optical.example.test/?utm_campaign="
    requests = spark.createDataFrame([(1, url + "May+1"), (1, url + "May+1"), (2, url + "May%201&utm_campaign=x"), (3, url), (4, url + "May+1")],
                                     "request_id long, url string")
    seen = spark.createDataFrame([(1, "a0001", "A", "ok"), (2, "b0001", "A", "ok"), (3, None, "A", "no_id"), (4, "u0001", "A", "ok")],
                                 "request_id long, provider_id string, view string, status string")
    tracks = spark.createDataFrame([("a0001", "A"), ("b0001", "B"), ("u0001", "U")], "provider_id string, track string")
    rows = campaign_report(requests, seen, tracks).collect()
    assert {tuple(r) for r in rows} == {("May 1", 3, 3, 0, 0, 1, 1), (None, 1, 0, 1, 0, 0, 0)}
