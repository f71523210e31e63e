"""Pipelines on small hand-built tables whose answers are worked out by hand.

Every provider, device, complaint and address below is made up for the test.
"""

from __future__ import annotations

import datetime as dt


from signalgrade.plans import settlement
from signalgrade.sources.tables import SCHEMAS

D = dt.date
TS = dt.datetime
AS_OF = D(2024, 1, 30)


def table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def snap(pid, d, rate, lo=None, hi=None, cn=10, current=True):
    lo = lo or TS(2023, 12, 1)
    hi = hi or TS(2024, 1, 30)
    return (pid, d, lo, hi, cn, rate, None, current, TS(2024, 1, 31))


def _pings(device, partner, means, last):
    return [(partner, device, last, h, m) for h, m in enumerate(means)]


def test_settlement_golden_prorating_and_gate(spark):
    enrol = table(spark, "enrolments", [(f"P{i}", "a", D(2024, 7, 16 + i)) for i in range(4)]
                  + [("Q1", " B ", D(2024, 7, 16)), ("Q2", None, D(2024, 7, 16)), ("Q3", "A", D(2024, 8, 20))])
    roll = table(spark, "telemetry_rollups", [(f"P{i}", D(2024, 8, 11), 80, 100, True, TS(2024, 8, 12))
                                              for i in range(4)] + [("P0", D(2024, 8, 10), 0, 100, True, TS(2024, 8, 12))])
    comp = table(spark, "complaints", [
        (1, "Q1", 1, "SERVICE_ISSUE", TS(2024, 8, 1), TS(2024, 8, 1, 1), True, True, TS(2024, 8, 2)),
        (2, "Q1", 1, "SERVICE_ISSUE", TS(2024, 7, 31), TS(2024, 8, 1, 1), False, True, TS(2024, 8, 2))])
    got = {r.provider_id: r for r in settlement.settle_cycle(enrol, roll, comp, D(2024, 7, 16)).collect()}
    assert [(got[f"P{i}"].days, got[f"P{i}"].amount) for i in range(4)] == [
        (31, 10000), (30, 9677), (29, 9355), (28, 9032)]
    assert got["P0"].passed and got["P0"].graded_pct == 80.0
    assert (got["Q1"].track, got["Q1"].graded_pct, got["Q1"].amount) == ("B", 100.0, 10000)
    assert (got["Q2"].track, got["Q2"].graded_pct, got["Q2"].passed) == ("U", None, False)
    assert (got["Q3"].days, got["Q3"].amount) == (0, 0)
    notes = {r.provider_id: r for r in settlement.payout_notices(
        settlement.settle_cycle(enrol, roll, comp, D(2024, 7, 16))).collect()}
    assert notes["p1"].amount_text == "9,677" and notes["p1"].prorated and notes["p0"].pct_text == "80"


def test_publication_rules(spark):
    from signalgrade.plans import snapshot
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField(n, t) for n, t in [
        ("provider_id", T.StringType()), ("active_connections", T.LongType()), ("ok_pings", T.LongType()),
        ("all_pings", T.LongType()), ("sla_ok", T.LongType()), ("sla_total", T.LongType()),
        ("opening_rate", T.DoubleType()), ("track", T.StringType())]])
    rows = [("Ab12345", None, 5, 0, 3, 4, 74.95, "A"),      # loses the collision: 'A' < 'a'
            ("ab12345", 7, 1, 2, 0, 0, 0.0, "B"),            # wins; zero complaints hide the SLA pair
            ("D00001", None, 5, 0, 3, 4, 74.95, "A"),        # zero pings hide both; 74.95 -> 75.0
            ("C99999", 3, None, None, None, None, 74.94, "A"),
            ("", 1, 1, 1, 1, 1, 50.0, "A"), (None, 1, 1, 1, 1, 1, 50.0, "A")]
    metrics = spark.createDataFrame(rows, schema)
    got = {r.provider_id: r for r in snapshot.sparse_record(snapshot.normalize_keys(metrics)).collect()}
    assert set(got) == {"ab12345", "d00001", "c99999"}
    a, d = got["ab12345"], got["d00001"]
    assert (a.active_connections, a.ok_pings, a.all_pings, a.sla_ok, a.sla_total, a.opening_rate, a.track) == (
        7, 1, 2, None, None, 0.0, "B")
    assert (d.active_connections, d.ok_pings, d.all_pings, d.sla_ok, d.sla_total, d.opening_rate) == (
        0, None, None, 3, 4, 75.0)
    assert got["c99999"].opening_rate == 74.9
