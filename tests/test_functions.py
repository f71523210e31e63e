"""Column functions on small hand-built rows, including odd ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from signalgrade.functions import addresses as A
from signalgrade.functions import calendar as C
from signalgrade.functions import formatting as Fm
from signalgrade.functions import scoring as S
from signalgrade.functions import urls as U

# Invented addresses: (JSON text, ticket area, device area).
ADDRESSES = [
    ('{"address":"12, Lake Road, Block C","city":"Rampur","pincode":"100001"}', "Lake Road · Rampur", "Lake Road · 100001"),
    ('{"address":"12, Lake Road","city":" ","pincode":100002}', "Lake Road · 100002", "Lake Road · 100002"),
    ('{"address":"12, Lake Road"}', "Lake Road", "Lake Road"),
    ('{"address":"No comma","city":"Rampur"}', "Rampur", ""),
    ('{"address":"12, ,Block C","pincode":"100003"}', "100003", "100003"),
    ('{"address":"12, Lake Road","pincode":""}', "Lake Road · ", "Lake Road · "),
    ("{broken", "", ""),
    (None, "", ""),
    ('{"city":"A","city":"B"}', "", ""),
    ("{'city':'Rampur'}", "", ""),
    ('{"address":"5, नया बाज़ार, गली 2","city":"रामपुर"}', "नया बाज़ार · रामपुर", "नया बाज़ार"),
]


def test_area_labels(spark):
    df = spark.createDataFrame([(a,) for a, _, _ in ADDRESSES], "a string")
    p = A.parse_address(F.col("a"))
    got = df.select(A.area_label(A.locality(p), A.place(p)), A.area_label(A.locality(p), A.pincode(p))).collect()
    assert [tuple(r) for r in got] == [(t, d) for _, t, d in ADDRESSES]


URLS = [
    ("/optical/?cspId=P00001", "p00001", "query", "A"),
    ("/service-sla/?csp_id=P00001", "p00001", "query", "B"),
    ("/service-sla/?cspId=&id=P00001&track=A", "p00001", "query", "A"),
    ("/optical/?cspid=%20P00001&track=b", "p00001", "query", "A"),
    ("/service_SLA/#P00001", "p00001", "fragment", "B"),
    ("/optical/?track=B#cspId=P00001", "p00001", "fragment", "B"),
    ("/service-sla/P00001", "p00001", "path", "B"),
    ("/optical/?cspId={{token}}&id=P00001", None, "query", "A"),
    ("/service-sla/index.html", None, None, "B"),
    ("/optical/?cspId=z99999", "z99999", "query", "A"),
    ("/optical/", "optical", "path", "A"),
    ("/optical/?cspId=P00001%0A", "p00001", "query", "A"),
    ("/optical/?cspId=ab+cd", None, "query", "A"),
    ("/payout/P00001", None, None, "A"),
    ("/payout/?cspId=P00001", "p00001", "query", "A"),
]


def test_resolve_provider_and_view(spark):
    df = spark.createDataFrame([("https://x.example.test" + u,) for u, *_ in URLS], "url string")
    r = U.resolve_provider_id(F.col("url"), ~U.is_payout_page(F.col("url")))
    got = df.select(r["provider_id"], r["source"], U.resolve_view(F.col("url"))).collect()
    assert [tuple(x) for x in got] == [(p, s, v) for _, p, s, v in URLS]


def test_canonical_url(spark):
    rows = [("https://h.example.test/scorecard/P00001?x=1#y", "https://h.example.test/scorecard/?cspId=p00001"),
            ("https://h.example.test/P00001", "https://h.example.test/?cspId=p00001"),
            ("https://h.example.test/a/b/index.html", None),
            ("https://h.example.test/a//Z12345/", "https://h.example.test/a/?cspId=z12345")]
    df = spark.createDataFrame(rows, "url string, want string")
    got = df.select(U.canonical_url(F.col("url")), "want").collect()
    assert all(a == b for a, b in got)


def test_billing_cycle_and_labels(spark):
    rows = [(dt.date(2024, 1, 15), dt.date(2024, 1, 15), 0), (dt.date(2024, 1, 16), dt.date(2024, 2, 15), 30),
            (dt.date(2024, 2, 16), dt.date(2024, 3, 15), 28), (dt.date(2026, 12, 20), dt.date(2027, 1, 15), 26)]
    df = spark.createDataFrame(rows, "d date, end date, left int")
    c = C.billing_cycle(F.col("d"))
    got = df.select(c["cycle_end"], c["days_left"], C.cycle_label(c["cycle_start"], c["cycle_end"])).collect()
    assert [(r[0], r[1]) for r in got] == [(e, l) for _, e, l in rows]
    assert got[3][2] == "16 दिसंबर से 15 जनवरी तक"


def test_business_date_crosses_midnight(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 15, 18, 30),)], "ts timestamp_ntz")
    assert df.select(C.business_date(F.col("ts"))).first()[0] == dt.date(2024, 1, 16)


def test_band_gap_and_shown(spark):
    rows = [(4, 5), (159, 200), (3, 4), (0, 5), (0, 0), (168, 194), (57, 100), (None, 10)]
    df = spark.createDataFrame(rows, "n long, d long")
    v = S.ratio_pct(F.col("n"), F.col("d"))
    got = df.select(S.band(v), S.gap_to_target(v), F.round(v, 0).cast("long")).collect()
    assert [r[0] for r in got] == ["green", "amber", "amber", "red", "idle", "green", "red", "idle"]
    assert got[5][1:] == (1, 87)
    assert got[6][1] == 24
    assert got[1][2] == 80
    assert got[4][1] is None


def test_track_line(spark):
    df = spark.createDataFrame([(74.996,), (75.0,), (None,), (74.995,)], "r double")
    got = df.select(S.classify_track(F.col("r")), S.round_half_up(F.col("r"), 2)).collect()
    assert [r[0] for r in got] == ["A", "B", "U", "A"]
    assert got[0][1] == 75.0 and got[3][1] == 75.0


def test_indian_grouping_and_pct(spark):
    df = spark.createDataFrame([(9677, 97.7), (10000, 100.0), (100000, 80.0), (5, 0.5)], "a long, p double")
    got = df.select(Fm.indian_number(F.col("a")), Fm.compact_pct(F.col("p"))).collect()
    assert [tuple(r) for r in got] == [("9,677", "97.7"), ("10,000", "100"), ("1,00,000", "80"), ("5", "0.5")]


def test_staged_resolution_equals_column_functions(spark):
    df = spark.createDataFrame([("https://x.example.test" + u,) for u, *_ in URLS], "url string")
    got = U.with_url_resolution(df).select("provider_id", "source", "view").collect()
    assert [tuple(x) for x in got] == [(p, s, v) for _, p, s, v in URLS]
