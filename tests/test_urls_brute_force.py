"""URL resolution checked row by row against a plain-Python reading of the same rules."""

from __future__ import annotations

import os
import re
from urllib.parse import parse_qsl

import pytest

from conftest import data_dir
from signalgrade import jobs

ID = re.compile(r"[a-z][a-z0-9]{4,9}\Z")
KEYS = ("cspId", "cspid", "csp_id", "id")


def _first(pairs, key):
    for k, v in pairs:
        if k == key:
            return v
    return None


def _split(url):
    m = re.match(r"^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)([^?#]*)(\?[^#]*)?(#.*)?$", url, re.S)
    scheme, host, path, query, frag = m.groups()
    return scheme, host, path, (query or "?")[1:], (frag[1:] if frag else "")


def resolve(url):
    scheme, host, path, query, frag = _split(url)
    pairs = parse_qsl(query, keep_blank_values=True)
    cand, source = None, None
    for k in KEYS:
        v = _first(pairs, k)
        if v:
            cand, source = v, "query"
            break
    if cand is None and frag:
        v = _first(parse_qsl(frag, keep_blank_values=True), "cspId") if "=" in frag else frag
        if v:
            cand, source = v, "fragment"
    if cand is None and not path.startswith("/payout/"):
        segs = [s for s in path.split("/") if s]
        if segs and "." not in segs[-1] and ID.match(segs[-1].lower()):
            cand, source = segs[-1], "path"
    if cand is None:
        return None, None
    c = cand.strip().lower()
    return (c if ID.match(c) else None), source


def view(url):
    scheme, host, path, query, frag = _split(url)
    t = _first(parse_qsl(query, keep_blank_values=True), "track")
    if t in ("A", "B"):
        return t
    return "B" if re.search(r"service[-_]?sla", path + host, re.I) else "A"


def canonical(url):
    scheme, host, path, query, frag = _split(url)
    segs = [s for s in path.split("/") if s]
    last = segs[-1].lower() if segs else ""
    if not (ID.match(last) and "." not in last):
        return None
    return f"{scheme}://{host}/" + "".join(s + "/" for s in segs[:-1]) + "?cspId=" + last


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_url_queries_match_plain_python(spark, name):
    folder = data_dir(name)
    if not os.path.isdir(folder):
        pytest.skip("no tables")
    urls = {r.request_id: r.url for r in spark.read.parquet(f"{folder}/page_requests.parquet").collect()}
    ids = {r.request_id: (r.provider_id, r.source) for r in jobs.request_provider_ids(spark, folder).collect()}
    views = {r.request_id: r.view for r in jobs.request_views(spark, folder).collect()}
    links = {r.request_id: r.canonical_url for r in jobs.canonical_links(spark, folder).collect()}
    assert set(ids) == set(urls)
    bad = [(u, ids[i], resolve(u)) for i, u in urls.items() if ids[i] != resolve(u)]
    assert not bad, bad[:5]
    assert not [(u, views[i]) for i, u in urls.items() if views[i] != view(u)]
    assert not [(u, links[i]) for i, u in urls.items() if links[i] != canonical(u)]


def test_payout_lookup_and_daily_reach(spark):
    import datetime as dt
    folder = data_dir("sf0.01")
    reqs = spark.read.parquet(f"{folder}/page_requests.parquet").collect()
    paid = {r.provider_id: r.amount for r in jobs.payout_notices(spark, folder).collect()}
    got = {r.request_id: (r.provider_id, r.status, r.amount) for r in jobs.lookup_payouts(spark, folder).collect()}
    want = {}
    for r in reqs:
        if _split(r.url)[2].startswith("/payout/"):
            pid = resolve(r.url)[0]
            status = "no_id" if pid is None else ("paid" if pid in paid else "not_paid")
            want[r.request_id] = (pid, status, paid.get(pid) if status == "paid" else None)
    assert got == want
    per_day, ids = {}, {}
    for r in reqs:
        day = (r.requested_at + dt.timedelta(minutes=330)).date()
        ids.setdefault(day, set()).add(r.request_id)
        pid = resolve(r.url)[0]
        if pid is not None:
            per_day.setdefault(day, set()).add(pid)
    for r in jobs.approx_daily_reach(spark, folder).collect():
        exact = len(per_day.get(r.business_date, ()))
        assert r.requests == len(ids[r.business_date])
        assert r.providers_est == exact if exact < 100 else abs(r.providers_est - exact) <= 0.05 * exact


def test_attribution_and_funnel_match_plain_python(spark):
    import datetime as dt
    folder = data_dir("sf0.01")
    reqs = {r.request_id: r for r in spark.read.parquet(f"{folder}/page_requests.parquet").collect()}
    bands = {(r.provider_id, r.view): r.band for r in jobs.scorecard(spark, folder).collect()}
    want = {}
    for rid, r in reqs.items():
        if _split(r.url)[2].startswith("/payout/"):
            continue
        pid, v = resolve(r.url)[0], view(r.url)
        status = "no_id" if pid is None else ("ok" if (pid, v) in bands else "not_ready")
        band = bands.get((pid, v)) if status == "ok" else None
        label = f"Scorecard_View_{v}_{band}" if status == "ok" else None
        want[rid] = (pid, v, status, band, label, (r.requested_at + dt.timedelta(minutes=330)).date())
    got = {r.request_id: tuple(r)[1:] for r in jobs.attribute_requests(spark, folder).collect()}
    assert got == want
    funnel = {}
    for pid, v, status, band, _, day in want.values():
        f = funnel.setdefault((day, v, status), [0, set(), 0])
        f[0] += 1
        if pid is not None:
            f[1].add(pid)
        f[2] += band == "green"
    got_f = {(r.business_date, r.view, r.status): (r.requests, r.providers, r.green)
             for r in jobs.request_daily_funnel(spark, folder).collect()}
    assert got_f == {k: (a, len(b), c) for k, (a, b, c) in funnel.items()}
