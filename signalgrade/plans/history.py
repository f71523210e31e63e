"""History and backfills: calendar, monthly tracks, daily and rolling rates, and the
per-day replay of the refresh.

Backfills never rerun the daily plan once per date.  Each input row is expanded to the
(bounded) set of business dates whose window contains it, or carried forward with a
window function, and one aggregation then produces every date at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalgrade.functions.calendar import billing_cycle, cycle_label, grade_days
from signalgrade.functions.scoring import classify_track, ratio_pct, round_half_up
from signalgrade.operators.relational import current_rows, date_between, first_k, first_per_key, materialize
from signalgrade.plans.metrics import provider_tracks, service_complaints
from signalgrade.plans.settlement import enrolled_providers
from signalgrade.plans.worklists import active_only, device_sums
from signalgrade.policy import DEFAULT_POLICY, Policy

_SNAPSHOT_REST = ("lookback_start", "lookback_end", "active_connections", "optical_ok_rate",
                  "sla_pass_rate", "is_current", "synced_at")


def billing_calendar(snapshots: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Billing cycle, days left, window flags and caption for every snapshot date."""
    days = snapshots.select(F.col("snapshot_date").alias("business_date")).distinct()
    cyc = billing_cycle(F.col("business_date"), policy)
    out = days.select("business_date", cyc.alias("c")).select(
        "business_date", "c.cycle_start", "c.cycle_end", F.col("c.days_left").cast("int").alias("days_left"))
    return out.select(
        "business_date", "cycle_start", "cycle_end", "days_left",
        (F.col("days_left") <= grade_days(F.lit("A"), policy)).alias("in_window_a"),
        (F.col("days_left") <= grade_days(F.lit("B"), policy)).alias("in_window_b"),
        cycle_label(F.col("cycle_start"), F.col("cycle_end")).alias("cycle_label"),
    )


def monthly_openings(snapshots: DataFrame, first: dt.date | None, last: dt.date) -> DataFrame:
    """Per provider and calendar month: its first current snapshot's date and rate."""
    live = date_between(current_rows(snapshots), "snapshot_date", first, last) \
        .withColumn("month", F.trunc("snapshot_date", "month"))
    order = [F.col("snapshot_date").asc()] + [F.col(c).asc_nulls_last() for c in _SNAPSHOT_REST]
    first_rows = first_per_key(live, ["provider_id", "month"], order)
    return first_rows.select("provider_id", "month", F.col("snapshot_date").alias("opening_date"),
                             F.col("optical_ok_rate").alias("opening_rate"))


def track_history(snapshots: DataFrame, first: dt.date, last: dt.date,
                  policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Locked track per provider and month, with the previous month's track and a change flag."""
    m = monthly_openings(snapshots, first, last).withColumn(
        "track", classify_track(F.col("opening_rate"), policy))
    w = Window.partitionBy("provider_id").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev = F.when(prev_month == F.add_months(F.col("month"), -1), F.lag("track").over(w))
    return m.select("provider_id", "month", "opening_rate", "track", prev.alias("previous_track")) \
        .withColumn("changed", F.coalesce(F.col("previous_track").isNotNull()
                                          & (F.col("previous_track") != F.col("track")), F.lit(False)))


def enrolment_track_drift(enrolments: DataFrame, snapshots: DataFrame, as_of: dt.date,
                          policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Enrolled providers whose enrolment track differs from this month's locked track."""
    e = enrolled_providers(enrolments).select("provider_id", F.col("track").alias("enrolled_track"))
    t = provider_tracks(snapshots, as_of, policy).select("provider_id", F.col("track").alias("_t"))
    j = e.join(t, "provider_id", "left").withColumn("current_track", F.coalesce(F.col("_t"), F.lit("U")))
    return j.where(F.col("enrolled_track") != F.col("current_track")) \
        .select("provider_id", "enrolled_track", "current_track")


def daily_optical_rates(rollups: DataFrame, as_of: dt.date) -> DataFrame:
    rows = date_between(current_rows(rollups), "signal_date", None, as_of)
    d = rows.groupBy("provider_id", "signal_date").agg(
        F.sum("ok_pings").alias("ok_pings"), F.sum("all_pings").alias("all_pings"))
    return d.withColumn("optical_pct", ratio_pct(F.col("ok_pings"), F.col("all_pings")))


def rolling_optical_rates(rollups: DataFrame, as_of: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Trailing-window optical share per provider on each date it has rollups.

    Daily sums first, then a range window over the day number: per provider the window
    holds at most ``optical_days + 1`` daily rows.
    """
    d = daily_optical_rates(rollups, as_of).withColumn("_day", F.unix_date("signal_date"))
    w = Window.partitionBy("provider_id").orderBy("_day").rangeBetween(-policy.optical_days, 0)
    out = d.select(
        "provider_id", F.col("signal_date").alias("date"),
        F.sum("ok_pings").over(w).alias("ok_pings"), F.sum("all_pings").over(w).alias("all_pings"),
        F.count(F.lit(1)).over(w).cast("int").alias("window_dates"))
    return out.select("provider_id", "date", "ok_pings", "all_pings",
                      ratio_pct(F.col("ok_pings"), F.col("all_pings")).alias("optical_pct"), "window_dates")


def daily_sla_rates(complaints: DataFrame, as_of: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    rows = service_complaints(complaints, policy=policy).where(
        F.col("opened_at") < F.lit(dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time())))
    d = rows.groupBy("provider_id", F.to_date("opened_at").alias("opened_date")).agg(
        F.count(F.lit(1)).alias("complaints"),
        F.count_if(F.col("resolved_within_tat")).cast("long").alias("on_time"),
        F.count_if(F.col("resolved_at").isNull()).cast("long").alias("still_open"))
    return d.withColumn("sla_pct", ratio_pct(F.col("on_time"), F.col("complaints")))


def _spread(day: Column, span: int, first: dt.date, last: dt.date) -> Column:
    """The business dates in [first, last] whose trailing ``span``-day window holds ``day``."""
    lo = F.greatest(day, F.lit(first))
    hi = F.least(F.date_add(day, span), F.lit(last))
    return F.explode(F.sequence(lo, hi))


def _markers(snapshots: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """(provider_id, as_of) for every business date on which the provider has a snapshot so far."""
    live = date_between(current_rows(snapshots), "snapshot_date", None, last)
    start = live.groupBy("provider_id").agg(F.min("snapshot_date").alias("_first"))
    return start.where(F.col("_first") <= F.lit(last)).select(
        "provider_id", F.explode(F.sequence(F.greatest(F.col("_first"), F.lit(first)), F.lit(last))).alias("as_of"))


def _latest_as_of(snapshots: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per provider and business date, its newest snapshot on or before that date.

    The best row per snapshot date is carried forward with ``last(ignorenulls)`` over
    dates, an as-of join expressed as one window per provider.
    """
    live = date_between(current_rows(snapshots), "snapshot_date", None, last)
    order = [F.col(c).asc_nulls_last() for c in _SNAPSHOT_REST]
    best = first_per_key(live, ["provider_id", "snapshot_date"], order)
    snap = F.struct("lookback_start", "lookback_end", "active_connections")
    a = best.select("provider_id", F.col("snapshot_date").alias("d"), F.lit(0).alias("_m"), snap.alias("s"))
    b = _markers(snapshots, first, last).select(
        "provider_id", F.col("as_of").alias("d"), F.lit(1).alias("_m"), F.lit(None).cast(a.schema["s"].dataType).alias("s"))
    w = Window.partitionBy("provider_id").orderBy("d", "_m").rowsBetween(Window.unboundedPreceding, 0)
    carried = a.unionByName(b).withColumn("s", F.last("s", ignorenulls=True).over(w))
    return carried.where(F.col("_m") == 1).select("provider_id", F.col("d").alias("as_of"), "s.*")


def metrics_history(snapshots: DataFrame, rollups: DataFrame, complaints: DataFrame,
                    first: dt.date, last: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The provider metric inputs and track as each business date's refresh would compute them."""
    # One row per provider and date, read by the output, the SLA bounds and the openings join.
    latest = materialize(_latest_as_of(snapshots, first, last))
    tel_days = date_between(current_rows(rollups), "signal_date",
                            first - dt.timedelta(days=policy.optical_days), last) \
        .groupBy("provider_id", "signal_date").agg(F.sum("ok_pings").alias("ok"), F.sum("all_pings").alias("al"))
    tel = tel_days.withColumn("as_of", _spread(F.col("signal_date"), policy.optical_days, first, last)) \
        .groupBy("provider_id", "as_of").agg(F.sum("ok").alias("ok_pings"), F.sum("al").alias("all_pings"))
    bounds = latest.select("provider_id", "as_of", "lookback_start", "lookback_end")
    sla = lookback_counts(service_complaints(complaints, policy=policy), bounds)
    openings = monthly_openings(snapshots, first.replace(day=1), last)
    out = (latest.alias("l")
           .join(tel.alias("t"), (F.col("l.provider_id") == F.col("t.provider_id"))
                 & (F.col("l.as_of") == F.col("t.as_of")), "left")
           .join(sla.alias("s"), (F.col("l.provider_id") == F.col("s.provider_id"))
                 & (F.col("l.as_of") == F.col("s.as_of")), "left")
           .join(openings.alias("o"), F.col("l.provider_id").eqNullSafe(F.col("o.provider_id"))
                 & (F.col("o.month") == F.trunc(F.col("l.as_of"), "month"))
                 & (F.col("o.opening_date") <= F.col("l.as_of")), "left"))
    rate = F.col("o.opening_rate")
    return out.select(
        F.col("l.as_of").alias("as_of"), F.col("l.provider_id").alias("provider_id"),
        F.col("l.active_connections").alias("active_connections"),
        F.col("t.ok_pings").alias("ok_pings"), F.col("t.all_pings").alias("all_pings"),
        F.col("s.sla_ok").cast("long").alias("sla_ok"), F.col("s.sla_total").cast("long").alias("sla_total"),
        round_half_up(rate, 2).alias("opening_rate"),
        F.when(F.col("o.opening_date").isNull(), F.lit("U")).otherwise(classify_track(rate, policy)).alias("track"),
    )


def lookback_counts(complaints: DataFrame, bounds: DataFrame) -> DataFrame:
    """SLA counts for many lookback windows per provider without pairing each complaint
    with every window that holds it.

    Whole days strictly inside ``[lookback_start, lookback_end)`` are summed from per-day
    counts (a small provider-by-day table); only complaints on a window's first or last
    day are compared with its timestamps, an equi-join on (provider_id, day) that meets
    one or two windows per complaint.  Exact for any bounds; a NULL or empty window gives
    no row.
    """
    lo, hi = F.col("lookback_start"), F.col("lookback_end")
    windows = bounds.where(lo.isNotNull() & hi.isNotNull() & (lo < hi)) \
        .select("provider_id", "lookback_start", "lookback_end").distinct()
    keys = ["provider_id", "lookback_start", "lookback_end"]
    c = complaints.select("provider_id", "opened_at", F.to_date("opened_at").alias("day"),
                          F.coalesce(F.col("resolved_within_tat"), F.lit(False)).cast("long").alias("ok"))
    daily = c.groupBy("provider_id", "day").agg(F.count(F.lit(1)).alias("n"), F.sum("ok").alias("ok"))
    inner = (daily.alias("d").join(windows.alias("w"),
                                   (F.col("d.provider_id") == F.col("w.provider_id"))
                                   & (F.col("d.day") > F.to_date("w.lookback_start"))
                                   & (F.col("d.day") < F.to_date("w.lookback_end")), "inner")
             .select(*[F.col(f"w.{k}").alias(k) for k in keys], F.col("d.n").alias("n"), F.col("d.ok").alias("ok")))
    edges = windows.select(*keys, F.explode(F.array_distinct(F.array(
        F.to_date(lo), F.to_date(hi)))).alias("day"))
    edge = (c.join(edges, ["provider_id", "day"], "inner")
            .where((F.col("opened_at") >= lo) & (F.col("opened_at") < hi))
            .select(*keys, F.lit(1).cast("long").alias("n"), "ok"))
    per_window = inner.unionByName(edge).groupBy(*keys).agg(
        F.sum("n").alias("sla_total"), F.sum("ok").alias("sla_ok"))
    return bounds.join(per_window, keys, "inner").select(
        "provider_id", "as_of", "sla_ok", "sla_total")


def live_device_history(snapshots: DataFrame, accounts: DataFrame, pings: DataFrame,
                        active_devices: DataFrame, first: dt.date, last: dt.date,
                        policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per business date, optical-track provider and live active device: its trailing mean.

    Readings are reduced to one row per provider, device and day.  A device is live on date
    D only if it reported on one of D-3..D, so each reading day r yields the dates
    r..r+3 that come before the device's next reading day, each exactly once.  The trailing
    sums for D = r+k are one range window per provider and device, frame [k-15, 0] days
    around r, since no reading lies between r and D.  Work grows with device-days, and the
    window is keyed by device, so a hot partner spreads over many tasks.
    """
    openings = monthly_openings(snapshots, first.replace(day=1), last).where(
        F.col("opening_rate") < F.lit(float(policy.split_pct)))
    month_end = F.date_sub(F.add_months(F.col("month"), 1), 1)
    cohort = openings.select("provider_id", F.explode(F.sequence(
        F.greatest(F.col("opening_date"), F.lit(first)), F.least(month_end, F.lit(last)))).alias("as_of"))
    acc = current_rows(accounts).select("provider_id", "partner_id").distinct()
    readings = date_between(pings, "reading_date", first - dt.timedelta(days=policy.optical_days), last) \
        .where(F.col("optical_avg").isNotNull())
    daily = active_only(device_sums(readings, ("partner_id", "device_id", "reading_date")), active_devices)
    per_provider = daily.join(acc, "partner_id", "inner").groupBy("provider_id", "device_id", "reading_date").agg(
        F.sum("dbm_sum").alias("dbm_sum"), F.sum("readings").alias("readings"))
    w = Window.partitionBy("provider_id", "device_id").orderBy("_day")
    day = per_provider.withColumn("_day", F.unix_date("reading_date"))
    ks = range(policy.liveness_days + 1)
    sums = []
    for k in ks:
        frame = w.rangeBetween(k - policy.optical_days, 0)
        sums += [F.sum("dbm_sum").over(frame).alias(f"_s{k}"), F.sum("readings").over(frame).alias(f"_n{k}")]
    nxt = F.coalesce(F.lead("_day").over(w), F.lit(2 ** 31 - 1))
    windowed = day.select("provider_id", "device_id", "reading_date", "_day", nxt.alias("_next"), *sums)
    steps = [F.struct(F.lit(k).alias("k"), F.col(f"_s{k}").alias("s"), F.col(f"_n{k}").alias("n")) for k in ks]
    stepped = windowed.select("provider_id", "device_id", "reading_date", "_day", "_next",
                              F.explode(F.array(*steps)).alias("x"))
    as_of = F.date_add(F.col("reading_date"), F.col("x.k"))
    live = stepped.where((F.col("_day") + F.col("x.k") < F.col("_next"))
                         & (as_of >= F.lit(first)) & (as_of <= F.lit(last))).select(
        as_of.alias("as_of"), "provider_id", "device_id", (F.col("x.s") / F.col("x.n")).alias("mean_dbm"))
    return materialize(live.join(cohort, ["provider_id", "as_of"], "left_semi"))


def weak_count_history(snapshots: DataFrame, accounts: DataFrame, pings: DataFrame,
                       active_devices: DataFrame, first: dt.date, last: dt.date,
                       policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per business date and optical-track provider: weak live devices and how many are listed."""
    live = live_device_history(snapshots, accounts, pings, active_devices, first, last, policy)
    counts = live.groupBy("as_of", "provider_id").agg(
        F.count_if(F.col("mean_dbm") < F.lit(float(policy.weak_dbm))).cast("long").alias("weak_count"))
    top = first_k(live, ["as_of", "provider_id"], [F.col("mean_dbm").asc(), F.col("device_id").asc()], policy.top_k)
    listed = top.where(F.round("mean_dbm", 0) < F.lit(policy.weak_dbm)).groupBy("as_of", "provider_id").agg(
        F.count(F.lit(1)).cast("int").alias("listed"))
    return listed.join(counts, ["as_of", "provider_id"], "inner").select("as_of", "provider_id", "weak_count", "listed")



def weak_device_persistence(live: DataFrame, last: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per provider and device ever listed: dates listed, longest run of consecutive dates,
    the run ending on ``last`` (0 if not listed then) and the first and last listed dates.

    Listed means among the provider's k weakest live devices with a rounded mean below the
    floor on that date.  Runs are gaps-and-islands over one window per device.
    """
    top = first_k(live, ["as_of", "provider_id"], [F.col("mean_dbm").asc(), F.col("device_id").asc()], policy.top_k)
    listed = top.where(F.round("mean_dbm", 0) < F.lit(policy.weak_dbm)).select("provider_id", "device_id", "as_of")
    w = Window.partitionBy("provider_id", "device_id").orderBy("as_of")
    runs = listed.withColumn("_run", F.date_sub(F.col("as_of"), F.row_number().over(w).cast("int")))
    per_run = runs.groupBy("provider_id", "device_id", "_run").agg(
        F.count(F.lit(1)).alias("_len"), F.max("as_of").alias("_end"))
    stats = per_run.groupBy("provider_id", "device_id").agg(
        F.sum("_len").cast("int").alias("days_listed"), F.max("_len").cast("int").alias("longest_run"),
        F.coalesce(F.max(F.when(F.col("_end") == F.lit(last), F.col("_len"))), F.lit(0)).cast("int").alias("current_run"))
    span = listed.groupBy("provider_id", "device_id").agg(
        F.min("as_of").alias("first_listed"), F.max("as_of").alias("last_listed"))
    return stats.join(span, ["provider_id", "device_id"], "inner")

# ---------------------------------------------------------------- reference SQL (DuckDB)

DAILY_OPTICAL_RATES_SQL = """
SELECT provider_id, signal_date, CAST(sum(ok_pings) AS BIGINT) AS ok_pings, CAST(sum(all_pings) AS BIGINT) AS all_pings,
       CASE WHEN sum(all_pings) <> 0 THEN CAST(sum(ok_pings) AS DOUBLE) / sum(all_pings) * 100 END AS optical_pct
FROM telemetry_rollups WHERE is_current AND signal_date <= DATE '{as_of}' GROUP BY 1, 2
"""

ROLLING_OPTICAL_RATES_SQL = """
WITH d AS (SELECT provider_id, signal_date, sum(ok_pings) AS ok, sum(all_pings) AS al
           FROM telemetry_rollups WHERE is_current AND signal_date <= DATE '{as_of}' GROUP BY 1, 2)
SELECT a.provider_id, a.signal_date AS date, CAST(sum(b.ok) AS BIGINT) AS ok_pings,
       CAST(sum(b.al) AS BIGINT) AS all_pings,
       CASE WHEN sum(b.al) <> 0 THEN CAST(sum(b.ok) AS DOUBLE) / sum(b.al) * 100 END AS optical_pct,
       CAST(count(*) AS INTEGER) AS window_dates
FROM d a JOIN d b ON a.provider_id = b.provider_id
 AND b.signal_date BETWEEN a.signal_date - INTERVAL 15 DAY AND a.signal_date
GROUP BY 1, 2
"""

DAILY_SLA_RATES_SQL = """
SELECT provider_id, CAST(opened_at AS DATE) AS opened_date, count(*) AS complaints,
       count(*) FILTER (WHERE resolved_within_tat) AS on_time, count(*) FILTER (WHERE resolved_at IS NULL) AS still_open,
       count(*) FILTER (WHERE resolved_within_tat) * 100.0 / count(*) AS sla_pct
FROM complaints WHERE is_current AND primary_class = 'SERVICE_ISSUE'
  AND opened_at < CAST(DATE '{as_of}' + INTERVAL 1 DAY AS TIMESTAMP)
GROUP BY 1, 2
"""

TRACK_HISTORY_SQL = """
WITH f AS (
  SELECT provider_id, CAST(date_trunc('month', snapshot_date) AS DATE) AS month, optical_ok_rate AS opening_rate
  FROM (SELECT *, row_number() OVER (PARTITION BY provider_id, date_trunc('month', snapshot_date) ORDER BY snapshot_date,
            lookback_start NULLS LAST, lookback_end NULLS LAST, active_connections NULLS LAST,
            optical_ok_rate NULLS LAST, sla_pass_rate NULLS LAST, is_current NULLS LAST, synced_at NULLS LAST) AS rn
        FROM metric_snapshots WHERE is_current AND snapshot_date BETWEEN DATE '2026-08-01' AND DATE '{as_of}')
  WHERE rn = 1),
t AS (SELECT *, CASE WHEN opening_rate IS NULL THEN 'U' WHEN opening_rate < 75 THEN 'A' ELSE 'B' END AS track FROM f)
SELECT a.provider_id, a.month, a.opening_rate, a.track, b.track AS previous_track,
       coalesce(b.track IS NOT NULL AND b.track <> a.track, false) AS changed
FROM t a LEFT JOIN t b ON a.provider_id IS NOT DISTINCT FROM b.provider_id
 AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
"""

ENROLMENT_TRACK_DRIFT_SQL = """
WITH e AS (
  SELECT provider_id, CASE WHEN upper(trim(track)) IN ('A', 'B') THEN upper(trim(track)) ELSE 'U' END AS enrolled_track
  FROM (SELECT *, row_number() OVER (PARTITION BY provider_id ORDER BY joined_on, track NULLS LAST) AS rn FROM enrolments)
  WHERE rn = 1),
t AS ({provider_tracks})
SELECT e.provider_id, e.enrolled_track, coalesce(t.track, 'U') AS current_track
FROM e LEFT JOIN t ON t.provider_id = e.provider_id
WHERE e.enrolled_track <> coalesce(t.track, 'U')
"""

BILLING_CALENDAR_SQL = """
WITH d AS (SELECT DISTINCT snapshot_date AS business_date FROM metric_snapshots),
c AS (SELECT business_date,
        CAST(CASE WHEN day(business_date) >= 16 THEN date_trunc('month', business_date) + INTERVAL 15 DAY
             ELSE date_trunc('month', business_date) - INTERVAL 1 MONTH + INTERVAL 15 DAY END AS DATE) AS cycle_start
      FROM d),
e AS (SELECT *, CAST(cycle_start + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS cycle_end FROM c)
SELECT business_date, cycle_start, cycle_end, CAST(cycle_end - business_date AS INTEGER) AS days_left,
       cycle_end - business_date <= 5 AS in_window_a, cycle_end - business_date <= 15 AS in_window_b,
       '16 ' || ['जनवरी','फ़रवरी','मार्च','अप्रैल','मई','जून','जुलाई','अगस्त','सितंबर','अक्टूबर','नवंबर','दिसंबर'][month(cycle_start)]
       || ' से 15 ' || ['जनवरी','फ़रवरी','मार्च','अप्रैल','मई','जून','जुलाई','अगस्त','सितंबर','अक्टूबर','नवंबर','दिसंबर'][month(cycle_end)]
       || ' तक' AS cycle_label
FROM e
"""

_REST = ("lookback_start NULLS LAST, lookback_end NULLS LAST, active_connections NULLS LAST, "
         "optical_ok_rate NULLS LAST, sla_pass_rate NULLS LAST, is_current NULLS LAST, synced_at NULLS LAST")
