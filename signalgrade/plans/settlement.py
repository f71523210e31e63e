"""Cycle settlement: grade each enrolled provider's window and pro-rate the bonus.

Grading windows are the last ``grade_days`` dates of a 16th-to-15th cycle.  Telemetry and
complaints are each reduced to one row per provider and cycle with a partial aggregation
before they meet the enrolments, so settlement scales with providers, not with raw rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalgrade.functions.calendar import cycle_end, cycle_start
from signalgrade.functions.formatting import compact_pct, indian_number
from signalgrade.functions.scoring import normalize_track, ratio_pct
from signalgrade.operators.relational import current_rows, date_between, first_per_key
from signalgrade.plans.snapshot import normalize_keys
from signalgrade.policy import DEFAULT_POLICY, Policy


def next_cycle_start(start: dt.date, policy: Policy = DEFAULT_POLICY) -> dt.date:
    """Start of the cycle after the one starting on ``start``."""
    return dt.date(start.year + start.month // 12, start.month % 12 + 1, policy.cycle_start_day)


def cycle_end_date(start: dt.date, policy: Policy = DEFAULT_POLICY) -> dt.date:
    """Last date of the cycle starting on ``start``."""
    return next_cycle_start(start, policy) - dt.timedelta(days=1)


def enrolled_providers(enrolments: DataFrame) -> DataFrame:
    """One row per provider: its earliest enrolment, track trimmed and upper-cased ('U' if not A/B)."""
    first = first_per_key(enrolments, ["provider_id"],
                          [F.col("joined_on").asc(), F.col("track").asc_nulls_last()])
    return first.select("provider_id", normalize_track(F.col("track")).alias("track"), "joined_on")


def _cycle_grades(rollups: DataFrame, complaints: DataFrame, first: dt.date, last_end: dt.date,
                  policy: Policy) -> DataFrame:
    """Per provider and cycle: window telemetry sums and window complaint counts."""
    tel = date_between(current_rows(rollups), "signal_date", first, last_end)
    tel = tel.withColumn("cycle_start", cycle_start(F.col("signal_date"), policy)).where(
        F.datediff(cycle_end(F.col("cycle_start")), F.col("signal_date")) < policy.grade_days_a)
    tel = tel.groupBy("provider_id", "cycle_start").agg(
        F.sum("ok_pings").alias("ok_sum"), F.sum("all_pings").alias("all_sum"))
    opened = F.to_date("opened_at")
    cmp = current_rows(complaints).where(
        (F.col("primary_class") == policy.service_class)
        & (F.col("opened_at") >= F.lit(dt.datetime.combine(first, dt.time())))
        & (F.col("opened_at") < F.lit(dt.datetime.combine(last_end + dt.timedelta(days=1), dt.time()))))
    cmp = cmp.withColumn("cycle_start", cycle_start(opened, policy)).where(
        F.datediff(cycle_end(F.col("cycle_start")), opened) < policy.grade_days_b)
    cmp = cmp.groupBy("provider_id", "cycle_start").agg(
        F.count_if(F.col("resolved_within_tat")).cast("long").alias("on_time"),
        F.count(F.lit(1)).alias("graded_complaints"))
    return tel.join(cmp, ["provider_id", "cycle_start"], "full_outer")


def settle_cycles(enrolments: DataFrame, rollups: DataFrame, complaints: DataFrame,
                  cycle_starts: Sequence[dt.date], policy: Policy = DEFAULT_POLICY,
                  only_enrolled_by_end: bool = True) -> DataFrame:
    """Settlement rows per enrolled provider and cycle.

    graded_pct: optical share over the last A-window dates for track A, on-time share of
    service complaints opened in the last B-window dates for track B, NULL for 'U' or with
    no denominator.  passed: graded_pct at or above target.  days: enrolled days in the
    cycle (inclusive), clamped to the cycle length.  amount: days / length of the bonus,
    rounded half up, when passed; else 0.
    """
    starts = sorted(cycle_starts)
    last_end = cycle_end_date(starts[-1], policy)
    people = enrolled_providers(enrolments).withColumn(
        "cycle_start", F.explode(F.array(*[F.lit(s) for s in starts])))
    people = people.withColumn("cycle_end", cycle_end(F.col("cycle_start")))
    if only_enrolled_by_end:
        people = people.where(F.col("joined_on") <= F.col("cycle_end"))
    grades = _cycle_grades(rollups, complaints, starts[0], last_end, policy)
    rows = people.join(grades, ["provider_id", "cycle_start"], "left")
    graded = (F.when(F.col("track") == "A", ratio_pct(F.col("ok_sum"), F.col("all_sum")))
              .when(F.col("track") == "B", ratio_pct(F.col("on_time"), F.col("graded_complaints"))))
    length = F.datediff(F.col("cycle_end"), F.col("cycle_start")) + 1
    days = F.datediff(F.col("cycle_end"), F.greatest(F.col("joined_on"), F.col("cycle_start"))) + 1
    days = F.least(F.greatest(days, F.lit(0)), length)
    rows = rows.select("provider_id", "track", "joined_on", "cycle_start", "cycle_end",
                       graded.alias("graded_pct"), days.alias("days"), length.alias("cycle_days"))
    passed = F.coalesce(F.col("graded_pct") >= F.lit(float(policy.target_pct)), F.lit(False))
    share = (F.col("days").cast("decimal(20,0)") * F.lit(policy.bonus)) / F.col("cycle_days")
    amount = F.when(passed, F.round(share, 0).cast("long")).otherwise(F.lit(0).cast("long"))
    return rows.select("provider_id", "cycle_start", "cycle_end", "track", "joined_on", "graded_pct",
                       passed.alias("passed"), F.col("days").cast("int").alias("days"),
                       amount.alias("amount"))


def settle_cycle(enrolments: DataFrame, rollups: DataFrame, complaints: DataFrame,
                 start: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One cycle, every enrolled provider (late joiners get 0 days and 0 rupees)."""
    return settle_cycles(enrolments, rollups, complaints, [start], policy,
                         only_enrolled_by_end=False).select(
        "provider_id", "track", "joined_on", "graded_pct", "passed", "days", "amount")


def settlement_corrections(enrolments: DataFrame, rollups: DataFrame, complaints: DataFrame, start: dt.date,
                           policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Providers whose grade or bonus has changed since payout day, and the rupees to correct.

    The payout, on the day after the cycle, saw what had been replicated by the end of that day:
    for a complaint that has only newer current versions, its newest version until then.
    """
    paid_until = F.lit(dt.datetime.combine(next_cycle_start(start, policy) + dt.timedelta(days=1), dt.time()))
    seen = F.col("synced_at") < paid_until
    live = complaints.groupBy("complaint_id").agg(
        F.max("is_current").alias("_live"), F.max(F.col("is_current") & seen).alias("_live_then"),
        F.max(F.when(seen, F.col("synced_at"))).alias("_newest_then")).where("_live")
    then = complaints.where(seen).join(live, "complaint_id").where(
        F.when(F.col("_live_then"), F.col("is_current")).otherwise(F.col("synced_at") == F.col("_newest_then")))
    then = then.withColumn("is_current", F.lit(True)).select(*complaints.columns)
    before = settle_cycle(enrolments, rollups.where(seen), then, start, policy).select(
        "provider_id", F.col("graded_pct").alias("graded_then"), F.col("amount").alias("amount_then"))
    now = settle_cycle(enrolments, rollups, complaints, start, policy).select(
        "provider_id", "track", F.col("graded_pct").alias("graded_now"), F.col("amount").alias("amount_now"))
    both = now.join(before, "provider_id")
    same = F.col("graded_then").eqNullSafe(F.col("graded_now")) & (F.col("amount_then") == F.col("amount_now"))
    return both.where(~same).select("provider_id", "track", "graded_then", "graded_now", "amount_then", "amount_now",
                                    (F.col("amount_now") - F.col("amount_then")).alias("correction"))


def completed_cycles(first_start: dt.date, as_of: dt.date, policy: Policy = DEFAULT_POLICY) -> list[dt.date]:
    """Starts of every cycle from ``first_start`` whose last date is before ``as_of``."""
    out, start = [], first_start
    while cycle_end_date(start, policy) < as_of:
        out.append(start)
        start = next_cycle_start(start, policy)
    return out


def payout_notices(settled: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Display-ready notices, one for every paid enrolment row (lower-cased id).

    Ids that differ only in case are different providers here: each is owed its own amount.
    """
    paid = settled.where(F.col("amount") > 0).withColumn("provider_id", F.lower("provider_id"))
    pct = F.round(F.col("graded_pct"), 1)
    return paid.select(
        "provider_id", "track",
        F.when(F.col("track") == "A", F.lit("optical")).otherwise(F.lit("sla")).alias("metric"),
        pct.alias("pct"), compact_pct(pct).alias("pct_text"),
        "amount", indian_number(F.col("amount")).alias("amount_text"),
        "joined_on", "days", (F.col("amount") < policy.bonus).alias("prorated"),
    )


def paid_by_id(settled: DataFrame) -> DataFrame:
    """One paid row per lower-cased id, for look-ups; of ids that collide, the greatest original."""
    return normalize_keys(settled.where(F.col("amount") > 0))


def payout_summary(settled: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Totals per track (A, B, U all present): enrolled, graded, passed, full, pro-rated, rupees."""
    aggs = []
    for t in ("A", "B", "U"):
        on = F.col("track") == t
        aggs += [
            F.count_if(on).cast("long").alias(f"enrolled_{t}"),
            F.count_if(on & F.col("graded_pct").isNotNull()).cast("long").alias(f"graded_{t}"),
            F.count_if(on & F.col("passed")).cast("long").alias(f"passed_{t}"),
            F.count_if(on & (F.col("amount") == policy.bonus)).cast("long").alias(f"full_{t}"),
            F.count_if(on & (F.col("amount") > 0) & (F.col("amount") < policy.bonus)).cast("long").alias(f"prorated_{t}"),
            F.coalesce(F.sum(F.when(on, F.col("amount"))), F.lit(0)).cast("long").alias(f"total_{t}"),
        ]
    wide = settled.agg(*aggs)
    rows = ", ".join(f"'{t}', enrolled_{t}, graded_{t}, passed_{t}, full_{t}, prorated_{t}, total_{t}"
                     for t in ("A", "B", "U"))
    return wide.selectExpr(
        f"stack(3, {rows}) AS (track, enrolled, graded, passed, full, prorated, total_amount)")


def settlement_daily_map(enrolments: DataFrame, rollups: DataFrame, complaints: DataFrame,
                         start: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per enrolled provider and cycle date: that date's graded reading and window flag.

    Track A reads the day's optical share, track B the day's on-time share of service
    complaints opened that day; ``in_window`` marks the dates that decide the bonus, and
    ``window_pct`` is the running grade over the window dates so far.
    """
    end = cycle_end_date(start, policy)
    people = enrolled_providers(enrolments).withColumn(
        "day", F.explode(F.sequence(F.lit(start), F.lit(end))))
    tel = date_between(current_rows(rollups), "signal_date", start, end).groupBy(
        "provider_id", F.col("signal_date").alias("day")).agg(
        F.sum("ok_pings").alias("ok_pings"), F.sum("all_pings").alias("all_pings"))
    cmp = current_rows(complaints).where(F.col("primary_class") == policy.service_class) \
        .withColumn("day", F.to_date("opened_at"))
    cmp = date_between(cmp, "day", start, end).groupBy("provider_id", "day").agg(
        F.count_if(F.col("resolved_within_tat")).cast("long").alias("on_time"),
        F.count(F.lit(1)).alias("complaints"))
    rows = people.join(tel, ["provider_id", "day"], "left").join(cmp, ["provider_id", "day"], "left")
    days_left = F.datediff(F.lit(end), F.col("day"))
    in_window = F.when(F.col("track") == "A", days_left < policy.grade_days_a) \
        .otherwise(days_left < policy.grade_days_b)
    num = F.when(F.col("track") == "A", F.col("ok_pings")).otherwise(F.col("on_time"))
    den = F.when(F.col("track") == "A", F.col("all_pings")).otherwise(F.col("complaints"))
    from pyspark.sql import Window
    w = Window.partitionBy("provider_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    win_num = F.sum(F.when(in_window, num)).over(w)
    win_den = F.sum(F.when(in_window, den)).over(w)
    return rows.select(
        "provider_id", "track", "day", days_left.alias("days_left"), in_window.alias("in_window"),
        "ok_pings", "all_pings", "on_time", "complaints",
        F.when(F.col("track") != "U", ratio_pct(num, den)).alias("day_pct"),
        F.when(in_window & (F.col("track") != "U"), ratio_pct(win_num, win_den)).alias("window_pct"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

def settle_cycle_sql(start: str, end: str, length: int) -> str:
    """Settlement of the cycle ``start``..``end`` for every enrolled provider."""
    return f"""
WITH e AS (
  SELECT provider_id, joined_on,
         CASE WHEN upper(trim(track)) IN ('A', 'B') THEN upper(trim(track)) ELSE 'U' END AS track
  FROM (SELECT *, row_number() OVER (PARTITION BY provider_id ORDER BY joined_on, track NULLS LAST) AS rn FROM enrolments)
  WHERE rn = 1),
a AS (SELECT provider_id, sum(ok_pings) AS ok, sum(all_pings) AS al FROM telemetry_rollups
      WHERE is_current AND signal_date BETWEEN DATE '{end}' - INTERVAL 4 DAY AND DATE '{end}' GROUP BY 1),
b AS (SELECT provider_id, count(*) FILTER (WHERE resolved_within_tat) AS ok, count(*) AS n FROM complaints
      WHERE is_current AND primary_class = 'SERVICE_ISSUE'
        AND CAST(opened_at AS DATE) BETWEEN DATE '{end}' - INTERVAL 14 DAY AND DATE '{end}' GROUP BY 1),
g AS (SELECT e.*, CASE WHEN e.track = 'A' AND a.al <> 0 THEN CAST(a.ok AS DOUBLE) / a.al * 100
                       WHEN e.track = 'B' AND b.n <> 0 THEN CAST(b.ok AS DOUBLE) / b.n * 100 END AS graded_pct,
             CAST(least(greatest(DATE '{end}' - greatest(e.joined_on, DATE '{start}') + 1, 0), {length}) AS INTEGER) AS days
      FROM e LEFT JOIN a ON a.provider_id = e.provider_id LEFT JOIN b ON b.provider_id = e.provider_id)
SELECT provider_id, track, joined_on, graded_pct, coalesce(graded_pct >= 80, false) AS passed, days,
       CASE WHEN coalesce(graded_pct >= 80, false)
            THEN CAST(round(CAST(days AS DECIMAL(20, 6)) * 10000 / {length}) AS BIGINT) ELSE 0 END AS amount
FROM g
"""


SETTLE_CYCLE_SQL = settle_cycle_sql("2026-11-16", "2026-12-15", 30)

PAYOUT_SUMMARY_SQL = """
WITH s AS (""" + SETTLE_CYCLE_SQL + """),
t AS (SELECT unnest(['A', 'B', 'U']) AS track)
SELECT t.track, count(s.provider_id) AS enrolled, count(s.graded_pct) AS graded,
       count(*) FILTER (WHERE s.passed) AS passed, count(*) FILTER (WHERE s.amount = 10000) AS full,
       count(*) FILTER (WHERE s.amount > 0 AND s.amount < 10000) AS prorated,
       CAST(coalesce(sum(s.amount), 0) AS BIGINT) AS total_amount
FROM t LEFT JOIN s ON s.track = t.track GROUP BY t.track
"""


def _history_part(start: str, end: str, length: int) -> str:
    return (f"SELECT provider_id, DATE '{start}' AS cycle_start, DATE '{end}' AS cycle_end, track, graded_pct, "
            f"passed, days, amount FROM ({settle_cycle_sql(start, end, length)}) "
            f"WHERE joined_on <= DATE '{end}'")


CYCLE_SETTLEMENT_HISTORY_SQL = "\nUNION ALL\n".join([
    _history_part("2026-08-16", "2026-09-15", 31),
    _history_part("2026-09-16", "2026-10-15", 30),
    _history_part("2026-10-16", "2026-11-15", 31),
    _history_part("2026-11-16", "2026-12-15", 30),
])

PAYOUT_NOTICES_SQL = """
WITH s AS (""" + SETTLE_CYCLE_SQL + """),
p AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, lower(provider_id) AS lid,
               row_number() OVER (PARTITION BY lower(provider_id) ORDER BY provider_id DESC) AS rn
        FROM s WHERE amount > 0 AND provider_id IS NOT NULL AND provider_id <> '') WHERE rn = 1),
q AS (SELECT *, round(CAST(graded_pct AS DECIMAL(38, 10)), 1)::DOUBLE AS pct FROM p)
SELECT lid AS provider_id, track, CASE WHEN track = 'A' THEN 'optical' ELSE 'sla' END AS metric, pct,
       CASE WHEN pct = floor(pct) THEN CAST(CAST(pct AS BIGINT) AS VARCHAR) ELSE printf('%.1f', pct) END AS pct_text,
       amount,
       CASE WHEN amount < 1000 THEN CAST(amount AS VARCHAR)
            WHEN amount < 100000 THEN CAST(amount // 1000 AS VARCHAR) || ',' || lpad(CAST(amount % 1000 AS VARCHAR), 3, '0')
            ELSE CAST(amount // 100000 AS VARCHAR) || ',' || lpad(CAST((amount // 1000) % 100 AS VARCHAR), 2, '0')
                 || ',' || lpad(CAST(amount % 1000 AS VARCHAR), 3, '0') END AS amount_text,
       joined_on, days, amount < 10000 AS prorated
FROM q
"""
