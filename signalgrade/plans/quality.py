"""Whether the scheme works: its effect on providers, weak signal behind complaints, repairs that last."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalgrade.functions.scoring import ratio_pct
from signalgrade.operators.relational import current_rows, date_between, materialize
from signalgrade.plans.settlement import enrolled_providers
from signalgrade.policy import DEFAULT_POLICY, Policy


def _service_complaints(complaints: DataFrame, policy: Policy) -> DataFrame:
    return current_rows(complaints).where(F.col("primary_class") == policy.service_class)


def enrolment_effect(enrolments: DataFrame, rollups: DataFrame, complaints: DataFrame, as_of: dt.date,
                     policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Optical and on-time percentages per track and week before or after enrolment.

    Week 0 is the seven dates from ``joined_on``.  Readings and complaints are summed per
    provider and date before they meet the enrolments.
    """
    tel = date_between(current_rows(rollups), "signal_date", None, as_of).groupBy(
        "provider_id", F.col("signal_date").alias("day")).agg(
        F.sum("ok_pings").alias("ok"), F.sum("all_pings").alias("pings"))
    opened = _service_complaints(complaints, policy).withColumn("day", F.to_date("opened_at"))
    opened = date_between(opened, "day", None, as_of).groupBy("provider_id", "day").agg(
        F.count_if("resolved_within_tat").alias("on_time"), F.count("*").alias("complaints"))
    days = tel.unionByName(opened, allowMissingColumns=True)
    week = F.floor(F.datediff("day", "joined_on") / 7).cast("int")
    sums = [F.sum(c).alias(c) for c in ("ok", "pings", "on_time", "complaints")]
    weeks = days.join(enrolled_providers(enrolments), "provider_id").groupBy("track", week.alias("week"), "provider_id").agg(*sums)
    total = weeks.groupBy("track", "week").agg(F.count("*").alias("providers"), *sums)
    return total.select("track", "week", "providers", ratio_pct(F.col("ok"), F.col("pings")).alias("optical_pct"),
                        F.coalesce("complaints", F.lit(0)).cast("long").alias("complaints"),
                        ratio_pct(F.col("on_time"), F.col("complaints")).alias("sla_pct"))


def fading_devices(pings: DataFrame, active: DataFrame, as_of: dt.date, cycle_end: dt.date,
                   policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Live devices whose falling power reaches the weak limit before ``cycle_end``.

    The least-squares line of power over days follows from five sums per device, so no
    device's readings are gathered.  Days count from ``as_of``, where the line gives the level.
    """
    x, y = F.datediff("reading_date", F.lit(as_of)).cast("double"), F.col("optical_avg")
    read = date_between(pings, "reading_date", None, as_of).where(y.isNotNull())
    s = read.groupBy("partner_id", "device_id").agg(
        F.count("*").cast("double").alias("n"), F.sum(x).alias("x"), F.sum(y).alias("y"), F.sum(x * x).alias("xx"),
        F.sum(x * y).alias("xy"), F.max("reading_date").alias("last_date"))
    s = s.where(F.col("last_date") >= F.lit(policy.liveness_start(as_of))).join(active.select("device_id").distinct(), "device_id", "left_semi")
    spread = F.col("n") * F.col("xx") - F.col("x") * F.col("x")
    slope = (F.col("n") * F.col("xy") - F.col("x") * F.col("y")) / spread
    lines = s.where(spread > 0).withColumn("slope_dbm", slope)
    lines = lines.withColumn("level_dbm", (F.col("y") - F.col("slope_dbm") * F.col("x")) / F.col("n"))
    falling = lines.where((F.round("slope_dbm", 6) < 0) & (F.round("level_dbm", 6) > policy.weak_dbm))
    left = (F.col("level_dbm") - policy.weak_dbm) / -F.col("slope_dbm")
    return falling.withColumn("days_to_floor", left).where(F.round("days_to_floor", 6) <= (cycle_end - as_of).days).select(
        "partner_id", "device_id", "level_dbm", "slope_dbm", "days_to_floor", "last_date")


def complaints_by_signal(connections: DataFrame, active: DataFrame, pings: DataFrame, complaints: DataFrame,
                         as_of: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Service complaints per hundred connections, by the mean power of the connection's device.

    Power is rounded to whole dBm; connections whose device sent nothing form the NULL group.
    """
    first = policy.optical_window_start(as_of)
    newest = current_rows(connections).where(F.col("connection_id").isNotNull()).groupBy("connection_id").agg(
        F.max_by("device_id", "synced_at").alias("device_id"))
    served = newest.join(active.select("device_id").distinct(), "device_id", "left_semi")
    power = date_between(pings, "reading_date", first, as_of).groupBy("device_id").agg(F.avg("optical_avg").alias("mean"))
    opened = date_between(_service_complaints(complaints, policy).withColumn("day", F.to_date("opened_at")), "day", first, as_of)
    # The same complaint may name several connections in its versions: it counts once per signal group.
    opened = opened.where(F.col("connection_id").isNotNull()).select("connection_id", "complaint_id").distinct()
    signal = F.round(F.round("mean", 6).cast("decimal(20,6)"), 0).cast("long").alias("signal_dbm")
    placed = served.join(power, "device_id", "left").select("connection_id", signal)
    groups = placed.join(opened, "connection_id", "left").groupBy("signal_dbm", "connection_id").agg(F.count("complaint_id").alias("n"))
    counts = groups.groupBy("signal_dbm").agg(F.count("*").alias("connections"), F.count_if(F.col("n") > 0).alias("complaining"))
    distinct = (placed.join(opened, "connection_id").select("signal_dbm", "complaint_id").distinct()
                .groupBy(F.col("signal_dbm").alias("_signal")).agg(F.count("*").alias("complaints")))
    found = counts.join(distinct, F.col("signal_dbm").eqNullSafe(F.col("_signal")), "left")
    n = F.coalesce("complaints", F.lit(0)).cast("long")
    return found.select("signal_dbm", "connections", "complaining", n.alias("complaints"), (n / F.col("connections") * 100).alias("per_100"))


def repeat_complaints(complaints: DataFrame, days: int = 7, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """How often a connection complains again within ``days`` days of a resolution.

    One sorted pass per connection finds the next complaint after each resolution, instead of
    pairing all complaints of a connection: resolutions and openings are put on one time line,
    and the first opening at or after a resolution that belongs to another complaint decides.
    """
    columns = ("provider_id", "connection_id", "opened_at", "resolved_at", "resolved_within_tat")
    latest = _service_complaints(complaints, policy).groupBy("complaint_id").agg(F.max_by(F.struct(*columns), "synced_at").alias("c"))
    latest = latest.select("complaint_id", "c.*")
    resolved = latest.where(F.col("resolved_at").isNotNull() & F.col("connection_id").isNotNull())
    opening = F.struct(F.col("opened_at").alias("at"), F.lit(1).alias("opens"))
    closing = F.struct(F.col("resolved_at").alias("at"), F.lit(0).alias("opens"))
    line = latest.where(F.col("connection_id").isNotNull()).select("*", F.explode(F.array(opening, closing)).alias("e")).where("e.at IS NOT NULL")
    # An opening follows a resolution at the same time; a complaint resolved before it opened is not its own repeat.
    later = Window.partitionBy("connection_id").orderBy(F.desc("e.at"), F.desc("e.opens")).rowsBetween(Window.unboundedPreceding, 0)
    own = F.coalesce(F.col("opened_at") >= F.col("resolved_at"), F.lit(False))
    line = line.withColumn("next", F.last(F.when(F.col("e.opens") == 1, F.col("e.at")), ignorenulls=True).over(later))
    until = F.col("resolved_at") + F.expr(f"INTERVAL {int(days)} DAYS")
    plain = line.where((F.col("e.opens") == 0) & ~own).select("provider_id", "resolved_at", "resolved_within_tat",
                                                             F.coalesce(F.col("next") < until, F.lit(False)).alias("again"))
    others = latest.select(F.col("connection_id").alias("_connection"), F.col("complaint_id").alias("_other"), F.col("opened_at").alias("_opened"))
    odd = resolved.where(own)
    met = odd.join(others, (F.col("connection_id") == F.col("_connection")) & (F.col("complaint_id") != F.col("_other"))
                   & (F.col("_opened") >= F.col("resolved_at")) & (F.col("_opened") < until), "left_semi").select("complaint_id", F.lit(True).alias("_again"))
    odd = odd.join(met, "complaint_id", "left").select("provider_id", "resolved_at", "resolved_within_tat",
                                                       F.coalesce("_again", F.lit(False)).alias("again"))
    on_time = F.coalesce("resolved_within_tat", F.lit(False))
    out = plain.unionByName(odd).groupBy("provider_id", F.trunc(F.to_date("resolved_at"), "month").alias("month")).agg(
        F.count("*").alias("resolved"), F.count_if("again").alias("repeated"), F.count_if(on_time).alias("on_time"),
        F.count_if(on_time & F.col("again")).alias("on_time_repeated"))
    return out.withColumn("repeat_pct", F.col("repeated") / F.col("resolved") * 100)


def enrolment_lift(enrolments: DataFrame, rollups: DataFrame, complaints: DataFrame, as_of: dt.date, days: int = 28,
                   band: int = 5, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Each provider's change after it enrolled, less that of similar ones that had not enrolled.

    A provider's graded percentage is taken over ``days`` dates before and from ``joined_on``.
    Similar ones started in the same ``band`` of points with measurements of the same order of
    magnitude, on the same dates.  They are summed up per enrolment date, band and magnitude, so no
    provider is ever paired with another.
    """
    tel = current_rows(rollups).groupBy(F.lit("A").alias("track"), "provider_id", F.col("signal_date").alias("day")).agg(
        F.sum("ok_pings").alias("good"), F.sum("all_pings").alias("n"))
    opened = _service_complaints(complaints, policy).groupBy(F.lit("B").alias("track"), "provider_id", F.to_date("opened_at").alias("day")).agg(
        F.count_if("resolved_within_tat").alias("good"), F.count("*").alias("n"))
    daily = tel.unionByName(opened).where(F.col("provider_id").isNotNull()).withColumn("part", F.floor(F.unix_date("day") / days))

    enrolled = materialize(enrolled_providers(enrolments))
    people = enrolled.where(F.col("track").isin("A", "B") & (F.col("joined_on") <= F.lit(as_of - dt.timedelta(days=days - 1))))
    part = F.floor(F.unix_date("joined_on") / days)
    anchors = people.select("track", "joined_on").distinct().withColumn("part", F.explode(F.array(part - 1, part, part + 1)))
    ahead = F.datediff("day", "joined_on")
    near = daily.join(anchors, ["track", "part"]).where((ahead >= -days) & (ahead < days))
    sums = [F.sum(F.when(when, F.col(c))).alias(f"{name}_{c}") for name, when in (("before", ahead < 0), ("after", ahead >= 0)) for c in ("good", "n")]
    around = near.groupBy("track", "joined_on", "provider_id").agg(*sums).select(
        "track", "joined_on", "provider_id", F.char_length(F.bin("before_n")).alias("digits"),
        ratio_pct(F.col("before_good"), F.col("before_n")).alias("before_pct"), ratio_pct(F.col("after_good"), F.col("after_n")).alias("after_pct"))
    around = around.where(F.col("before_pct").isNotNull() & F.col("after_pct").isNotNull())
    around = materialize(around.withColumn("band", F.floor(F.round("before_pct", 6) / band)))

    first = enrolled.groupBy(F.lower("provider_id").alias("_id")).agg(F.min("joined_on").alias("_joined"))
    others = around.join(first, F.lower("provider_id") == F.col("_id"), "left").where(
        F.col("_joined").isNull() | (F.col("_joined") > F.date_add("joined_on", days - 1)))
    cell = ["track", "joined_on", "band", "digits"]
    similar = others.groupBy(*cell).agg(F.count("*").alias("similar"), F.avg(F.col("after_pct") - F.col("before_pct")).alias("change"))
    own = around.join(people, ["provider_id", "track", "joined_on"]).join(similar, cell)
    return own.select("provider_id", "track", "joined_on", "before_pct", "after_pct", "similar", F.round("change", 6).alias("similar_change"),
                      F.round(F.col("after_pct") - F.col("before_pct") - F.col("change"), 6).alias("lift"))


def time_to_resolution(complaints: DataFrame, as_of: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """How long service complaints stay unresolved per provider, open ones included (Kaplan-Meier).

    An open complaint counts as waiting up to the end of ``as_of`` and drops out there.  The share
    still waiting is a running product over the distinct waits.  It is taken over hours first and
    then within each hour, so that a provider with very many complaints is spread over many tasks.
    """
    end = F.lit(dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time()))
    rows = _service_complaints(complaints, policy).where(F.col("opened_at") < end)
    latest = rows.groupBy("complaint_id").agg(F.max_by(F.struct("provider_id", "opened_at", "resolved_at"), "synced_at").alias("c")).select("c.*")
    solved = F.coalesce(F.col("resolved_at") < end, F.lit(False))
    wait = F.timestamp_diff("MICROSECOND", F.col("opened_at"), F.when(solved, F.col("resolved_at")).otherwise(end))
    hour = 3_600_000_000
    # As one struct, a null provider joins like any other.
    waits = latest.select(F.struct("provider_id").alias("who"), wait.alias("wait"), solved.cast("long").alias("solved")).where("wait >= 0")
    waits = materialize(waits.groupBy("who", F.floor(F.col("wait") / hour).alias("hour"), "wait").agg(
        F.count("*").alias("n"), F.sum("solved").alias("solved")))

    later = Window.partitionBy("who").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = waits.groupBy("who", "hour").agg(F.sum("n").alias("n")).select(
        "who", "hour", F.coalesce(F.sum("n").over(later), F.lit(0)).alias("later"))
    longer = Window.partitionBy("who", "hour").orderBy(F.desc("wait")).rowsBetween(Window.unboundedPreceding, 0)
    steps = waits.join(hours, ["who", "hour"]).withColumn("waiting", F.col("later") + F.sum("n").over(longer))
    # A factor of zero, where nobody is left, has no logarithm; a very small one rounds to zero as well.
    steps = materialize(steps.withColumn("log", F.coalesce(F.ln(1 - F.col("solved") / F.col("waiting")), F.lit(-1e3))))

    before = Window.partitionBy("who").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    logs = steps.groupBy("who", "hour").agg(F.sum("log").alias("log")).select(
        "who", "hour", F.coalesce(F.sum("log").over(before), F.lit(0.0)).alias("before"))
    until = Window.partitionBy("who", "hour").orderBy("wait").rowsBetween(Window.unboundedPreceding, 0)
    curve = steps.join(logs, ["who", "hour"]).withColumn("left", F.exp(F.col("before") + F.sum("log").over(until)))
    reached = [F.min(F.when(F.round("left", 9) <= share, F.col("wait") / hour)).alias(name) for name, share in (("p50_hours", 0.5), ("p90_hours", 0.1))]
    late = F.coalesce(F.min(F.when(F.col("wait") <= policy.tat_hours * hour, F.col("left"))), F.lit(1.0)) * 100
    return curve.groupBy("who").agg(F.sum("n").alias("complaints"), F.sum(F.col("n") - F.col("solved")).alias("still_open"),
                                    late.alias("late_pct"), *reached).select("who.provider_id", "complaints", "still_open", "late_pct", "p50_hours", "p90_hours")


# ---------------------------------------------------------------- reference SQL (DuckDB)

REPEAT_COMPLAINTS_SQL = """
WITH c AS (SELECT DISTINCT ON (complaint_id) * FROM complaints
           WHERE is_current AND primary_class = 'SERVICE_ISSUE' ORDER BY complaint_id, synced_at DESC),
r AS (SELECT provider_id, date_trunc('month', resolved_at)::DATE AS month, coalesce(resolved_within_tat, false) AS ok,
             EXISTS (SELECT 1 FROM c AS o WHERE o.connection_id = c.connection_id AND o.complaint_id <> c.complaint_id
                     AND o.opened_at >= c.resolved_at AND o.opened_at < c.resolved_at + INTERVAL 7 DAY) AS again
      FROM c WHERE resolved_at IS NOT NULL AND connection_id IS NOT NULL)
SELECT provider_id, month, count(*), count(*) FILTER (again), count(*) FILTER (ok), count(*) FILTER (ok AND again),
       count(*) FILTER (again) / count(*) * 100
FROM r GROUP BY ALL
"""

FADING_DEVICES_SQL = """
WITH l AS (SELECT partner_id, device_id, regr_slope(optical_avg, reading_date - DATE '2026-12-20') AS slope,
                  regr_intercept(optical_avg, reading_date - DATE '2026-12-20') AS level, max(reading_date) AS last_date
           FROM device_pings WHERE reading_date <= DATE '2026-12-20' AND optical_avg IS NOT NULL
             AND device_id IN (SELECT device_id FROM active_devices)
           GROUP BY ALL HAVING count(DISTINCT reading_date) > 1)
SELECT partner_id, device_id, level, slope, (level + 25) / -slope, last_date FROM l
WHERE last_date >= DATE '2026-12-17' AND round(level, 6) > -25 AND round(slope, 6) < 0 AND round((level + 25) / -slope, 6) <= 26
"""

COMPLAINTS_BY_SIGNAL_SQL = """
WITH n AS (SELECT DISTINCT ON (connection_id) connection_id, device_id FROM connections WHERE is_current
           ORDER BY connection_id, synced_at DESC),
p AS (SELECT device_id, avg(optical_avg) AS mean FROM device_pings
      WHERE reading_date BETWEEN DATE '2026-12-05' AND DATE '2026-12-20' GROUP BY 1),
g AS (SELECT connection_id, CAST(round(CAST(mean AS DECIMAL(20, 6))) AS BIGINT) AS dbm FROM n LEFT JOIN p USING (device_id)
      WHERE device_id IN (SELECT device_id FROM active_devices)),
c AS (SELECT connection_id, complaint_id FROM complaints WHERE is_current AND primary_class = 'SERVICE_ISSUE'
        AND opened_at >= DATE '2026-12-05' AND opened_at < DATE '2026-12-21')
SELECT dbm, count(DISTINCT g.connection_id), count(DISTINCT c.connection_id), count(DISTINCT complaint_id),
       count(DISTINCT complaint_id) / count(DISTINCT g.connection_id) * 100
FROM g LEFT JOIN c ON c.connection_id = g.connection_id GROUP BY dbm
"""

ENROLMENT_EFFECT_SQL = """
WITH e AS (SELECT DISTINCT ON (provider_id) provider_id, joined_on,
                  CASE WHEN upper(trim(track)) IN ('A', 'B') THEN upper(trim(track)) ELSE 'U' END AS track
           FROM enrolments ORDER BY provider_id, joined_on, track NULLS LAST),
r AS (SELECT provider_id, signal_date AS day, ok_pings, all_pings, NULL AS ok FROM telemetry_rollups WHERE is_current
      UNION ALL
      SELECT provider_id, opened_at::DATE, NULL, NULL, coalesce(resolved_within_tat, false) FROM complaints
      WHERE is_current AND primary_class = 'SERVICE_ISSUE')
SELECT track, CAST(floor((day - joined_on) / 7) AS INTEGER) AS week, count(DISTINCT provider_id),
       sum(ok_pings) / nullif(sum(all_pings), 0) * 100, count(ok), count(*) FILTER (ok) / nullif(count(ok), 0) * 100
FROM r JOIN e USING (provider_id) WHERE day <= DATE '2026-12-20' GROUP BY ALL
"""

ENROLMENT_LIFT_SQL = """
WITH e AS (SELECT DISTINCT ON (provider_id) provider_id, joined_on,
                  CASE WHEN upper(trim(track)) IN ('A', 'B') THEN upper(trim(track)) ELSE 'U' END AS track
           FROM enrolments ORDER BY provider_id, joined_on, track NULLS LAST),
r AS (SELECT 'A' AS track, provider_id, signal_date AS day, ok_pings AS good, all_pings AS n FROM telemetry_rollups WHERE is_current
      UNION ALL
      SELECT 'B', provider_id, opened_at::DATE, coalesce(resolved_within_tat, false)::INT, 1 FROM complaints
      WHERE is_current AND primary_class = 'SERVICE_ISSUE'),
p AS (SELECT * FROM e WHERE track <> 'U' AND joined_on <= DATE '{as_of}' - 27),
m AS (SELECT a.track, a.joined_on, r.provider_id, sum(n) FILTER (day < joined_on) AS size,
             sum(good) FILTER (day < joined_on) / nullif(sum(n) FILTER (day < joined_on), 0) * 100 AS b,
             sum(good) FILTER (day >= joined_on) / nullif(sum(n) FILTER (day >= joined_on), 0) * 100 AS a
      FROM (SELECT DISTINCT track, joined_on FROM p) AS a
      JOIN r ON r.track = a.track AND day BETWEEN joined_on - 28 AND joined_on + 27
      WHERE provider_id IS NOT NULL GROUP BY ALL),
k AS (SELECT *, floor(round(b, 6) / 5) AS band, floor(log2(size)) AS digits FROM m WHERE a IS NOT NULL AND b IS NOT NULL)
SELECT k.provider_id, k.track, k.joined_on, k.b, k.a, count(*), round(avg(o.a - o.b), 6), round(k.a - k.b - avg(o.a - o.b), 6)
FROM k JOIN p USING (provider_id, track, joined_on)
JOIN k AS o ON o.track = k.track AND o.joined_on = k.joined_on AND o.band = k.band AND o.digits = k.digits
WHERE NOT EXISTS (SELECT 1 FROM e WHERE lower(e.provider_id) = lower(o.provider_id) AND e.joined_on <= k.joined_on + 27)
GROUP BY k.provider_id, k.track, k.joined_on, k.b, k.a
"""

TIME_TO_RESOLUTION_SQL = """
WITH c AS (SELECT DISTINCT ON (complaint_id) * FROM complaints
           WHERE is_current AND primary_class = 'SERVICE_ISSUE' AND opened_at < DATE '{as_of}' + 1 ORDER BY complaint_id, synced_at DESC),
w AS (SELECT provider_id, coalesce(resolved_at < DATE '{as_of}' + 1, false) AS solved,
             date_diff('microsecond', opened_at, CASE WHEN resolved_at < DATE '{as_of}' + 1 THEN resolved_at ELSE DATE '{as_of}' + 1 END) / 3.6e9 AS h FROM c),
g AS (SELECT provider_id, h, count(*) AS n, count(*) FILTER (solved) AS d FROM w WHERE h >= 0 GROUP BY ALL),
f AS (SELECT *, 1 - d / sum(n) OVER (PARTITION BY provider_id ORDER BY h DESC) AS f FROM g),
s AS (SELECT *, CASE WHEN min(f) OVER u = 0 THEN 0 ELSE exp(sum(ln(CASE WHEN f = 0 THEN 1 ELSE f END)) OVER u) END AS s FROM f
      WINDOW u AS (PARTITION BY provider_id ORDER BY h))
SELECT provider_id, CAST(sum(n) AS BIGINT), CAST(sum(n - d) AS BIGINT), coalesce(min(s) FILTER (h <= 4), 1) * 100,
       min(h) FILTER (round(s, 9) <= 0.5), min(h) FILTER (round(s, 9) <= 0.1)
FROM s GROUP BY provider_id
"""
