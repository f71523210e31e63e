"""The state of the network: lasting shifts, shared outages, repairs that pay, and rates delivered wrong."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalgrade.operators.relational import current_rows, date_between, materialize
from signalgrade.plans.worklists import active_only, cohort_partners, device_locators, window_readings
from signalgrade.policy import DEFAULT_POLICY, Policy


def optical_rate_audit(snapshots: DataFrame, rolling: DataFrame, as_of: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per snapshot date, whether its optical rates fit the telemetry as they are or turned round.

    ``rolling`` holds each provider's trailing optical percentage per date.
    """
    rates = date_between(current_rows(snapshots), "snapshot_date", None, as_of).where(F.col("optical_ok_rate").isNotNull())
    measured = rolling.where(F.col("optical_pct").isNotNull()).select("provider_id", F.col("date").alias("snapshot_date"), "optical_pct")
    both = rates.select("provider_id", "snapshot_date", "optical_ok_rate").join(measured, ["provider_id", "snapshot_date"])
    rate, pct = F.col("optical_ok_rate"), F.col("optical_pct")
    gaps = both.groupBy("snapshot_date").agg(
        F.count("*").alias("compared"), F.round(F.avg(F.abs(rate - pct)), 6).alias("gap"),
        F.round(F.avg(F.abs(100 - rate - pct)), 6).alias("inverted_gap"),
        F.count_if((rate < policy.split_pct) != (pct < policy.split_pct)).alias("other_track"))
    return gaps.select("snapshot_date", "compared", "gap", "inverted_gap", (F.col("inverted_gap") < F.col("gap")).alias("inverted"), "other_track")


def optical_shifts(daily: DataFrame, least_days: int = 7, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """When each provider's daily optical rate shifted for good, and by how much.

    The best split into an earlier and a later level leaves the smallest squared differences.
    They follow from running sums over a provider's dates, so every split is tried in one pass.
    Rates are taken from their mean first, which keeps the sums small.  Shifts of less than the
    distance from the amber line to the target are left out.
    """
    whole = Window.partitionBy("provider_id")
    until = whole.orderBy("signal_date").rowsBetween(Window.unboundedPreceding, -1)
    rates = daily.where(F.col("optical_pct").isNotNull()).select(
        "provider_id", "signal_date", F.avg("optical_pct").over(whole).alias("mean"), F.count("*").over(whole).alias("n"), "optical_pct")
    x = F.col("optical_pct") - F.col("mean")
    sums = rates.select("provider_id", "signal_date", "mean", "n", F.sum(x).over(until).alias("s1"), F.count(x).over(until).alias("n1"),
                        F.sum(x).over(whole).alias("s"), F.sum(x * x).over(whole).alias("squares"))
    before, after = F.col("s1") / F.col("n1"), (F.col("s") - F.col("s1")) / (F.col("n") - F.col("n1"))
    left = F.col("squares") - F.col("s1") * before - (F.col("s") - F.col("s1")) * after
    splits = sums.where((F.col("n1") >= least_days) & (F.col("n") - F.col("n1") >= least_days)).select(
        "provider_id", F.struct(F.round(left, 6).alias("left"), F.col("signal_date").alias("shifted_on")).alias("order"),
        (before + F.col("mean")).alias("before_pct"), (after + F.col("mean")).alias("after_pct"), (after - before).alias("shift"))
    best = splits.groupBy("provider_id").agg(F.min_by(F.struct("order", "before_pct", "after_pct", "shift"), "order").alias("b"))
    best = best.select("provider_id", F.col("b.order.shifted_on").alias("shifted_on"), "b.before_pct", "b.after_pct", "b.shift")
    return best.where(F.abs(F.round("shift", 6)) >= policy.target_pct - policy.split_pct)


def shared_outages(pings: DataFrame, active_devices: DataFrame, addresses: DataFrame, as_of: dt.date,
                   silent_hours: int = 72, least_devices: int = 3, least_share: float = 0.5) -> DataFrame:
    """Times at which many devices of one partner and locality were silent together.

    A sweep line: each silent run of a device adds one where it starts and takes one away where
    it ends.  The changes are summed per hour first, so running sums read one row per hour in which
    anything changes, whatever the number of devices.
    """
    start = dt.date(1970, 1, 1)
    end = 24 * ((as_of - start).days + 1)
    read = date_between(pings, "reading_date", None, as_of).where(F.col("optical_avg").isNotNull())
    hours = active_only(read, active_devices).select(
        "partner_id", "device_id", (F.unix_date("reading_date") * 24 + F.col("reading_hour")).alias("hour")).distinct()
    follows = F.coalesce(F.lead("hour").over(Window.partitionBy("partner_id", "device_id").orderBy("hour")), F.lit(end))
    gaps = hours.select("partner_id", "device_id", (F.col("hour") + 1).alias("from"), follows.alias("until"))
    silent = F.col("until") - F.col("from") >= silent_hours
    runs = gaps.groupBy("partner_id", "device_id").agg(F.collect_list(F.when(silent, F.struct("from", "until"))).alias("runs"))
    places = device_locators(addresses).where(F.col("locality").isNotNull()).select("device_id", "locality")
    runs = materialize(runs.join(places, "device_id"))

    area = ["partner_id", "locality"]
    sizes = runs.groupBy(*area).agg(F.count("*").alias("devices"))
    run = runs.select(*area, F.explode("runs").alias("r"))
    changes = run.select(*area, F.explode(F.array(F.struct(F.col("r.from").alias("hour"), F.lit(1).alias("by")),
                                                  F.struct(F.col("r.until").alias("hour"), F.lit(-1).alias("by")))).alias("c"))
    changes = changes.groupBy(*area, F.col("c.hour").alias("hour")).agg(F.sum("c.by").alias("by"))
    line = Window.partitionBy(*area).orderBy("hour")
    state = changes.select(*area, "hour", F.sum("by").over(line).alias("silent"), F.lead("hour").over(line).alias("next")).join(sizes, area)
    out = state.withColumn("out", (F.col("silent") >= least_devices) & (F.col("silent") >= F.lit(float(least_share)) * F.col("devices")))
    # Neighbouring stretches belong to one outage: it begins where the stretch before was none.
    first = F.col("out") & ~F.coalesce(F.lag("out").over(line), F.lit(False))
    out = out.withColumn("first", first).withColumn("number", F.sum(F.col("first").cast("int")).over(line)).where("out")
    found = out.groupBy(*area, "number").agg(F.min("hour").alias("from"), F.max("next").alias("until"), F.first("devices").alias("devices"),
                                             F.max("silent").alias("most_silent"))
    return found.select(*area, F.timestamp_add("HOUR", F.col("from"), F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz")).alias("started_at"),
                        (F.col("until") - F.col("from")).cast("long").alias("hours"), "devices", "most_silent", (F.col("until") == end).alias("ongoing"))


def repairs_to_target(tracks: DataFrame, accounts: DataFrame, pings: DataFrame, active_devices: DataFrame, addresses: DataFrame,
                      as_of: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The shortest list of device repairs that lifts each optical-track provider to the target.

    Devices with the most out-of-range readings come first.  Running totals are taken over the
    distinct numbers of such readings, then within the devices that share a number, so that no task
    orders all devices of a large provider.
    """
    bad = F.count_if(F.col("optical_avg") < policy.weak_dbm)
    sums = window_readings(pings, as_of, policy).groupBy("partner_id", "device_id").agg(
        F.count("*").alias("n"), bad.alias("out_of_range"), F.max("reading_date").alias("last_date"))
    devices = active_only(sums, active_devices).join(cohort_partners(tracks, accounts, "A"), "partner_id").groupBy("provider_id", "device_id").agg(
        F.sum("n").alias("n"), F.sum("out_of_range").alias("out_of_range"), F.max("last_date").alias("last_date"))
    devices = materialize(devices.where(F.col("last_date") >= F.lit(policy.liveness_start(as_of))))

    totals = devices.groupBy("provider_id").agg(F.sum("n").alias("readings"), F.sum("out_of_range").alias("bad"))
    steps = devices.where("out_of_range > 0").groupBy("provider_id", "out_of_range").agg(F.count("*").alias("k"))
    higher = Window.partitionBy("provider_id").orderBy(F.desc("out_of_range")).rowsBetween(Window.unboundedPreceding, -1)
    steps = steps.select("provider_id", "out_of_range", F.coalesce(F.sum("k").over(higher), F.lit(0)).alias("ahead"),
                         F.coalesce(F.sum(F.col("k") * F.col("out_of_range")).over(higher), F.lit(0)).alias("mended")).join(totals, "provider_id")

    def below(mended):
        """Whether the target is still missed once ``mended`` readings are in range; in whole numbers."""
        return (F.col("readings") - F.col("bad") + mended) * 100 < F.col("readings") * policy.target_pct

    needed = devices.select("provider_id", "out_of_range", "device_id").join(steps.where(below(F.col("mended"))), ["provider_id", "out_of_range"])
    own = F.row_number().over(Window.partitionBy("provider_id", "out_of_range").orderBy("device_id"))
    ranked = needed.withColumn("own", own).withColumn("mended", F.col("mended") + (F.col("own") - 1) * F.col("out_of_range"))
    ranked = materialize(ranked.where(below(F.col("mended"))))
    good = F.col("readings") - F.col("bad") + F.col("mended")
    areas = device_locators(addresses.join(ranked.select("device_id").distinct(), "device_id", "left_semi")).select("device_id", "area")
    return ranked.join(areas, "device_id", "left").select(
        "provider_id", (F.col("ahead") + F.col("own")).cast("int").alias("rank"), "device_id", "out_of_range",
        F.coalesce("area", F.lit("")).alias("area"), (good * 100 / F.col("readings")).alias("share_before"),
        ((good + F.col("out_of_range")) * 100 / F.col("readings")).alias("share_after"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

OPTICAL_RATE_AUDIT_SQL = """
WITH r AS ({rolling_optical_rates}),
b AS (SELECT s.snapshot_date, optical_ok_rate AS rate, r.optical_pct AS pct FROM metric_snapshots AS s
      JOIN r ON r.provider_id = s.provider_id AND r.date = s.snapshot_date
      WHERE s.is_current AND s.snapshot_date <= DATE '{as_of}' AND optical_ok_rate IS NOT NULL AND r.optical_pct IS NOT NULL)
SELECT snapshot_date, count(*), round(avg(abs(rate - pct)), 6), round(avg(abs(100 - rate - pct)), 6),
       round(avg(abs(100 - rate - pct)), 6) < round(avg(abs(rate - pct)), 6), count(*) FILTER ((rate < 75) <> (pct < 75))
FROM b GROUP BY 1
"""

OPTICAL_SHIFTS_SQL = """
WITH d AS (SELECT provider_id, signal_date AS day, optical_pct AS x FROM ({daily_optical_rates}) WHERE optical_pct IS NOT NULL),
t AS (SELECT a.provider_id, a.day, avg(b.x) FILTER (b.day < a.day) AS m1, avg(b.x) FILTER (b.day >= a.day) AS m2,
             var_pop(b.x) FILTER (b.day < a.day) * count(*) FILTER (b.day < a.day)
             + var_pop(b.x) FILTER (b.day >= a.day) * count(*) FILTER (b.day >= a.day) AS rest
      FROM d AS a JOIN d AS b USING (provider_id) GROUP BY ALL
      HAVING count(*) FILTER (b.day < a.day) >= 7 AND count(*) FILTER (b.day >= a.day) >= 7),
f AS (SELECT DISTINCT ON (provider_id) * FROM t ORDER BY provider_id, round(rest, 6), day)
SELECT provider_id, day, m1, m2, m2 - m1 FROM f WHERE abs(round(m2 - m1, 6)) >= 5
"""

REPAIRS_TO_TARGET_SQL = """
WITH tr AS ({provider_tracks}),
m AS (SELECT DISTINCT tr.provider_id, partner_id FROM tr JOIN provider_accounts AS a ON a.provider_id = tr.provider_id AND a.is_current
      WHERE track = 'A'),
v AS (SELECT provider_id, device_id, count(*) AS n, count(*) FILTER (optical_avg < -25) AS bad FROM device_pings JOIN m USING (partner_id)
      WHERE reading_date BETWEEN DATE '{as_of}' - 15 AND DATE '{as_of}' AND optical_avg IS NOT NULL
        AND device_id IN (SELECT device_id FROM active_devices)
      GROUP BY ALL HAVING max(reading_date) >= DATE '{as_of}' - 3),
s AS (SELECT *, row_number() OVER o AS rank, sum(bad) OVER o - bad AS mended, sum(n) OVER p AS al, sum(n - bad) OVER p AS good FROM v
      WINDOW p AS (PARTITION BY provider_id), o AS (PARTITION BY provider_id ORDER BY bad DESC, device_id))
SELECT provider_id, CAST(rank AS INTEGER), s.device_id, bad, coalesce(l.area, ''), (good + mended) * 100 / al, (good + mended + bad) * 100 / al
FROM s LEFT JOIN ({device_locators}) AS l USING (device_id) WHERE (good + mended) * 100 < 80 * al
"""
