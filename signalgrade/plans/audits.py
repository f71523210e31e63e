"""Data-quality audits and operational breakdowns of the inputs.

They explain why a published figure looks the way it does: stale or colliding ids,
unmapped accounts, orphan tickets, doubtful on-time flags, silent devices, late
replication and rule violations.  All are single-pass aggregations or joins on keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalgrade.functions.scoring import ratio_pct
from signalgrade.operators.quantiles import exact_percentiles
from signalgrade.operators.relational import current_rows, date_between, first_per_key, materialize, row_counts
from signalgrade.plans.metrics import provider_tracks, service_complaints
from signalgrade.plans.worklists import (
    active_only, device_locators, device_sums, open_ticket_rows, provider_device_stats, ticket_age, window_readings,
)
from signalgrade.policy import DEFAULT_POLICY, Policy

KNOWN_CLASSES = ("SERVICE_ISSUE", "BILLING", "INSTALLATION", "RELOCATION", "PLAN_CHANGE")


def _blank(c: Column) -> Column:
    return c.isNull() | c.rlike(r"^\s*$")


def once_per_complaint(complaints: DataFrame) -> DataFrame:
    """One version per complaint_id: the latest replicated one."""
    return first_per_key(complaints, ["complaint_id"],
                         [F.col("synced_at").desc_nulls_last()] +
                         [F.col(c).asc_nulls_last() for c in complaints.columns
                          if c not in ("complaint_id", "synced_at")])


def open_ticket_backlog(complaints: DataFrame, as_of: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    tickets = once_per_complaint(service_complaints(complaints, open_only=True, policy=policy))
    age = ticket_age(F.col("opened_at"), as_of)
    t = tickets.select("provider_id", age.alias("age"))
    return t.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("open_count"), F.max("age").cast("int").alias("oldest_age"),
        F.count_if(F.col("age") <= 1).cast("long").alias("age_0_1"),
        F.count_if(F.col("age").between(2, 7)).cast("long").alias("age_2_7"),
        F.count_if(F.col("age").between(8, 30)).cast("long").alias("age_8_30"),
        F.count_if(F.col("age") > 30).cast("long").alias("age_over_30"))


def area_open_tickets(complaints: DataFrame, connections: DataFrame, as_of: dt.date,
                      policy: Policy = DEFAULT_POLICY) -> DataFrame:
    t = open_ticket_rows(complaints, connections, as_of, policy)
    return t.groupBy("provider_id", "area").agg(
        F.count(F.lit(1)).alias("tickets"), F.max("g").cast("int").alias("oldest_age"))


def complaint_class_mix(complaints: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    c = once_per_complaint(current_rows(complaints))
    return c.groupBy("provider_id", F.trunc(F.to_date("opened_at"), "month").alias("month"), "primary_class").agg(
        F.count(F.lit(1)).alias("complaints"),
        F.count_if(F.col("resolved_at").isNull()).cast("long").alias("open"),
    ).withColumn("counted_in_sla", F.coalesce(F.col("primary_class") == policy.service_class, F.lit(False)))


def provider_device_health(accounts: DataFrame, pings: DataFrame, active_devices: DataFrame,
                           as_of: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Devices reporting, active, live and weak per mapped provider, whatever its track."""
    sums = device_sums(window_readings(pings, as_of, policy))
    act = active_devices.select("device_id").distinct().withColumn("_active", F.lit(True))
    sums = sums.join(act, "device_id", "left")
    partners = current_rows(accounts).select("provider_id", "partner_id").distinct()
    dev = sums.join(partners, "partner_id", "inner").groupBy("provider_id", "device_id").agg(
        (F.sum("dbm_sum") / F.sum("readings")).alias("mean_dbm"), F.max("last_date").alias("last_date"),
        F.max(F.coalesce(F.col("_active"), F.lit(False))).alias("active"))
    live = F.col("active") & (F.col("last_date") >= F.lit(policy.liveness_start(as_of)))
    weak = live & (F.col("mean_dbm") < F.lit(float(policy.weak_dbm)))
    out = dev.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("reporting"), F.count_if(F.col("active")).cast("long").alias("active"),
        F.count_if(live).cast("long").alias("live"), F.count_if(weak).cast("long").alias("weak"))
    return out.withColumn("weak_pct", ratio_pct(F.col("weak"), F.col("live")))


def _hours_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(3_600_000_000.0)


def replication_lag(snapshots: DataFrame, rollups: DataFrame, complaints: DataFrame) -> DataFrame:
    parts = [
        snapshots.select(F.lit("metric_snapshots").alias("table_name"), F.col("snapshot_date").alias("business_date"), "synced_at"),
        rollups.select(F.lit("telemetry_rollups").alias("table_name"), F.col("signal_date").alias("business_date"), "synced_at"),
        complaints.select(F.lit("complaints").alias("table_name"), F.to_date("opened_at").alias("business_date"), "synced_at"),
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    midnight = F.col("business_date").cast("timestamp_ntz")
    return rows.groupBy("table_name", "business_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("synced_at") >= F.date_add("business_date", 2).cast("timestamp_ntz")).cast("long").alias("late_rows"),
        F.max(_hours_between(midnight, F.col("synced_at"))).alias("max_lag_hours"))


def _rule_counts(df: DataFrame, table: str, rules: dict[str, Column], repeated: str | None) -> DataFrame:
    """Violations per rule in one aggregation.

    Only a rule about repeated rows needs the table's distinct rows, which means shuffling them.
    """
    grouped = row_counts(df, "_n") if repeated else df.withColumn("_n", F.lit(1))
    aggs = [F.coalesce(F.sum(F.when(cond, F.col("_n"))), F.lit(0)).cast("long").alias(name)
            for name, cond in rules.items()]
    if repeated:
        aggs.append(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias(repeated))
    wide = grouped.agg(*aggs)
    names = list(rules) + ([repeated] if repeated else [])
    pairs = ", ".join(f"'{n}', {n}" for n in names)
    return wide.selectExpr(f"'{table}' AS table_name", f"stack({len(names)}, {pairs}) AS (rule, violations)")


def _is_json_object(text: Column) -> Column:
    return F.coalesce(F.startswith(F.schema_of_variant(F.try_parse_json(text)), F.lit("OBJECT")), F.lit(False))


def input_validation_report(tables, as_of: dt.date) -> DataFrame:
    """Rule violations per table and rule, every rule present (0 when clean)."""
    future = lambda c: F.coalesce(F.col(c) > F.lit(as_of), F.lit(False))
    ms = _rule_counts(tables.metric_snapshots, "metric_snapshots", {
        "missing_id": _blank(F.col("provider_id")),
        "rate_out_of_range": (F.col("optical_ok_rate") < 0) | (F.col("optical_ok_rate") > 100),
        "bad_lookback": F.col("lookback_start").isNull() | F.col("lookback_end").isNull()
        | (F.col("lookback_end") <= F.col("lookback_start")),
        "future_date": future("snapshot_date")}, "repeated_row")
    tr = _rule_counts(tables.telemetry_rollups, "telemetry_rollups", {
        "ok_exceeds_all": F.col("ok_pings") > F.col("all_pings"),
        "zero_pings": F.col("all_pings") == 0,
        "future_date": future("signal_date")}, None)
    cp = _rule_counts(tables.complaints, "complaints", {
        "resolved_before_opened": F.col("resolved_at") < F.col("opened_at"),
        "unknown_class": F.col("primary_class").isNull() | ~F.col("primary_class").isin(*KNOWN_CLASSES)},
        "repeated_row")
    cn = _rule_counts(tables.connections, "connections", {
        "bad_address": ~_is_json_object(F.col("service_address"))}, None)
    dp = _rule_counts(tables.device_pings, "device_pings", {
        "null_reading": F.col("optical_avg").isNull(),
        "sentinel_reading": F.col("optical_avg").isin(-40.0, 0.0),
        "future_date": future("reading_date")}, "repeated_row")
    pr = tables.page_requests.agg(
        (F.count(F.lit(1)) - F.count_distinct("request_id")).alias("violations")).select(
        F.lit("page_requests").alias("table_name"), F.lit("repeated_request").alias("rule"), "violations")
    out = ms
    for part in (tr, cp, cn, dp, pr):
        out = out.unionByName(part)
    return out.select("table_name", "rule", F.col("violations").cast("long"))


def quarantine_reason(as_of: dt.date) -> Column:
    rate = F.col("optical_ok_rate")
    return (F.when(_blank(F.col("provider_id")), F.lit("missing_id"))
            .when((rate < 0) | (rate > 100), F.lit("bad_rate"))
            .when(F.col("lookback_start").isNull() | F.col("lookback_end").isNull()
                  | (F.col("lookback_end") <= F.col("lookback_start")), F.lit("bad_lookback"))
            .when(F.col("snapshot_date") > F.lit(as_of), F.lit("future_date")))


def snapshot_quarantine(snapshots: DataFrame, as_of: dt.date) -> DataFrame:
    """Every current snapshot row with its first failing rule, NULL when clean."""
    return current_rows(snapshots).withColumn("reason", quarantine_reason(as_of))


def duplicate_current_connections(connections: DataFrame) -> DataFrame:
    # Sets per connection hold at most its current versions, so they stay tiny; this avoids
    # the row expansion Spark uses for several distinct counts in one aggregation.
    return current_rows(connections).groupBy("connection_id").agg(
        F.count(F.lit(1)).alias("current_rows"),
        F.size(F.collect_set("service_address")).cast("long").alias("distinct_addresses"),
        F.size(F.collect_set("provider_id")).cast("long").alias("providers"),
        F.max("synced_at").alias("latest_synced_at")).where(F.col("current_rows") >= 2)


def tat_flag_audit(complaints: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    c = once_per_complaint(service_complaints(complaints, policy=policy).where(F.col("resolved_at").isNotNull()))
    micros = F.timestamp_diff("MICROSECOND", F.col("opened_at"), F.col("resolved_at"))
    computed = micros <= F.lit(policy.tat_hours * 3_600_000_000)
    issue = (F.when(F.col("resolved_within_tat").isNull(), F.lit("null_flag"))
             .when(F.col("resolved_within_tat") != computed, F.lit("mismatch")))
    return c.select("complaint_id", "provider_id", (micros / F.lit(3_600_000_000.0)).alias("hours"),
                    F.col("resolved_within_tat").alias("stored_flag"), computed.alias("computed_flag"),
                    issue.alias("issue")).where(F.col("issue").isNotNull())


def id_case_collisions(snapshots: DataFrame) -> DataFrame:
    rows = current_rows(snapshots).where(F.col("provider_id").isNotNull() & (F.col("provider_id") != ""))
    return rows.groupBy(F.lower("provider_id").alias("lower_id")).agg(
        F.array_sort(F.collect_set("provider_id")).alias("variants"),
        F.max("provider_id").alias("kept_id"), F.count(F.lit(1)).alias("rows"),
    ).where(F.size("variants") >= 2)


def account_mapping_gaps(snapshots: DataFrame, accounts: DataFrame, as_of: dt.date,
                         policy: Policy = DEFAULT_POLICY) -> DataFrame:
    tracked = provider_tracks(snapshots, as_of, policy).where(
        F.col("track").isin("A", "B") & F.col("provider_id").isNotNull()).select("provider_id", "track")
    n = current_rows(accounts).groupBy("provider_id").agg(F.count_distinct("partner_id").alias("_n"))
    j = tracked.join(n, "provider_id", "left").withColumn("current_partners", F.coalesce(F.col("_n"), F.lit(0)).cast("long"))
    return j.where(F.col("current_partners") != 1).select("provider_id", "track", "current_partners")


def stale_providers(snapshots: DataFrame, as_of: dt.date) -> DataFrame:
    rows = date_between(current_rows(snapshots), "snapshot_date", None, as_of).where(
        F.col("provider_id").isNotNull() & (F.col("provider_id") != ""))
    last = rows.groupBy("provider_id").agg(F.max("snapshot_date").alias("last_snapshot_date"))
    return last.where(F.col("last_snapshot_date") < F.lit(as_of)).withColumn(
        "days_stale", F.datediff(F.lit(as_of), F.col("last_snapshot_date")))


def orphan_complaints(complaints: DataFrame, connections: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    c = once_per_complaint(service_complaints(complaints, open_only=True, policy=policy))
    known = connections.groupBy("connection_id").agg(F.max(F.col("is_current")).alias("_any_current"))
    j = c.join(known, "connection_id", "left")
    reason = (F.when(F.col("connection_id").isNull(), F.lit("no_connection_id"))
              .when(F.col("_any_current").isNull(), F.lit("unknown_connection"))
              .when(~F.col("_any_current"), F.lit("no_current_version")))
    return j.select("complaint_id", "provider_id", "connection_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def silent_devices(pings: DataFrame, active_devices: DataFrame, as_of: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    s = active_only(device_sums(window_readings(pings, as_of, policy)), active_devices)
    return s.where(F.col("last_date") < F.lit(policy.liveness_start(as_of))).select(
        "partner_id", "device_id", "last_date", F.datediff(F.lit(as_of), F.col("last_date")).alias("days_silent"),
        (F.col("dbm_sum") / F.col("readings")).alias("mean_dbm"))


def inactive_pinging_devices(pings: DataFrame, active_devices: DataFrame, as_of: dt.date,
                             policy: Policy = DEFAULT_POLICY) -> DataFrame:
    s = window_readings(pings, as_of, policy).groupBy("partner_id", "device_id").agg(
        F.count(F.lit(1)).alias("readings"), F.max("reading_date").alias("last_date"),
        F.avg("optical_avg").alias("mean_dbm"))
    return s.join(active_devices.select("device_id"), "device_id", "left_anti").select(
        "partner_id", "device_id", "readings", "last_date", "mean_dbm")


def partner_daily_optical(pings: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Reporting devices, readings, mean power and weak share per partner and day.

    Two aggregation phases, per device first and then per partner and day, instead of a
    distinct count beside other aggregates (which would duplicate every row before the
    shuffle); the first phase is keyed by device, so the hot partner spreads over tasks.
    """
    r = pings.where(F.col("optical_avg").isNotNull())
    per_device = r.groupBy("partner_id", "reading_date", "device_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("optical_avg").alias("s"),
        F.count_if(F.col("optical_avg") < F.lit(float(policy.weak_dbm))).alias("w"))
    out = per_device.groupBy("partner_id", "reading_date").agg(
        F.count(F.lit(1)).alias("devices"), F.sum("n").alias("readings"),
        F.sum("s").alias("_s"), F.sum("w").alias("_w"))
    return out.select("partner_id", "reading_date", "devices", "readings",
                      (F.col("_s") / F.col("readings")).alias("mean_dbm"),
                      (F.col("_w") / F.col("readings")).alias("weak_share"))


def resolution_time_profile(complaints: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Resolved service complaints per provider and month: count, on-target count and exact
    nearest-rank median and 90th-percentile hours (computed from the times, not the flag)."""
    c = once_per_complaint(service_complaints(complaints, policy=policy).where(
        F.col("resolved_at").isNotNull() & (F.col("resolved_at") >= F.col("opened_at"))))
    # The selection below reads these values at every level: compute them once.
    rows = materialize(c.select("provider_id", F.trunc(F.to_date("opened_at"), "month").alias("month"),
                                _hours_between(F.col("opened_at"), F.col("resolved_at")).alias("hours")))
    counts = rows.groupBy("provider_id", "month").agg(
        F.count(F.lit(1)).alias("resolved"),
        F.count_if(F.col("hours") <= F.lit(float(policy.tat_hours))).cast("long").alias("within_4h"))
    pct = exact_percentiles(rows, ["provider_id", "month"], "hours", [0.5, 0.9], ["p50_hours", "p90_hours"], 0.25)
    same = counts["provider_id"].eqNullSafe(pct["provider_id"]) & counts["month"].eqNullSafe(pct["month"])
    return counts.join(pct, same, "left").select(
        counts["provider_id"], counts["month"], "resolved", "within_4h", "p50_hours", "p90_hours")



def area_weak_devices(accounts: DataFrame, pings: DataFrame, active_devices: DataFrame,
                      addresses: DataFrame, as_of: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Live weak active devices per mapped provider and coarse device area, every track.

    For routing field visits: the area is the device's locality and pincode label ('' when
    it has no usable address); worst_dbm is the lowest trailing mean among them.
    """
    sums = active_only(device_sums(window_readings(pings, as_of, policy)), active_devices)
    partners = current_rows(accounts).select("provider_id", "partner_id").distinct()
    dev = provider_device_stats(sums, partners)
    # Read twice (address filter and join): materialised once, it holds only weak devices.
    weak = materialize(dev.where((F.col("last_date") >= F.lit(policy.liveness_start(as_of)))
                                 & (F.col("mean_dbm") < F.lit(float(policy.weak_dbm)))))
    areas = device_locators(addresses.join(weak.select("device_id").distinct(), "device_id", "left_semi"))
    j = weak.join(areas.select("device_id", "area"), "device_id", "left") \
        .withColumn("area", F.coalesce(F.col("area"), F.lit("")))
    return j.groupBy("provider_id", "area").agg(
        F.count(F.lit(1)).alias("weak_devices"), F.min("mean_dbm").alias("worst_dbm"))

# ---------------------------------------------------------------- reference SQL (DuckDB)

_OPEN_ONCE = """(SELECT DISTINCT ON (complaint_id) * FROM complaints
  WHERE is_current AND primary_class = 'SERVICE_ISSUE' AND resolved_at IS NULL)"""

OPEN_TICKET_BACKLOG_SQL = """
WITH t AS (SELECT provider_id, CAST(DATE '{as_of}' - CAST(opened_at AS DATE) AS INTEGER) AS age
           FROM """ + _OPEN_ONCE + """)
SELECT provider_id, count(*) AS open_count, max(age) AS oldest_age,
       count(*) FILTER (WHERE age <= 1) AS age_0_1, count(*) FILTER (WHERE age BETWEEN 2 AND 7) AS age_2_7,
       count(*) FILTER (WHERE age BETWEEN 8 AND 30) AS age_8_30, count(*) FILTER (WHERE age > 30) AS age_over_30
FROM t GROUP BY provider_id
"""

COMPLAINT_CLASS_MIX_SQL = """
SELECT provider_id, CAST(date_trunc('month', opened_at) AS DATE) AS month, primary_class,
       count(DISTINCT complaint_id) AS complaints,
       count(DISTINCT complaint_id) FILTER (WHERE resolved_at IS NULL) AS open,
       coalesce(primary_class = 'SERVICE_ISSUE', false) AS counted_in_sla
FROM complaints WHERE is_current GROUP BY ALL
"""

STALE_PROVIDERS_SQL = """
SELECT provider_id, max(snapshot_date) AS last_snapshot_date,
       CAST(DATE '{as_of}' - max(snapshot_date) AS INTEGER) AS days_stale
FROM metric_snapshots WHERE is_current AND snapshot_date <= DATE '{as_of}'
  AND provider_id IS NOT NULL AND provider_id <> ''
GROUP BY provider_id HAVING max(snapshot_date) < DATE '{as_of}'
"""

ID_CASE_COLLISIONS_SQL = """
SELECT lower(provider_id) AS lower_id, list_sort(list(DISTINCT provider_id)) AS variants,
       max(provider_id) AS kept_id, count(*) AS rows
FROM metric_snapshots WHERE is_current AND provider_id IS NOT NULL AND provider_id <> ''
GROUP BY 1 HAVING count(DISTINCT provider_id) >= 2
"""

DUPLICATE_CURRENT_CONNECTIONS_SQL = """
SELECT connection_id, count(*) AS current_rows, count(DISTINCT service_address) AS distinct_addresses,
       count(DISTINCT provider_id) AS providers, max(synced_at) AS latest_synced_at
FROM connections WHERE is_current GROUP BY connection_id HAVING count(*) >= 2
"""

TAT_FLAG_AUDIT_SQL = """
WITH c AS (SELECT DISTINCT ON (complaint_id) * FROM complaints
           WHERE is_current AND primary_class = 'SERVICE_ISSUE' AND resolved_at IS NOT NULL),
x AS (SELECT complaint_id, provider_id, date_diff('microsecond', opened_at, resolved_at) / 3600000000.0 AS hours,
             resolved_within_tat AS stored_flag,
             date_diff('microsecond', opened_at, resolved_at) <= 14400000000 AS computed_flag FROM c)
SELECT *, CASE WHEN stored_flag IS NULL THEN 'null_flag' ELSE 'mismatch' END AS issue
FROM x WHERE stored_flag IS NULL OR stored_flag <> computed_flag
"""

ORPHAN_COMPLAINTS_SQL = """
WITH k AS (SELECT connection_id, bool_or(is_current) AS any_current FROM connections GROUP BY 1),
c AS """ + _OPEN_ONCE + """
SELECT c.complaint_id, c.provider_id, c.connection_id,
       CASE WHEN c.connection_id IS NULL THEN 'no_connection_id'
            WHEN k.connection_id IS NULL THEN 'unknown_connection' ELSE 'no_current_version' END AS reason
FROM c LEFT JOIN k ON k.connection_id = c.connection_id
WHERE c.connection_id IS NULL OR k.connection_id IS NULL OR NOT k.any_current
"""

_WINDOW_READINGS = """(SELECT * FROM device_pings WHERE optical_avg IS NOT NULL
  AND reading_date BETWEEN DATE '{as_of}' - INTERVAL 15 DAY AND DATE '{as_of}')"""

SILENT_DEVICES_SQL = """
SELECT partner_id, device_id, max(reading_date) AS last_date,
       CAST(DATE '{as_of}' - max(reading_date) AS INTEGER) AS days_silent, avg(optical_avg) AS mean_dbm
FROM """ + _WINDOW_READINGS + """ r WHERE device_id IN (SELECT device_id FROM active_devices)
GROUP BY 1, 2 HAVING max(reading_date) < DATE '{as_of}' - INTERVAL 3 DAY
"""

INACTIVE_PINGING_DEVICES_SQL = """
SELECT partner_id, device_id, count(*) AS readings, max(reading_date) AS last_date, avg(optical_avg) AS mean_dbm
FROM """ + _WINDOW_READINGS + """ r WHERE device_id NOT IN (SELECT device_id FROM active_devices)
GROUP BY 1, 2
"""

PARTNER_DAILY_OPTICAL_SQL = """
SELECT partner_id, reading_date, count(DISTINCT device_id) AS devices, count(*) AS readings,
       avg(optical_avg) AS mean_dbm, count(*) FILTER (WHERE optical_avg < -25) / count(*) AS weak_share
FROM device_pings WHERE optical_avg IS NOT NULL GROUP BY 1, 2
"""

REPLICATION_LAG_SQL = """
WITH r AS (
  SELECT 'metric_snapshots' AS table_name, snapshot_date AS business_date, synced_at FROM metric_snapshots
  UNION ALL SELECT 'telemetry_rollups', signal_date, synced_at FROM telemetry_rollups
  UNION ALL SELECT 'complaints', CAST(opened_at AS DATE), synced_at FROM complaints)
SELECT table_name, business_date, count(*) AS rows,
       count(*) FILTER (WHERE synced_at >= CAST(business_date + INTERVAL 2 DAY AS TIMESTAMP)) AS late_rows,
       max(date_diff('microsecond', CAST(business_date AS TIMESTAMP), synced_at)) / 3600000000.0 AS max_lag_hours
FROM r GROUP BY 1, 2
"""

ACCOUNT_MAPPING_GAPS_SQL = """
WITH t AS ({provider_tracks}),
n AS (SELECT provider_id, count(DISTINCT partner_id) AS n FROM provider_accounts WHERE is_current GROUP BY 1)
SELECT t.provider_id, t.track, coalesce(n.n, 0) AS current_partners
FROM t LEFT JOIN n ON n.provider_id = t.provider_id
WHERE t.track IN ('A', 'B') AND t.provider_id IS NOT NULL AND coalesce(n.n, 0) <> 1
"""

AREA_OPEN_TICKETS_SQL = """
WITH areas AS ({connection_areas}),
t AS (SELECT c.provider_id, coalesce(a.area, '') AS area,
             CAST(DATE '{as_of}' - CAST(c.opened_at AS DATE) AS INTEGER) AS age
      FROM complaints c LEFT JOIN areas a ON a.connection_id = c.connection_id
      WHERE c.is_current AND c.primary_class = 'SERVICE_ISSUE' AND c.resolved_at IS NULL)
SELECT provider_id, area, count(*) AS tickets, max(age) AS oldest_age FROM t GROUP BY 1, 2
"""

PROVIDER_DEVICE_HEALTH_SQL = """
WITH p AS (SELECT DISTINCT provider_id, partner_id FROM provider_accounts WHERE is_current),
d AS (SELECT p.provider_id, r.device_id, avg(r.optical_avg) AS mean_dbm, max(r.reading_date) AS last_date,
             bool_or(r.device_id IN (SELECT device_id FROM active_devices)) AS active
      FROM """ + _WINDOW_READINGS + """ r JOIN p ON p.partner_id = r.partner_id GROUP BY 1, 2),
f AS (SELECT *, active AND last_date >= DATE '{as_of}' - INTERVAL 3 DAY AS live FROM d)
SELECT provider_id, count(*) AS reporting, count(*) FILTER (WHERE active) AS active,
       count(*) FILTER (WHERE live) AS live, count(*) FILTER (WHERE live AND mean_dbm < -25) AS weak,
       CASE WHEN count(*) FILTER (WHERE live) > 0 THEN
         count(*) FILTER (WHERE live AND mean_dbm < -25) * 100.0 / count(*) FILTER (WHERE live) END AS weak_pct
FROM f GROUP BY 1
"""

SNAPSHOT_QUARANTINE_SQL = """
SELECT provider_id, snapshot_date, synced_at, optical_ok_rate,
  CASE WHEN provider_id IS NULL OR regexp_matches(provider_id, '^\\s*$') THEN 'missing_id'
       WHEN optical_ok_rate < 0 OR optical_ok_rate > 100 THEN 'bad_rate'
       WHEN lookback_start IS NULL OR lookback_end IS NULL OR lookback_end <= lookback_start THEN 'bad_lookback'
       WHEN snapshot_date > DATE '{as_of}' THEN 'future_date' END AS reason
FROM metric_snapshots WHERE is_current
"""

_JSON_OBJECT_SQL = ("(CASE WHEN json_valid(service_address) THEN json_type(service_address) = 'OBJECT' AND "
                    "len(json_keys(service_address)) = len(list_distinct(json_keys(service_address))) "
                    "ELSE false END)")

INPUT_VALIDATION_REPORT_SQL = """
SELECT 'metric_snapshots' AS table_name, 'missing_id' AS rule,
       count(*) FILTER (WHERE provider_id IS NULL OR regexp_matches(provider_id, '^\\s*$')) AS violations FROM metric_snapshots
UNION ALL SELECT 'metric_snapshots', 'rate_out_of_range', count(*) FILTER (WHERE optical_ok_rate < 0 OR optical_ok_rate > 100) FROM metric_snapshots
UNION ALL SELECT 'metric_snapshots', 'bad_lookback', count(*) FILTER (WHERE lookback_start IS NULL OR lookback_end IS NULL OR lookback_end <= lookback_start) FROM metric_snapshots
UNION ALL SELECT 'metric_snapshots', 'future_date', count(*) FILTER (WHERE snapshot_date > DATE '{as_of}') FROM metric_snapshots
UNION ALL SELECT 'metric_snapshots', 'repeated_row', (SELECT count(*) FROM metric_snapshots) - (SELECT count(*) FROM (SELECT DISTINCT * FROM metric_snapshots))
UNION ALL SELECT 'telemetry_rollups', 'ok_exceeds_all', count(*) FILTER (WHERE ok_pings > all_pings) FROM telemetry_rollups
UNION ALL SELECT 'telemetry_rollups', 'zero_pings', count(*) FILTER (WHERE all_pings = 0) FROM telemetry_rollups
UNION ALL SELECT 'telemetry_rollups', 'future_date', count(*) FILTER (WHERE signal_date > DATE '{as_of}') FROM telemetry_rollups
UNION ALL SELECT 'complaints', 'resolved_before_opened', count(*) FILTER (WHERE resolved_at < opened_at) FROM complaints
UNION ALL SELECT 'complaints', 'unknown_class', count(*) FILTER (WHERE primary_class IS NULL OR primary_class NOT IN
  ('SERVICE_ISSUE', 'BILLING', 'INSTALLATION', 'RELOCATION', 'PLAN_CHANGE')) FROM complaints
UNION ALL SELECT 'complaints', 'repeated_row', (SELECT count(*) FROM complaints) - (SELECT count(*) FROM (SELECT DISTINCT * FROM complaints))
UNION ALL SELECT 'connections', 'bad_address', count(*) FILTER (WHERE service_address IS NULL OR NOT """ + _JSON_OBJECT_SQL + """) FROM connections
UNION ALL SELECT 'device_pings', 'null_reading', count(*) FILTER (WHERE optical_avg IS NULL) FROM device_pings
UNION ALL SELECT 'device_pings', 'sentinel_reading', count(*) FILTER (WHERE optical_avg = -40 OR optical_avg = 0) FROM device_pings
UNION ALL SELECT 'device_pings', 'future_date', count(*) FILTER (WHERE reading_date > DATE '{as_of}') FROM device_pings
UNION ALL SELECT 'device_pings', 'repeated_row', (SELECT count(*) FROM device_pings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM device_pings))
UNION ALL SELECT 'page_requests', 'repeated_request', count(*) - count(DISTINCT request_id) FROM page_requests
"""

AREA_WEAK_DEVICES_SQL = """
WITH p AS (SELECT DISTINCT provider_id, partner_id FROM provider_accounts WHERE is_current),
d AS (SELECT p.provider_id, r.device_id, avg(r.optical_avg) AS mean_dbm, max(r.reading_date) AS last_date
      FROM """ + _WINDOW_READINGS + """ r JOIN p ON p.partner_id = r.partner_id
      WHERE r.device_id IN (SELECT device_id FROM active_devices) GROUP BY 1, 2),
w AS (SELECT * FROM d WHERE last_date >= DATE '{as_of}' - INTERVAL 3 DAY AND mean_dbm < -25),
loc AS ({device_locators})
SELECT w.provider_id, coalesce(loc.area, '') AS area, count(*) AS weak_devices, min(w.mean_dbm) AS worst_dbm
FROM w LEFT JOIN loc ON loc.device_id = w.device_id GROUP BY 1, 2
"""
