"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

The business date defaults to the scheme's current run date and can be overridden with
the session setting ``signalgrade.asOf`` (ISO date).  Jobs that write (publication,
merges, streams) put their output under ``signalgrade.outputDir`` when set, else under
the cluster's shared ``spark.checkpoint.dir``.  Every run takes a fresh sub-folder, except that
streams and the complaint ledger go on in a fixed one under ``signalgrade.outputDir``.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from signalgrade.plans import areas, attribution, audits, forecast, history, metrics, network, quality, settlement, snapshot, worklists
from signalgrade.plans import scorecard as scorecards
from signalgrade.plans import approximate
from signalgrade.policy import as_date
from signalgrade.sources import snapshot_io
from signalgrade.sources.tables import Tables
from signalgrade.streaming import jobs as streams

BUSINESS_DATE = dt.date(2026, 12, 20)        # business date of the current published run
SCHEME_START = dt.date(2026, 8, 16)          # first full billing cycle of the scheme
REPORT_BASE_A = "https://optical.example.test/settle.html"
REPORT_BASE_B = "https://service-sla.example.test/settle.html"
EVENT_PREFIX = "Scorecard"


def business_day(spark: SparkSession) -> dt.date:
    value = spark.conf.get("signalgrade.asOf", None)
    return as_date(value) if value else BUSINESS_DATE


def output_root(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` on shared storage."""
    base = spark.conf.get("signalgrade.outputDir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir or signalgrade.outputDir to a shared folder")
    return f"{base.rstrip('/')}/signalgrade/{job}/{dt.datetime.now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def resumable_root(spark: SparkSession, job: str, source: str) -> str:
    """The folder in which ``job`` goes on with ``source`` where its last run ended.

    It is fixed when ``signalgrade.outputDir`` is set; otherwise every run starts afresh.
    """
    base = spark.conf.get("signalgrade.outputDir", None)
    name = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16]
    return f"{base.rstrip('/')}/signalgrade/{job}/{name}" if base else output_root(spark, job)


def published_root(spark: SparkSession) -> str:
    """Folder of the published snapshot: a fixed one when ``signalgrade.outputDir`` is set."""
    base = spark.conf.get("signalgrade.outputDir", None)
    return f"{base.rstrip('/')}/signalgrade/published" if base else output_root(spark, "snapshot")


def settled_cycle_start(spark: SparkSession) -> dt.date:
    """First date of the billing cycle that was completed last before the business date."""
    return settlement.completed_cycles(SCHEME_START, business_day(spark))[-1]


# ------------------------------------------------------------------ metrics

def latest_snapshot(spark, source):
    """Newest current daily snapshot per provider on or before the business date."""
    return metrics.latest_snapshot(Tables(spark, source).metric_snapshots, business_day(spark))


def provider_tracks(spark, source):
    """Month-opening optical rate and locked track (A, B or U) per provider."""
    return metrics.provider_tracks(Tables(spark, source).metric_snapshots, business_day(spark))


def telemetry_totals(spark, source):
    """In-range and total pings per provider over the trailing optical window."""
    return metrics.telemetry_totals(Tables(spark, source).telemetry_rollups, business_day(spark))


def sla_totals(spark, source):
    """On-time and all service complaints within each provider's own lookback."""
    t = Tables(spark, source)
    return metrics.sla_totals(t.metric_snapshots, t.complaints, business_day(spark))


def provider_metrics(spark, source):
    """Grade inputs and locked track per provider (connections, pings, SLA counts, opening rate)."""
    t = Tables(spark, source)
    return metrics.provider_metrics(t.metric_snapshots, t.telemetry_rollups, t.complaints, business_day(spark))


# ------------------------------------------------------------------ work lists

def live_device_health(spark, source):
    """Trailing mean power, last reading, live and weak flags per partner and active device."""
    t = Tables(spark, source)
    return worklists.live_device_health(t.device_pings, t.active_devices, business_day(spark))


def device_locators(spark, source):
    """Coarse locality and pincode label per device from its newest address."""
    return worklists.device_locators(Tables(spark, source).customer_addresses)


def connection_areas(spark, source):
    """Coarse area label per current connection row."""
    return worklists.connection_areas(Tables(spark, source).connections)


def weak_connections(spark, source):
    """Per track-A provider: weak live devices and the three weakest listable ones."""
    t = Tables(spark, source)
    return worklists.weak_connections(t.metric_snapshots, t.provider_accounts, t.device_pings,
                                      t.active_devices, t.customer_addresses, business_day(spark))


def open_tickets(spark, source):
    """Per track-B provider: open service complaints and the three oldest with area and age."""
    t = Tables(spark, source)
    return worklists.open_tickets(t.metric_snapshots, t.complaints, t.connections, business_day(spark))


# ------------------------------------------------------------------ snapshot

def snapshot_records(spark, source, as_of: dt.date | None = None):
    """The provider records a refresh would publish (not written)."""
    return snapshot.snapshot_records(Tables(spark, source), as_of or business_day(spark))


def snapshot_meta(spark, source):
    """One metadata row of a refresh: track counts, list coverage, rule constants."""
    t = Tables(spark, source)
    as_of = business_day(spark)
    m, weak, tickets = snapshot.snapshot_parts(t, as_of)
    records = snapshot.merge_action_lists(snapshot.sparse_record(snapshot.normalize_keys(m)), weak, tickets)
    return snapshot.snapshot_meta(m, records)


def snapshot_refresh(spark, source, root: str | None = None):
    """Build and publish the refresh, then return the published records as read back."""
    t = Tables(spark, source)
    as_of = business_day(spark)
    m, weak, tickets = snapshot.snapshot_parts(t, as_of)
    records = snapshot.merge_action_lists(snapshot.sparse_record(snapshot.normalize_keys(m)), weak, tickets)
    root = root or published_root(spark)
    snapshot_io.write_snapshot(records, lambda written: snapshot.snapshot_meta(m, written), root, snapshot_io.new_run_id())
    return snapshot_io.read_snapshot(spark, snapshot_io.current_run(spark, root))


def snapshot_reload(spark, source):
    """Publish both forms to a fresh folder and read each back as records."""
    t = Tables(spark, source)
    as_of = business_day(spark)
    m, weak, tickets = snapshot.snapshot_parts(t, as_of)
    records = snapshot.merge_action_lists(snapshot.sparse_record(snapshot.normalize_keys(m)), weak, tickets)
    root = output_root(spark, "snapshot_reload")
    path = snapshot_io.write_snapshot(records, lambda written: snapshot.snapshot_meta(m, written), root, "reload")
    lines = snapshot_io.read_snapshot(spark, path, "lines").withColumn("form", F.lit("lines"))
    doc = snapshot_io.read_snapshot(spark, path, "document").withColumn("form", F.lit("document"))
    cols = ["form"] + snapshot_io.RECORD_SCHEMA.fieldNames()
    return lines.select(cols).unionByName(doc.select(cols))


def snapshot_upsert(spark, source):
    """Publish the previous day's records, then merge today's refresh into that table."""
    t = Tables(spark, source)
    as_of = business_day(spark)
    before = as_of - dt.timedelta(days=1)
    root = output_root(spark, "snapshot_upsert")
    snapshot.snapshot_records(t, before).withColumn("updated_on", F.lit(before)) \
        .write.mode("overwrite").parquet(f"{root}/v=0")
    published = spark.read.parquet(f"{root}/v=0")
    merged = snapshot.snapshot_upsert(published, snapshot.snapshot_records(t, as_of), before, as_of)
    merged.write.mode("overwrite").parquet(f"{root}/v=1")
    return spark.read.parquet(f"{root}/v=1")


def snapshot_changes(spark, source):
    """Providers added, removed or changed between yesterday's and today's refresh."""
    t = Tables(spark, source)
    as_of = business_day(spark)
    return snapshot.snapshot_changes(snapshot.snapshot_records(t, as_of - dt.timedelta(days=1)),
                                     snapshot.snapshot_records(t, as_of))


# ------------------------------------------------------------------ scorecards

def _scores(spark, source):
    as_of = business_day(spark)
    records = snapshot.snapshot_records(Tables(spark, source), as_of)
    return records, scorecards.scorecard(records, as_of)


def _plain_records(spark, source):
    """Records without action lists, from the per-provider metrics alone."""
    t = Tables(spark, source)
    m = metrics.provider_metrics(t.metric_snapshots, t.telemetry_rollups, t.complaints, business_day(spark))
    return snapshot.records_without_lists(m)


def scorecard(spark, source):
    """Both views per provider: percentages, value, band, gap, cycle, window and next action."""
    return _scores(spark, source)[1].select(*scorecards.SCORECARD_COLUMNS)


def scorecard_own_track(spark, source):
    """Each provider's scorecard under its own stored track (U sees the service view)."""
    return scorecards.scorecard_own_track(_scores(spark, source)[1])


def status_codes(spark, source):
    """Which scorecard messages apply per provider and view, as codes, with progress fields."""
    return scorecards.status_codes(_scores(spark, source)[1])


def band_distribution(spark, source):
    """Providers per view and band, all eight combinations present."""
    return scorecards.band_distribution(scorecards.scorecard(_plain_records(spark, source), business_day(spark)))


def report_links(spark, source):
    """Settlement report link per published provider on the site of its stored track."""
    return scorecards.report_links(_plain_records(spark, source), REPORT_BASE_A, REPORT_BASE_B)


def billing_calendar(spark, source):
    """Billing cycle, days left, window flags and caption for every snapshot date."""
    return history.billing_calendar(Tables(spark, source).metric_snapshots)


# ------------------------------------------------------------------ settlement

def settle_cycle(spark, source):
    """Settle the last completed cycle: window grade, pass flag, days enrolled, pro-rated amount."""
    t = Tables(spark, source)
    return settlement.settle_cycle(t.enrolments, t.telemetry_rollups, t.complaints, settled_cycle_start(spark))


def payout_notices(spark, source):
    """Display-ready notices for providers paid in the last completed cycle."""
    return settlement.payout_notices(settle_cycle(spark, source))


def payout_summary(spark, source):
    """Settlement totals per track: enrolled, graded, passed, full, pro-rated, rupees."""
    return settlement.payout_summary(settle_cycle(spark, source))


def lookup_payouts(spark, source):
    """Per payout-page request: paid with amount, not paid, or no usable id."""
    return attribution.lookup_payouts(Tables(spark, source).page_requests, settlement.paid_by_id(settle_cycle(spark, source)))


def payout_page_views(spark, source):
    """Per payout-page request: event label of a paid provider and link to the settlement report."""
    paid = settlement.paid_by_id(settle_cycle(spark, source))
    return attribution.payout_page_views(Tables(spark, source).page_requests, paid, REPORT_BASE_A, EVENT_PREFIX)


def settlement_corrections(spark, source):
    """What data that arrived after the payout changes in the cycle settled last."""
    t = Tables(spark, source)
    return settlement.settlement_corrections(t.enrolments, t.telemetry_rollups, t.complaints, settled_cycle_start(spark))


def enrolment_effect(spark, source):
    """Optical and on-time percentages by week before and after enrolment, per track."""
    t = Tables(spark, source)
    return quality.enrolment_effect(t.enrolments, t.telemetry_rollups, t.complaints, business_day(spark))


def enrolment_lift(spark, source):
    """Each provider's change after enrolment, less the change of similar ones that had not enrolled."""
    t = Tables(spark, source)
    return quality.enrolment_lift(t.enrolments, t.telemetry_rollups, t.complaints, business_day(spark))


def pass_forecast(spark, source):
    """Chance that each enrolled provider passes the cycle settled last, as seen midway through it."""
    t = Tables(spark, source)
    *completed, start = settlement.completed_cycles(SCHEME_START, business_day(spark))
    return forecast.pass_forecast(t.enrolments, t.telemetry_rollups, t.complaints, start, completed, start + dt.timedelta(days=14))


def time_to_resolution(spark, source):
    """How long service complaints stay unresolved per provider, counting those still open."""
    return quality.time_to_resolution(Tables(spark, source).complaints, business_day(spark))


def optical_rate_audit(spark, source):
    """Per snapshot date, whether its optical rates were delivered as the out-of-range share."""
    t = Tables(spark, source)
    rolling = history.rolling_optical_rates(t.telemetry_rollups, business_day(spark))
    return network.optical_rate_audit(t.metric_snapshots, rolling, business_day(spark))


def optical_shifts(spark, source):
    """When each provider's daily optical rate shifted for good, and by how much."""
    return network.optical_shifts(history.daily_optical_rates(Tables(spark, source).telemetry_rollups, business_day(spark)))


def shared_outages(spark, source):
    """Times at which many devices of one partner and locality were silent together."""
    t = Tables(spark, source)
    return network.shared_outages(t.device_pings, t.active_devices, t.customer_addresses, business_day(spark))


def repairs_to_target(spark, source):
    """The shortest list of device repairs that lifts each optical-track provider to the target."""
    t = Tables(spark, source)
    tracks = metrics.provider_tracks(t.metric_snapshots, business_day(spark))
    return network.repairs_to_target(tracks, t.provider_accounts, t.device_pings, t.active_devices, t.customer_addresses, business_day(spark))


def locality_spellings(spark, source):
    """The most used spelling for every locality and its near spellings."""
    return areas.locality_spellings(worklists.connection_areas(Tables(spark, source).connections))


def published_area_audit(spark, source):
    """How many households share each area label that the published snapshot shows."""
    t = Tables(spark, source)
    records = snapshot.snapshot_records(t, business_day(spark))
    return areas.published_area_audit(records, worklists.device_locators(t.customer_addresses), worklists.connection_areas(t.connections))


def return_visits(spark, source):
    """Scorecard visits by the band shown, and how many another visit followed within a day."""
    t = Tables(spark, source)
    as_of = business_day(spark)
    inputs = history.metrics_history(t.metric_snapshots, t.telemetry_rollups, t.complaints, HISTORY_START, as_of)
    bands = scorecards.view_history(inputs).withColumnRenamed("as_of", "business_date").select("business_date", "provider_id", "view", "band")
    return attribution.return_visits(attribution.scorecard_visits(t.page_requests), bands, as_of)


def fading_devices(spark, source):
    """Live devices that will count as weak before the running billing cycle ends."""
    t = Tables(spark, source)
    running = settlement.next_cycle_start(settled_cycle_start(spark))
    return quality.fading_devices(t.device_pings, t.active_devices, business_day(spark), settlement.cycle_end_date(running))


def complaints_by_signal(spark, source):
    """Service complaints per hundred connections, by mean optical power."""
    t = Tables(spark, source)
    return quality.complaints_by_signal(t.connections, t.active_devices, t.device_pings, t.complaints, business_day(spark))


def repeat_complaints(spark, source):
    """Resolved service complaints whose connection complained again within a week."""
    return quality.repeat_complaints(Tables(spark, source).complaints)


def campaign_report(spark, source):
    """Per push campaign: providers reached, and those shown a metric that does not decide their bonus."""
    records = _plain_records(spark, source)
    requests = Tables(spark, source).page_requests
    scores = scorecards.scorecard(records, business_day(spark))
    return attribution.campaign_report(requests, attribution.attribute_requests(requests, scores, EVENT_PREFIX), records)


def cycle_settlement_history(spark, source):
    """Settlement of every completed cycle of the scheme per enrolled provider."""
    t = Tables(spark, source)
    starts = settlement.completed_cycles(SCHEME_START, business_day(spark))
    return settlement.settle_cycles(t.enrolments, t.telemetry_rollups, t.complaints, starts).select(
        "provider_id", "cycle_start", "cycle_end", "track", "graded_pct", "passed", "days", "amount")


def settlement_daily_map(spark, source):
    """Per enrolled provider and cycle date: the day's graded reading and window flag."""
    t = Tables(spark, source)
    return settlement.settlement_daily_map(t.enrolments, t.telemetry_rollups, t.complaints, settled_cycle_start(spark))


def enrolment_track_drift(spark, source):
    """Enrolled providers whose enrolment track differs from this month's track."""
    t = Tables(spark, source)
    return history.enrolment_track_drift(t.enrolments, t.metric_snapshots, business_day(spark))


# ------------------------------------------------------------------ requests

def request_provider_ids(spark, source):
    """Provider id and the URL part that supplied it, per page request."""
    return attribution.request_provider_ids(Tables(spark, source).page_requests)


def request_views(spark, source):
    """Which view (A or B) each page request shows."""
    return attribution.request_views(Tables(spark, source).page_requests)


def canonical_links(spark, source):
    """Query-style link for each path-style request URL, NULL when not an id."""
    return attribution.canonical_links(Tables(spark, source).page_requests)


def attribute_requests(spark, source):
    """Per scorecard request: provider, view, lookup status, band and event label."""
    scores = scorecards.scorecard(_plain_records(spark, source), business_day(spark))
    return attribution.attribute_requests(Tables(spark, source).page_requests, scores, EVENT_PREFIX)


def request_daily_funnel(spark, source):
    """Requests, distinct providers and green views per business date, view and status."""
    return attribution.request_daily_funnel(attribute_requests(spark, source))


def approx_daily_reach(spark, source):
    """Requests and an HLL estimate of distinct providers per business date."""
    return attribution.approx_daily_reach(Tables(spark, source).page_requests)


# ------------------------------------------------------------------ history

HISTORY_START = dt.date(2026, 8, 1)          # first date of retained history


def _month_start(spark) -> dt.date:
    return business_day(spark).replace(day=1)


def track_history(spark, source):
    """Locked track per provider and month, with the previous month's and a change flag."""
    return history.track_history(Tables(spark, source).metric_snapshots, HISTORY_START, business_day(spark))


def metrics_history(spark, source):
    """Provider metric inputs and track as each business date of the month would compute them."""
    t = Tables(spark, source)
    return history.metrics_history(t.metric_snapshots, t.telemetry_rollups, t.complaints,
                                   _month_start(spark), business_day(spark))


def weak_count_history(spark, source):
    """Backfill from the first date whose trailing window lies inside the month."""
    t = Tables(spark, source)
    as_of = business_day(spark)
    first = _month_start(spark) + dt.timedelta(days=5)
    return history.weak_count_history(t.metric_snapshots, t.provider_accounts, t.device_pings,
                                      t.active_devices, first, as_of)


def daily_optical_rates(spark, source):
    """Daily optical percentage per provider from the rollups."""
    return history.daily_optical_rates(Tables(spark, source).telemetry_rollups, business_day(spark))


def rolling_optical_rates(spark, source):
    """Trailing-window optical percentage per provider on each date it has rollups."""
    return history.rolling_optical_rates(Tables(spark, source).telemetry_rollups, business_day(spark))


def daily_sla_rates(spark, source):
    """Daily on-time share of service complaints per provider and opening date."""
    return history.daily_sla_rates(Tables(spark, source).complaints, business_day(spark))


# ------------------------------------------------------------------ audits

def open_ticket_backlog(spark, source):
    """Open service complaints per provider by age band."""
    return audits.open_ticket_backlog(Tables(spark, source).complaints, business_day(spark))


def area_open_tickets(spark, source):
    """Open service complaints per provider and coarse area."""
    t = Tables(spark, source)
    return audits.area_open_tickets(t.complaints, t.connections, business_day(spark))


def area_weak_devices(spark, source):
    """Live weak devices per mapped provider and coarse device area."""
    t = Tables(spark, source)
    return audits.area_weak_devices(t.provider_accounts, t.device_pings, t.active_devices,
                                    t.customer_addresses, business_day(spark))


def complaint_class_mix(spark, source):
    """Monthly complaints per provider and class as stored."""
    return audits.complaint_class_mix(Tables(spark, source).complaints)


def provider_device_health(spark, source):
    """Devices reporting, active, live and weak per mapped provider."""
    t = Tables(spark, source)
    return audits.provider_device_health(t.provider_accounts, t.device_pings, t.active_devices, business_day(spark))


def replication_lag(spark, source):
    """Rows, late rows and greatest lag per replicated table and business date."""
    t = Tables(spark, source)
    return audits.replication_lag(t.metric_snapshots, t.telemetry_rollups, t.complaints)


def input_validation_report(spark, source):
    """Rule violations per input table and rule."""
    return audits.input_validation_report(Tables(spark, source), business_day(spark))


def snapshot_quarantine(spark, source):
    """Write clean and quarantined current snapshots to their tables plus a count per reason;
    return every current row with its reason as read back from the two tables."""
    as_of = business_day(spark)
    root = output_root(spark, "snapshot_quarantine")
    rows = audits.snapshot_quarantine(Tables(spark, source).metric_snapshots, as_of)
    rows.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(f"{root}/clean")
    rows.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{root}/quarantine")
    spark.read.parquet(f"{root}/quarantine").groupBy("reason").count() \
        .write.mode("overwrite").parquet(f"{root}/reason_counts")
    cols = ["provider_id", "snapshot_date", "synced_at", "optical_ok_rate"]
    clean = spark.read.parquet(f"{root}/clean").select(*cols, F.lit(None).cast("string").alias("reason"))
    bad = spark.read.parquet(f"{root}/quarantine").select(*cols, "reason")
    return clean.unionByName(bad)


def duplicate_current_connections(spark, source):
    """Connections with more than one current version."""
    return audits.duplicate_current_connections(Tables(spark, source).connections)


def tat_flag_audit(spark, source):
    """Resolved service complaints whose on-time flag is missing or disagrees with the times."""
    return audits.tat_flag_audit(Tables(spark, source).complaints)


def id_case_collisions(spark, source):
    """Provider ids that collapse together when lower-cased, with the kept variant."""
    return audits.id_case_collisions(Tables(spark, source).metric_snapshots)


def account_mapping_gaps(spark, source):
    """Tracked providers without exactly one current partner account."""
    t = Tables(spark, source)
    return audits.account_mapping_gaps(t.metric_snapshots, t.provider_accounts, business_day(spark))


def stale_providers(spark, source):
    """Providers whose newest snapshot is older than the business date."""
    return audits.stale_providers(Tables(spark, source).metric_snapshots, business_day(spark))


def orphan_complaints(spark, source):
    """Open service complaints without a current connection, with the reason."""
    t = Tables(spark, source)
    return audits.orphan_complaints(t.complaints, t.connections)


def silent_devices(spark, source):
    """Active devices that reported in the window but not in the last four dates."""
    t = Tables(spark, source)
    return audits.silent_devices(t.device_pings, t.active_devices, business_day(spark))


def inactive_pinging_devices(spark, source):
    """Devices reporting in the window that are not active customers."""
    t = Tables(spark, source)
    return audits.inactive_pinging_devices(t.device_pings, t.active_devices, business_day(spark))


def partner_daily_optical(spark, source):
    """Reporting devices, readings, mean power and weak share per partner and day."""
    return audits.partner_daily_optical(Tables(spark, source).device_pings)


def resolution_time_profile(spark, source):
    """Resolved service complaints per provider and month with exact median and p90 hours."""
    return audits.resolution_time_profile(Tables(spark, source).complaints)


# ------------------------------------------------------------------ sketches

def approx_device_dbm_quantiles(spark, source):
    """Approximate p10, p50 and p90 of live device means per provider."""
    t = Tables(spark, source)
    return approximate.approx_device_dbm_quantiles(t.provider_accounts, t.device_pings, t.active_devices,
                                                   business_day(spark))


def approx_daily_active_devices(spark, source):
    """HLL estimate of reporting devices and exact readings per partner and day."""
    return approximate.approx_daily_active_devices(Tables(spark, source).device_pings)


def partner_power_quantiles(spark, source):
    """Store a power sketch per partner and day, and merge them over the last day, week and 30 days."""
    path = f"{output_root(spark, 'power_sketches')}/daily"
    approximate.daily_power_sketches(Tables(spark, source).device_pings).write.parquet(path)
    return approximate.partner_power_quantiles(spark.read.parquet(path), business_day(spark))


# ------------------------------------------------------------------ streams

def stream_telemetry_totals(spark, source):
    """Trailing-window ping totals per provider, kept by a stream."""
    root = resumable_root(spark, "stream_telemetry_totals", source)
    return streams.telemetry_totals_stream(spark, source, root, business_day(spark))


def stream_device_last_seen(spark, source):
    """First and last reporting date and counts per device, kept by a stream."""
    return streams.device_last_seen_stream(spark, source, resumable_root(spark, "stream_device_last_seen", source))


def stream_open_ticket_counts(spark, source):
    """Open service complaints per provider from the latest versions, kept by a stream."""
    return streams.open_ticket_counts_stream(spark, source, resumable_root(spark, "stream_open_ticket_counts", source))


def stream_request_attribution(spark, source):
    """Publish the snapshot, then stream the requests against the published records."""
    as_of = business_day(spark)
    t = Tables(spark, source)
    m = metrics.provider_metrics(t.metric_snapshots, t.telemetry_rollups, t.complaints, as_of)
    records = snapshot.records_without_lists(m)
    path = snapshot_io.write_snapshot(records, lambda w: snapshot.snapshot_meta(m, w), output_root(spark, "attributed_snapshot"),
                                      f"{as_of:%Y%m%d}", document=False)
    scores = scorecards.scorecard(snapshot_io.read_snapshot(spark, path), as_of)
    return streams.request_attribution_stream(spark, source, resumable_root(spark, "stream_request_attribution", source), scores, EVENT_PREFIX)


def complaints_current_merge(spark, source):
    """Upsert the complaint versions that arrived since the last run into the ledger."""
    return streams.complaint_ledger_stream(spark, source, resumable_root(spark, "complaints_ledger", source))


def scorecard_history(spark, source):
    """Band and gap each provider saw under its own track on every business date of the month."""
    t = Tables(spark, source)
    hist = history.metrics_history(t.metric_snapshots, t.telemetry_rollups, t.complaints,
                                   _month_start(spark), business_day(spark))
    return scorecards.scorecard_history(hist)


def weak_device_persistence(spark, source):
    """How long each device stayed in its provider's weak list over the month so far."""
    t = Tables(spark, source)
    as_of = business_day(spark)
    live = history.live_device_history(t.metric_snapshots, t.provider_accounts, t.device_pings,
                                       t.active_devices, _month_start(spark), as_of)
    return history.weak_device_persistence(live, as_of)
