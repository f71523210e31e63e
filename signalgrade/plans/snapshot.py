"""The scheduled refresh: provider records, run metadata, publication and change tracking."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalgrade.functions.calendar import wall_clock_stamp
from signalgrade.operators.relational import first_per_key, materialize
from signalgrade.plans.metrics import metrics_from_state, provider_state
from signalgrade.plans.worklists import open_tickets, weak_connections
from signalgrade.policy import DEFAULT_POLICY, Policy
from signalgrade.sources.snapshot_io import RECORD_SCHEMA


def normalize_keys(df: DataFrame) -> DataFrame:
    """Drop NULL or empty ids, lower-case the rest; colliding ids keep the greatest original."""
    rows = df.where(F.col("provider_id").isNotNull() & (F.col("provider_id") != ""))
    keep = first_per_key(rows.withColumn("_lower", F.lower("provider_id")), ["_lower"],
                         [F.col("provider_id").desc()])
    return keep.withColumn("provider_id", F.col("_lower")).drop("_lower")


def _when_denominator(value: str, den: str) -> Column:
    return F.when(F.coalesce(F.col(den), F.lit(0)) != 0, F.col(value).cast("long"))


def sparse_record(metrics: DataFrame) -> DataFrame:
    """Presence rules of a published record: a zero or missing denominator hides the pair."""
    return metrics.select(
        "provider_id", "track",
        F.coalesce(F.col("active_connections"), F.lit(0)).cast("long").alias("active_connections"),
        _when_denominator("ok_pings", "all_pings").alias("ok_pings"),
        _when_denominator("all_pings", "all_pings").alias("all_pings"),
        _when_denominator("sla_ok", "sla_total").alias("sla_ok"),
        _when_denominator("sla_total", "sla_total").alias("sla_total"),
        F.round(F.col("opening_rate"), 1).alias("opening_rate"),
    )


def merge_action_lists(records: DataFrame, weak: DataFrame, tickets: DataFrame) -> DataFrame:
    """Attach both lists by lower-cased id; list rows for unknown providers drop out."""
    out = (records.join(normalize_keys(weak), "provider_id", "left")
           .join(normalize_keys(tickets), "provider_id", "left"))
    return out.select(*RECORD_SCHEMA.fieldNames())


def records_without_lists(metrics: DataFrame) -> DataFrame:
    """Published records whose action lists are left empty, for uses that need none."""
    records = sparse_record(normalize_keys(metrics))
    return records.select(*[F.col(f.name) if f.name in records.columns else F.lit(None).cast(f.dataType).alias(f.name)
                            for f in RECORD_SCHEMA.fields])


def snapshot_parts(tables, as_of: dt.date, policy: Policy = DEFAULT_POLICY):
    """The three per-provider results of a refresh, all for one business date."""
    # One row per provider, read by the records, the metadata and both list cohorts:
    # computed once and checkpointed.
    state = materialize(provider_state(tables.metric_snapshots, as_of, policy))
    metrics = materialize(metrics_from_state(state, tables.telemetry_rollups, tables.complaints, as_of, policy))
    tracks = metrics.select("provider_id", "track")
    weak = weak_connections(tables.metric_snapshots, tables.provider_accounts, tables.device_pings,
                            tables.active_devices, tables.customer_addresses, as_of, policy, tracks)
    tickets = open_tickets(tables.metric_snapshots, tables.complaints, tables.connections, as_of, policy, tracks)
    return metrics, weak, tickets


def snapshot_records(tables, as_of: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One published record per provider id (lower-cased) for ``as_of``."""
    metrics, weak, tickets = snapshot_parts(tables, as_of, policy)
    return merge_action_lists(sparse_record(normalize_keys(metrics)), weak, tickets)


def snapshot_meta(metrics: DataFrame, records: DataFrame, policy: Policy = DEFAULT_POLICY,
                  generated_at: Column | None = None) -> DataFrame:
    """One metadata row: provider and per-track counts, list coverage and rule constants.

    Track counts come from the metrics before ids merge, so colliding ids each count.
    Both inputs feed a single global aggregation over their union (no join).
    """
    named = F.col("provider_id").isNotNull() & (F.col("provider_id") != "")
    m = metrics.select(F.lit("m").alias("src"), "track", F.lit(None).cast("boolean").alias("wk"),
                       F.lit(None).cast("boolean").alias("tk"), named.alias("named"))
    r = records.select(F.lit("r").alias("src"), F.lit(None).cast("string").alias("track"),
                       F.col("weak_devices").isNotNull().alias("wk"),
                       F.col("open_tickets").isNotNull().alias("tk"), F.lit(True).alias("named"))
    both = m.unionByName(r)
    is_m = (F.col("src") == "m") & F.col("named")
    stamp = generated_at if generated_at is not None else wall_clock_stamp(policy)
    return both.agg(
        F.count_if(F.col("src") == "r").cast("long").alias("provider_count"),
        F.count_if(is_m & (F.col("track") == "A")).cast("long").alias("track_a"),
        F.count_if(is_m & (F.col("track") == "B")).cast("long").alias("track_b"),
        F.count_if(is_m & (F.col("track") == "U")).cast("long").alias("track_u"),
        F.count_if(F.col("wk")).cast("long").alias("weak_lists"),
        F.count_if(F.col("tk")).cast("long").alias("ticket_lists"),
    ).select(
        stamp.alias("generated_at"), "provider_count", "track_a", "track_b", "track_u",
        "weak_lists", "ticket_lists",
        F.lit(policy.optical_days).alias("optical_window_days"),
        F.lit(policy.tat_hours).alias("sla_tat_hours"),
        F.lit(policy.target_pct).alias("target_pct"),
        F.lit(policy.split_pct).alias("track_split_pct"),
        F.lit(policy.weak_dbm).alias("weak_dbm_floor"),
        F.lit(policy.liveness_days).alias("weak_liveness_days"),
    )


def _record_equal(a: str, b: str) -> Column:
    cond = F.lit(True)
    for c in RECORD_SCHEMA.fieldNames():
        cond = cond & F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return cond


def snapshot_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Providers added, removed or with a different record between two snapshots."""
    joined = before.alias("b").join(after.alias("a"),
                                    F.col("b.provider_id") == F.col("a.provider_id"), "full_outer")
    change = (F.when(F.col("b.provider_id").isNull(), F.lit("added"))
              .when(F.col("a.provider_id").isNull(), F.lit("removed"))
              .otherwise(F.lit("changed")))
    return joined.where(~_record_equal("b", "a")).select(
        F.coalesce(F.col("a.provider_id"), F.col("b.provider_id")).alias("provider_id"),
        change.alias("change"),
        F.col("b.track").alias("track_before"), F.col("a.track").alias("track_after"),
        F.col("b.weak_count").alias("weak_count_before"), F.col("a.weak_count").alias("weak_count_after"),
        F.col("b.open_count").alias("open_count_before"), F.col("a.open_count").alias("open_count_after"),
    )


def snapshot_upsert(published: DataFrame, fresh: DataFrame, published_on: dt.date,
                    run_on: dt.date) -> DataFrame:
    """Merge a new refresh into the published table keyed by provider_id.

    Unchanged rows keep their ``updated_on``; changed and new rows take ``run_on``; providers
    missing from the new run are deleted.  Applying the same merge twice changes nothing.
    """
    prev = published if "updated_on" in published.columns else \
        published.withColumn("updated_on", F.lit(published_on))
    joined = fresh.alias("a").join(prev.alias("b"),
                                   F.col("a.provider_id") == F.col("b.provider_id"), "left")
    same = F.col("b.provider_id").isNotNull() & _record_equal("a", "b")
    return joined.select(
        *[F.col(f"a.{c}").alias(c) for c in RECORD_SCHEMA.fieldNames()],
        F.when(same, F.col("b.updated_on")).otherwise(F.lit(run_on)).alias("updated_on"),
    )
