"""Approximate dashboards: sketches that stay cheap over the whole reading history."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalgrade.operators.relational import current_rows, date_between
from signalgrade.plans.worklists import live_device_health
from signalgrade.policy import DEFAULT_POLICY, Policy


def approx_device_dbm_quantiles(accounts: DataFrame, pings: DataFrame, active_devices: DataFrame,
                                as_of: dt.date, accuracy: int = 10_000,
                                policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per provider, 10th/50th/90th percentile of its live devices' mean power (GK sketch)."""
    live = live_device_health(pings, active_devices, as_of, policy).where(F.col("live"))
    partners = current_rows(accounts).select("provider_id", "partner_id").distinct()
    dev = live.join(partners, "partner_id", "inner")
    q = F.percentile_approx("mean_dbm", [0.1, 0.5, 0.9], accuracy)
    return dev.groupBy("provider_id").agg(F.count(F.lit(1)).alias("devices"), q.alias("q")).select(
        "provider_id", "devices", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))


def approx_daily_active_devices(pings: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per partner and day: HLL estimate of distinct reporting devices and exact readings."""
    r = pings.where(F.col("optical_avg").isNotNull())
    return r.groupBy("partner_id", "reading_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("device_id", lg_config_k)).cast("long").alias("devices_est"),
        F.count(F.lit(1)).alias("readings"))


def daily_power_sketches(pings: DataFrame, k: int = 800) -> DataFrame:
    """Per partner and day: the number of readings and a KLL sketch of their optical power.

    Sketches of any days can be merged, so a day's readings are read only once.  The sentinel
    readings -40 and 0 say that nothing was measured and are left out.
    """
    measured = pings.where(F.col("optical_avg").isNotNull() & ~F.col("optical_avg").isin(-40.0, 0.0))
    return measured.groupBy("partner_id", "reading_date").agg(
        F.count("*").alias("readings"), F.kll_sketch_agg_double("optical_avg", F.lit(k)).alias("power"))


def partner_power_quantiles(sketches: DataFrame, as_of: dt.date, spans: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """10th, 50th and 90th percentile of each partner's readings over the last days up to ``as_of``.

    One row per partner and number of ``days`` in ``spans`` with any reading, from the daily
    sketches alone.  Ranks are right to about half a percent.
    """
    recent = date_between(sketches, "reading_date", as_of - dt.timedelta(days=max(spans) - 1), as_of)
    age = F.date_diff(F.lit(as_of), "reading_date")
    held = recent.withColumn("days", F.explode(F.filter(F.array(*map(F.lit, spans)), lambda days: days > age)))
    merged = held.groupBy("partner_id", "days").agg(F.sum("readings").alias("readings"), F.kll_merge_agg_double("power").alias("power"))
    return merged.select("partner_id", "days", "readings", *[
        F.kll_sketch_get_quantile_double("power", F.lit(rank)).alias(name) for name, rank in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9))])
