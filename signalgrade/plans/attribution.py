"""Request attribution: which provider, view and record a page request reached.

Requests are the large table here, records are bounded by the number of providers: the
record side of every join is one row per provider (or provider and view), so Spark can
broadcast it when its measured size allows and otherwise shuffle both sides on the key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalgrade.functions.calendar import business_date
from signalgrade.functions.urls import first_value, form_pairs, url_parts, with_url_resolution
from signalgrade.operators.relational import materialize
from signalgrade.policy import DEFAULT_POLICY, Policy


def distinct_requests(resolved: DataFrame) -> DataFrame:
    """One row per request_id; retried requests repeat the same row.

    Applied after each URL is reduced to its few resolved columns, so the de-duplication
    shuffle carries small values rather than raw URLs (which may carry long junk tails).
    Retries are copies, so equal ids give equal resolved rows and a plain distinct (a hash
    aggregation on all columns) keeps exactly one row per request.
    """
    return resolved.distinct()


def _with_provider(requests: DataFrame, providers: DataFrame, *keys: str) -> DataFrame:
    """Left join with a table of providers, by id and ``keys``.

    Requests without an id match nothing; each joins under a key of its own, so that they don't
    all meet in one task.
    """
    own = F.coalesce("provider_id", F.concat(F.lit("?"), F.col("request_id").cast("string")))
    return requests.withColumn("_id", own).join(providers.withColumnRenamed("provider_id", "_id"), ["_id", *keys], "left").drop("_id")


def request_provider_ids(requests: DataFrame) -> DataFrame:
    """Provider id and the URL part that supplied it, per request (payout pages skip the path)."""
    return distinct_requests(with_url_resolution(requests.select("request_id", "url"))
                             .select("request_id", "provider_id", "source"))


def request_views(requests: DataFrame) -> DataFrame:
    return distinct_requests(with_url_resolution(requests.select("request_id", "url")).select("request_id", "view"))


def canonical_links(requests: DataFrame) -> DataFrame:
    return distinct_requests(with_url_resolution(requests.select("request_id", "url"))
                             .select("request_id", "canonical_url"))


def attribute_requests(requests: DataFrame, scores: DataFrame,
                       prefix: str = "Scorecard", policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per scorecard request: provider, view, lookup status, band shown and event label."""
    r = with_url_resolution(requests.select("request_id", "requested_at", "url")).where(~F.col("is_payout"))
    r = distinct_requests(r.select("request_id", "provider_id", "view",
                                   business_date(F.col("requested_at"), policy).alias("business_date")))
    # Scores hold one row per published provider and view, so a matching score row also
    # proves the record exists: one join answers both the status and the band.
    bands = scores.select("provider_id", "view", F.col("band").alias("_band"))
    j = _with_provider(r, bands, "view")
    status = (F.when(F.col("provider_id").isNull(), F.lit("no_id"))
              .when(F.col("_band").isNotNull(), F.lit("ok")).otherwise(F.lit("not_ready")))
    band = F.when(status == "ok", F.col("_band"))
    return j.select(
        "request_id", "provider_id", "view", status.alias("status"), band.alias("band"),
        F.when(status == "ok", F.concat_ws("_", F.lit(prefix), F.lit("View"), F.col("view"), F.col("_band")))
         .alias("event_label"),
        "business_date",
    )


def request_daily_funnel(attributed: DataFrame) -> DataFrame:
    """Requests, distinct providers and green views per business date, view and status.

    Counted per provider first and then per group, so no distinct aggregate duplicates rows.
    """
    keys = ["business_date", "view", "status"]
    per_provider = attributed.groupBy(*keys, "provider_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("band") == "green").alias("g"))
    return per_provider.groupBy(*keys).agg(
        F.sum("n").alias("requests"), F.count("provider_id").alias("providers"),
        F.sum("g").cast("long").alias("green"))


def scorecard_visits(requests: DataFrame, pause_minutes: int = 30, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Visits to the scorecard: runs of a provider's requests with pauses under ``pause_minutes``.

    One row per visit with its first request's ``view`` and business date, the time of its last
    request, and when the provider's next visit starts.  Requests are compared within each hour, and
    hours by their last request, so that one busy provider is spread over many tasks.
    """
    rows = with_url_resolution(requests.select("request_id", "requested_at", "url")).where(~F.col("is_payout") & F.col("provider_id").isNotNull())
    rows = materialize(distinct_requests(rows.select("request_id", "requested_at", "provider_id", "view", F.date_trunc("hour", "requested_at").alias("hour"))))
    hours = rows.groupBy("provider_id", "hour").agg(F.max("requested_at").alias("last"))
    by_hour = Window.partitionBy("provider_id").orderBy("hour")
    hours = hours.select("provider_id", "hour", F.lag("last").over(by_hour).alias("earlier"),
                         F.max("last").over(Window.partitionBy("provider_id")).alias("newest"))
    within = Window.partitionBy("provider_id", "hour").orderBy("requested_at", "request_id")
    rows = rows.join(hours, ["provider_id", "hour"]).withColumn("before", F.coalesce(F.lag("requested_at").over(within), F.col("earlier")))
    begins = F.col("before").isNull() | (F.col("requested_at") >= F.col("before") + F.expr(f"INTERVAL {int(pause_minutes)} MINUTES"))
    by_visit = Window.partitionBy("provider_id").orderBy("requested_at")
    return rows.where(begins).select(
        "provider_id", "view", business_date(F.col("requested_at"), policy).alias("business_date"),
        F.coalesce(F.lead("before").over(by_visit), "newest").alias("last_at"), F.lead("requested_at").over(by_visit).alias("next_at"))


def return_visits(visits: DataFrame, bands: DataFrame, as_of: dt.date, within_hours: int = 24, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """How many visits another one followed within a day, by the view and the band that was shown.

    ``bands`` holds the band per business date, provider and view.  Visits that end on ``as_of`` or
    later have no full day after them and only count as returns of earlier ones.
    """
    shown = visits.where(business_date(F.col("last_at"), policy) < F.lit(as_of)).join(bands, ["business_date", "provider_id", "view"])
    back = F.coalesce(F.col("next_at") <= F.col("last_at") + F.expr(f"INTERVAL {int(within_hours)} HOURS"), F.lit(False))
    people = shown.groupBy("view", "band", "provider_id").agg(F.count("*").alias("n"), F.count_if(back).alias("back"))
    out = people.groupBy("view", "band").agg(F.sum("n").alias("visits"), F.count("*").alias("providers"), F.sum("back").alias("returned"))
    return out.withColumn("returned_pct", F.col("returned") / F.col("visits") * 100)


def campaign_report(requests: DataFrame, attributed: DataFrame, tracks: DataFrame) -> DataFrame:
    """Per push campaign: requests, providers reached, and how many saw the other track's metric.

    ``attributed`` holds the scorecard requests as attributed, ``tracks`` the stored track of each
    published provider.  Requests without a campaign form the NULL group.
    """
    name = first_value(form_pairs(url_parts(F.col("url"))["query"]), "utm_campaign")
    named = requests.select("request_id", F.when(name != "", name).alias("campaign")).distinct()
    rows = _with_provider(attributed.join(named, "request_id"), tracks.select("provider_id", "track"))
    wrong = F.coalesce((F.col("status") == "ok") & F.col("track").isin("A", "B") & (F.col("view") != F.col("track")), F.lit(False))
    # Counted per provider first, so that distinct providers need no second copy of the rows.
    per_provider = rows.groupBy("campaign", "provider_id").agg(
        F.count("*").alias("n"), F.count_if(F.col("status") == "no_id").alias("no_id"),
        F.count_if(F.col("status") == "not_ready").alias("not_ready"), F.count_if(wrong).alias("wrong"))
    return per_provider.groupBy("campaign").agg(
        F.sum("n").alias("requests"), F.count("provider_id").alias("providers"), F.sum("no_id").alias("no_id"),
        F.sum("not_ready").alias("not_ready"), F.sum("wrong").alias("wrong_metric"), F.count_if(F.col("wrong") > 0).alias("wrong_providers"))


def payout_page_views(requests: DataFrame, paid: DataFrame, base: str, prefix: str = "Scorecard") -> DataFrame:
    """Per payout-page request: its event label if the provider is paid, and the settlement link."""
    found = _with_provider(lookup_payouts(requests, paid), paid.select("provider_id", "track"))
    label = F.when(F.col("status") == "paid", F.concat_ws("_", F.lit(prefix), F.lit("Celebrate"), F.col("track")))
    link = F.concat(F.lit(base), F.lit("?cspId="), F.lower("provider_id"))
    return found.select("request_id", "provider_id", "status", label.alias("event_label"), link.alias("link"))


def lookup_payouts(requests: DataFrame, paid: DataFrame) -> DataFrame:
    """Per payout-page request: paid with amount, not paid, or no usable id.

    ``paid`` holds at most one row per lower-cased id.
    """
    r = with_url_resolution(requests.select("request_id", "url")).where(F.col("is_payout"))
    r = distinct_requests(r.select("request_id", "provider_id"))
    paid = paid.select("provider_id", F.col("amount").alias("_amount"), F.lit(True).alias("_paid"))
    j = _with_provider(r, paid)
    status = (F.when(F.col("provider_id").isNull(), F.lit("no_id"))
              .when(F.col("_paid"), F.lit("paid")).otherwise(F.lit("not_paid")))
    return j.select("request_id", "provider_id", status.alias("status"),
                    F.when(status == "paid", F.col("_amount")).alias("amount"))


def approx_daily_reach(requests: DataFrame, lg_config_k: int = 14, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per business date: exact distinct requests and an HLL estimate of distinct providers.

    The HLL sketch keeps exact coupon lists at small cardinalities and about 0.8% relative
    error at lgConfigK 14; sketches are mergeable, so daily results can be rolled up later.
    """
    r = with_url_resolution(requests.select("request_id", "requested_at", "url")).select(
        "request_id", business_date(F.col("requested_at"), policy).alias("business_date"), "provider_id")
    # Retries repeat the same row, so one row per (date, request) keeps every request once.
    per_request = r.distinct()
    return per_request.groupBy("business_date").agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("provider_id", lg_config_k)), F.lit(0))
         .cast("long").alias("providers_est"),
    )
