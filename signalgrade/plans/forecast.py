"""How likely each provider is to earn the running cycle's bonus, learned from completed cycles.

Every completed cycle is looked at from the same day of the cycle as the running one, so a row to
learn from and a row to score hold the same figures: what had been measured by then.  One logistic
regression per track turns them into a probability.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalgrade.operators.relational import current_rows, materialize
from signalgrade.plans.settlement import enrolled_providers, settle_cycles
from signalgrade.policy import DEFAULT_POLICY, Policy

HISTORY_DAYS = 28
RECENT_DAYS = 7
FEATURES = ("level", "recent", "shown", "volume", "silent")


def _seen(days: Column, forecast_days: Sequence[dt.date]) -> Column:
    """The forecast day whose history holds a date; NULL if none does."""
    ages = [(day, F.datediff(F.lit(day), days)) for day in forecast_days]
    return F.coalesce(*[F.when((age >= 0) & (age < HISTORY_DAYS), F.lit(day)) for day, age in ages])


def _measured(rollups: DataFrame, complaints: DataFrame, forecast_days: Sequence[dt.date], policy: Policy) -> DataFrame:
    """Good and all measurements per provider, track and forecast day, in total and of the last days."""
    tel = current_rows(rollups).select("provider_id", F.lit("A").alias("track"), F.col("signal_date").alias("day"),
                                       F.col("ok_pings").alias("good"), F.col("all_pings").alias("n"))
    cmp = current_rows(complaints).where(F.col("primary_class") == policy.service_class).select(
        "provider_id", F.lit("B").alias("track"), F.to_date("opened_at").alias("day"),
        F.coalesce("resolved_within_tat", F.lit(False)).cast("long").alias("good"), F.lit(1).cast("long").alias("n"))
    rows = tel.unionByName(cmp).withColumn("seen_on", _seen(F.col("day"), forecast_days)).where(F.col("seen_on").isNotNull())
    recent = F.datediff("seen_on", "day") < RECENT_DAYS
    return rows.groupBy("provider_id", "track", "seen_on").agg(
        F.sum("good").alias("good"), F.sum("n").alias("n"),
        F.sum(F.when(recent, F.col("good"))).alias("recent_good"), F.sum(F.when(recent, F.col("n"))).alias("recent_n"))


def _log_odds(good: Column, n: Column, policy: Policy) -> Column:
    """Log-odds of a good measurement against those at the target, drawn to the target while there are few."""
    prior = policy.target_pct / 100
    good, n = F.coalesce(good, F.lit(0)) + F.lit(2 * prior), F.coalesce(n, F.lit(0)) + F.lit(2.0)
    return F.log(F.greatest(good, F.lit(1e-3)) / F.greatest(n - good, F.lit(1e-3))) - F.log(F.lit(prior / (1 - prior)))


def _features(people: DataFrame, measured: DataFrame, policy: Policy) -> DataFrame:
    """One vector for each provider and forecast day; providers without measurements have one too."""
    rows = people.join(measured, ["provider_id", "track", "seen_on"], "left")
    level = _log_odds(F.col("good"), F.col("n"), policy)
    volume = F.log1p(F.coalesce("n", F.lit(0)).cast("double"))
    rows = rows.withColumns({"level": level, "recent": _log_odds(F.col("recent_good"), F.col("recent_n"), policy),
                             "shown": level * volume, "volume": volume, "silent": F.coalesce("recent_n", F.lit(0)).cast("double") == 0})
    rows = rows.withColumn("silent", F.col("silent").cast("double"))
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)


def pass_forecast(enrolments: DataFrame, rollups: DataFrame, complaints: DataFrame, cycle_start: dt.date,
                  completed: Sequence[dt.date], forecast_day: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Chance that each provider enrolled by ``forecast_day`` passes the cycle from ``cycle_start``.

    ``completed`` are the starts of the cycles to learn from, all of which ended before the
    forecast.  Nothing measured after ``forecast_day`` is read.  A track without any completed
    outcome gets a chance of one half.
    """
    day_of_cycle = forecast_day - cycle_start
    days = {start: start + day_of_cycle for start in completed}
    people = enrolled_providers(enrolments).where(F.col("track").isin("A", "B") & (F.col("joined_on") <= F.lit(forecast_day)))
    measured = materialize(_measured(rollups, complaints, [*days.values(), forecast_day], policy))
    settled = settle_cycles(enrolments, rollups, complaints, list(completed), policy).where(F.col("track").isin("A", "B"))
    outcomes = settled.select("provider_id", "track", F.date_add("cycle_start", day_of_cycle.days).alias("seen_on"),
                              F.col("passed").cast("double").alias("passed"))
    learned = materialize(_features(outcomes, measured, policy).select("provider_id", "seen_on", "track", "features", "passed"))
    scored = _features(people.select("provider_id", "track", F.lit(forecast_day).alias("seen_on")), measured, policy)
    results = []
    for track in ("A", "B"):
        examples, wanted = (df.where(F.col("track") == track) for df in (learned, scored))
        if examples.isEmpty():
            chance = F.lit(0.5)
        else:
            fit = LogisticRegression(labelCol="passed", regParam=0.01, tol=1e-9, maxIter=200)
            wanted = fit.fit(examples).transform(wanted)
            chance = vector_to_array("probability")[1]
        results.append(wanted.select("provider_id", "track", chance.alias("p_pass")))
    return results[0].unionByName(results[1])
