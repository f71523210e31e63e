"""Scorecard arithmetic: percentages, bands, gap to target and next action."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from signalgrade.policy import DEFAULT_POLICY, Policy


def ratio_pct(num: Column, den: Column) -> Column:
    """num / den * 100, dividing first in double; NULL for a NULL or zero denominator."""
    return F.try_divide(num.cast("double"), den.cast("double")) * F.lit(100.0)


def classify_track(rate: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """'U' without a rate, 'A' below the split line, else 'B' (on the unrounded rate)."""
    return (F.when(rate.isNull(), F.lit("U"))
            .when(rate < F.lit(float(policy.split_pct)), F.lit("A"))
            .otherwise(F.lit("B")))


def band(value: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """idle (no value), green (at target), amber (at the split line), else red."""
    return (F.when(value.isNull(), F.lit("idle"))
            .when(value >= F.lit(float(policy.target_pct)), F.lit("green"))
            .when(value >= F.lit(float(policy.split_pct)), F.lit("amber"))
            .otherwise(F.lit("red")))


def gap_to_target(value: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Whole points short of target, at least 1; NULL stays NULL."""
    return F.when(value.isNotNull(),
                  F.greatest(F.lit(1).cast("long"), F.ceil(F.lit(float(policy.target_pct)) - value)))


def round_half_up(value: Column, digits: int = 0) -> Column:
    """Decimal half-up rounding of the value as written (74.995 -> 75.0 at 2 digits)."""
    return F.round(value, digits)


def normalize_track(track: Column) -> Column:
    """Trimmed, upper-cased track; anything but A or B is 'U'."""
    t = F.upper(F.trim(track))
    return F.when(t.isin("A", "B"), t).otherwise(F.lit("U"))
