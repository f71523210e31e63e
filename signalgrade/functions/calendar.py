"""Business calendar: local dates, 16th-to-15th billing cycles and their captions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from signalgrade.policy import DEFAULT_POLICY, Policy

# Hindi month names, January to December, used in cycle captions.
HINDI_MONTHS = ("जनवरी", "फ़रवरी", "मार्च", "अप्रैल", "मई", "जून",
                "जुलाई", "अगस्त", "सितंबर", "अक्टूबर", "नवंबर", "दिसंबर")


def local_timestamp(utc_ts: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """A UTC timestamp (without zone) shifted to business-local time."""
    return F.timestamp_add("MINUTE", F.lit(policy.utc_offset_minutes), utc_ts)


def business_date(utc_ts: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Business-local date of a UTC timestamp."""
    return F.to_date(local_timestamp(utc_ts, policy))


def local_stamp(utc_ts: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """``yyyy-MM-dd HH:mm IST`` text of a UTC timestamp."""
    return F.concat(F.date_format(local_timestamp(utc_ts, policy), "yyyy-MM-dd HH:mm"), F.lit(" IST"))


def wall_clock_stamp(policy: Policy = DEFAULT_POLICY) -> Column:
    """The run's wall-clock time in business-local time, as ``yyyy-MM-dd HH:mm IST``."""
    offset = policy.utc_offset_minutes
    zone = f"{'+' if offset >= 0 else '-'}{abs(offset) // 60:02d}:{abs(offset) % 60:02d}"
    local = F.convert_timezone(None, F.lit(zone), F.current_timestamp().cast("timestamp_ntz"))
    return F.concat(F.date_format(local, "yyyy-MM-dd HH:mm"), F.lit(" IST"))


def cycle_start(d: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """First date of the billing cycle holding ``d``: the start day of this or last month."""
    shift = policy.cycle_start_day - 1
    return F.date_add(F.trunc(F.date_sub(d, shift), "month"), shift)


def cycle_end(start: Column) -> Column:
    """Last date of the cycle starting at ``start``."""
    return F.date_sub(F.add_months(start, 1), 1)


def billing_cycle(d: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Struct ``{cycle_start, cycle_end, days_left}``; days_left is 0 on the last date."""
    start = cycle_start(d, policy)
    end = cycle_end(start)
    return F.struct(start.alias("cycle_start"), end.alias("cycle_end"),
                    F.datediff(end, d).alias("days_left"))


def grade_days(track: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Length of the grading window: track A's is short, every other view's is long."""
    return F.when(track == "A", F.lit(policy.grade_days_a)).otherwise(F.lit(policy.grade_days_b))


def hindi_month(d: Column) -> Column:
    return F.element_at(F.array(*[F.lit(m) for m in HINDI_MONTHS]), F.month(d))


def cycle_label(start: Column, end: Column) -> Column:
    """Caption such as '16 नवंबर से 15 दिसंबर तक'."""
    return F.concat(F.dayofmonth(start).cast("string"), F.lit(" "), hindi_month(start),
                    F.lit(" से "), F.dayofmonth(end).cast("string"), F.lit(" "), hindi_month(end),
                    F.lit(" तक"))
