"""Rule constants of the incentive scheme, gathered in one immutable object."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Policy:
    """Parameters of the scheme.  Every operator takes one; defaults are the live rules."""

    target_pct: int = 80            # grade needed for the bonus, and the green band
    split_pct: int = 75             # track line (below: optical track A) and the amber floor
    optical_days: int = 15          # trailing optical window: as_of - 15 .. as_of (16 dates)
    liveness_days: int = 3          # a device is live if it reported on as_of - 3 or later
    weak_dbm: int = -25             # a device averaging below this is weak
    top_k: int = 3                  # length of each action list
    service_class: str = "SERVICE_ISSUE"   # complaint class graded by the SLA metric
    tat_hours: int = 4              # on-time resolution target
    cycle_start_day: int = 16       # billing cycles run from the 16th to the 15th
    grade_days_a: int = 5           # track A is graded on the cycle's last 5 dates
    grade_days_b: int = 15          # track B on its last 15
    bonus: int = 10_000             # full payout in rupees
    utc_offset_minutes: int = 330   # business time is UTC+05:30
    month_start: str = "month"      # the track locks on the calendar month

    def optical_window_start(self, as_of: dt.date) -> dt.date:
        return as_of - dt.timedelta(days=self.optical_days)

    def liveness_start(self, as_of: dt.date) -> dt.date:
        return as_of - dt.timedelta(days=self.liveness_days)


DEFAULT_POLICY = Policy()


def as_date(value) -> dt.date:
    """Accept a date or an ISO string for the business date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
