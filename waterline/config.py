"""Run parameters and their defaults.

Every job takes its run date (``as_of``) and thresholds as arguments; these are
the defaults a caller gets when it passes nothing. The run date is never read
from the clock, so a run can be repeated exactly.
"""

from __future__ import annotations

import datetime as dt

# Default run date of a load; jobs receive it once and pass it down.
DEFAULT_AS_OF = dt.datetime(2024, 3, 1, 0, 0, 0)

# Cadences of the two stored read tables, in seconds.
HOURLY_SECONDS = 3600
DAILY_SECONDS = 86400

# Stored read tables keep this many months, floored to the first of the month.
RETENTION_MONTHS = 13

# Registers count to this many units; a fall from one range to the other is a wrap.
REGISTER_SIZE = 1_000_000
WRAP_FROM = 900_000
WRAP_BELOW = 100_000

# Hourly estimates bridge gaps of up to this many hours between readings.
MAX_BRIDGED_HOURS = 72

# Leak detection: trailing window in hours and the flow that clears an account.
LEAK_WINDOW_HOURS = 24
LEAK_MIN_FLOW = 5

# High usage: baseline months, standard deviations above the mean, usage floor.
HIGH_USAGE_MONTHS = 15
HIGH_USAGE_SIGMA = 2.5
HIGH_USAGE_FLOOR = 3000

# Projection: baseline months and the districts it covers.
PROJECTION_MONTHS = 15
PROJECTION_DISTRICTS = ("D01", "D02")

# Daily loads: lookback in days before the end date (negative, as configured).
DAILY_LOOKBACK_FEED_A = -60
DAILY_LOOKBACK_FEED_B = -62

# Billing codes: periodic meter-reading reason, AMI endpoint group, endpoint id
# used by the projection, and the division code of sewer installations.
PERIODIC_REASON = "01"
AMI_GROUP = "AMI"
PROJECTION_ENDPOINT = "20"
HIGH_USAGE_REGION = "WV"
ACTIVE_FLAG = "Yes"
SEWER_DIVISION = "SW"

# Constant columns of feed B rows: transponder port, zone label, unit, battery.
FEED_B_PORT = "1"
FEED_B_TIMEZONE = "GMT"
FEED_B_UNIT = ""
FEED_B_BATTERY = ""


def as_date(as_of: dt.datetime | dt.date) -> dt.date:
    """The calendar date of a run date."""
    return as_of.date() if isinstance(as_of, dt.datetime) else as_of


def as_timestamp(as_of: dt.datetime | dt.date) -> dt.datetime:
    """A run date as a timestamp (midnight for a plain date)."""
    if isinstance(as_of, dt.datetime):
        return as_of
    return dt.datetime(as_of.year, as_of.month, as_of.day)


def retention_cutoff(as_of: dt.datetime | dt.date, months: int = RETENTION_MONTHS) -> dt.datetime:
    """First day of the month ``months`` before the run date, at midnight."""
    d = as_date(as_of)
    index = d.year * 12 + (d.month - 1) - months
    return dt.datetime(index // 12, index % 12 + 1, 1)


def months_before(as_of: dt.datetime | dt.date, months: int) -> dt.datetime:
    """The run timestamp shifted back by whole calendar months (day clamped)."""
    ts = as_timestamp(as_of)
    index = ts.year * 12 + (ts.month - 1) - months
    year, month = index // 12, index % 12 + 1
    next_first = dt.date(year + (month == 12), month % 12 + 1, 1)
    last_day = (next_first - dt.timedelta(days=1)).day
    return ts.replace(year=year, month=month, day=min(ts.day, last_day))
