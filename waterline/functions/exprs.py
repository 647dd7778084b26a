"""Scalar column expressions shared by the jobs.

All of them are built-in Spark functions, so they stay inside whole-stage
code generation; none calls Python per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from waterline.config import as_date, as_timestamp


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_leading_zeros(c) -> Column:
    """Remove leading '0' characters only; all zeros gives ''."""
    return F.ltrim(col(c), F.lit("0"))


def as_text(c) -> Column:
    """A number as decimal text (the key form used by the text-typed tables)."""
    return col(c).cast("string")


def round2(c) -> Column:
    """Round to two places, half away from zero, as decimal(18,2)."""
    return F.round(col(c), 2).cast("decimal(18,2)")


def ts_literal(value: dt.datetime | dt.date) -> Column:
    """A zone-less timestamp literal."""
    return F.lit(as_timestamp(value)).cast("timestamp_ntz")


def date_literal(value: dt.datetime | dt.date) -> Column:
    return F.lit(as_date(value))


def seconds_between(later, earlier) -> Column:
    """Whole seconds from ``earlier`` to ``later``; zone-independent for zone-less times."""
    return F.timestamp_diff("SECOND", col(earlier), col(later))


def whole_days_between(later, earlier) -> Column:
    """Whole elapsed days of ``later - earlier``, truncated toward zero (may be negative)."""
    return F.extract(F.lit("DAY"), col(later) - col(earlier)).cast("int")


def midnight(c) -> Column:
    """Midnight starting the calendar day of a zone-less timestamp."""
    return F.to_date(col(c)).cast("timestamp_ntz")


def start_of_hour(c) -> Column:
    """The clock hour that a zone-less timestamp lies in."""
    return midnight(c) + F.make_dt_interval(hours=F.hour(col(c)))


def holds_on(start, end, day: dt.date) -> Column:
    """``start <= day <= end``; a NULL bound fails."""
    d = F.lit(day)
    return (col(start) <= d) & (col(end) >= d) & col(start).isNotNull() & col(end).isNotNull()


def last_path_segment(url) -> Column:
    """Text after the last '/', or '' when the text has no '/'."""
    return F.regexp_extract(col(url), r"/([^/]*)$", 1)


def iso_utc_text(c) -> Column:
    """ISO-8601 text with a 'Z' offset, whole seconds, for a zone-less UTC time."""
    return F.date_format(col(c), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def iso_instant_to_utc(c) -> Column:
    """Parse ISO-8601 text with 'Z' or a '+hh:mm'/'-hh:mm' offset to UTC wall-clock time.

    Text in another form gives NULL. The offset is applied explicitly so the
    result does not depend on the session time zone.
    """
    text = F.trim(col(c))
    pattern = r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)(Z|[+-]\d{2}:?\d{2})$"
    local = F.regexp_extract(text, pattern, 1)
    offset = F.regexp_extract(text, pattern, 2)
    sign = F.when(offset.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    digits = F.regexp_replace(offset, r"[^0-9]", "")
    offset_minutes = F.when(offset == "Z", F.lit(0)).otherwise(
        sign * (F.substring(digits, 1, 2).cast("int") * 60 + F.substring(digits, 3, 2).cast("int")))
    local_ts = F.regexp_replace(local, "T", " ").try_cast("timestamp_ntz")
    parsed = local_ts - F.make_dt_interval(F.lit(0), F.lit(0), offset_minutes)
    return F.when(local != "", parsed)


def arrival_time(c) -> Column:
    """Arrival text 'YYYY-MM-DD HH:MM:SS[.fff]' or ISO 'YYYY-MM-DDTHH:MM:SS[.fff]Z' as a timestamp.

    The trailing 'Z' is ignored; text in neither form gives NULL.
    """
    text = col(c)
    known = text.rlike(r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?$")
    return F.when(known, F.rtrim(text, F.lit("Z")).try_cast("timestamp_ntz"))
