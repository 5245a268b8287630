"""Time arithmetic on event times: parsing, epochs, ages, latency, truncation.

Every function takes its clock (``now``, ``today``) as an argument so that results
repeat; the defaults read the query's start time.  Times are UTC wall clock.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layouts the plant writes, tried in this order.
DATETIME_PATTERNS = ["yyyy-MM-dd HH:mm:ss", "MM/dd/yyyy HH:mm:ss", "MM/dd/yyyy hh:mm:ss a"]

# Zone-stamped text with milliseconds and an English month abbreviation.
ZONED_MILLIS_PATTERN = "dd-MMM-yyyy HH:mm:ss.SSS z"

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _clock(value, kind: str) -> Column:
    if value is None:
        return F.current_timestamp() if kind == "timestamp" else F.current_date()
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.datetime):
        return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast(kind)
    return F.lit(str(value)).cast(kind)


def parse_timestamp(c: Column | str, patterns: list[str] | str | None = None) -> Column:
    """Text to timestamp by the first pattern that matches the whole text; NULL if none.

    Impossible dates fail every pattern.  Without patterns, Spark's default timestamp
    text forms are accepted.  A timestamp input is returned as it is.
    """
    c = _col(c)
    if patterns is None:
        return c.try_cast("timestamp")
    if isinstance(patterns, str):
        patterns = [patterns]
    return F.coalesce(*[F.try_to_timestamp(c, F.lit(p)) for p in patterns])


def epoch_seconds(ts: Column | str) -> Column:
    """Whole epoch seconds (floored) of a timestamp."""
    return F.unix_seconds(_col(ts))


def epoch_fractional(c: Column | str, pattern: str = ZONED_MILLIS_PATTERN) -> Column:
    """Epoch seconds with the millisecond fraction, from zone-stamped text."""
    return F.unix_millis(F.try_to_timestamp(_col(c), F.lit(pattern))) / F.lit(1000.0)


def elapsed_seconds(ts: Column | str, now=None) -> Column:
    """Whole seconds from an event to ``now``; each side is cut to whole seconds first."""
    return F.unix_seconds(_clock(now, "timestamp")) - F.unix_seconds(_col(ts))


def elapsed_minutes(ts: Column | str, now=None) -> Column:
    return elapsed_seconds(ts, now) / F.lit(60.0)


def round_half_away(c: Column, scale: int = 0) -> Column:
    """Rounding with halves away from zero (Spark's ``round``)."""
    return F.round(c, scale)


def latency_ms(event_ts: Column | str, arrival_ts: Column | str) -> Column:
    """Milliseconds from event time to arrival time, keeping the microsecond fraction."""
    return (F.unix_micros(_col(arrival_ts)) - F.unix_micros(_col(event_ts))) / F.lit(1000.0)


def delay_seconds(event_ts: Column | str, arrival_ts: Column | str) -> Column:
    """Seconds from event time to arrival time, with the microsecond fraction."""
    return (F.unix_micros(_col(arrival_ts)) - F.unix_micros(_col(event_ts))) / F.lit(1e6)


def truncate(ts: Column | str, unit: str = "second") -> Column:
    """Cut a timestamp down to a unit: millisecond, second, minute, hour, day..."""
    return F.date_trunc(unit, _col(ts))


def event_date(ts: Column | str) -> Column:
    """Calendar date of an event (UTC)."""
    return F.to_date(_col(ts))


def age_days(ts: Column | str, today=None) -> Column:
    """Days from the event's date to ``today``."""
    return F.datediff(_clock(today, "date"), F.to_date(_col(ts)))


def age_months(ts: Column | str, today=None) -> Column:
    """Fractional months from the event to ``today`` (midnight) on a 31-day basis,
    rounded to 8 decimals; a whole number when the days of month agree."""
    return F.months_between(_clock(today, "timestamp"), _col(ts), True)
