"""Time arithmetic in integer microseconds.

Sample ``i`` of a segment lies at ``start + i / rate``.  All positions are
computed from the segment start in integer microseconds; nothing accumulates
periods, so long segments do not drift.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

US_PER_S = 1_000_000
US_PER_DAY = 86_400 * US_PER_S
DAY_S = 86_400.0

# tolerance, in samples, for deciding whether a sample instant falls on a bound
INDEX_EPS = 1e-7


def us(col) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(F.col(col) if isinstance(col, str) else col)


def ts(col) -> Column:
    """Timestamp from microseconds since the epoch."""
    return F.timestamp_micros((F.col(col) if isinstance(col, str) else col).cast("long"))


def day_of_us(col) -> Column:
    """UTC day number (days since 1970-01-01) of a microsecond instant."""
    return F.floor(col / F.lit(US_PER_DAY)).cast("long")


def date_of_day(col) -> Column:
    return F.date_from_unix_date(col.cast("int"))


def day_number(col) -> Column:
    return F.unix_date(F.col(col) if isinstance(col, str) else col).cast("long")


def first_index_at_or_after(t_us: Column, start_us: Column, rate: Column) -> Column:
    """Smallest sample index whose instant is at or after ``t_us`` (may be negative)."""
    x = (t_us - start_us).cast("double") * rate / F.lit(float(US_PER_S))
    return F.ceil(x - F.lit(INDEX_EPS)).cast("long")


def first_index_after(t_us: Column, start_us: Column, rate: Column) -> Column:
    """Smallest sample index whose instant is strictly after ``t_us``."""
    x = (t_us - start_us).cast("double") * rate / F.lit(float(US_PER_S))
    return (F.floor(x + F.lit(INDEX_EPS)) + 1).cast("long")


def sample_us(start_us: Column, index: Column, rate: Column) -> Column:
    """Instant of sample ``index`` in microseconds, rounded to the microsecond."""
    return (start_us + F.round(index.cast("double") * F.lit(float(US_PER_S)) / rate)).cast("long")


def end_us_of(start_us: Column, npts: Column, rate: Column) -> Column:
    """Exclusive end: start plus ``npts`` periods."""
    return sample_us(start_us, npts, rate)


def days_touched(start_us: Column, end_us: Column) -> Column:
    """Array of UTC day numbers that the half-open interval touches."""
    first = day_of_us(start_us)
    last = day_of_us(end_us - F.lit(1))
    return F.sequence(first, F.greatest(first, last))


def to_date(value) -> _dt.date | None:
    if value is None or isinstance(value, _dt.date) and not isinstance(value, _dt.datetime):
        return value
    if isinstance(value, _dt.datetime):
        return value.date()
    return _dt.date.fromisoformat(str(value)[:10])


def to_timestamp(value) -> _dt.datetime | None:
    """A timezone-aware UTC datetime from a date, datetime or ISO string."""
    if value is None:
        return None
    if isinstance(value, _dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=_dt.timezone.utc)
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day, tzinfo=_dt.timezone.utc)
    text = str(value).replace("Z", "+00:00")
    parsed = _dt.datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=_dt.timezone.utc)


def lit_us(value) -> Column:
    """Microsecond literal of a date, datetime or ISO string."""
    t = to_timestamp(value)
    epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    return F.lit((t - epoch) // _dt.timedelta(microseconds=1))
