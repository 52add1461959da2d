"""Calendar expressions, all built from JVM-side Spark functions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from campuslake.operators.ordering import col

# The semester the calendar covers by default, both ends included.
SEMESTER_START = dt.date(2026, 5, 1)
SEMESTER_END = dt.date(2026, 9, 30)
# The reporting date and load time used when a job is not given one.
DEFAULT_AS_OF = dt.date(2026, 6, 17)
DEFAULT_LOAD_TS = dt.datetime(2026, 6, 17, 0, 0, 0)

_MICROS_PER_MINUTE = 60_000_000


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def as_timestamp(value: dt.datetime | str) -> dt.datetime:
    return value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(value)


def lit_date(value: dt.date | str) -> Column:
    return F.lit(as_date(value)).cast("date")


def lit_ts(value: dt.datetime | str) -> Column:
    return F.lit(as_timestamp(value)).cast("timestamp_ntz")


def days_before_midnight(as_of: dt.date | str, days: int) -> Column:
    """Midnight at the start of (as_of - days), as a wall-clock timestamp literal.

    Comparing the raw timestamp column with a literal lets the filter reach the Parquet
    scan, which comparing to_date(timestamp) would not.
    """
    start = as_date(as_of) - dt.timedelta(days=days)
    return F.lit(dt.datetime.combine(start, dt.time())).cast("timestamp_ntz")


def date_key(d: str | Column) -> Column:
    """yyyymmdd of a date as an int."""
    d = col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def iso_weekday(d: str | Column) -> Column:
    """1 for Monday through 7 for Sunday."""
    return (F.weekday(col(d)) + 1).cast("int")


def week_start(d: str | Column) -> Column:
    """The Monday on or before the date."""
    return F.trunc(col(d).cast("date"), "week")


def month_start(d: str | Column) -> Column:
    return F.trunc(col(d).cast("date"), "month")


def padded_name(d: str | Column, pattern: str) -> Column:
    """English day or month name, blank-padded to nine characters."""
    return F.rpad(F.date_format(col(d), pattern), 9, " ")


def elapsed_micros(lo: str | Column, hi: str | Column) -> Column:
    return F.timestamp_diff("MICROSECOND", col(lo), col(hi))


def rounded_minutes(lo: str | Column, hi: str | Column) -> Column:
    """Minutes from lo to hi, rounded to the nearest minute with halves up."""
    return F.floor((elapsed_micros(lo, hi) + _MICROS_PER_MINUTE // 2) / _MICROS_PER_MINUTE).cast("int")


def calendar_days(start: dt.date | str, end: dt.date | str) -> Column:
    """An array of every date from start to end, both included; explode it for rows."""
    return F.sequence(lit_date(start), lit_date(end), F.expr("INTERVAL 1 DAY"))
