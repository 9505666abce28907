"""Text, number, date and binary expressions over source strings.

Everything here is a JVM-side expression, so it stays inside whole-stage
codegen. Source text is never trusted: numbers and dates use ``try_cast``
(ANSI mode would otherwise fail the job on one bad value).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Trim white space and collapse inner white-space runs to one space.

    NULL stays NULL and an empty string stays empty: a missing element and a
    present empty one mean different things.
    """
    return F.regexp_replace(F.regexp_replace(col_(c), r"\s+", " "), r"^ | $", "")


def first_text(values: Column | str) -> Column:
    """Cleaned text of the first occurrence of a repeated element, or NULL."""
    return clean_text(F.get(col_(values), 0))


def non_empty(c: Column | str) -> Column:
    c = col_(c)
    return c.isNotNull() & (c != "")


def is_contactable(c: Column | str) -> Column:
    """An address is usable when non-NULL with a right-trimmed length above 0."""
    c = col_(c)
    return c.isNotNull() & (F.length(F.rtrim(c)) > 0)


def to_decimal(c: Column | str, precision: int = 18, scale: int = 4) -> Column:
    """Decimal value of source text, NULL when it does not parse."""
    return col_(c).try_cast(f"decimal({precision},{scale})")


def to_whole_number(c: Column | str) -> Column:
    """Whole number of source text, NULL when empty or not an integer."""
    c = col_(c)
    return F.when(c.rlike(r"^[+-]?[0-9]+$"), c.try_cast("bigint"))


def to_wallclock_ts(c: Column | str) -> Column:
    """Wall-clock timestamp of source text; a bare date is midnight.

    ``''``, ``'0'`` and unparseable text give NULL.
    """
    c = col_(c)
    return F.when(~c.isin("", "0"), c.try_cast("timestamp_ntz"))


def to_day(c: Column | str) -> Column:
    """Calendar date of source text, NULL when unparseable."""
    c = col_(c)
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}"), c.try_cast("date"))


def decode_hex(c: Column | str) -> Column:
    """Bytes of a hex string (either case); odd length or a non-hex digit gives NULL."""
    c = col_(c)
    return F.when((F.length(c) % 2 == 0) & c.rlike("^[0-9A-Fa-f]*$"), F.unhex(c))


def day_range(ts: Column | str, day: dt.date | Column) -> Column:
    """``ts`` falls on calendar day ``day``, written as a half-open range.

    A range on the raw column is pushed into the Parquet scan; an equality on
    ``to_date(ts)`` is not.
    """
    ts = col_(ts)
    if isinstance(day, dt.date):
        start = wallclock(dt.datetime.combine(day, dt.time()))
        end = wallclock(dt.datetime.combine(day + dt.timedelta(days=1), dt.time()))
    else:
        start = day.cast("timestamp_ntz")
        end = F.date_add(day, 1).cast("timestamp_ntz")
    return (ts >= start) & (ts < end)


def wallclock(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def date_lit(value: dt.date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)
