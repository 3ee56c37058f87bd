"""Date and time column expressions.

All timestamps are zoneless (``TIMESTAMP_NTZ``).  Every expression here is
independent of the session time zone: Spark's ``date_trunc`` and casts to
``TIMESTAMP`` would move wall-clock values through the session zone, so they
are avoided.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"

# ISO text ending in an explicit UTC offset (+hh:mm, -hh:mm, +hhmm, +hh) after a
# time of day; group 1 is the offset.
_OFFSET_PATTERN = r"[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?([+-]\d{2}(?::?\d{2})?)\z"

# The landing files' time layout: yyyy-MM-dd HH:mm:ss with an optional fraction.
FILE_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_day(ts: Column | str) -> Column:
    """The calendar day of a zoneless timestamp."""
    return _col(ts).cast("date")


def day_text(day: Column | str) -> Column:
    """A day rendered as yyyy-MM-dd."""
    return F.date_format(_col(day), "yyyy-MM-dd")


def truncate_to_millis(ts: Column | str) -> Column:
    """Drop sub-millisecond digits (truncation, never rounding)."""
    ts = _col(ts)
    micros = F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), ts)
    return F.timestamp_add("MICROSECOND", -F.pmod(micros, F.lit(1000)), ts)


def iso_text_to_utc(text: Column | str) -> Column:
    """ISO-8601 text as a UTC wall-clock time.

    Microseconds are kept; an explicit ``+hh:mm``/``-hh:mm`` offset is
    converted to UTC and ``Z`` is UTC already.  Unparseable text gives null.
    """
    text = _col(text)
    base = text.try_cast("timestamp_ntz")
    offset = F.regexp_extract(text, _OFFSET_PATTERN, 1)
    hours = F.substring(offset, 2, 2).try_cast("int")
    minutes = F.when(F.length(offset) > 3, F.substring(offset, -2, 2).try_cast("int")).otherwise(0)
    sign = F.when(F.substring(offset, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    shifted = F.timestamp_add("SECOND", -(hours * 3600 + minutes * 60) * sign, base)
    return F.when(offset == "", base).otherwise(shifted)


def file_time_to_ntz(text: Column | str) -> Column:
    """Landing-file time text (yyyy-MM-dd HH:mm:ss[.fraction]) or null if invalid."""
    text = _col(text)
    return F.when(text.rlike(FILE_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Fractional seconds from ``start`` to ``end`` (negative when end is earlier)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(1_000_000.0)


def day_start(day: Column | str) -> Column:
    """Midnight of a day as a zoneless timestamp."""
    return _col(day).cast("timestamp_ntz")


def month_start(day: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(day), "month")


def micros_since_epoch(ts: Column | str) -> Column:
    """A zoneless UTC time as microseconds since 1970, comparable with ``unix_micros`` of an instant."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), _col(ts))
