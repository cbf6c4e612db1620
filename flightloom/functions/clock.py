"""Arithmetic on ``TIMESTAMP_NTZ`` columns.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone, which
shifts wall-clock times that fall in a daylight-saving gap. These functions avoid that conversion.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightloom.feeds import TIMESTAMP

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
MICROSECOND = timedelta(microseconds=1)


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date or datetime to a ``TIMESTAMP_NTZ`` literal without time zone conversion."""
    return F.lit(value.isoformat()).cast(TIMESTAMP)


def epoch_micros(ts: Column) -> Column:
    """Return the microseconds since the Unix epoch."""
    return F.call_function("div", ts - F.expr(EPOCH), F.lit(MICROSECOND))


def epoch_hours(ts: Column) -> Column:
    """Return the hours since the Unix epoch, rounded down."""
    hour = timedelta(hours=1)
    return F.call_function("div", floor_time(ts, hour) - F.expr(EPOCH), F.lit(hour))


def minutes_between(start: Column, end: Column) -> Column:
    """Return the fractional minutes from ``start`` to ``end``."""
    return (end - start).cast("bigint") / 60


def floor_time(ts: Column, interval: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``interval``."""
    return ts - F.pmod(epoch_micros(ts), interval // MICROSECOND) * F.lit(MICROSECOND)


def ceil_time(ts: Column, interval: timedelta) -> Column:
    """Round a timestamp up to a multiple of ``interval``."""
    return ts + F.pmod(-epoch_micros(ts), interval // MICROSECOND) * F.lit(MICROSECOND)


def month_start(ts: Column) -> Column:
    """Return the first day of a timestamp's month."""
    return F.trunc(ts.cast("date"), "month")


def format_timestamp(ts: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return F.substring_index(ts.cast("string"), ".", 1)
