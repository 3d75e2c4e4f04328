"""Exact epoch and text-to-time conversions.

Epoch values are converted with integer arithmetic only: a double holds about
16 significant digits, which is not enough for nanoseconds since 1970, so a
floating-point route can shift an instant by a microsecond.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The page-view time pattern: ISO date and time to whole seconds, no zone.
ISO_SECONDS_PATTERN = "yyyy-MM-dd'T'HH:mm:ss"


def floor_div(c: Column, unit: int) -> Column:
    """Integer division rounding toward minus infinity, as a bigint."""
    return F.call_function("div", c - F.pmod(c, F.lit(unit)), F.lit(unit))


def millis_to_timestamp(c: Column) -> Column:
    """Epoch milliseconds to an instant, exact to the millisecond."""
    return F.timestamp_millis(c)


def millis_to_second_timestamp(c: Column) -> Column:
    """Epoch milliseconds to an instant cut to the whole second below."""
    return F.timestamp_seconds(floor_div(c, 1000))


def nanos_to_timestamp(c: Column) -> Column:
    """Epoch nanoseconds to an instant cut to the microsecond below."""
    return F.timestamp_micros(floor_div(c, 1000))


def seconds_to_timestamp(c: Column) -> Column:
    """Epoch seconds to an instant."""
    return F.timestamp_seconds(c)


def seconds_to_date(c: Column) -> Column:
    """Epoch seconds to the UTC calendar date (the session zone is UTC)."""
    return F.to_date(F.timestamp_seconds(c))


def parse_timestamp_strict(c: Column, pattern: str = ISO_SECONDS_PATTERN) -> Column:
    """Parse text with one exact pattern; any other form gives null.

    ``try_to_timestamp`` keeps the job alive under ANSI mode where a plain
    cast or ``to_timestamp`` would fail the whole task on one bad value.
    """
    return F.try_to_timestamp(c, F.lit(pattern))
