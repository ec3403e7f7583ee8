"""Arithmetic on timestamps without a time zone (``timestamp_ntz``).

Readings use local wall-clock time. Built-ins such as ``date_trunc`` and ``date_format`` first
convert it to the session time zone, which shifts timestamps that fall in a daylight-saving gap.
These expressions never convert, so results do not depend on the session time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, try_add, try_multiply, when, window

SECONDS_PER_HOUR = 3600
MINUTES_PER_DAY = 1440
HOURS_PER_DAY = 24


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Return ``dt`` as a ``timestamp_ntz`` literal."""
    return lit(dt.isoformat(sep=" ")).cast("timestamp_ntz")


def bucket_start(ts: Column | str, duration: str) -> Column:
    """Truncate ``ts`` to a multiple of ``duration``, such as ``"1 minute"``.

    Spark allows one such expression per projection and drops rows whose ``ts`` is null.
    """
    return window(ts, duration)["start"]


def minute_number(ts: Column) -> Column:
    """Return whole minutes from 0001-01-01 to ``ts``, for range frames and time differences."""
    return (
        (ts - timestamp_ntz_literal(datetime.min))
        .cast("interval minute")
        .cast("bigint")
    )


def hour_number(ts: Column) -> Column:
    """Return whole hours from 0001-01-01 to ``ts``."""
    return (
        (ts - timestamp_ntz_literal(datetime.min)).cast("interval hour").cast("bigint")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return (end - start).cast("interval second").cast("decimal(18,6)").cast("double")


def add_seconds(ts: Column, seconds: Column) -> Column:
    """Add whole seconds to ``ts``; return null if the result is outside the years 1 to 9999."""
    shifted = try_add(ts, try_multiply(expr("INTERVAL '1' SECOND"), seconds))
    return when(
        shifted.between(
            timestamp_ntz_literal(datetime.min), timestamp_ntz_literal(datetime.max)
        ),
        shifted,
    )
