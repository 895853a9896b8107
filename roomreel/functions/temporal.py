"""Calendar and elapsed-time expressions.

All arithmetic stays in JVM expressions: whole calendar years come from ``timestamp_diff``
(which borrows a month when the day of month has not been reached, so 2004-02-29 to
2025-02-28 is 20 years), and elapsed time is summed as exact integer microseconds and only
divided and rounded at the end.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
# Microseconds in one hundredth of an hour: the unit of a 2-decimal hour figure.
MICROS_PER_CENTIHOUR = MICROS_PER_HOUR // 100


def as_of_column(as_of: dt.datetime | dt.date | str | None) -> Column:
    """A fixed reference instant, or the query's current local time when ``None``.

    The instant is passed as ISO text and cast to ``timestamp_ntz``, which involves no time
    zone; a Python datetime literal would be shifted by the process and session zones.
    """
    if as_of is None:
        return F.localtimestamp()
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    if isinstance(as_of, dt.date) and not isinstance(as_of, dt.datetime):
        as_of = dt.datetime.combine(as_of, dt.time())
    return F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")


def completed_years(start: Column, end: Column) -> Column:
    """Whole calendar years from ``start`` to ``end`` (negative when end precedes start)."""
    return F.timestamp_diff("YEAR", start.cast("timestamp_ntz"), end.cast("timestamp_ntz"))


def elapsed_micros(start: Column, end: Column) -> Column:
    """Exact signed microseconds from ``start`` to ``end``.

    The timestamps have no zone and are subtracted as they are, so no clock change of the
    session's time zone can add or lose an hour.
    """
    span = end.cast("timestamp_ntz") - start.cast("timestamp_ntz")
    part = lambda unit: F.extract(F.lit(unit), span)
    seconds = (part("DAY").cast("bigint") * 24 + part("HOUR")) * 3600 + part("MINUTE") * 60
    return seconds * MICROS_PER_SECOND + (part("SECOND") * MICROS_PER_SECOND).cast("bigint")


def micros_for_sum(micros: Column) -> Column:
    """Widen microseconds before summing so totals over huge groups cannot overflow."""
    return micros.cast("decimal(20,0)")


def hours_2dp(total_micros: Column) -> Column:
    """Hours to 2 decimals, halves away from zero, from an exact microsecond total.

    The total is divided by the microseconds in a hundredth of an hour and rounded to a
    whole number once, so no intermediate rounding can move a value across a half.
    """
    centi = F.round(total_micros.cast("decimal(30,0)") / F.lit(MICROS_PER_CENTIHOUR), 0)
    return (centi.cast("decimal(30,0)") * F.lit(Decimal("0.01"))).cast("decimal(22,2)")


def hours_double(micros: Column) -> Column:
    """Hours as a double, for statistics where exact decimals are not needed."""
    return micros.cast("double") / F.lit(float(MICROS_PER_HOUR))


def month_start(ts: Column) -> Column:
    """First day of the calendar month of ``ts``."""
    return F.trunc(ts.cast("date"), "month")


def whole_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, rounded toward zero."""
    days = elapsed_micros(start, end).cast("decimal(20,0)") / F.lit(MICROS_PER_DAY)
    return days.cast("bigint")
