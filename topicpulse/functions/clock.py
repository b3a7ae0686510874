"""UTC time arithmetic on epoch values, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact for any bigint."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def period_number(instant: Column, seconds: Column | int) -> Column:
    """Return the number of whole periods of length `seconds` from the epoch to `instant`."""
    return floor_div(F.unix_seconds(instant), seconds)


def period_start(period_index: Column, seconds: Column | int) -> Column:
    """Return the start timestamp of the given period."""
    return F.timestamp_seconds(period_index * seconds)


def next_period_number(instant: Column, seconds: Column | int) -> Column:
    """Return the index of the first period that starts strictly after `instant`."""
    return period_number(instant, seconds) + 1


def hour_start(instant: Column) -> Column:
    """Truncate `instant` to the UTC hour."""
    return period_start(period_number(instant, HOUR), HOUR)


def utc_date(instant: Column) -> Column:
    """Return the UTC date of `instant`."""
    return F.date_from_unix_date(period_number(instant, DAY).cast("int"))


def tick_label(instant: Column) -> Column:
    """Format `instant` as a 24-hour UTC chart label without zero padding, e.g. '9:5:0'."""
    second_of_day = F.pmod(F.unix_seconds(instant), F.lit(DAY))
    parts = (
        floor_div(second_of_day, HOUR),
        floor_div(second_of_day % HOUR, MINUTE),
        second_of_day % MINUTE,
    )
    return F.concat_ws(":", *(part.cast("string") for part in parts))
