"""Exact integer arithmetic and UTC date/time helpers that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide and round down without converting to floating point."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide and round up. Avoids adding the divisor to the dividend, which could overflow."""
    return floor_div(dividend - 1, divisor) + 1


def sum_or_zero(values: Column | str) -> Column:
    """Sum a column, returning zero instead of null when there are no non-null values."""
    return coalesce(F.sum(values), lit(0))


def epoch_period_index(timestamp: Column | str, period_micros: int) -> Column:
    """Return the number of whole periods of `period_micros` microseconds since the Unix epoch."""
    return floor_div(unix_micros(timestamp), period_micros)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(epoch_period_index(timestamp, DAY).cast("int"))


def truncate_to_utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_micros(epoch_period_index(timestamp, HOUR) * HOUR)
