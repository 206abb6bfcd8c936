"""Conversions between UTC TIMESTAMP_NTZ values and epoch time, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit, pmod, try_add

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def epoch_micros(column: str) -> Column:
    """Return microseconds since the Unix epoch."""
    return expr(f"({column} - {_EPOCH}) div {_MICROSECOND}")


def epoch_millis(column: str) -> Column:
    """Return milliseconds since the Unix epoch, rounded down."""
    return floor_div(epoch_micros(column), 1000)


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to TIMESTAMP_NTZ."""
    return try_add(expr(_EPOCH), expr(_MICROSECOND) * micros)


def floor_timestamp(interval: timedelta, column: str) -> Column:
    """Round a timestamp down to a multiple of ``interval``."""
    return from_epoch_micros(
        floor_div(epoch_micros(column), to_micros(interval)) * to_micros(interval)
    )
