"""Column expressions for stakes, which are doubles and may be NaN or infinite."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnan, lit, when


def is_finite(column: str = "stake") -> Column:
    """Return false for NaN and both infinities. Relies on Spark ordering NaN above infinity."""
    return F.abs(column) < math.inf


def finite_stake() -> Column:
    """Return the stake if finite, otherwise null, so that aggregates ignore non-finite values."""
    return when(is_finite(), col("stake"))


def total_stake(where: Column | None = None) -> Column:
    """Sum the finite stakes, optionally filtered by ``where``. Return 0 if there are none."""
    stake = finite_stake() if where is None else when(where, finite_stake())
    return coalesce(F.sum(stake), lit(0.0))


def is_below(stake: Column, minimum: Column) -> Column:
    """Evaluate ``stake < minimum`` with IEEE 754 semantics: false when either side is NaN."""
    return (stake < minimum) & ~isnan(minimum)
