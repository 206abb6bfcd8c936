"""Helpers for comparing results regardless of row order."""

from collections import Counter

import pyarrow as pa


def _normalise_value(value):
    if isinstance(value, float):
        return f"{value + 0.0:.9e}"
    if isinstance(value, dict):
        return _normalise_value(list(value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalise_value, value))
    return value


def collect_rows(result):
    """Collect a DataFrame or an Arrow table into a list of dictionaries."""
    return (result if isinstance(result, pa.Table) else result.toArrow()).to_pylist()


def assert_same_rows(actual, expected):
    """Assert the rows are equal as multisets. NaN equals NaN, and floats are rounded to tolerate summation error."""
    actual, expected = (
        Counter(
            map(
                _normalise_value, rows if isinstance(rows, list) else collect_rows(rows)
            )
        )
        for rows in (actual, expected)
    )
    assert (list(actual - expected)[:5], list(expected - actual)[:5]) == ([], [])
