"""Exact ranks of values within groups too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, when

from touchline.operators.key_ranges import compute_key_ranges, running_sum
from touchline.session import materialize


def build_cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Build a cumulative histogram for exact quantiles, with one row per group and distinct value.

    ``value_col`` must not contain NaN. ``frequency`` counts the group's rows with that value, ``below`` those
    with a lower value and ``total`` those with any non-null value. Nulls get their own histogram row and are
    excluded from ``below`` and ``total``. ``extra_aggs`` are computed alongside the frequency.
    """
    histogram = materialize(
        df.groupBy(*keys, value_col).agg(count("*").alias("frequency"), *extra_aggs)
    )
    non_null_count = when(isnull(value_col), 0).otherwise(col("frequency"))
    totals = histogram.groupBy(*keys).agg(F.sum(non_null_count).alias("total"))
    ranges = compute_key_ranges(histogram, keys, [value_col])
    cumulative_df = ranges.scan(
        histogram, below=running_sum(non_null_count)
    ).withColumn("below", col("below") - non_null_count)
    return ranges.join(cumulative_df, totals)
