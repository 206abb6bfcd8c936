"""Point-in-interval range joins whose cost scales with the number of matching pairs.

A join on a key with a range condition compares every span with every point of that key. This is the
cheapest plan when keys have few points, but is quadratic for *dense* keys with many points.
``build_dense_key_filter`` detects those keys. ``binned_range_join`` groups their points into small bins and
joins each span only to the bins it overlaps.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    sequence,
    shiftrightunsigned,
    try_add,
    xxhash64,
)

from touchline.operators.key_ranges import ScanStep, compute_key_ranges, running_count
from touchline.operators.records import union_by_name
from touchline.session import materialize, run_concurrently

DENSE_KEY_ROWS_SETTING = "spark.touchline.crowdedKeyRows"
DEFAULT_DENSE_KEY_ROWS = 1_000
MAX_NAMED_KEYS = 1_000

_MIN_BLOCKS_PER_KEY = 8
_MAX_LONG = 2**63 - 1


@dataclass(frozen=True)
class Span:
    """Names of three integer columns: the half-open interval [``start``, ``end``) and the point ``at``.

    A null ``end`` means the span has no upper bound.
    """

    start: str
    end: str
    at: str

    def covers(self) -> Column:
        """Return whether a row's span contains its point."""
        return expr(
            f"{self.start} <= {self.at} AND ({self.end} IS NULL OR {self.at} < {self.end})"
        )

    def last(self) -> Column:
        """Return the inclusive upper bound of a non-empty span."""
        return coalesce(col(self.end) - 1, lit(_MAX_LONG))


def get_dense_key_threshold(spark: SparkSession) -> int:
    """Return the maximum number of points per key for which a plain join is used."""
    return int(spark.conf.get(DENSE_KEY_ROWS_SETTING, str(DEFAULT_DENSE_KEY_ROWS)))


def build_dense_key_filter(points: DataFrame, key: str) -> Column | None:
    """Build a predicate matching keys with too many points for a plain join, or return None if there are none.

    If more than ``MAX_NAMED_KEYS`` keys are dense, every key is treated as dense.
    """
    key_counts = points.filter(isnotnull(key)).groupBy(key).count()
    dense_df = key_counts.filter(
        col("count") > get_dense_key_threshold(points.sparkSession)
    )
    dense_keys = [row[key] for row in dense_df.orderBy(key).take(MAX_NAMED_KEYS + 1)]
    if len(dense_keys) > MAX_NAMED_KEYS:
        return lit(True)
    return col(key).isin(dense_keys) if dense_keys else None


def with_running_aggregates_as_of(
    df: DataFrame,
    position: Column,
    points: DataFrame,
    at: Column,
    key: str,
    **steps: ScanStep,
) -> DataFrame:
    """Add running aggregates over the points with the same key at or before each row's ``position``.

    The steps read columns from ``points``, which are null in the interleaved rows from ``df``.
    """
    # Points sort first on ties, and the hash allows a position with many rows to be split as well.
    row_tiebreaker = shiftrightunsigned(xxhash64(*df.columns), 1)
    point_tiebreaker = bitwise_not(shiftrightunsigned(xxhash64(*points.columns), 1))
    timeline = materialize(
        union_by_name(
            df.withColumns({"_at": position, "_turn": row_tiebreaker}),
            points.withColumns({"_at": at, "_turn": point_tiebreaker}),
        )
    )
    windowed_df = compute_key_ranges(timeline, [key], ["_at", "_turn"]).scan(
        timeline, **steps
    )
    return windowed_df.filter("_turn >= 0").select(*df.columns, *steps)


def binned_range_join(
    spans: DataFrame, points: DataFrame, key: str, span: Span, how: str = "inner"
) -> DataFrame:
    """Join spans to the points they contain within the same key. A ``right`` join keeps unmatched points.

    ``points`` must have no duplicate rows, and the two sides must not share column names other than the join key.
    """
    spark, at = points.sparkSession, col(span.at)
    bin_size = max(1, get_dense_key_threshold(spark) // _MIN_BLOCKS_PER_KEY)
    sampled_points = points.filter(xxhash64(*points.columns) % bin_size == 0)
    # Placing a boundary on both sides isolates a position shared by many points in its own bin.
    boundaries = sampled_points.select(
        key, explode(array(at, try_add(at, lit(1)))).alias("_border")
    ).dropna()

    def with_bin_index(df: DataFrame, position: Column, output_col: str) -> DataFrame:
        return with_running_aggregates_as_of(
            df,
            position,
            boundaries,
            col("_border"),
            key,
            **{output_col: running_count("_border")},
        )

    def explode_spans_into_bins() -> DataFrame:
        df = spans.filter(f"{span.end} IS NULL OR {span.start} < {span.end}")
        df = with_bin_index(df, col(span.start), "_first")
        df = with_bin_index(df, span.last(), "_last")
        bins = explode(sequence("_first", "_last")).alias("_block")
        return materialize(
            df.select(*spans.columns, bins, xxhash64(*spans.columns).alias("_draw"))
        )

    binned_spans, binned_points = run_concurrently(
        spark, explode_spans_into_bins, lambda: with_bin_index(points, at, "_block")
    )
    bin_ranges = compute_key_ranges(binned_spans, [key, "_block"], ["_draw"])
    return bin_ranges.join(binned_spans, binned_points, span.covers(), how).drop(
        "_block", "_draw"
    )
