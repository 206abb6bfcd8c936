"""Skew-aware window functions and joins.

A window or a join sends all rows of a key to one task, and a single match or player can account for a third
of a log. ``compute_key_ranges`` detects these hot keys from a bounded sample and range-partitions each into
contiguous *pieces* by its sort order. ``KeyRanges.scan`` then evaluates the window per piece and propagates
one summary row across each boundary; ``KeyRanges.join`` salts a key with one bucket per piece. Boundaries
affect only how work is distributed, never the result. Without hot keys, a plain window or join is used.
"""

import json
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    from_json,
    greatest,
    lit,
    map_from_entries,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from touchline.operators.records import (
    with_column_evaluated_once,
    all_not_null,
    once,
    union_by_name,
)
from touchline.session import get_shuffle_partitions

HOT_KEY_ROWS_SETTING = "spark.touchline.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 200_000

PIECES_PER_PARTITION = 4
SAMPLES_PER_PIECE = 25
MAX_PIECES = 40_000

SALT = "_salt"


@dataclass(frozen=True)
class ScanStep:
    """A window function decomposed so that it can be evaluated per piece of a key and then combined."""

    value: Column
    within_piece: Callable[[Column, WindowSpec], Column]
    summarise_piece: Callable[[Column, Column], Column]
    across_pieces: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = coalesce
    counts_copies: bool = False


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _make_running_aggregate(
    frame_end: int, aggregate: Callable[[Column], Column]
) -> Callable[[Column, WindowSpec], Column]:
    return lambda value, window: aggregate(value).over(
        window.rowsBetween(Window.unboundedPreceding, frame_end)
    )


def _first_non_null_by(value: Column, order: Column) -> Column:
    return min_by(value, when(value.isNotNull(), order))


def _last_non_null_by(value: Column, order: Column) -> Column:
    return max_by(value, when(value.isNotNull(), order))


def previous(value: Column | str) -> ScanStep:
    """Build a step for the previous row's value (lag). Wrap nullable values in a struct."""

    def lag(column: Column, window: WindowSpec) -> Column:
        return F.lag(column).over(window)

    return ScanStep(_to_column(value), lag, _last_non_null_by, lag)


def following(value: Column | str) -> ScanStep:
    """Build a step for the next row's value (lead). Wrap nullable values in a struct."""

    def lead(column: Column, window: WindowSpec) -> Column:
        return F.lead(column).over(window)

    return ScanStep(_to_column(value), lead, _first_non_null_by, lead)


def next_non_null(value: Column | str) -> ScanStep:
    """Build a step for the first non-null value after the current row."""

    def lead_ignoring_nulls(column: Column, window: WindowSpec) -> Column:
        return call_function("lead", column, lit(1), lit(None), lit(True)).over(window)

    return ScanStep(
        _to_column(value), lead_ignoring_nulls, _first_non_null_by, lead_ignoring_nulls
    )


def last_non_null(value: Column | str) -> ScanStep:
    """Build a step for the last non-null value up to and including the current row (forward fill)."""

    def last(column: Column) -> Column:
        return F.last(column, ignorenulls=True)

    return ScanStep(
        _to_column(value),
        _make_running_aggregate(0, last),
        _last_non_null_by,
        _make_running_aggregate(-1, last),
    )


def first_non_null(value: Column | str) -> ScanStep:
    """Build a step for the first non-null value up to and including the current row."""

    def first(column: Column) -> Column:
        return F.first(column, ignorenulls=True)

    def prefer_carry(local: Column, carry: Column) -> Column:
        return coalesce(carry, local)

    return ScanStep(
        _to_column(value),
        _make_running_aggregate(0, first),
        _first_non_null_by,
        _make_running_aggregate(-1, first),
        prefer_carry,
    )


def running_sum(value: Column | str) -> ScanStep:
    """Build a step for the cumulative sum, including the current row. ``value`` must not be null."""

    def add_carry(local: Column, carry: Column) -> Column:
        return local + coalesce(carry, lit(0))

    return ScanStep(
        _to_column(value),
        _make_running_aggregate(0, F.sum),
        lambda column, _: F.sum(column),
        _make_running_aggregate(-1, F.sum),
        add_carry,
        True,
    )


def running_count(value: Column | str) -> ScanStep:
    """Build a step for the count of non-null values up to and including the current row."""
    return running_sum(_to_column(value).isNotNull().cast("int"))


def running_max(value: Column | str) -> ScanStep:
    """Build a step for the maximum value up to and including the current row."""
    return ScanStep(
        _to_column(value),
        _make_running_aggregate(0, F.max),
        lambda column, _: F.max(column),
        _make_running_aggregate(-1, F.max),
        greatest,
    )


def max_before(value: Column | str) -> ScanStep:
    """Build a step for the maximum value before the current row."""
    return ScanStep(
        _to_column(value),
        _make_running_aggregate(-1, F.max),
        lambda column, _: F.max(column),
        _make_running_aggregate(-1, F.max),
        greatest,
    )


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(lit(0), *keys)


@dataclass(frozen=True)
class KeyRanges:
    """Range partitioning of rows by ``keys``, which must be non-null, and the ``order`` columns.

    ``cuts`` holds at most ``MAX_PIECES`` sorted boundaries, each a tuple of a key hash and order column values.
    ``has_hot_copies`` is true if a single record has more duplicates than one piece should hold.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    order_types: tuple[str, ...] = ()
    cuts: tuple[tuple, ...] = ()
    has_hot_copies: bool = False

    def scan(
        self,
        df: DataFrame,
        *,
        ties: Sequence[str] = (),
        drop_copies: bool = False,
        **steps: ScanStep,
    ) -> DataFrame:
        """Add one column per step, computed per key over rows sorted by ``order``, with ``ties`` as tiebreakers.

        ``drop_copies`` first deduplicates by ``seq``, normally within the same shuffle and sort.
        """
        if drop_copies and self.has_hot_copies:
            return self.scan(once(df), ties=ties, **steps)
        order_cols = (*self.order, *ties)
        partition_cols = (*self.keys, "_piece") if self.cuts else self.keys
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        summary_input = window_input = self._with_piece(df) if self.cuts else df
        if drop_copies:
            lagged_df = summary_input.withColumn(
                "_seq_before", F.lag("seq").over(window)
            )
            window_input = lagged_df.filter("_seq_before IS DISTINCT FROM seq").drop(
                "_seq_before"
            )
        windowed_df = window_input.withColumns(
            {
                name: step.within_piece(step.value, window)
                for name, step in steps.items()
            }
        )
        if not self.cuts:
            return windowed_df

        if any(step.counts_copies for step in steps.values()):
            summary_input = window_input
        carry_cols = {name: f"_carried_{name}" for name in steps}
        summary_exprs = [
            step.summarise_piece(step.value, struct(*order_cols)).alias(name)
            for name, step in steps.items()
        ]
        carry_window = Window.partitionBy(*self.keys).orderBy("_piece")
        carry_exprs = [
            step.across_pieces(col(name), carry_window).alias(carry_cols[name])
            for name, step in steps.items()
        ]
        carry_df = (
            summary_input.filter(self.is_hot())
            .groupBy(*partition_cols)
            .agg(*summary_exprs)
            .select(*partition_cols, *carry_exprs)
        )
        # Safe to broadcast: one row per piece of a hot key, so at most 2 * MAX_PIECES rows for any input size.
        return (
            windowed_df.join(broadcast(carry_df), list(partition_cols), "left")
            .withColumns(
                {
                    name: step.combine(col(name), col(carry_cols[name]))
                    for name, step in steps.items()
                }
            )
            .select(*df.columns, *steps)
        )

    def join(
        self,
        skewed_df: DataFrame,
        other_df: DataFrame,
        condition: Column | None = None,
        how: str = "inner",
    ) -> DataFrame:
        """Join ``skewed_df`` to ``other_df`` on the keys and ``condition``, salting hot keys.

        ``how`` is one of inner, left, left_semi, left_anti and right. ``other_df`` must have no duplicate rows,
        and the two sides must not share column names other than the join keys.
        """
        if not self.cuts:
            return _join_on(skewed_df, other_df, self.keys, condition, how)
        salted_df = (
            skewed_df
            if SALT in skewed_df.columns
            else self._salted(skewed_df, self.order)
        )
        replicated_df = other_df.withColumn(
            SALT, explode(sequence(lit(0), self._piece_count() - 1))
        )
        if how != "right":
            return _join_on(
                salted_df, replicated_df, (*self.keys, SALT), condition, how
            ).drop(SALT)

        # A replicated row is unmatched only if it has no match in any salt bucket.
        joined_df = _join_on(
            salted_df.withColumn("_met", lit(True)),
            replicated_df,
            (*self.keys, SALT),
            condition,
            how,
        )
        matched_df = (
            joined_df.filter(self.is_hot() & col("_met"))
            .select(*other_df.columns)
            .distinct()
        )
        return union_by_name(
            joined_df.filter(col("_met") | ~self.is_hot()).drop(SALT, "_met"),
            other_df.filter(self.is_hot()).subtract(matched_df),
        )

    def cluster(self, df: DataFrame, group_col: str) -> DataFrame:
        """Pre-partition for a later ``join``, co-locating rows with the same key and ``group_col``.

        Windows over the key and ``group_col`` can reuse this shuffle if they also partition by ``SALT``,
        which is added when any key is hot.
        """
        if not self.cuts:
            return df.repartition(*self.keys)
        return self._salted(df, [group_col]).repartition(*self.keys, SALT)

    def is_hot(self) -> Column:
        """Return whether a row's key is hot, i.e. split into pieces."""
        return _key_hash(self.keys).isin(
            sorted({boundary[0] for boundary in self.cuts})
        )

    def _with_piece(self, df: DataFrame) -> DataFrame:
        """Add ``_piece``, the number of boundaries at or before each hot-key row, by binary search unrolled for codegen."""
        field_names = ("_hash", *self.order)
        fields_ddl = ", ".join(
            f"{name}: {data_type}"
            for name, data_type in zip(field_names, ("bigint", *self.order_types))
        )
        boundaries = _large_literal(
            [dict(zip(field_names, boundary)) for boundary in self.cuts],
            f"array<struct<{fields_ddl}>>",
        )
        position = when(
            self.is_hot(), struct(_key_hash(self.keys).alias("_hash"), *self.order)
        )
        df = df.withColumns({"_position": position, "_piece": lit(0)})
        for bit in reversed(range(len(self.cuts).bit_length())):
            candidate_index = col("_piece") + (1 << bit)
            is_at_or_after = col("_position") >= try_element_at(
                boundaries, candidate_index
            )
            df = df.withColumn(
                "_piece", when(is_at_or_after, candidate_index).otherwise(col("_piece"))
            )
        # Tracing a join key back through these projections would take the optimizer exponential time.
        return with_column_evaluated_once(df.drop("_position"), "_piece", col("_piece"))

    def _piece_count(self) -> Column:
        boundaries_per_key = Counter(boundary[0] for boundary in self.cuts)
        entries = [
            {"key": key_hash, "value": num_boundaries + 1}
            for key_hash, num_boundaries in boundaries_per_key.items()
        ]
        piece_counts = map_from_entries(
            _large_literal(entries, "array<struct<key: bigint, value: bigint>>")
        )
        return when(self.is_hot(), piece_counts[_key_hash(self.keys)]).otherwise(1)

    def _salted(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        return df.withColumn(
            SALT, coalesce(pmod(xxhash64(*columns), self._piece_count()), lit(0))
        )


def _large_literal(value: list, data_type: str) -> Column:
    """Build a large literal from JSON, so it is sent to the JVM in one call instead of one per element."""
    return from_json(lit(json.dumps(value)), data_type)


def _join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    condition: Column | None,
    how: str,
) -> DataFrame:
    """Equi-join on ``keys`` with an optional extra condition, returning each key column once."""
    aliases = {key: f"_other_{key}" for key in keys}
    if how == "right":
        left = left.withColumnsRenamed(aliases)
    else:
        right = right.withColumnsRenamed(aliases)
    keys_equal = reduce(
        lambda a, b: a & b, (col(key) == col(alias) for key, alias in aliases.items())
    )
    join_condition = keys_equal if condition is None else keys_equal & condition
    return left.join(right, join_condition, how).drop(*aliases.values())


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count threshold at or below which a key is not worth splitting."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def compute_key_ranges(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("seq",)
) -> KeyRanges:
    """Detect hot keys and compute their range boundaries. Order columns must be strings or numbers, never NaN.

    This eagerly counts and samples ``df``. If it is expensive to compute, pass its stored source log
    instead: any DataFrame with a similar distribution works equally well.
    """
    return compute_ranges_for_key_sets(df, [keys], order)[0]


def compute_ranges_for_key_sets(
    df: DataFrame, key_sets: Sequence[Sequence[str]], order: Sequence[str] = ("seq",)
) -> list[KeyRanges]:
    """Compute ranges for several key sets from a single sample. See ``compute_key_ranges``."""
    spark = df.sparkSession
    row_count = df.count()
    if row_count <= hot_key_rows(spark):
        return [KeyRanges(tuple(keys), tuple(order)) for keys in key_sets]

    num_pieces = min(PIECES_PER_PARTITION * get_shuffle_partitions(spark), MAX_PIECES)
    fraction = min(1.0, num_pieces * SAMPLES_PER_PIECE / row_count)
    key_hashes = [
        when(all_not_null(keys or order), _key_hash(keys)) for keys in key_sets
    ]
    projected_df = df.select(
        *{*order, *(key for keys in key_sets for key in keys)}
    ).filter(all_not_null(order))
    sample = (
        projected_df.sample(fraction, seed=1)
        .select(array(*key_hashes), *order)
        .collect()
    )
    order_types = tuple(df.schema[name].dataType.simpleString() for name in order)

    ranges = []
    for index, keys in enumerate(key_sets):
        points = sorted(
            (row[0][index], *row[1:]) for row in sample if row[0][index] is not None
        )
        stride = len(points) // num_pieces + 1
        hot_threshold = max(stride, hot_key_rows(spark) * fraction)
        key_counts = Counter(point[0] for point in points)
        boundaries = sorted(
            {
                point
                for point in points[stride::stride]
                if key_counts[point[0]] > hot_threshold
            }
        )
        has_hot_duplicates = max(Counter(points).values(), default=0) > hot_threshold
        ranges.append(
            KeyRanges(
                tuple(keys),
                tuple(order),
                order_types,
                tuple(boundaries),
                has_hot_duplicates,
            )
        )
    return ranges
