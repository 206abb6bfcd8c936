"""Lookup joins, as-of joins and the size check that guards broadcasts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from touchline.operators.key_ranges import KeyRanges, last_non_null, compute_key_ranges
from touchline.operators.records import earliest_by_key, union_by_name

MAX_BROADCAST_ROWS = 20_000
MAX_BROADCAST_BYTES = 16 * 1024 * 1024


def collect_if_broadcastable(df: DataFrame, max_rows: int) -> DataFrame | None:
    """Collect ``df`` into a local DataFrame, or return None if it exceeds the broadcast row or byte limit.

    The check runs one bounded job, and its result can be broadcast without rereading the source.
    """
    # Sorting makes Spark scan all partitions at once, whereas a bare limit would scan them incrementally.
    arrow_table = df.orderBy(df.columns[0]).limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows or arrow_table.nbytes > MAX_BROADCAST_BYTES:
        return None
    return df.sparkSession.createDataFrame(arrow_table, df.schema).coalesce(1)


def join_lookup(
    df: DataFrame, table: DataFrame, key: str, spread_by: str, how: str = "left"
) -> DataFrame:
    """Join to a lookup table on a low-cardinality key, broadcasting the table if it is small.

    Otherwise, batch input has its hot keys salted by ``spread_by`` and streaming input uses a plain join.
    """
    if (local_df := collect_if_broadcastable(table, MAX_BROADCAST_ROWS)) is not None:
        return df.join(broadcast(local_df), key, how)
    if df.isStreaming:
        return df.join(table, key, how)
    return compute_key_ranges(df, [key], [spread_by]).join(df, table, how=how)


def join_as_of(
    df: DataFrame,
    changes: DataFrame,
    ranges: KeyRanges,
    value: str,
    *,
    inclusive: bool = True,
) -> DataFrame:
    """Add the ``value`` column from the latest change with the same key at or before each row in sort order.

    Both sides are unioned into one sorted timeline per key, so the cost is a sort no matter how many rows and
    changes a key has. ``changes`` may contain duplicates. If ``inclusive`` is false, only earlier changes match.
    """
    if ranges.has_hot_copies:
        changes = earliest_by_key(changes, [*ranges.keys, *ranges.order], ranges.order)
    row_tiebreaker = 1 if inclusive else -1
    timeline = union_by_name(
        df.withColumn("_turn", lit(row_tiebreaker)),
        changes.select(
            *ranges.keys,
            *ranges.order,
            lit(0).alias("_turn"),
            col(value).alias("_value"),
        ),
    )
    filled_df = ranges.scan(
        timeline, ties=["_turn"], **{value: last_non_null("_value")}
    )
    return filled_df.filter(col("_turn") == row_tiebreaker).select(*df.columns, value)
