"""Row validation and deduplication helpers shared by all logs."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc, desc, explode, expr, lit, struct, to_json

QUARANTINE_SCHEMA = "source string, seq long, reason string, record string"


def all_not_null(columns: Sequence[str]) -> Column:
    """Return whether all ``columns`` are non-null. Unlike ``dropna``, this treats NaN as a valid value."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop rows that contain a null. Every field of a bet change or a match event is required."""
    return df.filter(all_not_null(df.columns))


def to_quarantine_records(df: DataFrame, source: str) -> DataFrame:
    """Convert rejected rows with a ``reason`` to the shared quarantine schema, serializing each row as JSON."""
    record_json = to_json(
        struct(*df.drop("reason").columns), {"ignoreNullFields": "false"}
    )
    return df.select(
        lit(source).alias("source"), "seq", "reason", record_json.alias("record")
    )


def incomplete(df: DataFrame, source: str) -> DataFrame:
    """Return the rows that ``drop_incomplete_rows`` removes, as quarantine records."""
    null_columns_sql = ", ".join(
        f"IF({name} IS NULL, '{name}', NULL)" for name in df.columns
    )
    reason = expr(f"'null in ' || concat_ws(', ', {null_columns_sql})")
    return to_quarantine_records(
        df.filter(~all_not_null(df.columns)).withColumn("reason", reason), source
    )


def once(df: DataFrame) -> DataFrame:
    """Deduplicate by ``seq``. Duplicates are reduced map-side before the shuffle, however many there are."""
    return earliest_by_key(df, ["seq"])


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Set an expensive column through a generator so that the optimizer cannot inline it into later filters."""
    return df.withColumn(name, value).withColumn(name, explode(array(name)))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def latest_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("seq",)
) -> DataFrame:
    """Return the latest row for each key."""
    return _first_row_by_key(df, keys, [desc(name) for name in order])


def earliest_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("seq",)
) -> DataFrame:
    """Return the earliest row for each key."""
    return _first_row_by_key(df, keys, [asc(name) for name in order])


def _first_row_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    # Spark plans this as a WindowGroupLimit on both sides of the shuffle, so each map task sends one
    # row per key and a hot key costs no more than any other.
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")
