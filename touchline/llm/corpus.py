"""Shared operator helpers for document keys, the holdout split and joining results back to documents."""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    struct,
    transform,
    xxhash64,
)

from touchline.sources.tables import read_stored_table

FOLDS = 5
MAX_DOC_ID = 2**63 - 1


def read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id`` and ``text`` from the documents table."""
    return read_stored_table(spark, data_dir, "documents").select("doc_id", "text")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def is_held_out() -> Column:
    """Return whether a row is held out from training: one in ``FOLDS`` ids by hash, plus all rows with a null id."""
    return coalesce(crc32(col("doc_id").cast("string")) % FOLDS == 0, lit(True))


def doc_id_sort_key() -> Column:
    """Return ``doc_id`` as a sort key, with null ids last."""
    return coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID))


def document_key() -> Column:
    """Return a composite key that identifies a document and orders it within the corpus.

    Rows with the same id and text are one document. Different texts with the same id are ordered by their hash.
    """
    return struct(
        doc_id_sort_key().alias("id"), xxhash64(text_or_empty()).alias("text_hash")
    )


def join_document_results(
    docs_df: DataFrame,
    results_df: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left-join results to documents and add ``build_columns(result)``, avoiding column name collisions in the join.

    ``results_df`` must have at most one row per ``document_key``, stored in its ``doc`` column. ``result`` is the
    matching row as a struct, or null if there is none.
    """
    key_column = temp_column_name()
    result_column = temp_column_name()
    keyed_df = docs_df.withColumn(key_column, document_key())
    joined_df = keyed_df.join(
        results_df.select(
            col("doc").alias(key_column), struct("*").alias(result_column)
        ),
        key_column,
        "left",
    )
    return joined_df.withColumns(dict(build_columns(col(result_column)))).drop(
        key_column, result_column
    )


def temp_column_name() -> str:
    """Generate a unique temporary column name that won't collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` uses it inside a loop."""
    return transform(array(value), func)[0]
