"""Corpus-wide removal of duplicate and near-duplicate lines.

Exact duplicates are first reduced to their earliest occurrence, so boilerplate shared by a third of the documents
costs no more than one line. The distinct lines then go through an exact set-similarity join.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    ltrim,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from touchline.llm.corpus import (
    document_key,
    bind_once,
    read_texts,
    temp_column_name,
    text_or_empty,
    join_document_results,
)
from touchline.llm.set_similarity import SEPARATORS, SimilarityJoin
from touchline.llm.set_similarity_arrow import ArrowSimilarityJoin

MIN_JACCARD = 0.8


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _is_blank(line: Column) -> Column:
    return ltrim(line, lit(SEPARATORS)) == ""


def _explode_non_blank_lines(docs: DataFrame) -> DataFrame:
    lines = docs.withColumn("doc", document_key()).select(
        "doc", posexplode(_split_lines()).alias("number", "line")
    )
    return lines.filter(~_is_blank(col("line"))).select(
        struct("doc", "number").alias("place"), "line"
    )


def _rebuild_document(retained_indices: Column) -> Column:
    """Rebuild the text from blank lines and ``retained_indices``; return it with ``n_lines`` and ``removed_lines``."""

    def filter_lines(lines: Column) -> Column:
        blank_indices = array_compact(
            transform(lines, lambda line, index: when(_is_blank(line), index))
        )
        output_indices = sort_array(concat(blank_indices, retained_indices))
        return struct(
            array_join(
                transform(output_indices, lambda index: lines[index]), "\n"
            ).alias("text"),
            (size(lines) - size(blank_indices)).cast("long").alias("n_lines"),
            array_except(sequence(lit(0), size(lines) - 1), output_indices).alias(
                "removed_lines"
            ),
        )

    return bind_once(_split_lines(), filter_lines)


def _with_dedup_result(
    docs: DataFrame, output_col: str, min_jaccard: float, with_arrow: bool
) -> DataFrame:
    similarity_join = (ArrowSimilarityJoin if with_arrow else SimilarityJoin)(
        min_jaccard
    )
    distinct_df, similar_df = similarity_join.first_and_similar(
        _explode_non_blank_lines(docs)
    )
    distinct_df = distinct_df.select(
        "place.doc", col("place.number").alias("first"), lit(None).alias("similar")
    )
    similar_df = similar_df.select("place.doc", lit(None), "place.number")
    retained_indices = array_except(collect_list("first"), collect_list("similar"))
    retained_df = (
        distinct_df.union(similar_df)
        .repartition("doc")
        .groupBy("doc")
        .agg(retained_indices.alias("numbers"))
    )
    return join_document_results(
        docs,
        retained_df,
        lambda result: {
            output_col: _rebuild_document(coalesce(result["numbers"], array()))
        },
    )


def with_line_dedup_results(
    docs: DataFrame, min_jaccard: float = MIN_JACCARD, *, with_arrow: bool = False
) -> DataFrame:
    """Remove each line whose set of words has a Jaccard similarity of ``min_jaccard`` or more with an earlier line.

    Lines are split on line feeds. Words are split on spaces, tabs and carriage returns and compared by 64-bit hash,
    without normalisation. Lines are ordered by document id, then position, and removed lines still count as earlier
    lines. Replaces ``text`` and adds ``n_lines``, the number of non-blank input lines, and ``removed_lines``, the
    zero-based indices of the removed lines.

    Blank lines are kept, and a null text becomes empty. Null ids sort last, and different texts with the same id are
    ordered by hash. Rows with the same id and text count as one document and aren't deduplicated against each other.

    Uses only built-in functions by default. ``with_arrow`` runs NumPy in tasks for the same result in less CPU time.
    """
    temp_col = temp_column_name()
    fields = {
        field: col(temp_col)[field] for field in ("text", "n_lines", "removed_lines")
    }
    return (
        _with_dedup_result(docs, temp_col, min_jaccard, with_arrow)
        .withColumns(fields)
        .drop(temp_col)
    )


def drop_duplicate_lines(
    docs: DataFrame, min_jaccard: float = MIN_JACCARD, *, with_arrow: bool = False
) -> DataFrame:
    """Deduplicate ``text`` as in ``with_line_dedup_results``, without adding columns.

    Rows that lose all their non-blank lines are dropped.
    """
    temp_col = temp_column_name()
    n_removed = size(col(temp_col)["removed_lines"])
    should_keep = (n_removed == 0) | (n_removed < col(temp_col)["n_lines"])
    deduplicated_df = _with_dedup_result(
        docs, temp_col, min_jaccard, with_arrow
    ).filter(should_keep)
    return deduplicated_df.withColumn("text", col(temp_col)["text"]).drop(temp_col)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with duplicate and near-duplicate lines removed, along with the removed line indices."""
    return with_line_dedup_results(read_texts(spark, data_dir))
