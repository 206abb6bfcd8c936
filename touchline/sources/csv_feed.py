"""Parse CSV feeds with a header row, mapping columns by position to their topic's schema.

Feeds do not support quoting: every comma is a delimiter, and text is preserved verbatim. The first line of a file
is always treated as the header. Spark's CSV reader differs on all of these points, so lines are read as text.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    count,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)

from touchline.functions.text_cells import cast_cell, split_cells
from touchline.operators.key_ranges import (
    first_non_null,
    compute_ranges_for_key_sets,
    running_sum,
)
from touchline.operators.records import with_column_evaluated_once, union_by_name
from touchline.schemas import BET, MATCH_EVENT, RULE_DRAFT, TEXT
from touchline.session import cached, materialize

PAYLOAD_SCHEMAS = {"bets": BET, "match_events": MATCH_EVENT, "rule_drafts": RULE_DRAFT}

# Maps each field type to its output column and type in ``parse_typed_cells``.
_VALUE_COLUMNS = {
    "int": ("long_value", "bigint"),
    "bigint": ("long_value", "bigint"),
    "float": ("double_value", "double"),
    "double": ("double_value", "double"),
    "boolean": ("bool_value", "boolean"),
}


def read_feed_files(
    spark: SparkSession, path: str, topic: str, first_seq: int = 0
) -> DataFrame:
    """Read CSV files as raw feed lines, assigning ``seq`` from ``first_seq`` in file name order.

    Large files are read in blocks, so line numbers are derived from the row counts of the preceding blocks.
    """
    lines = materialize(
        spark.read.text(path).selectExpr(
            "value AS line_text",
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS place",
            "convert_timezone('UTC', localtimestamp()) AS logged_at",
        )
    )
    blocks = materialize(
        lines.groupBy("file_name", "block").agg(
            F.min("place").alias("first_place"), count("*").alias("size")
        )
    )
    global_ranges, file_ranges = compute_ranges_for_key_sets(
        blocks, [[], ["file_name"]], ["file_name", "block"]
    )
    blocks = global_ranges.scan(blocks, through=running_sum("size")).withColumn(
        "before", expr("through - size")
    )
    blocks = file_ranges.scan(blocks, before_file=first_non_null("before"))
    line_index = expr("before + place - first_place")
    return lines.join(blocks, ["file_name", "block"]).select(
        (line_index + first_seq).alias("seq"),
        lit(topic).alias("topic"),
        "file_name",
        (line_index - col("before_file") + 1).alias("line_no"),
        "line_text",
        "logged_at",
    )


def _split_data_lines(lines: DataFrame, topic: str) -> DataFrame:
    """Split the topic's lines into ``_cells``, skipping headers and blank lines."""
    is_data = (
        (col("topic") == topic)
        & (col("line_no") != 1)
        & (btrim("line_text", lit(" \t")) != "")
    )
    return with_column_evaluated_once(
        lines.filter(is_data), "_cells", split_cells(col("line_text"))
    )


def parse_lines(lines: DataFrame, topic: str) -> DataFrame:
    """Parse the topic's data lines into typed fields, ignoring extra cells.

    ``reason`` is null for a valid line, otherwise ``short_row`` or ``bad_number``. For ``bad_number``, ``bad_field``
    names the first field that failed to parse.
    """
    schema = PAYLOAD_SCHEMAS[topic]
    fields = {
        field.name: cast_cell(get("_cells", index), field.dataType)
        for index, field in enumerate(schema)
    }
    is_short = size("_cells") < len(schema)
    invalid_fields = (
        when(isnull(field.name), field.name)
        for field in schema
        if field.dataType != TEXT
    )
    return (
        _split_data_lines(lines, topic)
        .withColumns(fields)
        .withColumn("bad_field", when(~is_short, coalesce(*invalid_fields)))
        .withColumn(
            "reason",
            when(is_short, "short_row").when(isnotnull("bad_field"), "bad_number"),
        )
        .drop("_cells")
    )


def _select_valid_lines(parsed: DataFrame, topic: str) -> DataFrame:
    return parsed.filter("reason IS NULL").select(
        "seq", *PAYLOAD_SCHEMAS[topic].names, "logged_at"
    )


def _select_rejected_lines(parsed: DataFrame) -> DataFrame:
    columns = (
        "seq",
        "topic",
        "file_name",
        "line_no",
        "line_text",
        "reason",
        "bad_field",
    )
    return parsed.filter("reason IS NOT NULL").select(*columns)


def parse_valid_records(lines: DataFrame, topic: str) -> DataFrame:
    """Return the topic's valid lines as typed log records."""
    return _select_valid_lines(parse_lines(lines, topic), topic)


def refused_lines(lines: DataFrame, *topics: str) -> DataFrame:
    """Return the rejected lines for the given topics, with their source location and rejection reason."""
    return union_by_name(
        *(_select_rejected_lines(parse_lines(lines, topic)) for topic in topics)
    )


@contextmanager
def routed_lines(lines: DataFrame, topic: str) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the valid records and rejected lines, cached within the ``with`` block so each line is parsed once."""
    parsed = parse_lines(lines, topic).withColumn(
        "line_text", when(isnotnull("reason"), col("line_text"))
    )
    with cached(parsed):
        yield _select_valid_lines(parsed, topic), _select_rejected_lines(parsed)


def parse_typed_cells(lines: DataFrame) -> DataFrame:
    """Return one row per cell declared numeric or boolean, with its parsed value or ``ok`` false if it is invalid."""
    topic_dfs = []
    for topic, schema in PAYLOAD_SCHEMAS.items():
        cells = []
        for index, field in enumerate(schema):
            if field.dataType == TEXT:
                continue
            value = cast_cell(get("_cells", index), field.dataType)
            target_col = _VALUE_COLUMNS[field.dataType.simpleString()]
            values = (
                (value if (name, data_type) == target_col else lit(None))
                .cast(data_type)
                .alias(name)
                for name, data_type in dict.fromkeys(_VALUE_COLUMNS.values())
            )
            cells.append(struct(lit(index + 1).alias("field_no"), *values))
        df = _split_data_lines(lines, topic).select(
            "seq", "topic", "_cells", inline(array(*cells))
        )
        topic_dfs.append(df.filter("field_no <= size(_cells)"))
    ok = "long_value IS NOT NULL OR double_value IS NOT NULL OR bool_value IS NOT NULL AS ok"
    return union_by_name(*topic_dfs).selectExpr(
        "seq", "field_no", "topic", ok, "long_value", "double_value", "bool_value"
    )
