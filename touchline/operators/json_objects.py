"""Strict parsing of JSON objects.

``from_json`` is fast but lenient in three ways: it ignores trailing content after the first value, tolerates
malformed syntax, and coerces any value into a string field. A cheap validation pass that extracts no data
fields rules out the first two. JSON types are checked only when a string could be the result of coercion.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    exists,
    expr,
    from_json,
    get,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StructType, VariantType

from touchline.functions.clock import from_epoch_micros
from touchline.operators.records import with_column_evaluated_once
from touchline.schemas import LONG, TEXT, TIME, record

_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# True if a string field could have been coerced from a number, a boolean, an array or an object.
_LOOKS_LIKE_NON_STRING = (
    """instr('-0123456789[{{"', substring({0}, 1, 1)) > 0 OR {0} IN ('true', 'false')"""
)


def _to_parse_type(data_type: DataType, string_parse_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return record(
            **{
                field.name: _to_parse_type(field.dataType, string_parse_type)
                for field in data_type
            }
        )
    return {TEXT: string_parse_type, TIME: LONG}.get(data_type, data_type)


def _iter_string_paths(data_type: DataType, path: str) -> Iterator[str]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_string_paths(field.dataType, f"{path}.{field.name}")
    elif data_type == TEXT:
        yield path


def _validate_field(data_type: DataType, path: str = "") -> Column:
    value = col(f"_value{path}")
    if isinstance(data_type, StructType):
        fields = (
            _validate_field(field.dataType, f"{path}.{field.name}").alias(field.name)
            for field in data_type
        )
        return when(value.isNotNull(), struct(*fields))
    if data_type == TEXT:
        return expr(
            f"IF(_types IS NULL OR schema_of_variant(_types{path}) = 'STRING', _value{path}, NULL)"
        )
    return from_epoch_micros(value) if data_type == TIME else value


def _wrap_with_sentinel(json_col: str) -> tuple[Column, Column]:
    """Return the text wrapped as "[<text>, <sentinel object>]" and the sentinel value, a hash of the text.

    Finding the sentinel in the second parsed element shows that the text is exactly one complete JSON value.
    """
    sentinel = xxhash64(json_col)
    return (
        concat(
            lit("["), json_col, lit(',{"_seal":'), sentinel.cast("string"), lit("}]")
        ),
        sentinel,
    )


def has_member_object(json_col: str, member: str) -> Column:
    """Check in one pass that ``json_col`` is exactly one JSON object whose ``member`` is an object. Never null."""
    wrapped_json, sentinel = _wrap_with_sentinel(json_col)
    parsed = array(
        from_json(
            wrapped_json,
            f"array<struct<_seal: bigint, {member}: struct<_seal: bigint>>>",
            _JSON_OPTIONS,
        )
    )
    return exists(
        parsed,
        lambda items: get(items, 0)[member].isNotNull()
        & get(items, 1)["_seal"].eqNullSafe(sentinel),
    )


def with_json_object(
    df: DataFrame, json_col: str, output_col: str, schema: StructType
) -> DataFrame:
    """Parse ``json_col`` into the struct ``output_col``, which is null unless the text is exactly one JSON object.

    Field names are case-sensitive. A field is null if it is missing, has the wrong JSON type or is out of range.
    Double fields accept any number, and timestamps are parsed from epoch microseconds.
    """
    wrapped_json, sentinel = _wrap_with_sentinel(json_col)
    is_object = get("_frame", 0).isNotNull() & (get("_frame", 1)["_seal"] == sentinel)
    needs_type_check = expr(
        " OR ".join(
            [
                "false",
                *map(
                    _LOOKS_LIKE_NON_STRING.format, _iter_string_paths(schema, "_value")
                ),
            ]
        )
    )
    parsed_df = (
        df.withColumn(
            "_frame",
            from_json(wrapped_json, "array<struct<_seal: bigint>>", _JSON_OPTIONS),
        )
        .withColumn(
            "_value",
            when(
                is_object,
                from_json(json_col, _to_parse_type(schema, TEXT), _JSON_OPTIONS),
            ),
        )
        .withColumn(
            "_types",
            when(
                needs_type_check,
                from_json(
                    json_col, _to_parse_type(schema, VariantType()), _JSON_OPTIONS
                ),
            ),
        )
    )
    return with_column_evaluated_once(
        parsed_df, output_col, _validate_field(schema)
    ).drop("_frame", "_value", "_types")
