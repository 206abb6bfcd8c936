"""Decode Avro payloads using each row's writer schema."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.functions.avro_reader import read_batches
from touchline.schemas import FLAG, TEXT, merge_schemas, record
from touchline.session import register_module_by_value


def with_avro_fields(df: DataFrame, reader_schema: StructType) -> DataFrame:
    """Decode the framed ``msg_value`` using ``schema_json`` and add the ``reader_schema`` fields, matched by name.

    The fields are valid only where the added ``known_schema`` and ``sound_body`` flags are both true. In those
    rows, a field is null if it is missing, null or of an incompatible type.
    """
    register_module_by_value(read_batches)
    payloads = df.withColumn(
        "body", expr("coalesce(substring(msg_value, 6), X'')")
    ).fillna({"schema_json": ""})
    decoded = payloads.mapInArrow(
        partial(read_batches, wanted=to_arrow_schema(reader_schema)),
        merge_schemas(
            df.drop("schema_json").schema,
            record(known_schema=FLAG, sound_body=FLAG),
            reader_schema,
        ),
    )
    string_cols = [field.name for field in reader_schema if field.dataType == TEXT]
    return decoded.withColumns({name: make_valid_utf8(name) for name in string_cols})
