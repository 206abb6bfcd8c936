"""Decode a raw log of Avro values in the Confluent wire format: a zero magic byte, a 4-byte schema ID, one record.

Writer schemas are looked up in a table and fields are resolved by name, so a producer can register a schema version
that adds, reorders or narrows fields without any change here.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, isnull, when
from pyspark.sql.types import StructType

from touchline.operators.avro_records import with_avro_fields
from touchline.operators.lookups import join_lookup
from touchline.operators.records import all_not_null
from touchline.schemas import BET, MATCH_EVENT, RULE, merge_schemas

FIELDS = merge_schemas(BET, MATCH_EVENT)
RULES_TOPIC = "rules"

_IS_FRAMED = "length(msg_value) >= 5 AND substring(msg_value, 1, 1) = X'00'"
FRAME_SCHEMA_ID = (
    f"IF({_IS_FRAMED}, bigint(conv(hex(substring(msg_value, 2, 4)), 16, 10)), NULL)"
)


def _decode_records(
    records: DataFrame,
    writer_schemas: DataFrame,
    schema: StructType,
    is_complete: Column,
) -> DataFrame:
    frames = records.withColumn("schema_id", expr(f"coalesce({FRAME_SCHEMA_ID}, -1)"))
    with_schema = join_lookup(
        frames,
        writer_schemas.select("schema_id", "schema_json"),
        "schema_id",
        spread_by="seq",
    )
    outcome = (
        when(isnull("msg_value"), "null_value")
        .when(~expr(_IS_FRAMED), "bad_frame")
        .when(~col("known_schema"), "unknown_schema")
        .when(~col("sound_body"), "bad_body")
        .when(is_complete, "ok")
        .otherwise("bad_field")
    )
    return with_avro_fields(with_schema, schema).withColumn("outcome", outcome)


def decode_avro(records: DataFrame, writer_schemas: DataFrame) -> DataFrame:
    """Decode each record, adding its ``outcome`` and, when that is ``ok``, its topic's fields.

    The ``bets`` topic contains bet changes; all other topics contain match events. Failure outcomes, in order of
    precedence, are ``null_value``, ``bad_frame``, ``unknown_schema``, ``bad_body`` and ``bad_field``.
    """
    is_bet = col("topic") == "bets"
    is_complete = when(is_bet, all_not_null(BET.names)).otherwise(
        all_not_null(MATCH_EVENT.names)
    )
    fields = []
    for name in FIELDS.names:
        in_topic = when(is_bet, name in BET.names).otherwise(name in MATCH_EVENT.names)
        fields.append(when((col("outcome") == "ok") & in_topic, col(name)).alias(name))
    return _decode_records(records, writer_schemas, FIELDS, is_complete).select(
        *records.columns, "outcome", *fields
    )


def decode_avro_rules(records: DataFrame, writer_schemas: DataFrame) -> DataFrame:
    """Decode records from the rules topic, adding ``outcome`` and, when that is ``ok``, the rule change columns.

    A null value with a non-null key is a valid tombstone that deletes the rule for that key.
    """
    is_delete = isnull("msg_value") & isnotnull("msg_key")
    return _decode_records(
        records, writer_schemas, RULE, all_not_null(RULE.names)
    ).select(
        *records.columns,
        when(is_delete, "ok").otherwise(col("outcome")).alias("outcome"),
        when(is_delete, "d").otherwise("u").alias("op"),
        when(is_delete, col("msg_key"))
        .otherwise(col("event_type"))
        .alias("event_type"),
        *RULE.names[1:],
    )
