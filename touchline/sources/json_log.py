"""Decode a raw key/value log with JSON values. All transformations are row-wise and work in batch and streaming."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, when

from touchline.operators.json_objects import with_json_object
from touchline.operators.records import all_not_null
from touchline.schemas import BET, MATCH_EVENT, RULE, merge_schemas

PAYLOAD_SCHEMAS = {"bets": BET, "match_events": MATCH_EVENT, "rules": RULE}
FIELDS = merge_schemas(*PAYLOAD_SCHEMAS.values())

_IS_RULE_DELETE = "topic = 'rules' AND msg_value IS NULL AND msg_key IS NOT NULL"


def decode_json(records: DataFrame) -> DataFrame:
    """Parse each topic's payload fields by name and add them as columns, along with ``deleted`` and ``reason``.

    A rules record with a key and a null value is a tombstone for that rule. ``reason`` is null for valid records,
    otherwise the first that applies of ``unknown_topic``, ``null_value``, ``not_object`` and ``bad_field``.
    """
    topic = col("topic")
    is_tombstone = expr(_IS_RULE_DELETE)
    payload_columns = {}
    for field in FIELDS:
        topics = [
            name
            for name, schema in PAYLOAD_SCHEMAS.items()
            if field.name in schema.names
        ]
        payload_columns[field.name] = when(
            topic.isin(topics), col(f"_object.{field.name}")
        )
    payload_columns["event_type"] = when(is_tombstone, col("msg_key")).otherwise(
        payload_columns["event_type"]
    )

    reason = (
        when(~topic.isin(*PAYLOAD_SCHEMAS), "unknown_topic")
        .when(is_tombstone, None)
        .when(isnull("msg_value"), "null_value")
        .when(isnull("_object"), "not_object")
    )
    for name, schema in PAYLOAD_SCHEMAS.items():
        reason = reason.when((topic == name) & ~all_not_null(schema.names), "bad_field")

    parsed_df = with_json_object(records, "msg_value", "_object", FIELDS).withColumns(
        payload_columns
    )
    return parsed_df.withColumns({"deleted": is_tombstone, "reason": reason}).drop(
        "_object"
    )


def select_topic_records(decoded_df: DataFrame, topic: str) -> DataFrame:
    """Return the valid records of one topic as a typed log. Rules become a changelog with an ``op`` column."""
    op_columns = [expr("IF(deleted, 'd', 'u') AS op")] if topic == "rules" else []
    valid_df = decoded_df.filter((col("topic") == topic) & isnull("reason"))
    return valid_df.select(
        "seq", *op_columns, *PAYLOAD_SCHEMAS[topic].names, "logged_at"
    )


def select_corrupt_records(decoded_df: DataFrame) -> DataFrame:
    """Return the raw records that failed to decode, with the failure ``reason``."""
    raw_columns = ("seq", "topic", "partition_no", "log_offset", "msg_key", "msg_value")
    return decoded_df.filter("reason IS NOT NULL").select(*raw_columns, "reason")
