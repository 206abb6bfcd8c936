"""Explicit schemas for all inputs. Schema inference is never used.

``event_id`` identifies the *match*, not an individual event within it. ``seq`` is a global sequence number
giving arrival order across all logs; rows of a log with the same ``seq`` are duplicates.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
FLAG = BooleanType()
TIME = TimestampNTZType()
BYTES = BinaryType()


def record(**fields: DataType) -> StructType:
    """Build a schema from the given fields, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def merge_schemas(*schemas: StructType) -> StructType:
    """Merge schemas by field name. A repeated field keeps its first position and takes its last type."""
    return record(
        **{field.name: field.dataType for schema in schemas for field in schema}
    )


def logged(payload: StructType, **extra_fields: DataType) -> StructType:
    """Build a log schema from a payload schema by adding ``seq``, any extra fields and the arrival timestamp."""
    return merge_schemas(
        record(seq=LONG), payload, record(**extra_fields, logged_at=TIME)
    )


BET = record(
    bet_id=TEXT, player_id=TEXT, event_id=TEXT, market=TEXT, stake=DOUBLE, status=TEXT
)
MATCH_EVENT = record(
    event_id=TEXT, minute=INT, event_type=TEXT, home_score=INT, away_score=INT, ts=LONG
)
RULE = record(event_type=TEXT, min_stake=DOUBLE, reward=TEXT, active=FLAG)
RULE_DRAFT = merge_schemas(RULE, record(min_stake=FloatType()))
RULE_CHANGE = merge_schemas(record(seq=LONG, op=TEXT), RULE)
OFFER = record(
    player_id=TEXT,
    bet_id=TEXT,
    event_id=TEXT,
    event_type=TEXT,
    stake=DOUBLE,
    reward=TEXT,
)

OFFER_FIELDS = tuple(OFFER.names)

TABLES = {
    "bets": logged(BET, sent_at=TIME),
    "match_events": logged(MATCH_EVENT),
    "rule_changes": logged(RULE_CHANGE),
    "offer_rules": merge_schemas(RULE, record(min_stake=DecimalType(10, 2))),
    "player_offers": merge_schemas(OFFER, record(updated_at=TIME)),
    "db_changes": logged(record(envelope=TEXT)),
    "offer_messages": logged(
        OFFER, extra_fields=ArrayType(record(name=TEXT, value=TEXT))
    ),
    "feed_lines": logged(
        record(topic=TEXT, file_name=TEXT, line_no=LONG, line_text=TEXT)
    ),
    "topic_records": logged(
        record(
            topic=TEXT, partition_no=INT, log_offset=LONG, msg_key=TEXT, msg_value=TEXT
        )
    ),
    "avro_records": logged(record(topic=TEXT, msg_key=TEXT, msg_value=BYTES)),
    "writer_schemas": record(
        schema_id=LONG, topic=TEXT, version_no=INT, schema_json=TEXT
    ),
}


class MissingTable(FileNotFoundError):
    """Raised when a required table does not exist at the expected location."""


class SchemaMismatch(ValueError):
    """Raised when a table is missing a declared column or stores it with a different type."""


def require_columns(actual: StructType, expected: StructType, context: str) -> None:
    """Raise ``SchemaMismatch`` listing any expected columns that are missing or have the wrong type."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatch(f"{context}: " + "; ".join(mismatches))
