"""Audits of raw log producers against the data contract: message keys and schema versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    count_distinct,
    expr,
    from_json,
    lit,
    when,
)

from touchline.schemas import BET, MATCH_EVENT
from touchline.sources.avro_log import FRAME_SCHEMA_ID
from touchline.sources.json_log import PAYLOAD_SCHEMAS, decode_json
from touchline.sources.tables import read_table, read_tables


def record_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid JSON records whose message key differs from the first payload field (``expected_key``).

    The offers job reads the message value, so it accepts these records. Log compaction and key-based consumers
    drop them or attribute them to the wrong bet, match or rule.
    """
    valid_records = decode_json(read_table(spark, data_dir, "topic_records")).filter(
        "reason IS NULL AND NOT deleted"
    )
    key_exprs = (
        when(col("topic") == topic, col(schema.names[0]))
        for topic, schema in PAYLOAD_SCHEMAS.items()
    )
    return (
        valid_records.withColumn("expected_key", coalesce(*key_exprs))
        .filter("msg_key IS DISTINCT FROM expected_key")
        .select("seq", "topic", "partition_no", "log_offset", "msg_key", "expected_key")
        .distinct()
    )


def avro_schema_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the record count, last use and missing required fields per topic and Avro schema id.

    This shows which versions can be retired and which break consumers, without decoding payloads. Unused
    versions have zero records, ids not registered for the topic have a null ``version_no``, and values
    without a wire-format header are counted under a null id.
    """
    records, writer_schemas = read_tables(
        spark, data_dir, "avro_records", "writer_schemas"
    )
    usage = records.groupBy("topic", expr(FRAME_SCHEMA_ID).alias("schema_id")).agg(
        count_distinct("seq").alias("records"), F.max("logged_at").alias("last_used_at")
    )
    required_fields = when(col("topic") == "bets", lit(BET.names)).otherwise(
        lit(MATCH_EVENT.names)
    )
    writer_fields = from_json("schema_json", "fields array<struct<name: string>>")[
        "fields"
    ]["name"]
    missing_fields = array_except(
        required_fields, coalesce(writer_fields, array())
    ).alias("missing_fields")
    versions = writer_schemas.select("topic", "schema_id", "version_no", missing_fields)
    return versions.join(usage, ["topic", "schema_id"], "full").fillna(0, ["records"])
