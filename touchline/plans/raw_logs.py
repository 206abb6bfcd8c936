"""Batch jobs that decode, publish and compact keyed logs."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull

from touchline.operators.records import (
    drop_incomplete_rows,
    incomplete,
    latest_by_key,
    once,
    union_by_name,
)
from touchline.schemas import BET
from touchline.session import run_concurrently, new_scratch_dir
from touchline.sinks.keyed_log import (
    as_avro_records,
    with_message_key,
    assign_partitions_and_offsets,
)
from touchline.sinks.tables import AppendLog, replace_table
from touchline.sources.avro_log import decode_avro
from touchline.sources.cdc import RULES_TABLE, CapturedTable, get_invalid_envelopes
from touchline.sources.json_log import (
    FIELDS,
    PAYLOAD_SCHEMAS,
    select_corrupt_records,
    decode_json,
)
from touchline.sources.tables import read_table, read_tables

COMPACTED_TOPICS = ("bets", "rules")


def log_decode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one typed table per topic of the raw JSON log, and return their union."""
    output_dir = output_dir or new_scratch_dir(spark, "decoded")
    decoded = decode_json(
        latest_by_key(read_table(spark, data_dir, "topic_records"), ["seq", "topic"])
    )

    def write_topic(topic: str) -> DataFrame:
        valid = decoded.filter((col("topic") == topic) & isnull("reason"))
        typed = valid.select(
            "seq", "topic", "msg_key", "deleted", *PAYLOAD_SCHEMAS[topic].names
        )
        return replace_table(typed, f"{output_dir}/{topic}")

    tables = run_concurrently(
        spark, *(partial(write_topic, topic) for topic in PAYLOAD_SCHEMAS)
    )
    return union_by_name(*tables).select(
        "seq", "topic", "msg_key", "deleted", *FIELDS.names
    )


def corrupt_record_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine raw JSON records that cannot be decoded, with the reason. Rule deletes don't count as corrupt."""
    output_dir = output_dir or new_scratch_dir(spark, "decoded")
    corrupt = select_corrupt_records(
        decode_json(read_table(spark, data_dir, "topic_records"))
    ).distinct()
    return replace_table(corrupt, f"{output_dir}/record_quarantine")


def cdc_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: CapturedTable = RULES_TABLE,
) -> DataFrame:
    """Quarantine unparseable CDC records and invalid ones for ``table``; either may be a lost rule change."""
    output_dir = output_dir or new_scratch_dir(spark, "decoded")
    rejected = get_invalid_envelopes(
        table.read(read_table(spark, data_dir, "db_changes"))
    ).distinct()
    return replace_table(rejected, f"{output_dir}/envelope_quarantine")


def avro_log_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the raw Avro log using each record's writer schema."""
    records, writer_schemas = read_tables(
        spark, data_dir, "avro_records", "writer_schemas"
    )
    return decode_avro(
        once(records.select("seq", "topic", "msg_value")), writer_schemas
    ).drop("msg_value")


def avro_log_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schema_id: int = 1,
) -> DataFrame:
    """Append new bet changes to a framed Avro log keyed by bet, and quarantine rows containing nulls."""
    output_dir = output_dir or new_scratch_dir(spark, "published")
    bets = read_table(spark, data_dir, "bets")
    records = as_avro_records(once(drop_incomplete_rows(bets)), BET, schema_id).select(
        "seq", "msg_key", "msg_value"
    )
    log = AppendLog(spark, f"{output_dir}/avro_bets")
    run_concurrently(
        spark,
        lambda: log.append_new(records),
        lambda: AppendLog(spark, f"{output_dir}/unpublished_bets").append_new(
            incomplete(bets, "bets").distinct()
        ),
    )
    return log.read()


def bets_rekey_by_match(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_partitions: int = 3,
) -> DataFrame:
    """Republish the bets log keyed by match, so that all changes for a match share a log partition."""
    output_dir = output_dir or new_scratch_dir(spark, "published")
    changes = drop_incomplete_rows(read_table(spark, data_dir, "bets"))
    log = assign_partitions_and_offsets(
        with_message_key(changes, "event_id"), num_partitions
    ).select("seq", "msg_key", "key_position", "partition_no", "log_offset", *BET.names)
    return replace_table(
        log, f"{output_dir}/bets_by_match", partition_by=["partition_no"]
    )


def compact_topics(
    records: DataFrame, topics: Sequence[str] = COMPACTED_TOPICS
) -> DataFrame:
    """Compact ``topics`` to the latest record per key, dropping tombstones. Other topics are only deduplicated."""
    is_compacted = col("topic").isin(*topics)
    latest = latest_by_key(
        records.filter(is_compacted & isnotnull("msg_key")), ["topic", "msg_key"]
    )
    return union_by_name(
        latest.filter("msg_value IS NOT NULL"), once(records.filter(~is_compacted))
    )


def topic_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a compacted copy of the raw JSON log, partitioned by topic, so that state can be restored quickly."""
    output_dir = output_dir or new_scratch_dir(spark, "compacted")
    compacted = compact_topics(read_table(spark, data_dir, "topic_records"))
    # Empty partition values are read back as null. Topics are never null, so restore the empty string.
    return replace_table(
        compacted, f"{output_dir}/compacted_log", partition_by=["topic"]
    ).fillna({"topic": ""})
