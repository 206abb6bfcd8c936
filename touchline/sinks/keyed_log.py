"""Convert typed rows to and from the keyed log records that downstream services consume."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    lit,
    pmod,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from touchline.functions.avro_writer import build_avro_schema, to_confluent_avro
from touchline.operators.avro_records import with_avro_fields
from touchline.operators.key_ranges import compute_ranges_for_key_sets, running_sum


def with_message_key(df: DataFrame, key_col: str) -> DataFrame:
    """Add ``msg_key`` by casting the given column to a string."""
    return df.withColumn("msg_key", col(key_col).cast("string"))


def as_json_records(df: DataFrame, payload: StructType) -> DataFrame:
    """Replace the payload columns with ``msg_key`` (the first payload column) and a JSON ``msg_value``."""
    value = to_json(struct(*payload.names))
    return (
        with_message_key(df, payload.names[0])
        .withColumn("msg_value", value)
        .drop(*payload.names)
    )


def from_json_records(records: DataFrame, payload: StructType) -> DataFrame:
    """Deserialize JSON records into payload columns. Inverse of ``as_json_records``."""
    other_cols = records.drop("msg_key", "msg_value").columns
    return records.select(inline(array(from_json("msg_value", payload))), *other_cols)


def as_avro_records(df: DataFrame, payload: StructType, schema_id: int) -> DataFrame:
    """Replace the payload columns with ``msg_key`` (the first payload column) and a Confluent Avro ``msg_value``."""
    value = to_confluent_avro(payload, schema_id)
    return (
        with_message_key(df, payload.names[0])
        .withColumn("msg_value", value)
        .drop(*payload.names)
    )


def from_avro_records(records: DataFrame, payload: StructType) -> DataFrame:
    """Deserialize Avro records into payload columns. Inverse of ``as_avro_records``."""
    values = records.drop("msg_key").withColumn(
        "schema_json", lit(build_avro_schema(payload))
    )
    return with_avro_fields(values, payload).select(
        *payload.names, *records.drop("msg_key", "msg_value").columns
    )


def assign_partitions_and_offsets(records: DataFrame, num_partitions: int) -> DataFrame:
    """Deduplicate keyed records and assign each a log partition and offset.

    ``partition_no`` depends only on the key. ``log_offset`` (0-based, per partition) and ``key_position`` (1-based,
    per key) follow arrival order. A log has few partitions, so each is split into ranges and numbered in parallel.
    """
    partitioned = records.withColumn(
        "partition_no", pmod(xxhash64("msg_key"), lit(num_partitions)).cast("int")
    )
    by_key, by_partition = compute_ranges_for_key_sets(
        partitioned, [["msg_key"], ["partition_no"]]
    )
    running_count = running_sum(lit(1))
    positioned = by_key.scan(partitioned, drop_copies=True, key_position=running_count)
    return by_partition.scan(positioned, log_offset=running_count).withColumn(
        "log_offset", col("log_offset") - 1
    )
