"""Publish a job's output log to a Kafka topic for consumers of offers, rule changes or dead letters.

The stored log is the source of truth, and delivery to the topic is at-least-once. A retried batch is resent
in the same order, so a consumer that keeps the latest value per key converges to the same state.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct, to_json, when, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from touchline.sinks.tables import AppendLog

# Sort columns for a log's rows. Columns missing from the log are skipped.
_ORDER_COLUMNS = ("batch_id", "seq", "event_seq", "bet_seq")


def as_messages(df: DataFrame, key_col: str = "msg_key") -> DataFrame:
    """Convert log rows to Kafka ``key`` and ``value`` columns, partitioned and sorted to preserve per-key order.

    The value is ``msg_value`` if that column exists, otherwise the row as JSON. Changelog deletes become tombstones.
    Kafka guarantees order only within a partition, so one task sends all rows for a key. Rows with a null key
    are distributed across tasks.
    """
    if "msg_value" in df.columns:
        value = col("msg_value")
    else:
        value = to_json(struct(*df.drop("msg_key", "batch_id").columns))
    if "op" in df.columns:
        value = when(col("op") != "d", value)
    sort_cols = [name for name in _ORDER_COLUMNS if name in df.columns]
    partition_key = when(isnull(key_col), xxhash64(*sort_cols)).otherwise(
        xxhash64(key_col)
    )
    return (
        df.repartition(partition_key)
        .sortWithinPartitions(*sort_cols)
        .select(col(key_col).alias("key"), value.alias("value"))
    )


def build_publishing_writer(
    log: AppendLog,
    send: Callable[[DataFrame], None],
    state_dir: str,
    key_col: str = "msg_key",
) -> DataStreamWriter:
    """Build a writer that streams a log's messages to ``send``. The caller sets the trigger and starts it."""
    stream = log.spark.readStream.schema(
        log.read_batches(log.batch_ids()[-1:]).schema
    ).parquet(log.folder.path)
    writer = stream.writeStream.foreachBatch(
        lambda batch, _: send(as_messages(batch, key_col))
    )
    return writer.option("checkpointLocation", f"{state_dir}/checkpoint")
