"""Land Kafka records in an inbox, assigning the global arrival order that downstream jobs rely on."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from touchline.functions.clock import from_epoch_micros
from touchline.operators.key_ranges import compute_key_ranges, running_max, running_sum
from touchline.schemas import TABLES
from touchline.session import cached
from touchline.sources.inbox import Inbox

# Each micro-batch has a dedicated range of sequence numbers, so a retry assigns the same numbers.
SEQS_PER_BATCH = 2**36
RAW_LOGS = ("topic_records", "avro_records", "db_changes")


def land_batch(
    records: DataFrame, batch_id: int, inbox: Inbox, topics: Mapping[str, Sequence[str]]
) -> None:
    """Write records in Spark's Kafka source schema to the inbox. ``topics`` maps ``RAW_LOGS`` names to their topics.

    Partitions are interleaved by timestamp, but offset order is preserved within a partition even if its timestamps
    are out of order. Raises ``ValueError`` if the inbox is ahead of the batch, as it would treat the records as
    duplicates.
    """
    first_seq = batch_id * SEQS_PER_BATCH
    end_seq = (batch_id + 1) * SEQS_PER_BATCH
    inbox_seq = inbox.last_seq() or 0
    if inbox_seq > first_seq and inbox_seq != end_seq:
        raise ValueError(
            f"{inbox.folder.path} reaches seq {inbox_seq}, which this landing's state did not deliver"
        )
    renamed_df = records.selectExpr(
        "topic",
        "partition AS partition_no",
        "offset AS log_offset",
        "string(key) AS msg_key",
        "value AS msg_value",
        "unix_micros(timestamp) AS stamped",
    )
    with cached(renamed_df):
        partition_ranges = compute_key_ranges(
            renamed_df, ["topic", "partition_no"], ["log_offset"]
        )
        with cached(
            partition_ranges.scan(renamed_df, turn=running_max("stamped"))
        ) as monotonic_df:
            global_ranges = compute_key_ranges(
                monotonic_df, [], ["turn", "topic", "partition_no", "log_offset"]
            )
            sequenced_df = global_ranges.scan(
                monotonic_df, place=running_sum(lit(1))
            ).withColumns(
                {
                    "seq": col("place") + first_seq,
                    "logged_at": from_epoch_micros(col("turn")),
                }
            )
            logs = {
                log: _to_raw_log(sequenced_df.filter(col("topic").isin(*names)), log)
                for log, names in topics.items()
            }
            inbox.deliver(logs, end_seq)


def _to_raw_log(records: DataFrame, log_name: str) -> DataFrame:
    columns = (col(field.name).cast(field.dataType) for field in TABLES[log_name])
    return records.withColumn("envelope", col("msg_value")).select(*columns)


def build_landing_writer(
    records: DataFrame,
    inbox: Inbox,
    state_dir: str,
    topics: Mapping[str, Sequence[str]],
) -> DataStreamWriter:
    """Build a writer that lands a Kafka stream in the inbox. The caller sets the trigger and starts it."""
    if {"topic_records", "avro_records"} <= topics.keys():
        raise ValueError(
            "an inbox holds either JSON or Avro values, so land the two in separate ones"
        )
    writer = records.writeStream.foreachBatch(
        lambda batch, batch_id: land_batch(batch, batch_id, inbox, topics)
    )
    return writer.option("checkpointLocation", f"{state_dir}/checkpoint")
