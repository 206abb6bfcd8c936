"""Publish and consume rules on a keyed Avro topic, where a null value is a tombstone for the key's rule."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from touchline.functions.avro_writer import build_avro_schema, to_confluent_avro
from touchline.operators.key_ranges import previous, compute_key_ranges
from touchline.operators.records import latest_by_key, once, union_by_name
from touchline.operators.rules import SETS_RULE
from touchline.schemas import RULE, TABLES, TEXT, merge_schemas, record
from touchline.session import cached, run_concurrently
from touchline.sinks.keyed_table import MergeOnReadTable
from touchline.sinks.tables import AppendLog
from touchline.sources.avro_log import RULES_TOPIC, decode_avro_rules
from touchline.sources.inbox import Inbox
from touchline.streaming.job import JobSettings, StreamJob, running
from touchline.streaming.replay import Replay

RULE_SCHEMA_ID = 401

_REJECTED_SCHEMA = merge_schemas(TABLES["avro_records"], record(outcome=TEXT))
_EFFECT_SCHEMA = "seq long, msg_key string, msg_value binary, min_stake double, reward string, active boolean, effect string"


class RulePublisherJob(StreamJob):
    """Appends each rule change to the key/value log ``rules_topic``, an inbox from which other jobs stream."""

    logs = ("rule_changes",)

    def __init__(
        self,
        spark: SparkSession,
        settings: JobSettings,
        schema_id: int = RULE_SCHEMA_ID,
    ):
        super().__init__(spark, settings)
        self.schema_id = schema_id
        self.topic = Inbox(spark, self.output / "rules_topic")

    def transform(self, rule_changes: DataFrame) -> DataFrame:
        value = when(expr(SETS_RULE), to_confluent_avro(RULE, self.schema_id)).alias(
            "msg_value"
        )
        key = col("event_type").alias("msg_key")
        return rule_changes.select(
            "seq", lit(RULES_TOPIC).alias("topic"), key, value, "logged_at"
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        if (max_seq := batch.agg(F.max("seq")).first()[0]) is not None:
            self.topic.deliver({"avro_records": once(batch)}, through=max_seq)

    def result(self) -> DataFrame:
        return self.topic.read("avro_records").drop("through")


class RuleConsumerJob(StreamJob):
    """Merges the rules topic into the ``rules`` table and logs each record's effect to ``effects``.

    ``writer_schemas`` reads the registered schemas and is called for every batch. Records that fail to decode are
    written to ``quarantine`` and leave the table unchanged.
    """

    logs = ("avro_records",)

    def __init__(
        self,
        spark: SparkSession,
        settings: JobSettings,
        writer_schemas: Callable[[], DataFrame],
    ):
        super().__init__(spark, settings)
        self.writer_schemas = writer_schemas
        self.rules = MergeOnReadTable(
            spark, self.output / "rules", ["event_type"], TABLES["rule_changes"]
        )
        self.quarantine = AppendLog(spark, self.output / "quarantine", _REJECTED_SCHEMA)
        self.effects = AppendLog(spark, self.output / "effects", _EFFECT_SCHEMA)

    def transform(self, avro_records: DataFrame) -> DataFrame:
        return avro_records.filter(col("topic") == RULES_TOPIC)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(decode_avro_rules(once(batch), self.writer_schemas())) as decoded:
            changes = decoded.filter("outcome = 'ok'").withColumn(
                "deleted", expr("op = 'd'")
            )
            history = union_by_name(
                changes, self.rules.lookup(changes, before=batch_id)
            )
            ordered = compute_key_ranges(changes, ["event_type"]).scan(
                history, was_held=previous(expr("op != 'd'"))
            )
            effect = expr(
                "IF(deleted, IF(was_held, 'deleted', 'ignored'), IF(was_held, 'replaced', 'inserted'))"
            )
            run_concurrently(
                self.spark,
                lambda: self.effects.write(
                    ordered.filter("outcome = 'ok'").withColumn("effect", effect),
                    batch_id,
                ),
                lambda: self.rules.merge(
                    latest_by_key(changes, ["event_type"]), batch_id
                ),
                lambda: self.quarantine.write(
                    decoded.filter("outcome != 'ok'"), batch_id
                ),
            )

    def result(self) -> DataFrame:
        return self.effects.read()


def stream_rules_avro_topic(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    schema_id: int = RULE_SCHEMA_ID,
) -> DataFrame:
    """Stream the stored rule changes through an Avro topic into a rules table and return each change's effect."""
    replay = Replay.of_tables(spark, data_dir, RulePublisherJob.logs, work_dir)
    publisher = RulePublisherJob(spark, replay.settings, schema_id)
    writer_schemas = (
        spark.range(1)
        .select(lit(schema_id), lit(build_avro_schema(RULE)))
        .toDF("schema_id", "schema_json")
    )
    consumer_paths = {
        "inbox": publisher.topic.folder.path,
        "state_dir": f"{replay.work_dir}/follower-state",
    }
    consumer = RuleConsumerJob(
        spark, replace(replay.settings, **consumer_paths), lambda: writer_schemas
    )
    for end_seq in replay.halves():
        with running(publisher) as publisher_query, running(consumer) as consumer_query:
            replay.feed(publisher_query, consumer_query, through=end_seq)
    return consumer.result()
