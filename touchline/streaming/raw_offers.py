"""Variants of the offers job that decode raw key/value logs and publish offers in the same format."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from touchline.operators.records import to_quarantine_records, union_by_name
from touchline.schemas import (
    BET,
    BYTES,
    MATCH_EVENT,
    OFFER,
    RULE_CHANGE,
    TEXT,
    merge_schemas,
    record,
)
from touchline.session import run_concurrently
from touchline.sinks.keyed_log import (
    as_avro_records,
    as_json_records,
    from_avro_records,
    from_json_records,
)
from touchline.sinks.offers_table import OffersSink
from touchline.sinks.tables import SNAPSHOT_BATCH, SnapshotTable
from touchline.sources.avro_log import RULES_TOPIC, decode_avro, decode_avro_rules
from touchline.sources.cdc import RULES_TABLE, get_invalid_envelopes
from touchline.sources.json_log import (
    select_corrupt_records,
    decode_json,
    select_topic_records,
)
from touchline.sources.tables import read_tables
from touchline.streaming.job import JobSettings, multiplex_streams, part
from touchline.streaming.offers import OFFER_ORIGIN, OfferInputs, OffersJob
from touchline.streaming.replay import Replay


class JsonOffersJob(OffersJob):
    """Reads the JSON topics ``bets``, ``match_events`` and ``rules`` and publishes offers as JSON."""

    logs = ("topic_records",)
    offer_record = merge_schemas(record(msg_key=TEXT, msg_value=TEXT), OFFER_ORIGIN)

    def decode(self, topic_records: DataFrame) -> OfferInputs:
        decoded_df = decode_json(topic_records)
        rejected_df = to_quarantine_records(
            select_corrupt_records(decoded_df), "topic_records"
        )
        return OfferInputs(
            *(
                select_topic_records(decoded_df, topic)
                for topic in ("bets", "match_events", "rules")
            ),
            rejected_df
        )

    def encode(self, offers: DataFrame) -> DataFrame:
        return as_json_records(offers, OFFER)

    def result(self) -> DataFrame:
        return from_json_records(self.offers.read(), OFFER).drop("offered_at")


class AvroOffersJob(OffersJob):
    """Reads bets and events as framed Avro and publishes offers as Avro.

    Rules come from the Avro topic ``rules``, the rules table's CDC records, or both. ``writer_schemas`` loads the
    registered schemas and is called for every batch, so new schema versions do not require a restart. ``schema_id``
    is the id that consumers use to look up the offer schema.
    """

    logs = ("avro_records", "db_changes")
    offer_record = merge_schemas(record(msg_key=TEXT, msg_value=BYTES), OFFER_ORIGIN)

    def __init__(
        self,
        spark: SparkSession,
        settings: JobSettings,
        writer_schemas: Callable[[], DataFrame],
        schema_id: int,
        table: OffersSink | None = None,
    ):
        super().__init__(spark, settings, table)
        self.writer_schemas = writer_schemas
        self.schemas_seen = SnapshotTable(
            spark, self.state / "schemas", "schema_id long, schema_json string"
        )
        self.schema_id = schema_id

    def load_snapshot(self, offer_rules: DataFrame) -> None:
        """Store the initial rules snapshot, which precedes the first CDC record. Subsequent calls are no-ops."""
        self.rules.latest.write(RULES_TABLE.snapshot(offer_rules), SNAPSHOT_BATCH)

    def transform(self, avro_records: DataFrame, db_changes: DataFrame) -> DataFrame:
        return multiplex_streams(avro_records=avro_records, db_changes=db_changes)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Snapshot the schemas so that a retry uses the same ones, even if more have been registered since.
        self.schemas_seen.write(self.writer_schemas(), batch_id)
        schemas = self.schemas_seen.read(before=batch_id + 1)
        super().write_batch(
            self.typed(*(part(batch, name) for name in self.logs), schemas=schemas),
            batch_id,
        )

    def decode(
        self, avro_records: DataFrame, db_changes: DataFrame, schemas: DataFrame
    ) -> OfferInputs:
        # Spark cannot push a filter down through the decoder, so filter by topic before decoding.
        topic = col("topic")
        bets, match_events, rules = run_concurrently(
            self.spark,
            lambda: decode_avro(avro_records.filter(topic == "bets"), schemas),
            lambda: decode_avro(
                avro_records.filter(~topic.isin("bets", RULES_TOPIC)), schemas
            ),
            lambda: decode_avro_rules(
                avro_records.filter(topic == RULES_TOPIC), schemas
            ),
        )
        corrupt_df = union_by_name(bets, match_events, rules).filter("outcome != 'ok'")
        corrupt_df = corrupt_df.select(
            *avro_records.columns, col("outcome").alias("reason")
        )
        envelopes = RULES_TABLE.read(db_changes)
        return OfferInputs(
            bets.filter("outcome = 'ok'").select("seq", *BET.names),
            match_events.filter("outcome = 'ok'").select(
                "seq", *MATCH_EVENT.names, "logged_at"
            ),
            rules.filter("outcome = 'ok'")
            .select(*RULE_CHANGE.names)
            .union(RULES_TABLE.changelog(envelopes)),
            union_by_name(
                to_quarantine_records(corrupt_df, "avro_records"),
                to_quarantine_records(get_invalid_envelopes(envelopes), "db_changes"),
            ),
        )

    def encode(self, offers: DataFrame) -> DataFrame:
        return as_avro_records(offers, OFFER, self.schema_id)

    def result(self) -> DataFrame:
        return from_avro_records(self.offers.read(), OFFER).drop("offered_at")


def stream_offers_from_raw_topics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay the stored raw JSON log through the offers job and return the published offers, decoded."""
    replay = Replay.of_tables(spark, data_dir, JsonOffersJob.logs, work_dir)
    return replay.run(JsonOffersJob(spark, replay.settings))


def stream_offers_from_avro(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, schema_id: int = 3
) -> DataFrame:
    """Replay the stored Avro log with the rules table's CDC feed and return the published offers, decoded."""
    writer_schemas, offer_rules = read_tables(
        spark, data_dir, "writer_schemas", "offer_rules"
    )
    replay = Replay.of_tables(spark, data_dir, AvroOffersJob.logs, work_dir)
    job = AvroOffersJob(spark, replay.settings, lambda: writer_schemas, schema_id)
    job.load_snapshot(offer_rules)
    return replay.run(job)
