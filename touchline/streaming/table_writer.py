"""Jobs that validate offer messages for the offers table and route rejected ones to a dead-letter log."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from touchline.operators.messages import accepted, dead_letters
from touchline.operators.records import once, union_by_name
from touchline.schemas import LONG, OFFER_FIELDS, TABLES, TEXT, merge_schemas, record
from touchline.session import run_concurrently
from touchline.sinks.offers_table import OffersSink, copy_as_offers_table
from touchline.sinks.tables import AppendLog
from touchline.sources.tables import read_table
from touchline.streaming.job import JobSettings, StreamJob
from touchline.streaming.replay import Replay, replay_tables

DEAD_LETTER_SCHEMA = merge_schemas(
    record(seq=LONG, error=TEXT), TABLES["offer_messages"]
)
DEFAULT_CONSTRAINTS = {
    "reward_is_set": "reward IS NOT NULL",
    "reward_fits": "length(reward) <= 64",
    "stake_is_a_number": "NOT isnan(stake)",
}


class DeadLetterJob(StreamJob):
    """Routes messages to the ``accepted`` or ``dead_letters`` log.

    A dead letter contains the original message and its error, so that it can be fixed and resent.
    """

    logs = ("offer_messages",)

    def __init__(self, spark: SparkSession, settings: JobSettings):
        super().__init__(spark, settings)
        self.accepted = AppendLog(
            spark, self.output / "accepted", TABLES["offer_messages"]
        )
        self.dead_letters = AppendLog(
            spark, self.output / "dead_letters", DEAD_LETTER_SCHEMA
        )

    def transform(self, offer_messages: DataFrame) -> DataFrame:
        return offer_messages

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self.accepted.write(once(accepted(batch)), batch_id),
            lambda: self.dead_letters.write(once(dead_letters(batch)), batch_id),
        )

    def result(self) -> DataFrame:
        return self.dead_letters.read_batches(self.dead_letters.batch_ids())


class UpsertJob(DeadLetterJob):
    """Upserts the accepted messages into an existing offers table instead of logging them.

    Rows rejected by the table are also written to the dead-letter log, with the table's error.
    """

    def __init__(self, spark: SparkSession, settings: JobSettings, table: OffersSink):
        super().__init__(spark, settings)
        self.table = table

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        rejected = self.table.upsert(
            accepted(batch), batch_id, order=["seq"], time="logged_at"
        )
        self.dead_letters.write(
            once(union_by_name(dead_letters(batch), rejected)), batch_id
        )

    def result(self) -> DataFrame:
        return self.table.read()


def stream_sink_dead_letters(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the stored offer messages and return the dead letters, each with the batch that rejected it."""
    return replay_tables(DeadLetterJob, spark, data_dir, work_dir)


def stream_offers_upsert_sink(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the stored offer messages into a copy of the offers table and return the updated copy."""
    replay = Replay.of_tables(spark, data_dir, UpsertJob.logs, work_dir)
    player_offers = read_table(spark, data_dir, "player_offers")
    table = copy_as_offers_table(
        player_offers, f"{replay.settings.output_dir}/player_offers"
    )
    return replay.run(UpsertJob(spark, replay.settings, table))


def stream_sink_refusals(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    constraints: Mapping[str, str] = DEFAULT_CONSTRAINTS,
) -> DataFrame:
    """Stream the stored offer messages into a plain table with constraints and return its rows and the dead letters.

    The table enforces the constraints; the job only sees the rejected rows. The ``place`` column labels each row as
    ``table`` or ``dead_letter``.
    """
    replay = Replay.of_tables(spark, data_dir, UpsertJob.logs, work_dir)
    player_offers = read_table(spark, data_dir, "player_offers")
    path = f"{replay.settings.output_dir}/player_offers"
    table = copy_as_offers_table(
        player_offers, path, plain=True, constraints=constraints
    )
    job = UpsertJob(spark, replay.settings, table)
    stored = replay.run(job).withColumn("place", lit("table"))
    rejected = job.dead_letters.read().withColumn("place", lit("dead_letter"))
    return union_by_name(stored, rejected).select(
        "place", "seq", *OFFER_FIELDS, "updated_at", "error"
    )
