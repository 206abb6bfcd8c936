"""Change data capture (CDC) jobs for database tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from touchline.operators.records import latest_by_key
from touchline.schemas import LONG, TEXT, merge_schemas, record
from touchline.session import run_concurrently
from touchline.sinks.keyed_log import with_message_key
from touchline.sinks.keyed_table import MergeOnReadTable
from touchline.sinks.tables import SNAPSHOT_BATCH, AppendLog
from touchline.sources.cdc import (
    OFFERS_TABLE,
    RULES_TABLE,
    CapturedTable,
    get_invalid_envelopes,
)
from touchline.sources.tables import read_table
from touchline.streaming.job import JobSettings, StreamJob, computed
from touchline.streaming.replay import Replay


class ChangelogJob(StreamJob):
    """Captures a table as a flat changelog keyed by primary key: the initial snapshot, then incremental changes.

    Deletes are written as tombstones (a key with null values). Invalid envelopes go to ``quarantine``.
    """

    logs = ("db_changes",)

    def __init__(
        self,
        spark: SparkSession,
        settings: JobSettings,
        table: CapturedTable = RULES_TABLE,
    ):
        super().__init__(spark, settings)
        self.table = table
        schema = merge_schemas(record(msg_key=TEXT, seq=LONG, op=TEXT), table.row)
        self.changelog = AppendLog(spark, self.output / "changelog", schema)
        self.quarantine = AppendLog(
            spark,
            self.output / "quarantine",
            "seq long, envelope string, reason string",
        )

    def load_snapshot(self, snapshot_df: DataFrame) -> None:
        """Load the initial snapshot, which precedes the first change record. Subsequent calls are no-ops."""
        self.write_changes(self.table.snapshot(snapshot_df), SNAPSHOT_BATCH)

    def transform(self, db_changes: DataFrame) -> DataFrame:
        return self.table.read(db_changes)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with computed(batch):
            run_concurrently(
                self.spark,
                lambda: self.write_changes(self.table.changelog(batch), batch_id),
                lambda: self.quarantine.write(
                    get_invalid_envelopes(batch).distinct(), batch_id
                ),
            )

    def write_changes(self, changes: DataFrame, batch_id: int) -> None:
        """Deduplicate and write the valid changes of one micro-batch."""
        self.changelog.write(
            with_message_key(changes.distinct(), self.table.key), batch_id
        )

    def result(self) -> DataFrame:
        return self.changelog.read().drop("msg_key")


class MirrorJob(ChangelogJob):
    """Maintains a replica of a table by applying upserts and deletes instead of writing a changelog."""

    def __init__(
        self,
        spark: SparkSession,
        settings: JobSettings,
        table: CapturedTable = OFFERS_TABLE,
    ):
        super().__init__(spark, settings, table)
        self.mirror = MergeOnReadTable(
            spark, self.output / table.table_name, [table.key], table.row
        )

    def load_snapshot(self, snapshot_df: DataFrame) -> None:
        self.mirror.load(self.table.snapshot(snapshot_df))

    def write_changes(self, changes: DataFrame, batch_id: int) -> None:
        latest_changes = latest_by_key(changes, [self.table.key])
        self.mirror.merge(
            latest_changes.withColumn("deleted", col("op") == "d"), batch_id
        )

    def result(self) -> DataFrame:
        return self.mirror.read()


def stream_rules_capture(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Capture the rules table from its stored snapshot and change records, and return the changelog."""
    replay = Replay.of_tables(spark, data_dir, ChangelogJob.logs, work_dir)
    job = ChangelogJob(spark, replay.settings, RULES_TABLE)
    job.load_snapshot(read_table(spark, data_dir, "offer_rules"))
    return replay.run(job)


def stream_cdc_table_mirror(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Mirror the offers table from its stored snapshot and change records, and return the replica."""
    replay = Replay.of_tables(spark, data_dir, MirrorJob.logs, work_dir)
    job = MirrorJob(spark, replay.settings, OFFERS_TABLE)
    job.load_snapshot(read_table(spark, data_dir, "player_offers"))
    return replay.run(job)
