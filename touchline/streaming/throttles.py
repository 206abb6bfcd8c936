"""Jobs that deduplicate resent match events and rate-limit offer messages per player."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from touchline.functions.clock import epoch_micros
from touchline.operators.cooldown import with_cooldown
from touchline.operators.key_ranges import previous, compute_key_ranges
from touchline.operators.messages import delivered
from touchline.operators.records import (
    drop_incomplete_rows,
    latest_by_key,
    union_by_name,
)
from touchline.schemas import MATCH_EVENT, TABLES
from touchline.session import run_concurrently
from touchline.sinks.keyed_table import MergeOnReadTable
from touchline.sinks.tables import AppendLog
from touchline.streaming.job import JobSettings, StreamJob
from touchline.streaming.replay import replay_tables

RESEND_WINDOW = timedelta(minutes=10)
COOLDOWN_PERIOD = timedelta(minutes=15)


class ResendFilterJob(StreamJob):
    """Drops a match event that arrives within ``window`` of the previous event with the same payload.

    Every occurrence resets the window, even if it is dropped. ``dropDuplicatesWithinWatermark`` would measure from
    the first occurrence instead, and would not keep the earliest one in a batch. The latest occurrence of every
    payload is kept in state, so the result is independent of batch boundaries, even when ``logged_at`` jumps.
    """

    logs = ("match_events",)

    def __init__(
        self,
        spark: SparkSession,
        settings: JobSettings,
        window: timedelta = RESEND_WINDOW,
    ):
        super().__init__(spark, settings)
        self.window = window
        self.last_copies = MergeOnReadTable(
            spark,
            self.state / "last_copies",
            MATCH_EVENT.names,
            TABLES["match_events"],
            bucket_by=["event_id"],
        )
        self.kept = AppendLog(
            spark, self.output / "match_events", TABLES["match_events"]
        )

    def transform(self, match_events: DataFrame) -> DataFrame:
        return drop_incomplete_rows(match_events)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self._pass_on(batch, batch_id),
            lambda: self.last_copies.merge(
                latest_by_key(batch, MATCH_EVENT.names), batch_id
            ),
        )

    def _pass_on(self, batch: DataFrame, batch_id: int) -> None:
        events = union_by_name(
            batch.withColumn("is_new", lit(True)),
            self.last_copies.lookup(batch, before=batch_id),
        )
        with_previous = compute_key_ranges(batch, MATCH_EVENT.names).scan(
            events, drop_copies=True, last_copy=previous("logged_at")
        )
        is_not_resend = isnull("last_copy") | (
            col("logged_at") - col("last_copy") > self.window
        )
        self.kept.write(with_previous.filter(col("is_new") & is_not_resend), batch_id)

    def result(self) -> DataFrame:
        return self.kept.read()


class CooldownJob(StreamJob):
    """Marks each offer message as sent, or as blocked if the player was sent one less than ``pause`` earlier."""

    logs = ("offer_messages",)

    def __init__(
        self,
        spark: SparkSession,
        settings: JobSettings,
        pause: timedelta = COOLDOWN_PERIOD,
    ):
        super().__init__(spark, settings)
        self.pause = pause
        self.last_sent = MergeOnReadTable(
            spark,
            self.state / "last_sent",
            ["player_id"],
            "player_id string, seq long, clock long",
        )
        self.decisions = AppendLog(
            spark,
            self.output / "decisions",
            "seq long, player_id string, reward string, sent boolean, blocked_by long, clock long",
        )

    def transform(self, offer_messages: DataFrame) -> DataFrame:
        return delivered(offer_messages).select(
            "seq", "player_id", "reward", epoch_micros("logged_at").alias("clock")
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        # The state row for each player's last sent message sorts first and is identified by its null reward.
        messages = union_by_name(
            batch.distinct(), self.last_sent.lookup(batch, before=batch_id)
        )
        decisions = with_cooldown(
            messages, compute_key_ranges(batch, ["player_id"]), self.pause
        ).filter("reward IS NOT NULL")
        self.decisions.write(
            decisions.withColumn("sent", isnull("blocked_by")), batch_id
        )
        sent = self.decisions.read_batches([batch_id]).filter("sent")
        self.last_sent.merge(latest_by_key(sent, ["player_id"]), batch_id)

    def result(self) -> DataFrame:
        return self.decisions.read().drop("clock")


def stream_event_resend_filter(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the stored match events and return those that are not resends."""
    return replay_tables(ResendFilterJob, spark, data_dir, work_dir)


def stream_offer_cooldown(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the stored offer messages and return each one's send decision under a 15-minute cooldown."""
    return replay_tables(CooldownJob, spark, data_dir, work_dir)
