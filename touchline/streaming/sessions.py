"""Sessionize each player's bets by event time (the producer's ``sent_at``)."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    isnull,
    lit,
    make_interval,
    sequence,
    session_window,
    when,
)

from touchline.functions.clock import epoch_micros, floor_div, to_micros
from touchline.operators.bets import IS_OPEN
from touchline.operators.records import drop_incomplete_rows, union_by_name
from touchline.session import cached
from touchline.sinks.keyed_table import MergeOnReadTable
from touchline.sinks.tables import TimeSlotLog
from touchline.streaming.job import JobSettings, StreamJob
from touchline.streaming.replay import replay_tables

SESSION_GAP = timedelta(minutes=30)


class SessionsJob(StreamJob):
    """Maintains a table of sessions: sequences of a player's OPEN changes that are at most ``gap`` apart.

    Bets can arrive days late, so sessions are never closed by a watermark: a late row extends or merges stored
    sessions. Activity is pre-aggregated per *slot*, a tumbling window of length ``gap``. A slot never spans two
    sessions, and the number of slots is bounded even for the most active player.
    """

    logs = ("bets",)

    def __init__(
        self, spark: SparkSession, settings: JobSettings, gap: timedelta = SESSION_GAP
    ):
        super().__init__(spark, settings)
        self.gap = gap
        base_schema = "player_id string, session_start timestamp_ntz, session_end timestamp_ntz, changes long"
        self.visits = TimeSlotLog(
            spark, self.state / "visits", f"{base_schema}, slot long, event_id string"
        )
        self.sessions = MergeOnReadTable(
            spark,
            self.output / "sessions",
            ["player_id", "session_start"],
            f"{base_schema}, matches long",
            bucket_by=["player_id"],
        )

    def transform(self, bets: DataFrame) -> DataFrame:
        return (
            drop_incomplete_rows(bets)
            .filter(IS_OPEN)
            .select("seq", "player_id", "event_id", "sent_at")
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        visits = batch.groupBy(
            "player_id", self._slot("sent_at").alias("slot"), "event_id"
        ).agg(
            F.min("sent_at").alias("session_start"),
            F.max("sent_at").alias("session_end"),
            count_distinct("seq").alias("changes"),
        )
        if (slot_range := self.visits.append(visits, batch_id)) is None:
            return
        with cached(
            self._changed_sessions(batch_id, first_slot=slot_range[0])
        ) as changed:
            tombstones = changed.selectExpr(
                "player_id",
                "explode(array_remove(stored_starts, session_start)) AS session_start",
                "true AS deleted",
            )
            upserts = self._with_matches(
                changed.drop("stored_starts"), batch_id
            ).withColumn("deleted", lit(False))
            self.sessions.merge(union_by_name(upserts, tombstones), batch_id)

    def _slot(self, column: str) -> Column:
        return floor_div(epoch_micros(column), to_micros(self.gap))

    def _changed_sessions(self, batch_id: int, first_slot: int) -> DataFrame:
        """Return the sessions affected by this batch, with the start times of the stored sessions they replace."""
        session_aggs = [
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("changes").alias("changes"),
        ]
        visits = self.visits.read_batches([batch_id])
        players = visits.select("player_id").distinct()
        # Sessions only grow and tombstones have a null end, so this never keeps a stale version but drops the latest.
        is_candidate = isnull("session_end") | (
            self._slot("session_end") >= first_slot - 1
        )
        stored = self.sessions.read(
            batch_id,
            lambda df: df.filter(is_candidate).join(players, "player_id", "left_semi"),
            near=visits,
        )
        window_seconds = (col("session_end") - col("session_start") + self.gap).cast(
            "decimal(18, 6)"
        )
        return (
            union_by_name(
                visits.groupBy("player_id", "slot").agg(*session_aggs), stored
            )
            .groupBy(
                "player_id",
                session_window("session_start", make_interval(secs=window_seconds)),
            )
            .agg(
                *session_aggs,
                collect_list(when(isnull("slot"), col("session_start"))).alias(
                    "stored_starts"
                ),
                count("slot").alias("new_slots"),
            )
            .filter("new_slots > 0")
            .drop("session_window", "new_slots")
        )

    def _with_matches(self, sessions: DataFrame, batch_id: int) -> DataFrame:
        """Add each session's distinct match count, computed from the ``visits`` rows in its slots."""
        first_slot = sessions.agg(F.min(self._slot("session_start"))).first()[0]
        visits = self.visits.read_from(first_slot, batch_id)
        slots = explode(
            sequence(self._slot("session_start"), self._slot("session_end"))
        )
        return (
            sessions.withColumn("slot", slots)
            .join(visits.select("player_id", "slot", "event_id"), ["player_id", "slot"])
            .groupBy(*sessions.columns)
            .agg(count_distinct("event_id").alias("matches"))
        )

    def result(self) -> DataFrame:
        return self.sessions.read()


def stream_player_sessions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the stored bets and return every player's sessions, including those still active."""
    return replay_tables(SessionsJob, spark, data_dir, work_dir)
