"""Incrementally maintained views of open bets, materialized as tables for downstream jobs and ad hoc queries."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, lit, min_by, when

from touchline.functions.clock import epoch_micros, from_epoch_micros, to_micros
from touchline.functions.stakes import finite_stake, total_stake
from touchline.operators.bets import BET_KEY, IS_OPEN, MATCH_KEY, BetLog
from touchline.operators.key_ranges import compute_key_ranges, running_sum
from touchline.operators.records import (
    drop_incomplete_rows,
    latest_by_key,
    union_by_name,
)
from touchline.schemas import TABLES, TEXT, merge_schemas, record
from touchline.session import run_concurrently
from touchline.sinks.keyed_log import with_message_key
from touchline.sinks.keyed_table import MergeOnReadTable
from touchline.sinks.open_bets_table import OpenBetsTable
from touchline.sinks.tables import AppendLog, SnapshotTable
from touchline.streaming.job import JobSettings, StreamJob, LogTimeJob
from touchline.streaming.replay import replay_tables

SETTLEMENT_TIMEOUT = timedelta(hours=6)


class OpenBetsChangelogJob(StreamJob):
    """Publishes a changelog, keyed by match, with each bet change's effect and the resulting open bet count."""

    logs = ("bets",)

    def __init__(self, spark: SparkSession, settings: JobSettings):
        super().__init__(spark, settings)
        self.open_bets = OpenBetsTable(spark, self.state / "open_bets")
        self.counts = MergeOnReadTable(
            spark,
            self.state / "counts",
            MATCH_KEY,
            "event_id string, seq long, open_bets long",
        )
        self.changelog = AppendLog(
            spark,
            self.output / "open_bets_changelog",
            "msg_key string, seq long, event_id string, bet_id string, player_id string, market string, "
            "stake double, effect string, open_bets long",
        )

    def transform(self, bets: DataFrame) -> DataFrame:
        return drop_incomplete_rows(bets)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self._publish(batch, batch_id),
            lambda: self.open_bets.apply(batch, batch_id),
        )

    def _publish(self, batch: DataFrame, batch_id: int) -> None:
        # Bets and counts read from state carry the seq of an earlier change, so they sort before this batch's rows.
        stored_bets = self.open_bets.lookup(batch, before=batch_id)
        log = BetLog(
            union_by_name(
                batch.withColumn("is_new", lit(True)),
                stored_bets.withColumn("is_new", lit(False)),
            ),
            batch,
        )
        counts = self.counts.lookup(batch, before=batch_id).withColumnRenamed(
            "open_bets", "delta"
        )
        running_counts = log.by_match.scan(
            union_by_name(log.effects().filter("is_new"), counts),
            open_bets=running_sum("delta"),
        )
        self.changelog.write(
            with_message_key(running_counts.filter("is_new"), "event_id"), batch_id
        )

        latest_counts = latest_by_key(
            self.changelog.read_batches([batch_id]), MATCH_KEY
        )
        self.counts.merge(
            latest_counts.withColumn("deleted", col("open_bets") == 0), batch_id
        )

    def result(self) -> DataFrame:
        return self.changelog.read().drop("msg_key")


class ExposureJob(StreamJob):
    """Maintains open bet counts and stakes per match and market. Groups with no open bets are deleted."""

    logs = ("bets",)

    def __init__(self, spark: SparkSession, settings: JobSettings):
        super().__init__(spark, settings)
        self.open_bets = OpenBetsTable(spark, self.state / "open_bets")
        self.exposure = MergeOnReadTable(
            spark,
            self.output / "exposure",
            ["event_id", "market"],
            "event_id string, market string, open_bets long, players long, open_stake double, max_stake double",
        )

    def transform(self, bets: DataFrame) -> DataFrame:
        return drop_incomplete_rows(bets)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self._recount(batch, batch_id),
            lambda: self.open_bets.apply(batch, batch_id),
        )

    def _recount(self, batch: DataFrame, batch_id: int) -> None:
        """Recompute aggregates for the affected matches, since a max or distinct count cannot be decremented."""
        stored_bets = self.open_bets.on_matches(batch, before=batch_id)
        aggregates = (
            union_by_name(
                BetLog(union_by_name(batch, stored_bets)).open_bets(),
                stored_bets.select(*self.exposure.keys),
            )
            .groupBy(*self.exposure.keys)
            .agg(
                count("bet_id").alias("open_bets"),
                count_distinct("player_id").alias("players"),
                total_stake().alias("open_stake"),
                F.max(finite_stake()).alias("max_stake"),
            )
        )
        self.exposure.merge(
            aggregates.withColumn("deleted", col("open_bets") == 0), batch_id
        )

    def result(self) -> DataFrame:
        return self.exposure.read()


class OverdueBetsJob(LogTimeJob):
    """Emits one alert per bet that is still open ``settle_within`` after its match's first FULL_TIME.

    Time is based on ``logged_at``. A deadline expires once the watermark passes it, so no earlier row can still
    arrive. Rows that out-of-order data could still precede are buffered in ``recent`` before updating the open bets.
    """

    logs = ("bets", "match_events")

    def __init__(
        self,
        spark: SparkSession,
        settings: JobSettings,
        settle_within: timedelta = SETTLEMENT_TIMEOUT,
    ):
        super().__init__(spark, settings)
        self.settle_within = settle_within
        self.open_bets = OpenBetsTable(spark, self.state / "open_bets")
        self.recent = SnapshotTable(
            spark,
            self.state / "recent",
            merge_schemas(TABLES["bets"], record(event_type=TEXT)),
        )
        self.deadlines = MergeOnReadTable(
            spark, self.state / "deadlines", MATCH_KEY, "event_id string, due long"
        )
        self.pending = SnapshotTable(
            spark, self.state / "pending_deadlines", self.deadlines.schema
        )
        self.alerts = AppendLog(
            spark,
            self.output / "overdue_bets",
            "event_id string, bet_id string, player_id string, stake double, bet_seq long, deadline timestamp_ntz",
        )

    def transform(self, bets: DataFrame, match_events: DataFrame) -> DataFrame:
        return union_by_name(
            drop_incomplete_rows(bets), drop_incomplete_rows(match_events)
        ).select(*self.recent.schema.names)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        log_time = epoch_micros("logged_at")
        combined_df = union_by_name(
            batch, self.recent.read(before=batch_id).withColumn("seen_before", log_time)
        )
        batch_min_expr = F.min(when(isnull("seen_before"), log_time))
        prev_max_time, max_time, batch_min_time = combined_df.agg(
            F.max("seen_before"), F.max(log_time), batch_min_expr
        ).first()
        if max_time is None:
            return
        self.report_late(batch, batch_min_time, prev_max_time, batch_id)
        watermark = max_time - to_micros(self.settings.clock_slack)

        def process_deadlines() -> None:
            pending = union_by_name(
                self._new_deadlines(batch, batch_id), self.pending.read(before=batch_id)
            )
            run_concurrently(
                self.spark,
                lambda: self._alert(
                    combined_df, pending.filter(col("due") < watermark), batch_id
                ),
                lambda: self.pending.write(
                    pending.filter(col("due") >= watermark), batch_id
                ),
            )

        def flush_finalized_rows() -> None:
            is_recent = (
                col("seq")
                >= combined_df.filter(log_time >= watermark)
                .agg(F.min("seq"))
                .first()[0]
            )
            finalized_df = combined_df.filter(~is_recent).select(
                *self.open_bets.schema.names
            )
            run_concurrently(
                self.spark,
                lambda: self.recent.write(combined_df.filter(is_recent), batch_id),
                lambda: self.open_bets.apply(finalized_df, batch_id),
            )

        run_concurrently(self.spark, process_deadlines, flush_finalized_rows)

    def _new_deadlines(self, batch: DataFrame, batch_id: int) -> DataFrame:
        full_time_events = batch.filter("event_type = 'FULL_TIME'")
        deadline = min_by(epoch_micros("logged_at"), "seq") + to_micros(
            self.settle_within
        )
        batch_deadlines = full_time_events.groupBy("event_id").agg(
            deadline.alias("due")
        )
        stored_deadlines = self.deadlines.lookup(full_time_events, before=batch_id)
        self.deadlines.merge(
            batch_deadlines.join(stored_deadlines, "event_id", "left_anti"), batch_id
        )
        return self.deadlines.changes.read_batches([batch_id]).select("event_id", "due")

    def _alert(self, recent_df: DataFrame, deadlines: DataFrame, batch_id: int) -> None:
        match_ranges = compute_key_ranges(
            union_by_name(
                recent_df, self.open_bets.versions(before=batch_id, near=deadlines)
            ),
            MATCH_KEY,
        )
        changes = union_by_name(
            recent_df.filter("bet_id IS NOT NULL"),
            self.open_bets.on_matches(deadlines, batch_id, match_ranges),
        )
        on_time_changes = match_ranges.join(
            changes, deadlines, epoch_micros("logged_at") <= col("due")
        )
        overdue_bets = (
            latest_by_key(on_time_changes, BET_KEY)
            .filter(IS_OPEN)
            .withColumnRenamed("seq", "bet_seq")
        )
        self.alerts.write(
            overdue_bets.withColumn("deadline", from_epoch_micros(col("due"))), batch_id
        )

    def finish(self) -> None:
        batch_id = self._final_batch_id()
        recent_df = self.recent.read()
        max_time = recent_df.agg(F.max(epoch_micros("logged_at"))).first()[0]
        if max_time is not None:
            self._alert(
                recent_df, self.pending.read().filter(col("due") <= max_time), batch_id
            )

    def result(self) -> DataFrame:
        return self.alerts.read()


def stream_open_bets_changelog(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay the stored bets and return each change's effect on its match's open bets."""
    return replay_tables(OpenBetsChangelogJob, spark, data_dir, work_dir)


def stream_match_exposure(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay the stored bets and return the final exposure per match and market."""
    return replay_tables(ExposureJob, spark, data_dir, work_dir)


def stream_overdue_bet_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay the stored bets and events and return the bets still open six hours after their match ended."""
    return replay_tables(OverdueBetsJob, spark, data_dir, work_dir)
