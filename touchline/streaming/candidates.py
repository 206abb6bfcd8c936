"""Jobs that publish candidates: each event paired with every open bet on its match, before rules are applied."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from touchline.functions.clock import epoch_micros, epoch_millis, to_micros
from touchline.operators.bets import IS_OPEN, MATCH_KEY
from touchline.operators.fanout import FanOut
from touchline.operators.key_ranges import compute_key_ranges, running_max
from touchline.operators.records import (
    drop_incomplete_rows,
    latest_by_key,
    union_by_name,
)
from touchline.operators.spans import (
    Span,
    build_dense_key_filter,
    binned_range_join,
    with_running_aggregates_as_of,
)
from touchline.session import cached, run_concurrently
from touchline.sinks.open_bets_table import BET_CHANGE, OpenBetsTable
from touchline.sinks.tables import AppendLog, SnapshotTable
from touchline.streaming.job import (
    JobSettings,
    StreamJob,
    LogTimeJob,
    multiplex_streams,
    computed,
    part,
)
from touchline.streaming.replay import replay_tables

ALIGNMENT_DELAY = timedelta(seconds=5)

_ON_ARRIVAL = "bet_seq <= event_seq"
_IN_THE_WAIT = "bet_seq > event_seq"
_CANDIDATE_SCHEMA = (
    "event_seq long, bet_seq long, event_id string, event_type string, bet_id string, player_id string, "
    "stake double"
)


class FanOutJob(StreamJob):
    """Fans out each event on arrival into one candidate per open bet, with an empty reward."""

    logs = ("bets", "match_events")

    def __init__(self, spark: SparkSession, settings: JobSettings):
        super().__init__(spark, settings)
        self.open_bets = OpenBetsTable(spark, self.state / "open_bets", BET_CHANGE)
        self.candidates = AppendLog(
            spark, self.output / "candidates", f"{_CANDIDATE_SCHEMA}, reward string"
        )

    def transform(self, bets: DataFrame, match_events: DataFrame) -> DataFrame:
        return multiplex_streams(
            changes=drop_incomplete_rows(bets),
            events=drop_incomplete_rows(match_events),
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        def publish_candidates() -> None:
            counts = metrics["changes"], metrics["events"]
            fan_out = self.open_bets.fan_out(
                part(batch, "changes"), part(batch, "events"), counts, batch_id
            )
            self.candidates.write(
                fan_out.candidates().withColumn("reward", lit("")), batch_id
            )

        with computed(batch) as metrics:
            actions = {
                "events": publish_candidates,
                "changes": lambda: self.open_bets.apply(
                    part(batch, "changes"), batch_id
                ),
            }
            run_concurrently(
                self.spark,
                *(action for name, action in actions.items() if metrics[name]),
            )

    def result(self) -> DataFrame:
        return self.candidates.read()


class AlignedFanOutJob(LogTimeJob):
    """Buffers each event for ``wait`` to include bet changes that were sent before it but arrive after it.

    For each buffered event, the job collects *bet versions*: the bets that were open when it arrived, and
    the changes that were sent before it but arrive within the wait window. The latest version of each bet
    is used. Time is based on ``logged_at``, so results do not depend on processing time or batch boundaries.
    """

    logs = ("bets", "match_events")

    def __init__(
        self,
        spark: SparkSession,
        settings: JobSettings,
        wait: timedelta = ALIGNMENT_DELAY,
    ):
        super().__init__(spark, settings)
        self.wait = wait
        self.open_bets = OpenBetsTable(spark, self.state / "open_bets", BET_CHANGE)
        self.candidates = AppendLog(
            spark, self.output / "candidates", f"{_CANDIDATE_SCHEMA}, waited boolean"
        )
        # Rows with a null bet_id are buffered events; the rest are their bet versions.
        self.held = SnapshotTable(
            spark,
            self.state / "held",
            f"{_CANDIDATE_SCHEMA}, is_open boolean, ts long, event_time timestamp_ntz",
        )

    def transform(self, bets: DataFrame, match_events: DataFrame) -> DataFrame:
        return multiplex_streams(
            changes=drop_incomplete_rows(bets),
            events=drop_incomplete_rows(match_events),
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        log_time = epoch_micros("coalesce(events.logged_at, changes.logged_at)")
        with computed(batch, oldest=F.min(log_time), newest=F.max(log_time)) as metrics:
            if metrics["newest"] is None:
                return
            changes = part(batch, "changes")
            events = part(batch, "events")
            prev_max_times = [
                self.held.notes(prev_id)["newest"]
                for prev_id in self.held.batch_ids(before=batch_id)[-1:]
            ]
            fan_out = self.open_bets.fan_out(
                changes, events, (metrics["changes"], metrics["events"]), batch_id
            )
            run_concurrently(
                self.spark,
                lambda: self._hold_or_release(
                    fan_out,
                    changes,
                    max([metrics["newest"], *prev_max_times]),
                    batch_id,
                ),
                lambda: self.open_bets.apply(changes, batch_id),
            )
            self.report_late(
                union_by_name(changes, events),
                metrics["oldest"],
                max(prev_max_times, default=None),
                batch_id,
            )

    def _hold_or_release(
        self, fan_out: FanOut, changes: DataFrame, max_time: int, batch_id: int
    ) -> None:
        buffered_df = self.held.read(before=batch_id)
        events = union_by_name(
            fan_out.events,
            buffered_df.filter("bet_id IS NULL").select(*fan_out.events.columns),
        )
        is_ready = epoch_micros("event_time") < max_time - to_micros(
            self.wait + self.settings.clock_slack
        )
        with cached(self._in_the_wait(changes.drop("market"), events)) as new_late_df:
            new_late_df.count()
            initial_df = union_by_name(
                fan_out.candidates().withColumn("is_open", lit(True)),
                buffered_df.filter(_ON_ARRIVAL),
            )
            late_df = union_by_name(new_late_df, buffered_df.filter(_IN_THE_WAIT))
            run_concurrently(
                self.spark,
                lambda: self._release(
                    initial_df.filter(is_ready), late_df.filter(is_ready), batch_id
                ),
                lambda: self.held.write(
                    union_by_name(events, initial_df, late_df).filter(~is_ready),
                    batch_id,
                    newest=max_time,
                ),
            )

    def _in_the_wait(self, changes: DataFrame, events: DataFrame) -> DataFrame:
        is_late_change = (
            (col("seq") > col("event_seq"))
            & (col("logged_at") - col("event_time") <= self.wait)
            & (epoch_millis("sent_at") <= col("ts"))
        )
        match_ranges, is_dense_key = run_concurrently(
            self.spark,
            lambda: compute_key_ranges(changes, MATCH_KEY),
            lambda: build_dense_key_filter(events, "event_id"),
        )
        if is_dense_key is None:
            joined_df = match_ranges.join(changes, events, is_late_change)
        else:
            joined_df = union_by_name(
                match_ranges.join(
                    changes.filter(~is_dense_key),
                    events.filter(~is_dense_key),
                    is_late_change,
                ),
                self._soon_after(
                    changes.filter(is_dense_key), events.filter(is_dense_key)
                ).filter(is_late_change),
            )
        return joined_df.withColumnRenamed("seq", "bet_seq").withColumn(
            "is_open", expr(IS_OPEN)
        )

    def _soon_after(self, changes: DataFrame, events: DataFrame) -> DataFrame:
        """Range-join each event to subsequent changes, up to the last one logged within its wait window."""
        window_end = epoch_micros("event_time") + to_micros(self.wait)
        event_windows = with_running_aggregates_as_of(
            events,
            window_end,
            changes,
            epoch_micros("logged_at"),
            "event_id",
            past_wait=running_max(col("seq") + 1),
        )
        span = Span(start="event_seq", end="past_wait", at="seq")
        return binned_range_join(
            event_windows.dropna(), changes.distinct(), "event_id", span
        ).drop("past_wait")

    def _release(
        self, initial_df: DataFrame, late_df: DataFrame, batch_id: int
    ) -> None:
        """Write the final candidates. Late versions are rare, so deduplicate only those and anti-join the rest."""
        join_keys = ["event_seq", "bet_id"]
        unchanged_df = initial_df.join(
            late_df.select(*join_keys), join_keys, "left_anti"
        )
        resolved_df = union_by_name(
            unchanged_df,
            latest_by_key(late_df, join_keys, ["bet_seq"]).filter("is_open"),
        )
        self.candidates.write(
            resolved_df.withColumn("waited", expr(_IN_THE_WAIT)), batch_id
        )

    def finish(self) -> None:
        buffered_df = self.held.read()
        self._release(
            buffered_df.filter(_ON_ARRIVAL),
            buffered_df.filter(_IN_THE_WAIT),
            self._final_batch_id(),
        )

    def result(self) -> DataFrame:
        return self.candidates.read()


def stream_open_bets_fanout(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay the stored bets and events and return the candidate log."""
    return replay_tables(FanOutJob, spark, data_dir, work_dir)


def stream_input_alignment(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay the stored bets and events, buffering each event for five seconds, and return the candidates."""
    return replay_tables(AlignedFanOutJob, spark, data_dir, work_dir)
