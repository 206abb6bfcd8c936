"""Track and apply rules that change while a job is running."""

from pyspark.sql import DataFrame, SparkSession

from touchline.folders import Folder
from touchline.operators.fanout import as_triggers
from touchline.operators.records import union_by_name
from touchline.operators.rules import RuleLog, rule_state
from touchline.schemas import RULE_CHANGE
from touchline.session import run_concurrently
from touchline.sinks.tables import AppendLog, SnapshotTable
from touchline.streaming.job import JobSettings, StreamJob, multiplex_streams, part
from touchline.streaming.replay import replay_tables


class LiveRules:
    """Current rule state, persisted across micro-batches."""

    def __init__(self, state: Folder):
        self.latest = SnapshotTable(state.spark, state / "rules", RULE_CHANGE)
        self._last_seen: RuleLog | None = None

    def seen_by(self, batch_id: int, new_changes: DataFrame | None) -> RuleLog:
        """Return the rules visible to a batch's events: the previous snapshot plus any changes within the batch.

        Most batches contain no changes and reuse the rules last fetched for broadcast.
        """
        if (
            new_changes is not None
            or self._last_seen is None
            or not self._last_seen.is_small
        ):
            snapshot_df = self.latest.read(before=batch_id)
            self._last_seen = RuleLog(
                snapshot_df
                if new_changes is None
                else union_by_name(snapshot_df, new_changes)
            )
        return self._last_seen

    def save(self, rules: RuleLog, batch_id: int) -> None:
        """Persist the latest rule change per event type for subsequent batches."""
        self.latest.write(rules.latest(), batch_id)


class RuleTaggingJob(StreamJob):
    """Tags each match event with the rule in effect as of its position in arrival order."""

    logs = ("match_events", "rule_changes")

    def __init__(self, spark: SparkSession, settings: JobSettings):
        super().__init__(spark, settings)
        self.rules = LiveRules(self.state)
        self.tagged = AppendLog(
            spark,
            self.output / "tagged_events",
            "event_seq long, event_id string, event_type string, rule_state string, rule_seq long, "
            "min_stake double, reward string",
        )

    def transform(self, match_events: DataFrame, rule_changes: DataFrame) -> DataFrame:
        return multiplex_streams(events=as_triggers(match_events), rules=rule_changes)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        rules = self.rules.seen_by(batch_id, part(batch, "rules"))
        tagged = rules.attach(part(batch, "events").distinct()).select(
            "*", "rule.*", rule_state().alias("rule_state")
        )
        run_concurrently(
            self.spark,
            lambda: self.tagged.write(tagged, batch_id),
            lambda: self.rules.save(rules, batch_id),
        )

    def result(self) -> DataFrame:
        return self.tagged.read()


def stream_live_rules(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay the stored events and rule changes, and return each event tagged with the rule in effect for it."""
    return replay_tables(RuleTaggingJob, spark, data_dir, work_dir)
