"""Main streaming job: apply dynamic rules to live match events to generate offers for players with open bets."""

import json
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnotnull, when

from touchline.operators.bets import BetLog
from touchline.operators.messages import accepted, dead_letters
from touchline.operators.offers import OFFER_ORDER, filter_granted_offers
from touchline.operators.records import (
    QUARANTINE_SCHEMA,
    drop_incomplete_rows,
    incomplete,
    latest_by_key,
    union_by_name,
)
from touchline.operators.rules import OUTCOMES, outcome
from touchline.schemas import (
    LONG,
    OFFER,
    OFFER_FIELDS,
    TEXT,
    TIME,
    merge_schemas,
    record,
)
from touchline.session import cached, run_concurrently, new_scratch_dir
from touchline.sinks.keyed_log import with_message_key
from touchline.sinks.offers_table import OffersSink, copy_as_offers_table
from touchline.sinks.open_bets_table import BET_CHANGE, OpenBetsTable
from touchline.sinks.tables import SNAPSHOT_BATCH, AppendLog
from touchline.sources.inbox import Inbox
from touchline.sources.tables import read_table, read_tables
from touchline.streaming.job import (
    JobSettings,
    StreamJob,
    multiplex_streams,
    computed,
    part,
)
from touchline.streaming.ledger import CommitLedger
from touchline.streaming.live_rules import LiveRules
from touchline.streaming.replay import Replay, seq_range

OFFER_ORIGIN = record(event_seq=LONG, bet_seq=LONG, offered_at=TIME)
DEAD_LETTER = merge_schemas(record(error=TEXT), OFFER, OFFER_ORIGIN)
EVENT_REPORT = record(
    event_seq=LONG,
    event_id=TEXT,
    event_type=TEXT,
    change_seq=LONG,
    candidates=LONG,
    **dict.fromkeys(OUTCOMES, LONG),
)

_TAKEOVER_FILE = "takeover.json"
# Maps each output log to the sequence column that defines its arrival order.
_SEQ_COLUMN_BY_OUTPUT = {
    "offers": "event_seq",
    "event_reports": "event_seq",
    "dead_letters": "event_seq",
    "quarantine": "seq",
}


class OfferInputs(NamedTuple):
    """The three typed input streams used to generate offers, plus the rejected records."""

    bets: DataFrame
    match_events: DataFrame
    rule_changes: DataFrame
    refused: DataFrame


class OffersJob(StreamJob):
    """Joins events to open bets to generate candidates, applies the rules, and writes these logs:

    - ``offers``, keyed by player;
    - ``event_reports``: each event's candidate count (0 if no open bet matched), the number of candidates
      dropped for each reason, and the rule change that applied;
    - ``quarantine``: invalid input records;
    - ``ledger``: the highest ``seq`` of each fully written batch.

    If ``table`` is given, each player's latest offer is also upserted into it. Offers that the table
    rejects remain in the offers log and are copied to ``dead_letters``.
    """

    logs = ("bets", "match_events", "rule_changes")
    offer_record = merge_schemas(record(msg_key=TEXT), OFFER, OFFER_ORIGIN)

    def __init__(
        self,
        spark: SparkSession,
        settings: JobSettings,
        table: OffersSink | None = None,
    ):
        super().__init__(spark, settings)
        self.open_bets = OpenBetsTable(spark, self.state / "open_bets", BET_CHANGE)
        self.rules = LiveRules(self.state)
        self.table = table
        self.offers = AppendLog(spark, self.output / "offers", self.offer_record)
        self.event_reports = AppendLog(
            spark, self.output / "event_reports", EVENT_REPORT
        )
        self.quarantine = AppendLog(
            spark, self.output / "quarantine", QUARANTINE_SCHEMA
        )
        self.dead_letters = AppendLog(spark, self.output / "dead_letters", DEAD_LETTER)
        self.ledger = CommitLedger(spark, self.output / "ledger")
        # The previous job's high-water marks: one for its committed input and one per log with uncommitted writes.
        self._done = (
            json.loads(self.state.read_text(_TAKEOVER_FILE))
            if self.has_taken_over
            else {}
        )

    @property
    def has_taken_over(self) -> bool:
        """Whether this job has taken over the output of a previous job."""
        return self.state.has(_TAKEOVER_FILE)

    def take_over(self, bets: DataFrame, rule_changes: DataFrame) -> None:
        """Bootstrap a new state directory to take over the output of a terminated job. Idempotent.

        Open bets and rules are rebuilt from the given history up to the ledger's last committed ``seq``, and input
        up to that point is skipped. The previous job's uncommitted output may already have been consumed, so it is
        kept and not written again.
        """
        if self.has_taken_over:
            return
        if self.state.has("checkpoint"):
            raise RuntimeError(
                f"a takeover needs a new state folder, and a job has run in {self.state.path}"
            )
        last_commit = self.ledger.last_entry()
        if last_commit:
            self._done["input"] = last_commit["committed_seq"]
            snapshot = _build_state_as_of(
                bets, rule_changes, last_commit["committed_seq"]
            )
            run_concurrently(
                self.spark,
                lambda: self.open_bets.load(snapshot["bets"]),
                lambda: self.rules.latest.write(
                    snapshot["rule_changes"], SNAPSHOT_BATCH
                ),
            )
        for log_name, seq_col in _SEQ_COLUMN_BY_OUTPUT.items():
            log = getattr(self, log_name)
            if uncommitted_ids := log.batch_ids(
                after=last_commit and last_commit["batch_id"]
            ):
                self._done[log_name] = (
                    log.read_batches(uncommitted_ids).agg(F.max(seq_col)).first()[0]
                )
        self.state.write_text(_TAKEOVER_FILE, json.dumps(self._done))

    def decode(self, *streams: DataFrame) -> OfferInputs:
        """Decode the streams of the job's ``logs`` into typed inputs."""
        bets, match_events, rule_changes = streams
        rejected_df = union_by_name(
            incomplete(bets, "bets"), incomplete(match_events, "match_events")
        )
        return OfferInputs(
            drop_incomplete_rows(bets),
            drop_incomplete_rows(match_events),
            rule_changes,
            rejected_df,
        )

    def encode(self, offers: DataFrame) -> DataFrame:
        """Encode offers as rows with the ``offer_record`` schema."""
        return with_message_key(offers, "player_id")

    def transform(self, *streams: DataFrame) -> DataFrame:
        return self.typed(*streams)

    def typed(self, *streams: DataFrame, **options) -> DataFrame:
        """Decode and multiplex the inputs for ``write_batch``. ``options`` are passed to ``decode``."""
        return multiplex_streams(
            **self.decode(
                *(self._beyond("input", "seq", df) for df in streams), **options
            )._asdict()
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        seq = coalesce(*(f"{name}.seq" for name in OfferInputs._fields))
        with computed(
            batch, first_seq=F.min(seq), committed_seq=F.max(seq), batch_rows=count("*")
        ) as metrics:
            row_counts = {name: metrics.pop(name) for name in OfferInputs._fields}
            inputs = OfferInputs(*(part(batch, name) for name in OfferInputs._fields))

            def update_bets_and_metrics() -> None:
                if row_counts["bets"]:
                    self.open_bets.apply(inputs.bets, batch_id)
                metrics.update(self.tally(batch, batch_id))

            tasks = [
                lambda: self._decide(inputs, row_counts, batch_id),
                update_bets_and_metrics,
            ]
            if row_counts["refused"]:
                tasks.append(
                    lambda: self._append(
                        "quarantine", inputs.refused.distinct(), batch_id
                    )
                )
            if metrics["batch_rows"]:
                run_concurrently(self.spark, *tasks)
                self.commit(batch, batch_id, **metrics)

    def tally(self, batch: DataFrame, batch_id: int) -> dict[str, int]:
        """Return extra ledger metrics. Runs after the batch's bets are stored, concurrently with offer generation."""
        return {}

    def commit(self, batch: DataFrame, batch_id: int, **metrics: int) -> None:
        """Record in the ledger that all of the batch's outputs have been written."""
        self.ledger.commit(batch_id, **metrics)

    def _decide(
        self, inputs: OfferInputs, row_counts: dict[str, int], batch_id: int
    ) -> None:
        event_count = row_counts["match_events"]
        counts = row_counts["bets"], event_count
        rules, fan_out = run_concurrently(
            self.spark,
            lambda: self.rules.seen_by(
                batch_id, inputs.rule_changes if row_counts["rule_changes"] else None
            ),
            lambda: event_count
            and self.open_bets.fan_out(
                inputs.bets, inputs.match_events, counts, batch_id
            ),
        )
        write_tasks = (
            [lambda: self.rules.save(rules, batch_id)]
            if row_counts["rule_changes"]
            else []
        )
        if event_count:
            candidates = fan_out.candidates(
                rules.attach(fan_out.events), keep_unreached=True
            )
            # The optimizer pushes this filter down, dropping events without an active rule before the fan-out.
            offers = filter_granted_offers(
                candidates.filter("rule.active AND bet_seq IS NOT NULL")
            )
            write_tasks.append(lambda: self._send(offers, batch_id))
            write_tasks.append(
                lambda: self._append(
                    "event_reports", _build_event_reports(candidates), batch_id
                )
            )
        run_concurrently(self.spark, *write_tasks)

    def _send(self, offers: DataFrame, batch_id: int) -> None:
        if not self.table:
            self._append("offers", self.encode(offers), batch_id)
            return
        with cached(offers):
            self._append("offers", self.encode(offers), batch_id)
            rejected_df = self.table.upsert(
                accepted(offers), batch_id, OFFER_ORDER, time="offered_at"
            )
            self._append(
                "dead_letters",
                union_by_name(dead_letters(offers), rejected_df),
                batch_id,
            )

    def _append(self, log_name: str, df: DataFrame, batch_id: int) -> None:
        getattr(self, log_name).write(
            self._beyond(log_name, _SEQ_COLUMN_BY_OUTPUT[log_name], df), batch_id
        )

    def _beyond(self, name: str, seq_col: str, df: DataFrame) -> DataFrame:
        """Filter out rows that a previous job has already processed."""
        return (
            df
            if self._done.get(name) is None
            else df.filter(col(seq_col) > self._done[name])
        )

    def result(self) -> DataFrame:
        return self.offers.read().select(*OFFER_FIELDS, *OFFER_ORDER)


def _build_event_reports(candidates: DataFrame) -> DataFrame:
    outcome_counts = (
        expr(f"count_if(outcome = '{name}') AS {name}") for name in OUTCOMES
    )
    return (
        candidates.withColumn("outcome", when(isnotnull("bet_seq"), outcome()))
        .groupBy("event_seq", "event_id", "event_type", "rule.change_seq")
        .agg(count("outcome").alias("candidates"), *outcome_counts)
    )


def _build_state_as_of(
    bets: DataFrame, rule_changes: DataFrame, cut: int
) -> dict[str, DataFrame]:
    """Return the open bets and the latest change per rule as of sequence number ``cut``."""
    within_cutoff = col("seq") <= cut
    open_bets = BetLog(bets.filter(within_cutoff)).open_bets()
    return {
        "bets": open_bets,
        "rule_changes": latest_by_key(
            rule_changes.filter(within_cutoff), ["event_type"]
        ),
    }


def seed_from_history(
    inbox: Inbox, bets: DataFrame, rule_changes: DataFrame, cut: int
) -> None:
    """Seed a new inbox with a state snapshot as of ``cut``. This first delivery generates no offers."""
    inbox.deliver(_build_state_as_of(bets, rule_changes, cut), through=cut)


def stream_offers(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay the stored bets, events and rule changes through the offers job and return its offers log."""
    replay = Replay.of_tables(spark, data_dir, OffersJob.logs, work_dir)
    return replay.run(OffersJob(spark, replay.settings))


def stream_offers_to_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay the stored logs through the offers job, upsert into a copy of the offers table, and return the copy."""
    replay = Replay.of_tables(spark, data_dir, OffersJob.logs, work_dir)
    player_offers = read_table(spark, data_dir, "player_offers")
    table = copy_as_offers_table(
        player_offers, f"{replay.settings.output_dir}/player_offers"
    )
    replay.run(OffersJob(spark, replay.settings, table))
    return table.read()


def stream_offers_rebuild_state(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cut: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Rebuild the state as of ``cut`` from the stored logs, replay the rest, and return the offers after the cutoff.

    ``cut`` defaults to the midpoint of the events' ``seq`` range. ``partitions`` sets the new job's parallelism.
    """
    work_dir = work_dir or new_scratch_dir(spark, "takeover")
    bets, match_events, rule_changes = read_tables(spark, data_dir, *OffersJob.logs)
    if cut is None:
        cut = sum(seq_range(match_events)) // 2
    seed_from_history(
        Inbox(spark, JobSettings.under(work_dir).inbox), bets, rule_changes, cut
    )

    replay = Replay.of_tables(spark, data_dir, OffersJob.logs, work_dir)
    settings = JobSettings.under(
        work_dir, partitions=partitions or replay.settings.partitions
    )
    return replay.run(OffersJob(spark, settings))
