"""Simulate a worst-case failover: the offers job fails after writing its offers but before committing the batch."""

from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, size

from touchline.operators.records import union_by_name
from touchline.session import run_concurrently
from touchline.sources.tables import read_tables
from touchline.streaming.job import running
from touchline.streaming.ledger import ENTRY_SCHEMA
from touchline.streaming.offers import OffersJob
from touchline.streaming.replay import Replay, seq_range

NUM_DELIVERIES = 6
FAILING_DELIVERY = 4


class CountingOffersJob(OffersJob):
    """Adds two counts to each ledger entry: the batch's distinct ``records`` and the ``open_bets`` after it."""

    def tally(self, batch: DataFrame, batch_id: int) -> dict[str, int]:
        previous_entry = self.ledger.entry(batch_id - 1) or {}

        def count_open_bets() -> int:
            if "open_bets" not in previous_entry:
                return self.open_bets.read(before=batch_id + 1).count()
            return previous_entry["open_bets"] + self.open_bets.growth(batch_id)

        # Within a log, rows with the same seq are duplicates.
        record_keys = batch.select(
            "refused.source", *(col(name)["seq"].alias(name) for name in batch.columns)
        )
        record_count, open_bet_count = run_concurrently(
            self.spark, record_keys.distinct().count, count_open_bets
        )
        return {"records": record_count, "open_bets": open_bet_count}


class _FaultInjectingJob(CountingOffersJob):
    """Writes the first batch that goes beyond ``last_safe_seq``, and then fails instead of committing it."""

    last_safe_seq = 0
    has_failed = False

    def commit(self, batch: DataFrame, batch_id: int, **metrics: int) -> None:
        self.has_failed = metrics["committed_seq"] > self.last_safe_seq
        if self.has_failed:
            raise RuntimeError("the takeover drill ends this job on purpose")
        super().commit(batch, batch_id, **metrics)


def _run_until_failure(
    replay: Replay, last_safe_seq: int, failing_end_seq: int
) -> None:
    job = _FaultInjectingJob(replay.inbox.spark, replay.settings)
    job.last_safe_seq = last_safe_seq
    try:
        with running(job) as query:
            replay.feed(query, through=failing_end_seq)
    except StreamingQueryException:
        if not job.has_failed:
            raise


def stream_failover_ledger(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fail the offers job on the fourth of six deliveries, fail over to a new job and return their shared ledger.

    The standby job is given neither a starting offset nor the failed job's state. ``offers`` and ``players`` are
    counted from the log that both jobs wrote, to show that nothing was lost or duplicated.
    """
    logs = dict(zip(OffersJob.logs, read_tables(spark, data_dir, *OffersJob.logs)))
    low, high = seq_range(union_by_name(*(df.select("seq") for df in logs.values())))
    end_seqs = [
        low + delivery_no * (high - low) // NUM_DELIVERIES
        for delivery_no in range(1, NUM_DELIVERIES + 1)
    ]
    replay = Replay(spark, logs, work_dir, ends=end_seqs)

    standby = CountingOffersJob(
        spark, replace(replay.settings, state_dir=f"{replay.work_dir}/successor-state")
    )
    if not standby.has_taken_over:
        _run_until_failure(
            replay, end_seqs[FAILING_DELIVERY - 2], end_seqs[FAILING_DELIVERY - 1]
        )
        standby.take_over(logs["bets"], logs["rule_changes"])
    with running(standby) as query:
        replay.feed(query)

    def get_delivery_no(seq_column: str) -> Column:
        return (
            size(F.filter(lit(end_seqs), lambda end: end < col(seq_column))) + 1
        ).alias("delivery_no")

    entries = standby.ledger.read(
        f"{ENTRY_SCHEMA}, records long, open_bets long"
    ).select("*", get_delivery_no("committed_seq"))
    offers_by_delivery = standby.offers.read().groupBy(get_delivery_no("event_seq"))
    offer_counts = offers_by_delivery.agg(
        count("*").alias("offers"), count_distinct("player_id").alias("players")
    )
    columns = (
        "delivery_no",
        "run_no",
        "committed_seq",
        "records",
        "offers",
        "players",
        "open_bets",
    )
    return (
        entries.join(offer_counts, "delivery_no", "left")
        .fillna(0, ["offers", "players"])
        .select(*columns)
    )
