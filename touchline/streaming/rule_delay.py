"""Measure the latency between a rule change and its effect on the running job's offers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from touchline.operators.key_ranges import compute_key_ranges
from touchline.operators.lookups import join_as_of
from touchline.operators.records import union_by_name
from touchline.sources.inbox import Inbox
from touchline.streaming.job import SERVICE_TRIGGER_INTERVAL, running
from touchline.streaming.offers import OffersJob
from touchline.streaming.replay import Replay

ROWS_PER_SECOND = 10_000
# Every batch has fixed overhead and reads the open bets, so long logs use larger deliveries rather than more of them.
MAX_TIMED_DELIVERIES = 24


def rule_effect_delays(job: OffersJob) -> DataFrame:
    """Return the latency and effects of each committed rule change.

    Reads only the job's inbox and outputs, so the job may still be running. ``delay_seconds`` is the time from
    delivery of the change to the commit of its batch's offers, including queueing time. ``batch_rows`` is the size of
    that batch. ``first_event_seq``, ``candidates`` and ``offers`` summarize the events evaluated under the change.
    """
    inbox = Inbox(job.spark, job.settings.inbox)
    rule_changes = (
        inbox.read("rule_changes")
        .select("seq", "event_type", "op", "through")
        .distinct()
    )
    commit = struct("committed_seq", "committed_at", "batch_rows").alias("commit")
    commits = job.ledger.read().select(col("first_seq").alias("seq"), commit)
    key_ranges = compute_key_ranges(union_by_name(rule_changes, commits), [])
    changes_with_commits = join_as_of(
        rule_changes.join(inbox.receipts(), "through"), commits, key_ranges, "commit"
    )
    effects = (
        job.event_reports.read()
        .groupBy(col("change_seq").alias("seq"))
        .agg(
            F.min("event_seq").alias("first_event_seq"),
            F.sum("candidates").alias("candidates"),
            F.sum("offered").alias("offers"),
        )
    )
    return (
        changes_with_commits.filter("seq <= commit.committed_seq")
        .join(effects, "seq", "left")
        .fillna(0, ["candidates", "offers"])
        .selectExpr(
            "seq AS rule_seq",
            "event_type",
            "op",
            "commit.batch_rows",
            "commit.committed_at - delivered_at AS delay_seconds",
            *effects.columns[1:],
        )
    )


def stream_rule_effect_delay(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    rows_per_second: float = ROWS_PER_SECOND,
    max_deliveries: int = MAX_TIMED_DELIVERIES,
) -> DataFrame:
    """Replay the stored logs through the offers job at a steady rate and measure each rule change's latency.

    Deliveries are released on schedule even if the job lags, and early if it would be idle, so the input rate is at
    least ``rows_per_second``. Each contains one second of rows, or an equal share of the log if that would exceed
    ``max_deliveries``, so interpret each delay alongside its ``batch_rows``. The job uses the live service's trigger
    interval, and the first batches include warm-up time.
    """
    replay = Replay.of_tables(
        spark,
        data_dir,
        OffersJob.logs,
        work_dir,
        rows_per_delivery=rows_per_second,
        max_deliveries=max_deliveries,
    )
    job = OffersJob(spark, replay.settings)
    with running(job, SERVICE_TRIGGER_INTERVAL) as query:
        replay.release_steadily(query, rows_per_second)
        query.processAllAvailable()
    return rule_effect_delays(job)
