"""Batch jobs that ingest CSV feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from touchline.operators.offers import get_latest_per_player, offers
from touchline.schemas import OFFER_FIELDS, TABLES
from touchline.session import cached, run_concurrently, new_scratch_dir
from touchline.sinks.keyed_log import with_message_key
from touchline.sinks.tables import AppendLog, replace_table
from touchline.sources.cdc import RULES_TABLE, get_invalid_envelopes
from touchline.sources.csv_feed import (
    PAYLOAD_SCHEMAS,
    read_feed_files,
    refused_lines,
    routed_lines,
    parse_typed_cells,
)
from touchline.sources.inbox import Inbox
from touchline.sources.tables import read_table, read_tables


def load_feed(lines: DataFrame, topic: str, output_dir: str) -> DataFrame:
    """Append a topic's valid lines to its log, keyed by their first field, and quarantine the invalid ones.

    ``lines`` come from ``read_feed_files`` or a table of feed lines. Lines whose ``seq`` is already loaded are
    skipped, so a load can be retried, or rerun when new input arrives. Returns the full log.
    """
    spark = lines.sparkSession
    fields = PAYLOAD_SCHEMAS[topic].names
    log = AppendLog(spark, f"{output_dir}/logs/{topic}")
    quarantine = AppendLog(spark, f"{output_dir}/refused_lines/{topic}")
    with routed_lines(lines, topic) as (valid, rejected):
        records = with_message_key(valid, fields[0]).select("seq", "msg_key", *fields)
        run_concurrently(
            spark,
            lambda: log.append_new(records),
            lambda: quarantine.append_new(rejected),
        )
    return log.read()


def feed_inbox(inbox: Inbox, path: str, topic: str, output_dir: str) -> None:
    """Deliver CSV files of bets or match events to a running job, continuing from the inbox's last ``seq``."""
    first_seq = (inbox.last_seq() or 0) + 1
    lines = read_feed_files(inbox.spark, path, topic, first_seq)
    with routed_lines(lines, topic) as (valid, rejected):
        AppendLog(inbox.spark, f"{output_dir}/refused_lines/{topic}").append_new(
            rejected
        )
        records = valid.withColumn("sent_at", col("logged_at")).select(
            *TABLES[topic].names
        )
        inbox.deliver({topic: records}, through=first_seq + lines.count())


def feed_bets_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the stored lines of bet and settlement files into the bets log, keyed by bet."""
    lines = read_table(spark, data_dir, "feed_lines")
    return load_feed(lines, "bets", output_dir or new_scratch_dir(spark, "feed"))


def feed_match_events_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the stored lines of match event files into the event log, keyed by match."""
    lines = read_table(spark, data_dir, "feed_lines")
    return load_feed(
        lines, "match_events", output_dir or new_scratch_dir(spark, "feed")
    )


def feed_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the feed lines that fail validation, so that their producer can fix them."""
    output_dir = output_dir or new_scratch_dir(spark, "feed")
    rejected = refused_lines(
        read_table(spark, data_dir, "feed_lines"), "bets", "match_events"
    )
    return replace_table(rejected, f"{output_dir}/line_quarantine")


def schema_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every numeric and boolean feed cell using its topic's schema, and flag cast failures."""
    return parse_typed_cells(read_table(spark, data_dir, "feed_lines"))


def offers_from_feed_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the offers table from raw sources: the CSV feeds and the rules table's snapshot and CDC records.

    Every stage is written under ``output_dir`` and overwritten on rerun: the three input logs, both quarantine
    tables, the offers log and the offers table.
    """
    output_dir = output_dir or new_scratch_dir(spark, "raw-sources")
    lines, offer_rules, db_changes = read_tables(
        spark, data_dir, "feed_lines", "offer_rules", "db_changes"
    )

    def write_stage(name: str, df: DataFrame) -> DataFrame:
        return replace_table(df, f"{output_dir}/{name}")

    with (
        cached(RULES_TABLE.read(db_changes)) as envelopes,
        routed_lines(lines, "bets") as (valid_bets, rejected_bets),
        routed_lines(lines, "match_events") as (valid_events, rejected_events),
    ):
        rule_changelog = RULES_TABLE.snapshot(offer_rules).union(
            RULES_TABLE.changelog(envelopes).distinct()
        )
        bets, match_events, rule_changes, *_ = run_concurrently(
            spark,
            lambda: write_stage("bets", valid_bets),
            lambda: write_stage("match_events", valid_events),
            lambda: write_stage("rule_changes", rule_changelog),
            lambda: write_stage(
                "line_quarantine", rejected_bets.union(rejected_events)
            ),
            lambda: write_stage(
                "envelope_quarantine", get_invalid_envelopes(envelopes).distinct()
            ),
        )
    log = write_stage("offers", offers(bets, match_events, rule_changes))
    return write_stage(
        "latest_offers", get_latest_per_player(log).select(*OFFER_FIELDS, "updated_at")
    )
