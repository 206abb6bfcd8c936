"""Batch jobs that compute offers over the full history."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.offers import decisions, get_latest_per_player, offers
from touchline.operators.records import incomplete, union_by_name
from touchline.session import run_concurrently, new_scratch_dir
from touchline.sinks.tables import replace_table
from touchline.sources.tables import read_tables

INPUT_TABLES = ("bets", "match_events", "rule_changes")


def offers_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the offers for each historical event, using the bets and rules as of that event.

    Bets and events containing nulls are quarantined in ``incomplete_rows`` alongside ``offers``. A rerun overwrites
    both, but never the offers log of a streaming job.
    """
    output_dir = output_dir or new_scratch_dir(spark, "backfill")
    bets, match_events, rule_changes = read_tables(spark, data_dir, *INPUT_TABLES)
    rejected = union_by_name(
        incomplete(bets, "bets"), incomplete(match_events, "match_events")
    ).distinct()
    log, _ = run_concurrently(
        spark,
        lambda: replace_table(
            offers(bets, match_events, rule_changes), f"{output_dir}/offers"
        ),
        lambda: replace_table(rejected, f"{output_dir}/incomplete_rows"),
    )
    return log


def offers_replay_current_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay all historical events against the current rules and write the resulting offers.

    Output goes to a separate log, ``replayed_offers``, so a live offers log is unaffected.
    """
    output_dir = output_dir or new_scratch_dir(spark, "replay")
    replayed = offers(
        *read_tables(spark, data_dir, *INPUT_TABLES), current_rules=True
    ).drop("offered_at")
    return replace_table(replayed, f"{output_dir}/replayed_offers")


def decision_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an audit table recording whether each candidate became an offer, or why it was dropped."""
    output_dir = output_dir or new_scratch_dir(spark, "audit")
    audit = decisions(*read_tables(spark, data_dir, *INPUT_TABLES))
    return replace_table(audit, f"{output_dir}/decisions")


def latest_offer_per_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the offers table from history, returning each player's latest offer and first offer time."""
    return get_latest_per_player(offers(*read_tables(spark, data_dir, *INPUT_TABLES)))
