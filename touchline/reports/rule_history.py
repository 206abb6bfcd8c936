"""Reports on current rules and the impact of rule changes on offers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    first,
    isnull,
    nullif,
    when,
)

from touchline.functions.text_cells import normalise_text
from touchline.operators.fanout import FanOut, get_distinct_triggers
from touchline.operators.key_ranges import following, compute_key_ranges
from touchline.operators.offers import OFFER_ORDER
from touchline.operators.records import union_by_name
from touchline.operators.rules import (
    SETS_RULE,
    RuleLog,
    granted_reward,
    qualifies,
    rule_state,
)
from touchline.sources.tables import read_table, read_tables


def rules_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current rule for each event type that has one, including inactive rules."""
    current_rules = RuleLog(read_table(spark, data_dir, "rule_changes")).in_force()
    return current_rules.selectExpr(
        "event_type", "min_stake", "reward", "active", "seq AS rule_seq"
    )


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every event type that occurs or has a rule, to find events without rules and rules without events.

    Rules are entered manually and matched exactly, so a typo on either side silently drops offers. If a type
    differs from a more frequent one only in case or surrounding spaces, ``usual_spelling`` holds that variant.
    """
    match_events, rule_changes = read_tables(
        spark, data_dir, "match_events", "rule_changes"
    )
    rule_log = RuleLog(rule_changes)
    event_counts = (
        rule_log.attach(get_distinct_triggers(match_events))
        .groupBy("event_type")
        .agg(
            count("*").alias("events"),
            count_if(isnull("rule.active")).alias("events_without_rule"),
        )
    )
    event_types = event_counts.join(
        rule_log.in_force().selectExpr("event_type", "struct(active) AS rule"),
        "event_type",
        "full",
    )
    spelling_window = Window.partitionBy(normalise_text("event_type")).orderBy(
        desc("events"), "event_type"
    )
    return event_types.fillna(0).select(
        "event_type",
        rule_state().alias("rule_state"),
        "events",
        "events_without_rule",
        nullif(first("event_type").over(spelling_window), col("event_type")).alias(
            "usual_spelling"
        ),
    )


def rule_version_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events, candidates, offers and players for each rule version while it was in effect."""
    bets, match_events, rule_changes = read_tables(
        spark, data_dir, "bets", "match_events", "rule_changes"
    )
    fan_out = FanOut(bets, match_events)
    events = RuleLog(rule_changes).attach(fan_out.events).filter("rule IS NOT NULL")
    offered_player = when(qualifies(), col("player_id"))
    impact = (
        union_by_name(fan_out.candidates(events), events)
        .groupBy(col("rule.change_seq").alias("rule_seq"))
        .agg(
            count_if(isnull("bet_seq")).alias("events"),
            count("bet_seq").alias("candidates"),
            count(offered_player).alias("offers"),
            count_distinct(offered_player).alias("players"),
        )
    )
    by_type = compute_key_ranges(rule_changes, ["event_type"])
    versions = by_type.scan(
        rule_changes, drop_copies=True, next_seq=following("seq")
    ).selectExpr(
        "seq AS rule_seq",
        "event_type",
        "op",
        "min_stake",
        "reward",
        "active",
        "next_seq",
    )
    return versions.join(impact, "rule_seq", "left").fillna(0, impact.columns[1:])


def replay_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offers that a replay under the current rules would add, remove or change."""
    bets, match_events, rule_changes = read_tables(
        spark, data_dir, "bets", "match_events", "rule_changes"
    )
    fan_out = FanOut(bets, match_events)
    rule_log = RuleLog(rule_changes)
    events = rule_log.attach_current(rule_log.attach(fan_out.events, "past"), "today")
    rewards = fan_out.candidates(
        events.filter("(past.active OR today.active) AND past IS DISTINCT FROM today")
    ).withColumns(
        {"reward_then": granted_reward("past"), "reward_now": granted_reward("today")}
    )
    return rewards.filter("reward_then IS DISTINCT FROM reward_now").selectExpr(
        *OFFER_ORDER,
        "event_type",
        "bet_id",
        "player_id",
        "reward_then",
        "reward_now",
        "CASE WHEN reward_then IS NULL THEN 'added' WHEN reward_now IS NULL THEN 'removed' ELSE 'changed' END AS drift",
    )


def offers_missed_in_rule_outage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count offers missed per player and reward while a rule was inactive or deleted, using its last active version."""
    bets, match_events, rule_changes = read_tables(
        spark, data_dir, "bets", "match_events", "rule_changes"
    )
    fan_out = FanOut(bets, match_events)
    outage_events = (
        RuleLog(rule_changes)
        .attach(fan_out.events)
        .filter("rule.active IS NOT TRUE")
        .drop("rule")
    )
    events = RuleLog(rule_changes.filter(f"{SETS_RULE} AND active")).attach(
        outage_events, "fallback"
    )
    return (
        fan_out.candidates(events.filter("fallback.active"))
        .filter(qualifies("fallback"))
        .groupBy("player_id", col("fallback.reward").alias("reward"))
        .agg(
            count("*").alias("missed_offers"),
            count_distinct("event_id").alias("matches"),
            F.min("event_seq").alias("first_seq"),
            F.max("event_seq").alias("last_seq"),
        )
    )
