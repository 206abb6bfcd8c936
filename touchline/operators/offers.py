"""From match events to offers.

An event yields an offer for a bet exactly when, at the event's place in arrival order, the bet is open on
the event's match, the event's type has an active rule, and the stake is not below the rule's minimum.
Only events produce offers: a later change of a bet or a rule neither creates nor retracts one.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, max_by, min_by, struct

from touchline.operators.fanout import FanOut
from touchline.operators.rules import RuleLog, granted_reward, outcome, qualifies
from touchline.schemas import OFFER_FIELDS
from touchline.session import run_concurrently

# Offers leave in this order, so within one event the bet changed last comes last.
OFFER_ORDER = ("event_seq", "bet_seq")


def _build_fanout_and_rule_log(
    bets: DataFrame, match_events: DataFrame, rule_changes: DataFrame
) -> tuple[FanOut, RuleLog]:
    """Both run small jobs of their own when they are created, so they are created side by side."""
    return tuple(
        run_concurrently(
            bets.sparkSession,
            lambda: FanOut(bets, match_events),
            lambda: RuleLog(rule_changes),
        )
    )


def filter_granted_offers(candidates: DataFrame) -> DataFrame:
    """The offers among candidates that carry their ``rule``."""
    return (
        candidates.filter(qualifies())
        .withColumn("reward", col("rule.reward"))
        .select(*OFFER_FIELDS, *OFFER_ORDER, col("event_time").alias("offered_at"))
    )


def offers(
    bets: DataFrame,
    match_events: DataFrame,
    rule_changes: DataFrame,
    *,
    current_rules: bool = False
) -> DataFrame:
    """Every offer of the history, under the rules of its time or under today's.

    Rules meet the events before the fan-out, so an event without an active rule is never expanded.
    """
    fan_out, rules = _build_fanout_and_rule_log(bets, match_events, rule_changes)
    attach = rules.attach_current if current_rules else rules.attach
    return filter_granted_offers(
        fan_out.candidates(attach(fan_out.events).filter("rule.active"))
    )


def decisions(
    bets: DataFrame, match_events: DataFrame, rule_changes: DataFrame
) -> DataFrame:
    """Every candidate of the history with its outcome and the rule that decided it."""
    fan_out, rules = _build_fanout_and_rule_log(bets, match_events, rule_changes)
    return fan_out.candidates(rules.attach(fan_out.events)).select(
        *OFFER_ORDER,
        "event_id",
        "event_type",
        "bet_id",
        "player_id",
        "stake",
        outcome().alias("outcome"),
        "rule.rule_seq",
        "rule.min_stake",
        granted_reward().alias("reward"),
    )


def get_latest_per_player(
    rows: DataFrame, order: Sequence[str] = OFFER_ORDER, time: str = "offered_at"
) -> DataFrame:
    """Each player's last offer, with the time of their first as ``updated_at`` and their number of offers."""
    position = struct(*order)
    return (
        rows.groupBy("player_id")
        .agg(
            max_by(struct(*OFFER_FIELDS[1:], *order), position).alias("last"),
            min_by(time, position).alias("updated_at"),
            count("*").alias("offers"),
        )
        .select("player_id", "last.*", "updated_at", "offers")
    )
