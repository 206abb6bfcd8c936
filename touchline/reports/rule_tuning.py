"""Backtest rules against the full history before deploying them."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    nanvl,
    percentile_approx,
    struct,
    when,
)

from touchline.functions.stakes import is_below, is_finite, total_stake
from touchline.operators.bets import BetLog
from touchline.operators.fanout import FanOut
from touchline.operators.histograms import build_cumulative_histogram
from touchline.operators.key_ranges import compute_key_ranges
from touchline.operators.lookups import join_as_of
from touchline.operators.records import union_by_name
from touchline.operators.rules import RuleLog, qualifies
from touchline.sources.csv_feed import parse_valid_records
from touchline.sources.tables import read_table, read_tables


@dataclass(frozen=True)
class RuleEdit:
    """A partial update to an existing rule. Fields set to None are left unchanged."""

    min_stake: float | None = None
    active: bool | None = None


# Maps each event type to its rule edit. A value of None deletes the rule.
Scenario = Mapping[str, RuleEdit | None]

SCENARIOS: Mapping[str, Scenario] = {
    "goal_off": {"GOAL": RuleEdit(active=False)},
    "goal_min_55": {"GOAL": RuleEdit(min_stake=55.0)},
    "red_card_deleted": {"RED_CARD": None},
}
THRESHOLDS = tuple(range(0, 101, 5))
PERCENTILES = (10, 25, 50, 75, 90, 99)


def _apply_rule_edits(scenario: Scenario) -> Column:
    rule = col("rule")
    for event_type, edit in scenario.items():
        edited_rule = None
        if edit is not None:
            edited_rule = col("rule")
            for field, value in asdict(edit).items():
                edited_rule = (
                    edited_rule
                    if value is None
                    else edited_rule.withField(field, lit(value))
                )
        rule = when(col("event_type") == event_type, edited_rule).otherwise(rule)
    return rule


def rule_what_if(
    spark: SparkSession, data_dir: str, scenarios: Mapping[str, Scenario] = SCENARIOS
) -> DataFrame:
    """Simulate offers over the full history under the current rules (``base``) and under each scenario.

    ``players_lost`` counts the players who have an offer in ``base`` but none in the scenario. All
    scenarios are evaluated in a single pass over the candidates.
    """
    if "base" in scenarios:
        raise ValueError("the name 'base' is taken by the unedited rules")
    bets, match_events, rule_changes = read_tables(
        spark, data_dir, "bets", "match_events", "rule_changes"
    )
    scenarios_by_column = {
        f"rule_{index}": item
        for index, item in enumerate({"base": {}, **scenarios}.items())
    }
    fan_out = FanOut(bets, match_events)
    events = (
        RuleLog(rule_changes).attach_current(fan_out.events).filter("rule IS NOT NULL")
    )
    scenario_events = events.withColumns(
        {
            rule: _apply_rule_edits(scenario)
            for rule, (_, scenario) in scenarios_by_column.items()
        }
    )

    player_aggs, scenario_aggs = [], []
    for rule, (name, _) in scenarios_by_column.items():
        player_aggs.append(count_if(qualifies(rule)).alias(f"{rule}_offers"))
        player_aggs.append(total_stake(where=qualifies(rule)).alias(f"{rule}_stake"))
        scenario_aggs.append(
            struct(
                lit(name).alias("scenario"),
                expr(f"coalesce(sum({rule}_offers), 0)").alias("offers"),
                expr(f"count_if({rule}_offers > 0)").alias("players"),
                expr(f"coalesce(sum({rule}_stake), 0)").alias("offered_stake"),
                expr(f"count_if(rule_0_offers > 0 AND {rule}_offers = 0)").alias(
                    "players_lost"
                ),
            )
        )
    player_totals = (
        fan_out.candidates(scenario_events).groupBy("player_id").agg(*player_aggs)
    )
    return player_totals.agg(array(*scenario_aggs).alias("totals")).select(
        inline("totals")
    )


def min_stake_sweep(
    spark: SparkSession, data_dir: str, thresholds: Sequence[int] = THRESHOLDS
) -> DataFrame:
    """Count the offers, players and events with offers for each event type and minimum stake threshold."""
    fan_out = FanOut(*read_tables(spark, data_dir, "bets", "match_events"))
    candidates = fan_out.candidates().withColumn("amount", col("stake"))

    # A player or event meets a threshold if and only if its maximum stake does, so each metric reduces
    # to a stake histogram, and only those small histograms are exploded by threshold.
    dimensions = ("amount", "player_id", "event_seq")
    max_stakes = candidates.groupingSets(
        [("event_type", dimension) for dimension in dimensions],
        "event_type",
        *dimensions,
    ).agg(F.max("stake").alias("stake"), count("*").alias("pairs"))
    histogram = max_stakes.groupBy("event_type", "stake").agg(
        F.sum(expr("IF(amount IS NULL, 0, pairs)")).alias("offers"),
        count("player_id").alias("players"),
        count("event_seq").alias("events_with_offers"),
    )
    meets_threshold = ~is_below(col("stake"), col("min_stake"))
    return (
        union_by_name(histogram, fan_out.events.select("event_type").distinct())
        .withColumn("min_stake", explode(lit(sorted(set(thresholds)))))
        .groupBy("event_type", "min_stake")
        .agg(
            *(
                F.sum(when(meets_threshold, col(name)).otherwise(0)).alias(name)
                for name in histogram.columns[2:]
            )
        )
    )


def min_stake_for_budget(
    spark: SparkSession, data_dir: str, budget_percent: int = 25
) -> DataFrame:
    """Find the lowest minimum stake per event type that keeps offers within ``budget_percent`` of its candidates."""
    bets, match_events = read_tables(spark, data_dir, "bets", "match_events")
    candidates = FanOut(bets, match_events).candidates().filter(is_finite())
    histogram = build_cumulative_histogram(
        candidates, ["event_type"], "stake"
    ).selectExpr(
        "event_type",
        "stake",
        "total AS candidates",
        f"total * {budget_percent} div 100 AS budget",
        "total - below AS at_least",
    )
    return histogram.groupBy("event_type", "candidates", "budget").agg(
        F.min(expr("IF(at_least <= budget, stake, NULL)")).alias("min_stake"),
        F.max(expr("IF(at_least <= budget, at_least, 0)")).alias("offers"),
    )


def rule_draft_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each rule draft in the feeds, count its event type's candidates and the offers it would generate.

    Each draft is looked up in its event type's cumulative stake histogram, avoiding a draft-to-candidate join.
    """
    feed_lines, bets, match_events = read_tables(
        spark, data_dir, "feed_lines", "bets", "match_events"
    )
    # NaN always passes the minimum stake check, so treat a NaN stake as +inf and a NaN minimum as -inf.
    candidates = (
        FanOut(bets, match_events)
        .candidates()
        .withColumn("stake", nanvl("stake", lit(math.inf)))
    )
    drafts = parse_valid_records(feed_lines, "rule_drafts").withColumn(
        "stake", nanvl("min_stake", lit(-math.inf))
    )

    negated_stake = (-col("stake")).alias("from_top")
    histogram = build_cumulative_histogram(candidates, ["event_type"], "stake").select(
        "event_type",
        "total",
        negated_stake,
        (col("total") - col("below")).alias("at_least"),
    )
    keyed_drafts = drafts.select("*", negated_stake)
    by_type = compute_key_ranges(
        union_by_name(keyed_drafts, histogram), ["event_type"], ["from_top"]
    )
    drafts_with_counts = join_as_of(keyed_drafts, histogram, by_type, "at_least")
    return by_type.join(
        drafts_with_counts,
        histogram.select("event_type", "total").distinct(),
        how="left",
    ).selectExpr(
        "seq AS draft_seq",
        "event_type",
        "double(min_stake) AS min_stake",
        "reward",
        "active",
        "coalesce(total, 0) AS candidates",
        "IF(active, coalesce(at_least, 0), 0) AS offers",
    )


def approx_stake_quantiles(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate initial stake percentiles per market and overall (null market), with at most 0.1% rank error."""
    placements = (
        BetLog(read_table(spark, data_dir, "bets")).placements().filter(is_finite())
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    market_stats = placements.rollup("market").agg(
        count("*").alias("placements"),
        percentile_approx("stake", probabilities, 1000).alias("stake"),
    )
    quantiles = inline(arrays_zip(lit(list(percentiles)).alias("percentile"), "stake"))
    return market_stats.select("market", "placements", quantiles).select(
        "market", "percentile", "placements", "stake"
    )
