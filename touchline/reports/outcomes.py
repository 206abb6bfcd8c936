"""Reports on candidate-to-offer conversion and drop reasons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    expr,
    isnull,
    min_by,
    sort_array,
    when,
)

from touchline.operators.bets import BET_KEY
from touchline.operators.fanout import FanOut
from touchline.operators.offers import decisions
from touchline.operators.records import drop_incomplete_rows, union_by_name
from touchline.operators.rules import DROP_REASONS, OUTCOMES, RuleLog, outcome
from touchline.sources.tables import read_tables


def offer_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, candidates and outcomes by date and event type. A null type or date marks a rollup total."""
    bets, match_events, rule_changes = read_tables(
        spark, data_dir, "bets", "match_events", "rule_changes"
    )
    group_keys = ["event_date", "event_type"]
    fan_out = FanOut(bets, match_events)
    events = fan_out.events.withColumn("event_date", col("event_time").cast("date"))
    classified_candidates = (
        fan_out.candidates(RuleLog(rule_changes).attach(events), keep_unreached=True)
        .withColumn(
            "kind", when(isnull("bet_seq"), "empty_events").otherwise(outcome())
        )
        .selectExpr(
            *group_keys, "kind", "IF(kind = 'offered', player_id, NULL) AS player_id"
        )
    )
    kinds = ["events", "empty_events", *OUTCOMES]
    funnel = (
        union_by_name(
            classified_candidates, events.selectExpr(*group_keys, "'events' AS kind")
        )
        .groupBy(*group_keys, "kind", "player_id")
        .count()
        .rollup(*group_keys)
        .agg(
            *(
                F.sum(expr(f"IF(kind = '{kind}', count, 0)")).alias(kind)
                for kind in kinds
            ),
            count_distinct("player_id").alias("players"),
        )
    )
    # A rollup over empty input has no grand total row, so union in a row of zeros.
    count_columns = [*kinds, "players"]
    zero_counts = spark.range(1).selectExpr(
        *(f"0L AS {name}" for name in count_columns)
    )
    totals = (
        union_by_name(funnel, zero_counts)
        .groupBy(*group_keys)
        .agg(*(F.sum(name).alias(name) for name in count_columns))
    )
    return totals.selectExpr(
        *group_keys,
        *kinds[:2],
        f"{' + '.join(OUTCOMES)} AS candidates",
        *OUTCOMES,
        "players",
    )


def player_offer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise offers, rewards and drop reasons for each player with a bet."""
    bets, match_events, rule_changes = read_tables(
        spark, data_dir, "bets", "match_events", "rule_changes"
    )
    outcome_counts = (
        decisions(bets, match_events, rule_changes)
        .groupBy("player_id", "outcome", "reward")
        .count()
    )
    bet_counts = (
        drop_incomplete_rows(bets)
        .groupBy("player_id")
        .agg(count_distinct(*BET_KEY).alias("bets"))
    )
    return (
        union_by_name(outcome_counts, bet_counts)
        .groupBy("player_id")
        .agg(
            F.max("bets").alias("bets"),
            *(
                F.sum(expr(f"IF(outcome = '{name}', count, 0)")).alias(name)
                for name in ("offered", *DROP_REASONS)
            ),
            sort_array(collect_list("reward")).alias("rewards"),
            min_by(
                "reward", expr("IF(reward IS NULL, NULL, struct(-count, reward))")
            ).alias("top_reward"),
        )
    )
