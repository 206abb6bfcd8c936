"""Predict whether a player will place a new bet within half an hour of an offer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from touchline.functions.clock import epoch_micros, to_micros
from touchline.models.lapse import get_placement_times
from touchline.models.training import (
    MICROS_PER_DAY,
    fit_classifier,
    get_holdout_start,
    with_probability,
)
from touchline.models.versions import save_model_version
from touchline.operators.followups import RESPONSE_WINDOW
from touchline.operators.key_ranges import (
    first_non_null,
    last_non_null,
    next_non_null,
    compute_key_ranges,
    running_sum,
)
from touchline.operators.messages import delivered
from touchline.operators.records import union_by_name
from touchline.session import materialize
from touchline.sources.tables import read_tables

# Counts are smoothed so that players with no history start near typical values.
FEATURES = {
    "response_odds": "log((responses + 0.5) / (judged - responses + 5))",
    "log_bets_per_day": f"log((bets + 1) / ((logged - first_seen) / {MICROS_PER_DAY} + 3))",
    "log_idle_days": f"log(0.01 + coalesce((logged - last_bet) / {MICROS_PER_DAY}, 30))",
}


def build_offer_features(messages: DataFrame, bets: DataFrame) -> DataFrame:
    """Build point-in-time features and the ``responded`` label for each delivered message.

    Scans each player's timeline twice. The first pass matches messages to placements. The second accumulates
    earlier outcomes, counting each only once its half-hour response window has closed, to avoid label leakage.
    """
    window_micros = to_micros(RESPONSE_WINDOW)
    logged = epoch_micros("logged_at").alias("logged")
    offers = (
        delivered(messages).select("seq", "player_id", "event_type", logged).distinct()
    )
    placements = get_placement_times(bets).withColumn("placed", col("logged"))
    player_activity = messages.select("player_id", logged).union(
        bets.select("player_id", logged)
    )
    by_player = compute_key_ranges(player_activity, ["player_id"], ["logged"])

    # Placements and outcomes have a null seq, so they sort before a message with the same timestamp.
    timeline = by_player.scan(
        union_by_name(offers, placements),
        ties=["seq"],
        next_bet=next_non_null("placed"),
        last_bet=last_non_null("placed"),
        bets=running_sum(expr("int(placed IS NOT NULL)")),
        first_seen=first_non_null("logged"),
    )
    labelled = materialize(
        timeline.filter("seq IS NOT NULL").withColumn(
            "responded", expr(f"(next_bet - logged <= {window_micros}) IS TRUE")
        )
    )
    outcomes = labelled.selectExpr(
        "player_id", f"logged + {window_micros} AS logged", "responded AS outcome"
    )
    history = by_player.scan(
        union_by_name(labelled, outcomes),
        ties=["seq"],
        judged=running_sum(expr("int(outcome IS NOT NULL)")),
        responses=running_sum(expr("int(outcome IS TRUE)")),
    )
    feature_exprs = (f"{sql} AS {name}" for name, sql in FEATURES.items())
    base_cols = ("seq", "player_id", "event_type", "logged", "responded")
    return history.filter("seq IS NOT NULL").selectExpr(*base_cols, *feature_exprs)


def offer_response_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train and save the model, holding out the last two weeks of messages, then score the holdout set."""
    offers = materialize(
        build_offer_features(*read_tables(spark, data_dir, "offer_messages", "bets"))
    )
    is_training = col("logged") <= get_holdout_start(offers, "logged")
    train_df = offers.filter(is_training).withColumnRenamed("responded", "label")
    model = fit_classifier(train_df, list(FEATURES), ["event_type"])
    save_model_version(spark, model_dir, model.save)
    return with_probability(offers.filter(~is_training), model, "score").select(
        "seq", "player_id", "responded", "score"
    )
