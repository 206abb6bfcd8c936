"""Predict which players will lapse (churn), meaning they place no bet in the next two weeks."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when

from touchline.functions.clock import epoch_micros, to_micros
from touchline.models.training import (
    MICROS_PER_DAY,
    HOLDOUT_PERIOD,
    fit_classifier,
    get_holdout_start,
    with_probability,
)
from touchline.models.versions import save_model_version
from touchline.operators.bets import BetLog
from touchline.session import materialize
from touchline.sources.tables import read_table

# Use rates and recent counts instead of lifetime counts, so features are comparable across history lengths.
FEATURES = {
    "log_idle_days": "log1p(idle_days)",
    "log_bets_per_week": "log(7 * past_bets / (7 + known_days))",
    "log_bets_last_week": "log1p(bets_last_week)",
    "log_bets_last_fortnight": "log1p(bets_last_fortnight)",
}


def get_placement_times(bets: DataFrame) -> DataFrame:
    """Return each bet's ``player_id`` and placement time, as ``logged`` in epoch microseconds."""
    return (
        BetLog(bets)
        .placements()
        .select("player_id", epoch_micros("logged_at").alias("logged"))
    )


def build_player_features_as_of(placements: DataFrame, as_of: int) -> DataFrame:
    """Build point-in-time features for every player seen by ``as_of``, and label whether they ``lapsed`` afterwards."""
    days_ago = when(col("logged") <= as_of, (as_of - col("logged")) / MICROS_PER_DAY)
    players = placements.groupBy("player_id").agg(
        count(days_ago).alias("past_bets"),
        F.min(days_ago).alias("idle_days"),
        F.max(days_ago).alias("known_days"),
        count_if(days_ago <= 7).alias("bets_last_week"),
        count_if(days_ago <= 14).alias("bets_last_fortnight"),
        (F.max("logged") <= as_of).alias("lapsed"),
    )
    return players.filter("past_bets > 0").withColumns(
        {name: expr(sql) for name, sql in FEATURES.items()}
    )


def train_lapse_model(placements: DataFrame, cutoff: int) -> PipelineModel:
    """Train with the two weeks up to ``cutoff`` as the label window, excluding later data to avoid leakage."""
    train_df = build_player_features_as_of(
        placements.filter(col("logged") <= cutoff), cutoff - to_micros(HOLDOUT_PERIOD)
    )
    return fit_classifier(train_df.withColumnRenamed("lapsed", "label"), list(FEATURES))


def player_lapse_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train and save the model as of two weeks before the log ends, and score every player seen by then."""
    bets = read_table(spark, data_dir, "bets")
    cutoff = get_holdout_start(
        BetLog(bets).kept.withColumn("logged", epoch_micros("logged_at")), "logged"
    )
    placements = materialize(get_placement_times(bets))
    model = train_lapse_model(placements, cutoff)
    save_model_version(spark, model_dir, model.save)
    scored = with_probability(
        build_player_features_as_of(placements, cutoff), model, "risk"
    )
    return scored.select("player_id", "past_bets", "idle_days", "lapsed", "risk")
