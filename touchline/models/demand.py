"""Forecast each match's total number of bets six hours before it starts."""

from datetime import timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expm1, expr, greatest, log1p

from touchline.functions.clock import epoch_micros
from touchline.models.training import fit_regression, get_holdout_start
from touchline.models.versions import save_model_version
from touchline.operators.bets import BetLog
from touchline.operators.records import drop_incomplete_rows, union_by_name
from touchline.session import materialize
from touchline.sources.tables import read_tables

FORECAST_LEAD_TIME = timedelta(hours=6)

FEATURES = {
    "log_early_bets": "log1p(early_bets)",
    "has_early_bets": "double(early_bets > 0)",
    "log_day_old_bets": "log1p(day_old_bets)",
    "on_weekend": "double(weekday(starts_at) >= 5)",
    "in_evening": "double(hour(starts_at) >= 17)",
}


def build_match_features(bets: DataFrame, match_events: DataFrame) -> DataFrame:
    """For each match with an event, return its total bets and features as of ``FORECAST_LEAD_TIME`` before it starts."""
    bet_log = BetLog(bets)
    match_starts = (
        drop_incomplete_rows(match_events)
        .groupBy("event_id")
        .agg(F.min("logged_at").alias("starts_at"))
    )
    placements = bet_log.by_match.join(
        bet_log.placements().select("event_id", "seq", "logged_at"), match_starts
    )
    lead_time = col("starts_at") - col("logged_at")
    return (
        union_by_name(placements, match_starts)
        .groupBy("event_id", "starts_at")
        .agg(
            count("seq").alias("bets"),
            count_if(lead_time >= FORECAST_LEAD_TIME).alias("early_bets"),
            count_if(lead_time >= timedelta(days=1)).alias("day_old_bets"),
        )
        .withColumns({name: expr(sql) for name, sql in FEATURES.items()})
    )


def with_forecast(matches: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``predicted_bets``, bounded below by the number of bets already placed on the match."""
    forecast = greatest(expm1("prediction"), col("early_bets"))
    return model.transform(matches).select(
        *matches.columns, forecast.alias("predicted_bets")
    )


def match_demand_forecast(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train and save the model, holding out the last two weeks of matches, then forecast the holdout set."""
    features = build_match_features(
        *read_tables(spark, data_dir, "bets", "match_events")
    )
    matches = materialize(features.withColumn("start", epoch_micros("starts_at")))
    is_training = col("start") <= get_holdout_start(matches, "start")
    model = fit_regression(
        matches.filter(is_training).withColumn("label", log1p("bets")), list(FEATURES)
    )
    save_model_version(spark, model_dir, model.save)
    return with_forecast(matches.filter(~is_training), model).select(
        "event_id", "early_bets", "bets", "predicted_bets"
    )
