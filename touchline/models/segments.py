"""Segment players by bet count, stake size and share of live bets."""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, ln

from touchline.functions.stakes import is_finite
from touchline.models.versions import save_model_version
from touchline.operators.bets import BetLog
from touchline.operators.records import drop_incomplete_rows
from touchline.session import cached, materialize, run_concurrently
from touchline.sources.tables import read_tables

FEATURES = ["log_bets", "mean_log_stake", "live_share"]


def build_player_features(bets: DataFrame, match_events: DataFrame) -> DataFrame:
    """Build each player's features from their placements with a finite, positive stake."""
    bet_log = BetLog(bets)
    match_starts = (
        drop_incomplete_rows(match_events)
        .groupBy("event_id")
        .agg(F.min("seq").alias("start_seq"))
    )
    placements = bet_log.placements().filter(is_finite() & (col("stake") > 0))
    return (
        bet_log.by_match.join(placements, match_starts, how="left")
        .groupBy("player_id")
        .agg(
            ln(count("*")).alias("log_bets"),
            avg(ln("stake")).alias("mean_log_stake"),
            avg(expr("int((start_seq < seq) IS TRUE)")).alias("live_share"),
        )
    )


def train_segments(
    players: DataFrame, num_segments: int = 4, num_runs: int = 4
) -> PipelineModel:
    """Scale features to unit variance and fit k-means, keeping the best of several runs to avoid poor local minima."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="unscaled")
    scaler = StandardScaler(inputCol="unscaled", outputCol="features").fit(
        assembler.transform(players)
    )
    with cached(
        scaler.transform(assembler.transform(players)).select("features")
    ) as train_df:
        # The block solver fails when there are fewer distinct players than segments.
        params = {
            "k": num_segments,
            "maxIter": 50,
            "tol": 0.02,
            "solver": "row",
            "predictionCol": "segment",
        }
        estimators = (KMeans(seed=seed, **params) for seed in range(num_runs))
        models = run_concurrently(
            players.sparkSession,
            *(partial(estimator.fit, train_df) for estimator in estimators)
        )
    return PipelineModel(
        [assembler, scaler, min(models, key=lambda model: model.summary.trainingCost)]
    )


def player_segments(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Fit four segments, save the model for assigning new players, and return every player's segment."""
    players = materialize(
        build_player_features(*read_tables(spark, data_dir, "bets", "match_events"))
    )
    if players.isEmpty():
        return players.withColumn("segment", lit(0))
    model = train_segments(players)
    save_model_version(spark, model_dir, model.save)
    return model.transform(players).select(*players.columns, "segment")
