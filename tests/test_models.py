"""Test that models beat simple baselines on holdout data, avoid data leakage, and can be reloaded."""

import math
import random
import re
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tests.support.compare import assert_same_rows
from tests.support.story import ScenarioBuilder
from tests.support.tables import create_df, run_sql, write_tables
from touchline.models.demand import (
    match_demand_forecast,
    build_match_features,
    with_forecast,
)
from touchline.models.lapse import (
    get_placement_times,
    player_lapse_model,
    build_player_features_as_of,
    train_lapse_model,
)
from touchline.models.response import build_offer_features, offer_response_model
from touchline.models.segments import FEATURES, player_segments
from touchline.models.training import get_holdout_start, with_probability
from touchline.models.uplift import (
    UpliftModel,
    aggregate_offer_counts,
    reward_uplift_model,
)
from touchline.models.versions import get_latest_version_path
from touchline.sources.tables import read_table, read_tables
from touchline.statements import load_statement

VIEWS_SQL = """
    WITH kept AS (SELECT DISTINCT * FROM bets WHERE COLUMNS(*) IS NOT NULL),
         events AS (SELECT DISTINCT * FROM match_events WHERE COLUMNS(*) IS NOT NULL),
         sent AS (SELECT DISTINCT * FROM offer_messages WHERE player_id IS NOT NULL AND reward IS NOT NULL),
         placed AS (FROM kept WHERE status = 'OPEN' QUALIFY seq = min(seq) OVER (PARTITION BY event_id, bet_id)),
         starts AS (SELECT event_id, min(logged_at) AS start, min(seq) AS start_seq FROM events GROUP BY event_id),
         answers AS (
             SELECT seq, player_id, logged_at > (SELECT max(logged_at) - INTERVAL 14 DAYS FROM sent) AS is_held_out,
                    EXISTS (FROM placed p WHERE p.player_id = sent.player_id AND p.logged_at > sent.logged_at
                                            AND p.logged_at <= sent.logged_at + INTERVAL 30 MINUTES) AS responded
             FROM sent)
"""
# Reference queries for the columns that precede each model job's prediction column.
FEATURE_QUERIES = {
    player_lapse_model: """
        SELECT player_id, count(*) FILTER (logged_at <= cutoff) AS past_bets,
               min(epoch_us(cutoff) - epoch_us(logged_at)) FILTER (logged_at <= cutoff) / 86400e6,
               bool_and(logged_at <= cutoff)
        FROM (SELECT *, (SELECT max(logged_at) - INTERVAL 14 DAYS FROM kept) AS cutoff FROM placed)
        GROUP BY player_id HAVING past_bets > 0""",
    offer_response_model: "SELECT seq, player_id, responded FROM answers WHERE is_held_out",
    match_demand_forecast: """
        SELECT event_id, count(*) FILTER (logged_at <= start - INTERVAL 6 HOURS), count(seq)
        FROM starts LEFT JOIN placed USING (event_id)
        WHERE start > (SELECT max(start) - INTERVAL 14 DAYS FROM starts) GROUP BY event_id""",
    player_segments: """
        SELECT player_id, ln(count(*)), avg(ln(stake)), count(*) FILTER (start_seq < seq) / count(*)
        FROM placed LEFT JOIN starts USING (event_id) WHERE isfinite(stake) AND stake > 0 GROUP BY player_id""",
}


def load_latest_model(spark, base_dir):
    return PipelineModel.load(get_latest_version_path(spark, f"{base_dir}/model"))


def area_under_curve(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        pd.Series(scores).rank()[labels].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)


@pytest.mark.parametrize("job", FEATURE_QUERIES)
def test_features_match_sql_and_predictions_are_finite_on_dirty_logs(
    split_spark, rough_dir, job
):
    result = job(split_spark, rough_dir).toArrow()
    assert_same_rows(
        result.drop_columns(result.column_names[-1]),
        run_sql(rough_dir, VIEWS_SQL + FEATURE_QUERIES[job]),
    )
    assert all(0 <= value < math.inf for value in result.columns[-1].to_pylist())


@pytest.mark.parametrize("job", [*FEATURE_QUERIES, reward_uplift_model])
def test_insufficient_training_data_still_yields_prediction_and_new_model_version(
    spark, tmp_path, job
):
    scenario = (
        ScenarioBuilder()
        .rule()
        .bet("a", player="p")
        .event()
        .message("p")
        .wait(days=20)
        .settle("a", player="p")
    )
    (tmp_path / "model/version=9").mkdir(parents=True)
    assert (
        len(
            job(
                spark, write_tables(tmp_path, scenario.tables), f"{tmp_path}/model"
            ).collect()
        )
        == 1
    )
    assert get_latest_version_path(spark, f"{tmp_path}/model").endswith("version=10")


def test_lapse_model_auc_beats_idle_days_baseline(spark, medium_dir):
    players = player_lapse_model(spark, medium_dir).toPandas()
    assert area_under_curve(players.risk, players.lapsed) > area_under_curve(
        players.idle_days, players.lapsed
    )


def test_lapse_risk_ignores_data_after_cutoff(spark, medium_dir):
    placements = get_placement_times(read_table(spark, medium_dir, "bets"))
    cutoff = get_holdout_start(placements, "logged")

    def predict_risks(history):
        scored = with_probability(
            build_player_features_as_of(history, cutoff),
            train_lapse_model(history, cutoff),
            "risk",
        )
        return {row.player_id: row.risk for row in scored.collect()}

    assert predict_risks(placements) == pytest.approx(
        predict_risks(placements.where(col("logged") <= cutoff))
    )


def test_response_model_beats_historical_rate_and_reloaded_model_reproduces_scores(
    spark, medium_dir, tmp_path
):
    scored = offer_response_model(spark, medium_dir, f"{tmp_path}/model")
    holdout = scored.toPandas()
    training = run_sql(
        medium_dir, f"{VIEWS_SQL} FROM answers WHERE NOT is_held_out"
    ).to_pandas()
    baseline = holdout.player_id.map(
        training.groupby("player_id").responded.mean()
    ).fillna(training.responded.mean())
    assert area_under_curve(holdout.score, holdout.responded) > area_under_curve(
        baseline, holdout.responded
    )

    features = build_offer_features(
        *read_tables(spark, medium_dir, "offer_messages", "bets")
    )
    rescored = with_probability(features, load_latest_model(spark, tmp_path), "score")
    assert_same_rows(
        rescored.join(scored.select("seq"), "seq").select(*scored.columns), scored
    )


def test_response_features_are_point_in_time_correct(spark, sample_dir):
    logs = read_tables(spark, sample_dir, "offer_messages", "bets")
    cutoff = logs[0].orderBy("seq").collect()[300].logged_at
    expected = build_offer_features(
        *(log.where(f"logged_at <= TIMESTAMP_NTZ '{cutoff}'") for log in logs)
    ).drop("responded")
    assert_same_rows(
        build_offer_features(*logs)
        .join(expected.select("seq"), "seq")
        .drop("responded"),
        expected,
    )


def test_demand_forecast_halves_mean_baseline_error(spark, medium_dir, tmp_path):
    forecast = (
        match_demand_forecast(spark, medium_dir, f"{tmp_path}/model")
        .toPandas()
        .set_index("event_id")
    )
    matches = build_match_features(
        *read_tables(spark, medium_dir, "bets", "match_events")
    )
    rescored = (
        with_forecast(matches, load_latest_model(spark, tmp_path))
        .toPandas()
        .set_index("event_id")
    )
    baseline = np.log1p(rescored.drop(forecast.index).bets).mean()
    actual = np.log1p(forecast.bets)
    assert (np.log1p(forecast.predicted_bets) - actual).abs().mean() < 0.5 * (
        baseline - actual
    ).abs().mean()
    assert np.allclose(rescored.predicted_bets[forecast.index], forecast.predicted_bets)


def test_segmentation_cost_is_close_to_best_kmeans_restart(spark, medium_dir, tmp_path):
    segmented = player_segments(spark, medium_dir, f"{tmp_path}/model")
    players = segmented.toPandas()
    points = (players[FEATURES] / players[FEATURES].std()).to_numpy()

    def compute_squared_distances(labels):
        centroids = [
            points[labels == label].mean(axis=0) for label in np.unique(labels)
        ]
        return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)

    costs, rng = [], np.random.default_rng(0)
    for _ in range(30):
        labels = rng.integers(4, size=len(points))
        for _ in range(50):
            labels = compute_squared_distances(labels).argmin(axis=1)
        costs.append(compute_squared_distances(labels).min(axis=1).sum())
    model_distances = compute_squared_distances(players.segment.to_numpy())
    assert set(players.segment) == {0, 1, 2, 3}
    assert (model_distances.argmin(axis=1) == players.segment).mean() > 0.97
    assert model_distances[np.arange(len(points)), players.segment].sum() < 1.1 * min(
        costs
    )
    rescored = load_latest_model(spark, tmp_path).transform(segmented.drop("segment"))
    assert_same_rows(rescored.select(*segmented.columns), segmented)


def test_uplift_recovers_synthetic_preferences_and_controls_for_selection_bias(
    spark, tmp_path
):
    rng, rows = random.Random(2), []
    for player_id in range(200):
        is_engaged = player_id % 2
        prefers_spins = player_id % 4 < 2
        base_rate = 0.3 if is_engaged else 0.1
        treatments = {
            "token": (80, 1),
            "vip": (120 if is_engaged else 20, 1),
            "spin": (80, 2.5 if prefers_spins else 0.3),
        }
        for reward, (offers, lift) in treatments.items():
            rows.append(
                (
                    str(player_id),
                    "GOAL",
                    reward,
                    offers,
                    sum(rng.random() < base_rate * lift for _ in range(offers)),
                )
            )
    training = create_df(
        spark,
        rows,
        "player_id string, event_type string, reward string, offers long, bets long",
    )
    UpliftModel(spark, tmp_path).fit(training)

    predictions = UpliftModel(spark, tmp_path).predict(training).toPandas()
    rates = predictions.pivot(index="player_id", columns="reward", values="expected")
    assert (
        (rates.idxmax(axis=1) == "spin") == (rates.index.astype(int) % 4 < 2)
    ).mean() > 0.95
    assert rates.vip.mean() == pytest.approx(rates.token.mean(), rel=0.1)


def test_uplift_beats_base_rate_on_holdout(spark, medium_dir, tmp_path):
    messages, bets = read_tables(spark, medium_dir, "offer_messages", "bets")
    cutoff = messages.agg(F.max("logged_at")).first()[0] - timedelta(days=14)
    is_training = expr(f"logged_at <= TIMESTAMP_NTZ '{cutoff}'")
    model = UpliftModel(spark, tmp_path)
    model.fit(aggregate_offer_counts(messages.where(is_training), bets).cache())
    holdout = model.predict(
        aggregate_offer_counts(messages.where(~is_training), bets)
    ).toPandas()

    def log_likelihood(rate):
        return (holdout.bets * np.log(rate) - holdout.offers * rate).sum()

    assert log_likelihood(holdout.expected) > log_likelihood(
        holdout.bets.sum() / holdout.offers.sum()
    )


def test_uplift_proposes_rare_reward_with_higher_response_rate(spark, tmp_path):
    scenario = ScenarioBuilder().rule(reward="common").bet("a", player="0").event()
    for i in range(4000):
        scenario.wait(hours=1).message(str(i % 30), "common")
    for player in map(str, range(30)):
        scenario.wait(hours=1).message(player, "rare").bet(
            f"after {player}", match="m2", player=player
        )
    (proposal,) = reward_uplift_model(
        spark, write_tables(tmp_path, scenario.tables)
    ).collect()
    assert (proposal.current_reward, proposal.best_reward) == ("common", "rare")


def test_every_candidate_player_gets_proposal_with_non_negative_uplift(
    split_spark, rough_dir
):
    proposals = reward_uplift_model(split_spark, rough_dir).toArrow()
    candidates_sql = f"""
        SELECT player_id, event_type, count(*), any_value(reward) FILTER (active)
        FROM ({load_statement("event_open_bets_asof_join")}) LEFT JOIN ({load_statement("rules_current")}) USING (event_type)
        WHERE player_id IS NOT NULL GROUP BY player_id, event_type"""
    assert_same_rows(proposals.select(range(4)), run_sql(rough_dir, candidates_sql))
    for row in proposals.to_pylist():
        assert 0 < row["expected_bets"] < math.inf
        assert (
            row["uplift"] is None
            if row["current_reward"] is None
            else row["uplift"] >= 0
        )


def test_reward_text_breaks_ties_without_being_shuffled_per_player(
    spark, tmp_path, capsys
):
    long_reward = "z" * 5000
    scenario = (
        ScenarioBuilder().rule(reward="a", active=False).bet("a", player="p").event()
    )
    for reward in ("b", long_reward, "c", None):
        scenario.wait(hours=1).message("p", reward)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    proposals = reward_uplift_model(session, write_tables(tmp_path, scenario.tables))
    proposals.explain("formatted")
    shuffle_and_sort_inputs = re.findall(
        r"\) (?:Exchange|Sort)\b.*\n(Input .*)", capsys.readouterr().out
    )
    assert shuffle_and_sort_inputs and not [
        columns
        for columns in shuffle_and_sort_inputs
        if re.search(r"\breward#", columns)
    ]
    assert [(row.current_reward, row.best_reward) for row in proposals.collect()] == [
        (None, long_reward)
    ]
