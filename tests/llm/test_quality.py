"""Tests for the quality classifier, evaluated on held-out rows."""

import numpy as np
from pyspark.sql.functions import col, lit, when

from tests.llm.support import (
    assert_other_columns_unchanged,
    documents,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows
from tests.support.tables import create_df
from touchline.llm.additive_model import BoostingConfig, fit_additive_model
from touchline.llm.corpus import is_held_out, read_texts
from touchline.llm.quality import (
    document_quality,
    extract_features,
    score_quality,
    train_quality_model,
)

LABELS_SCHEMA = "doc_id long, quality int"


def fit_and_evaluate(features, labels, boosting_config):
    model = fit_additive_model(features[:3000], labels[:3000], boosting_config)
    return model, ((model.probability(features[3000:]) >= 0.5) == labels[3000:]).mean()


def test_main_effect_learns_nonlinear_relationship():
    features = np.random.default_rng(0).uniform(-1, 1, (4000, 3))
    assert (
        fit_and_evaluate(
            features, (abs(features[:, 1]) < 0.5).astype(int), BoostingConfig(pairs=0)
        )[1]
        > 0.97
    )


def test_pairwise_interaction_is_detected_and_required_for_accuracy():
    features = np.random.default_rng(0).uniform(-1, 1, (4000, 5))
    labels = (features[:, 1] * features[:, 3] > 0).astype(int)
    model, accuracy = fit_and_evaluate(features, labels, BoostingConfig(pairs=1))
    assert [term for term in model.tables if len(term) == 2] == [(1, 3)]
    assert accuracy > 0.95
    assert fit_and_evaluate(features, labels, BoostingConfig(pairs=0))[1] < 0.6


def test_feature_extraction_does_not_truncate_long_text():
    assert extract_features(b"word " * 100_000 + b"###").symbol_share > 0


def test_predicts_held_out_quality_without_label_leakage(spark, medium_dir, tmp_path):
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    scored_df = document_quality(spark, medium_dir)
    held_out = scored_df.where("held_out").join(labels_df, "doc_id").toPandas()
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.9

    flipped_label = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    read_texts(spark, medium_dir).repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(document_quality(spark, str(tmp_path)), scored_df)


def test_scores_every_row_with_edge_case_documents_and_labels(spark):
    docs = with_conflicting_columns(documents(spark, edge_case_rows())).withColumn(
        "quality", lit("mine")
    )
    labels_df = create_df(
        spark,
        [
            (901, 0),
            (902, 0),
            (904, 1),
            (905, 1),
            (905, 1),
            (906, 0),
            (906, 1),
            (903, None),
        ],
        LABELS_SCHEMA,
    )
    result = score_quality(
        docs, train_quality_model(docs, with_conflicting_columns(labels_df))
    ).toArrow()
    scores = result["score"].to_pylist()
    assert (
        0
        < scores[0]
        == scores[1]
        == scores[2]
        == scores[-1]
        < 0.5
        < scores[4]
        == scores[5]
        < 1
    )
    assert_other_columns_unchanged(result, "score")


def test_score_defaults_to_one_half_without_training_data(spark):
    model = train_quality_model(
        documents(spark, []), create_df(spark, [(None, 1), (1, 1)], LABELS_SCHEMA)
    )
    assert [
        row.score
        for row in score_quality(
            documents(spark, [(1, "x"), (2, None)]), model
        ).collect()
    ] == [0.5, 0.5]
    assert score_quality(documents(spark, []), model).collect() == []
