"""Tests for language identification, evaluated on held-out rows."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from tests.llm.support import (
    assert_other_columns_unchanged,
    documents,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows
from tests.support.tables import create_df
from touchline.llm.corpus import is_held_out
from touchline.llm.language_id import (
    FtrlConfig,
    document_languages,
    identify_language,
    filter_by_language,
    train_language_model,
)


@pytest.fixture(scope="module")
def stored(spark, medium_dir):
    return spark.read.parquet(f"{medium_dir}/documents.parquet")


@pytest.fixture(scope="module")
def model(stored):
    return train_language_model(stored)


def test_predicts_held_out_languages_without_label_leakage(
    spark, stored, medium_dir, tmp_path
):
    predictions_df = document_languages(spark, medium_dir)
    pdf = predictions_df.join(stored, "doc_id").toPandas()
    assert pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in pdf.doc_id
    ]
    assert (pdf.lang_pred == pdf.lang)[pdf.held_out].mean() > 0.98

    masked_df = stored.withColumn(
        "lang", when(is_held_out(), "xx").otherwise(col("lang"))
    )
    masked_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(document_languages(spark, str(tmp_path)), predictions_df)


def test_scores_are_calibrated_when_labels_are_noisy(spark):
    # Temperature scaling on noisy labels needs several hundred rows for a stable fit.
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.1/documents.parquet")
    random_lang = lit(["de", "en", "es", "fr"])[pmod(F.hash("doc_id"), lit(4))]
    noisy_df = docs.withColumn(
        "lang", when(xxhash64("doc_id") % 3 == 0, random_lang).otherwise(col("lang"))
    )
    pdf = identify_language(
        noisy_df.where(is_held_out()),
        train_language_model(noisy_df.where(~is_held_out())),
    ).toPandas()
    assert pdf.score.mean() == pytest.approx(
        (pdf.lang_pred == pdf.lang).mean(), abs=0.1
    )


def test_stronger_l1_penalty_gives_sparser_weights(stored, model):
    sparse_model = train_language_model(stored, ftrl=FtrlConfig(l1=0.1))
    assert (
        0 < np.count_nonzero(sparse_model.weights) < np.count_nonzero(model.weights) / 2
    )


def test_prediction_uses_full_text(spark, stored, model):
    german, french = (
        stored.where(f"lang = '{lang}' AND n_chars > 2000").first().text
        for lang in ("de", "fr")
    )
    docs = documents(spark, [(1, german[:200] + " 0" * 300_000 + french)])
    assert identify_language(docs, model).first().lang_pred == "fr"


def test_texts_without_letters_are_undetermined(spark, model):
    rows = edge_case_rows() + [(1, "12 + 3 = ? \u0301 \U0001f3c6"), (2, "語")]
    result = identify_language(
        with_conflicting_columns(documents(spark, rows)), model
    ).toArrow()
    for row in result.to_pylist():
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (row["lang_pred"] in model.languages, 0 < row["score"] <= 1) == (
            has_letter,
            has_letter,
        )
        assert has_letter or row["lang_pred"] == "und"
    assert result.num_rows == len(rows)
    assert_other_columns_unchanged(result, "score")
    assert identify_language(documents(spark, []), model).collect() == []


def test_filter_keeps_only_requested_languages(stored, model):
    retained_langs = [
        row.lang
        for row in filter_by_language(stored, model, languages=["es"]).collect()
    ]
    assert retained_langs.count("es") > 0.97 * max(
        len(retained_langs), stored.where("lang = 'es'").count()
    )


@pytest.mark.parametrize(
    ("labelled", "answer"),
    [([(None, "x"), ("en", None)], ("und", 0)), ([("en", "")], ("en", 1))],
)
def test_model_handles_degenerate_training_data(spark, labelled, answer):
    model = train_language_model(create_df(spark, labelled, "lang string, text string"))
    docs = documents(spark, [(1, "word"), (2, "7")])
    assert identify_language(docs, model).first()[2:] == answer
    assert filter_by_language(docs, model).collect() == [(1, "word")]
