"""Tests that data collected or built on the driver stays small. All text is synthetic."""

import gc
import os
import random
import tracemalloc
from collections import Counter
from pathlib import Path

from tests.llm.support import documents, random_text
from tests.support.tables import create_df
from touchline.llm.decontamination import drop_contaminated
from touchline.llm.language_id import identify_language, train_language_model
from touchline.llm.packing import TOKENIZER_FILE, tokenize_into_pieces
from touchline.llm.set_similarity import (
    BUCKETS,
    LEVELS_PER_DOUBLING,
    _compute_frequency_levels,
)

LABELLED_SCHEMA = "lang string, text string"


def measure_memory_usage(func):
    tracemalloc.start()
    try:
        func()
        gc.collect()
        return tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()


def test_training_collects_weights_but_not_training_sample(spark, monkeypatch):
    rng = random.Random(1)
    alphabets = {"aa": "abcdef ", "zz": "uvwxyz "}
    rows = [
        (lang, "".join(rng.choices(letters, k=500)))
        for lang, letters in alphabets.items()
        for _ in range(200)
    ]
    labelled_df = create_df(spark, rows, LABELLED_SCHEMA)
    collected_bytes = []
    original_to_arrow = type(labelled_df).toArrow

    def spy_to_arrow(df):
        table = original_to_arrow(df)
        collected_bytes.append(table.nbytes)
        return table

    monkeypatch.setattr(type(labelled_df), "toArrow", spy_to_arrow)
    model = train_language_model(labelled_df)
    assert 0 < sum(collected_bytes) < 50_000
    predictions_df = identify_language(
        documents(spark, [(1, "fade bead"), (2, "wuzzy xyz")]), model
    )
    assert [row.lang_pred for row in predictions_df.orderBy("doc_id").collect()] == [
        "aa",
        "zz",
    ]


def test_empty_training_sample_falls_back_to_class_priors(spark):
    labelled_df = create_df(
        spark, [("aa", "abc")] * 300 + [("zz", "xyz")] * 100, LABELLED_SCHEMA
    )
    model = train_language_model(labelled_df, max_training_rows=1)
    prediction = identify_language(documents(spark, [(1, "xyz")]), model).first()
    assert not model.weights.any()
    assert (prediction.lang_pred, round(prediction.score, 9)) == ("aa", 0.75)


def test_vocabulary_is_loaded_only_on_executors(spark):
    path = Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    docs = documents(spark, [(1, "word")])
    assert tokenize_into_pieces(docs).first().length == 2
    _, peak_bytes = measure_memory_usage(lambda: tokenize_into_pieces(docs))
    assert peak_bytes < 4 * path.stat().st_size


def test_benchmark_broadcast_does_not_retain_automaton_on_driver(spark):
    benchmark_df = create_df(
        spark,
        [(i, random_text(40, seed=i)) for i in range(100)],
        "item_id long, text string",
    )
    docs = documents(spark, [(1, random_text(10, seed=7)), (2, "no quote")])
    assert drop_contaminated(docs, benchmark_df).collect() == [(2, "no quote")]
    retained_bytes, _ = measure_memory_usage(
        lambda: drop_contaminated(docs, benchmark_df)
    )
    assert retained_bytes < 200_000


def test_frequency_table_uses_one_byte_per_bucket(spark):
    lines_df = create_df(spark, [("often often",), ("often once",)], "line string")
    table = spark.range(1).select(_compute_frequency_levels(lines_df)).toArrow()
    levels = table[0][0].values.to_numpy()
    assert levels.nbytes == BUCKETS
    assert Counter(levels.tolist()) == {
        0: BUCKETS - 2,
        LEVELS_PER_DOUBLING: 1,
        2 * LEVELS_PER_DOUBLING: 1,
    }
