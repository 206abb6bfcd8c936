"""End-to-end pipeline tests, with synthetic cases injected into the sample documents."""

import pytest

from corpus_pipeline import STAGES, run
from tests.llm.support import (
    assert_other_columns_unchanged,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support.tables import create_df, stored_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_pipeline_on_rows(spark, rows, benchmark_rows, data_dir):
    docs = with_conflicting_columns(create_df(spark, rows, DOCUMENTS_SCHEMA))
    docs.coalesce(2).write.parquet(f"{data_dir}/documents.parquet")
    create_df(spark, benchmark_rows, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    run(spark, str(data_dir), f"{data_dir}/out")
    results = {name: spark.read.parquet(f"{data_dir}/out/{name}") for name, _ in STAGES}
    assert all(results[name].dtypes == docs.dtypes for name, _ in STAGES[:-1])
    return {name: result.toArrow() for name, result in results.items()}


@pytest.fixture(scope="module")
def stages(spark, sample_dir, tmp_path_factory):
    rows, benchmark_rows = stored_rows(sample_dir, "documents"), stored_rows(
        sample_dir, "benchmark"
    )
    english_words = [
        word
        for row in rows
        if row["lang"] == "en"
        for word in row["text"].split()
        if word.isalpha()
    ]
    word_samples = [english_words[start::23][:300] for start in range(4)]
    injected_texts = {
        1001: "12 345 !?",
        1002: " ".join(word_samples[0]),
        1003: " ".join(word_samples[0][1:]),
        1004: " ".join(word_samples[1]) + "\n" + " ".join(word_samples[0]),
        1005: " ".join(word_samples[0][:150]) + "\n" + " ".join(word_samples[0][150:]),
        1006: " ".join(word_samples[2] + benchmark_rows[0]["text"].upper().split()),
    }
    rows += [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in [*injected_texts.items(), *edge_case_rows()]
    ]
    return run_pipeline_on_rows(
        spark, rows, benchmark_rows, tmp_path_factory.mktemp("pipeline")
    )


def test_injected_documents_are_dropped_at_expected_stage(stages):
    remaining_ids = {
        name: {n for n in table["doc_id"].to_pylist() if (n or 0) > 1000}
        for name, table in stages.items()
    }
    assert remaining_ids == {
        "language_id": {1002, 1003, 1004, 1005, 1006},
        "line_dedup": {1002, 1004, 1005, 1006},
        "simhash_dedup": {1002, 1004, 1006},
        "decontamination": {1002, 1004},
        "packing": {1002, 1004},
    }


def test_retained_documents_are_consistent_and_packed(stages):
    retained = stages["decontamination"]
    assert retained.num_rows > 160
    assert all(row["n_chars"] == len(row["text"]) for row in retained.to_pylist())
    assert all(
        "\n" not in row["text"] for row in retained.to_pylist() if row["doc_id"] == 1004
    )
    assert set(stages["packing"]["doc_id"].to_pylist()) == set(
        retained["doc_id"].to_pylist()
    )
    assert_other_columns_unchanged(retained)


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    assert not any(
        table.num_rows
        for table in run_pipeline_on_rows(spark, [], [], tmp_path).values()
    )
