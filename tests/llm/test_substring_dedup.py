"""Test substring deduplication against a brute-force comparison of all sliding windows."""

import random
from itertools import product

import duckdb
import pyarrow as pa
import pytest

from tests.llm.support import (
    assert_other_columns_unchanged,
    documents,
    edge_case_rows,
    get_executed_plan,
    with_conflicting_columns,
    words,
)
from tests.support.compare import assert_same_rows
from touchline.llm.substring_dedup import (
    DIFFERENCE_COVERS,
    REPEATED_PASSAGES_SQL,
    remove_repeated_passages,
    repeated_passages,
)


def brute_force_substring_dedup(rows, width):
    tokenised_docs = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, tokens in sorted(row for row in tokenised_docs if row[0] is not None):
        for start in range(len(tokens) - width + 1):
            first_doc_by_window.setdefault(tuple(tokens[start : start + width]), doc_id)
    for doc_id, tokens in tokenised_docs:
        starts = range(len(tokens) - width + 1) if doc_id is not None else []
        duplicate_starts = [
            start
            for start in starts
            if first_doc_by_window[tuple(tokens[start : start + width])] < doc_id
        ]
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        yield doc_id, len(tokens), len(removed_indices), [
            word for index, word in enumerate(tokens) if index not in removed_indices
        ]


def assert_equals_brute_force(result, rows, width):
    actual = [
        (r["doc_id"], r["n_words"], r["n_removed"], r["text"].encode().split())
        for r in result.to_pylist()
    ]
    assert_same_rows(actual, list(brute_force_substring_dedup(rows, width)))


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    assert {
        (a - b) % period for a, b in product(DIFFERENCE_COVERS[period], repeat=2)
    } == set(range(period))


def test_removes_window_length_passages_but_not_shorter_ones_at_every_alignment(spark):
    rows = []
    for case, (offset, other_offset, passage_length) in enumerate(
        product(range(31), range(31), (49, 50))
    ):
        for doc_id, prefix_length in ((2 * case, offset), (2 * case + 1, other_offset)):
            rows.append(
                (
                    doc_id,
                    " ".join(
                        [f"d{doc_id}"] * prefix_length
                        + words(passage_length, case)
                        + [f"d{doc_id}"] * (case % 3)
                    ),
                )
            )
    result = remove_repeated_passages(documents(spark, rows)).toArrow()
    assert sum(result["n_removed"].to_pylist()) == 31 * 31 * 50
    assert_equals_brute_force(result, rows, 50)


@pytest.mark.parametrize("width", [1, 12, 50])
def test_overlapping_passages_duplicates_and_edge_cases_match_brute_force(spark, width):
    rng = random.Random(width)
    source = words(400, seed=0, vocabulary=40)
    rows = edge_case_rows() + [
        (None, " ".join(source)),
        (-5, "echo " * 200),
        (70, "echo " * 60),
    ]
    rows += [(doc_id, " ".join(words(55, seed=1))) for doc_id in range(100, 400)]
    for doc_id in [*range(40), 0, 7]:
        passages = [
            source[start : start + rng.randrange(90)]
            for start in rng.choices(range(400), k=3)
        ]
        rows.append(
            (
                doc_id,
                "".join(
                    word + rng.choice([" ", "\n", " \t\v"])
                    for passage in passages
                    for word in passage
                ),
            )
        )
    result = remove_repeated_passages(
        with_conflicting_columns(documents(spark, rows)), width
    ).toArrow()
    assert_equals_brute_force(result, rows, width)
    assert_other_columns_unchanged(result, "n_words")


def test_preserves_whitespace_around_removed_passage(spark):
    cleaned_df = remove_repeated_passages(
        documents(spark, [(1, "b c\xa0x d"), (2, " é\n\nb  c\xa0x\td e\n")]), 3
    )
    assert cleaned_df.filter("doc_id = 2").first()[1:] == (" é\n\ne\n", 5, 3, [(1, 4)])


def test_document_text_is_shuffled_only_once(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    report_df = repeated_passages(session, sample_dir)
    report_df.collect()
    # The other three exchanges shuffle the anchors with their owners, the windows, and the windows with their owners.
    assert (
        get_executed_plan(report_df).partition("Initial Plan")[0].count("- Exchange ")
        == 4
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_report_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = pa.table(connection.sql(REPEATED_PASSAGES_SQL))
    assert any(expected["n_removed"].to_pylist())
    assert_same_rows(repeated_passages(spark, sample_dir), expected)
