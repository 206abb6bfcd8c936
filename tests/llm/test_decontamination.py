"""Tests for benchmark decontamination against a brute-force sliding-window search."""

import hashlib
import random
import re
import string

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
from tests.support.tables import create_df
from touchline.llm.decontamination import (
    BENCHMARK_CONTAMINATION_SQL,
    benchmark_contamination,
    drop_contaminated,
    find_benchmark_passages,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def benchmark(spark, rows):
    return create_df(spark, rows, "item_id long, text string")


def normalise_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(ASCII_LOWERCASE_TABLE),
    )


def brute_force_contamination(text, items):
    doc_words = normalise_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = normalise_words(item_text)
        width = min(10, len(item_words))
        for window in (
            item_words[start : start + width]
            for start in range(len(item_words) - width + 1)
            if width
        ):
            for pos in (
                pos
                for pos in range(len(doc_words))
                if doc_words[pos : pos + width] == window
            ):
                matched_positions.update(range(pos, pos + width))
                matched_ids.add(item_id)
    return (
        len(doc_words),
        len(matched_positions),
        sorted(map(str, matched_ids - {None})),
    )


@pytest.mark.parametrize("max_window_bytes", [10**6, 400])
def test_matches_brute_force_with_single_or_multiple_automata(spark, max_window_bytes):
    rng = random.Random(1)
    items = [
        (item_id, " ".join(words(size, item_id, 6)))
        for item_id, size in {2: 25, 9: 10, 10: 9, 11: 3}.items()
    ]
    items += [
        (100, items[0][1]),
        (9, "second part"),
        (None, "no id"),
        (3, None),
        (4, "?!"),
        items[1],
    ]
    rows = edge_case_rows()
    for doc_id in range(60):
        passages = [
            (text or "").split()[rng.randrange(3) :] for _, text in rng.sample(items, 2)
        ]
        doc_words = (
            words(rng.randrange(30), doc_id + 50, 6)
            + passages[0]
            + words(rng.randrange(2), doc_id, 6)
            + passages[1]
        )
        rows.append(
            (
                doc_id,
                "".join(
                    rng.choice([word, word.upper()]) + rng.choice(" _\n,")
                    for word in doc_words
                ),
            )
        )

    docs = with_conflicting_columns(documents(spark, rows))
    result = find_benchmark_passages(
        docs, benchmark(spark, items), max_window_bytes=max_window_bytes
    ).toArrow()
    expected = [
        (doc_id, *brute_force_contamination(text, items)) for doc_id, text in rows
    ]
    assert any(row[3][:2] == ["100", "2"] for row in expected)
    assert_same_rows(
        result.select(["doc_id", "n_words", "n_hit", "item_ids"]), expected
    )
    assert_other_columns_unchanged(result, "spans", "n_words")


def test_spans_index_original_text_and_respect_word_boundaries(spark):
    text = "Ünï \U0001f3c6: the  RED,\nfox! Bored fox; red foxes. É red-fox"
    result_df = find_benchmark_passages(
        documents(spark, [(1, text)]), benchmark(spark, [(1, "Red fox?"), (2, "é red")])
    )
    (row,) = result_df.collect()
    assert [text[span.start : span.end] for span in row.spans] == [
        "RED,\nfox",
        "red-fox",
    ]
    assert row.item_ids == ["1"]
    assert "Exchange" not in get_executed_plan(result_df)


def test_only_contaminated_rows_are_dropped(spark):
    docs = documents(
        spark, [(1, "a red fox"), (2, "a red hen"), (3, None), (1, "a red fox")]
    )
    assert_same_rows(
        drop_contaminated(docs, benchmark(spark, [(1, "red fox")])),
        [(2, "a red hen"), (3, None)],
    )


def test_empty_inputs_return_no_matches(spark):
    assert (
        find_benchmark_passages(
            documents(spark, []), benchmark(spark, [(1, "x")])
        ).collect()
        == []
    )
    assert find_benchmark_passages(
        documents(spark, [(1, "x")]), benchmark(spark, [])
    ).first()[2:] == (1, 0, [], [])


def test_report_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = pa.table(connection.sql(BENCHMARK_CONTAMINATION_SQL))
    assert set(expected["contaminated"].to_pylist()) == {False, True}
    assert hashlib.sha256().hexdigest() in expected["items_sha256"].to_pylist()
    assert_same_rows(benchmark_contamination(spark, sample_dir), expected)
