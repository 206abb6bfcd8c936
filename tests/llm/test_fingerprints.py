"""Tests for threshold-scaled sketches against exact shingle sets."""

import re
from functools import reduce

import pytest
from pyspark.sql.functions import length
from xxhash import xxh64_intdigest

from tests.llm.support import (
    assert_other_columns_unchanged,
    documents,
    edge_case_rows,
    get_executed_plan,
    random_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows
from tests.support.tables import create_df
from touchline.llm.fingerprints import (
    sketch_to_hex,
    containment,
    merge_sketches,
    resemblance,
    compute_sketch,
    with_fingerprint,
)


def reference_shingle_hashes(text):
    words = (text or "").lower().encode().split()
    shingles = [
        words[start : start + 5] for start in range(max(len(words) - 4, 1)) if words
    ]
    return {
        reduce(lambda seed, word: xxh64_intdigest(word, seed), shingle, 42) >> 1
        for shingle in shingles
    }


def reference_sketch(hashes, scale=8):
    return (
        sorted(value for value in hashes if value < 2**63 // scale)
        or sorted(hashes)[:1]
    )


def sketch_pairs(spark, pairs):
    return create_df(spark, pairs, "a string, b string").select(
        compute_sketch("a").alias("a"), compute_sketch("b").alias("b")
    )


def test_sketch_matches_lowest_shingle_hashes_of_full_text(spark):
    rows = edge_case_rows() + [
        (size, random_text(size, seed=size).upper()) for size in range(12)
    ]
    fingerprinted_df = with_fingerprint(
        with_conflicting_columns(documents(spark, rows))
    )
    result = fingerprinted_df.toArrow()
    assert_same_rows(
        result.select(["doc_id", "fingerprint"]),
        [(i, reference_sketch(reference_shingle_hashes(text))) for i, text in rows],
    )
    assert_other_columns_unchanged(result, "fingerprint")
    assert not re.search("Python|Exchange", get_executed_plan(fingerprinted_df))
    assert with_fingerprint(documents(spark, [])).collect() == []


def test_estimates_containment_for_very_different_text_lengths(spark):
    book = random_text(40_000, seed=1)
    chapter = random_text(800, seed=1)
    other = random_text(800, seed=2)
    pairs_df = sketch_pairs(
        spark,
        [(chapter, book), (f"{chapter} {other}", book), (other, book), (book, chapter)],
    )
    result = pairs_df.select(containment("a", "b"), resemblance("a", "b")).collect()
    assert [row[0] for row in result] == [
        1,
        pytest.approx(0.5, abs=0.1),
        0,
        pytest.approx(0.02, abs=0.01),
    ]
    assert result[0][1] == pytest.approx(0.02, abs=0.01)


def test_similarity_is_defined_for_empty_and_short_texts(spark):
    pairs_df = sketch_pairs(
        spark, [(None, " "), ("", "a"), ("a", ""), ("a", "A"), ("a", "b")]
    )
    result = pairs_df.select(
        containment("a", "b"), resemblance("a", "b"), length(sketch_to_hex("a"))
    ).collect()
    assert result == [(1, 1, 0), (0, 0, 0), (0, 0, 16), (1, 1, 16), (0, 0, 16)]


def test_merge_matches_union_sketch_at_same_or_coarser_scale(spark):
    pairs = [
        (random_text(left, seed=left), random_text(right, seed=9))
        for left in (0, 1, 2, 600)
        for right in (0, 3, 900)
    ]
    merged_df = sketch_pairs(spark, pairs).select(
        merge_sketches("a", "b"), merge_sketches("a", "b", scale=64)
    )
    unions = [
        reference_shingle_hashes(left) | reference_shingle_hashes(right)
        for left, right in pairs
    ]
    assert_same_rows(
        merged_df,
        [(reference_sketch(hashes), reference_sketch(hashes, 64)) for hashes in unions],
    )
