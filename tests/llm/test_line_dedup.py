"""Tests for line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
import re
from fractions import Fraction

import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    assert_other_columns_unchanged,
    documents,
    edge_case_rows,
    get_executed_plan,
    with_conflicting_columns,
    words,
)
from tests.support.compare import assert_same_rows
from tests.support.tables import create_df, stored_rows
from touchline.llm.line_dedup import (
    deduplicated_lines,
    with_line_dedup_results,
    drop_duplicate_lines,
)
from touchline.llm.set_similarity import SimilarityJoin
from touchline.session import materialize


def place(row):
    doc_id, text = row
    return (
        doc_id is None,
        doc_id,
        (xxh64_intdigest((text or "").encode(), 42) + 2**63) % 2**64,
    )


def brute_force_line_dedup(rows, threshold=Fraction(4, 5)):
    seen, results = set(), {}
    numerator, denominator = threshold.as_integer_ratio()
    for doc_id, text in sorted(set(rows), key=place):
        lines, removed_lines, n_lines = (text or "").split("\n"), [], 0
        for line_index, line in enumerate(lines):
            if tokens := frozenset(re.findall("[^ \t\r]+", line)):
                if any(
                    len(tokens & other) * (numerator + denominator)
                    >= (len(tokens) + len(other)) * numerator
                    for other in seen
                ):
                    removed_lines.append(line_index)
                seen.add(tokens)
                n_lines += 1
        deduplicated_text = "\n".join(
            line
            for line_index, line in enumerate(lines)
            if line_index not in removed_lines
        )
        results[doc_id, text] = (doc_id, deduplicated_text, n_lines, removed_lines)
    return [results[row] for row in rows]


def generate_near_duplicate_lines(seed):
    """Generate documents by repeatedly mutating lines of varied length, so many line pairs fall near any threshold."""
    rng = random.Random(seed)
    lines = [words(size, size, 300) for size in (1, 2, 4, 5, 9, 10, 20, 45, 150, 400)]
    while len(lines) < 700:
        parent = rng.choice(lines)
        line = rng.sample(parent, len(parent) - rng.randint(0, len(parent) // 5))
        lines.append(
            line + words(rng.randint(0, 1 + len(parent) // 6), len(lines), 300)
        )
    texts = [
        rng.choice([" ", " ", "  ", "\t"]).join(line) + rng.choice(["", "", "\r", "\n"])
        for line in lines
    ]
    return [
        (doc_id, "\n".join(rng.choices(texts, k=6)))
        for doc_id in rng.sample(range(-50, 500), 130)
    ]


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)])
@pytest.mark.parametrize("with_arrow", [False, True])
def test_removed_lines_match_brute_force(spark, threshold, with_arrow):
    rows = generate_near_duplicate_lines(seed=threshold.numerator) + edge_case_rows()
    rows += [(None, rows[0][1]), (rows[1][0], rows[1][1] + "\nmore"), rows[2]]
    rows += [(600, "a\vb c\f\nc\f  a\vb\nb a c")]
    rows += [
        (601, "\n".join(f"{'é' * (n // 2)}\x00{' ' * (n % 2)}" for n in range(50)))
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    result = with_line_dedup_results(
        docs, float(threshold), with_arrow=with_arrow
    ).toArrow()
    assert_same_rows(
        result.select(["doc_id", "text", "n_lines", "removed_lines"]),
        brute_force_line_dedup(rows, threshold),
    )
    assert_other_columns_unchanged(result)


@pytest.mark.parametrize("with_arrow", [False, True])
def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(
    split_spark, monkeypatch, with_arrow
):
    monkeypatch.setattr("touchline.llm.set_similarity.MAX_BROADCAST_IDS", 100)
    pair_counts = []
    original_verify = SimilarityJoin._verified
    monkeypatch.setattr(
        SimilarityJoin,
        "_verified",
        lambda *args: pair_counts.append(args[1].count()) or original_verify(*args),
    )
    template = " ".join(words(30, seed=1))
    rows = [
        (doc_id, f"{template} own{doc_id}\nsame footer")
        for doc_id in range(1000, 10_000)
    ]
    result_df = with_line_dedup_results(
        documents(split_spark, rows), with_arrow=with_arrow
    ).select("doc_id", "removed_lines")
    assert_same_rows(
        result_df, [(doc_id, [] if doc_id == 1000 else [0, 1]) for doc_id, _ in rows]
    )
    assert sum(pair_counts) < 10 * len(rows)


def test_only_documents_that_lose_every_line_are_dropped(spark):
    rows = [
        (1, "a b c d\n\na b c d e"),
        (2, "a b c d e f\n"),
        (3, None),
        (4, "a b c\nd c b a"),
    ]
    assert_same_rows(
        drop_duplicate_lines(documents(spark, rows)),
        [(1, "a b c d\n"), (3, ""), (4, "a b c")],
    )


def test_native_path_shuffles_prefix_tokens_once(spark):
    schema = "id long, size int, bits long, odd_bits long, prefix array<long>"
    sets_df = create_df(spark, [(n, 5, 0, 0, [7, n]) for n in range(3)], schema)
    candidates_df = SimilarityJoin(0.8)._promising_positions(materialize(sets_df))
    assert sorted(candidates_df.collect()) == [(0, 0), (1, 0), (2, 0)]
    assert "ReusedExchange" in get_executed_plan(candidates_df)


@pytest.mark.parametrize("with_arrow", [False, True])
def test_long_lines_are_compared_without_truncation(spark, with_arrow):
    tokens = [f"w{i}" for i in range(50_000)]
    rows = [
        (1, " ".join(tokens)),
        (2, " ".join(tokens[:39_999])),
        (3, " ".join(tokens[10_000:])),
    ]
    result_df = with_line_dedup_results(
        documents(spark, rows), with_arrow=with_arrow
    ).select("doc_id", "removed_lines")
    assert_same_rows(result_df, [(1, []), (2, []), (3, [0])])


@pytest.mark.parametrize("with_arrow", [False, True])
def test_empty_input_returns_no_rows(spark, with_arrow):
    assert (
        with_line_dedup_results(documents(spark, []), with_arrow=with_arrow).collect()
        == []
    )


def test_stored_documents_match_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in stored_rows(sample_dir, "documents")
    ]
    assert_same_rows(
        deduplicated_lines(spark, sample_dir), brute_force_line_dedup(rows)
    )


def test_stored_documents_are_deduplicated_without_python_udfs(
    spark, tmp_path, monkeypatch
):
    docs = documents(spark, [(1, "a b c d"), (2, "a b c d e\nf")])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    plans = []
    original_checkpoint = type(docs).checkpoint
    monkeypatch.setattr(
        type(docs),
        "checkpoint",
        lambda df: plans.append(get_executed_plan(df)) or original_checkpoint(df),
    )
    result_df = deduplicated_lines(spark, str(tmp_path))
    assert_same_rows(result_df, [(1, "a b c d", 1, []), (2, "f", 2, [0])])
    assert plans and not re.search(
        "InArrow|InPandas|EvalPython", "".join([*plans, get_executed_plan(result_df)])
    )
