"""Tests for tokenization against the reference tokenizer, and for packing against naive best-fit decreasing."""

import os
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    assert_other_columns_unchanged,
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows
from tests.support.tables import create_df, stored_rows
from touchline.llm import tokenizing
from touchline.llm.best_fit import best_fit_decreasing
from touchline.llm.packing import (
    TOKENIZER_FILE,
    assemble_sequences,
    packed_documents,
    build_packing_index,
    place_pieces,
    tokenize_into_pieces,
)

FRAGMENTS = [" ", " ", "  ", "\n", "\t", "\xa0", "\u2003", "\x85", "\x1c", "\x00"]
FRAGMENTS += ["word", "É", "7", "'s", "'", ".", "!?", "語", "\U0001f3c6"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=25).map(
    "".join
)


@cache
def tokenizers(name):
    path = Path(os.environ["TOKENIZER_DIR"], name)
    return Tokenizer.from_file(str(path)), tokenizing.Encoder(
        path.read_text(encoding="utf-8")
    )


def assert_matches_whole_text_encoding(texts, name=TOKENIZER_FILE):
    reference_tokenizer, encoder = tokenizers(name)
    token_ids, offsets = encoder.encode([text.encode() for text in texts])
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        token_ids[start:end].tolist() for start, end in pairwise(offsets)
    ] == expected


@settings(max_examples=600, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_per_word_tokenization_preserves_token_ids(texts):
    assert_matches_whole_text_encoding(texts)


def test_token_ids_match_with_special_tokens_other_tokenizer_and_full_cache(
    monkeypatch,
):
    assert_matches_whole_text_encoding(["a  <|endoftext|> b", ""])
    assert_matches_whole_text_encoding(["Two  Words, twice", ""], "word_bpe_49k.json")
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_CHUNKS", 10)
    for seed in (1, 2):
        assert_matches_whole_text_encoding([random_text(500, seed)])


def reference_bin_loads(lengths, capacity):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        candidate_loads = [load for load in bin_loads if load + length <= capacity]
        if candidate_loads:
            bin_loads.remove(max(candidate_loads))
        bin_loads.append(max(candidate_loads, default=0) + length)
    return sorted(bin_loads)


def get_validated_bin_loads(placements):
    bin_loads = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == bin_loads[sequence_id]
        bin_loads[sequence_id] += length
    assert list(bin_loads) == list(range(len(bin_loads)))
    return sorted(bin_loads.values())


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 12)), st.integers(0, 20))
def test_packing_plan_matches_naive_best_fit_decreasing(counts, extra_capacity):
    capacity = max(counts, default=1) + extra_capacity
    placements = [
        (
            p.first_bin + item // p.per_bin,
            p.first_offset + item % p.per_bin * p.length,
            p.length,
        )
        for p in best_fit_decreasing(counts, capacity)
        for item in range(p.end_item - p.first_item)
    ]
    assert Counter(length for _, _, length in placements) == counts
    assert get_validated_bin_loads(placements) == reference_bin_loads(
        Counter(counts).elements(), capacity
    )


def test_packing_plan_stays_small_for_a_trillion_items():
    counts = {length: 10**12 // (length + 100) for length in range(1, 1025)}
    assert len(list(best_fit_decreasing(counts, 1024))) < 10_000


def expected_pieces(rows):
    for doc_id, text in rows:
        token_ids = tokenizers(TOKENIZER_FILE)[0].encode(
            text or "", add_special_tokens=False
        ).ids + [2]
        offsets = sorted({0, *range(len(token_ids), 0, -1024)})
        for piece, (start, end) in enumerate(pairwise(offsets)):
            yield doc_id, piece, start, end - start, zlib.crc32(
                np.array(token_ids[start:end], "<u4")
            )


def assert_valid_packing(index, rows):
    assert_same_rows([row[:5] for row in index], list(expected_pieces(rows)))
    bin_loads = get_validated_bin_loads(
        (row.sequence_id, row.offset, row.length) for row in index
    )
    assert bin_loads == reference_bin_loads([row.length for row in index], 1024)


def test_packs_stored_documents_without_token_loss(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in stored_rows(sample_dir, "documents")
    ]
    assert_valid_packing(packed_documents(spark, sample_dir).collect(), rows)


def test_packs_edge_cases_ties_and_boundary_lengths_without_token_loss(spark):
    rows = edge_case_rows() + [(size, " a" * size) for size in (1022, 1023, 1024, 2047)]
    rows += [(doc_id, "the same") for doc_id in range(700)]
    assert_valid_packing(
        build_packing_index(
            with_conflicting_columns(documents(spark, rows)).repartition(3)
        ).collect(),
        rows,
    )


def test_sequences_decode_to_original_documents(spark):
    rows = [(doc_id, random_text(doc_id, seed=doc_id)) for doc_id in range(30)]
    pieces_df = tokenize_into_pieces(
        documents(spark, rows).coalesce(1), capacity=32, end_id=50256
    )
    placed_df = place_pieces(with_conflicting_columns(pieces_df), capacity=32)
    assert_other_columns_unchanged(placed_df.toArrow())
    piece_tokens = defaultdict(dict)
    for sequence in assemble_sequences(placed_df).collect():
        for part in sequence.pieces:
            piece_tokens[part.doc_id][part.piece] = np.frombuffer(
                sequence.token_ids, "<u4"
            )[part.offset :][: part.length]
    doc_tokens = {
        doc_id: np.concatenate([parts[n] for n in sorted(parts)]).tolist()
        for doc_id, parts in piece_tokens.items()
    }
    assert {
        doc_id: tokenizers(TOKENIZER_FILE)[0].decode(token_ids)
        for doc_id, token_ids in doc_tokens.items()
    } == dict(rows)


def test_empty_input_returns_no_pieces_and_oversized_piece_raises(spark):
    assert build_packing_index(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="no length from 1 to 8"):
        place_pieces(
            create_df(spark, [(1, 0, 9)], "doc_id long, piece int, length long"),
            capacity=8,
        )
