"""Test SimHash grouping and BK-trees against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    assert_other_columns_unchanged,
    documents,
    edge_case_rows,
    with_conflicting_columns,
    words,
)
from tests.support.compare import assert_same_rows
from tests.support.tables import create_df
from touchline.llm.bk_trees import build_forest
from touchline.llm.hamming_links import find_hamming_links, shard_masks
from touchline.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    assign_simhash_groups,
)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def fingerprint(text):
    tokens = (text or "").encode().lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(tokens[start : start + 3]), 42)
        for start in range(max(len(tokens) - 2, 1))
        if tokens
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return components


def group_by_hamming_distance(fingerprints, radius):
    return reference_connected_components(
        fingerprints,
        (
            pair
            for pair in combinations(set(fingerprints), 2)
            if hamming_distance(*pair) <= radius
        ),
    )


def generate_clustered_fingerprints(count, seed):
    """Generate chains and clusters of signed fingerprints, with distances both within and beyond the radius."""
    rng = random.Random(seed)
    fingerprints = [0, *(rng.getrandbits(64) for _ in range(5))]
    while len(fingerprints) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    return np.unique(np.array(fingerprints, np.uint64).view(np.int64))


@pytest.mark.parametrize("radius", [0, 3, 9])
def test_bk_tree_search_matches_brute_force_within_shard(radius):
    fingerprints = generate_clustered_fingerprints(300, radius)
    shards = np.arange(len(fingerprints)) // 100 * 2
    probe_shards = np.random.default_rng(0).integers(-1, 6, len(fingerprints))
    matches = build_forest(shards, fingerprints).search(
        probe_shards, fingerprints, radius
    )
    actual = sorted(
        pair
        for probes, nodes in matches
        for pair in zip(probes.tolist(), nodes.tolist())
    )
    same_shard_pairs = np.argwhere(probe_shards[:, None] == shards).tolist()
    assert actual == [
        (a, b)
        for a, b in same_shard_pairs
        if hamming_distance(int(fingerprints[a]), int(fingerprints[b])) <= radius
    ]


@pytest.mark.parametrize(("count", "tables"), [(10**5, 4), (10**9, 10), (10**11, 20)])
def test_fingerprints_within_radius_always_share_a_shard(count, tables):
    masks = shard_masks(count, radius=3)
    assert len(masks) == tables
    for flipped_bits in combinations(range(64), 3):
        assert any(mask & sum(1 << bit for bit in flipped_bits) == 0 for mask in masks)


@pytest.mark.parametrize(
    "limits", [{}, {"part_size": 16}, {"part_size": 16, "max_broadcast_nodes": 0}]
)
def test_link_components_match_brute_force_across_partition_and_broadcast_limits(
    spark, limits
):
    fingerprints = generate_clustered_fingerprints(500, seed=1).tolist()
    links = find_hamming_links(
        create_df(spark, zip(fingerprints), "fingerprint long"), 3, **limits
    ).collect()
    assert reference_connected_components(
        fingerprints, links
    ) == group_by_hamming_distance(fingerprints, 3)


@pytest.fixture(scope="module")
def corpus():
    """Return duplicates, a chain of incrementally edited documents, short texts and edge cases."""
    edited_words = words(300, seed=1)
    rows = [(doc_id, "The  same\nTEXT É") for doc_id in range(500, 700)]
    for doc_id in random.Random(1).sample(range(60), 60):
        edited_words[5 * doc_id] = "edit"
        rows.append((doc_id, " ".join(edited_words)))
    return rows + [
        (400, "the same text É"),
        (401, "the same text é"),
        (402, "one"),
        (403, "two words"),
        *edge_case_rows(),
    ]


def expected_groups(rows):
    fingerprints = [fingerprint(text) for _, text in rows]
    components = group_by_hamming_distance(fingerprints, 3)
    assert max(map(len, components.values())) > 3
    for (doc_id, _), value in zip(rows, fingerprints):
        member_ids = [
            other_id
            for (other_id, _), other in zip(rows, fingerprints)
            if other in components[value] and other_id is not None
        ]
        yield doc_id, f"{value:016x}", min(member_ids, default=None), min(
            components[value]
        )


def test_groups_match_brute_force_connected_components(split_spark, corpus, tmp_path):
    documents(split_spark, corpus).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        near_duplicate_groups(split_spark, str(tmp_path)),
        [row[:3] for row in expected_groups(corpus)],
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark, corpus):
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(documents(spark, corpus))
    ).toArrow()
    assert_same_rows(
        deduplicated.select(["doc_id"]),
        [group_key[:1] for group_key in {row[2:] for row in expected_groups(corpus)}],
    )
    assert all(
        (row["doc_id"], row["text"]) in corpus for row in deduplicated.to_pylist()
    )
    assert_other_columns_unchanged(deduplicated)


def test_empty_input_returns_no_groups(spark):
    assert assign_simhash_groups(documents(spark, [])).collect() == []
