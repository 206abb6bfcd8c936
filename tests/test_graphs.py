"""Tests for iterative jobs against single-machine reference implementations."""

import random
from collections import defaultdict

import pytest

from tests.support.compare import assert_same_rows
from tests.support.tables import create_df, stored_rows
from touchline.operators.components import connected_components
from touchline.reports.audiences import campaign_match_cover


def test_connected_components_on_path_star_and_random_graphs(split_spark):
    rng = random.Random(3)
    nodes = [f"n{number}" for number in rng.sample(range(10_000), 500)]
    edges = list(zip(nodes[:199], nodes[1:200])) + [
        (nodes[200], leaf) for leaf in nodes[201:350]
    ]
    edges += [tuple(rng.sample(nodes[350:], 2)) for _ in range(90)]

    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    actual_df = connected_components(
        create_df(split_spark, edges + edges[:5], "one string, other string")
    )
    assert_same_rows(
        actual_df, [(node, min(component)) for node, component in components.items()]
    )


@pytest.mark.parametrize("data", ["rough_dir", "medium_dir"])
def test_campaign_match_cover_equals_greedy_max_coverage(split_spark, request, data):
    data_dir = request.getfixturevalue(data)
    audiences = defaultdict(set)
    for row in stored_rows(data_dir, "bets"):
        if None not in row.values() and row["status"] == "OPEN":
            audiences[row["event_id"]].add(row["player_id"])

    expected, covered = [], set()
    for rank in range(1, 11):
        best_match = min(
            audiences,
            key=lambda match: (-len(audiences[match] - covered), match.encode()),
        )
        if new_players := audiences[best_match] - covered:
            covered |= new_players
            expected.append(
                (
                    rank,
                    best_match,
                    len(audiences[best_match]),
                    len(new_players),
                    len(covered),
                )
            )
    assert_same_rows(campaign_match_cover(split_spark, data_dir), expected)
