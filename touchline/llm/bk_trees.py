"""BK-trees over 64-bit fingerprints, one per shard, stored in flat arrays for vectorized search.

A node has at most one child per Hamming distance. By the triangle inequality, a query at distance ``d`` from a node
can only have neighbours in the subtrees under edges ``d - radius`` to ``d + radius`` (Burkhard and Keller, 1973).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from touchline.llm.batches import concat_ranges

BITS = 64

_EDGES_PER_NODE = BITS + 1
_PROBE_BATCH_SIZE = 512


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


class BKForest(NamedTuple):
    """One BK-tree per shard. Nodes are sorted by shard, and a shard's first node is its root.

    ``edges`` is sorted and holds ``parent * 65 + distance`` for the node at the same index in ``children``.
    """

    shards: np.ndarray
    fingerprints: np.ndarray
    edges: np.ndarray
    children: np.ndarray

    def search(
        self, shards: np.ndarray, fingerprints: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (probe indices, node indices) for matches within ``radius`` in the tree of each probe's shard."""
        roots = np.searchsorted(self.shards, shards)
        probes_with_tree = np.flatnonzero(
            self.shards.take(roots, mode="clip") == shards
        )
        for batch_start in range(0, len(probes_with_tree), _PROBE_BATCH_SIZE):
            probes = probes_with_tree[batch_start : batch_start + _PROBE_BATCH_SIZE]
            nodes = roots[probes]
            while len(probes):
                distances = _hamming_distance(
                    fingerprints[probes], self.fingerprints[nodes]
                )
                yield probes[distances <= radius], nodes[distances <= radius]
                min_distance = np.maximum(distances - radius, 0)
                max_distance = np.minimum(distances + radius, BITS)
                starts, ends = np.searchsorted(
                    self.edges,
                    nodes * _EDGES_PER_NODE + [min_distance, max_distance + 1],
                )
                probes = np.repeat(probes, ends - starts)
                nodes = self.children[concat_ranges(starts, ends - starts)]


def build_forest(shards: np.ndarray, fingerprints: np.ndarray) -> BKForest:
    """Build the trees level by level from fingerprints sorted by shard.

    The first node to reach an unused edge becomes the child on that edge.
    """
    roots = np.searchsorted(shards, shards)
    pending = np.flatnonzero(roots != np.arange(len(shards)))
    parents = roots[pending]
    edge_keys = np.full(len(shards), -1)
    while len(pending):
        edge_keys[pending] = parents * _EDGES_PER_NODE + _hamming_distance(
            fingerprints[pending], fingerprints[parents]
        )
        _, first_indices, inverse = np.unique(
            edge_keys[pending], return_index=True, return_inverse=True
        )
        edge_children = pending[first_indices][inverse]
        pending, parents = (
            pending[edge_children != pending],
            edge_children[edge_children != pending],
        )
    children = np.argsort(edge_keys)[np.count_nonzero(edge_keys < 0) :]
    return BKForest(shards, fingerprints, edge_keys[children], children)
