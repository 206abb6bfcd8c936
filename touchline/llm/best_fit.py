"""Best-fit decreasing bin packing, computed from a histogram of item lengths.

A segment tree over the remaining capacities finds the best-fitting open bin in logarithmic time (Ding et al., "Fewer
Truncations Improve Language Modeling", 2024). Items of equal length are interchangeable, as are bins with equal free
space, so one search places a whole run of them. The result matches placing the items one by one, while time and
memory depend only on the capacity.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """Bin assignment for equal-length items with indices from ``first_item`` to ``end_item`` (exclusive).

    They fill consecutive bins from ``first_bin``, with ``per_bin`` items in each, starting at ``first_offset``.
    """

    length: int
    first_item: int
    end_item: int
    first_bin: int
    per_bin: int
    first_offset: int


class CapacityTree:
    """A max segment tree whose leaf ``r`` holds ``r`` if some bin has exactly that much free space."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._leaves)

    def mark(self, free_space: int, exists: bool) -> None:
        """Record whether any bin has exactly this much free space."""
        node = self._leaves + free_space
        self._most[node] = free_space if exists else 0
        while node := node // 2:
            self._most[node] = max(self._most[2 * node], self._most[2 * node + 1])

    def tightest(self, length: int) -> int | None:
        """Return the smallest free space that fits ``length``, or None if there is none."""
        if self._most[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < length)
        return self._most[node]


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Place ``counts[length]`` items of each length, longest first, into bins numbered from 0."""
    tree = CapacityTree(capacity)
    bins_by_free_space = defaultdict(list)
    num_bins = 0

    def register_bins(bins: range, free_space: int) -> None:
        if bins:
            bins_by_free_space[free_space].append(bins)
        tree.mark(free_space, bool(bins_by_free_space[free_space]))

    for length in sorted(counts, reverse=True):
        placed = 0
        while remaining := counts[length] - placed:
            if (free_space := tree.tightest(length)) is None:
                free_space, bins_needed = capacity, -(
                    -remaining // (capacity // length)
                )
                bins, num_bins = (
                    range(num_bins, num_bins + bins_needed),
                    num_bins + bins_needed,
                )
            else:
                bins = bins_by_free_space[free_space].pop()
            # Once a bin receives an item, it remains the best fit until no more items of this length fit.
            per_bin = min(free_space // length, remaining)
            bins_used = min(len(bins), remaining // per_bin)
            yield Placement(
                length,
                placed,
                placed + bins_used * per_bin,
                bins.start,
                per_bin,
                capacity - free_space,
            )
            placed += bins_used * per_bin
            register_bins(bins[:bins_used], free_space - per_bin * length)
            register_bins(bins[bins_used:], free_space)
