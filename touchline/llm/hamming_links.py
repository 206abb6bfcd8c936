"""Find links between 64-bit fingerprints within a Hamming radius, using BK-trees.

Bits are assigned round-robin to blocks. Fingerprints within the radius differ in at most ``radius`` blocks, so they
share a *shard*: the fingerprints with equal values for one combination of blocks (Manku et al., "Detecting
Near-Duplicates for Web Crawling", 2007). Shards are hashed into buckets (the ``grove`` column) of a few thousand
fingerprints, and a task builds and probes a bucket's trees. An oversized bucket is split into *parts*, whose trees are
broadcast to the other parts. The search is exact, and no task holds more than two parts at a time.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from touchline.llm.bk_trees import BITS, BKForest, build_forest
from touchline.operators.lookups import join_lookup
from touchline.session import materialize

PART_SIZE = 4096
# A node takes 32 bytes.
MAX_BROADCAST_NODES = 500_000

_SHARD_SIZE = 64
_MAX_MATCHING_BLOCKS = 3
_FOREST_TYPE = pa.struct([(name, pa.list_(pa.int64())) for name in BKForest._fields])


def shard_masks(count: int, radius: int) -> list[int]:
    """Return bit masks such that any two fingerprints within the radius match under at least one.

    A larger fingerprint ``count`` produces wider masks.
    """
    n_matching = 1
    while (
        n_matching < _MAX_MATCHING_BLOCKS
        and count > _SHARD_SIZE << BITS * n_matching // (radius + n_matching)
    ):
        n_matching += 1
    blocks = [
        sum(1 << bit for bit in range(start, BITS, radius + n_matching))
        for start in range(radius + n_matching)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(blocks, n_matching)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _to_numpy_arrays(row: pa.StructScalar) -> list[np.ndarray]:
    return [field.values.to_numpy() for field in row.values()]


def _build_forest_batch(members: pa.Array) -> pa.Array:
    return pa.array(
        [tuple(build_forest(*_to_numpy_arrays(row))) for row in members], _FOREST_TYPE
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's sets in place (union-find). ``roots`` maps each member directly to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots[:] = grandparents


def _probe_partition(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Probe each forest and link matching fingerprints to the root of their connected component.

    This preserves the connectivity of all matching pairs with fewer links than fingerprints.
    """
    for batch in batches:
        for trees, probes in zip(batch["forest"], batch["probes"]):
            forest, (shards, fingerprints) = BKForest(
                *_to_numpy_arrays(trees)
            ), _to_numpy_arrays(probes)
            members, member_indices = np.unique(
                np.append(forest.fingerprints, fingerprints), return_inverse=True
            )
            roots = np.arange(len(members))
            for probe, node in forest.search(shards, fingerprints, radius):
                _union_sets(
                    roots,
                    member_indices[len(forest.fingerprints) + probe],
                    member_indices[node],
                )
            is_linked = members[roots] != members
            yield pa.record_batch(
                {
                    "fingerprint": members[is_linked],
                    "partner": members[roots[is_linked]],
                }
            )


def _build_forests(fingerprints: DataFrame, radius: int, part_size: int) -> DataFrame:
    """Build one ``forest`` per bucket (``grove``) and ``part``. ``parts`` is the number of parts in the bucket."""
    count = fingerprints.count()
    masks = shard_masks(count, radius)
    n_buckets = 2 * count * len(masks) // part_size + 1
    shards = array(
        *(xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks)
    )
    entries = fingerprints.select("fingerprint", explode(shards).alias("shard"))
    entries = entries.withColumn("grove", pmod("shard", lit(n_buckets)))
    oversized = (
        entries.groupBy("grove")
        .agg(ceil(F.count("*") / part_size).alias("parts"))
        .where("parts > 1")
    )
    with_part_counts = join_lookup(
        entries, oversized, "grove", spread_by="fingerprint"
    ).fillna({"parts": 1})
    members = sort_array(collect_list(struct("shard", "fingerprint")))
    return (
        with_part_counts.groupBy(
            "grove", "parts", pmod(xxhash64("fingerprint"), "parts").alias("part")
        )
        .agg(
            struct(
                members["shard"].alias("shards"),
                members["fingerprint"].alias("fingerprints"),
            ).alias("members")
        )
        .select(
            "grove",
            "parts",
            "part",
            arrow_udf(_build_forest_batch, from_arrow_type(_FOREST_TYPE))(
                "members"
            ).alias("forest"),
        )
    )


def _join_across_parts(forests: DataFrame, max_broadcast_nodes: int) -> DataFrame:
    """Join each part's trees to the probes of every later part in the same bucket."""
    trees = forests.where("part < parts - 1").select("grove", "parts", "part", "forest")
    probes = forests.where("part > 0").select(
        "grove", col("part").alias("later"), "probes"
    )
    probes = probes.withColumn("part", explode(sequence(lit(0), col("later") - 1)))
    n_nodes = trees.agg(F.sum(size("forest.shards"))).first()[0]
    if not n_nodes:
        return forests.limit(0)
    if n_nodes <= max_broadcast_nodes:
        return probes.join(broadcast(trees), ["grove", "part"])
    replicated_trees = trees.withColumn(
        "later", explode(sequence(col("part") + 1, col("parts") - 1))
    )
    return probes.join(replicated_trees, ["grove", "part", "later"])


def find_hamming_links(
    fingerprints: DataFrame,
    radius: int,
    part_size: int = PART_SIZE,
    max_broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Return links (``fingerprint``, ``partner``) with the same connected components as all pairs within the radius.

    The ``fingerprint`` values must be distinct and are read several times. Trees of oversized buckets use a broadcast
    join if they have at most ``max_broadcast_nodes`` nodes in total, and a shuffle join otherwise.
    """
    if not 0 <= radius < BITS:
        raise ValueError(f"the radius must be from 0 to {BITS - 1}")
    forests = materialize(_build_forests(fingerprints, radius, part_size))
    forests = forests.withColumn(
        "probes", struct("forest.shards", "forest.fingerprints")
    )
    cross_part_pairs = _join_across_parts(forests, max_broadcast_nodes)
    search_inputs = forests.select("forest", "probes").union(
        cross_part_pairs.select("forest", "probes")
    )
    return search_inputs.mapInArrow(
        partial(_probe_partition, radius), "fingerprint long, partner long"
    )
