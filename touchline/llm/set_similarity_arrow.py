"""The set-similarity join with its per-token steps vectorized in NumPy to reduce CPU time.

Spark interprets lambdas over array elements one expression node at a time, and shuffles each prefix token as a
separate row. This implementation counts, sorts and filters tokens as whole arrays. The algorithm, verification and
results are the same as in ``SimilarityJoin``.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import size, xxhash64
from xxhash import xxh3_64_intdigest

from touchline.llm.batches import (
    to_binary_array,
    concat_ranges,
    find_true_runs,
    iter_slices,
    to_utf8,
)
from touchline.llm.set_similarity import (
    BITMAP_BITS,
    BUCKET_BITS,
    BUCKETS,
    FIRST_COMMON_KEY,
    LEVEL_SHIFT,
    LEVELS_PER_DOUBLING,
    MAX_LEVEL,
    ONE_BITMAP_SIZE,
    SEPARATORS,
    SimilarityJoin,
)
from touchline.session import get_shuffle_partitions

ENTRIES_PER_PART = 250_000

_KEY_BITS = LEVEL_SHIFT + MAX_LEVEL.bit_length()
_WORD_BYTE_MASK = bytes(byte not in SEPARATORS.encode() for byte in range(256))
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHORT_WORD_BYTES = 32
_ENTRY_DTYPE = np.dtype(
    [
        *((name, "i8") for name in ("key", "id", "bits", "odd_bits")),
        ("size", "i4"),
        ("position", "i4"),
    ]
)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    for shift in (32, 29):
        values *= _HASH_MULTIPLIER
        values ^= values >> shift
    return values


def _hash_words(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word and the word count of each line.

    Hashing is vectorized across words, eight bytes at a time. Only the rare long words are hashed individually.
    """
    data = b" ".join([*lines.to_numpy(zero_copy_only=False), b" " * 7])
    starts, ends = find_true_runs(np.frombuffer(data.translate(_WORD_BYTE_MASK), bool))
    byte_windows = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    sizes = ends - starts
    excess_bits = (8 * np.maximum(8 - sizes, 0)).view(np.uint64)
    hashes = _mix_bits(
        _mix_bits(byte_windows[starts] << excess_bits) + sizes.view(np.uint64)
    )
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        hashes[pending] = _mix_bits(
            hashes[pending]
            ^ byte_windows[np.minimum(starts[pending] + offset, ends[pending] - 8)]
        )
        pending = pending[sizes[pending] > offset + 8]
    hashes[pending] = np.fromiter(
        (xxh3_64_intdigest(data[starts[i] : ends[i]]) for i in pending), np.uint64
    )
    line_ends = np.cumsum(pc.binary_length(lines).to_numpy() + 1)
    return hashes, np.diff(np.searchsorted(starts, line_ends), prepend=0)


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for lines in (
        batch[0][rows] for batch in batches for rows in iter_slices(batch[0])
    ):
        np.add.at(counts, _hash_words(lines)[0].view(np.int64) & BUCKETS - 1, 1)
    yield pa.record_batch(
        {"bucket": np.flatnonzero(counts), "words": counts[counts > 0]}
    )


def _compute_frequency_levels(lines: DataFrame) -> np.ndarray:
    # Each task emits a partial count for most buckets, so cap the task count at the default parallelism.
    texts = lines.select(to_utf8("line")).coalesce(
        lines.sparkSession.sparkContext.defaultParallelism
    )
    partial_counts = texts.mapInArrow(_count_buckets, "bucket long, words long")
    buckets, word_counts = partial_counts.groupBy("bucket").sum("words").toArrow()
    counts = 1 + np.bincount(buckets.to_numpy(), word_counts.to_numpy(), BUCKETS)
    return np.minimum(np.log2(counts) * LEVELS_PER_DOUBLING, MAX_LEVEL).astype(np.uint8)


def _popcount(bits: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bits.view(np.uint64))


def _compute_signatures(
    above: int, below: int, levels: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for lines in (
        batch[rows]
        for batch in batches
        for rows in iter_slices(batch[0], max_rows=1 << 64 - _KEY_BITS)
    ):
        hashes, word_counts = _hash_words(lines["line"])
        # Put the line index in the high bits of each key so that one sort orders the tokens of all lines.
        line_bits = np.arange(len(lines), dtype=np.uint64) << _KEY_BITS
        level_bits = (
            levels[hashes.view(np.int64) & BUCKETS - 1].astype(np.uint64) << LEVEL_SHIFT
        )
        keys = np.sort(
            np.repeat(line_bits, word_counts) | level_bits | hashes >> BUCKET_BITS
        )
        keys = keys[np.append(True, keys[1:] != keys[:-1])]
        starts = np.searchsorted(keys, line_bits)
        keys, sizes = keys.view(np.int64) & (1 << _KEY_BITS) - 1, np.diff(
            starts, append=len(keys)
        )

        bit_masks = 1 << (keys & BITMAP_BITS - 1)
        prefix_lengths = sizes * (below - above) // below + 1
        signature = {
            "place": lines["place"],
            "digest": lines["digest"],
            "size": sizes.astype(np.int32),
            "bits": np.bitwise_xor.reduceat(bit_masks, starts),
            "odd_bits": np.bitwise_xor.reduceat(
                bit_masks * (keys & BITMAP_BITS > 0), starts
            )
            * (sizes > ONE_BITMAP_SIZE),
            "prefix": pa.ListArray.from_arrays(
                np.append(0, prefix_lengths.cumsum()),
                keys[concat_ranges(starts, prefix_lengths)],
            ),
        }
        yield pa.record_batch(signature)


def _pack_prefix_entries(
    parts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_indices = batch["prefix"].value_parent_indices().to_numpy()
        prefix_lengths = batch["prefix"].value_lengths().to_numpy()
        entries = np.empty(len(row_indices), _ENTRY_DTYPE)
        for name in ("id", "bits", "odd_bits", "size"):
            entries[name] = batch[name].to_numpy()[row_indices]
        keys = batch["prefix"].flatten().to_numpy()
        entries["key"] = np.where(keys < FIRST_COMMON_KEY, keys, ~entries["id"])
        entries["position"] = concat_ranges(
            np.zeros_like(prefix_lengths), prefix_lengths
        )
        entries = entries.take(np.argsort(entries["key"] % parts))
        partition_ids, counts = np.unique(entries["key"] % parts, return_counts=True)
        packed_entries = to_binary_array(
            entries.tobytes(), np.append(0, counts.cumsum()) * _ENTRY_DTYPE.itemsize
        )
        yield pa.record_batch({"part": partition_ids, "entries": packed_entries})


def _find_candidate_pairs(above: int, below: int, packed_entries: pa.Table) -> pa.Table:
    """Return the ``id`` and ``position`` of entries that have a candidate match or a common token.

    Once sorted by token and size, an entry can only match the next few, so each offset is one vectorized comparison.
    """
    entries = np.frombuffer(
        b"".join(packed_entries["entries"].to_pylist()), _ENTRY_DTYPE
    )
    sort_keys = (
        np.unique(entries["key"], return_inverse=True)[1] << 32 | entries["size"]
    )
    order = np.argsort(sort_keys)
    keys, ids, bits, odd_bits, sizes, positions = (
        entries[name][order].astype(np.int64) for name in _ENTRY_DTYPE.names
    )
    sort_keys = sort_keys[order]
    overlap_factor = above + below
    max_sizes = np.minimum(
        sizes * below // above, (sizes - positions) * overlap_factor // above - sizes
    )
    ends = np.searchsorted(sort_keys, sort_keys - sizes + max_sizes, side="right")

    is_candidate = keys < 0
    active = np.flatnonzero(keys >= 0)
    offset = 1
    while len(active := active[active + offset < ends[active]]):
        smaller = active[sizes[active] <= max_sizes[active + offset]]
        larger, offset = smaller + offset, offset + 1
        odd_bits_xor = (odd_bits[smaller] ^ odd_bits[larger]) * (
            sizes[smaller] > ONE_BITMAP_SIZE
        )
        total_sizes = sizes[smaller] + sizes[larger]
        passes_filter = (
            total_sizes
            - _popcount(odd_bits_xor)
            - _popcount(bits[smaller] ^ bits[larger] ^ odd_bits_xor)
        ) // 2 * overlap_factor >= total_sizes * above
        is_candidate[smaller[passes_filter]] = is_candidate[larger[passes_filter]] = (
            True
        )
    return pa.table(
        {"id": ids[is_candidate], "position": positions[is_candidate].astype(np.int32)}
    )


class ArrowSimilarityJoin(SimilarityJoin):
    """A ``SimilarityJoin`` that runs the per-token steps in Python on the executors."""

    def _signatures(self, lines: DataFrame) -> DataFrame:
        hashed_lines = lines.select(
            to_utf8("line").alias("line"), "place", xxhash64("line").alias("digest")
        )
        schema = f"{hashed_lines.drop('line').schema.toDDL()}, size int, bits long, odd_bits long, prefix array<long>"
        return hashed_lines.mapInArrow(
            partial(
                _compute_signatures,
                self.above,
                self.below,
                _compute_frequency_levels(lines),
            ),
            schema,
        )

    def _promising_positions(self, sets: DataFrame) -> DataFrame:
        """Find candidate entries, shuffling them by token in binary blocks. Common-token entries skip the filters."""
        num_entries = sets.agg(F.sum(size("prefix"))).first()[0] or 0
        parts = max(
            get_shuffle_partitions(sets.sparkSession), num_entries // ENTRIES_PER_PART
        )
        packed_entries = sets.mapInArrow(
            partial(_pack_prefix_entries, parts), "part long, entries binary"
        )
        above, below = self.above, self.below
        return packed_entries.groupBy("part").applyInArrow(
            lambda table: _find_candidate_pairs(above, below, table),
            "id long, position int",
        )
