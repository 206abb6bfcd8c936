"""An exact set-similarity self-join on the words of each line, using only built-in Spark functions.

Tokens are sorted by ascending frequency. Two similar sets must share a token within short *prefixes* of that order,
so only prefix tokens are joined, and length and positional filters prune pairs inside the join (Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection", 2008). A parity bitmap of each set prunes further (Sandes
et al., "Bitmap Filter", 2017). The filters have no false negatives, and the Jaccard similarity of every remaining
pair is verified.

Each set needs only one earlier match, which avoids all-pairs comparisons in large groups. The earliest set for each
token, size and position is a *representative*. A set is first compared with the representatives most likely to match,
and with all of its candidates only if that fails.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    expr,
    floor,
    inline,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from touchline.operators.key_ranges import compute_key_ranges
from touchline.operators.records import with_column_evaluated_once, earliest_by_key
from touchline.session import compacted, materialize, overridden

SEPARATORS = " \t\r"
# Tokens are counted in a fixed number of hash buckets. Collisions distort the order, which only affects performance.
BUCKET_BITS = 19
BUCKETS = 1 << BUCKET_BITS
# A token's sort key is its frequency *level* (the log of its bucket's count) followed by the remaining hash bits.
LEVELS_PER_DOUBLING = 3
MAX_LEVEL = 127
LEVEL_SHIFT = 64 - BUCKET_BITS
FIRST_COMMON_KEY = 13 * LEVELS_PER_DOUBLING << LEVEL_SHIFT
BITMAP_BITS = 64
# Larger sets get a second bitmap for half of their tokens, since a single bitmap is not selective enough.
ONE_BITMAP_SIZE = 24
MAX_BROADCAST_IDS = 500_000

# Counting is memory-bound, and a vectorized hash map sized for all buckets minimizes memory access.
_COMPACT_AGGREGATION_CONF = {
    "spark.sql.codegen.aggregate.map.vectorized.enable": "true",
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": str(BUCKET_BITS),
}
_ODD_BITS_XOR = (
    f"IF(least(size, other_size) > {ONE_BITMAP_SIZE}, odd_bits ^ other_odd_bits, 0)"
)
_DIFFERING_BITS = (
    f"bit_count({_ODD_BITS_XOR}) + bit_count(bits ^ other_bits ^ {_ODD_BITS_XOR})"
)


def _split_words() -> Column:
    """Split ``line`` into words. Most lines only need splitting on spaces, several times faster than a regex."""
    is_space_delimited = ~col("line").contains("\t") & ~col("line").contains("\r")
    return when(is_space_delimited, split("line", " ")).otherwise(
        split("line", f"[{SEPARATORS}]")
    )


def _hash_tokens() -> Column:
    return array_remove(
        array_distinct(transform(_split_words(), lambda word: xxhash64(word))),
        xxhash64(lit("")),
    )


def _as_non_nullable(column: Column) -> Column:
    """Coalesce nulls to 0, so Spark sorts values unboxed and adds no null checks that block self-join shuffle reuse."""
    return coalesce(column, lit(0))


def _add_other_prefix(df: DataFrame, *join_keys: str) -> DataFrame:
    return df.withColumnsRenamed(
        {name: f"other_{name}" for name in df.columns if name not in join_keys}
    )


def _compute_frequency_levels(lines: DataFrame) -> Column:
    """Return an array with each bucket's frequency level, computed over the words of all lines.

    Spark copies the array several times when sending it to tasks, so each level is stored in one byte.
    """
    spark = lines.sparkSession
    # Each task emits a partial count for most buckets, so cap the task count at the default parallelism.
    words = lines.coalesce(spark.sparkContext.defaultParallelism).select(
        explode_outer(_split_words()).alias("word")
    )
    observed_counts = words.groupBy(
        xxhash64("word").bitwiseAND(BUCKETS - 1).cast("int").alias("bucket")
    ).count()
    counts = (
        spark.range(BUCKETS)
        .select(col("id").cast("int").alias("bucket"))
        .join(observed_counts, "bucket", "left")
    )
    level = least(
        floor(log2(_as_non_nullable(col("count")) + 1) * LEVELS_PER_DOUBLING),
        lit(MAX_LEVEL),
    )
    sorted_entries = sort_array(collect_list(col("bucket") * (MAX_LEVEL + 1) + level))
    levels = transform(
        sorted_entries, lambda entry: entry.bitwiseAND(MAX_LEVEL).cast("byte")
    )
    with overridden(spark, _COMPACT_AGGREGATION_CONF):
        return materialize(counts.agg(levels)).scalar()


def _parity_bitmap(keys: Column) -> Column:
    """Build a bitmap in which a bit is set if an odd number of keys map to it."""
    bit_masks = expr(
        f"array({', '.join(f'shiftleft(1L, {bit})' for bit in range(BITMAP_BITS))})"
    )

    def toggle_bit(bitmap: Column, key: Column) -> Column:
        return bitmap.bitwiseXOR(bit_masks[key.bitwiseAND(BITMAP_BITS - 1)])

    return aggregate(keys, lit(0).cast("long"), toggle_bit)


class SimilarityJoin:
    """A self-join at a fixed Jaccard threshold, over rows with an orderable ``place`` and a non-blank ``line``."""

    def __init__(self, min_jaccard: float):
        if not 0 < min_jaccard <= 1:
            raise ValueError("min_jaccard must be above 0 and at most 1")
        # Use an integer numerator and denominator so that rounding never drops a pair exactly at the threshold.
        self.above, self.below = (
            Fraction(min_jaccard).limit_denominator(1_000_000).as_integer_ratio()
        )

    def first_and_similar(self, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the first ``place`` of each distinct line, and the subset that has a similar earlier line.

        Exact duplicates are combined before the first shuffle, however many there are.
        """
        first_occurrence = F.min(
            struct("place", "size", "bits", "odd_bits", "prefix")
        ).alias("first")
        deduplicated = (
            self._signatures(lines).groupBy("digest", "bits").agg(first_occurrence)
        )
        sets = compacted(
            deduplicated.select(monotonically_increasing_id().alias("id"), "first.*")
        )
        return sets.select("place"), self._with_earlier_match(
            self._suspects(sets, lines)
        )

    def _signatures(self, lines: DataFrame) -> DataFrame:
        """Return each line's ``place`` and ``digest``, plus the set size, bitmaps and prefix used by the filters."""

        def sort_key(token: Column) -> Column:
            level = col("levels")[token.bitwiseAND(BUCKETS - 1)].cast("long")
            return _as_non_nullable(
                shiftleft(level, LEVEL_SHIFT).bitwiseOR(
                    shiftrightunsigned(token, BUCKET_BITS)
                )
            )

        tokenized = with_column_evaluated_once(
            lines.withColumn("digest", xxhash64("line")), "tokens", _hash_tokens()
        )
        with_levels = tokenized.withColumn("levels", _compute_frequency_levels(lines))
        size = F.size("keys")
        max_unmatched_tokens = expr(
            f"int(size(keys) * {self.below - self.above}L DIV {self.below})"
        )
        second_bitmap_keys = F.filter(
            "keys", lambda key: key.bitwiseAND(BITMAP_BITS) > 0
        )
        return with_column_evaluated_once(
            with_levels, "keys", sort_array(transform("tokens", sort_key))
        ).select(
            "place",
            "digest",
            size.alias("size"),
            _parity_bitmap(col("keys")).alias("bits"),
            when(size > ONE_BITMAP_SIZE, _parity_bitmap(second_bitmap_keys))
            .otherwise(0)
            .alias("odd_bits"),
            F.slice("keys", 1, max_unmatched_tokens + 1).alias("prefix"),
        )

    def _entries(self, sets: DataFrame, positions: Column) -> DataFrame:
        """Explode each set into one inverted index entry per given prefix position.

        ``largest`` is the maximum size of a matching set, assuming this token is the rarest one they share.
        """
        length_bound = expr(f"size * {self.below}L DIV {self.above}")
        positional_bound = expr(
            f"(size - position) * {self.above + self.below}L DIV {self.above} - size"
        )
        entry_columns = {
            "key": expr("prefix[position]"),
            "largest": least(length_bound, positional_bound),
        }
        entries = (
            sets.withColumn("position", explode(positions))
            .withColumns(entry_columns)
            .drop("prefix", "tokens", "span")
        )
        return entries.withColumns(
            {
                name: _as_non_nullable(col(name))
                for name in entries.drop("place").columns
            }
        )

    def _is_enough(self, overlap: Column) -> Column:
        """Check whether sets of ``size`` and ``other_size`` tokens with this overlap meet the Jaccard threshold."""
        total_size = col("size").cast("long") + col("other_size")
        return (
            overlap.cast("long") * (self.above + self.below) >= total_size * self.above
        )

    def _look_alike(self) -> Column:
        """Build the bitmap filter: the bitmaps' Hamming distance is a lower bound on the number of differing tokens."""
        return self._is_enough(
            expr(f"shiftright(size + other_size - ({_DIFFERING_BITS}), 1)")
        )

    def _may_match(self) -> Column:
        """Combine the length, positional and bitmap filters for two entries that share a token."""
        return (
            expr("least(largest - other_size, other_largest - size) >= 0")
            & self._look_alike()
        )

    def _promising_positions(self, sets: DataFrame) -> DataFrame:
        """Return the ``id`` and ``position`` of the few entries that pass the filters against another entry.

        Entries for common tokens are always kept: they get a salted negative key, so each joins only to itself.
        This limits every join key to a few thousand rows.
        """
        entries = self._entries(sets, expr("sequence(0, size(prefix) - 1)"))
        hot_key_overrides = {
            "key": f"xxhash64(id, position) | {-(2**63)}L",
            "largest": "size",
        }
        entries = entries.withColumns(
            {
                name: expr(f"IF(key < {FIRST_COMMON_KEY}, {name}, {value})")
                for name, value in hot_key_overrides.items()
            }
        )
        # Renaming through a generator and using every column keeps both plans identical, so Spark reuses the shuffle.
        row = inline(array(struct(*entries.columns)))
        left, right = (
            entries.select(row.alias(*side.columns))
            for side in (entries, _add_other_prefix(entries))
        )
        is_eligible_pair = expr(
            "IF(key < 0, position = other_position, id <> other_id)"
        )
        join_condition = expr("key = other_key") & self._may_match() & is_eligible_pair
        return left.join(right.hint("merge"), join_condition, "left_semi").select(
            "id", "position"
        )

    def _suspects(self, sets: DataFrame, lines: DataFrame) -> DataFrame:
        """Return the sets that have a candidate match, with their ``tokens`` and ``span`` of candidate positions."""
        span = array(F.min("position"), F.max("position")).alias("span")
        spans = compacted(
            self._promising_positions(sets.drop("place")).groupBy("id").agg(span)
        )
        if spans.count() > MAX_BROADCAST_IDS:
            sets = sets.join(spans, "id")
        else:
            sets = compacted(sets.join(broadcast(spans), "id"))
            candidate_hashes = broadcast(sets.select(xxhash64("place").alias("wanted")))
            lines = lines.join(
                candidate_hashes, xxhash64("place") == col("wanted"), "left_semi"
            )
        candidate_lines = earliest_by_key(lines, ["place"], ["place"]).join(
            sets, "place"
        )
        return compacted(
            candidate_lines.withColumn("tokens", _hash_tokens()).drop("line")
        )

    def _with_earlier_match(self, candidates: DataFrame) -> DataFrame:
        """Return the ``place`` of each candidate that is similar to an earlier set.

        Every task reports metrics for its whole plan, so each step is materialized to keep the plans small.
        """
        candidate_positions = expr("sequence(span[0], span[1])")
        entries = self._entries(candidates, candidate_positions)
        token_ranges = compute_key_ranges(entries, ["key"], ["id"])

        representatives = _add_other_prefix(
            earliest_by_key(entries, ["key", "size", "position"], ["place"]), "key"
        )
        join_condition = self._look_alike() & expr("other_place < place")
        initial_pairs = token_ranges.join(
            self._entries(candidates, array_distinct("span")),
            representatives,
            join_condition,
        )
        # The earlier the token appears in a representative's prefix, the fewer rarer tokens it has that could differ.
        best_ids_expr = f"array(min_by(other_id, {_DIFFERING_BITS}), min_by(other_id, other_position))"
        best_pairs = initial_pairs.groupBy("id").agg(
            explode(expr(best_ids_expr)).alias("other_id")
        )
        initial_matches = self._verified(best_pairs, candidates)

        unmatched = compacted(
            candidates.drop("tokens").join(initial_matches, "id", "left_anti")
        )
        unmatched_entries = _add_other_prefix(
            self._entries(unmatched, candidate_positions), "key"
        )
        fallback_pairs = token_ranges.join(
            entries, unmatched_entries, self._may_match() & expr("place < other_place")
        )
        fallback_matches = self._verified(
            fallback_pairs.selectExpr("other_id AS id", "id AS other_id"), candidates
        )
        return initial_matches.union(fallback_matches).select("place").distinct()

    def _verified(self, pairs: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return the ``id`` and ``place`` of each set whose exact similarity to ``other_id`` meets the threshold."""
        sets = candidates.select(
            "id", "place", "tokens", F.size("tokens").alias("size")
        )
        joined_pairs = (
            compacted(pairs.select("id", "other_id").distinct())
            .join(sets, "id")
            .join(_add_other_prefix(sets), "other_id")
        )
        is_similar = self._is_enough(F.size(array_intersect("tokens", "other_tokens")))
        return compacted(joined_pairs.filter(is_similar).select("id", "place"))
