"""Document fingerprints as threshold-scaled sketches, in built-in expressions only.

A sketch keeps every shingle hash in the lowest ``1 / scale`` of the hash range (Irber et al., "Lightweight
compositional analysis of metagenomes with FracMinHash", 2022). All documents sample the same shingles and a sketch
grows with its document. Unlike sketches of fixed size, these therefore tell how much of a short text lies in a very
long one, and the union of two sketches is the sketch of both texts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_join,
    array_min,
    array_remove,
    array_union,
    coalesce,
    concat,
    get,
    greatest,
    lit,
    lower,
    lpad,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    xxhash64,
)

from touchline.llm.corpus import bind_once

SHINGLE_WORDS = 5
SCALE = 8

_MAX_HASH = 2**63 - 1


def _downsample_hashes(hashes: Column, scale: int) -> Column:
    def choose(values: Column) -> Column:
        low = F.filter(values, lambda value: value <= _MAX_HASH // scale)
        return sort_array(array_union(low, array_compact(array(array_min(values)))))

    return bind_once(hashes, choose)


def compute_sketch(
    text: Column | str, shingle_words: int = SHINGLE_WORDS, scale: int = SCALE
) -> Column:
    """The sorted, distinct 63-bit shingle hashes of a text that lie in the lowest ``1 / scale`` of their range.

    Words are lower-cased and split at white space, and a text shorter than a shingle is one. A text with no hash
    that low keeps its lowest, so that short texts still differ. Only null, empty and blank texts have an empty sketch.
    """

    def hashes(words: Column) -> Column:
        def shingle_hash(_: Column, first: Column) -> Column:
            return shiftrightunsigned(
                xxhash64(*(get(words, first + n) for n in range(shingle_words))), 1
            )

        return transform(
            F.slice(words, 1, greatest(size(words) - shingle_words + 1, lit(1))),
            shingle_hash,
        )

    words = array_remove(split(lower(coalesce(text, lit(""))), r"\s+"), "")
    return _downsample_hashes(bind_once(words, hashes), scale)


def merge_sketches(*sketches: Column | str, scale: int = SCALE) -> Column:
    """The sketch of the shingles of all the texts together. A larger ``scale`` than theirs thins it out."""
    return _downsample_hashes(concat(*sketches), scale)


def _overlap_ratio(common: Column, total: Column, are_equal: Column) -> Column:
    return coalesce(try_divide(common, total), are_equal.cast("double"))


def containment(part: Column | str, whole: Column | str) -> Column:
    """The estimated share of one text's shingles that the other has too. An empty text lies only in an empty one.

    With ``k`` hashes in ``part``, the standard error is at most ``0.5 / sqrt(k)``, however large ``whole`` is.
    """
    return _overlap_ratio(
        size(array_intersect(part, whole)), size(part), size(whole) == 0
    )


def resemblance(left: Column | str, right: Column | str) -> Column:
    """The estimated Jaccard similarity of two texts' shingles; 1 for two empty texts."""
    return _overlap_ratio(
        size(array_intersect(left, right)), size(array_union(left, right)), lit(True)
    )


def sketch_to_hex(fingerprint: Column | str) -> Column:
    """A sketch as text, with sixteen hex digits for each hash."""
    return lower(
        array_join(
            transform(fingerprint, lambda value: lpad(F.hex(value), 16, "0")), ""
        )
    )


def with_fingerprint(
    docs: DataFrame,
    text: str = "text",
    output: str = "fingerprint",
    shingle_words: int = SHINGLE_WORDS,
    scale: int = SCALE,
) -> DataFrame:
    """Add the ``sketch`` of each row's text. Equal texts get equal ones, and no other column is read."""
    return docs.withColumn(output, compute_sketch(text, shingle_words, scale))
