"""Near-duplicate document detection with SimHash.

Each document gets a 64-bit fingerprint, similar fingerprints are linked using BK-trees, and the connected components
form the groups. Exact duplicates share a fingerprint, which is searched only once.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lower, lpad, row_number, struct
from xxhash import xxh64_intdigest

from touchline.llm.batches import map_text_batches
from touchline.llm.corpus import document_key, read_texts, temp_column_name
from touchline.llm.hamming_links import find_hamming_links
from touchline.operators.components import connected_components
from touchline.operators.key_ranges import compute_key_ranges
from touchline.session import compacted, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def _compute_simhash_batch(shingle_words: int, texts: pa.Array) -> pa.Array:
    return pa.array(
        [_compute_simhash(text, shingle_words) for text in texts.to_pylist()],
        pa.int64(),
    )


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint = map_text_batches(
        partial(_compute_simhash_batch, shingle_words), pa.int64(), "text"
    )
    return compacted(
        docs.select(
            "doc_id", document_key().alias("doc"), fingerprint.alias("fingerprint")
        )
    )


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``component`` and its ``first`` document."""
    deduplicated = compacted(
        fingerprints.groupBy("fingerprint").agg(
            F.min(struct("doc", "doc_id")).alias("first")
        )
    )
    components = connected_components(
        find_hamming_links(deduplicated, max_distance)
    ).toDF("fingerprint", "component")
    return deduplicated.join(components, "fingerprint", "left").withColumn(
        "component", coalesce("component", "fingerprint")
    )


def _select_representatives(components: DataFrame) -> DataFrame:
    return components.groupBy("component").agg(F.min("first").alias("head"))


def assign_simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its group).

    ASCII letters are lowercased and words are split on ASCII whitespace. A fingerprint bit is set if it is set in the
    XXH64 of more than half of the shingles; a text shorter than a shingle counts as a single shingle. Fingerprints
    are linked if their Hamming distance is at most ``max_distance``, and links are transitive. Null, empty and blank
    texts have fingerprint zero and are linked like any other. ``component_id`` is null only if every id in the group
    is null. Other columns are dropped.
    """
    fingerprints = _fingerprint_documents(docs, shingle_words)
    components = materialize(_cluster_fingerprints(fingerprints, max_distance))
    with_representatives = compute_key_ranges(
        components, ["component"], ["fingerprint"]
    ).join(components, materialize(_select_representatives(components)))
    labels = with_representatives.select(
        "fingerprint", col("head.doc_id").alias("component_id")
    )
    doc_fingerprints = fingerprints.select("doc_id", "fingerprint", "doc.id")
    return (
        compute_key_ranges(doc_fingerprints, ["fingerprint"], ["id"])
        .join(doc_fingerprints, labels)
        .drop("id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, unchanged, from each group found by ``assign_simhash_groups``.

    The row with the smallest id is kept; null ids sort last, and the text hash breaks ties. Rows with the same id
    and text are deduplicated.
    """
    key_col = temp_column_name()
    row_number_col = temp_column_name()
    representatives = _select_representatives(
        _cluster_fingerprints(_fingerprint_documents(docs, shingle_words), max_distance)
    ).select(col("head.doc").alias(key_col))
    numbered = docs.withColumn(key_col, document_key()).withColumn(
        row_number_col, row_number().over(Window.partitionBy(key_col).orderBy("doc_id"))
    )
    return (
        numbered.filter(col(row_number_col) == 1)
        .join(representatives, key_col, "left_semi")
        .drop(key_col, row_number_col)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash as a hex string and the smallest id in its near-duplicate group."""
    groups = assign_simhash_groups(read_texts(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))
