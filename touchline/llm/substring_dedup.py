"""Exact substring deduplication across documents, using difference-cover sampling.

A difference cover modulo ``v`` is a set of residues whose pairwise differences cover every residue. Wherever two copies
of a passage start, a common shift smaller than ``v`` therefore moves both to positions in the cover. So only the
*anchors*, the n-grams of ``window - v + 1`` words at those positions, need hashing: duplicate windows always share one.

Anchors that occur in multiple documents are then expanded to the full windows around them, and those are compared. Both
comparisons are plain aggregations that assign hashes to an *owner*: the only document containing an anchor, or the
earliest document containing a window. Duplicate pairs are never generated, and partial aggregation means that even a
passage found in a third of the corpus reaches its reducer as one row per task.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    regexp_replace,
    sha2,
    trim,
    xxhash64,
)
from xxhash import xxh3_128_digest

from touchline.llm.batches import (
    coverage_mask,
    map_text_batches,
    concat_ranges,
    find_true_runs,
    iter_slices,
    to_utf8,
)
from touchline.llm.corpus import read_texts, temp_column_name
from touchline.session import materialize

WINDOW_WORDS = 50

# Perfect difference sets (the sparsest possible covers), keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_SPAN_TYPE = pa.struct({"first_word": pa.int64(), "end_word": pa.int64()})
_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": pa.list_(_SPAN_TYPE),
    }
)


class _TokenizedTexts:
    """A batch of texts split into words, with word indices running consecutively across the batch."""

    def __init__(self, texts: pa.Array):
        self.texts = texts.to_pylist()
        data = np.frombuffer(
            b" ".join([*self.texts, b""]).translate(_WHITESPACE_TO_SPACE), np.uint8
        )
        keep_mask = data != ord(" ")
        starts, ends = find_true_runs(keep_mask)
        keep_mask[ends] = True
        self._spaced = data[keep_mask].tobytes()
        self._borders = np.append(0, np.cumsum(ends - starts + 1))

        text_starts = np.cumsum([0, *(len(text) + 1 for text in self.texts)])
        self.counts = np.diff(np.searchsorted(starts, text_starts))
        self.rows = np.repeat(np.arange(len(self.texts)), self.counts)
        self.places = concat_ranges(np.zeros_like(self.counts), self.counts)
        self.offsets = starts - text_starts[self.rows]

    def left_from(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the number of words remaining in each word's text, including the word itself."""
        return self.counts[self.rows[word_indices]] - self.places[word_indices]

    def hashes(self, starts: np.ndarray, ngram_size: int) -> np.ndarray:
        """Hash the n-gram at each start index and return the two 64-bit halves of the hashes as two rows."""
        spans = map(
            slice,
            self._borders[starts].tolist(),
            self._borders[starts + ngram_size].tolist(),
        )
        digests = b"".join(map(xxh3_128_digest, map(self._spaced.__getitem__, spans)))
        return np.frombuffer(digests, np.int64).reshape(-1, 2).T

    def are_owned(
        self, starts: np.ndarray, ngram_size: int, owned_hashes: pa.Array
    ) -> np.ndarray:
        """Return whether each n-gram's hash is in the ``owned_hashes`` list of its row."""
        owned_keys = (
            owned_hashes.flatten().to_numpy()
            + owned_hashes.value_parent_indices().to_numpy()
        )
        return np.isin(
            self.hashes(starts, ngram_size)[0] + self.rows[starts], owned_keys
        )


@dataclass(frozen=True)
class _RepeatedWindowFinder:
    """The three deduplication passes for one window size: hash anchors, hash candidate windows, remove duplicates."""

    window: int

    @property
    def period(self) -> int:
        """The largest cover period for which an anchor spans at least a third of the window."""
        return max(
            period
            for period in DIFFERENCE_COVERS
            if period <= max(1, 2 * self.window // 3)
        )

    @property
    def anchor(self) -> int:
        return self.window - self.period + 1

    def _anchors(self, words: _TokenizedTexts) -> np.ndarray:
        in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        starts = np.flatnonzero(in_cover[words.places % self.period])
        return starts[
            (words.left_from(starts) >= self.anchor)
            & (words.counts[words.rows[starts]] >= self.window)
        ]

    def _extended(self, words: _TokenizedTexts, unique_anchors: pa.Array) -> np.ndarray:
        """Return the start indices of candidate windows: those containing an anchor shared with another document."""
        anchors = self._anchors(words)
        shared_anchors = anchors[~words.are_owned(anchors, self.anchor, unique_anchors)]
        lookback = np.minimum(words.places[shared_anchors], self.period - 1)
        starts = np.flatnonzero(
            coverage_mask(
                shared_anchors - lookback, shared_anchors + 1, len(words.rows)
            )
        )
        return starts[words.left_from(starts) >= self.window]

    def anchor_rows(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for ids, texts in (
            batch[rows].columns for batch in batches for rows in iter_slices(batch[1])
        ):
            words = _TokenizedTexts(texts)
            starts = self._anchors(words)
            yield pa.record_batch(
                {
                    "doc": ids.take(words.rows[starts]),
                    "hash": words.hashes(starts, self.anchor)[0],
                }
            )

    def window_rows(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for ids, texts, unique_anchors in (
            batch[rows].columns for batch in batches for rows in iter_slices(batch[1])
        ):
            words = _TokenizedTexts(texts)
            starts = self._extended(words, unique_anchors)
            high, low = words.hashes(starts, self.window)
            yield pa.record_batch(
                {"doc": ids.take(words.rows[starts]), "hash": high, "rest": low}
            )

    def cut(
        self,
        texts: pa.Array,
        has_id: pa.Array,
        unique_anchors: pa.Array,
        owned_windows: pa.Array,
    ) -> pa.Array:
        words = _TokenizedTexts(texts)
        starts = self._extended(words, unique_anchors)
        starts = starts[has_id.to_numpy(zero_copy_only=False)[words.rows[starts]]]
        duplicate_starts = starts[~words.are_owned(starts, self.window, owned_windows)]
        is_removed = coverage_mask(
            duplicate_starts, duplicate_starts + self.window, len(words.rows)
        )
        per_text = (
            np.split(values, words.counts.cumsum())
            for values in (words.offsets, is_removed)
        )
        return pa.array(map(_remove_words, words.texts, *per_text), _RESULT_TYPE)


def _remove_words(text: bytes, offsets: np.ndarray, is_removed: np.ndarray) -> tuple:
    """Remove the flagged words and their trailing whitespace, and return a tuple matching ``_RESULT_TYPE``."""
    if not is_removed.any():
        return text.decode(errors="replace"), len(offsets), 0, []
    keep_mask = np.repeat(
        np.append(True, ~is_removed), np.diff(offsets, prepend=0, append=len(text))
    )
    cleaned = np.frombuffer(text, np.uint8)[keep_mask].tobytes()
    return (
        cleaned.decode(errors="replace"),
        len(offsets),
        is_removed.sum(),
        list(zip(*find_true_runs(is_removed))),
    )


def _collect_hashes_by_doc(hash_owners: DataFrame) -> DataFrame:
    return hash_owners.groupBy("doc").agg(collect_list("hash").alias("hashes"))


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every span of ``window_words`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared by 128-bit hash, without normalization. Windows are matched against
    the original input, not the deduplicated output, and passages repeated only within one document are kept. Replaces
    ``text``, preserving the remaining formatting, and adds ``n_words``, ``n_removed`` and the ``removed`` word ranges.

    Null text becomes an empty string. Rows with the same id are not deduplicated against each other. Rows with a null
    id have no ordering, so nothing is removed from them and they cause no removals from other rows.
    """
    finder = _RepeatedWindowFinder(window_words)
    doc_id = col("doc_id").cast("long")
    join_key = temp_column_name()
    anchors_col = temp_column_name()
    windows_col = temp_column_name()
    # Both joins reuse one shuffle of the texts. Null-id rows are partitioned by text hash and ignore any joined hashes.
    docs = docs.withColumn(join_key, coalesce(doc_id, xxhash64("text")))

    anchors = docs.select(doc_id, to_utf8("text")).mapInArrow(
        finder.anchor_rows, "doc long, hash long"
    )
    anchor_docs = anchors.groupBy("hash").agg(
        F.min("doc").alias("doc"), F.max("doc").alias("last_doc")
    )
    docs = docs.join(
        materialize(_collect_hashes_by_doc(anchor_docs.filter("doc = last_doc"))).toDF(
            join_key, anchors_col
        ),
        join_key,
        "left",
    )

    docs_with_anchors = docs.select(doc_id, to_utf8("text"), anchors_col)
    windows = docs_with_anchors.mapInArrow(
        finder.window_rows, "doc long, hash long, rest long"
    )
    window_owners = (
        windows.dropna().groupBy("hash", "rest").agg(F.min("doc").alias("doc"))
    )
    docs = docs.join(
        _collect_hashes_by_doc(window_owners).toDF(join_key, windows_col),
        join_key,
        "left",
    )

    result = map_text_batches(
        finder.cut,
        _RESULT_TYPE,
        "text",
        doc_id.isNotNull(),
        col(anchors_col),
        col(windows_col),
    )
    return docs.withColumns(
        {field.name: result[field.name] for field in _RESULT_TYPE}
    ).drop(join_key, anchors_col, windows_col)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and removed word counts, and a SHA-256 digest of the remaining words."""
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    cleaned = remove_repeated_passages(read_texts(spark, data_dir))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(range(len(words))) AS place, unnest(words) AS word FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ')
        OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS run
    FROM words
), judged AS (
    SELECT *, place + 50 <= n_words AND doc_id > min(doc_id) OVER (PARTITION BY run) AS repeats FROM windows
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""
