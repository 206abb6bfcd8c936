"""Benchmark decontamination with an Aho-Corasick automaton.

Test questions and answers are normalised and split into sliding word windows, which are broadcast. Executors
compile the windows into one automaton, scan each document once and map the matches back to offsets in the original
text. No shuffle is required.
"""

import string
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import partial
from types import SimpleNamespace

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, sha2, size

from touchline.llm.batches import (
    coverage_mask,
    map_text_batches,
    find_true_runs,
    to_utf8,
)
from touchline.llm.corpus import read_texts, temp_column_name
from touchline.session import materialize
from touchline.sources.tables import read_stored_table

WINDOW_WORDS = 10
# An automaton uses about 50 bytes of memory per byte of window text.
MAX_WINDOW_BYTES = 8 * 1024 * 1024

_WORD_BYTES = {*(string.ascii_lowercase + string.digits).encode(), *range(0x80, 0x100)}
_NORMALISATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in bytes(range(256)).lower()
)

_SPAN_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("first_word", "end_word", "start", "end")]
)
_FINDINGS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(_SPAN_TYPE),
    }
)


def _spaced(words: list[bytes]) -> str:
    """Join words with spaces and pad both ends, so that matches align with word boundaries."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _batch_benchmark_windows(
    benchmark: DataFrame, window_words: int, max_bytes: int
) -> Iterator[dict[str, set]]:
    """Yield mappings from window to item ids, in batches of about ``max_bytes``. Always yields at least one batch."""
    ids_by_window, batch_bytes = defaultdict(set), 0
    for item_id, text in benchmark.select(
        col("item_id").cast("string"), to_utf8("text")
    ).toLocalIterator():
        words = bytes(text).translate(_NORMALISATION_TABLE).split()
        for start in range(max(len(words) - window_words + 1, 1) if words else 0):
            if batch_bytes >= max_bytes:
                yield ids_by_window
                ids_by_window, batch_bytes = defaultdict(set), 0
            window = _spaced(words[start : start + window_words])
            ids_by_window[window].add(item_id)
            batch_bytes += len(window)
    yield ids_by_window


def _build_automaton(ids_by_window: Mapping[str, set]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for window, item_ids in ids_by_window.items():
        automaton.add_word(
            window, (window.count(" ") - 1, frozenset(item_ids - {None}))
        )
    automaton.make_automaton()
    return automaton


def _get_cached_automaton(shared: Broadcast) -> ahocorasick.Automaton:
    """Return the worker's automaton, building it on first use and releasing the local copy of the broadcast windows.

    The automaton is never broadcast: it is many times larger than its windows, and pickling it leaks about its own
    size in memory.
    """
    cache = shared.value
    if cache.automaton is None:
        cache.automaton, cache.windows = _build_automaton(cache.windows), None
    return cache.automaton


def _find_hit_spans(text: bytes, is_hit: np.ndarray) -> list[dict]:
    """Return each run of matched words as word indices and code point offsets into the original text."""
    word_starts, word_ends = find_true_runs(
        np.frombuffer(text.translate(_NORMALISATION_TABLE), np.uint8) != ord(" ")
    )
    character_starts = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
    run_starts, run_ends = find_true_runs(is_hit)
    offsets = np.searchsorted(
        character_starts, [word_starts[run_starts], word_ends[run_ends - 1]]
    )
    return [
        dict(zip(_SPAN_TYPE.names, span))
        for span in zip(run_starts, run_ends, *offsets)
    ]


def _scan_text(
    automaton: ahocorasick.Automaton, text: bytes, previous_findings: dict | None = None
) -> dict:
    """Scan one text and merge the matches with any findings from previous passes."""
    words = text.translate(_NORMALISATION_TABLE).split()
    findings = previous_findings or {
        "n_words": len(words),
        "n_hit": 0,
        "item_ids": [],
        "spans": [],
    }
    hits = list(automaton.iter(_spaced(words))) if len(automaton) else []
    if not hits:
        return findings
    word_end_offsets = np.cumsum([len(word) + 1 for word in words])
    ends = np.searchsorted(word_end_offsets, [end_offset for end_offset, _ in hits]) + 1
    starts = ends - [length for _, (length, _) in hits]
    is_hit = coverage_mask(starts, ends, len(words))
    for span in findings["spans"]:
        is_hit[span["first_word"] : span["end_word"]] = True
    item_ids = set(findings["item_ids"]).union(*{ids for _, (_, ids) in hits})
    return findings | {
        "n_hit": int(is_hit.sum()),
        "item_ids": sorted(item_ids),
        "spans": _find_hit_spans(text, is_hit),
    }


def _scan_batch(shared: Broadcast, *columns: pa.Array) -> pa.Array:
    automaton = _get_cached_automaton(shared)
    rows = zip(*(column.to_pylist() for column in columns))
    return pa.array([_scan_text(automaton, *row) for row in rows], _FINDINGS_TYPE)


def _with_findings(
    docs: DataFrame,
    benchmark: DataFrame,
    output_col: str,
    window_words: int,
    max_bytes: int,
) -> DataFrame:
    previous_cols = []
    for windows in _batch_benchmark_windows(benchmark, window_words, max_bytes):
        shared = docs.sparkSession.sparkContext.broadcast(
            SimpleNamespace(windows=windows, automaton=None)
        )
        scan = partial(_scan_batch, shared)
        docs = (materialize(docs) if previous_cols else docs).withColumn(
            output_col, map_text_batches(scan, _FINDINGS_TYPE, "text", *previous_cols)
        )
        previous_cols = [col(output_col)]
    return docs


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_window_bytes: int = MAX_WINDOW_BYTES,
) -> DataFrame:
    """Find document passages that match a benchmark, whose rows (``item_id``, ``text``) are questions or answers.

    A-Z is lower-cased, and every ASCII character other than a letter or digit separates words. A window is
    ``window_words`` consecutive words of an item, or the whole item if it is shorter. A word is a *hit* if a matched
    window covers it. Adds ``n_words``, ``n_hit``, the matched ``item_ids`` (sorted as strings) and ``spans``: each run
    of hits as word indices and code point offsets into the original text, with exclusive ends.

    Null and empty texts have no words, in both documents and items. Rows that share an ``item_id`` form one item. An
    item with a null id produces hits but is omitted from ``item_ids``. ``doc_id`` is not read. ``max_window_bytes``
    limits the window text per automaton; a larger benchmark takes one pass per automaton, with the same result.
    """
    temp_col = temp_column_name()
    findings_df = _with_findings(
        docs, benchmark, temp_col, window_words, max_window_bytes
    )
    return findings_df.withColumns(
        {field.name: col(temp_col)[field.name] for field in _FINDINGS_TYPE}
    ).drop(temp_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_window_bytes: int = MAX_WINDOW_BYTES,
) -> DataFrame:
    """Drop rows in which ``find_benchmark_passages`` finds a match, leaving the other rows unchanged."""
    temp_col = temp_column_name()
    findings_df = _with_findings(
        docs, benchmark, temp_col, window_words, max_window_bytes
    )
    return findings_df.filter(col(temp_col)["n_hit"] == 0).drop(temp_col)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report contamination per document: matched word and item counts, and a hash of the matched item ids."""
    findings_df = find_benchmark_passages(
        read_texts(spark, data_dir), read_stored_table(spark, data_dir, "benchmark")
    )
    return findings_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark
), words AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT item_id, least(len(words), 10) AS width,
        unnest([array_to_string(words[i:i + 9], ' ') FOR i IN generate_series(1, greatest(len(words) - 9, 1))]) AS run
    FROM words WHERE item_id IS NOT NULL AND len(words) > 0
), passages AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS place,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM words, (SELECT DISTINCT width FROM windows) WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, count(DISTINCT word_no) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM (SELECT doc_id, item_id, unnest(range(place, place + width)) AS word_no FROM passages NATURAL JOIN windows)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM words LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
"""
