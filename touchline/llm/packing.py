"""Best-fit packing of tokenized documents into training sequences.

``tokenize_into_pieces`` tokenizes the documents, ``place_pieces`` assigns each piece to a sequence and
``assemble_sequences`` concatenates the token ids. Best-fit decreasing runs globally rather than per partition, but
only the histogram of piece lengths is collected to the driver.
"""

import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from touchline.llm.batches import to_binary_array, concat_ranges, iter_slices, to_utf8
from touchline.llm.best_fit import Placement, best_fit_decreasing
from touchline.llm.corpus import read_texts
from touchline.llm.tokenizing import TOKEN_ID_DTYPE, Encoder
from touchline.session import materialize

SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"

# Salt the row numbering to avoid skew: a third of all pieces can have the same length.
_SALT_BUCKETS = 256
_SLICE_BYTES = 2 * 1024 * 1024
_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    lengths = np.minimum(ends, capacity)
    columns = {
        "doc_id": doc_ids.take(doc_indices),
        "piece": piece_indices.astype(np.int32),
        "start": ends - lengths,
        "length": lengths,
        "token_ids": to_binary_array(
            token_ids, np.append(0, lengths.cumsum()) * TOKEN_ID_DTYPE.itemsize
        ),
    }
    return pa.record_batch(columns)


def _tokenize(
    tokenizer_json: bytes, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize batches into pieces. The tokenizer is much larger in memory than on disk, so only tasks load it."""
    encoder = Encoder(tokenizer_json.decode())
    for batch in batches:
        doc_ids, texts = batch.columns
        for rows in iter_slices(texts, _SLICE_BYTES):
            token_ids, offsets = encoder.encode(texts[rows].to_pylist())
            yield _split_into_pieces(
                doc_ids[rows],
                np.insert(token_ids, offsets[1:], end_id),
                np.diff(offsets) + 1,
                capacity,
            )


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result into pieces of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split: the first piece holds the remainder and the others are full.
    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``token_ids``
    (little-endian uint32); other columns are dropped. Null or empty text yields only ``end_id``. Duplicate rows and
    rows with a null id are included. ``tokenizer_path`` is a JSON file on the submitting machine and defaults to
    ``TOKENIZER_FILE`` in the directory given by the ``TOKENIZER_DIR`` environment variable.
    """
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    tokenize = partial(_tokenize, path.read_bytes(), capacity, end_id)
    return docs.select(col("doc_id").cast("long"), to_utf8("text")).mapInArrow(
        tokenize, _PIECES_SCHEMA
    )


def _plan_placements(pieces: DataFrame, capacity: int) -> DataFrame:
    """Build the placement plan. Each length splits at most three runs of bins, so ``capacity`` bounds its size."""
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    rows = [placement._asdict() for placement in best_fit_decreasing(counts, capacity)]
    schema = pa.schema([(name, pa.int64()) for name in Placement._fields])
    return pieces.sparkSession.createDataFrame(pa.Table.from_pylist(rows, schema))


def _number_pieces_by_length(pieces: DataFrame) -> DataFrame:
    """Return each ``row`` with its ``length`` and ``item``, its zero-based index among pieces of that length."""
    salt = pmod(xxhash64("doc_id", "piece"), lit(_SALT_BUCKETS))
    salted = pieces.select("length", salt.alias("lane"), struct("*").alias("row"))
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    bucket_offsets = (
        salted.groupBy("length", "lane").count().withColumn("before", preceding_count)
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "lane").orderBy("row.doc_id", "row.piece")
    )
    return salted.join(bucket_offsets, ["length", "lane"]).select(
        "row", "length", (col("before") + rank_in_bucket - 1).alias("item")
    )


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in it, using best-fit decreasing on ``length``.

    Sequences are numbered from 0 and filled without gaps. Pieces of equal length are ordered by a hash of
    ``doc_id`` and ``piece``, so the result doesn't depend on row order or partitioning.
    """
    pieces = materialize(pieces)
    plan = _plan_placements(pieces, capacity).withColumnRenamed("length", "item_length")
    join_condition = expr(
        "length = item_length AND item >= first_item AND item < end_item"
    )
    placement_fields = {
        "sequence_id": expr("first_bin + (item - first_item) DIV per_bin"),
        "offset": expr("first_offset + (item - first_item) % per_bin * length"),
    }
    row = col("row")
    for name, value in placement_fields.items():
        row = row.withField(name, value)
    return (
        _number_pieces_by_length(pieces)
        .join(broadcast(plan), join_condition)
        .select(row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``token_ids`` and the ``pieces`` metadata used for attention masks."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "token_ids"))
    )
    return placed_pieces.groupBy("sequence_id").agg(
        aggregate(
            sorted_pieces["token_ids"],
            lit(b""),
            lambda acc, token_ids: concat(acc, token_ids),
        ).alias("token_ids"),
        transform(sorted_pieces, lambda piece: piece.dropFields("token_ids")).alias(
            "pieces"
        ),
    )


def build_packing_index(
    docs: DataFrame, tokenizer_path: str | None = None, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return the placement of every piece, with its token ids replaced by the ``ids_crc32`` checksum."""
    pieces = tokenize_into_pieces(docs, tokenizer_path, capacity)
    return place_pieces(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids"), capacity
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the corpus packing index for training sequences of 1,024 tokens."""
    return build_packing_index(read_texts(spark, data_dir))
