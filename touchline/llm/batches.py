"""Helpers for applying Python functions to Arrow text batches in slices, to limit memory use per task."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import from_arrow_type

SLICE_BYTES = 256 * 1024
SLICE_ROWS = 4096


def to_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def iter_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[slice]:
    """Yield consecutive row slices within both limits. A text longer than ``max_bytes`` gets its own slice."""
    offsets = np.concatenate(
        [[0], np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)]
    )
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def map_text_batches(
    func: Callable[..., pa.Array],
    return_type: pa.DataType,
    text: Column | str,
    *extra_columns: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF to slices of the UTF-8 encoded text and any extra columns."""

    def compute_batch(*columns: pa.Array) -> pa.Array:
        chunks = [
            func(*(column[row_slice] for column in columns))
            for row_slice in iter_slices(columns[0])
        ]
        return pa.chunked_array(chunks, return_type).combine_chunks()

    return arrow_udf(compute_batch, from_arrow_type(return_type))(
        to_utf8(text), *extra_columns
    )


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array of the data between consecutive byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def coverage_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of size ``length`` marking the positions covered by any range. Ranges may overlap."""
    start_counts, end_counts = (
        np.bincount(boundaries, minlength=length + 1) for boundaries in (starts, ends)
    )
    return np.cumsum(start_counts - end_counts)[:length] > 0
