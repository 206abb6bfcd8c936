"""Vectorized decoding of flat Avro records on executors, one field at a time across an Arrow batch."""

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PRIMITIVES = ("null", "boolean", "int", "long", "float", "double", "bytes", "string")

# Avro writer types that can be read into each Arrow type, following Avro's numeric promotion rules.
COMPATIBLE_TYPES = {
    "string": ("string",),
    "bool": ("boolean",),
    "int32": ("int",),
    "int64": ("int", "long"),
    "double": ("int", "long", "float", "double"),
}

Layout = list[tuple[str, list[str], bool]]


def parse_flat_layout(schema_json: str) -> Layout | None:
    """Return each field's name, branch types and union flag, or None if the schema is not a flat record."""
    try:
        schema = json.loads(schema_json)
        layout = []
        for field in schema["fields"]:
            is_union = isinstance(field["type"], list)
            branches = field["type"] if is_union else [field["type"]]
            avro_types = [
                branch["type"] if isinstance(branch, dict) else branch
                for branch in branches
            ]
            layout.append((field["name"], avro_types, is_union))
        is_flat = all(
            avro_type in PRIMITIVES
            for _, avro_types, _ in layout
            for avro_type in avro_types
        )
        return layout if schema["type"] == "record" and is_flat else None
    except (ValueError, KeyError, TypeError):
        return None


class _BatchDecoder:
    """Tracks a read offset for each record body in a batch. ``sound`` is set to false for malformed records."""

    def __init__(self, bodies: pa.Array):
        _, offsets, data = (bodies := bodies.cast(pa.large_binary())).buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            bodies.offset : bodies.offset + len(bodies) + 1
        ]
        self.data = np.frombuffer(data or b"\x00", np.uint8)
        self.position = bounds[:-1].copy()
        self.end = bounds[1:]
        self.sound = np.ones(len(bodies), bool)

    def _advance(self, row_mask: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        """Advance the selected rows by ``size`` bytes and return the previous offsets of all rows."""
        start = self.position
        self.sound &= ~row_mask | ((size >= 0) & (size <= self.end - start))
        self.position = start + np.where(row_mask & self.sound, size, 0)
        return start

    def whole_numbers(self, row_mask: np.ndarray) -> np.ndarray:
        zigzag = np.zeros(len(row_mask), np.uint64)
        has_more = row_mask & self.sound
        for shift in range(0, 70, 7):
            if not has_more.any():
                break
            byte = self.data.take(self._advance(has_more, 1), mode="clip") * has_more
            zigzag |= (byte & 0x7F).astype(np.uint64) << np.uint64(shift)
            has_more = (byte >= 0x80) & self.sound
        self.sound &= ~has_more
        return (zigzag >> np.uint64(1)).astype(np.int64) ^ -(
            zigzag & np.uint64(1)
        ).astype(np.int64)

    def fixed(self, row_mask: np.ndarray, dtype: str) -> np.ndarray:
        width = np.dtype(dtype).itemsize
        byte_indices = self._advance(row_mask, width)[:, None] + np.arange(width)
        return self.data.take(byte_indices, mode="clip").view(dtype).ravel()

    def byte_strings(self, row_mask: np.ndarray) -> pa.Array:
        start = self._advance(row_mask, self.whole_numbers(row_mask))
        # In a zero-copy Arrow view of the buffer, even elements are the strings and odd ones are the gaps.
        bounds = pa.py_buffer(np.column_stack([start, self.position]).ravel())
        spans = pa.Array.from_buffers(
            pa.large_binary(),
            2 * len(row_mask) - 1,
            [None, bounds, pa.py_buffer(self.data)],
        )
        return spans.take(np.arange(0, len(spans), 2))

    def read(self, avro_type: str, row_mask: np.ndarray) -> pa.Array:
        """Read one value of the given Avro type from each selected row. Values for other rows are undefined."""
        if avro_type in ("string", "bytes"):
            return self.byte_strings(row_mask)
        if avro_type in ("int", "long"):
            numbers = self.whole_numbers(row_mask)
            return pa.array(
                numbers,
                mask=(numbers != numbers.astype(np.int32)) & (avro_type == "int"),
            )
        if avro_type == "null":
            return pa.nulls(len(row_mask))
        return pa.array(
            self.fixed(
                row_mask, {"boolean": "u1", "float": "<f4", "double": "<f8"}[avro_type]
            )
        )


def decode_records(
    bodies: pa.Array, layout: Layout, wanted: pa.Schema
) -> tuple[np.ndarray, list[pa.Array]]:
    """Return a mask of well-formed records and the ``wanted`` columns, matched by field name.

    A value is null if its field is missing, null or of an incompatible type.
    """
    decoder = _BatchDecoder(bodies)
    columns = {field.name: pa.nulls(len(bodies), field.type) for field in wanted}
    for name, avro_types, is_union in layout:
        branch = decoder.whole_numbers(np.full(len(bodies), is_union))
        decoder.sound &= (branch >= 0) & (branch < len(avro_types))
        for index, avro_type in enumerate(avro_types):
            row_mask = decoder.sound & (branch == index)
            values = decoder.read(avro_type, row_mask)
            if (
                name in columns
                and avro_type in COMPATIBLE_TYPES[str(columns[name].type)]
            ):
                columns[name] = pc.if_else(
                    row_mask, values.cast(columns[name].type, safe=False), columns[name]
                )
    return decoder.sound, list(columns.values())


def read_batches(
    batches: Iterator[pa.RecordBatch], wanted: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Replace ``body`` and ``schema_json`` with ``known_schema``, ``sound_body`` and the decoded ``wanted`` fields."""
    for batch in batches:
        schemas = batch["schema_json"].dictionary_encode()
        batch = batch.drop_columns("schema_json")
        for schema_index, schema_json in enumerate(schemas.dictionary.to_pylist()):
            rows = batch.filter(pc.equal(schemas.indices, schema_index))
            layout = parse_flat_layout(schema_json)
            is_valid, fields = decode_records(rows["body"], layout or [], wanted)
            passthrough = rows.drop_columns("body")
            yield pa.record_batch(
                [
                    *passthrough.columns,
                    pa.repeat(layout is not None, len(rows)),
                    pa.array(is_valid),
                    *fields,
                ],
                [
                    *passthrough.schema.names,
                    "known_schema",
                    "sound_body",
                    *wanted.names,
                ],
            )
