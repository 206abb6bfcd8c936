"""Parquet sinks with idempotent writes that are safe to retry after a failure.

All output is staged and then renamed into place, so failed writes are never visible and no write deletes or modifies
a file. The file system must support atomic renames, as Spark's streaming checkpoints also require.

Logs and state are written one batch at a time, as ``batch_id=<n>``. Each batch records its writer ID: a retry by the
same writer is a no-op, and a write to the same batch ID by another writer is rejected.
"""

import json
import threading
import uuid
from bisect import bisect_left, bisect_right, insort
from collections.abc import Sequence
from typing import Protocol, runtime_checkable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from touchline.folders import Folder
from touchline.schemas import LONG, MissingTable, merge_schemas, record

# Batch ID of the initial snapshot, which precedes a job's first batch.
SNAPSHOT_BATCH = -1
# Holds replaced files until retention cleanup. Parquet readers skip this folder.
SUPERSEDED_DIR = "_superseded"

_BATCH_PREFIX = "batch_id="
_BATCH_METADATA_FILE = "_batch.json"
_REPLACEABLE_MARKER = "_replaceable"


class OutputOwnershipConflict(RuntimeError):
    """The output location contains another writer's data, so writing to it would lose or duplicate rows."""


def replace_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back.

    The previous version moves to a sibling ``_superseded`` folder. Raises ``OutputOwnershipConflict`` if the path
    contains data that this function did not write.
    """
    parent, _, name = str(path).rstrip("/").rpartition("/")
    folder = Folder(df.sparkSession, parent or ".")
    table = folder.child(name)
    if not table.has(_REPLACEABLE_MARKER) and table.names():
        raise OutputOwnershipConflict(
            f"{table.path} holds data that is not an earlier version of this table"
        )
    staged = Folder(df.sparkSession, folder.staging_path())
    df.write.partitionBy(list(partition_by)).parquet(staged.path)
    staged.create_text(_REPLACEABLE_MARKER, "")
    if folder.has(name):
        folder.child(SUPERSEDED_DIR).publish(table.path, f"{name}-{uuid.uuid4().hex}")
    folder.publish(staged.path, name)
    return (
        df.sparkSession.read.schema(df.schema).parquet(table.path).select(*df.columns)
    )


@runtime_checkable
class BatchedOutput(Protocol):
    """An output that tracks its committed batches and their writers."""

    def claim(self, writer: str) -> None:
        """Set the writer ID for subsequent batches."""

    def last_batch_id(self) -> int:
        """Return the latest batch ID, or -1 if there is none."""


class _BatchStore:
    """Stores batches by ID in one folder. Without a ``schema``, a batch must be written before reading."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = list(partition_by)
        self._writer = ""
        self._ids: list[int] | None = None
        self._ids_lock = threading.Lock()

    def claim(self, writer: str) -> None:
        """Set the writer ID for subsequent batches."""
        self._writer, self._ids = writer, None

    def batch_ids(
        self, before: int | None = None, after: int | None = None
    ) -> list[int]:
        """Return the stored batch IDs in ascending order, optionally between ``after`` and ``before`` (exclusive).

        Calls with ``before`` reuse a cached folder listing, since a writer already knows the batches before its own.
        """
        with self._ids_lock:
            if before is None or self._ids is None:
                names = (
                    name
                    for name in self.folder.names()
                    if name.startswith(_BATCH_PREFIX)
                )
                self._ids = sorted(
                    int(name.removeprefix(_BATCH_PREFIX)) for name in names
                )
            start = None if after is None else bisect_right(self._ids, after)
            return self._ids[
                start : None if before is None else bisect_left(self._ids, before)
            ]

    def last_batch_id(self) -> int:
        """Return the latest batch ID, or -1 if there is none."""
        return max(self.batch_ids(), default=-1)

    def batch(self, batch_id: int) -> Folder:
        """Return the folder for a batch."""
        return self.folder.child(f"{_BATCH_PREFIX}{batch_id}")

    def notes(self, batch_id: int) -> dict:
        """Return the metadata stored with a batch."""
        batch = self.batch(batch_id)
        return (
            json.loads(batch.read_text(_BATCH_METADATA_FILE))
            if batch.has(_BATCH_METADATA_FILE)
            else {}
        )

    def is_written(self, batch_id: int) -> bool:
        """Return whether this writer committed the batch. Raises ``OutputOwnershipConflict`` if another owns it."""
        if self.folder.has(_REPLACEABLE_MARKER):
            raise OutputOwnershipConflict(
                f"{self.folder.path} holds a table that a batch job replaces"
            )
        if not self.folder.has(f"{_BATCH_PREFIX}{batch_id}"):
            return False
        if (
            batch_id != SNAPSHOT_BATCH
            and self.notes(batch_id).get("writer", self._writer) != self._writer
        ):
            raise OutputOwnershipConflict(
                f"{self.batch(batch_id).path} was written by another job or from other input"
            )
        return True

    def write(self, df: DataFrame, batch_id: int | None = None, **metadata) -> None:
        """Write a batch and its metadata unless it is already committed. ``batch_id`` defaults to the next ID."""
        self.schema = self.schema or df.schema
        if batch_id is None:
            batch_id = self.last_batch_id() + 1
        if self.is_written(batch_id):
            return
        staged = Folder(self.spark, self.folder.staging_path())
        df.select(*self.schema.names).write.partitionBy(self.partition_by).parquet(
            staged.path
        )
        staged.create_text(
            _BATCH_METADATA_FILE, json.dumps({"writer": self._writer, **metadata})
        )
        with self._ids_lock:
            self.folder.publish(staged.path, f"{_BATCH_PREFIX}{batch_id}")
            if self._ids is not None:
                insort(self._ids, batch_id)

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch_id`` column."""
        reader = self.spark.read.option("basePath", self.folder.path)
        paths = [self.batch(batch_id).path for batch_id in batch_ids]
        if self.schema:
            schema = merge_schemas(self.schema, record(batch_id=LONG))
            if not batch_ids:
                return (
                    self.spark.range(1)
                    .select(lit(None).cast(schema).alias("row"))
                    .select("row.*")
                    .limit(0)
                )
            return reader.schema(schema).parquet(*paths).select(*schema.names)
        if not batch_ids:
            raise MissingTable(f"no table is stored at {self.folder.path}")
        return reader.parquet(*paths)


class AppendLog(_BatchStore):
    """An append-only log of batches. Any Parquet reader can read the folder as one table."""

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, or only those written before the given batch."""
        return self.read_batches(self.batch_ids(before)).drop("batch_id")

    def append_new(self, df: DataFrame) -> None:
        """Append only rows with a new ``seq``, so reloading the same or an extended input adds no duplicates."""
        if existing_ids := self.batch_ids():
            df = df.join(
                self.read_batches(existing_ids).select("seq"), "seq", "left_anti"
            ).select(*df.columns)
        self.write(df, max(existing_ids, default=-1) + 1)


class TimeSlotLog(AppendLog):
    """A log of rows with a time ``slot`` that can read recent slots without scanning older batches.

    A high-water mark (the latest slot so far) is recorded for each batch. Batch IDs must be consecutive.
    """

    def append(self, df: DataFrame, batch_id: int) -> tuple[int, int] | None:
        """Write a batch and return its minimum and maximum slot, or None if it is empty."""
        self.write(df, batch_id)
        min_slot, max_slot = (
            self.read_batches([batch_id]).agg(F.min("slot"), F.max("slot")).first()
        )
        candidates = [
            slot
            for slot in (max_slot, self._newest_slot(batch_id - 1))
            if slot is not None
        ]
        if candidates and self._newest_slot(batch_id) is None:
            self.folder.write_text(f"_newest_slot_{batch_id}", str(max(candidates)))
        return None if min_slot is None else (min_slot, max_slot)

    def read_from(self, min_slot: int, last_batch_id: int) -> DataFrame:
        """Read rows with ``slot >= min_slot`` from batches up to and including ``last_batch_id``."""
        start_id = last_batch_id + 1
        while (
            max_slot := self._newest_slot(start_id - 1)
        ) is not None and max_slot >= min_slot:
            start_id -= 1
        return (
            self.read_batches(range(start_id, last_batch_id + 1))
            .filter(col("slot") >= min_slot)
            .drop("batch_id")
        )

    def _newest_slot(self, batch_id: int) -> int | None:
        name = f"_newest_slot_{batch_id}"
        return int(self.folder.read_text(name)) if self.folder.has(name) else None


class SnapshotTable(_BatchStore):
    """Job state stored as one full snapshot per batch. Earlier snapshots are kept for retries."""

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the latest one before the given batch."""
        return self.read_batches(self.batch_ids(before)[-1:]).drop("batch_id")

    def superseded(self) -> list[str]:
        """List folders eligible for retention cleanup: all but the latest snapshot and the one a retry would read."""
        return [self.batch(batch_id).path for batch_id in self.batch_ids()[:-2]]
