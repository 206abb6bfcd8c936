"""Parquet tables with one row per key, merged incrementally at a cost that scales with the batch size.

Both table types hash rows into *buckets* by key and add buckets as they grow, so a batch reads only the few files
that can contain its keys.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, min_by, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from touchline.folders import Folder
from touchline.operators.records import latest_by_key, union_by_name
from touchline.schemas import FLAG, LONG, merge_schemas, record
from touchline.sinks.tables import SNAPSHOT_BATCH, SUPERSEDED_DIR, AppendLog

BUCKET_BYTES_SETTING = "spark.touchline.bucketBytes"
DEFAULT_BUCKET_BYTES = 8 * 1024 * 1024

# Compact once pending changes fill this many buckets. A segment is included if it is at most this many times the
# size of the data being compacted.
_COMPACTION_FACTOR = 4


class _BucketedTable:
    """Base class for hash-bucketed tables. ``first_wins`` columns keep the values first written for their key."""

    def __init__(
        self,
        spark: SparkSession,
        keys: Sequence[str],
        schema: StructType | str,
        bucket_by: Sequence[str] = (),
        first_wins: Sequence[str] = (),
    ):
        self.spark = spark
        self.keys = list(keys)
        self.bucket_by = list(bucket_by or keys)
        self.first_wins = list(first_wins)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.bucket_bytes = int(
            spark.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES))
        )

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(xxhash64(*self.bucket_by), lit(num_buckets))

    def _buckets_for(self, size_bytes: int) -> int:
        """Return a power-of-two bucket count, so a key's bucket maps to any smaller count by modulo."""
        return 1 << (size_bytes // self.bucket_bytes).bit_length()

    def _touched(self, df: DataFrame, num_buckets: int) -> list[int]:
        if num_buckets == 1:
            return [0]
        return [
            bucket
            for (bucket,) in df.select(self._bucket(num_buckets)).distinct().collect()
        ]

    def _dealt(self, df: DataFrame, num_buckets: int) -> DataFrame:
        return df.withColumn("bucket", self._bucket(num_buckets)).hint(
            "rebalance", "bucket"
        )

    def _resolved(self, versions: DataFrame) -> DataFrame:
        """Deduplicate row versions to one row per key, ordering by ``batch_id``."""
        if not self.first_wins:
            return latest_by_key(versions, self.keys, ["batch_id"])
        last = max_by(
            struct(*versions.drop(*self.keys, *self.first_wins).columns), "batch_id"
        ).alias("last")
        first = min_by(struct(*self.first_wins), "batch_id").alias("first")
        return (
            versions.groupBy(*self.keys)
            .agg(last, first)
            .select(*self.keys, "last.*", "first.*")
        )


def _open_bucketed_log(spark: SparkSession, path: str, schema: StructType) -> AppendLog:
    return AppendLog(
        spark, path, merge_schemas(schema, record(bucket=LONG)), partition_by=["bucket"]
    )


def _list_existing_buckets(folder: Folder, bucket_ids: Sequence[int]) -> list[str]:
    return [
        name
        for name in (f"bucket={bucket}" for bucket in sorted(set(bucket_ids)))
        if folder.has(name)
    ]


class _Segment(NamedTuple):
    batch_id: int
    buckets: int
    size: int | None = None


class MergeOnReadTable(_BucketedTable):
    """A table supporting upserts and deletes. Merges append changes, and row versions are resolved on read.

    Changes are compacted into a bucketed *segment* after ``compact_after`` merges, or sooner if they are large. An
    older segment is rewritten only when newer data approaches its size, which limits both the segment count and
    write amplification. ``bucket_by`` is the subset of key columns used for lookups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | str,
        *,
        bucket_by: Sequence[str] = (),
        first_wins: Sequence[str] = (),
        compact_after: int = 16,
    ):
        super().__init__(spark, keys, schema, bucket_by, first_wins)
        self.compact_after = compact_after
        self.changes = AppendLog(
            spark, f"{path}/changes", merge_schemas(self.schema, record(deleted=FLAG))
        )
        self.segments = _open_bucketed_log(
            spark, f"{path}/segments", self.changes.schema
        )

    def claim(self, writer: str) -> None:
        """Set the writer ID for subsequent merges."""
        self.changes.claim(writer)

    def last_batch_id(self) -> int:
        """Return the batch ID of the latest merge, or -1 if there is none."""
        return max(self.segments.last_batch_id(), self.changes.last_batch_id())

    def load(self, df: DataFrame) -> None:
        """Load the initial snapshot. Subsequent calls are no-ops."""
        self.merge(df, SNAPSHOT_BATCH)

    def merge(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert the changes, deleting keys where ``deleted`` is true. Expects one row per key."""
        if "deleted" not in changes.columns:
            changes = changes.withColumn("deleted", lit(False))
        self.changes.write(changes, batch_id)
        segments, pending_ids = self._parts(batch_id + 1)
        size_bytes = sum(
            self.changes.batch(pending_id).size() for pending_id in pending_ids
        )
        if (
            len(pending_ids) >= self.compact_after
            or size_bytes >= _COMPACTION_FACTOR * self.bucket_bytes
        ):
            self._fold(segments, pending_ids, size_bytes)

    def read(
        self,
        before: int | None = None,
        key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
        near: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current table, or its state before the given batch.

        ``key_filter`` filters rows by key before versions are resolved. ``near`` prunes buckets, as in ``versions``.
        """
        return (
            self._resolved(key_filter(self.versions(before, near)))
            .filter("NOT deleted")
            .select(*self.schema.names)
        )

    def lookup(self, wanted: DataFrame, before: int | None = None) -> DataFrame:
        """Return the stored rows whose key appears in ``wanted``."""
        keys = wanted.select(*self.keys).distinct()
        return self.read(
            before, lambda df: df.join(keys, self.keys, "left_semi"), near=wanted
        )

    def growth(self, batch_id: int) -> int:
        """Return the net change in row count from a batch, or 0 if the batch was not written."""
        if not self.changes.is_written(batch_id):
            return 0
        changes = self.changes.read_batches([batch_id])
        versions = self.versions(batch_id, near=changes).join(
            changes.select(*self.keys), self.keys, "left_semi"
        )
        replaced = versions.groupBy(*self.keys).agg(
            max_by("deleted", "batch_id").alias("deleted")
        )
        deltas = union_by_name(
            changes.selectExpr("deleted", "1 AS sign"),
            replaced.selectExpr("deleted", "-1 AS sign"),
        )
        return deltas.filter("NOT deleted").agg(F.sum("sign")).first()[0] or 0

    def versions(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Return the row versions that ``read`` resolves, including outdated rows and tombstones.

        If given, ``near`` must have the ``bucket_by`` columns. Buckets that none of its rows hash to are pruned.
        """
        return self._versions(*self._parts(before), near)

    def superseded(self) -> list[str]:
        """List folders eligible for retention cleanup: those not needed by readers or a retry of the last merge."""
        segments, _ = self._parts(self.last_batch_id())
        live_ids = [segment.batch_id for segment in segments]
        if not live_ids:
            return []
        stale = [
            self.segments.batch(n)
            for n in self.segments.batch_ids(before=live_ids[-1])
            if n not in live_ids
        ]
        return [
            folder.path
            for folder in [
                *stale,
                *map(self.changes.batch, self.changes.batch_ids(live_ids[-1] + 1)),
            ]
        ]

    def _parts(self, before: int | None) -> tuple[list[_Segment], list[int]]:
        """Return the live segments, oldest first, and the IDs of the batches pending compaction."""
        segments = []
        for latest_id in self.segments.batch_ids(before)[-1:]:
            metadata = self.segments.notes(latest_id)
            segments = [
                *(_Segment(*older) for older in metadata["older"]),
                _Segment(latest_id, metadata["buckets"]),
            ]
        return segments, self.changes.batch_ids(
            before, after=segments[-1].batch_id if segments else None
        )

    def _versions(
        self,
        segments: Sequence[_Segment],
        pending_ids: Sequence[int],
        near: DataFrame | None,
    ) -> DataFrame:
        dfs = [self.changes.read_batches(pending_ids)]
        buckets = (
            None
            if near is None
            else self._touched(near, max((s.buckets for s in segments), default=1))
        )
        for segment in segments:
            folder = self.segments.batch(segment.batch_id)
            names = (
                [""]
                if buckets is None
                else _list_existing_buckets(
                    folder, [n % segment.buckets for n in buckets]
                )
            )
            if names:
                df = self.spark.read.schema(self.changes.schema).parquet(
                    *(folder / name for name in names)
                )
                dfs.append(
                    df.drop("bucket").withColumn("batch_id", lit(segment.batch_id))
                )
        return union_by_name(*dfs)

    def _fold(
        self, segments: list[_Segment], pending_ids: list[int], size_bytes: int
    ) -> None:
        older = [
            s._replace(size=s.size or self.segments.batch(s.batch_id).size())
            for s in segments
        ]
        while older and older[-1].size <= _COMPACTION_FACTOR * size_bytes:
            size_bytes += older.pop().size
        df = self._resolved(
            self._versions(segments[len(older) :], pending_ids, near=None)
        )
        # Keep tombstones as long as an older segment may still contain their keys.
        df = df if older else df.filter("NOT deleted")
        num_buckets = self._buckets_for(size_bytes)
        self.segments.write(
            self._dealt(df, num_buckets),
            pending_ids[-1],
            buckets=num_buckets,
            older=older,
        )


class CopyOnWriteTable(_BucketedTable):
    """A table supporting upserts. Between merges, any Parquet reader sees exactly the current rows.

    A merge rewrites the affected buckets to a staging location and then swaps them in. This costs more than merging
    into a ``MergeOnReadTable``, and a read that overlaps a swap must be retried. The next merge completes an
    interrupted swap.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | str,
        *,
        first_wins: Sequence[str] = (),
    ):
        super().__init__(spark, keys, schema, first_wins=first_wins)
        self.folder = Folder(spark, path)
        self.rewrites = _open_bucketed_log(
            spark, self.folder / "_rewrites", self.schema
        )

    def claim(self, writer: str) -> None:
        """Set the writer ID for subsequent merges."""
        self.rewrites.claim(writer)

    def last_batch_id(self) -> int:
        """Return the batch ID of the latest merge, or -1 if there is none."""
        return self.rewrites.last_batch_id()

    def read(self) -> DataFrame:
        """Read the current rows."""
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.folder.path)
            .select(*self.schema.names)
        )

    def load(self, df: DataFrame) -> None:
        """Load the initial snapshot. Subsequent calls are no-ops."""
        self.merge(df, SNAPSHOT_BATCH)

    def merge(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert the changes. Expects one row per key."""
        if not self.rewrites.is_written(batch_id):
            num_buckets = 1
            for previous_id in self.rewrites.batch_ids(before=batch_id)[-1:]:
                num_buckets = self._swap_in(previous_id)
            self._rewrite(changes.select(*self.schema.names), batch_id, num_buckets)
        self._swap_in(batch_id)

    def _rewrite(self, changes: DataFrame, batch_id: int, num_buckets: int) -> None:
        replaced = _list_existing_buckets(
            self.folder, self._touched(changes, num_buckets)
        )
        sizes = [self.folder.child(name).size() for name in replaced]
        # Rows are evenly distributed, so estimate the table size from the affected buckets.
        size = num_buckets * sum(sizes) // max(
            len(sizes), 1
        ) + changes.count() * 8 * len(self.schema)
        if self._buckets_for(size) > num_buckets:
            replaced, num_buckets = _list_existing_buckets(
                self.folder, range(num_buckets)
            ), self._buckets_for(size)
        versions = [changes.withColumn("batch_id", lit(1))]
        if replaced:
            existing = self.spark.read.schema(self.schema).parquet(
                *(self.folder / name for name in replaced)
            )
            versions.append(existing.withColumn("batch_id", lit(0)))
        merged = self._dealt(self._resolved(union_by_name(*versions)), num_buckets)
        self.rewrites.write(merged, batch_id, buckets=num_buckets, replaced=replaced)

    def _swap_in(self, batch_id: int) -> int:
        """Idempotently publish a merge's staged buckets and return the table's resulting bucket count."""
        staged = self.rewrites.batch(batch_id)
        metadata = self.rewrites.notes(batch_id)
        superseded = self.folder.child(f"{SUPERSEDED_DIR}/{batch_id}")
        replaced = set(metadata["replaced"])
        if not staged.has("_swapped"):
            for name in replaced | {
                name for name in staged.names() if name.startswith("bucket=")
            }:
                if name in replaced and not superseded.has(name):
                    superseded.publish(self.folder / name, name)
                if staged.has(name):
                    self.folder.publish(staged / name, name)
            staged.create_text("_swapped", "")
        return metadata["buckets"]
