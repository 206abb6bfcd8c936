"""File-based input source for streaming jobs.

Input arrives in *deliveries*. A delivery contains the rows of every log for the next ``seq`` range, stored as
Parquet files under ``through=<highest seq>/log=<name>/``, and is published with a single rename. All streams
of a job share one directory listing, so a micro-batch always contains complete deliveries: the logs stay
aligned, and duplicates of a record land in the same micro-batch.
"""

import json
import time
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, input_file_name, lit, regexp_extract
from pyspark.sql.types import StructType

from touchline.folders import Folder
from touchline.operators.records import union_by_name
from touchline.schemas import LONG, TABLES, TEXT, merge_schemas, record
from touchline.session import overridden

_DELIVERY_PREFIX = "through="


def _list_delivery_ends(folder: Folder) -> list[int]:
    return sorted(
        int(name.removeprefix(_DELIVERY_PREFIX))
        for name in folder.names()
        if name.startswith(_DELIVERY_PREFIX)
    )


def _build_inbox_schema(logs: Sequence[str]) -> StructType:
    return merge_schemas(
        *(TABLES[name] for name in logs), record(through=LONG, log=TEXT)
    )


def _split_by_log(inbox_df: DataFrame, logs: Sequence[str]) -> dict[str, DataFrame]:
    return {
        name: inbox_df.filter(col("log") == name).select(*TABLES[name].names)
        for name in logs
    }


def input_file_delivery_end() -> Column:
    """Extract the delivery's end ``seq`` from each row's input file path. Evaluates to null after a shuffle."""
    return regexp_extract(
        input_file_name(), rf"/{_DELIVERY_PREFIX}(-?\d+)/log=[^/]+/[^/]+$", 1
    ).try_cast("long")


class Inbox:
    """A landing directory that a producer writes deliveries to and a job streams from."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._receipts = self.folder.child("_log/receipts")

    def streams(self, logs: Sequence[str]) -> dict[str, DataFrame]:
        """Return one stream per log with its declared schema. A job's first run starts at the earliest delivery."""
        self.folder.create()
        return _split_by_log(
            self.spark.readStream.schema(_build_inbox_schema(logs)).parquet(
                self.folder.path
            ),
            logs,
        )

    def deliveries(
        self, logs: Sequence[str], end_seqs: Sequence[int]
    ) -> dict[str, DataFrame]:
        """Read each log from the deliveries ending at ``end_seqs``, without listing other partitions."""
        reader = self.spark.read.schema(_build_inbox_schema(logs)).option(
            "basePath", self.folder.path
        )
        return _split_by_log(
            reader.parquet(
                *(self.folder / f"{_DELIVERY_PREFIX}{end_seq}" for end_seq in end_seqs)
            ),
            logs,
        )

    def read(self, log: str) -> DataFrame:
        """Read all delivered rows of one log, with the delivery's end ``seq`` in the ``through`` column."""
        self.folder.create()
        inbox_df = self.spark.read.schema(_build_inbox_schema([log])).parquet(
            self.folder.path
        )
        return inbox_df.filter(col("log") == log).drop("log")

    def receipts(self) -> DataFrame:
        """Return each delivery's ``through`` and its ``delivered_at`` timestamp in epoch seconds."""
        self._receipts.create()
        return self.spark.read.schema("through long, delivered_at double").json(
            self._receipts.path
        )

    def last_seq(self) -> int | None:
        """Return the end ``seq`` of the latest delivery, or None if there are no deliveries."""
        return max(_list_delivery_ends(self.folder), default=None)

    def deliver(self, logs: Mapping[str, DataFrame], through: int) -> None:
        """Publish the rows with a ``seq`` after the last delivery, up to and including ``through``.

        Idempotent: ranges that were already delivered are skipped, so a producer can safely retry.
        """
        last_seq = self.last_seq()
        if last_seq is not None and through <= last_seq:
            return
        in_range = (
            col("seq") <= through
            if last_seq is None
            else col("seq").between(last_seq + 1, through)
        )
        staged_paths = self.stage(
            {name: df.filter(in_range) for name, df in logs.items()}, lit(through)
        )
        if staged_paths:
            self.release(staged_paths[through], through)
        else:
            Folder(self.spark, self.folder / f"{_DELIVERY_PREFIX}{through}").create()

    def stage(
        self, logs: Mapping[str, DataFrame], through: Column, rows_per_file: int = 0
    ) -> dict[int, str]:
        """Write deliveries to a staging directory in one pass and return their paths, ordered by end ``seq``.

        A job reads a delivery with at most one task per file, so ``rows_per_file`` controls read parallelism.
        """
        staging_dir = Folder(self.spark, self.folder.staging_path())
        combined_df = union_by_name(
            *(df.withColumn("log", lit(name)) for name, df in logs.items())
        )
        writer = combined_df.withColumn("through", through).write.option(
            "maxRecordsPerFile", rows_per_file
        )
        # Concurrent file writers avoid sorting each task's rows by the partition columns.
        with overridden(self.spark, {"spark.sql.maxConcurrentOutputFileWriters": "8"}):
            writer.partitionBy("through", "log").parquet(staging_dir.path)
        return {
            end_seq: staging_dir / f"{_DELIVERY_PREFIX}{end_seq}"
            for end_seq in _list_delivery_ends(staging_dir)
        }

    def release(self, staged_path: str, through: int) -> None:
        """Publish a staged delivery and write its receipt."""
        receipt = json.dumps({"through": through, "delivered_at": time.time()})
        self.folder.publish(staged_path, f"{_DELIVERY_PREFIX}{through}")
        self._receipts.write_text(f"{through}.json", receipt)
