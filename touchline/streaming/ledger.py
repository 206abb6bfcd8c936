"""Commit log that tracks a job's progress, for monitoring and for takeover by another job."""

import json
import time

from pyspark.sql import DataFrame, SparkSession

from touchline.folders import Folder
from touchline.sinks.tables import OutputOwnershipConflict

ENTRY_SCHEMA = "batch_id long, run_no int, first_seq long, committed_seq long, batch_rows long, committed_at double"

_SUFFIX = ".json"


class CommitLedger:
    """Stores one small JSON file per batch, written after all of the batch's other outputs.

    ``run_no`` counts the jobs that have written to the output, and ``committed_at`` is in epoch seconds.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)
        self._run = {"writer": "", "run_no": 1}

    def claim(self, writer_id: str) -> None:
        """Set the writer for subsequent entries, starting a new run if it differs from the latest entry's writer."""
        latest = self.last_entry()
        self._run = {
            "writer": writer_id,
            "run_no": (
                latest["run_no"] + (latest["writer"] != writer_id) if latest else 1
            ),
        }

    def last_batch_id(self) -> int:
        """Return the id of the latest committed batch, or -1 if there is none."""
        entry_files = (name for name in self.folder.names() if name.endswith(_SUFFIX))
        return max(
            (int(name.removesuffix(_SUFFIX)) for name in entry_files), default=-1
        )

    def last_entry(self) -> dict | None:
        """Return the entry for the latest committed batch, or ``None`` if there is none."""
        return self.entry(self.last_batch_id())

    def entry(self, batch_id: int) -> dict | None:
        """Return the entry for a batch, or ``None`` if it has not been committed."""
        file_name = f"{batch_id}{_SUFFIX}"
        return (
            json.loads(self.folder.read_text(file_name))
            if self.folder.has(file_name)
            else None
        )

    def commit(self, batch_id: int, **metrics: int) -> None:
        """Mark a batch as committed. Idempotent for the same writer."""
        if (existing_entry := self.entry(batch_id)) is None:
            entry = {
                "batch_id": batch_id,
                **self._run,
                **metrics,
                "committed_at": time.time(),
            }
            self.folder.write_text(f"{batch_id}{_SUFFIX}", json.dumps(entry))
        elif existing_entry["writer"] != self._run["writer"]:
            raise OutputOwnershipConflict(
                f"another job committed batch {batch_id} in {self.folder.path}"
            )

    def read(self, schema: str = ENTRY_SCHEMA) -> DataFrame:
        """Read all ledger entries into a DataFrame."""
        self.folder.create()
        return self.folder.spark.read.schema(schema).json(self.folder.path)
