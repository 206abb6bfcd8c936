"""Shared settings, lifecycle management and micro-batch handling for streaming jobs.

All outputs and state are written under the micro-batch id, and each batch reads only state from earlier ids.
Retries are therefore deterministic and idempotent: a batch that Spark reruns after a failure produces the same
results and writes no duplicates.
"""

import logging
import time
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, isnotnull, struct
from pyspark.sql.streaming import StreamingQuery

from touchline.folders import Folder
from touchline.functions.clock import epoch_micros, to_micros
from touchline.operators.records import union_by_name
from touchline.session import (
    cached,
    estimate_size_bytes,
    overridden,
    get_shuffle_partitions,
)
from touchline.sinks.tables import AppendLog, BatchedOutput
from touchline.sources.inbox import Inbox, input_file_delivery_end
from touchline.streaming.backlog import BacklogStore, split_into_steps

SERVICE_TRIGGER_INTERVAL = "250 milliseconds"
STOP_GRACE_PERIOD = timedelta(seconds=25)
BATCH_BYTES_PER_PARTITION = 128 * 1024 * 1024

_LOG = logging.getLogger(__name__)

# On a mounted file system, the default checkpoint file manager spawns several shell processes per file rename.
_LOCAL_STATE_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class JobSettings:
    """Input, output and state locations for a job, plus tuning options.

    ``partitions`` overrides the session's shuffle partitions inside ``running``. ``clock_slack`` applies only to
    log-time jobs: it is the allowed lateness of ``logged_at`` relative to earlier deliveries. These jobs wait
    that much longer, and write any rows that exceed it to their ``late_rows`` output.
    A backlog whose Spark size estimate exceeds ``max_batch_bytes`` is split into batches at delivery boundaries.
    The default limit is ``BATCH_BYTES_PER_PARTITION`` per shuffle partition.
    """

    inbox: str
    output_dir: str
    state_dir: str
    partitions: int | None = None
    clock_slack: timedelta = timedelta(seconds=1)
    max_batch_bytes: int | None = None

    @classmethod
    def under(cls, base_dir: str, **kwargs) -> "JobSettings":
        """Create settings with the inbox, output and state directories under ``base_dir``."""
        return cls(
            f"{base_dir}/inbox", f"{base_dir}/output", f"{base_dir}/state", **kwargs
        )


class StreamJob(ABC):
    """Base class for jobs that stream ``logs`` from an inbox and resume from their checkpoint on restart."""

    logs: ClassVar[tuple[str, ...]]

    def __init__(self, spark: SparkSession, settings: JobSettings):
        self.spark = spark
        self.settings = settings
        self._inbox = Inbox(spark, settings.inbox)
        self.output = Folder(spark, settings.output_dir)
        self.state = Folder(spark, settings.state_dir)

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply row-level transformations to the streams, one per log, to build the input of ``write_batch``."""

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to the job's outputs and state."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output."""

    @property
    def is_finished(self) -> bool:
        """Whether the job has flushed its buffered rows and can no longer accept input."""
        return self.state.has("final_batch_id")

    def start(
        self, *, until_caught_up: bool = False, interval: str = "0 seconds"
    ) -> StreamingQuery:
        """Start the query. It runs until stopped or, with ``until_caught_up``, until the available input is read."""
        if self.is_finished:
            raise RuntimeError(
                f"the input of the job in {self.state.path} was declared finished"
            )
        stream = self.transform(*self._inbox.streams(self.logs).values())
        first_batch_id = self._reserve_batch_id("first_batch_id")
        backlogs = BacklogStore(self.state.child("backlogs"))
        writer = stream.writeStream.foreachBatch(
            partial(self._run_batch, first_batch_id, backlogs)
        )
        writer = (
            writer.trigger(availableNow=True)
            if until_caught_up
            else writer.trigger(processingTime=interval)
        )
        with overridden(
            self.spark, _LOCAL_STATE_SETTINGS if self.state.is_local() else {}
        ):
            return writer.option(
                "checkpointLocation", self.state / "checkpoint"
            ).start()

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        self.start(until_caught_up=True).awaitTermination()

    def finish(self) -> None:
        """Signal end of input to a stopped job. Jobs that buffer rows flush them."""

    def _run_batch(
        self,
        first_batch_id: int,
        backlogs: BacklogStore,
        batch: DataFrame,
        epoch_id: int,
    ) -> None:
        batch_id = first_batch_id + backlogs.batches_before(epoch_id)
        # A micro-batch that started unsplit must stay unsplit on retry, even if the size limit has since been lowered.
        if (
            epoch_id not in backlogs
            and (steps := self._steps(batch))
            and self._next_batch_id() <= batch_id
        ):
            backlogs.add(epoch_id, steps)
        if epoch_id in backlogs:
            for step, delivery_ends in backlogs.remaining(epoch_id):
                self._write_timed(self._delivered(delivery_ends), batch_id + step)
                backlogs.finish(epoch_id, step)
        else:
            # A streaming query has its own session. Starting the union from the job's session runs the batch there
            # instead, with the same configuration as the job's stored tables.
            self._write_timed(
                union_by_name(self.spark.sql("SELECT 1 LIMIT 0").select(), batch),
                batch_id,
            )

    def _steps(self, batch: DataFrame) -> list[list[int]]:
        """Split an oversized micro-batch into groups of deliveries that cover exactly its rows, or return ``[]``."""
        max_bytes = (
            self.settings.max_batch_bytes
            or BATCH_BYTES_PER_PARTITION * get_shuffle_partitions(self.spark)
        )
        if (size_bytes := estimate_size_bytes(batch)) <= max_bytes:
            return []
        row_counts = dict(
            batch.groupBy(input_file_delivery_end().alias("through")).count().collect()
        )
        total_rows = sum(row_counts.values())
        steps = (
            []
            if None in row_counts
            else split_into_steps(row_counts, total_rows * max_bytes / size_bytes)
        )
        return (
            steps
            if len(steps) > 1
            and self._delivered(list(row_counts)).count() == total_rows
            else []
        )

    def _delivered(self, delivery_ends: list[int]) -> DataFrame:
        return self.transform(
            *self._inbox.deliveries(self.logs, delivery_ends).values()
        )

    def _write_timed(self, batch: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        self.write_batch(batch, batch_id)
        _LOG.info(
            "%s wrote batch %d in %.1f s",
            type(self).__name__,
            batch_id,
            time.monotonic() - start_time,
        )

    def _final_batch_id(self) -> int:
        """Reserve the batch id for the ``finish`` flush. This blocks restarts, as the flush cannot be undone."""
        return self._reserve_batch_id("final_batch_id")

    def _reserve_batch_id(self, state_key: str) -> int:
        """Claim the job's outputs and return the id under ``state_key``, storing the next unused id on first call.

        Spark numbers a new job's batches from 0, and outputs inherited from a previous job would reject those ids.
        """
        if not self.state.has("identity"):
            self.state.write_text(
                "identity", f"{type(self).__name__}-{uuid.uuid4().hex}"
            )
        writer_id = self.state.read_text("identity")
        for output in self._outputs():
            output.claim(writer_id)
        if not self.state.has(state_key):
            self.state.write_text(state_key, str(self._next_batch_id()))
        return int(self.state.read_text(state_key))

    def _outputs(self) -> list[BatchedOutput]:
        return [
            output
            for output in vars(self).values()
            if isinstance(output, BatchedOutput)
        ]

    def _next_batch_id(self) -> int:
        return (
            max((output.last_batch_id() for output in self._outputs()), default=-1) + 1
        )


class LogTimeJob(StreamJob):
    """Base class for jobs that wait for log time (``logged_at``) to advance, allowing ``clock_slack`` of lateness."""

    def __init__(self, spark: SparkSession, settings: JobSettings):
        super().__init__(spark, settings)
        self.late_rows = AppendLog(
            spark,
            self.output / "late_rows",
            "seq long, event_id string, bet_id string, logged_at timestamp_ntz",
        )

    def report_late(
        self,
        df: DataFrame,
        min_time: int | None,
        prev_max_time: int | None,
        batch_id: int,
    ) -> None:
        """Record late rows that the output of earlier batches may have missed. Times are in epoch microseconds."""
        slack = to_micros(self.settings.clock_slack)
        if (
            min_time is not None
            and prev_max_time is not None
            and min_time < prev_max_time - slack
        ):
            self.late_rows.write(
                df.filter(epoch_micros("logged_at") < prev_max_time - slack).distinct(),
                batch_id,
            )
            lag = timedelta(microseconds=prev_max_time - min_time)
            _LOG.warning(
                "logged_at ran back by %s, beyond the clock slack; see %s",
                lag,
                self.late_rows.folder.path,
            )


@contextmanager
def running(job: StreamJob, interval: str = "0 seconds") -> Iterator[StreamingQuery]:
    """Run a job for the duration of a ``with`` block, which is entered once all available input is processed."""
    partitions = job.settings.partitions
    with overridden(
        job.spark,
        {"spark.sql.shuffle.partitions": str(partitions)} if partitions else {},
    ):
        query = job.start(interval=interval)
        try:
            query.processAllAvailable()
            yield query
        finally:
            query.stop()


def stop_after_batch(
    query: StreamingQuery, grace: timedelta = STOP_GRACE_PERIOD
) -> None:
    """Stop a query after its current micro-batch commits. A batch that exceeds ``grace`` is rerun on restart."""
    deadline = time.monotonic() + grace.total_seconds()
    last_progress = _get_last_progress_time(query)
    while (
        query.status["isTriggerActive"]
        and _get_last_progress_time(query) == last_progress
        and time.monotonic() < deadline
    ):
        time.sleep(0.1)
    query.stop()


def _get_last_progress_time(query: StreamingQuery) -> str | None:
    progress = query.lastProgress
    return progress["timestamp"] if progress else None


def multiplex_streams(**streams: DataFrame) -> DataFrame:
    """Union several streams for one ``write_batch``, nesting each row in a struct column named after its stream."""
    return union_by_name(
        *(df.select(struct("*").alias(name)) for name, df in streams.items())
    )


def part(batch: DataFrame, stream_name: str) -> DataFrame:
    """Extract one stream's rows from a batch built by ``multiplex_streams``."""
    return batch.filter(isnotnull(stream_name)).select(f"{stream_name}.*")


@contextmanager
def computed(batch: DataFrame, **totals: Column) -> Iterator[dict[str, int]]:
    """Materialize and cache a micro-batch for the duration of a ``with`` block.

    Yields a dict with the row count of each multiplexed stream and the value of each aggregate in ``totals``.
    """
    row_counts = (count(name).alias(name) for name in batch.columns)
    with cached(batch):
        yield batch.agg(
            *row_counts, *(agg_expr.alias(name) for name, agg_expr in totals.items())
        ).first().asDict()
