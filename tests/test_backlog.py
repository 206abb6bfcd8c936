"""Test that a backlog is processed in batches of whole deliveries, and that batching does not affect the output."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.compare import assert_same_rows
from tests.support.story import ScenarioBuilder
from touchline.sources.inbox import Inbox
from touchline.streaming.backlog import split_into_steps
from touchline.streaming.job import JobSettings
from touchline.streaming.offers import OffersJob

OFFERED_BETS = [("a",), ("a",), ("b",), ("b",), ("b",), ("c",)]


def track_written_batches(job, fail_after=None):
    """Patch the job to record written batch IDs in the returned list and fail after writing batch ``fail_after``."""
    batch_ids = []
    original_write_batch = job.write_batch

    def write_batch(batch, batch_id):
        original_write_batch(batch, batch_id)
        batch_ids.append(batch_id)
        if batch_id == fail_after:
            raise RuntimeError("lost before the commit")

    job.write_batch = write_batch
    return batch_ids


def deliver(spark, settings, *end_seqs):
    scenario = (
        ScenarioBuilder()
        .rule()
        .bet("a")
        .event()
        .bet("b")
        .event()
        .settle("a")
        .event()
        .bet("c")
        .event()
    )
    for end_seq in end_seqs:
        Inbox(spark, settings.inbox).deliver(scenario.frames(spark), through=end_seq)


def test_steps_preserve_order_and_never_split_a_delivery():
    assert split_into_steps({30: 25, 10: 4, 20: 6, 40: 1, 50: 9, 60: 1}, 10) == [
        [10, 20],
        [30],
        [40, 50],
        [60],
    ]
    assert split_into_steps({}, 10) == []


def test_resumes_failed_step_with_different_limit_then_processes_later_batches(
    spark, tmp_path
):
    settings = JobSettings.under(tmp_path)
    deliver(spark, settings, 3, 5, 7)
    failing_job = OffersJob(spark, replace(settings, max_batch_bytes=1))
    track_written_batches(failing_job, fail_after=1)
    with pytest.raises(StreamingQueryException, match="lost before the commit"):
        failing_job.catch_up()

    job = OffersJob(spark, settings)
    batch_ids = track_written_batches(job)
    job.catch_up()
    deliver(spark, settings, 9)
    job.catch_up()
    assert batch_ids == [1, 2, 3]
    assert_same_rows(job.result().select("bet_id"), OFFERED_BETS)


def test_uncommitted_batch_is_not_split_on_retry(spark, tmp_path):
    settings = JobSettings.under(tmp_path)
    deliver(spark, settings, 5, 9)
    failing_job = OffersJob(spark, settings)
    track_written_batches(failing_job, fail_after=0)
    with pytest.raises(StreamingQueryException, match="lost before the commit"):
        failing_job.catch_up()

    job = OffersJob(spark, replace(settings, max_batch_bytes=1))
    batch_ids = track_written_batches(job)
    job.catch_up()
    assert batch_ids == [0]
    assert_same_rows(job.result().select("bet_id"), OFFERED_BETS)
