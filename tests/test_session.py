"""Test shared directories, config overrides and concurrent actions."""

import threading
from types import SimpleNamespace

import pytest

from touchline.session import (
    overridden,
    run_concurrently,
    new_scratch_dir,
    get_shared_dir,
)


def test_scratch_dirs_are_unique_and_under_configured_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: "hdfs:///shared/1234"
    )
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert new_scratch_dir(session, "job").startswith("hdfs:///shared/touchline/job-")
    assert new_scratch_dir(session, "job") != new_scratch_dir(session, "job")


def test_shared_dir_does_not_fall_back_to_local_path_on_cluster():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session)


def test_overridden_settings_are_restored(spark):
    original_conf = spark.conf.getAll
    with overridden(
        spark, {"spark.sql.shuffle.partitions": "77", "spark.touchline.made.up": "x"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "77"
    assert spark.conf.getAll == original_conf


def test_concurrent_actions_do_not_share_local_properties(spark):
    barrier = threading.Barrier(2, timeout=60)

    def set_and_get_tag(value):
        spark.sparkContext.setLocalProperty("tag", value)
        barrier.wait()
        return spark.sparkContext.getLocalProperty("tag")

    assert run_concurrently(
        spark, lambda: set_and_get_tag("a"), lambda: set_and_get_tag("b")
    ) == ["a", "b"]
