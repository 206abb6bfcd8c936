"""Tests that table writes are atomic, idempotent per batch, and preserve existing data."""

import shutil

import duckdb
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.support.compare import assert_same_rows
from tests.support.tables import create_df
from touchline.folders import Folder
from touchline.schemas import (
    OFFER,
    TEXT,
    MissingTable,
    SchemaMismatch,
    merge_schemas,
    record,
)
from touchline.sinks.keyed_table import (
    BUCKET_BYTES_SETTING,
    MergeOnReadTable,
    CopyOnWriteTable,
)
from touchline.sinks.offers_table import OffersTable, copy_as_offers_table
from touchline.sinks.tables import (
    AppendLog,
    OutputOwnershipConflict,
    TimeSlotLog,
    replace_table,
)


def test_batch_write_is_idempotent_and_readable_as_plain_parquet(spark, tmp_path):
    log = AppendLog(spark, tmp_path)
    for batch_id in (0, 1, 1):
        log.write(spark.range(batch_id, batch_id + 1), batch_id)
    assert_same_rows(spark.read.parquet(str(tmp_path)), [(0, 0), (1, 1)])
    assert_same_rows(log.read(before=1), [(0,)])


def test_time_slot_log_prunes_old_batches_when_reading_recent_slots(spark, tmp_path):
    log = TimeSlotLog(spark, tmp_path, "slot long")
    batches = [[], [1, 2], [3, 6], [], [4], [7]]
    slot_ranges = [
        log.append(create_df(spark, zip(slots), log.schema), batch_id)
        for batch_id, slots in enumerate(batches)
    ]
    assert slot_ranges == [None, (1, 2), (3, 6), None, (4, 4), (7, 7)]
    assert_same_rows(log.read_from(4, last_batch_id=4), [(4,), (6,)])
    assert all(
        "batch_id=5" in path for path in log.read_from(7, last_batch_id=5).inputFiles()
    )


def test_second_writer_cannot_overwrite_existing_batch(spark, tmp_path):
    first = AppendLog(spark, tmp_path)
    second = AppendLog(spark, tmp_path)
    first.claim("first")
    second.claim("second")
    first.write(spark.range(1), 0)
    with pytest.raises(OutputOwnershipConflict, match="another job"):
        second.write(spark.range(2), 0)


def test_failed_write_preserves_previous_version(spark, tmp_path):
    path = f"{tmp_path}/table"
    replace_table(spark.range(2), path)
    with pytest.raises((PySparkException, Py4JJavaError)):
        replace_table(
            spark.range(100).selectExpr(
                "IF(id = 99, raise_error('disk on fire'), id) AS id"
            ),
            path,
        )
    assert spark.read.parquet(path).count() == 2
    assert (
        replace_table(spark.range(3), path).count()
        == spark.read.parquet(path).count()
        == 3
    )


@pytest.fixture
def small_buckets(spark):
    session = spark.newSession()
    session.conf.set(BUCKET_BYTES_SETTING, 16 * 1024)
    return session


def create_key_value_df(spark, start, end, salt=0):
    return spark.range(start, end, numPartitions=1).selectExpr(
        "id AS key", f"xxhash64(id, {salt}) AS value"
    )


@pytest.mark.parametrize("loaded", [2, 8000])
def test_merge_results_survive_compaction_and_retention(
    small_buckets, tmp_path, loaded
):
    table = MergeOnReadTable(
        small_buckets, tmp_path, ["key"], "key long, value long", compact_after=2
    )
    table.load(create_key_value_df(small_buckets, 0, loaded))
    expected = dict(table.read().collect())
    for batch_id in range(7):
        previous_snapshot = dict(expected)
        changes = [
            (batch_id % 3, batch_id, False),
            ((batch_id + 1) % 3, None, True),
            (10 + batch_id, None, True),
        ]
        table.merge(create_df(small_buckets, changes, table.changes.schema), batch_id)
        expected[changes[0][0]] = batch_id
        for key, _, _ in changes[1:]:
            expected.pop(key, None)

    assert len(table.superseded()) >= 7
    for path in table.superseded():
        shutil.rmtree(path)
    assert_same_rows(table.read(), list(expected.items()))
    assert_same_rows(table.read(before=6), list(previous_snapshot.items()))
    assert_same_rows(
        table.lookup(create_key_value_df(small_buckets, 0, 20)),
        [row for row in expected.items() if row[0] < 20],
    )


def test_batch_io_cost_is_constant_as_table_and_history_grow_tenfold(
    small_buckets, tmp_path, monkeypatch
):
    listed_paths, original_names = [], Folder.names
    monkeypatch.setattr(
        Folder,
        "names",
        lambda folder: listed_paths.append(folder.path) or original_names(folder),
    )

    def measure_io_cost(scale):
        path = tmp_path / str(scale)
        batch_df = create_key_value_df(small_buckets, 7, 8, salt=1)
        table = MergeOnReadTable(
            small_buckets, path, ["key"], batch_df.schema, compact_after=2
        )
        table.load(create_key_value_df(small_buckets, 0, 8000 * scale))
        for batch_id in range(2 * scale):
            table.merge(batch_df, batch_id)
        listed_paths.clear()
        existing_files = set(path.rglob("part-*"))
        input_files = table.lookup(batch_df, before=2 * scale).inputFiles()
        table.merge(batch_df, 2 * scale)
        bytes_read = sum(Folder(small_buckets, file).size() for file in input_files)
        return (
            len(input_files),
            len(set(path.rglob("part-*")) - existing_files),
            len(listed_paths),
            bytes_read < 32 * 1024,
        )

    assert measure_io_cost(1) == measure_io_cost(10) == (2, 1, 0, True)


def read_raw_rows(path):
    return duckdb.sql(f"SELECT key, value FROM '{path}/bucket=*/*.parquet'").fetchall()


def test_copy_on_write_table_is_externally_readable_and_rewrites_only_affected_buckets(
    small_buckets, tmp_path
):
    table = CopyOnWriteTable(small_buckets, tmp_path, ["key"], "key long, value long")
    expected = {}
    for batch_id, (start, end) in enumerate(
        [(0, 10), (5, 2000), (7, 8), (1000, 20_000), (7, 8)]
    ):
        existing_files = set(tmp_path.glob("bucket=*/part-*"))
        changes_df = create_key_value_df(small_buckets, start, end, batch_id)
        table.merge(changes_df, batch_id)
        expected |= dict(changes_df.collect())
        assert_same_rows(read_raw_rows(tmp_path), list(expected.items()))
        assert (
            end - start > 1
            or len(existing_files)
            > len(set(tmp_path.glob("bucket=*/part-*")) - existing_files)
            == 1
        )


def test_retry_completes_interrupted_bucket_swap(small_buckets, tmp_path, monkeypatch):
    def open_table():
        return CopyOnWriteTable(
            small_buckets, tmp_path, ["key"], "key long, value long"
        )

    def failing_publish(folder, staged_path, name):
        if (folder.path, name) == (str(tmp_path), "bucket=1"):
            raise OSError("made-up loss of the machine")
        original_publish(folder, staged_path, name)

    open_table().load(create_key_value_df(small_buckets, 0, 3000))
    changes_df = create_key_value_df(small_buckets, 0, 3000, salt=1)
    original_publish = Folder.publish
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(Folder, "publish", failing_publish)
        open_table().merge(changes_df, 0)
    open_table().merge(changes_df, 0)
    assert_same_rows(read_raw_rows(tmp_path), changes_df)


def test_offers_table_rejects_missing_table_or_columns(spark, tmp_path):
    with pytest.raises(MissingTable):
        OffersTable(spark, tmp_path / "absent")
    assert not (tmp_path / "absent").exists()
    with pytest.raises(SchemaMismatch, match="reward should be string but is missing"):
        copy_as_offers_table(
            create_df(spark, [], OFFER).drop("reward"), tmp_path / "narrow"
        )


def test_upsert_preserves_extra_columns(spark, tmp_path):
    existing_df = create_df(
        spark,
        [{"player_id": "known", "reward": "old", "note": "vip"}],
        merge_schemas(OFFER, record(note=TEXT)),
    )
    table = copy_as_offers_table(existing_df, tmp_path)
    offers_df = create_df(
        spark,
        [{"player_id": player_id, "reward": "new"} for player_id in ("known", "fresh")],
        OFFER,
    )
    table.upsert(
        offers_df.selectExpr("*", "1 AS seq", "localtimestamp() AS at"),
        0,
        order=["seq"],
        time="at",
    )
    assert table.read().columns == existing_df.columns
    expected = [("known", "new", "vip"), ("fresh", "new", None)]
    assert_same_rows(table.read().select("player_id", "reward", "note"), expected)
