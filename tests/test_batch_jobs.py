"""Tests for the side outputs and rerun behaviour of batch jobs."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.story import KICK_OFF, ScenarioBuilder
from tests.support.tables import create_df, run_sql, write_tables
from touchline.plans.bet_tables import (
    LoadMetadata,
    BulkOpenBetsTable,
    open_bets_incremental_merge,
)
from touchline.plans.feeds import offers_from_feed_files
from touchline.plans.offers import offers_backfill, offers_replay_current_rules
from touchline.plans.raw_logs import (
    bets_rekey_by_match,
    compact_topics,
    topic_compaction,
)
from touchline.plans.redrive import dead_letter_redrive
from touchline.reports.delivery import sink_schema_check
from touchline.schemas import BET, TABLES, MissingTable, SchemaMismatch
from touchline.sinks.offers_table import OffersTable


def test_backfill_quarantines_nulls_and_overwrites_output_on_rerun(spark, tmp_path):
    scenario = ScenarioBuilder().rule().bet("a").bet("b", stake=None).event()
    output_dir = str(tmp_path / "out")
    assert (
        offers_backfill(
            spark, write_tables(tmp_path / "first", scenario.tables), output_dir
        ).count()
        == 1
    )
    assert (
        offers_backfill(
            spark,
            write_tables(tmp_path / "second", scenario.event().tables),
            output_dir,
        ).count()
        == 2
    )
    (quarantined,) = spark.read.parquet(f"{output_dir}/incomplete_rows").collect()
    assert (quarantined.source, quarantined.seq, quarantined.reason) == (
        "bets",
        3,
        "null in stake",
    )


def test_backfill_rejects_input_with_missing_column(spark, tmp_path):
    data_dir = write_tables(tmp_path, ScenarioBuilder().bet("a").tables)
    pq.write_table(
        pq.read_table(f"{data_dir}/bets.parquet").drop_columns("status"),
        f"{data_dir}/bets.parquet",
    )
    with pytest.raises(SchemaMismatch, match="status"):
        offers_backfill(spark, data_dir)


def test_schema_check_requires_existing_target_table(spark, tmp_path):
    with pytest.raises(MissingTable, match="player_offers does not exist"):
        sink_schema_check(spark, str(tmp_path))


def test_backfill_reads_inputs_from_catalog(spark):
    for name, df in ScenarioBuilder().rule().bet("a").event().frames(spark).items():
        df.selectExpr("NULL AS undeclared", "*").createOrReplaceGlobalTempView(name)
    assert offers_backfill(spark, "catalog:global_temp").count() == 1


def test_replay_does_not_modify_live_offers_log(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, ScenarioBuilder().bet("a").event().rule().event().tables
    )
    output_dir = str(tmp_path / "out")
    offers_backfill(spark, data_dir, output_dir)
    assert offers_replay_current_rules(spark, data_dir, output_dir).count() == 2
    assert spark.read.parquet(f"{output_dir}/offers").count() == 1


def test_feed_pipeline_writes_every_stage_and_is_idempotent(spark, rough_dir, tmp_path):
    def run_and_collect_stages():
        offers_from_feed_files(spark, rough_dir, str(tmp_path))
        return {
            path.name: collect_rows(spark.read.parquet(str(path)))
            for path in tmp_path.glob("[a-z]*")
        }

    first_run = run_and_collect_stages()
    second_run = run_and_collect_stages()
    assert len(first_run) == 7
    for name, rows in first_run.items():
        assert rows
        assert_same_rows(second_run[name], rows)


def test_late_arriving_change_does_not_reopen_settled_bet(spark, tmp_path):
    opened, settled, other = (
        ScenarioBuilder().bet("a").settle("a").bet("b").tables["bets"]
    )
    table = BulkOpenBetsTable(spark, tmp_path)
    for load_id, rows in enumerate([[settled], [opened, other], [opened, other]]):
        table.merge(
            create_df(spark, rows, TABLES["bets"]),
            LoadMetadata(load_id, str(rows), highest_seq=3),
        )
    assert [row.bet_id for row in table.read().collect()] == ["b"]
    assert_same_rows(
        table.summary(),
        [(0, 0, 0, 0, 0, 0.0), (1, 1, 0, 0, 1, 20.0), (2, 0, 0, 0, 1, 20.0)],
    )


def test_redrive_preserves_newer_offers_and_is_idempotent(spark, tmp_path):
    # The rewards are corrupted on purpose.
    scenario = (
        ScenarioBuilder()
        .message("known", "mend\x00ed")
        .message("busy", "o\x00ld")
        .message("busy", "newer")
    )
    scenario.message(None).wait(hours=1).message(
        "fresh", "extra", extra_fields=[{"name": "channel", "value": "web"}]
    )
    data_dir = write_tables(
        tmp_path,
        {
            **scenario.tables,
            "player_offers": [{"player_id": "known", "reward": "stale"}],
        },
    )
    expected = [
        ("known", "mended", None),
        ("busy", "newer", KICK_OFF),
        ("fresh", "extra", scenario.now),
    ]
    for _ in range(2):
        outcomes_df = dead_letter_redrive(spark, data_dir, f"{tmp_path}/out").orderBy(
            "seq"
        )
        assert [row.outcome for row in outcomes_df.collect()] == [
            "updated",
            "superseded",
            "unrepairable",
            "inserted",
        ]
        offers_df = OffersTable(spark, f"{tmp_path}/out/player_offers").read()
        assert_same_rows(
            offers_df.select("player_id", "reward", "updated_at"), expected
        )
        assert spark.read.parquet(f"{tmp_path}/out/dead_letters").count() == 1


def test_second_redrive_applies_new_dead_letter(spark, tmp_path):
    scenario = ScenarioBuilder()
    for player in "ab":
        # The reward is corrupted on purpose.
        data_dir = write_tables(
            tmp_path / player, scenario.message(player, "mend\x00ed").tables
        )
        dead_letter_redrive(spark, data_dir, f"{tmp_path}/out")
    offers_df = OffersTable(spark, f"{tmp_path}/out/player_offers").read()
    assert_same_rows(
        offers_df.select("player_id", "reward"), [("a", "mended"), ("b", "mended")]
    )


def test_incremental_merge_reprocesses_only_weeks_with_new_rows(spark, tmp_path):
    scenario = ScenarioBuilder().bet("a").wait(days=7).bet("b")
    output_dir = f"{tmp_path}/out"
    open_bets_incremental_merge(
        spark, write_tables(tmp_path / "early", scenario.tables), output_dir
    )
    updated_data_dir = write_tables(tmp_path / "grown", scenario.settle("a").tables)
    for _ in range(2):
        weekly_df = open_bets_incremental_merge(
            spark, updated_data_dir, output_dir
        ).orderBy("week_start")
        assert [(week.deleted, week.open_bets) for week in weekly_df.collect()] == [
            (0, 1),
            (1, 1),
        ]
    table = BulkOpenBetsTable(spark, f"{output_dir}/open_bets")
    assert [row.bet_id for row in table.read().collect()] == ["b"]
    assert len(table.versions.batch_ids()) == 3


def test_rekeyed_log_has_contiguous_partition_offsets_and_key_positions(
    split_spark, rough_dir
):
    rekeyed_df = bets_rekey_by_match(split_spark, rough_dir)
    valid_bets_sql = f"SELECT DISTINCT seq, {', '.join(BET.names)} FROM bets WHERE COLUMNS(*) IS NOT NULL"
    assert_same_rows(
        rekeyed_df.select("seq", *BET.names), run_sql(rough_dir, valid_bets_sql)
    )
    partition_by_key = {}
    partition_counts = Counter()
    key_counts = Counter()
    for row in rekeyed_df.orderBy("seq").collect():
        assert row.msg_key == row.event_id
        assert (
            partition_by_key.setdefault(row.msg_key, row.partition_no)
            == row.partition_no
        )
        assert (row.log_offset, row.key_position) == (
            partition_counts[row.partition_no],
            key_counts[row.msg_key] + 1,
        )
        partition_counts[row.partition_no] += 1
        key_counts[row.msg_key] += 1
    assert set(partition_counts) == {0, 1, 2}


def test_compaction_is_idempotent(spark, rough_dir):
    compacted_df = topic_compaction(spark, rough_dir)
    assert_same_rows(compact_topics(compacted_df), compacted_df)
