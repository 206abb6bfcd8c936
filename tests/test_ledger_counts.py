"""Tests for the per-batch counts recorded in the ledger."""

from tests.support.compare import assert_same_rows
from tests.support.story import ScenarioBuilder
from tests.support.tables import create_df, write_tables
from touchline.sinks.keyed_table import MergeOnReadTable
from touchline.streaming.takeover import stream_failover_ledger


def test_growth_tracks_inserts_updates_and_deletes_across_compactions(spark, tmp_path):
    table = MergeOnReadTable(
        spark, str(tmp_path), ["key"], "key string", compact_after=2
    )
    changes_by_batch = {
        0: [("a", False), ("b", False), ("never", True)],
        1: [("a", False), ("b", True)],
        3: [("b", False), ("c", False), ("never", True)],
        4: [("a", True), ("b", True), ("c", False)],
    }
    for batch_id, changes in changes_by_batch.items():
        table.merge(create_df(spark, changes, "key string, deleted boolean"), batch_id)
    assert [table.growth(batch_id) for batch_id in range(5)] == [2, -1, 0, 2, -2]


def test_open_bets_are_counted_without_key_lookups(spark, tmp_path, monkeypatch):
    lookup_calls = []
    original_lookup = MergeOnReadTable.lookup
    monkeypatch.setattr(
        MergeOnReadTable,
        "lookup",
        lambda *args: lookup_calls.append(args) or original_lookup(*args),
    )
    ledger_df = stream_failover_ledger(
        spark,
        write_tables(tmp_path, ScenarioBuilder().bet("a").bet("b").bet("a").tables),
    )
    assert_same_rows(ledger_df.select("records", "open_bets"), [(1, 1), (1, 2), (1, 2)])
    assert not lookup_calls
