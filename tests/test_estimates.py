"""Tests that approximate aggregations stay within their documented error bounds."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import pytest

from tests.support.compare import collect_rows
from tests.support.story import KICK_OFF
from tests.support.tables import run_sql, stored_rows, write_tables
from touchline.reports.audiences import (
    approx_audience_overlap,
    approx_players_reached,
    estimate_reach_between,
)
from touchline.reports.rule_tuning import approx_stake_quantiles
from touchline.reports.timing import approx_arrival_lag
from touchline.sinks.tables import SnapshotTable
from touchline.streaming.monitors import stream_heavy_keys


@pytest.fixture(scope="module")
def crowd_dir(tmp_path_factory):
    """Write a dataset with more players than any sketch or summary can hold, and a heavy hitter only near the end."""
    timestamps = [KICK_OFF + timedelta(seconds=8 * seq) for seq in range(120_000)]
    messages = [
        {
            "seq": seq,
            "player_id": f"p{seq * seq % 99_991}",
            "reward": f"r{seq % 3}",
            "logged_at": ts,
        }
        for seq, ts in enumerate(timestamps)
    ]
    bets = [
        {
            "seq": seq,
            "player_id": "steady" if seq % 100 == 0 else f"p{seq % 3001}",
            "sent_at": ts,
            "logged_at": ts,
        }
        | {"event_id": "late" if seq >= 118_800 else f"m{seq // 90}"}
        for seq, ts in enumerate(timestamps)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowd"), {"offer_messages": messages, "bets": bets}
    )


def get_exact_audiences(data_dir):
    audiences = defaultdict(set)
    for row in stored_rows(data_dir, "offer_messages"):
        if row["player_id"] is not None and row["reward"] is not None:
            audiences[row["reward"], row["logged_at"].date()].add(row["player_id"])
    return audiences


def get_reached_players(audiences, reward, start=date.min, end=date.max):
    return set().union(
        *(
            players
            for (name, day), players in audiences.items()
            if name == reward and start <= day <= end
        )
    )


def assert_is_quantile(value, values, probability, tolerance):
    assert value in values
    assert sum(other < value for other in values) <= (probability + tolerance) * len(
        values
    )
    assert sum(other <= value for other in values) >= (probability - tolerance) * len(
        values
    )


@pytest.mark.parametrize("data", ["rough_dir", "crowd_dir"])
def test_players_reached_within_error_bounds(spark, request, tmp_path, data):
    data_dir = request.getfixturevalue(data)
    audiences = get_exact_audiences(data_dir)
    rows = approx_players_reached(spark, data_dir, str(tmp_path)).collect()
    assert sorted((row.reward, row.offer_date) for row in rows) == sorted(audiences)
    for day, reward, *estimates in rows:
        exact = [
            len(get_reached_players(audiences, reward, start, day))
            for start in (day, day - timedelta(days=6), date.min)
        ]
        assert estimates == pytest.approx(exact, rel=0.03)

    start = rows[0].offer_date
    end = rows[0].offer_date + timedelta(days=2)
    sketches_df = spark.read.parquet(f"{tmp_path}/daily_reach")
    for reward, estimate in estimate_reach_between(sketches_df, start, end).collect():
        assert estimate == pytest.approx(
            len(get_reached_players(audiences, reward, start, end)), rel=0.03
        )


@pytest.mark.parametrize("data", ["rough_dir", "crowd_dir"])
def test_audience_overlap_within_error_bounds(split_spark, request, data):
    data_dir = request.getfixturevalue(data)
    audiences = get_exact_audiences(data_dir)
    rows = sorted(approx_audience_overlap(split_spark, data_dir).collect())
    assert [row[:2] for row in rows] == list(
        combinations(sorted({reward for reward, _ in audiences}), 2)
    )
    for row in rows:
        ids_a = get_reached_players(audiences, row.reward_a)
        ids_b = get_reached_players(audiences, row.reward_b)
        assert list(row[2:]) == pytest.approx(
            [len(ids_a | ids_b), len(ids_a & ids_b)], abs=0.03 * len(ids_a | ids_b)
        )


@pytest.mark.parametrize("data", ["rough_dir", "medium_dir"])
def test_stake_quantiles_within_error_bounds(spark, request, data):
    data_dir = request.getfixturevalue(data)
    placements_sql = """SELECT * FROM bets WHERE COLUMNS(*) IS NOT NULL AND status = 'OPEN'
                QUALIFY row_number() OVER (PARTITION BY event_id, bet_id ORDER BY seq) = 1"""
    query = f"SELECT market, list(stake) AS stakes FROM ({placements_sql}) WHERE isfinite(stake) GROUP BY ROLLUP (market)"
    stakes_by_market = {
        row["market"]: row["stakes"] for row in collect_rows(run_sql(data_dir, query))
    }
    rows = approx_stake_quantiles(spark, data_dir).collect()
    assert len(rows) == 6 * len(stakes_by_market)
    for row in rows:
        assert row.placements == len(stakes_by_market[row.market])
        assert_is_quantile(
            row.stake, stakes_by_market[row.market], row.percentile / 100, 0.002
        )


@pytest.mark.parametrize("data", ["rough_dir", "medium_dir"])
def test_arrival_lag_within_error_bounds(spark, request, data):
    data_dir = request.getfixturevalue(data)
    query = """
        SELECT source, logged_at::DATE AS day, list(epoch_us(logged_at) // 1000 - ts) AS lags
        FROM (SELECT 'bets' AS source, seq, logged_at, epoch_us(sent_at) // 1000 AS ts
              FROM bets WHERE COLUMNS(*) IS NOT NULL
              UNION
              SELECT 'match_events', seq, logged_at, ts
              FROM match_events WHERE COLUMNS(*) IS NOT NULL AND ts > 0 AND length(ts::VARCHAR) = 13)
        GROUP BY source, day"""
    exact_lags = {
        (row["source"], row["day"]): row["lags"]
        for row in collect_rows(run_sql(data_dir, query))
    }
    rows = approx_arrival_lag(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(exact_lags)
    for row in rows:
        lags = exact_lags[row[:2]]
        assert (row.records, row.over_5s) == (
            len(lags),
            sum(lag > 5000 for lag in lags),
        )
        for probability, value in zip((0.5, 0.95, 0.99), row[4:]):
            assert_is_quantile(value, lags, probability, 0.001)


@pytest.mark.parametrize("data", ["rough_dir", "crowd_dir"])
def test_heavy_hitters_within_error_bounds(spark, request, tmp_path, data):
    data_dir = request.getfixturevalue(data)
    estimates = {
        row[:2]: row.est_rows
        for row in stream_heavy_keys(spark, data_dir, str(tmp_path)).collect()
    }
    assert SnapshotTable(spark, tmp_path / "state/summary").read().count() <= 2 * 401
    for key_col in ("event_id", "player_id"):
        counts = Counter(
            row[key_col]
            for row in stored_rows(data_dir, "bets")
            if row[key_col] is not None
        )
        total = counts.total()
        for value, count in counts.items():
            if (key_col, value) in estimates:
                assert count >= 0.0075 * total
                assert count - 0.0025 * total <= estimates[key_col, value] <= count
            else:
                assert count < 0.01 * total
