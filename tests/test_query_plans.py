"""Test the physical plans of queries that are performance-critical at scale."""

import re

import pytest

from touchline.operators.key_ranges import HOT_KEY_ROWS_SETTING, SALT
from touchline.operators.offers import offers
from touchline.registry import discover_jobs
from touchline.sources.tables import read_tables

REPORTS = {
    name: job
    for name, job in discover_jobs().items()
    if job.__module__.startswith("touchline.reports")
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def large_spark(spark):
    """Return a session with automatic broadcast joins disabled, to simulate planning for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def count_operators(operator, plan):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_and_python_udfs(
    large_spark, sample_dir, plan_of, name
):
    plan = plan_of(REPORTS[name](large_spark, sample_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )


@pytest.mark.parametrize("hot_key_rows", [2, 10**9])
def test_offers_plan_shuffles_bets_once_and_broadcasts_only_rules(
    large_spark, sample_dir, plan_of, hot_key_rows
):
    large_spark.conf.set(HOT_KEY_ROWS_SETTING, hot_key_rows)
    plan = plan_of(
        offers(
            *read_tables(
                large_spark, sample_dir, "bets", "match_events", "rule_changes"
            )
        )
    )
    assert count_operators("Scan parquet", plan) == 2
    assert count_operators("BroadcastExchange", plan) == 1
    # Bets are shuffled once. Events are shuffled twice: once to deduplicate and once to join.
    assert count_operators("Exchange", plan) == 3
    assert (SALT in plan) == (hot_key_rows == 2)
    assert "IsNotNull(market)" in plan
    assert not re.search(r"\) Exchange\nInput.*market", plan)


def test_open_bets_are_partially_deduplicated_before_single_shuffle(
    large_spark, sample_dir, plan_of
):
    plan = plan_of(REPORTS["open_bets_current"](large_spark, sample_dir))
    assert count_operators("Exchange", plan) == 1
    assert re.search(r"row_number\(\), 1, Partial", plan)


def test_schema_cast_requires_no_shuffle(large_spark, sample_dir, plan_of):
    plan = plan_of(discover_jobs()["schema_cast"](large_spark, sample_dir))
    assert count_operators("Exchange", plan) == 0
    assert "EqualTo(topic,bets)" in plan
