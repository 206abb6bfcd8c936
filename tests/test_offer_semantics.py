"""Test the conditions under which an event produces an offer in the batch and streaming jobs."""

import math

import pytest

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.story import KICK_OFF, ScenarioBuilder
from tests.support.tables import run_sql, write_tables
from touchline.operators import rules
from touchline.operators.offers import decisions, get_latest_per_player, offers
from touchline.plans.offers import offers_backfill
from touchline.reports.open_bets import open_bets_by_match
from touchline.reports.rule_history import replay_drift
from touchline.reports.rule_tuning import RuleEdit, rule_what_if
from touchline.statements import load_statement
from touchline.streaming.offers import stream_offers


def scenario_with_rule(min_stake=10.0):
    return ScenarioBuilder().rule(min_stake)


# Each case pairs a scenario with the bet IDs expected to get an offer at each of its events.
CASES = {
    "every open bet is offered": (
        scenario_with_rule().bet("a").bet("b").event(),
        ["ab"],
    ),
    "a stake at the minimum qualifies": (
        scenario_with_rule().bet("a", 10.0).bet("b", 9.99).event(),
        ["a"],
    ),
    "an inactive rule offers nothing": (
        ScenarioBuilder().rule(active=False).bet("a").event(),
        [""],
    ),
    "a settled bet drops out": (
        scenario_with_rule().bet("a").bet("b").event().settle("a").event(),
        ["ab", "b"],
    ),
    "a raised minimum affects the next event": (
        scenario_with_rule().bet("a").event().rule(50.0).event(),
        ["a", ""],
    ),
    "a later bet gets no earlier offer": (scenario_with_rule().event().bet("a"), [""]),
    "a resent event offers again": (
        scenario_with_rule().bet("a").event().event(),
        ["a", "a"],
    ),
    "only the exact status keeps a bet open": (
        scenario_with_rule().bet("a").bet("a", status="open").event(),
        [""],
    ),
    "settling under another match changes nothing": (
        scenario_with_rule().bet("a").settle("a", match="m2").event(),
        ["a"],
    ),
    "an amendment replaces the stake": (
        scenario_with_rule().bet("a").bet("b", 5.0).bet("a", 5.0).bet("b").event(),
        ["b"],
    ),
    "an early settlement is forgotten": (
        scenario_with_rule().settle("a").bet("a").event(),
        ["a"],
    ),
    "a NaN stake qualifies": (scenario_with_rule().bet("a", math.nan).event(), ["a"]),
    "a NaN minimum lets all through": (
        scenario_with_rule(math.nan).bet("a", 1.0).event(),
        ["a"],
    ),
    "a deleted rule stays away until inserted": (
        scenario_with_rule().bet("a").delete_rule().event().rule().event(),
        ["", "a"],
    ),
    "a type without a rule offers nothing": (
        scenario_with_rule().bet("a").event("CORNER"),
        [""],
    ),
    "an incomplete settlement is skipped": (
        scenario_with_rule().bet("a").settle("a", stake=None).event(),
        ["a"],
    ),
    "a bet never expires": (
        scenario_with_rule().bet("a").wait(days=400).event(),
        ["a"],
    ),
}


@pytest.fixture(scope="module", params=[offers_backfill, stream_offers])
def all_offers(request, spark, tmp_path_factory):
    """Interleave all scenarios in one run, isolating them by prefixing event_id and event_type with the case title."""
    tables = {}
    for case_index, (title, (scenario, _)) in enumerate(CASES.items()):
        for name, rows in scenario.tables.items():
            for row in rows:
                prefixed_keys = {
                    key: f"{title}/{row[key]}"
                    for key in ("event_id", "event_type")
                    if key in row
                }
                tables.setdefault(name, []).append(
                    row | prefixed_keys | {"seq": row["seq"] * len(CASES) + case_index}
                )
    return collect_rows(
        request.param(spark, write_tables(tmp_path_factory.mktemp("stories"), tables))
    )


@pytest.mark.parametrize("title", CASES)
def test_scenario_produces_expected_offers(all_offers, title):
    scenario, expected = CASES[title]
    case_offers = [
        offer for offer in all_offers if offer["event_id"].startswith(f"{title}/")
    ]
    actual = [
        "".join(
            sorted(
                offer["bet_id"]
                for offer in case_offers
                if offer["event_seq"] // len(CASES) == event["seq"]
            )
        )
        for event in scenario.tables["match_events"]
    ]
    assert actual == expected


def test_rules_and_bets_precede_event_with_equal_seq(spark):
    scenario = ScenarioBuilder().event().bet("a").rule()
    for rows in scenario.tables.values():
        for row in rows:
            row["seq"] = 7
    assert offers(**scenario.frames(spark)).count() == 1


def test_drop_reasons_are_evaluated_in_order(spark):
    scenario = (
        ScenarioBuilder()
        .bet("a", 1.0)
        .event()
        .rule(active=False)
        .event()
        .rule()
        .event()
        .rule(1.0)
        .event()
    )
    outcomes = [
        row.outcome
        for row in decisions(**scenario.frames(spark)).orderBy("event_seq").collect()
    ]
    assert outcomes == ["no_rule", "inactive", "below_min_stake", "offered"]


def test_latest_per_player_uses_last_updated_bet_and_keeps_first_seen_timestamp(spark):
    scenario = (
        scenario_with_rule()
        .bet("a", 90.0, player="p")
        .bet("b", 15.0, player="p")
        .event()
    )
    scenario.wait(hours=1).rule(reward="boost").event().settle("b", player="p")
    (row,) = get_latest_per_player(offers(**scenario.frames(spark))).collect()
    assert (row.bet_id, row.reward, row.updated_at, row.offers) == (
        "b",
        "boost",
        KICK_OFF,
        4,
    )


def test_amended_bet_sorts_last_and_settled_match_has_empty_list(spark, tmp_path):
    scenario = (
        ScenarioBuilder()
        .bet("a")
        .bet("b")
        .bet("a", 30.0)
        .bet("c", match="m2")
        .settle("c", match="m2")
    )
    rows = open_bets_by_match(spark, write_tables(tmp_path, scenario.tables)).collect()
    assert {row.event_id: [bet.bet_id for bet in row.bets] for row in rows} == {
        "m1": ["b", "a"],
        "m2": [],
    }


def test_what_if_scenarios_are_configurable_and_cannot_create_rules(spark, tmp_path):
    scenario = (
        ScenarioBuilder()
        .rule(active=False)
        .bet("a", 5.0)
        .bet("b")
        .event()
        .event("CORNER")
    )
    what_if_scenarios = {
        "on": {"GOAL": RuleEdit(active=True)},
        "on for all": {"GOAL": RuleEdit(0, True), "CORNER": RuleEdit(0, True)},
    }
    result = rule_what_if(
        spark, write_tables(tmp_path, scenario.tables), what_if_scenarios
    )
    assert {row.scenario: row.offers for row in result.collect()} == {
        "base": 0,
        "on": 1,
        "on for all": 2,
    }


@pytest.mark.parametrize("job", [replay_drift, stream_offers])
def test_result_is_unchanged_when_changelog_exceeds_broadcast_limit(
    split_spark, rough_dir, monkeypatch, job
):
    monkeypatch.setattr(rules, "MAX_BROADCAST_CHANGES", 3)
    assert_same_rows(
        job(split_spark, rough_dir), run_sql(rough_dir, load_statement(job.__name__))
    )
