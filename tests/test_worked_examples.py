"""Test each job on a few synthetic rows against a complete, hand-computed result. Malformed input is intentional."""

import json
import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pytest

from tests.support import avro
from tests.support.compare import assert_same_rows
from tests.support.rough_logs import BET_V1
from tests.support.story import KICK_OFF, ScenarioBuilder
from tests.support.tables import write_tables
from touchline.registry import discover_jobs

EXAMPLES = {}
BET = {
    "bet_id": "a",
    "player_id": "p",
    "event_id": "m1",
    "market": "winner",
    "stake": 20.0,
    "status": "OPEN",
}
EVENT = {
    "event_id": "m1",
    "minute": 9,
    "event_type": "GOAL",
    "home_score": 1,
    "away_score": 0,
    "ts": 5,
}
RULE = {"event_type": "GOAL", "min_stake": 10.0, "reward": "spin", "active": True}
OFFER = {
    "bet_id": "a",
    "event_id": "m1",
    "event_type": "GOAL",
    "stake": 20.0,
    "reward": "free_bet",
}


def example(build):
    """Register a function, named after its job, that returns the input tables and the expected rows."""
    EXAMPLES[build.__name__] = build
    return build


def at(**offset):
    return KICK_OFF + timedelta(**offset)


def log(rows):
    return [
        {"seq": seq, "logged_at": KICK_OFF, **row}
        for seq, row in enumerate(rows, start=1)
    ]


def feed(topic, *lines):
    numbered_lines = enumerate(["header", *lines], start=1)
    return {
        "feed_lines": log(
            {"topic": topic, "file_name": "f", "line_no": n, "line_text": t}
            for n, t in numbered_lines
        )
    }


def topics(*records):
    rows = (
        {
            "topic": topic,
            "partition_no": 0,
            "log_offset": offset,
            "msg_key": key,
            "msg_value": serialise_value(value),
        }
        for offset, (topic, key, value) in enumerate(records)
    )
    return {"topic_records": log(rows)}


def serialise_value(value):
    return json.dumps(value) if isinstance(value, dict) else value


def make_cdc_event(op, before=None, after=None, table="player_offers", schema="public"):
    return {
        "op": op,
        "before": before,
        "after": after,
        "source": {"schema": schema, "table": table},
    }


def changes(*envelopes):
    return {
        "db_changes": log(
            {"envelope": serialise_value(envelope)} for envelope in envelopes
        )
    }


def make_reward_row(player_id, reward):
    return {"player_id": player_id, "reward": reward}


@example
def bet_version_history():
    scenario = (
        ScenarioBuilder()
        .bet("a", player="p")
        .wait(hours=1)
        .bet("a", stake=None)
        .bet("a", 5.0, "open", player="p")
    )
    return scenario.bet("a", match="m2", player="p").tables, [
        (1, "m1", "a", 1, "p", "winner", 20.0, "OPEN", True, 3, at(), at(hours=1)),
        (3, "m1", "a", 2, "p", "winner", 5.0, "open", False, None, at(hours=1), None),
        (4, "m2", "a", 1, "p", "winner", 20.0, "OPEN", True, None, at(hours=1), None),
    ]


@example
def open_bets_incremental_merge():
    scenario = ScenarioBuilder().bet("a").bet("b").bet("c", math.nan).wait(days=7)
    scenario.settle("a").bet("b", 5.0).bet("brief").settle("brief")
    return scenario.tables, [
        (date(2026, 4, 27), 3, 0, 0, 3, 40.0),
        (date(2026, 5, 4), 0, 1, 1, 2, 5.0),
    ]


@example
def feed_bets_csv():
    tables = feed(
        "bets",
        '"a",, m,x, .5 ,OPEN,more',
        " \t",
        "b,p,m,x,1,",
        "c,p,m,x,nan,OPEN",
        "d,p,m,x,-Infinity,y",
    )
    return tables, [
        (2, '"a"', '"a"', "", " m", "x", 0.5, "OPEN"),
        (6, "d", "d", "p", "m", "x", -math.inf, "y"),
    ]


@example
def feed_match_events_csv():
    tables = feed(
        "match_events",
        "m,+9,GOAL,-1,0,2147483648",
        "m, 9,GOAL,1,0,1",
        "m,2147483648,GOAL,1,0,1",
    )
    return tables, [(2, "m", "m", 9, "GOAL", -1, 0, 2**31)]


@example
def feed_quarantine():
    return feed(
        "match_events", "m,x,GOAL,1,0,", "m,9,GOAL,1.0,x,1", "m,9,GOAL,1,0,1", ""
    ), [
        (2, "match_events", "f", 2, "m,x,GOAL,1,0,", "short_row", None),
        (3, "match_events", "f", 3, "m,9,GOAL,1.0,x,1", "bad_number", "home_score"),
    ]


@example
def latest_offer_per_player():
    scenario = (
        ScenarioBuilder()
        .rule()
        .bet("big", 90.0, player="p")
        .event()
        .wait(hours=1)
        .bet("last", 10.0, player="p")
        .event()
    )
    return scenario.settle("last").tables, [
        ("p", "last", "m1", "GOAL", 10.0, "free_bet", 5, 4, at(), 3)
    ]


@example
def cdc_quarantine():
    invalid_envelopes = {
        "not_object": "{",
        "no_source": "{}",
        "unknown_op": json.dumps(make_cdc_event("t", table="offer_rules")),
    }
    invalid_envelopes["bad_image"] = json.dumps(
        make_cdc_event("u", table="offer_rules")
    ).replace("offer_", "\\u006fffer_")
    tables = changes(
        *invalid_envelopes.values(),
        make_cdc_event("t"),
        make_cdc_event("u", after=RULE, table="offer_rules")
    )
    return tables, [
        (seq, text, reason)
        for seq, (reason, text) in enumerate(invalid_envelopes.items(), start=1)
    ]


RAW_RECORDS = topics(
    ("bets", "wrong key", BET | {"stake": 20, "other": 1}),
    ("rules", "GOAL", None),
    ("bets", "a", None),
    ("bets", "a", "[]"),
    ("rules", "GOAL", RULE | {"active": "true"}),
    ("Bets", "a", "{}"),
)


@example
def log_decode():
    return RAW_RECORDS, [
        (1, "bets", "wrong key", False, *BET.values(), *[None] * 8),
        (2, "rules", "GOAL", True, *[None] * 7, "GOAL", *[None] * 6),
    ]


@example
def corrupt_record_quarantine():
    return RAW_RECORDS, [
        (3, "bets", 0, 2, "a", None, "null_value"),
        (4, "bets", 0, 3, "a", "[]", "not_object"),
        (5, "rules", 0, 4, "GOAL", json.dumps(RULE | {"active": "true"}), "bad_field"),
        (6, "Bets", 0, 5, "a", "{}", "unknown_topic"),
    ]


@example
def record_key_audit():
    return RAW_RECORDS, [(1, "bets", 0, 0, "wrong key", "a")]


@example
def stream_offers_from_raw_topics():
    event = ("match_events", "ignored", EVENT)
    tombstone = ("rules", "GOAL", None)
    tables = topics(
        ("rules", None, RULE),
        ("bets", "a", BET),
        ("bets", "a", "{"),
        event,
        tombstone,
        event,
    )
    return tables, [("p", "a", "m1", "GOAL", 20.0, "spin", 4, 2)]


@example
def stream_match_exposure():
    scenario = (
        ScenarioBuilder()
        .bet("a", 90.0, player="p")
        .bet("b", player="p")
        .bet("c", match="m2")
        .bet("d", math.inf, match="m3")
    )
    scenario.bet("a", 5.0, player="p").settle("c", match="m2")
    return scenario.tables, [
        ("m1", "winner", 2, 1, 25.0, 20.0),
        ("m3", "winner", 1, 1, 0.0, None),
    ]


@example
def stream_cdc_table_mirror():
    tables = changes(
        make_cdc_event("d", before=make_reward_row("gone", "x")),
        make_cdc_event("u", after=make_reward_row("new", "first")),
        make_cdc_event("c", after=make_reward_row("new", "second") | {"updated_at": 1}),
        make_cdc_event("d", before=make_reward_row("kept", "x"), schema="staging"),
        "not json",
    )
    tables["player_offers"] = [
        make_reward_row("gone", "x"),
        make_reward_row("kept", "x"),
    ]
    return tables, [
        ("kept", *[None] * 4, "x", None),
        ("new", *[None] * 4, "second", datetime(1970, 1, 1, 0, 0, 0, 1)),
    ]


@example
def stream_live_rules():
    return ScenarioBuilder().event().rule().event().rule(
        active=False
    ).event().delete_rule().event().tables, [
        (1, "m1", "GOAL", "no_rule", None, None, None),
        (3, "m1", "GOAL", "active", 2, 10.0, "free_bet"),
        (5, "m1", "GOAL", "inactive", 4, 10.0, "free_bet"),
        (7, "m1", "GOAL", "no_rule", None, None, None),
    ]


@example
def stream_offers_rebuild_state():
    scenario = (
        ScenarioBuilder()
        .rule()
        .bet("a", player="p")
        .bet("b")
        .event()
        .settle("b")
        .event()
        .bet("c", 1.0)
        .event()
    )
    return scenario.tables, [("p", "a", "m1", "GOAL", 20.0, "free_bet", 8, 2)]


@example
def stream_takeover_ledger():
    scenario = (
        ScenarioBuilder()
        .rule()
        .bet("a", player="p")
        .bet("b", player="p")
        .event()
        .bet("c", stake=None)
        .bet("d")
        .settle("a")
    )
    scenario.event().bet("e").tables["bets"] *= 2
    scenario.seq += 2
    return scenario.settle("d").event().tables, [
        (1, 1, 3, 3, 0, 0, 2),
        (2, 1, 5, 2, 2, 1, 2),
        (3, 1, 7, 2, 0, 0, 2),
        (4, 2, 9, 2, 2, 2, 3),
        (6, 2, 13, 2, 2, 2, 2),
    ]


@example
def stream_offers_upsert_sink():
    scenario = (
        ScenarioBuilder()
        .message("new", "first")
        .wait(hours=1)
        .message("known")
        .message("new", None)
        .message("new", "\x00")
    )
    offer_values = list(OFFER.values())[:-1]
    tables = scenario.tables | {"player_offers": [make_reward_row("known", "old")]}
    return tables, [
        ("known", *offer_values, "free_bet", None),
        ("new", *offer_values, None, at()),
    ]


@example
def stream_sink_refusals():
    scenario = (
        ScenarioBuilder()
        .message("new", "é" * 65)
        .wait(hours=1)
        .message("new", "é" * 64)
        .message("new", None)
        .message(None)
    )
    offer_values = list(OFFER.values())[:-1]
    return scenario.tables | {"player_offers": [make_reward_row("known", None)]}, [
        ("table", None, "known", *[None] * 7),
        ("table", None, "new", *offer_values, "é" * 64, at(hours=1), None),
        (
            "dead_letter",
            1,
            "new",
            *offer_values,
            "é" * 65,
            None,
            "violates constraint reward_fits",
        ),
        (
            "dead_letter",
            3,
            "new",
            *offer_values,
            None,
            None,
            "violates constraint reward_is_set",
        ),
        ("dead_letter", 4, None, *offer_values, "free_bet", None, "null_key"),
    ]


@example
def stream_event_resend_filter():
    timestamps = [
        at(),
        at(minutes=10),
        at(minutes=20),
        at(minutes=30, microseconds=1),
        at(days=-1),
    ]
    tables = {
        "match_events": log(
            EVENT | {"logged_at": timestamp} for timestamp in timestamps
        )
    }
    return tables, [
        (1, *EVENT.values(), timestamps[0]),
        (4, *EVENT.values(), timestamps[3]),
    ]


@example
def stream_rules_avro_topic():
    scenario = (
        ScenarioBuilder()
        .delete_rule()
        .rule(reward="spin")
        .rule(reward="spin")
        .rule(reward=None)
        .delete_rule()
    )
    encoded_rule = avro.encode_confluent_record(
        401, dict(zip(RULE, ["string", "double", "string", "boolean"])), RULE
    )
    effects = ["ignored", "inserted", "replaced", "deleted", "ignored", "inserted"]
    fields = {True: (encoded_rule, 10.0, "spin", True), False: [None] * 4}
    expected = [
        (seq, "GOAL", *fields[seq in (2, 3, 6)], effect)
        for seq, effect in enumerate(effects, start=1)
    ]
    return scenario.rule(reward="spin").tables, expected


@example
def stream_avro_schema_recovery():
    v1_record, v2_record, unknown_schema_record = (
        avro.encode_confluent_record(schema_id, BET_V1, BET)
        for schema_id in (1, 2, 2**32 - 1)
    )
    values = [
        v1_record,
        v2_record,
        v2_record[:9],
        unknown_schema_record,
        v2_record,
        None,
        unknown_schema_record,
    ]
    schemas = [
        {"schema_id": n, "version_no": n, "schema_json": avro.schema_json(**BET_V1)}
        for n in (1, 2)
    ]
    return {
        "avro_records": 2 * log({"topic": "bets", "msg_value": v} for v in values),
        "writer_schemas": schemas,
    }, [
        (2, "bets", 2, "ok", *BET.values(), *[None] * 5),
        (3, "bets", 2, "bad_body", *[None] * 11),
        (4, "bets", -1, "unknown_schema", *[None] * 11),
        (7, "bets", -1, "unknown_schema", *[None] * 11),
    ]


@example
def offer_followup_bets():
    scenario = (
        ScenarioBuilder()
        .message("p", "replaced")
        .message("p")
        .bet("a", player="p")
        .bet("a", 70.0, player="p")
    )
    scenario.wait(minutes=30).bet("b", math.nan, player="p").wait(seconds=1).bet(
        "late", player="p"
    )
    return scenario.tables, [
        ("GOAL", "replaced", 1, 0, 0, 0.0),
        ("GOAL", "free_bet", 1, 1, 2, 20.0),
    ]


@example
def offer_message_audit():
    scenario = (
        ScenarioBuilder()
        .message("p", None)
        .message("p")
        .bet("a", player="p")
        .message("q")
        .message("p")
    )
    scenario.rule(active=False).message("p").rule(21.0).message("p").rule(20.0).message(
        "p", "other"
    ).message("p")
    verdicts = {
        1: "incomplete",
        2: "unknown_bet",
        5: "no_rule",
        7: "inactive",
        9: "below_min_stake",
    }
    verdicts |= {11: "wrong_reward", 12: "ok", 14: "bet_closed"}
    expected = [
        (4, "q", "bet_differs"),
        *((seq, "p", verdict) for seq, verdict in verdicts.items()),
    ]
    return scenario.settle("a").message("p").tables, expected


@example
def offer_timeliness():
    scenario = (
        ScenarioBuilder()
        .message("p")
        .event()
        .wait(seconds=2)
        .event()
        .wait(seconds=-1)
        .message("p")
    )
    scenario.event("FULL_TIME").wait(seconds=4).message("p").message(
        "p", event_type="FULL_TIME"
    ).message(None)
    return scenario.tables, [
        (1, "p", "m1", "GOAL", None, None, "no_trigger"),
        (4, "p", "m1", "GOAL", 3, -1000, "in_time"),
        (6, "p", "m1", "GOAL", 3, 3000, "too_late"),
        (7, "p", "m1", "FULL_TIME", 5, 4000, "post_match"),
    ]


@example
def offers_delivery_gaps():
    scenario = ScenarioBuilder().rule()
    for player_id in "wxyz":
        scenario.bet(player_id, player=player_id)
    scenario.event().event()
    for player_id in "xyyzzzv":
        scenario.message(player_id, bet_id=player_id, stake=None)
    gaps = {
        "w": (2, 0, "missing", 7, None),
        "x": (2, 1, "too_few", 7, 8),
        "z": (2, 3, "too_many", 7, 13),
    }
    gaps["v"] = (0, 1, "unexpected", None, 14)
    return scenario.tables, [
        (player_id, player_id, "m1", "GOAL", "free_bet", *gap)
        for player_id, gap in gaps.items()
    ]


@example
def offers_table_reconcile():
    scenario = (
        ScenarioBuilder()
        .message("same")
        .message("same", "\x00")
        .message("stale", stake=None)
        .message("absent")
    )
    existing_offers = [
        OFFER | {"player_id": "same"},
        OFFER | make_reward_row("stale", "old"),
        make_reward_row("silent", "old"),
    ]
    return scenario.tables | {"player_offers": existing_offers}, [
        ("same", "equal", [], 1),
        ("stale", "differs", ["stake", "reward"], 3),
        ("absent", "missing_in_table", [], 4),
        ("silent", "table_only", [], None),
    ]


@example
def overwritten_offers():
    scenario = (
        ScenarioBuilder()
        .message("p")
        .wait(seconds=-5)
        .message("p")
        .wait(seconds=60)
        .message("p", None)
        .message("p", "last")
    )
    return scenario.tables, [("free_bet", 2, 2, 1, 1, 30.0), ("last", 1, 0, 0, 0, None)]


@example
def bet_lifecycle_anomalies():
    scenario = (
        ScenarioBuilder()
        .settle("a")
        .bet("a")
        .bet("a")
        .bet("a", 0.0, player="other")
        .bet("a", status=" open", match="m2")
    )
    anomalies = [
        (1, "close_without_open"),
        (2, "reopened"),
        (3, "resent"),
        (4, "player_changed"),
        (4, "bad_stake"),
    ]
    anomalies += [(5, "close_without_open"), (5, "other_match"), (5, "misspelt_open")]
    return scenario.tables, [
        (seq, anomaly, "m2" if seq == 5 else "m1", "a") for seq, anomaly in anomalies
    ]


@example
def cdc_chain_audit():
    tables = changes(
        make_cdc_event("c", after=make_reward_row("p", "two")),
        make_cdc_event("u", make_reward_row("p", "two"), make_reward_row("p", "three")),
        make_cdc_event("d", before=make_reward_row("p", "four")),
        make_cdc_event(
            "u", make_reward_row("p", "three"), make_reward_row("p", "five")
        ),
    )
    return tables | {"player_offers": [make_reward_row("p", "one")]}, [
        (1, "p", "c", "insert_on_existing", None),
        (3, "p", "d", "before_differs", 2),
        (4, "p", "u", "missing_row", 3),
    ]


@example
def match_feed_quality():
    overrides = [{}, {}, {"minute": None}, {"minute": 8, "home_score": 3}]
    overrides.append({"event_type": "CORNER", "home_score": 3, "ts": 4})
    return {"match_events": log(EVENT | override for override in overrides)}, [
        ("m1", 5, 1, 1, 1, 1, 1)
    ]


@example
def topic_offset_audit():
    records = [(0, 3, "a"), (0, 4, None), (0, 8, "b"), (1, 0, "a")]
    rows = log(
        {"topic": "t", "partition_no": n, "log_offset": offset, "msg_key": key}
        for n, offset, key in records
    )
    return {"topic_records": rows + rows[1:2]}, [
        ("t", 0, 4, 1, 3, 8, 1, 3, 1, 1),
        ("t", 1, 1, 0, 0, 0, 0, 0, 0, 1),
    ]


@example
def linked_player_groups():
    scenario = ScenarioBuilder()
    for match_id in ("m1", "m2"):
        for player_id, delay_seconds in (("r", 60), ("q", 10), ("p", 10), ("slow", 11)):
            scenario.wait(seconds=delay_seconds).bet(
                player_id, player=player_id, match=match_id
            )
    return scenario.bet("once", match="m2").tables, [
        ("p", "p", 3, 1),
        ("q", "p", 3, 2),
        ("r", "p", 3, 1),
    ]


@example
def open_bets_pages():
    scenario = ScenarioBuilder()
    for bet_number in [*range(102), 0]:
        scenario.bet(str(bet_number), player="p")
    open_bets = [
        BET | {"bet_id": str(bet_number)} for bet_number in [*range(2, 102), 0]
    ]
    return scenario.settle("1").tables, [
        ("m1", 1, open_bets[:100]),
        ("m1", 2, open_bets[100:]),
    ]


@example
def open_state_hourly():
    scenario = (
        ScenarioBuilder()
        .bet("a")
        .bet("a")
        .bet("b", match="m2")
        .wait(minutes=150)
        .settle("b", match="m2")
        .settle("unknown")
    )
    return scenario.tables, [(at(), 3, 2, 0, 2, 2), (at(hours=2), 2, 0, 1, 1, 1)]


@example
def unsettled_bets_aging():
    scenario = (
        ScenarioBuilder()
        .bet("a")
        .event("FULL_TIME")
        .wait(days=29)
        .bet("b", match="m2")
        .event(match="m2")
        .wait(days=1)
    )
    return scenario.bet("c", math.nan, match="m3").bet("d").settle("d").tables, [
        ("finished", "older", 1, 1, 1, 20.0),
        ("started", "under_7d", 1, 1, 1, 20.0),
        ("not_started", "under_1d", 1, 1, 1, 0.0),
    ]


@example
def player_offer_profile():
    scenario = (
        ScenarioBuilder()
        .bet("a", player="p")
        .settle("b", player="q")
        .event()
        .rule(active=False)
        .event()
        .rule(50.0)
        .event()
    )
    scenario.rule(reward="spin").event().rule(reward="cash").event()
    return scenario.tables, [
        ("p", 1, 2, 1, 1, 1, ["cash", "spin"], "cash"),
        ("q", 1, 0, 0, 0, 0, [], None),
    ]


@example
def events_without_open_bets():
    scenario = (
        ScenarioBuilder().event().bet("a").event().settle("a").event().event(match="m2")
    )
    expected = [
        (1, "m1", "GOAL", "no_bets_yet"),
        (5, "m1", "GOAL", "all_closed"),
        (6, "m2", "GOAL", "no_bets"),
    ]
    return scenario.tables, expected


@example
def hot_matches():
    scenario = (
        ScenarioBuilder()
        .event()
        .bet("a")
        .event()
        .bet("b")
        .bet("c")
        .bet("d", match="m2")
        .event(match="idle")
    )
    scenario.event(match="m2").event(match="m2").event(match="m2")
    return scenario.tables, [("m2", 1, 3, 3, 1, 0.75), ("m1", 2, 2, 1, 3, 0.25)]


@example
def offers_missed_in_rule_outage():
    scenario = (
        ScenarioBuilder()
        .bet("a", player="p")
        .bet("low", 1.0)
        .event()
        .rule()
        .event()
        .rule(0.0, "other", active=False)
        .event()
    )
    return scenario.delete_rule().event().tables, [("p", "free_bet", 2, 1, 7, 9)]


@example
def rule_coverage():
    scenario = (
        ScenarioBuilder()
        .event()
        .rule()
        .event()
        .event("goal")
        .rule(active=False, event_type="RAIN")
    )
    expected = [
        ("GOAL", "active", 2, 1, None),
        ("goal", "no_rule", 1, 1, "GOAL"),
        ("RAIN", "inactive", 0, 0, None),
    ]
    return scenario.tables, expected


@example
def min_stake_for_budget():
    scenario = ScenarioBuilder().bet("first", 1.0).event("CORNER")
    for bet_number, stake in enumerate([2.0, 3.0, 4.0, 5.0, 8.0, 8.0, 9.0, math.nan]):
        scenario.bet(str(bet_number), stake)
    return scenario.event().tables, [("GOAL", 8, 2, 9.0, 1), ("CORNER", 1, 0, None, 0)]


@example
def min_stake_sweep():
    scenario = (
        ScenarioBuilder()
        .bet("a", 5.0, player="p")
        .event()
        .bet("b", 14.0, player="p")
        .event()
    )
    counts = {0: (3, 1, 2), 5: (3, 1, 2), 10: (1, 1, 1)}
    return scenario.tables, [
        ("GOAL", stake, *counts.get(stake, (0, 0, 0))) for stake in range(0, 101, 5)
    ]


@example
def rule_draft_impact():
    tables = ScenarioBuilder().bet("a").bet("b", 5.0).event().tables | feed(
        "rule_drafts", "GOAL,20,x,TRUE", "GOAL,1,y,yes"
    )
    return tables, [
        (2, "GOAL", 20.0, "x", True, 2, 1),
        (3, "GOAL", 1.0, "y", False, 2, 0),
    ]


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Run the selected jobs concurrently in separate sessions, since query planning dominates on small inputs."""
    base_dir = tmp_path_factory.mktemp("examples")
    jobs = discover_jobs()

    def run_example(name):
        tables, expected = EXAMPLES[name]()
        return (
            jobs[name](
                spark.newSession(), write_tables(base_dir / name, tables)
            ).toArrow(),
            expected,
        )

    selected_tests = (
        item for item in request.session.items if item.path == request.path
    )
    job_names = [
        item.callspec.params["name"]
        for item in selected_tests
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {name: pool.submit(run_example, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(outcomes, name):
    assert_same_rows(*outcomes[name].result(timeout=900))
