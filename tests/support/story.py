"""A fluent builder for test scenarios. Each added record gets the next sequence number."""

from datetime import datetime, timedelta

from tests.support.tables import create_df
from touchline.schemas import TABLES

KICK_OFF = datetime(2026, 5, 1, 18)


class ScenarioBuilder:
    def __init__(self):
        self.tables = {
            "bets": [],
            "match_events": [],
            "rule_changes": [],
            "offer_messages": [],
        }
        self.seq = 0
        self.now = KICK_OFF

    def _add(self, table, **row):
        self.seq += 1
        self.tables[table].append({"seq": self.seq, "logged_at": self.now, **row})
        return self

    def wait(self, **duration):
        self.now += timedelta(**duration)
        return self

    def rule(
        self, min_stake=10.0, reward="free_bet", active=True, event_type="GOAL", op="u"
    ):
        rule_fields = {"min_stake": min_stake, "reward": reward, "active": active}
        return self._add("rule_changes", op=op, event_type=event_type, **rule_fields)

    def delete_rule(self, event_type="GOAL"):
        return self.rule(None, None, None, event_type, op="d")

    def bet(
        self, bet_id, stake=20.0, status="OPEN", match="m1", player=None, sent_ago=0
    ):
        sent_at = self.now - timedelta(seconds=sent_ago)
        ids = {
            "bet_id": bet_id,
            "player_id": player or f"holder of {bet_id}",
            "event_id": match,
        }
        return self._add(
            "bets", **ids, market="winner", stake=stake, status=status, sent_at=sent_at
        )

    def settle(self, bet_id, **overrides):
        return self.bet(bet_id, status="SETTLED", **overrides)

    def event(self, event_type="GOAL", match="m1"):
        ts = (self.now - datetime(1970, 1, 1)) // timedelta(milliseconds=1)
        match_state = {"minute": 9, "home_score": 1, "away_score": 0}
        return self._add(
            "match_events", event_id=match, event_type=event_type, ts=ts, **match_state
        )

    def message(self, player, reward="free_bet", **overrides):
        offer = {
            "bet_id": "a",
            "event_id": "m1",
            "event_type": "GOAL",
            "stake": 20.0,
            **overrides,
        }
        return self._add("offer_messages", player_id=player, reward=reward, **offer)

    def frames(self, spark, names=("bets", "match_events", "rule_changes")):
        return {
            name: create_df(spark, self.tables[name], TABLES[name]) for name in names
        }
