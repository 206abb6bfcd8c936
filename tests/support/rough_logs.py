"""Generate small random logs with every data quality issue the jobs must handle, at far above production rates.

All data is synthetic, and malformed text is intentional. One match, one player and one bet are hot keys,
``seq`` values overlap across logs, and timestamps arrive out of order or fall exactly on the jobs' time boundaries.
"""

import json
import math
import random
from datetime import datetime, timedelta

from tests.support import avro

START = datetime(2026, 3, 7, 20)
TIME_STEPS = (
    [0] * 30 + [5] * 8 + [300] * 10 + [900] * 4 + [1800] * 2 + [6 * 3600, 24 * 3600]
)
JITTERS = [0] * 40 + [0.000001, -0.000001, 0.0005, 5, -5, -900, 900, -7 * 3600]
LAGS = [0] * 6 + [0.0005, 5, 10, 300, 1800, -300, 3 * 24 * 3600]

MATCH_IDS = ["hot"] * 8 + [
    "m1",
    "m2",
    "m3",
    "m4",
    "M1",
    "m1 ",
    "",
    "m\x00a",
    "m\x00b",
    "m￮",
    "m\U0001f3c6",
]
PLAYER_IDS = ["busy"] * 6 + [
    "p1",
    "p2",
    "p3",
    "p4",
    "p5",
    "P1",
    "",
    "p\x001",
    "p￮",
    "p\U0001f3c6",
]
EVENT_TYPES = ["GOAL"] * 5 + [
    "RED_CARD",
    "RED_CARD",
    "HALF_TIME",
    "FULL_TIME",
    "goal",
    "",
]
STATUSES = ["OPEN"] * 9 + ["SETTLED", "SETTLED", "VOID", "open", " OPEN", "OPEN\t", ""]
STAKES = [10.0] * 8 + [
    0.0,
    -5.0,
    0.5,
    9.99,
    25.0,
    55.0,
    100.0,
    2.5e5,
    math.nan,
    math.inf,
    -math.inf,
]
REWARDS = ["small", "small", "large", "Large", "", 'gift "x", 2', "b\x00ad", "prämie"]
NUMERIC_EDGE_CASES = (
    "+7 -0 007 .5 5. 1e2 1E-2 0.1 NaN nan -Infinity +Infinity 1d 0x10 .".split()
)
NUMERIC_EDGE_CASES += [
    str(2**31),
    str(2**63),
    "",
    " 12 ",
    "12\t",
    "12\n",
    "١٢",
    '"3"',
    "true",
    "TRUE",
    " true",
    "yes",
]

BET_V1 = dict(
    bet_id="string",
    player_id="string",
    event_id="string",
    market="string",
    stake="double",
    status="string",
)
EVENT_V1 = dict(
    event_id="string",
    minute="int",
    event_type="string",
    home_score="int",
    away_score="int",
    ts="long",
)
AVRO_SCHEMAS = {
    1: BET_V1,
    2: EVENT_V1,
    3: {
        "note": ["string", "null"],
        **BET_V1,
        "market": ["null", "string"],
        "stake": "float",
        "flag": "boolean",
    },
    4: {name: avro_type for name, avro_type in BET_V1.items() if name != "stake"},
    5: {**EVENT_V1, "minute": "long"},
    2**31 + 6: dict(reversed(EVENT_V1.items())),
}
NESTED_SCHEMA_ID = 7


class _RecordGenerator(random.Random):
    def __init__(self, seed, length):
        super().__init__(seed)
        self.clock = [START]
        for _ in range(length):
            self.clock.append(
                self.clock[-1] + timedelta(seconds=self.choice(TIME_STEPS))
            )

    def log(self, size, payload_factory, copies=True):
        """Generate shuffled rows with random sequence numbers, including exact duplicates if ``copies`` is set."""
        rows = []
        for position in sorted(self.sample(range(len(self.clock)), size)):
            logged_at = self.clock[position] + timedelta(seconds=self.choice(JITTERS))
            is_resend = rows and self.random() < 0.12
            row = {
                **(rows[-1] if is_resend else payload_factory(logged_at)),
                "seq": 3 * position,
                "logged_at": logged_at,
            }
            rows += [row] * (self.choice([1] * 9 + [3]) if copies else 1)
        return self.sample(rows, len(rows))

    def holed(self, row):
        null_columns = self.choices(
            [[], [self.choice(list(row))], list(row), list(row)[1:]], [88, 9, 2, 1]
        )[0]
        return {**row, **dict.fromkeys(null_columns)}

    def sent(self, logged_at):
        return logged_at - timedelta(seconds=self.choice(LAGS))

    def bet_keys(self):
        if self.random() < 0.2:
            return {"bet_id": "restless", "player_id": "busy", "event_id": "hot"}
        return {
            "bet_id": f"b{self.randrange(14)}",
            "player_id": self.choice(PLAYER_IDS),
            "event_id": self.choice(MATCH_IDS),
        }

    def bet(self):
        market = self.choice(["winner"] * 4 + ["über" * 50, ""])
        return {
            **self.bet_keys(),
            "market": market,
            "stake": self.choice(STAKES),
            "status": self.choice(STATUSES),
        }

    def event(self, logged_at):
        millis = (self.sent(logged_at) - datetime(1970, 1, 1)) // timedelta(
            milliseconds=1
        )
        return {
            "event_id": self.choice([*MATCH_IDS, "no bets"]),
            "minute": self.randrange(-1, 90),
            "event_type": self.choice(EVENT_TYPES),
            "home_score": self.choice([0, 0, 1, 1, 2**31 - 1]),
            "away_score": self.choice([0, 0, 1, -(2**31)]),
            "ts": self.choice([millis] * 12 + [0, millis // 1000, 2**63 - 1, -(2**63)]),
        }

    def rule(self):
        return {
            "event_type": self.choice(EVENT_TYPES),
            "min_stake": self.choice([0.0, 10.0, 10.0, 25.0, 55.0, math.nan]),
            "reward": self.choice(REWARDS),
            "active": self.random() < 0.75,
        }

    def offer(self):
        keys = self.bet_keys()
        return {
            "player_id": (
                keys["player_id"] if self.random() < 0.8 else f"new{self.randrange(30)}"
            ),
            "bet_id": keys["bet_id"],
            "event_id": keys["event_id"],
            "event_type": self.choice(EVENT_TYPES),
            "stake": self.choice(STAKES),
            "reward": self.choice(REWARDS),
        }

    def extra_fields(self):
        names = self.choices(
            ["channel", "Reward", "reward", "updated_at", None],
            k=self.choice([0] * 12 + [1, 3]),
        )
        return (
            None
            if self.random() < 0.1
            else [{"name": name, "value": self.choice(["x", None])} for name in names]
        )

    def json_text(self, content):
        text = json.dumps(
            content, indent=self.choice([None, 1]), ensure_ascii=self.random() < 0.5
        )
        malformed = [
            None,
            "",
            "null",
            "7",
            text[:-3],
            text + "x",
            text + text,
            f"[{text}]",
            text.replace('"', "'"),
        ]
        return (
            self.choice(malformed)
            if self.random() < 0.12
            else self.choice([text, f" {text}\n"])
        )

    def topic_payload(self, logged_at, rules_topic):
        topic = self.choice(
            ["bets"] * 6 + ["match_events"] * 3 + [rules_topic, rules_topic, "other"]
        )
        return topic, {
            "match_events": self.event(logged_at),
            rules_topic: self.rule(),
        }.get(topic, self.bet())

    def topic_record(self, logged_at):
        topic, payload = self.topic_payload(logged_at, "rules")
        key = next(iter(payload.values()))
        content = _drop_non_finite(payload)
        if self.random() < 0.25:
            name = self.choice([*content, "minute", "STAKE", "origin"])
            content[name] = self.choice(
                [None, 7, 7.0, 2**40, "7", "true", "{", True, [], {"stake": 1}]
            )
        return {
            "topic": topic,
            "partition_no": self.randrange(2),
            "log_offset": self.randrange(-20, 140),
            "msg_key": self.choice([key] * 8 + [None]),
            "msg_value": None if self.random() < 0.08 else self.json_text(content),
        }

    def feed_line(self, logged_at):
        topic, payload = self.topic_payload(logged_at, "rule_drafts")
        fields = [
            json.dumps(value) if isinstance(value, float) else str(value)
            for value in payload.values()
        ]
        if self.random() < 0.5:
            fields[self.randrange(len(fields))] = self.choice(NUMERIC_EDGE_CASES)
        text = ",".join(fields)
        text = self.choice(
            [text] * 12
            + ["", " \t", ",,,", text + ",,", text + ",more", ",".join(fields[:-1])]
        )
        return {
            "topic": topic,
            "file_name": f"{topic}.csv",
            "line_no": self.randrange(1, 20),
            "line_text": text,
        }

    def db_change(self, _):
        table = self.choice(
            ["player_offers"] * 3 + ["offer_rules", "offer_rules", "other"]
        )
        images = (
            [self.rule(), self.rule()]
            if table == "offer_rules"
            else [self.offer(), self.offer()]
        )
        before, after = (
            self.holed(
                {**_drop_non_finite(image), "updated_at": self.randrange(10**15)}
            )
            for image in images
        )
        envelope = {
            "before": before,
            "after": after,
            "op": self.choice("ccuuuuurddt"),
            "source": {
                "schema": self.choice(["public"] * 9 + ["staging"]),
                "table": table,
                "lsn": 1,
            },
        }
        return {"envelope": self.json_text(self.holed(envelope))}

    def avro_record(self, logged_at):
        schema_id = self.choice(list(AVRO_SCHEMAS))
        fields = AVRO_SCHEMAS[schema_id]
        row = {
            **self.event(logged_at),
            **self.bet(),
            "note": self.choice([None, "n"]),
            "flag": True,
        }
        if schema_id == 3 and self.random() < 0.3:
            row["market"] = None
        value = avro.encode_confluent_record(
            self.choice([schema_id] * 12 + [NESTED_SCHEMA_ID, 99]), fields, row
        )
        malformed = [
            None,
            b"",
            b"\x01" + value[1:],
            value[: self.randrange(len(value))],
            value[:5] + b"\x05" + value[6:],
        ]
        return {
            "topic": self.choice(
                ["bets" if "bet_id" in fields else "match_events"] * 9 + ["other"]
            ),
            "msg_key": None,
            "msg_value": (
                self.choice(malformed)
                if self.random() < 0.3
                else value + self.choice([b"", b"\xff"])
            ),
        }


def _drop_non_finite(row):
    """Replace NaN and infinite values, which JSON cannot represent, with a finite placeholder."""
    return {
        name: 12 if isinstance(value, float) and not math.isfinite(value) else value
        for name, value in row.items()
    }


def generate_dirty_logs(seed):
    """Generate rows for every input table, keyed by table name."""
    generator = _RecordGenerator(seed, length=1200)
    registry = {
        schema_id: avro.schema_json(**fields)
        for schema_id, fields in AVRO_SCHEMAS.items()
    }
    registry[NESTED_SCHEMA_ID] = avro.schema_json(
        tags={"type": "array", "items": "string"}
    )
    return {
        "bets": generator.log(
            700,
            lambda logged_at: {
                **generator.holed(generator.bet()),
                "sent_at": generator.sent(logged_at),
            },
        )
        + _generate_betting_ring(),
        "match_events": generator.log(
            220, lambda logged_at: generator.holed(generator.event(logged_at))
        ),
        "rule_changes": generator.log(70, lambda _: _generate_rule_change(generator)),
        "offer_rules": [
            {"event_type": "GOAL", "min_stake": 10, "reward": "small", "active": True}
        ],
        "player_offers": [
            {
                **generator.holed(generator.offer()),
                "player_id": player,
                "updated_at": generator.choice([None, START]),
            }
            for player in ("busy", "p1", "p2", "", "dormant")
        ],
        "db_changes": generator.log(250, generator.db_change),
        "offer_messages": generator.log(
            500,
            lambda _: {
                **generator.holed(generator.offer()),
                "extra_fields": generator.extra_fields(),
            },
        ),
        "feed_lines": generator.log(900, generator.feed_line, copies=False),
        "topic_records": generator.log(700, generator.topic_record),
        "avro_records": generator.log(400, generator.avro_record),
        "writer_schemas": [
            {
                "schema_id": schema_id,
                "topic": "any",
                "version_no": 1,
                "schema_json": text,
            }
            for schema_id, text in registry.items()
        ],
    }


def _generate_betting_ring():
    """Generate a chain of accounts copying bets on two matches, with one time gap long enough to break it."""
    offsets_seconds = [0, 10, 20, 30.000001, 31, 32]
    bets = [
        (match, player_index)
        for match in ("m1", "m2")
        for player_index in range(len(offsets_seconds))
    ]
    common_fields = {
        "market": "ring",
        "stake": 12.0,
        "status": "OPEN",
        "logged_at": START,
    }
    return [
        {
            "seq": 3 * position + 1,
            "bet_id": f"r{player_index}",
            "player_id": f"ring{player_index}",
            "event_id": match,
        }
        | {
            "sent_at": START + timedelta(seconds=offsets_seconds[player_index]),
            **common_fields,
        }
        for position, (match, player_index) in enumerate(bets)
    ]


def _generate_rule_change(generator):
    rule = generator.rule()
    return {
        **generator.holed(rule),
        "event_type": rule["event_type"],
        "op": generator.choice("rcuuuuudx"),
    }
