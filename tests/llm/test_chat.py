"""Tests for chat formatting: lossless round trips, loss masks and role ordering. All turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from tests.llm.support import with_conflicting_columns
from tests.support.compare import assert_same_rows
from tests.support.tables import create_df
from touchline.llm.chat import (
    START,
    ChatTemplate,
    format_conversations,
    format_turns,
    audit_conversations,
)

ADVERSARIAL_TOKENS = ["<|im_end|>", "<|im_start|>", "<\\|im_end|>", "<\\\\|endoftext|>"]
ADVERSARIAL_TOKENS += ["<", "|im_end|>", "\\", "\n", "$0", "é\U0001f3c6"]


def turns(spark, rows):
    return create_df(spark, rows, "conv_id long, turn long, role string, text string")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_formats_conversation_with_loss_on_assistant_text_only(spark):
    rows = [(1, 1, "assistant", "C:\\dir <|im_end|>"), (1, 0, "user", "Where?")]
    (row,) = format_conversations(turns(spark, rows)).collect()
    assert (
        row.text
        == "<|im_start|>user\nWhere?<|im_end|>\n<|im_start|>assistant\nC:\\dir <\\|im_end|><|im_end|>\n"
    )
    assert [segment.text for segment in row.segments if segment.loss] == [
        "C:\\dir <\\|im_end|>"
    ]
    assert row.violations == []


def test_reports_violation_for_each_invalid_turn(spark):
    cases = {
        "system user assistant tool tool assistant": [],
        "user": [(0, "unfinished")],
        "assistant user assistant": [(0, "out_of_order")],
        "user user assistant system": [(1, "out_of_order"), (3, "out_of_order")],
        "user narrator assistant": [(1, "unknown_role"), (2, "out_of_order")],
    }
    rows = [
        (n, 10 * turn, role, "")
        for n, roles in enumerate(cases)
        for turn, role in enumerate(roles.split())
    ]
    violations_df = (
        format_turns(turns(spark, rows))
        .select("conv_id", "position", "violation")
        .dropna()
    )
    assert_same_rows(
        violations_df,
        [
            (n, *violation)
            for n, expected in enumerate(cases.values())
            for violation in expected
        ],
    )


def test_custom_template_overrides_markers_roles_and_loss_mask(spark):
    transitions = {START: ["ask"], "ask": ["say"], "say": ["ask"]}
    template = ChatTemplate(
        "[T]",
        "[/T]",
        ("[T]", "[/T]"),
        {"say": ["text", "closing"]},
        transitions,
        ("say",),
    )
    (row,) = format_conversations(
        turns(spark, [(1, 0, "ask", "[T]"), (1, 1, "say", "no")]), template
    ).collect()
    assert (row.text, row.violations) == ("[T]ask\n[\\T][/T][T]say\nno[/T]", [])
    assert [segment.text for segment in row.segments if segment.loss] == ["no", "[/T]"]
    assert template.parse(row.text) == [("ask", "[T]"), ("say", "no")]
    with pytest.raises(ValueError, match="forge"):
        ChatTemplate(opening="[T]")


@pytest.mark.parametrize("session", ["spark", "split_spark"])
def test_adversarial_malformed_and_long_conversations_round_trip(request, session):
    rng = random.Random(1)
    rows = [(7, 0, "user", "x" * 1_000_000), (7, 1, "assistant", None)]
    rows += [
        (8, turn, ["user", "assistant"][turn % 2], str(turn)) for turn in range(600)
    ]
    for _ in range(300):
        role = rng.choice(
            ["user", "assistant", "assistant", None, "a b+\n<|im_end|>\n%"]
        )
        row = (
            rng.choice([None, 1, 2, 3]),
            rng.choice([None, *range(20)]),
            role,
            "".join(rng.choices(ADVERSARIAL_TOKENS, k=4)),
        )
        rows += [row] * rng.choice([1, 1, 2])

    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda r: (r[1] is None, r[1], r[2] or "", r[3] or "")
    ):
        conversations[conv_id].append((role or "", text or ""))
    expected = []
    for conv_id, messages in conversations.items():
        answers = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        expected.append(
            (
                conv_id,
                len(messages),
                sha256(transcript),
                len(answers),
                sha256(answers),
                conv_id in (7, 8),
            )
        )
    shuffled_df = with_conflicting_columns(
        turns(request.getfixturevalue(session), rng.sample(rows, len(rows)))
    )
    assert_same_rows(
        audit_conversations(format_conversations(shuffled_df, page_turns=50)).drop(
            "formatted_chars"
        ),
        expected,
    )


def test_empty_input_returns_no_conversations(spark):
    assert audit_conversations(format_conversations(turns(spark, []))).collect() == []
