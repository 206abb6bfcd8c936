"""Property-based tests for executor-side helpers against row-by-row reference implementations."""

import pandas as pd
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from touchline.functions.pauses import (
    get_last_sent_before_blocks,
    walk,
    compute_block_transitions,
)

MESSAGES = st.tuples(
    st.sampled_from(["a", "a\x00x", "a\x00y"]), st.integers(0, 1), st.integers(-60, 60)
)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(MESSAGES, min_size=1, max_size=60), st.integers(1, 15), st.integers(1, 30)
)
def test_walk_matches_row_by_row_throttling_for_any_batch_size(
    messages, cooldown, batch_size
):
    rows = sorted(
        (player, block, seq, ts) for seq, (player, block, ts) in enumerate(messages)
    )
    expected, last_sent = [], {}
    for player, block, seq, ts in rows:
        sent_seq, cooldown_end = last_sent.get((player, block), (None, ts))
        expected.append(sent_seq if ts < cooldown_end else None)
        if ts >= cooldown_end:
            last_sent[player, block] = seq, ts + cooldown

    table = pa.table(list(zip(*rows)), ["player_id", "block", "seq", "clock"])
    output_batches = walk(iter(table.to_batches(batch_size)), cooldown)
    assert pa.Table.from_batches(output_batches)["blocked_by"].to_pylist() == expected


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.integers(0, 120), min_size=1, max_size=60),
    st.integers(1, 15),
    st.integers(1, 4),
)
def test_block_transitions_resolve_last_sent_message_before_each_block(
    timestamps, cooldown, cooldowns_per_block
):
    messages = pd.DataFrame(
        {"clock": sorted(timestamps), "seq": range(len(timestamps))}
    )
    messages["block"] = messages["clock"] // (cooldown * cooldowns_per_block)
    expected, last_sent = {}, None
    for message in messages.itertuples():
        if message.block != messages["block"][0]:
            expected.setdefault(message.block, last_sent.seq)
        if last_sent is None or message.clock >= last_sent.clock + cooldown:
            last_sent = message

    transitions = pd.concat(
        [
            compute_block_transitions(block, cooldown)
            for _, block in messages.groupby("block")
        ]
    )
    actual = get_last_sent_before_blocks(transitions, cooldown)
    assert dict(zip(actual["block"], actual["seq"])) == expected
