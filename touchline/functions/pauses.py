"""Sequential cooldown logic that runs on executors. Each send decision depends on the previous one."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc


def _compute_sent_mask(
    is_group_start: np.ndarray, timestamps: np.ndarray, pause: int
) -> np.ndarray:
    """Flag sent messages by following successor indices, vectorized across all groups."""
    group_ids = np.cumsum(is_group_start)
    ranks = np.unique(np.append(timestamps, timestamps + pause), return_inverse=True)[
        1
    ].reshape(2, -1)
    # Offset the ranks by group, so a search past the end of one group returns the start of the next.
    event_keys, expiry_keys = group_ids * ranks.size + ranks
    successor = np.searchsorted(np.maximum.accumulate(event_keys), expiry_keys)
    is_sent = np.append(is_group_start, True)
    frontier = np.flatnonzero(is_group_start)
    while len(frontier := successor[frontier][~is_sent[successor[frontier]]]):
        is_sent[frontier] = True
    return is_sent[:-1]


def walk(batches: Iterator[pa.RecordBatch], pause: int) -> Iterator[pa.RecordBatch]:
    """Add ``blocked_by`` to messages sorted by player, block and sequence. Each block's first message is sent."""
    carryover = []
    for batch in filter(len, batches):
        messages = pa.Table.from_batches(
            [*carryover, batch.select(["player_id", "block", "seq", "clock"])]
        )
        players, blocks, seqs, timestamps = messages.columns
        key_changed = pc.or_(
            pc.not_equal(players[1:], players[:-1]),
            pc.not_equal(blocks[1:], blocks[:-1]),
        )
        is_sent = _compute_sent_mask(
            np.append(True, key_changed.to_numpy()), timestamps.to_numpy(), pause
        )
        last_sent = np.flatnonzero(is_sent)[np.cumsum(is_sent) - 1]
        yield batch.append_column(
            "blocked_by",
            pa.array(seqs.to_numpy()[last_sent], mask=is_sent)[len(carryover) :],
        )
        carryover = messages.take(last_sent[-1:]).to_batches()


def compute_block_transitions(block: pd.DataFrame, pause: int) -> pd.DataFrame:
    """Map each possible first sent message in a block to the resulting last sent message.

    Consecutive candidates with the same result collapse into one row, whose ``entry`` is their latest timestamp.
    """
    deduplicated = block.sort_values("seq").drop_duplicates("clock")
    timestamps = deduplicated["clock"].to_numpy()
    successor = np.searchsorted(timestamps, timestamps + pause)
    entries = last_sent = np.arange(min(successor[0] + 1, len(timestamps)))
    while (has_successor := successor[last_sent] < len(timestamps)).any():
        last_sent = np.where(has_successor, successor[last_sent], last_sent)
    is_run_end = np.append(last_sent[:-1] != last_sent[1:], True)
    return deduplicated.take(last_sent[is_run_end]).assign(
        entry=timestamps[entries[is_run_end]]
    )


def get_last_sent_before_blocks(transitions: pd.DataFrame, pause: int) -> pd.DataFrame:
    """Return the last message sent before each block except the first.

    Chains the output of ``compute_block_transitions`` for a single player.
    """
    transitions = transitions.sort_values("entry", ignore_index=True)
    last_sent_before, last_sent = {}, None
    for block, candidates in transitions.groupby("block"):
        if last_sent is not None:
            last_sent_before[block] = last_sent
            candidates = candidates[
                candidates["entry"] >= transitions.at[last_sent, "clock"] + pause
            ]
        if not candidates.empty:
            last_sent = candidates.index[0]
    return (
        transitions.take(list(last_sent_before.values()))
        .assign(block=list(last_sent_before))
        .drop(columns="entry")
    )
