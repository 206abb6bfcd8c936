"""Rate-limit messages per player with a cooldown after each sent message."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from touchline.functions.clock import floor_div, to_micros
from touchline.functions.pauses import (
    get_last_sent_before_blocks,
    walk,
    compute_block_transitions,
)
from touchline.operators.key_ranges import KeyRanges, running_max
from touchline.operators.records import union_by_name
from touchline.schemas import LONG, merge_schemas, record
from touchline.session import register_module_by_value

COOLDOWNS_PER_BLOCK = 48


def with_cooldown(
    messages: DataFrame, player_ranges: KeyRanges, pause: timedelta
) -> DataFrame:
    """Add ``blocked_by``: null if the message is sent, otherwise the ``seq`` of the last sent message.

    Messages must be distinct and have a ``player_id``, a ``seq`` and a ``clock`` in microseconds. A player's
    first message is sent, as is any message whose clock is at least ``pause`` after the last sent message.

    Although each decision depends on the previous one, hot players are still partitioned into time blocks.
    Each block first computes its end state for every possible start state. Chaining these small transition
    tables gives the last message sent before each block, so all blocks can then be processed in parallel.
    """
    if pause <= timedelta(0):
        raise ValueError("the pause must be positive")
    register_module_by_value(walk)
    pause_micros = to_micros(pause)
    df = messages.withColumns({"block": lit(0).cast("long"), "is_own": lit(True)})
    if player_ranges.cuts:
        # A message can only be sent if it raises its player's maximum clock, so the running maximum can
        # replace the clock. This also makes time blocks contiguous in arrival order.
        block = when(
            player_ranges.is_hot(),
            floor_div(col("high"), pause_micros * COOLDOWNS_PER_BLOCK),
        ).otherwise(0)
        df = player_ranges.scan(df, high=running_max("clock"))
        df = df.withColumns({"block": block, "clock": col("high")}).drop("high")
        hot_df = (
            df.where(player_ranges.is_hot())
            .groupBy("player_id", "block", "clock")
            .agg(F.min("seq").alias("seq"))
        )
        transitions = hot_df.groupBy("player_id", "block").applyInPandas(
            lambda pdf: compute_block_transitions(pdf, pause_micros),
            merge_schemas(hot_df.schema, record(entry=LONG)),
        )
        last_sent_df = transitions.groupBy("player_id").applyInPandas(
            lambda pdf: get_last_sent_before_blocks(pdf, pause_micros), hot_df.schema
        )
        df = union_by_name(df, last_sent_df)

    sorted_df = df.repartition("player_id", "block").sortWithinPartitions(
        "player_id", "block", "seq"
    )
    result_df = sorted_df.mapInArrow(
        partial(walk, pause=pause_micros),
        merge_schemas(df.schema, record(blocked_by=LONG)),
    )
    return result_df.where("is_own").drop("block", "is_own")
