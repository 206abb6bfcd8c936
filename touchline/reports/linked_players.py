"""Detect groups of accounts that copy each other's bets and so may collect the same rewards several times."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    struct,
)

from touchline.functions.clock import epoch_micros, to_micros
from touchline.functions.stakes import is_finite
from touchline.operators.bets import BetLog
from touchline.operators.components import connected_components
from touchline.operators.key_ranges import previous, compute_key_ranges
from touchline.session import materialize
from touchline.sources.tables import read_table

COPY_BET_WINDOW = timedelta(seconds=10)
MIN_SHARED_MATCHES = 2


def find_player_links(
    bets: DataFrame,
    max_delay: timedelta = COPY_BET_WINDOW,
    min_matches: int = MIN_SHARED_MATCHES,
) -> DataFrame:
    """Find pairs of players linked by copied bets on at least ``min_matches`` matches.

    A copied bet is a placement that directly follows another player's with the same match, market and stake,
    within ``max_delay``. Only consecutive placements are compared, so pairs never outnumber placements.
    """
    log = BetLog(bets.withColumn("sent", epoch_micros("sent_at")))
    key_ranges = compute_key_ranges(
        log.spread_like, ["event_id", "market", "stake"], ["sent", "seq"]
    )
    with_previous = key_ranges.scan(
        log.placements().filter(is_finite()),
        before=previous(struct("player_id", "sent")),
    )
    copied_bets = with_previous.filter(
        f"player_id != before.player_id AND sent - before.sent <= {to_micros(max_delay)}"
    )
    pair_columns = ("player_id", "before.player_id")
    return (
        copied_bets.groupBy(
            least(*pair_columns).alias("player_a"),
            greatest(*pair_columns).alias("player_b"),
        )
        .agg(count_distinct("event_id").alias("matches"))
        .filter(col("matches") >= min_matches)
        .drop("matches")
    )


def linked_player_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each linked player's group id (the lowest player id in the group), group size and direct link count."""
    links = materialize(find_player_links(read_table(spark, data_dir, "bets")))
    members = connected_components(links).toDF("player_id", "group_id")
    group_sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    endpoints = links.select(explode(array("player_a", "player_b")).alias("player_id"))
    return (
        compute_key_ranges(members, ["group_id"], ["player_id"])
        .join(members, group_sizes)
        .join(
            endpoints.groupBy("player_id").agg(count("*").alias("links")), "player_id"
        )
    )
