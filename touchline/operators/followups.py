"""Attribute new bets to the most recent preceding offer (last-touch attribution)."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, struct

from touchline.functions.stakes import total_stake
from touchline.operators.bets import BetLog
from touchline.operators.key_ranges import compute_key_ranges
from touchline.operators.lookups import join_as_of
from touchline.operators.messages import delivered

RESPONSE_WINDOW = timedelta(minutes=30)


def attribute_followup_bets(
    messages: DataFrame, bets: DataFrame, window: timedelta = RESPONSE_WINDOW
) -> DataFrame:
    """Return one row per offer message with the count and ``total_stake`` of its attributed placements.

    A placement is attributed to the last message the player received before it, provided that message was
    logged at most ``window`` earlier. No placement is counted twice.
    """
    offers = delivered(messages).filter("event_type IS NOT NULL")
    offers = offers.select("seq", "player_id", "event_type", "reward", "logged_at")
    player_ranges = compute_key_ranges(
        messages.select("player_id", "seq").union(bets.select("player_id", "seq")),
        ["player_id"],
    )
    placements = (
        BetLog(bets).placements().select("player_id", "seq", "logged_at", "stake")
    )
    sent_offers = offers.withColumn("offer", struct("seq", "logged_at"))
    attributed_totals = (
        join_as_of(placements, sent_offers, player_ranges, "offer", inclusive=False)
        .filter(
            (col("logged_at") - col("offer.logged_at")).between(timedelta(0), window)
        )
        .groupBy(col("offer.seq").alias("seq"))
        .agg(count("*").alias("bets"), total_stake().alias("total_stake"))
    )
    return (
        offers.distinct()
        .join(attributed_totals, "seq", "left")
        .fillna(0, ["bets", "total_stake"])
    )
