"""Reports on the fan-out from match events to open bets, before any rule is applied."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    count_if,
    desc,
    expr,
    first,
    row_number,
)

from touchline.functions.stakes import total_stake
from touchline.operators.bets import BetLog
from touchline.operators.fanout import ARRIVAL_SPAN, FanOut, get_distinct_triggers
from touchline.operators.key_ranges import (
    SALT,
    max_before,
    compute_key_ranges,
    running_max,
    running_sum,
)
from touchline.operators.records import union_by_name
from touchline.sources.tables import read_tables


def event_open_bets_asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each event to the bets open on its match as of its arrival, with no lookback limit."""
    bets, match_events = read_tables(spark, data_dir, "bets", "match_events")
    candidates = FanOut(bets, match_events).candidates(keep_unreached=True)
    return candidates.select(
        "event_seq",
        "bet_seq",
        "event_id",
        "event_type",
        "bet_id",
        "player_id",
        "stake",
        "market",
    )


def fanout_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open bet count, distinct player count and total open stake for each event.

    Each player is counted once, on their oldest bet that is open at the event. This turns the distinct count
    into a sum, so candidates are aggregated map-side and never shuffled.
    """
    bets, match_events = read_tables(spark, data_dir, "bets", "match_events")
    fan_out = FanOut(bets, match_events)
    by_match_player = compute_key_ranges(bets, ["event_id", "player_id"])
    versions = by_match_player.scan(
        fan_out.log.open_versions().drop(SALT),
        counted_through=max_before(ARRIVAL_SPAN.last()),
    )
    event_totals = (
        fan_out.pairs(versions, fan_out.events, [ARRIVAL_SPAN])
        .groupBy("event_seq")
        .agg(
            count("*").alias("open_bets"),
            count_if(
                expr("counted_through IS NULL OR counted_through < event_seq")
            ).alias("players"),
            total_stake().alias("open_stake"),
        )
    )
    return (
        fan_out.events.select("event_seq", "event_id", "event_type")
        .join(event_totals, "event_seq", "left")
        .fillna(0)
    )


def events_without_open_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events with no open bets and the reason: ``all_closed``, ``no_bets_yet`` or ``no_bets``.

    A single pass over each match's timeline tracks how long its bets stay open, avoiding an event-to-bet join.
    """
    bets, match_events = read_tables(spark, data_dir, "bets", "match_events")
    bet_log = BetLog(bets, spread_like=union_by_name(bets, match_events))
    versions = bet_log.open_versions().select(
        "event_id", "seq", ARRIVAL_SPAN.last().alias("last_seq")
    )
    events = get_distinct_triggers(match_events).selectExpr(
        "event_id", "event_seq AS seq", "event_type"
    )
    # Bets have a null event type, so they sort before an event with the same seq.
    timeline = bet_log.by_match.scan(
        union_by_name(versions, events),
        ties=["event_type"],
        open_through=running_max("last_seq"),
    )
    unmatched_events = timeline.filter(
        "event_type IS NOT NULL AND (open_through IS NULL OR open_through < seq)"
    )
    first_changes = bet_log.kept.groupBy("event_id").agg(
        F.min("seq").alias("first_seq")
    )
    reason = "CASE WHEN first_seq <= seq THEN 'all_closed' WHEN first_seq > seq THEN 'no_bets_yet' ELSE 'no_bets' END"
    with_first_seq = bet_log.by_match.join(unmatched_events, first_changes, how="left")
    return with_first_seq.selectExpr(
        "seq AS event_seq", "event_id", "event_type", f"{reason} AS reason"
    )


def hot_matches(spark: SparkSession, data_dir: str, top_n: int = 20) -> DataFrame:
    """Return the matches with the largest fan-out and their peak open bet counts.

    Fan-out is computed from a running total of open bets over each match's timeline, without running the join.
    """
    bets, match_events = read_tables(spark, data_dir, "bets", "match_events")
    bet_log = BetLog(bets, spread_like=union_by_name(bets, match_events))
    changes = bet_log.effects().selectExpr(
        "event_id", "seq", "delta", "false AS is_event"
    )
    events = get_distinct_triggers(match_events).selectExpr(
        "event_id", "event_seq AS seq", "0 AS delta", "true AS is_event"
    )
    fan_out_stats = (
        bet_log.by_match.scan(
            union_by_name(changes, events),
            ties=["is_event"],
            open_bets=running_sum("delta"),
        )
        .rollup("event_id")
        .agg(
            count_if("is_event").alias("events"),
            F.sum(expr("IF(is_event, open_bets, 0)")).alias("candidates"),
            F.max("open_bets").alias("peak_open_bets"),
        )
        .filter("candidates > 0")
    )
    # The grand total row has a null id and sorts first, so one pass computes both ranks and shares.
    sort_order = [desc("candidates"), asc_nulls_first("event_id")]
    rank_window = Window.orderBy(*sort_order)
    ranked = (
        fan_out_stats.orderBy(*sort_order)
        .limit(top_n + 1)
        .select(
            "event_id",
            (row_number().over(rank_window) - 1).alias("match_rank"),
            "events",
            "candidates",
            "peak_open_bets",
            (col("candidates") / first("candidates").over(rank_window)).alias(
                "work_share"
            ),
        )
    )
    return ranked.filter("match_rank > 0")
