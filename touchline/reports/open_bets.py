"""Reports on currently open bets and the growth and age of open-bet state."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from touchline.functions.clock import floor_div, floor_timestamp
from touchline.functions.stakes import total_stake
from touchline.operators.bets import BET_KEY, IS_OPEN, BetLog
from touchline.operators.key_ranges import running_sum
from touchline.operators.records import drop_incomplete_rows, latest_by_key
from touchline.schemas import BET
from touchline.sources.tables import read_table, read_tables

AGE_BANDS = {
    "under_1d": timedelta(days=1),
    "under_7d": timedelta(days=7),
    "under_30d": timedelta(days=30),
}


def open_bets_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each bet that is open at the end of the log."""
    open_bets = BetLog(read_table(spark, data_dir, "bets")).open_bets()
    return open_bets.selectExpr(
        *BET_KEY, "player_id", "market", "stake", "seq AS bet_seq"
    )


def _collect_sorted_bets() -> Column:
    """Collect a group's open bets into an array sorted by the ``seq`` of their latest change."""
    entry = when(expr(IS_OPEN), struct("seq", struct(*BET.names).alias("bet")))
    return sort_array(collect_list(entry))["bet"].alias("bets")


def open_bets_by_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sorted array of open bets per match, empty once all bets are settled.

    Each match's array must fit in a single row; ``open_bets_pages`` has no such limit.
    """
    latest_bets = latest_by_key(
        drop_incomplete_rows(read_table(spark, data_dir, "bets")), BET_KEY
    )
    return latest_bets.groupBy("event_id").agg(
        count_if(expr(IS_OPEN)).alias("open_bets"), _collect_sorted_bets()
    )


def open_bets_pages(
    spark: SparkSession, data_dir: str, page_size: int = 100
) -> DataFrame:
    """Paginate each match's sorted open bets to bound the row size. Page numbers start at 1."""
    bet_log = BetLog(read_table(spark, data_dir, "bets"))
    numbered_bets = bet_log.by_match.scan(
        bet_log.open_bets(), place=running_sum(lit(1))
    )
    page_no = floor_div(col("place") - 1, page_size) + 1
    return numbered_bets.groupBy("event_id", page_no.alias("page_no")).agg(
        _collect_sorted_bets()
    )


def unsettled_bets_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate open bets by match state (not started, started or finished) and age band."""
    bets, match_events = read_tables(spark, data_dir, "bets", "match_events")
    bet_log = BetLog(bets)
    matches = (
        drop_incomplete_rows(match_events)
        .groupBy("event_id")
        .agg(expr("bool_or(event_type = 'FULL_TIME') AS is_over"))
    )
    as_of_time = bet_log.kept.agg(F.max("logged_at")).scalar()
    bets_with_age = bet_log.by_match.join(
        bet_log.open_bets().withColumn("age", as_of_time - col("logged_at")),
        matches,
        how="left",
    )

    match_state = expr(
        "CASE is_over WHEN true THEN 'finished' WHEN false THEN 'started' ELSE 'not_started' END"
    )
    age_band = coalesce(
        *(when(col("age") < limit, name) for name, limit in AGE_BANDS.items()),
        lit("older")
    )
    return bets_with_age.groupBy(
        match_state.alias("match_state"), age_band.alias("age_band")
    ).agg(
        count("*").alias("bets"),
        count_distinct("event_id").alias("matches"),
        count_distinct("player_id").alias("players"),
        total_stake().alias("open_stake"),
    )


def open_state_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open bets and matches with open bets at the end of each hour that has a change."""
    bet_log = BetLog(read_table(spark, data_dir, "bets"))
    running_counts = bet_log.by_match.scan(
        bet_log.effects(), on_match=running_sum("delta")
    )
    hourly_counts = running_counts.groupBy(
        floor_timestamp(timedelta(hours=1), "logged_at").alias("hour_start")
    ).agg(
        count("*").alias("changes"),
        count_if(col("delta") > 0).alias("opened"),
        count_if(col("delta") < 0).alias("closed"),
        F.sum(expr("int(on_match > 0) - int(on_match - delta > 0)")).alias(
            "match_delta"
        ),
    )
    # There is one row per hour, so this unpartitioned window scales with the time range, not the data volume.
    cumulative_window = Window.orderBy("hour_start").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return hourly_counts.withColumns(
        {
            "open_bets": F.sum(col("opened") - col("closed")).over(cumulative_window),
            "open_matches": F.sum("match_delta").over(cumulative_window),
        }
    ).drop("match_delta")
