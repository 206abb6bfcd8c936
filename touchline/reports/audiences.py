"""Audience reach reports: distinct player counts for rewards and matches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    unix_date,
    xxhash64,
)

from touchline.operators.bets import IS_OPEN
from touchline.operators.key_ranges import compute_key_ranges, running_sum
from touchline.operators.messages import delivered
from touchline.operators.records import drop_incomplete_rows
from touchline.session import materialize, new_scratch_dir
from touchline.sinks.tables import replace_table
from touchline.sources.tables import read_table

# Sketches of size 2^14 have a standard error of about 0.8% and are exact for small counts.
SKETCH_BITS = 14


def build_daily_reach_sketches(messages: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of players per day and reward. Duplicate messages don't affect the result."""
    # Hash the id because the sketch ignores empty strings.
    player_sketch = hll_sketch_agg(xxhash64("player_id"), SKETCH_BITS).alias("players")
    return (
        delivered(messages)
        .groupBy(col("logged_at").cast("date").alias("offer_date"), "reward")
        .agg(player_sketch)
    )


def estimate_reach_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct players per reward over an inclusive date range, using only the daily sketches."""
    in_range = sketches.filter(col("offer_date").between(start_date, end_date))
    return in_range.groupBy("reward").agg(
        hll_sketch_estimate(hll_union_agg("players")).alias("players")
    )


def approx_players_reached(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the daily sketches, and estimate daily, rolling 7-day and cumulative distinct players per reward."""
    output_dir = output_dir or new_scratch_dir(spark, "reach")
    daily = build_daily_reach_sketches(read_table(spark, data_dir, "offer_messages"))
    sketches = replace_table(daily, f"{output_dir}/daily_reach")
    window = Window.partitionBy("reward").orderBy(unix_date("offer_date"))
    frame_starts = {"players_week": -6, "players_to_date": Window.unboundedPreceding}
    return sketches.select(
        "offer_date",
        "reward",
        hll_sketch_estimate("players").alias("players_day"),
        *(
            hll_sketch_estimate(
                hll_union_agg("players").over(window.rangeBetween(start, 0))
            ).alias(name)
            for name, start in frame_starts.items()
        ),
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of rewards.

    Each audience is first aggregated into a theta sketch, which avoids a player-level self-join.
    """
    messages = delivered(read_table(spark, data_dir, "offer_messages"))
    audiences = materialize(
        messages.groupBy("reward").agg(
            theta_sketch_agg(xxhash64("player_id"), SKETCH_BITS).alias("players")
        )
    )
    ranked = compute_key_ranges(audiences, [], ["reward"]).scan(
        audiences, place=running_sum(lit(1))
    )
    left = ranked.toDF("reward_a", "players_a", "place")
    right = ranked.filter("place > 1").selectExpr(
        "reward AS reward_b",
        "players AS players_b",
        "explode(sequence(1L, place - 1)) AS place",
    )
    return left.join(right, "place").select(
        "reward_a",
        "reward_b",
        theta_sketch_estimate(theta_union("players_a", "players_b", SKETCH_BITS)).alias(
            "players_either"
        ),
        theta_sketch_estimate(theta_intersection("players_a", "players_b")).alias(
            "players_both"
        ),
    )


def campaign_match_cover(
    spark: SparkSession, data_dir: str, max_matches: int = 10
) -> DataFrame:
    """Select matches by greedy maximum coverage: each round picks the match with the most uncovered players.

    Each round runs one aggregation over the uncovered (match, player) pairs; only the
    selected match's row is collected to the driver.
    """
    opened_bets = drop_incomplete_rows(read_table(spark, data_dir, "bets")).filter(
        IS_OPEN
    )
    audiences = uncovered = materialize(
        opened_bets.select("event_id", "player_id").distinct()
    )
    by_player = compute_key_ranges(audiences, ["player_id"], ["event_id"])

    selected, covered_count = [], 0
    for round_no in range(1, max_matches + 1):
        if selected:
            newly_covered = uncovered.filter(col("event_id") == selected[-1][1]).select(
                "player_id"
            )
            uncovered = materialize(
                by_player.join(uncovered, newly_covered, how="left_anti")
            )
        top_match = (
            uncovered.groupBy("event_id")
            .count()
            .orderBy(desc("count"), "event_id")
            .first()
        )
        if top_match is None:
            break
        covered_count += top_match["count"]
        selected.append(
            (round_no, top_match["event_id"], top_match["count"], covered_count)
        )

    rounds = spark.createDataFrame(
        selected,
        "round_no int, event_id string, new_players long, covered_players long",
    )
    selected_audiences = audiences.filter(
        col("event_id").isin([event_id for _, event_id, *_ in selected])
    )
    sizes = selected_audiences.groupBy("event_id").agg(count("*").alias("audience"))
    return rounds.join(sizes, "event_id").select(
        "round_no", "event_id", "audience", "new_players", "covered_players"
    )
