"""Reports on how arrival order and arrival lag affect an event's candidates."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    first,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
)

from touchline.functions.clock import epoch_micros, epoch_millis, floor_div, to_micros
from touchline.operators.bets import BET_KEY, IS_OPEN, scan_bets
from touchline.operators.fanout import ARRIVAL_SPAN, FanOut
from touchline.operators.key_ranges import (
    SALT,
    first_non_null,
    following,
    compute_key_ranges,
    running_count,
    running_max,
)
from touchline.operators.records import drop_incomplete_rows, union_by_name
from touchline.operators.spans import (
    Span,
    binned_range_join,
    with_running_aggregates_as_of,
)
from touchline.session import materialize
from touchline.sources.tables import read_tables

WINDOW_HOURS = (1, 6, 24, 72, 168)

_SOURCE_TIME_SPAN = Span(start="sent_ms", end="next_sent_ms", at="ts")
_MICROS_PER_HOUR = to_micros(timedelta(hours=1))


def late_arrival_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event-bet pairs that are ``missed`` or ``spurious`` in arrival order compared with source time.

    Each change has two validity intervals, one in arrival order and one in source time, and is joined only to
    events that fall in exactly one of them. This avoids shuffling the many pairs on which both orderings agree.
    """
    bets, match_events = read_tables(spark, data_dir, "bets", "match_events")
    timestamped_bets = bets.withColumn("sent", epoch_micros("sent_at"))
    fan_out = FanOut(timestamped_bets, match_events)
    changes = fan_out.log.changes(next_seq=following("seq")).withColumn(
        "sent_ms", floor_div(col("sent"), 1000)
    )
    by_source_time = compute_key_ranges(timestamped_bets, BET_KEY, ["sent", "seq"])
    versions = scan_bets(
        changes, by_source_time, next_sent_ms=following("sent_ms")
    ).filter(IS_OPEN)

    effect = when(_SOURCE_TIME_SPAN.covers(), "missed").otherwise("spurious")
    discrepancy = struct(
        "event_id",
        "event_type",
        col("seq").alias("bet_seq"),
        "player_id",
        effect.alias("effect"),
    )
    return (
        fan_out.pairs(versions, fan_out.events, [ARRIVAL_SPAN, _SOURCE_TIME_SPAN])
        .groupBy("event_seq", "bet_id")
        .agg(count("*").alias("open_views"), first(discrepancy).alias("finding"))
        .filter("open_views = 1")
        .select("event_seq", "bet_id", "finding.*")
    )


def _count_events_in_windows(
    placements: DataFrame, events: DataFrame, window_hours: Sequence[int]
) -> DataFrame:
    """Count events within each window after a placement, as partial ``paired`` counts to sum per ``window_hours``.

    To avoid generating every pair, count the events logged before the window closes and subtract those that
    arrived before the placement. Rare events that arrived before it but were logged after the close are added back.
    """
    events = events.select("event_id", "event_seq", "event_micros")
    prior_event_aggs = {
        "earlier": running_count("event_seq"),
        "past_earlier": running_max(col("event_micros") + 1),
    }
    windows = materialize(
        with_running_aggregates_as_of(
            placements,
            col("seq") - 1,
            events,
            col("event_seq"),
            "event_id",
            **prior_event_aggs,
        )
        .withColumn("window_hours", explode(lit(sorted(set(window_hours)))))
        .withColumn(
            "closed", col("placed") + col("window_hours") * _MICROS_PER_HOUR + 1
        )
    )
    window_counts = with_running_aggregates_as_of(
        windows,
        col("closed") - 1,
        events,
        col("event_micros"),
        "event_id",
        logged=running_count("event_seq"),
    )
    events_after_close = binned_range_join(
        windows.filter("earlier > 0"),
        events,
        "event_id",
        Span(start="closed", end="past_earlier", at="event_micros"),
    )
    return union_by_name(
        window_counts.selectExpr("window_hours", "logged - earlier AS paired"),
        events_after_close.filter("event_seq < seq").selectExpr(
            "window_hours", "1L AS paired"
        ),
    )


def window_join_coverage(
    spark: SparkSession, data_dir: str, window_hours: Sequence[int] = WINDOW_HOURS
) -> DataFrame:
    """Count true positives, false negatives and false positives for a windowed join of events to earlier placements.

    This shows why open bets are kept as state instead of using a time-windowed stream-stream join.
    """
    fan_out = FanOut(*read_tables(spark, data_dir, "bets", "match_events"))
    events = fan_out.events.withColumn("event_micros", epoch_micros("event_time"))
    open_change = when(
        expr(IS_OPEN), struct("seq", epoch_micros("logged_at").alias("placed"))
    )
    versions = fan_out.log.changes(
        next_seq=following("seq"), placement=first_non_null(open_change)
    ).filter(IS_OPEN)
    is_candidate = ARRIVAL_SPAN.covers()
    is_placement = expr("seq = placement.seq AND seq <= event_seq")
    pair_columns = [
        is_candidate.alias("is_candidate"),
        expr("event_micros - placement.placed AS age"),
    ]

    is_hot_key = lit(False) if fan_out.is_crowded is None else fan_out.is_crowded
    pairs = fan_out.by_match.join(
        versions.filter(~is_hot_key),
        events.filter(~is_hot_key),
        is_candidate | is_placement,
    )
    pair_metrics = pairs.select(
        *pair_columns,
        lit(None).alias("window_hours"),
        is_placement.cast("long").alias("paired"),
    )
    if fan_out.is_crowded is not None:
        versions = versions.filter(is_hot_key).drop(SALT)
        events = events.filter(is_hot_key)
        placements = versions.filter("seq = placement.seq").select(
            "event_id", "placement.*"
        )
        candidates = binned_range_join(
            versions, events, "event_id", ARRIVAL_SPAN
        ).select(*pair_columns)
        pair_metrics = union_by_name(
            pair_metrics,
            candidates,
            _count_events_in_windows(placements, events, window_hours),
        )

    window_aggs = (
        expr(
            f"""struct({hours} AS window_hours,
                       count_if(is_candidate) AS candidates,
                       count_if(is_candidate AND age <= {hours * _MICROS_PER_HOUR}) AS caught,
                       sum(paired) FILTER (WHERE age <= {hours * _MICROS_PER_HOUR} OR window_hours = {hours}) AS paired)"""
        )
        for hours in window_hours
    )
    totals = (
        pair_metrics.agg(array(*window_aggs).alias("windows"))
        .select(inline("windows"))
        .fillna(0)
    )
    return totals.selectExpr(
        "* EXCEPT (paired)",
        "candidates - caught AS missed",
        "paired - caught AS false_pairs",
    )


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily arrival lag percentiles for bets and events, and count records over five seconds late.

    Events whose ``ts`` is not a plausible epoch millisecond value are excluded.
    """
    bets, match_events = read_tables(spark, data_dir, "bets", "match_events")
    valid_events = drop_incomplete_rows(match_events).filter(
        col("ts").between(10**12, 10**13 - 1)
    )
    records = union_by_name(
        drop_incomplete_rows(bets).withColumns(
            {"source": lit("bets"), "ts": epoch_millis("sent_at")}
        ),
        valid_events.withColumn("source", lit("match_events")),
    )
    lags = records.select(
        "source",
        "seq",
        col("logged_at").cast("date").alias("log_date"),
        (epoch_millis("logged_at") - col("ts")).alias("lag_ms"),
    ).distinct()
    daily_stats = lags.groupBy("source", "log_date").agg(
        count("*").alias("records"),
        count_if(col("lag_ms") > 5000).alias("over_5s"),
        percentile_approx("lag_ms", [0.5, 0.95, 0.99], 5000).alias("lags"),
    )
    return daily_stats.selectExpr(
        "* EXCEPT (lags)", "lags[0] AS p50_ms", "lags[1] AS p95_ms", "lags[2] AS p99_ms"
    )
