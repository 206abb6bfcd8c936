"""Audit and reconciliation reports for sent offers and the offers table."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from touchline.functions.clock import epoch_micros, epoch_millis, to_micros
from touchline.operators.bets import BET_KEY, IS_OPEN, MATCH_KEY
from touchline.operators.followups import attribute_followup_bets
from touchline.operators.histograms import build_cumulative_histogram
from touchline.operators.key_ranges import (
    following,
    compute_key_ranges,
    compute_ranges_for_key_sets,
)
from touchline.operators.lookups import join_as_of
from touchline.operators.messages import accepted, delivered
from touchline.operators.offers import offers as due_offers
from touchline.operators.records import (
    drop_incomplete_rows,
    all_not_null,
    latest_by_key,
    once,
    union_by_name,
)
from touchline.operators.rules import RuleLog, outcome, qualifies
from touchline.schemas import OFFER_FIELDS
from touchline.sources.tables import read_table, read_tables, read_stored_schema


def offer_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each message against its bet and rule as of the time it was sent."""
    messages, bets, rule_changes = read_tables(
        spark, data_dir, "offer_messages", "bets", "rule_changes"
    )
    is_complete = all_not_null(OFFER_FIELDS)
    by_bet = compute_key_ranges(
        messages.select(*BET_KEY, "seq").union(bets.select(*BET_KEY, "seq")), BET_KEY
    )
    changes = drop_incomplete_rows(bets).withColumn(
        "bet", expr(f"struct(player_id, stake, {IS_OPEN} AS is_open)")
    )
    offers = messages.filter(is_complete).select("seq", *OFFER_FIELDS).distinct()
    enriched = RuleLog(rule_changes).attach(
        join_as_of(offers, changes, by_bet, "bet"), at="seq"
    )
    verdict = (
        when(isnull("bet"), "unknown_bet")
        .when(~col("bet.is_open"), "bet_closed")
        .when(expr("player_id != bet.player_id OR stake != bet.stake"), "bet_differs")
        .when(~qualifies(), outcome())
        .when(expr("reward != rule.reward"), "wrong_reward")
        .otherwise("ok")
    )
    return union_by_name(
        enriched.select("seq", "player_id", verdict.alias("verdict")),
        messages.filter(~is_complete)
        .selectExpr("seq", "player_id", "'incomplete' AS verdict")
        .distinct(),
    )


def offers_table_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each player's row in the offers table with their latest accepted message."""
    messages, player_offers = read_tables(
        spark, data_dir, "offer_messages", "player_offers"
    )
    value_columns = OFFER_FIELDS[1:]
    logged = latest_by_key(accepted(messages), ["player_id"]).select(
        "player_id",
        struct(*value_columns).alias("logged"),
        col("seq").alias("last_seq"),
    )
    stored = player_offers.select("player_id", struct(*value_columns).alias("stored"))
    diff_sql = ", ".join(
        f"IF(logged.{name} <=> stored.{name}, NULL, '{name}')" for name in value_columns
    )
    return logged.join(stored, "player_id", "full").selectExpr(
        "player_id",
        """CASE WHEN stored IS NULL THEN 'missing_in_table' WHEN logged IS NULL THEN 'table_only'
                WHEN logged = stored THEN 'equal' ELSE 'differs' END AS verdict""",
        f"IF(logged != stored, array_compact(array({diff_sql})), array()) AS changed_fields",
        "last_seq",
    )


def _explode_field_names(messages: DataFrame) -> DataFrame:
    """Return one row per message and distinct field name; an extra field may duplicate a declared one."""
    extra_names = expr("coalesce(extra_fields.name, array())")
    non_null_extras = expr(
        "coalesce(filter(extra_fields, field -> field.value IS NOT NULL).name, array())"
    )
    non_null_names = concat(
        array(*(when(isnotnull(name), name) for name in OFFER_FIELDS)), non_null_extras
    )
    return (
        messages.withColumn("filled", non_null_names)
        .withColumn(
            "field_name", explode(array_union(lit(list(OFFER_FIELDS)), extra_names))
        )
        .filter("field_name IS NOT NULL")
        .selectExpr(
            "seq", "field_name", "array_contains(filled, field_name) AS is_filled"
        )
    )


def compute_field_coverage(messages: DataFrame, target_columns: list[str]) -> DataFrame:
    """Compare message fields with the columns of the target table."""
    message_fields = _explode_field_names(once(messages))
    target_fields = messages.sparkSession.range(1).select(
        explode(lit(target_columns)).alias("field_name")
    )
    verdict = (
        when(count("seq") == 0, "target_only")
        .when(col("field_name").isin(target_columns), "matched")
        .otherwise("missing_in_target")
    )
    return (
        union_by_name(message_fields, target_fields)
        .groupBy("field_name")
        .agg(
            verdict.alias("verdict"),
            count("seq").alias("messages"),
            count_if("is_filled").alias("filled"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )


def sink_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in either direction between the offer messages and the offers table.

    Only the table's schema is read. Raises ``MissingTable`` if the table doesn't exist.
    """
    target_columns = read_stored_schema(spark, data_dir, "player_offers").names
    return compute_field_coverage(
        read_table(spark, data_dir, "offer_messages"), target_columns
    )


def overwritten_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize per reward the time until an offer is overwritten by the player's next one, with the exact median."""
    messages = read_table(spark, data_dir, "offer_messages")
    by_player = compute_key_ranges(messages, ["player_id"])
    offers = delivered(messages).withColumn("logged", epoch_micros("logged_at"))
    lifetimes = by_player.scan(
        offers, drop_copies=True, successor=following(struct("logged", "reward"))
    ).withColumn(
        "lifetime", expr("IF(successor.logged < logged, 0, successor.logged - logged)")
    )
    by_other_reward = count_if(expr("successor.reward != reward")).alias(
        "by_other_reward"
    )
    # The median rank is (total + 1) / 2, which for an even total lies between two ranks.
    contains_median = "2 * below <= total AND total <= 2 * (below + frequency)"
    minute_micros = to_micros(timedelta(minutes=1))
    second_micros = to_micros(timedelta(seconds=1))
    return (
        build_cumulative_histogram(lifetimes, ["reward"], "lifetime", by_other_reward)
        .groupBy("reward")
        .agg(
            F.sum("frequency").alias("offers"),
            F.max("total").alias("overwritten"),
            F.sum(expr(f"IF(lifetime < {minute_micros}, frequency, 0)")).alias(
                "within_minute"
            ),
            F.sum("by_other_reward").alias("by_other_reward"),
            (avg(expr(f"IF({contains_median}, lifetime, NULL)")) / second_micros).alias(
                "median_seconds"
            ),
        )
    )


def offer_followup_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the bets placed within 30 minutes after an offer, by event type and reward."""
    offers = attribute_followup_bets(
        *read_tables(spark, data_dir, "offer_messages", "bets")
    )
    return offers.groupBy("event_type", "reward").agg(
        count("*").alias("offers"),
        count_if(col("bets") > 0).alias("followed_offers"),
        F.sum("bets").alias("bets"),
        F.sum("total_stake").alias("total_stake"),
    )


def offer_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each message to the latest event of its match and type, and check if it preceded the match's end.

    The ``verdict`` is ``no_trigger``, ``post_match`` if the event itself arrived at or after the first FULL_TIME,
    ``too_late`` if only the message did, or else ``in_time``.
    """
    messages, match_events = read_tables(
        spark, data_dir, "offer_messages", "match_events"
    )
    join_keys = ["event_id", "event_type"]
    logged_ms = epoch_millis("logged_at").alias("logged")
    offers = messages.filter(all_not_null(["player_id", *join_keys])).select(
        "seq", "player_id", *join_keys, logged_ms
    )
    events = drop_incomplete_rows(match_events).select(
        "seq", *join_keys, struct("seq", logged_ms).alias("cause")
    )
    by_type, by_match = compute_ranges_for_key_sets(
        union_by_name(offers, events), [join_keys, MATCH_KEY]
    )
    match_ends = (
        events.filter("event_type = 'FULL_TIME'")
        .groupBy("event_id")
        .agg(F.min("seq").alias("end_seq"))
    )
    return by_match.join(
        join_as_of(offers.distinct(), events, by_type, "cause"), match_ends, how="left"
    ).selectExpr(
        "seq",
        "player_id",
        *join_keys,
        "cause.seq AS trigger_seq",
        "logged - cause.logged AS delay_ms",
        """CASE WHEN cause IS NULL THEN 'no_trigger' WHEN end_seq <= cause.seq THEN 'post_match'
                WHEN end_seq <= seq THEN 'too_late' ELSE 'in_time' END AS verdict""",
    )


def offers_delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offers that an external service delivered fewer or more times than expected.

    Messages don't reference their triggering event, so both sides are counted per player, bet, match, event type and
    reward over the full history, in a single aggregation.
    """
    messages, *history = read_tables(
        spark, data_dir, "offer_messages", "bets", "match_events", "rule_changes"
    )
    group_keys = [name for name in OFFER_FIELDS if name != "stake"]
    sent = (
        messages.filter(all_not_null(group_keys)).select(*group_keys, "seq").distinct()
    )
    verdict = """CASE WHEN delivered = 0 THEN 'missing' WHEN due = 0 THEN 'unexpected'
                      WHEN delivered < due THEN 'too_few' ELSE 'too_many' END AS verdict"""
    return (
        union_by_name(due_offers(*history).select(*group_keys, "event_seq"), sent)
        .groupBy(*group_keys)
        .agg(
            count("event_seq").alias("due"),
            count("seq").alias("delivered"),
            F.max("event_seq").alias("last_event_seq"),
            F.max("seq").alias("last_message_seq"),
        )
        .filter("due != delivered")
        .selectExpr(
            *group_keys,
            "due",
            "delivered",
            verdict,
            "last_event_seq",
            "last_message_seq",
        )
    )
