"""Repair dead letters and redrive them into the offers table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lit

from touchline.operators.key_ranges import compute_key_ranges
from touchline.operators.messages import (
    UNREPAIRABLE_ERRORS,
    accepted,
    dead_letters,
    repair_dead_letters,
)
from touchline.operators.records import once, union_by_name
from touchline.schemas import OFFER_FIELDS
from touchline.session import run_concurrently, new_scratch_dir
from touchline.sinks.offers_table import copy_as_offers_table
from touchline.sinks.tables import replace_table
from touchline.sources.tables import read_tables


def classify_redrive_outcomes(
    messages: DataFrame, player_offers: DataFrame
) -> DataFrame:
    """Repair each dead letter and classify the effect of redriving it into the offers table.

    ``outcome`` is ``unrepairable``, ``superseded`` by a newer message for the same player, or else ``updated``
    or ``inserted``, so a repaired message never overwrites a newer offer.
    """
    candidates = repair_dead_letters(once(dead_letters(messages)))
    is_unrepairable = col("error").isin(*UNREPAIRABLE_ERRORS)
    repaired = candidates.filter(~is_unrepairable)
    player_state = (
        union_by_name(
            repaired.selectExpr("player_id", "seq", "false AS has_row"),
            accepted(messages).selectExpr("player_id", "seq", "true AS has_row"),
            player_offers.selectExpr("player_id", "true AS has_row"),
        )
        .groupBy("player_id")
        .agg(F.max("seq").alias("newest_seq"), bool_or("has_row").alias("has_row"))
    )
    outcome = "CASE WHEN seq < newest_seq THEN 'superseded' WHEN has_row THEN 'updated' ELSE 'inserted' END"
    return union_by_name(
        compute_key_ranges(messages, ["player_id"])
        .join(repaired, player_state)
        .withColumn("outcome", expr(outcome)),
        candidates.filter(is_unrepairable).withColumn("outcome", lit("unrepairable")),
    ).select("seq", "outcome", *OFFER_FIELDS, "logged_at")


def dead_letter_redrive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert accepted messages and repaired, non-superseded dead letters into a copy of the offers table.

    Unrepairable messages stay in ``dead_letters``. A rerun applies only new changes. Returns the outcomes.
    """
    output_dir = output_dir or new_scratch_dir(spark, "redrive")
    messages, player_offers = read_tables(
        spark, data_dir, "offer_messages", "player_offers"
    )
    unrepairable = once(
        dead_letters(messages).filter(col("error").isin(*UNREPAIRABLE_ERRORS))
    )
    table, outcomes, _ = run_concurrently(
        spark,
        lambda: copy_as_offers_table(player_offers, f"{output_dir}/player_offers"),
        lambda: replace_table(
            classify_redrive_outcomes(messages, player_offers), f"{output_dir}/outcomes"
        ),
        lambda: replace_table(unrepairable, f"{output_dir}/dead_letters"),
    )
    # The upsert covers all messages so far, so it is idempotent and each run can use a new batch id.
    upserts = union_by_name(
        accepted(messages), outcomes.filter("outcome IN ('updated', 'inserted')")
    )
    table.upsert(upserts, table.last_batch_id() + 1, order=["seq"], time="logged_at")
    return outcomes.drop("logged_at")
