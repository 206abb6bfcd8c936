"""Data quality checks for issues in the input logs that silently cause incorrect offers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, expr, isnull, struct

from touchline.operators.bets import BET_KEY, IS_OPEN
from touchline.operators.key_ranges import (
    first_non_null,
    previous,
    compute_key_ranges,
    compute_ranges_for_key_sets,
)
from touchline.operators.records import (
    drop_incomplete_rows,
    all_not_null,
    union_by_name,
)
from touchline.schemas import MATCH_EVENT, OFFER_FIELDS
from touchline.session import materialize
from touchline.sources.cdc import OFFERS_TABLE
from touchline.sources.tables import read_table, read_tables

# SQL predicates that flag an anomalous bet change, given the previous change (``before``) and the bet id's history.
BET_ANOMALIES = {
    "close_without_open": "first_open_seq IS NULL",
    "reopened": f"{IS_OPEN} AND before.status != 'OPEN'",
    "player_changed": "player_id != before.player_id",
    "resent": "struct(player_id, market, stake, status) = before",
    "other_match": "event_id != first_match",
    "misspelt_open": f"NOT {IS_OPEN} AND translate(trim(status), 'open', 'OPEN') = 'OPEN'",
    "bad_stake": "NOT (stake > 0 AND stake < double('inf'))",
}


def bet_lifecycle_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per bet change and matching anomaly in ``BET_ANOMALIES``."""
    bets = read_table(spark, data_dir, "bets")
    by_id, by_bet = compute_ranges_for_key_sets(bets, [["bet_id"], BET_KEY])
    changes = by_bet.scan(
        by_id.scan(
            drop_incomplete_rows(bets),
            drop_copies=True,
            first_match=first_non_null("event_id"),
        ),
        before=previous(struct("player_id", "market", "stake", "status")),
        first_open_seq=first_non_null(expr(f"IF({IS_OPEN}, seq, NULL)")),
    )
    checks_sql = ", ".join(
        f"IF({predicate}, '{name}', NULL)" for name, predicate in BET_ANOMALIES.items()
    )
    return changes.selectExpr(
        "seq", f"explode(array({checks_sql})) AS anomaly", *BET_KEY
    ).filter("anomaly IS NOT NULL")


def match_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete and resent events, clock regressions and scores inconsistent with goals, per match."""
    match_events = read_table(spark, data_dir, "match_events").filter(
        "event_id IS NOT NULL"
    )
    distinct_events = (
        match_events.groupBy(*MATCH_EVENT.names)
        .agg(F.min("seq").alias("seq"), count_distinct("seq").alias("records"))
        .withColumn("is_complete", all_not_null(MATCH_EVENT.names))
    )
    flagged_events = match_events.withColumn(
        "is_complete", all_not_null(MATCH_EVENT.names)
    )
    with_previous = compute_key_ranges(
        flagged_events, ["event_id", "is_complete"]
    ).scan(
        distinct_events,
        before=previous(struct("minute", "home_score", "away_score", "ts")),
    )
    home_delta, away_delta = (
        f"bigint({side}_score) - coalesce(before.{side}_score, 0)"
        for side in ("home", "away")
    )
    is_score_valid = f"least({home_delta}, {away_delta}) = 0 AND greatest({home_delta}, {away_delta}) = int(event_type = 'GOAL')"
    return with_previous.groupBy("event_id").agg(
        F.sum("records").alias("events"),
        expr("sum(IF(is_complete, 0, records))").alias("incomplete"),
        expr("sum(IF(is_complete, records - 1, 0))").alias("resends"),
        expr("count_if(is_complete AND minute < before.minute)").alias(
            "minute_regressions"
        ),
        expr("count_if(is_complete AND ts < before.ts)").alias("ts_regressions"),
        expr(f"count_if(is_complete AND NOT ({is_score_valid}))").alias("score_errors"),
    )


def _find_offset_gaps(records: DataFrame, partition_columns: list[str]) -> DataFrame:
    """Find offset gaps in each log partition using 64-bit bitmaps, which avoids sorting the partition."""
    bitmaps = records.groupBy(
        *partition_columns, expr("shiftright(log_offset, 6) AS word")
    ).agg(
        expr("bit_or(shiftleft(1L, int(log_offset & 63))) AS bits"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
    )
    carry_bits = bitmaps.selectExpr(
        *partition_columns, "word + 1 AS word", "shiftrightunsigned(bits, 63) AS carry"
    )
    # A run of consecutive offsets starts at each set bit whose next lower bit is clear.
    run_starts = "bits & ~(shiftleft(bits, 1) | coalesce(carry, 0))"
    return (
        bitmaps.join(carry_bits, [*partition_columns, "word"], "left")
        .groupBy(*partition_columns)
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            expr(f"sum(bit_count({run_starts})) - 1").alias("gaps"),
            expr(
                "max(last_offset) - min(first_offset) - (sum(bit_count(bits)) - 1)"
            ).alias("missing_offsets"),
        )
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each log partition for missing offsets, redelivered records and keys that span multiple partitions."""
    records = read_table(spark, data_dir, "topic_records")
    partition_columns = ["topic", "partition_no"]
    delivery_counts = (
        records.groupBy(*partition_columns, "seq", isnull("msg_key").alias("lacks_key"))
        .count()
        .groupBy(*partition_columns)
        .agg(
            F.sum("count").alias("stored_rows"),
            F.sum(col("count") - 1).alias("redelivered"),
            count_if("lacks_key").alias("null_keys"),
        )
    )
    split_keys = (
        records.filter("msg_key IS NOT NULL")
        .select(*partition_columns, "msg_key")
        .distinct()
        .selectExpr(
            *partition_columns, "count(*) OVER (PARTITION BY topic, msg_key) AS homes"
        )
        .groupBy(*partition_columns)
        .agg(count_if(col("homes") > 1).alias("split_keys"))
    )
    return (
        delivery_counts.join(
            _find_offset_gaps(records, partition_columns), partition_columns
        )
        .join(split_keys, partition_columns, "left")
        .selectExpr(
            "* EXCEPT (null_keys, split_keys)",
            "null_keys",
            "coalesce(split_keys, 0) AS split_keys",
        )
    )


def cdc_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offers table CDC records that conflict with the row's previous state, indicating a lost change."""
    player_offers, db_changes = read_tables(
        spark, data_dir, "player_offers", "db_changes"
    )

    def build_row_image_sql(prefix: str) -> str:
        return f"struct({', '.join(f'{prefix}{name} AS {name}' for name in OFFER_FIELDS[1:])})"

    changes = (
        OFFERS_TABLE.read(db_changes)
        .filter("reason IS NULL")
        .selectExpr(
            "seq",
            "IF(op = 'd', before.player_id, after.player_id) AS player_id",
            "op",
            f"{build_row_image_sql('before.')} AS found",
            f"IF(op = 'd', NULL, {build_row_image_sql('after.')}) AS row_left",
            "1 AS phase",
        )
    )
    snapshot = player_offers.selectExpr(
        "0L AS seq", "player_id", f"{build_row_image_sql('')} AS row_left", "0 AS phase"
    )
    history = materialize(union_by_name(changes.distinct(), snapshot))
    with_previous = compute_key_ranges(history, ["player_id"], ["phase", "seq"]).scan(
        history,
        last=previous(expr("struct(IF(phase = 1, seq, NULL) AS seq, row_left)")),
    )
    problem = """CASE WHEN op = 'c' AND last.row_left IS NOT NULL THEN 'insert_on_existing'
                      WHEN op IN ('u', 'd') AND last.row_left IS NULL THEN 'missing_row'
                      WHEN op IN ('u', 'd') AND found != last.row_left THEN 'before_differs' END"""
    findings = with_previous.selectExpr(
        "seq", "player_id", "op", f"{problem} AS problem", "last.seq AS previous_seq"
    )
    return findings.filter("problem IS NOT NULL")
