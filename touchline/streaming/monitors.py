"""Traffic monitoring jobs: windowed offer aggregates and heavy-hitter detection on the bet stream."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    count_distinct,
    desc,
    explode,
    isnotnull,
    isnull,
    row_number,
    sequence,
    when,
)

from touchline.functions.clock import (
    epoch_micros,
    floor_div,
    from_epoch_micros,
    to_micros,
)
from touchline.functions.stakes import total_stake
from touchline.operators.messages import delivered
from touchline.operators.records import union_by_name
from touchline.sinks.keyed_table import MergeOnReadTable
from touchline.sinks.tables import TimeSlotLog, SnapshotTable
from touchline.streaming.job import JobSettings, StreamJob
from touchline.streaming.replay import replay_tables

SLIDE_DURATION = timedelta(minutes=5)


class OfferWindowsJob(StreamJob):
    """Maintains offer counts, distinct players and total stake per reward over sliding windows of arrival time.

    There is no watermark, so late messages are never dropped and the latest windows are always available.
    Each batch appends partial aggregates per player and ``slide``, then recomputes and upserts the affected windows.
    The window duration is an integer multiple of the slide duration.
    """

    logs = ("offer_messages",)

    def __init__(
        self,
        spark: SparkSession,
        settings: JobSettings,
        slide: timedelta = SLIDE_DURATION,
        slides_per_window: int = 2,
    ):
        super().__init__(spark, settings)
        self.slide = to_micros(slide)
        self.slides_per_window = slides_per_window
        self.shares = TimeSlotLog(
            spark,
            self.state / "shares",
            "slot long, reward string, player_id string, offers long, total_stake double",
        )
        self.windows = MergeOnReadTable(
            spark,
            self.output / "offer_windows",
            ["window_start", "reward"],
            "window_start timestamp_ntz, reward string, offers long, players long, total_stake double",
        )

    def transform(self, offer_messages: DataFrame) -> DataFrame:
        slot = floor_div(epoch_micros("logged_at"), self.slide).alias("slot")
        return delivered(offer_messages).select(
            "seq", slot, "reward", "player_id", "stake"
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        by_player = batch.distinct().groupBy("slot", "reward", "player_id")
        partial_aggs = by_player.agg(
            count("*").alias("offers"), total_stake().alias("total_stake")
        )
        if (slot_range := self.shares.append(partial_aggs, batch_id)) is None:
            return
        first_slot, last_slot = slot_range
        lookback_slots = self.slides_per_window - 1
        windows = (
            self.shares.read_from(first_slot - lookback_slots, batch_id)
            .withColumn("slot", explode(sequence(col("slot") - lookback_slots, "slot")))
            .filter(col("slot").between(first_slot - lookback_slots, last_slot))
            .groupBy(
                from_epoch_micros(col("slot") * self.slide).alias("window_start"),
                "reward",
            )
            .agg(
                F.sum("offers").alias("offers"),
                count_distinct("player_id").alias("players"),
                F.sum("total_stake").alias("total_stake"),
            )
        )
        self.windows.merge(windows, batch_id)

    def result(self) -> DataFrame:
        return self.windows.read()


class HeavyKeysJob(StreamJob):
    """Finds matches and players that account for at least ``min_share`` of the bet stream, using bounded state.

    The state is one Misra-Gries summary per key kind, into which each batch's exact counts are merged
    (Agarwal et al., "Mergeable Summaries", 2012). With ``4 / min_share`` counters, a key's share is underestimated
    by less than ``min_share / 4``, so every key that meets the threshold is reported and none below 75% of it is.
    Rows are not deduplicated, since every stored row contributes to load.
    """

    logs = ("bets",)
    kinds = ("event_id", "player_id")

    def __init__(
        self, spark: SparkSession, settings: JobSettings, min_share: float = 0.01
    ):
        super().__init__(spark, settings)
        self.share = min_share
        self.counters = math.ceil(4 / min_share)
        # The row with a null key_value holds the total row count for its key kind.
        self.summary = SnapshotTable(
            spark,
            self.state / "summary",
            "key_kind string, key_value string, est_rows long",
        )

    def transform(self, bets: DataFrame) -> DataFrame:
        return bets.unpivot([], list(self.kinds), "key_kind", "key_value").filter(
            "key_value IS NOT NULL"
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        increments = batch.selectExpr(
            "key_kind", "explode(array(key_value, NULL)) AS key_value", "1L AS est_rows"
        )
        by_key = union_by_name(increments, self.summary.read(before=batch_id)).groupBy(
            "key_kind", "key_value"
        )
        totals = by_key.agg(F.sum("est_rows").alias("est_rows"))
        sort_cols = (desc("est_rows"), asc_nulls_first("key_value"))
        cutoff_rank = self.counters + 2
        top_dfs = (
            totals.filter(col("key_kind") == kind)
            .orderBy(*sort_cols)
            .limit(cutoff_rank)
            for kind in self.kinds
        )
        kind_window = Window.partitionBy("key_kind")
        ranked = union_by_name(*top_dfs).withColumn(
            "place", row_number().over(kind_window.orderBy(*sort_cols))
        )
        decrement = F.max(
            when(col("place") == cutoff_rank, col("est_rows")).otherwise(0)
        ).over(kind_window)
        adjusted = ranked.withColumn(
            "est_rows",
            col("est_rows") - when(isnull("key_value"), 0).otherwise(decrement),
        )
        self.summary.write(adjusted.filter("est_rows > 0"), batch_id)

    def result(self) -> DataFrame:
        summary_df = self.summary.read().withColumn(
            "total", F.max("est_rows").over(Window.partitionBy("key_kind"))
        )
        is_heavy_hitter = col("est_rows") >= 0.75 * self.share * col("total")
        return summary_df.filter(isnotnull("key_value") & is_heavy_hitter).drop("total")


def stream_offer_windows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay the stored offer messages and return their counts over ten-minute windows with a five-minute slide."""
    return replay_tables(OfferWindowsJob, spark, data_dir, work_dir)


def stream_heavy_keys(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay the stored bets and return the matches and players that account for about 1% of the rows or more."""
    return replay_tables(HeavyKeysJob, spark, data_dir, work_dir)
