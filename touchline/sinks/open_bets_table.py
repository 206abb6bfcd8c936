"""A queryable state table of open bets that streaming jobs maintain across batches.

A stream-stream join is unsuitable because bets are placed days before their match and have no time-based expiry.
So is Spark's state store: it permanently assigns each key to one task, and any match can become a hot key at any time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, xxhash64
from pyspark.sql.types import StructType

from touchline.operators.bets import BET_KEY, IS_OPEN, MATCH_KEY
from touchline.operators.fanout import FanOut
from touchline.operators.key_ranges import KeyRanges, hot_key_rows, compute_key_ranges
from touchline.operators.records import drop_incomplete_rows, latest_by_key
from touchline.operators.spans import get_dense_key_threshold
from touchline.schemas import BET, LONG, TABLES, merge_schemas, record
from touchline.session import estimate_size_bytes
from touchline.sinks.keyed_table import MergeOnReadTable

BET_CHANGE = merge_schemas(record(seq=LONG), BET)
MAX_BROADCAST_EVENTS = 1_000_000

_MIN_BYTES_PER_BET = 16


class OpenBetsTable(MergeOnReadTable):
    """Stores the latest change for each open bet, bucketed by match. Defaults to the bets log schema."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType = TABLES["bets"]
    ):
        super().__init__(spark, path, BET_KEY, schema, bucket_by=MATCH_KEY)

    def apply(self, bets: DataFrame, batch_id: int) -> None:
        """Merge bet changes, which must follow all earlier batches in arrival order."""
        latest = latest_by_key(drop_incomplete_rows(bets), BET_KEY)
        self.merge(latest.withColumn("deleted", ~expr(IS_OPEN)), batch_id)

    def on_matches(
        self,
        wanted: DataFrame,
        before: int | None = None,
        by_match: KeyRanges | None = None,
    ) -> DataFrame:
        """Return open bets for the matches in ``wanted``. Pass ``by_match`` to reuse precomputed key ranges."""
        matches = wanted.select(*MATCH_KEY).distinct()

        def filter_by_match(df: DataFrame) -> DataFrame:
            return (by_match or compute_key_ranges(df, MATCH_KEY)).join(
                df, matches, how="left_semi"
            )

        return self.read(before, filter_by_match, near=wanted)

    def fan_out(
        self,
        bets: DataFrame,
        match_events: DataFrame,
        counts: tuple[int, int],
        batch_id: int,
    ) -> FanOut:
        """Join a batch's match events to previously stored bets and the batch's own bet changes.

        ``counts`` is (bet change count, event count). Unless the counts rule out skew, hot and dense match keys are
        detected in every batch, so a match is split across tasks as soon as it becomes hot.
        """
        bet_count, event_count = counts
        stored_bets = self.versions(before=batch_id, near=match_events)
        changes = stored_bets.select(*self.schema.names).union(
            drop_incomplete_rows(bets).select(*self.schema.names)
        )
        if event_count <= MAX_BROADCAST_EVENTS:
            matches = match_events.select(xxhash64("event_id").alias("match"))
            changes = changes.join(
                broadcast(matches), xxhash64("event_id") == col("match"), "left_semi"
            )
        estimated_rows = (
            bet_count + estimate_size_bytes(stored_bets) // _MIN_BYTES_PER_BET
        )
        # A batch is small if its total workload is within the thresholds for splitting a single match.
        limit = hot_key_rows(self.spark)
        is_small = max(
            estimated_rows, event_count
        ) <= limit and estimated_rows * event_count <= limit * get_dense_key_threshold(
            self.spark
        )
        return FanOut(changes, match_events, is_small=is_small)
