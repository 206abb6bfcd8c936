"""Batch jobs that maintain tables derived from the bets log."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_from_unix_date,
    explode,
    expr,
    lit,
    max_by,
    struct,
    trunc,
    unix_date,
    xxhash64,
)

from touchline.functions.stakes import total_stake
from touchline.operators.bets import BET_KEY, IS_OPEN, BetLog
from touchline.operators.key_ranges import following, running_sum
from touchline.operators.records import drop_incomplete_rows, union_by_name
from touchline.schemas import BET, LONG, TEXT, merge_schemas, record
from touchline.session import run_concurrently, new_scratch_dir
from touchline.sinks.tables import SnapshotTable, replace_table
from touchline.sources.tables import read_table


def bet_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write bet changes as SCD Type 2 versions, valid from ``from_seq`` (inclusive) to ``to_seq`` (exclusive)."""
    output_dir = output_dir or new_scratch_dir(spark, "history")
    versions = BetLog(read_table(spark, data_dir, "bets")).changes(
        version_no=running_sum(lit(1)), successor=following(struct("seq", "logged_at"))
    )
    history = versions.selectExpr(
        "seq AS from_seq",
        *BET_KEY,
        "version_no",
        "player_id",
        "market",
        "stake",
        "status",
        f"{IS_OPEN} AS is_open",
        "successor.seq AS to_seq",
        "logged_at AS from_time",
        "successor.logged_at AS to_time",
    )
    return replace_table(history, f"{output_dir}/bet_versions")


class LoadMetadata(NamedTuple):
    """Metadata identifying a load of bet changes. ``digest`` is a checksum of its content."""

    load_id: int
    digest: str
    highest_seq: int


class _MergedLoad(NamedTuple):
    """A merged load and its table version. ``forgot_through`` is the inclusive cutoff for purging closed bets."""

    load_id: int
    digest: str
    version: int
    forgot_through: int | None


class BulkOpenBetsTable:
    """A table of open bets maintained by bulk loads, which may contain out-of-order changes.

    Loads are larger than the table, so each one writes a full snapshot. A snapshot also records the
    ``action`` that the load applied to each bet, and retains closed bets as tombstones while they are needed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.versions = SnapshotTable(
            spark,
            path,
            merge_schemas(record(seq=LONG), BET, record(action=TEXT, load_id=LONG)),
        )

    def read(self) -> DataFrame:
        """Return the latest change for each open bet."""
        return self.versions.read().filter(IS_OPEN).drop("action", "load_id")

    def _history(self) -> list[_MergedLoad]:
        """Return the loads merged into the latest version, in order."""
        return [
            _MergedLoad(*load)
            for load in self.versions.notes(self.versions.last_batch_id()).get(
                "loads", []
            )
        ]

    def merge(
        self, changes: DataFrame, load: LoadMetadata, min_future_seq: int | None = None
    ) -> None:
        """Merge a load idempotently. Loads are merged in ``load_id`` order.

        If a load's content has changed, the table rolls back to before that load, and later loads must be merged again.
        Closed bets are retained as tombstones so that an older change in a later load cannot reopen them. Pass
        ``min_future_seq``, the lowest ``seq`` that later loads can contain, to allow purging bets closed before it.
        """
        history = self._history()
        purge_cutoff = (
            None if min_future_seq is None else min(min_future_seq, load.highest_seq)
        )
        if any(
            (*merged[:2], merged.forgot_through) == (*load[:2], purge_cutoff)
            for merged in history
        ):
            return
        prior_loads = [merged for merged in history if merged.load_id < load.load_id]
        snapshot = self.versions.read_batches(
            [merged.version for merged in prior_loads[-1:]]
        )
        rows = self._after(snapshot, changes).withColumn(
            "load_id", lit(load.load_id).cast("long")
        )
        if purge_cutoff is not None:
            rows = rows.filter(
                f"{IS_OPEN} OR action = 'deleted' OR seq > {purge_cutoff}"
            )
        version = self.versions.last_batch_id() + 1
        self.versions.write(
            rows,
            version,
            loads=[*prior_loads, _MergedLoad(*load[:2], version, purge_cutoff)],
        )

    @staticmethod
    def _after(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        snapshot = snapshot.withColumn("open_seq", expr(f"IF({IS_OPEN}, seq, NULL)"))
        change_struct = struct(
            "seq", *(name for name in BET.names if name not in BET_KEY)
        )
        action = f"""CASE WHEN NOT {IS_OPEN} THEN IF(open_seq IS NULL, 'none', 'deleted')
                          WHEN open_seq IS NULL THEN 'inserted'
                          ELSE IF(open_seq = seq, 'none', 'updated') END"""
        return (
            union_by_name(snapshot, drop_incomplete_rows(changes))
            .groupBy(*BET_KEY)
            .agg(
                max_by(change_struct, "seq").alias("latest"),
                F.max("open_seq").alias("open_seq"),
            )
            .select(*BET_KEY, "latest.*", "open_seq")
            .withColumn("action", expr(action))
        )

    def summary(self) -> DataFrame:
        """Return each load's insert, update and delete counts, and the resulting open bet count and stake."""
        history = self._history()
        load_ids = self.versions.spark.range(1).select(
            explode(
                lit([merged.load_id for merged in history]).cast("array<bigint>")
            ).alias("load_id")
        )
        is_open = expr(IS_OPEN)
        return (
            union_by_name(
                self.versions.read_batches([merged.version for merged in history]),
                load_ids,
            )
            .groupBy("load_id")
            .agg(
                *(
                    count_if(col("action") == name).alias(name)
                    for name in ("inserted", "updated", "deleted")
                ),
                count_if(is_open).alias("open_bets"),
                total_stake(where=is_open).alias("open_stake"),
            )
        )


def open_bets_incremental_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the bets log into a table of open bets in weekly loads, and return merge statistics per week.

    A rerun resumes merging from the first week whose content has changed.
    """
    output_dir = output_dir or new_scratch_dir(spark, "weekly-loads")
    week_start = unix_date(trunc(col("logged_at").cast("date"), "week"))
    changes = drop_incomplete_rows(read_table(spark, data_dir, "bets")).select(
        "seq", *BET.names, week_start.alias("week")
    )
    digest = F.sum(xxhash64(*changes.columns).cast("decimal(20, 0)")).cast("string")
    loads, weekly_stats = run_concurrently(
        spark,
        lambda: replace_table(changes, f"{output_dir}/loads", partition_by=["week"]),
        lambda: sorted(
            changes.groupBy("week").agg(digest, F.max("seq"), F.min("seq")).collect()
        ),
    )

    table = BulkOpenBetsTable(spark, f"{output_dir}/open_bets")
    for index, stats in enumerate(weekly_stats):
        load = LoadMetadata(*stats[:3])
        min_future_seq = min(
            (min_seq for *_, min_seq in weekly_stats[index + 1 :]),
            default=load.highest_seq,
        )
        table.merge(
            loads.filter(col("week") == load.load_id).drop("week"), load, min_future_seq
        )
    summary = table.summary()
    return summary.select(
        date_from_unix_date("load_id").alias("week_start"), *summary.columns[1:]
    )
