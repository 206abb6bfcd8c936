"""The bet changelog and the derived views used by jobs.

A bet is identified by the composite key of match and bet id. It is open while its latest change has exactly the
status ``OPEN``: any other status closes it, and a later ``OPEN`` amends or reopens it.
"""

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from touchline.operators.key_ranges import (
    SALT,
    KeyRanges,
    ScanStep,
    following,
    previous,
    compute_ranges_for_key_sets,
)
from touchline.operators.records import (
    drop_incomplete_rows,
    earliest_by_key,
    latest_by_key,
)

BET_KEY = ("event_id", "bet_id")
MATCH_KEY = ("event_id",)

IS_OPEN = "status = 'OPEN'"


def scan_bets(df: DataFrame, by_bet: KeyRanges, **options) -> DataFrame:
    """Run ``by_bet.scan``, reusing the partitioning of rows already clustered by match to avoid another shuffle."""
    if SALT in df.columns and not by_bet.cuts:
        by_bet = replace(by_bet, keys=("event_id", SALT, "bet_id"))
    return by_bet.scan(df, **options)


class BetLog:
    """Views over the raw bet changelog. Every view drops rows containing nulls and ignores duplicates.

    Hot keys are detected from ``spread_like`` (the raw changes by default), unless ``is_small`` is set.
    """

    def __init__(
        self,
        raw_changes: DataFrame,
        spread_like: DataFrame | None = None,
        *,
        is_small: bool = False,
    ):
        self.is_small = is_small
        self.spread_like = raw_changes if spread_like is None else spread_like
        self.kept = drop_incomplete_rows(raw_changes)

    @cached_property
    def _ranges(self) -> list[KeyRanges]:
        if self.is_small:
            return [KeyRanges(keys, ("seq",)) for keys in (BET_KEY, MATCH_KEY)]
        return compute_ranges_for_key_sets(self.spread_like, [BET_KEY, MATCH_KEY])

    @property
    def by_bet(self) -> KeyRanges:
        """Skew-aware partitioning for ordered scans by bet."""
        return self._ranges[0]

    @property
    def by_match(self) -> KeyRanges:
        """Skew-aware partitioning for ordered scans and joins by match."""
        return self._ranges[1]

    def open_bets(self) -> DataFrame:
        """Return the latest change for every bet that is open at the end of the log."""
        return latest_by_key(self.kept, BET_KEY).filter(IS_OPEN)

    def placements(self) -> DataFrame:
        """Return the first OPEN change for each bet."""
        return earliest_by_key(self.kept.filter(IS_OPEN), BET_KEY)

    def changes(self, **steps: ScanStep) -> DataFrame:
        """Return deduplicated changes, with ``steps`` computed over each bet's changes in arrival order.

        Unless a single bet is a hot key, the result is partitioned so that ``by_match.join`` needs no second shuffle.
        """
        df = (
            self.kept
            if self.by_bet.cuts
            else self.by_match.cluster(self.kept, "bet_id")
        )
        return scan_bets(df, self.by_bet, drop_copies=True, **steps)

    def open_versions(self) -> DataFrame:
        """Return every OPEN change, with the ``next_seq`` at which the bet's next change supersedes it."""
        return (
            self.changes(next_seq=following("seq"))
            .filter(IS_OPEN)
            .drop("status", "sent_at", "logged_at")
        )

    def effects(self) -> DataFrame:
        """Return every change with its ``effect`` on the match's open bets and the ``delta`` in their count."""
        effect_sql = f"""CASE WHEN {IS_OPEN} THEN IF(was_open, 'replaced', 'added')
                          ELSE IF(was_open, 'removed', 'ignored') END"""
        return (
            self.changes(was_open=previous(expr(IS_OPEN)))
            .withColumn("effect", expr(effect_sql))
            .withColumn("delta", expr(f"int({IS_OPEN}) - int(was_open IS TRUE)"))
            .drop("was_open", SALT)
        )
