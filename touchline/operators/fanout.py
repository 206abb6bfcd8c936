"""Expand stored match events into candidates: one row per event and bet that was open on its match."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from touchline.operators.bets import BetLog
from touchline.operators.key_ranges import SALT
from touchline.operators.records import drop_incomplete_rows, union_by_name
from touchline.operators.spans import Span, build_dense_key_filter, binned_range_join
from touchline.session import run_concurrently

# A bet version is valid from its own seq until the seq of the bet's next change.
ARRIVAL_SPAN = Span(start="seq", end="next_seq", at="event_seq")


def as_triggers(match_events: DataFrame) -> DataFrame:
    """Drop incomplete match events and rename the columns that would collide with bet columns in a join."""
    return drop_incomplete_rows(match_events).selectExpr(
        "seq AS event_seq", "event_id", "event_type", "ts", "logged_at AS event_time"
    )


def get_distinct_triggers(match_events: DataFrame) -> DataFrame:
    """Deduplicate the output of ``as_triggers``. A resent event has a new ``seq`` and is kept."""
    return as_triggers(match_events).distinct()


class FanOut:
    """Skew-aware join between the bet ``log`` and the ``events``, both profiled at construction.

    Matches with many bets are salted. Matches with many events use a binned range join and are selected by
    the ``is_crowded`` predicate, which is None if there are none. Pass ``is_small`` for input known to be
    small to skip both profiling jobs.
    """

    def __init__(
        self, bets: DataFrame, match_events: DataFrame, *, is_small: bool = False
    ):
        self.log = BetLog(bets, is_small=is_small)
        if is_small:
            # Repartition first so that deduplicating and joining the events share one shuffle.
            self.events = get_distinct_triggers(match_events.repartition("event_id"))
            self.by_match = self.log.by_match
            self.is_crowded = None
            return
        self.events = get_distinct_triggers(match_events)
        self.by_match, self.is_crowded = run_concurrently(
            bets.sparkSession,
            lambda: self.log.by_match,
            lambda: build_dense_key_filter(match_events, "event_id"),
        )

    def candidates(
        self, events: DataFrame | None = None, *, keep_unreached: bool = False
    ) -> DataFrame:
        """Join each event to the bets that were open on its match at ``event_seq``.

        ``events`` must be a subset of ``self.events`` and may have extra columns, which are preserved. With
        ``keep_unreached``, an event with no open bet produces one row with null bet columns.
        """
        events = self.events if events is None else events
        joined_df = self.pairs(
            self.log.open_versions(),
            events,
            [ARRIVAL_SPAN],
            "right" if keep_unreached else "inner",
        )
        return joined_df.withColumnRenamed("seq", "bet_seq").drop("next_seq")

    def pairs(
        self,
        versions: DataFrame,
        events: DataFrame,
        spans: Sequence[Span],
        how: str = "inner",
    ) -> DataFrame:
        """Join bet versions to the events of the same match that fall within exactly one of their ``spans``.

        With a single span, ``how`` may also be ``right``.
        """
        in_exactly_one_span = (
            reduce(operator.add, (span.covers().cast("int") for span in spans)) == 1
        )
        # This join multiplies rows, so force a sort-merge join to keep the bets' partitioning even if they could be broadcast.
        hinted_events = events.hint("merge")
        if self.is_crowded is None:
            return self.by_match.join(versions, hinted_events, in_exactly_one_span, how)

        dense_inputs = versions.filter(self.is_crowded).drop(SALT), events.filter(
            self.is_crowded
        )
        dense_pairs = union_by_name(
            *(binned_range_join(*dense_inputs, "event_id", span, how) for span in spans)
        )
        return union_by_name(
            self.by_match.join(
                versions.filter(~self.is_crowded),
                hinted_events.filter(~self.is_crowded),
                in_exactly_one_span,
                how,
            ),
            dense_pairs if len(spans) == 1 else dense_pairs.filter(in_exactly_one_span),
        )
