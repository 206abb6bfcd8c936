"""Rules that determine which candidates become offers, stored as a changelog keyed by event type.

A delete, or a change containing a null, leaves its event type without a rule; the previous version is not
restored. Lookups add a struct with ``rule_seq``, ``min_stake``, ``reward`` and ``active``, all null when
there is no rule, plus ``change_seq``, which identifies the effective change even if it was a delete.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, isnull, when

from touchline.functions.stakes import is_below
from touchline.operators.key_ranges import compute_key_ranges
from touchline.operators.lookups import (
    collect_if_broadcastable,
    join_as_of,
    join_lookup,
)
from touchline.operators.records import latest_by_key, once
from touchline.schemas import RULE_CHANGE

SETS_RULE = (
    "op != 'd' AND min_stake IS NOT NULL AND reward IS NOT NULL AND active IS NOT NULL"
)
DROP_REASONS = ("no_rule", "inactive", "below_min_stake")
OUTCOMES = (*DROP_REASONS, "offered")

# A broadcast lookup checks every version of an event type, so longer changelogs use a sort-based as-of join.
MAX_BROADCAST_CHANGES = 2_000


def _build_rule_struct() -> Column:
    fields = {
        "rule_seq": "seq",
        "min_stake": "min_stake",
        "reward": "reward",
        "active": "active",
    }
    fields_sql = ", ".join(
        f"IF({SETS_RULE}, {source}, NULL) AS {name}" for name, source in fields.items()
    )
    return expr(f"struct(seq AS change_seq, {fields_sql})")


class RuleLog:
    """The stored rule changelog. Lookups broadcast it if it is small (the usual case) and shuffle it otherwise."""

    def __init__(self, rule_changes: DataFrame):
        changes = rule_changes.select(*RULE_CHANGE.names)
        local_df = collect_if_broadcastable(changes, MAX_BROADCAST_CHANGES)
        if local_df is None:
            changes = once(changes)
            local_df = collect_if_broadcastable(changes, MAX_BROADCAST_CHANGES)
        self.is_small = local_df is not None
        self.changes = local_df if self.is_small else changes

    def latest(self) -> DataFrame:
        """Return the latest change for each event type, including deletes."""
        return latest_by_key(self.changes, ["event_type"])

    def in_force(self) -> DataFrame:
        """Return the latest change for each rule that exists at the end of the log, active or not."""
        return self.latest().filter(SETS_RULE)

    def attach_current(self, events: DataFrame, name: str = "rule") -> DataFrame:
        """Add the rule for each event's type as of the end of the log."""
        rules = self.in_force().select("event_type", _build_rule_struct().alias(name))
        if self.is_small:
            return events.join(broadcast(rules), "event_type", "left")
        return join_lookup(events, rules, "event_type", spread_by="event_seq")

    def attach(
        self, df: DataFrame, name: str = "rule", at: str = "event_seq"
    ) -> DataFrame:
        """Add the rule for each row's ``event_type`` as of the sequence number in column ``at``."""
        changes = self.changes.select(
            "event_type", col("seq").alias(at), _build_rule_struct().alias(name)
        )
        if not self.is_small:
            timeline = df.select("event_type", at).union(
                changes.select("event_type", at)
            )
            return join_as_of(
                df, changes, compute_key_ranges(timeline, ["event_type"], [at]), name
            )

        # All but the last duplicate of a change get an empty validity interval, so they match nothing.
        valid_until_sql = (
            f"lead({at}) OVER (PARTITION BY event_type ORDER BY {at}) AS _until"
        )
        versions = changes.selectExpr(
            "event_type AS _type", f"{at} AS _from", valid_until_sql, name
        )
        join_condition = expr(
            f"event_type = _type AND _from <= {at} AND (_until IS NULL OR {at} < _until)"
        )
        return df.join(broadcast(versions), join_condition, "left").drop(
            "_type", "_from", "_until"
        )


def rule_state(rule_col: str = "rule") -> Column:
    """Return the rule's state: ``active``, ``inactive`` or ``no_rule``."""
    return expr(
        f"CASE {rule_col}.active WHEN true THEN 'active' WHEN false THEN 'inactive' ELSE 'no_rule' END"
    )


def qualifies(rule_col: str = "rule") -> Column:
    """Return whether the rule is active and the row's ``stake`` is not below its minimum. Never null."""
    return col(f"{rule_col}.active").eqNullSafe(True) & ~is_below(
        col("stake"), col(f"{rule_col}.min_stake")
    )


def outcome(rule_col: str = "rule") -> Column:
    """Return the first of ``DROP_REASONS`` that applies to a candidate, or ``offered`` if none does."""
    return (
        when(isnull(f"{rule_col}.active"), "no_rule")
        .when(~col(f"{rule_col}.active"), "inactive")
        .when(is_below(col("stake"), col(f"{rule_col}.min_stake")), "below_min_stake")
        .otherwise("offered")
    )


def granted_reward(rule_col: str = "rule") -> Column:
    """Return the rule's reward if the candidate qualifies, otherwise null."""
    return when(qualifies(rule_col), col(f"{rule_col}.reward"))
