"""Estimate which reward yields the highest uplift in bets for each player and event type.

The number of bets following an offer is modelled as a base rate times one factor per level in ``LEVELS``. Event
type and player are fitted first, so a reward is not credited for going to high-activity players or event types.
Each factor is shrunk towards 1 according to its sampling noise (a gamma-Poisson empirical Bayes estimate).
Rewards were not randomly assigned, so a recommendation is a candidate for an A/B test, not a proven causal effect.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct

from touchline.folders import Folder
from touchline.models.versions import save_model_version
from touchline.operators.fanout import FanOut
from touchline.operators.followups import attribute_followup_bets
from touchline.operators.key_ranges import compute_key_ranges, running_count
from touchline.operators.lookups import join_lookup
from touchline.operators.records import union_by_name
from touchline.operators.rules import RuleLog
from touchline.session import materialize
from touchline.sources.tables import read_tables

LEVELS = (
    ("event_type",),
    ("player_id",),
    ("event_type", "reward"),
    ("player_id", "reward"),
)

_MAX_PRIOR_STRENGTH = 1e6


def _estimate_prior_strength(groups: DataFrame) -> float:
    """Estimate the prior strength, in expected bets, as the inverse of the variance in excess of Poisson noise."""
    excess_variance, scale = groups.selectExpr(
        "sum(pow(bets - expected, 2) - expected)", "sum(pow(expected, 2))"
    ).first()
    return (
        min(scale / excess_variance, _MAX_PRIOR_STRENGTH)
        if excess_variance and excess_variance > 0
        else _MAX_PRIOR_STRENGTH
    )


def _build_reward_index(df: DataFrame) -> DataFrame:
    """Map each distinct ``reward`` to a numeric ``reward_no`` that preserves its sort order."""
    rewards = materialize(df.select("reward").dropna().distinct())
    return materialize(
        compute_key_ranges(rewards, [], ["reward"]).scan(
            rewards, reward_no=running_count("reward")
        )
    )


def _encode_rewards(
    df: DataFrame, reward_index: DataFrame, spread_by: str
) -> DataFrame:
    return join_lookup(df, reward_index, "reward", spread_by).drop("reward")


def _decode_rewards(df: DataFrame, reward_index: DataFrame, *columns: str) -> DataFrame:
    """Decode the reward numbers in the given columns back to reward strings."""
    for name in columns:
        joined = join_lookup(
            df.withColumnRenamed(name, "reward_no"),
            reward_index,
            "reward_no",
            spread_by="player_id",
        )
        df = joined.withColumnRenamed("reward", name).select(*df.columns)
    return df


class UpliftModel:
    """A multiplicative model stored in a folder as a base rate and one factor table per level."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)

    def fit(self, offer_counts: DataFrame) -> None:
        """Fit and save the model from counts of ``offers`` and follow-up ``bets`` per player, event type and reward."""
        base_rate = offer_counts.selectExpr(
            "coalesce(try_divide(sum(bets), sum(offers)), 0)"
        ).first()[0]
        self.folder.write_text("base_rate", repr(base_rate))
        offer_counts = offer_counts.withColumn("expected", col("offers") * base_rate)
        for keys in LEVELS:
            groups = offer_counts.groupBy(*keys).agg(
                F.sum("bets").alias("bets"), F.sum("expected").alias("expected")
            )
            prior_strength = _estimate_prior_strength(groups)
            factor = (col("bets") + prior_strength) / (col("expected") + prior_strength)
            groups.select(*keys, factor.alias("factor")).write.parquet(self._path(keys))
            offer_counts = self._scaled(offer_counts, keys)

    def predict(
        self, reward_options: DataFrame, reward_index: DataFrame | None = None
    ) -> DataFrame:
        """Add the ``expected`` bets per offer to each (player, event type, reward) row.

        If ``reward_index`` (a ``reward`` to ``reward_no`` mapping) is given, rows use ``reward_no`` instead of ``reward``.
        """
        predictions = reward_options.withColumn(
            "expected", lit(float(self.folder.read_text("base_rate")))
        )
        for keys in LEVELS:
            predictions = self._scaled(predictions, keys, reward_index)
        return predictions

    def _path(self, keys: tuple[str, ...]) -> str:
        return self.folder / f"by_{'_and_'.join(keys)}"

    def _scaled(
        self,
        df: DataFrame,
        keys: tuple[str, ...],
        reward_index: DataFrame | None = None,
    ) -> DataFrame:
        schema = ", ".join([*(f"{key} string" for key in keys), "factor double"])
        factors = self.folder.spark.read.schema(schema).parquet(self._path(keys))
        if reward_index is not None and "reward" in keys:
            factors = _encode_rewards(factors, reward_index, spread_by=keys[0])
            keys = tuple(factors.drop("factor").columns)
        scaled = df.join(factors, list(keys), "left").withColumn(
            "expected", expr("expected * coalesce(factor, 1)")
        )
        return scaled.drop("factor")


def aggregate_offer_counts(messages: DataFrame, bets: DataFrame) -> DataFrame:
    """Count offers and their attributed bets per player, event type and reward."""
    grouped_offers = attribute_followup_bets(messages, bets).groupBy(
        "player_id", "event_type", "reward"
    )
    return grouped_offers.agg(count("*").alias("offers"), F.sum("bets").alias("bets"))


def reward_uplift_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train and save the model, and recommend a reward for each player and event type with offer candidates.

    Every reward ever offered for the event type is considered; sparse data only shrinks its estimate.
    ``uplift`` is the expected increase in bets per offer from ``best_reward`` over the active rule's reward,
    or null if there is no active rule. ``candidates`` counts how often the recommendation would have applied.
    """
    messages, bets, match_events, rule_changes = read_tables(
        spark, data_dir, "offer_messages", "bets", "match_events", "rule_changes"
    )
    offer_counts = materialize(aggregate_offer_counts(messages, bets))
    model = UpliftModel(
        spark,
        save_model_version(
            spark, model_dir, lambda path: UpliftModel(spark, path).fit(offer_counts)
        ),
    )

    active_rules = (
        RuleLog(rule_changes)
        .in_force()
        .filter("active")
        .select("event_type", "reward", "active")
    )
    reward_options = materialize(
        union_by_name(offer_counts, active_rules)
        .groupBy("event_type", "reward")
        .agg((count("active") > 0).alias("is_current"))
    )
    # Dictionary-encode rewards, because the options are repeated for every player and reward strings can be long.
    reward_index = _build_reward_index(reward_options)
    reward_options = _encode_rewards(
        reward_options, reward_index, spread_by="event_type"
    )
    grouped_candidates = (
        FanOut(bets, match_events).candidates().groupBy("player_id", "event_type")
    )
    audience = grouped_candidates.agg(count("*").alias("candidates")).repartition(
        "player_id"
    )
    recommendations = (
        model.predict(
            join_lookup(
                audience,
                reward_options,
                "event_type",
                spread_by="player_id",
                how="inner",
            ),
            reward_index,
        )
        .groupBy("player_id", "event_type", "candidates")
        .agg(
            F.max(expr("IF(is_current, reward_no, NULL)")).alias("current_reward"),
            F.max(struct("expected", "is_current", "reward_no"))["reward_no"].alias(
                "best_reward"
            ),
            F.max("expected").alias("expected_bets"),
            expr("max(expected) - max(IF(is_current, expected, NULL))").alias("uplift"),
        )
    )
    return _decode_rewards(
        recommendations, reward_index, "current_reward", "best_reward"
    )
