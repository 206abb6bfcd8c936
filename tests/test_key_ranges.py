"""Tests that splitting hot keys into ranges reduces skew without changing results."""

import random
import time
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, spark_partition_id, struct

from tests.support.compare import assert_same_rows
from tests.support.tables import create_df
from touchline.operators import key_ranges
from touchline.operators.key_ranges import compute_key_ranges
from touchline.operators.lookups import collect_if_broadcastable, join_as_of
from touchline.session import overridden


@pytest.fixture
def rows(split_spark):
    rng = random.Random(5)
    keys = ["hot"] * 6 + ["warm"] * 3 + [f"cold{index}" for index in range(9)]
    records = [
        (rng.choice(keys), seq, rng.choice([None] * 30 + [seq, -seq]))
        for seq in range(-200, 400)
    ]
    return create_df(
        split_spark,
        rng.sample(records, len(records)),
        "key string, seq long, rare long",
    )


def all_window_steps():
    return {
        "before": key_ranges.previous("seq"),
        "after": key_ranges.following(struct("rare")),
        "first": key_ranges.first_non_null("rare"),
        "last": key_ranges.last_non_null("rare"),
        "next": key_ranges.next_non_null("rare"),
        "high": key_ranges.running_max("rare"),
        "total": key_ranges.running_sum("seq"),
    }


@pytest.mark.parametrize("keys", [["key"], []])
def test_split_scan_matches_unsplit_window(rows, keys):
    ranges = compute_key_ranges(rows, keys)
    assert len(ranges.cuts) > 5
    assert_same_rows(
        ranges.scan(rows, **all_window_steps()),
        replace(ranges, cuts=()).scan(rows, **all_window_steps()),
    )


def test_max_before_propagates_across_range_boundaries(rows):
    ranges = compute_key_ranges(rows, ["key"])
    step = key_ranges.max_before("rare")
    assert_same_rows(
        ranges.scan(rows, high=step), replace(ranges, cuts=()).scan(rows, high=step)
    )


@pytest.mark.parametrize("copies", [2, 500])
def test_scan_deduplicates_even_heavily_duplicated_records(rows, copies):
    duplicated_df = rows.withColumn(
        "copy", expr(f"explode(sequence(1, IF(seq = 7, {copies}, 2)))")
    ).drop("copy")
    ranges = compute_key_ranges(duplicated_df, ["key"])
    assert ranges.has_hot_copies == (copies > 2)
    assert_same_rows(
        ranges.scan(duplicated_df, drop_copies=True, **all_window_steps()),
        ranges.scan(rows, **all_window_steps()),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti", "right"])
def test_split_join_matches_unsplit_join(rows, split_spark, how):
    bounds = [
        ("hot", 50),
        ("hot", 390),
        ("hot", 999),
        ("warm", 0),
        ("cold1", 0),
        ("cold2", 999),
        ("absent", 0),
    ]
    bounds_df = create_df(split_spark, bounds, "key string, bound long")
    condition = expr("seq > bound")
    ranges = compute_key_ranges(rows, ["key"])
    unsplit = replace(ranges, cuts=())
    assert_same_rows(
        ranges.join(rows, bounds_df, condition, how),
        unsplit.join(rows, bounds_df, condition, how),
    )


def test_hot_key_is_spread_across_partitions(split_spark):
    split_spark.conf.set("spark.sql.shuffle.partitions", "32")
    split_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = split_spark.range(60_000).selectExpr(
        "IF(id % 3 = 0, id, -1) AS key", "id * id AS seq"
    )
    numbered_df = compute_key_ranges(skewed_df, ["key"]).scan(
        skewed_df, place=key_ranges.running_sum(lit(1))
    )
    stats_df = numbered_df.groupBy(spark_partition_id()).agg(
        count("*").alias("size"), F.max("place").alias("last")
    )
    max_partition_size, max_row_number = stats_df.agg(
        F.max("size"), F.max("last")
    ).first()
    assert max_row_number == 40_000
    assert max_partition_size < 6_000


def test_query_planning_scales_to_large_cluster_split_counts(split_spark):
    df = split_spark.range(30_000).selectExpr(
        "'hot' || (id div 99999) AS key", "id AS seq"
    )
    with overridden(split_spark, {"spark.sql.shuffle.partitions": "10000"}):
        ranges = compute_key_ranges(df, ["key"])
    assert len(ranges.cuts) > 20_000
    start_time = time.monotonic()
    assert (
        ranges.scan(df, place=key_ranges.running_sum(lit(1)))
        .filter("place != seq + 1")
        .count()
        == 0
    )
    assert time.monotonic() - start_time < 120


def test_small_inputs_are_not_split(spark):
    assert not compute_key_ranges(
        spark.range(1000).selectExpr("1 AS key", "id AS seq"), ["key"]
    ).cuts


@pytest.mark.parametrize(
    ("inclusive", "expected"),
    [(True, [None, "a", "a", "b"]), (False, [None, None, "a", "a"])],
)
def test_as_of_join_returns_latest_change(spark, inclusive, expected):
    probes_df = create_df(
        spark, [("k", seq) for seq in (1, 2, 3, 4)], "key string, seq long"
    )
    history = [("k", 2, "a"), ("k", 2, "a"), ("k", 4, "b"), ("x", 0, "c")]
    changes_df = create_df(spark, history, "key string, seq long, v string")
    actual_df = join_as_of(
        probes_df,
        changes_df,
        compute_key_ranges(probes_df, ["key"]),
        "v",
        inclusive=inclusive,
    )
    assert [row.v for row in actual_df.orderBy("seq").collect()] == expected


def test_broadcast_check_enforces_row_and_byte_limits(spark):
    assert collect_if_broadcastable(spark.range(5), max_rows=5).count() == 5
    assert collect_if_broadcastable(spark.range(6), max_rows=5) is None
    assert (
        collect_if_broadcastable(
            spark.range(2).selectExpr("id", "repeat('x', 9000000) AS text"), max_rows=5
        )
        is None
    )
