"""Test that binned range joins on dense keys preserve results and scale with the number of matching pairs."""

import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import collect_set

from tests.support.compare import assert_same_rows
from tests.support.tables import create_df, run_sql
from touchline.operators import spans
from touchline.operators.spans import (
    DENSE_KEY_ROWS_SETTING,
    Span,
    build_dense_key_filter,
    binned_range_join,
)
from touchline.registry import discover_jobs
from touchline.sources.tables import read_table
from touchline.statements import load_statement

SPAN = Span("start", "stop", "at")
LOWEST, HIGHEST = -(2**63), 2**63 - 1
RANGE_JOIN_JOBS = (
    "stream_input_alignment",
    "window_join_coverage",
    "late_arrival_effects",
    "offer_funnel",
    "fanout_count",
    "offers_backfill",
)


def session_with_skew_threshold(spark, row_threshold):
    session = spark.newSession()
    session.conf.set(DENSE_KEY_ROWS_SETTING, row_threshold)
    return session


def test_binned_right_join_finds_all_matches_and_keeps_unmatched_points(split_spark):
    split_spark.conf.set(DENSE_KEY_ROWS_SETTING, 32)
    rng = random.Random(3)
    positions = [*range(60), *[20] * 30, LOWEST, HIGHEST]
    points = [
        (rng.choice("aaabc"), index, rng.choice(positions)) for index in range(300)
    ]
    span_rows = [
        (
            rng.choice("aaabd"),
            rng.choice(positions),
            rng.choice([*positions, *[None] * 9]),
        )
        for _ in range(300)
    ]

    expected = []
    for key, index, position in points:
        candidates = [
            (start, stop)
            for span_key, start, stop in span_rows
            if span_key == key and start <= position
        ]
        matching_spans = [
            (start, stop)
            for start, stop in candidates
            if stop is None or position < stop
        ]
        expected += [(index, *span) for span in matching_spans or [(None, None)]]
    spans_df = create_df(split_spark, span_rows, "key string, start long, stop long")
    points_df = create_df(split_spark, points, "key string, index long, at long")
    assert_same_rows(
        binned_range_join(spans_df, points_df, "key", SPAN, "right").select(
            "index", "start", "stop"
        ),
        expected,
    )


def test_short_spans_on_dense_key_avoid_quadratic_comparisons(spark):
    num_rows = 300_000
    spans_df = spark.range(num_rows).selectExpr(
        "'one' AS key", "2 * id AS start", "2 * id + 4 AS stop"
    )
    points_df = spark.range(num_rows).selectExpr("'one' AS key", "2 * id + 1 AS at")
    start_time = time.monotonic()
    assert (
        binned_range_join(spans_df, points_df, "key", SPAN).count() == 2 * num_rows - 1
    )
    assert time.monotonic() - start_time < 120


def test_dense_key_filter_selects_dense_keys_or_all_rows_above_key_limit(
    spark, monkeypatch
):
    df = create_df(
        session_with_skew_threshold(spark, 2),
        [(key,) for key in [*"aaabbbcc", None, None, None]],
        "key string",
    )
    assert build_dense_key_filter(df.filter("key = 'c'"), "key") is None
    assert {
        row.key for row in df.filter(build_dense_key_filter(df, "key")).collect()
    } == {"a", "b"}
    monkeypatch.setattr(spans, "MAX_NAMED_KEYS", 1)
    assert df.filter(build_dense_key_filter(df, "key")).count() == df.count()


@pytest.fixture(scope="module")
def crowded_results(spark, rough_dir):
    """Run the jobs concurrently, in sessions where only the hot match exceeds the dense key threshold."""
    events = read_table(
        session_with_skew_threshold(spark, 40), rough_dir, "match_events"
    )
    assert events.filter(build_dense_key_filter(events, "event_id")).agg(
        collect_set("event_id")
    ).first()[0] == ["hot"]
    with ThreadPoolExecutor(len(RANGE_JOIN_JOBS)) as pool:
        yield {
            name: pool.submit(
                lambda job: job(
                    session_with_skew_threshold(spark, 40), rough_dir
                ).toArrow(),
                discover_jobs()[name],
            )
            for name in RANGE_JOIN_JOBS
        }


@pytest.mark.parametrize("name", RANGE_JOIN_JOBS)
def test_job_matches_reference_sql_with_dense_key(crowded_results, rough_dir, name):
    assert_same_rows(
        crowded_results[name].result(timeout=900),
        run_sql(rough_dir, load_statement(name)),
    )
