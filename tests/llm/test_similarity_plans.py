"""Test that the similarity join truncates lineage and limits task count regardless of shuffle partitions."""

from tests.llm.support import get_executed_plan
from tests.support.tables import create_df
from touchline.llm.set_similarity import SimilarityJoin


def test_small_results_have_truncated_lineage_and_bounded_partition_count(spark):
    session = spark.newSession()
    parallelism = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", parallelism + 5)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lines_df = create_df(
        session,
        [(1, "a b c d"), (2, "a b c d e"), (3, "x y")],
        "place long, line string",
    )
    first_occurrences_df, similar_df = SimilarityJoin(0.8).first_and_similar(lines_df)
    assert first_occurrences_df.rdd.getNumPartitions() <= parallelism
    assert "Join" not in get_executed_plan(similar_df)
    assert (sorted(first_occurrences_df.collect()), similar_df.collect()) == (
        [(1,), (2,), (3,)],
        [(2,)],
    )
