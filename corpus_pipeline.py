"""Five-stage pipeline that turns raw documents into a packing index for training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. Every stage except
the last preserves its input columns, regardless of their names. Null text is treated as empty, and empty input gives
empty output. See the operators in ``touchline.llm`` for tie-breaking and duplicate row handling.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from touchline.llm.corpus import is_held_out
from touchline.llm.decontamination import drop_contaminated
from touchline.llm.language_id import filter_by_language, train_language_model
from touchline.llm.line_dedup import drop_duplicate_lines
from touchline.llm.packing import build_packing_index
from touchline.llm.simhash import drop_near_duplicates
from touchline.session import build_session, new_scratch_dir
from touchline.sources.tables import read_stored_table


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters, or where no language is more probable than all others combined.

    The model is trained on the input's ``lang`` column. If it is all null, only documents without letters are dropped.
    """
    return filter_by_language(docs, train_language_model(docs.filter(~is_held_out())))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, drop documents that lose every line, and recompute ``n_chars``."""
    return drop_duplicate_lines(docs).withColumn("n_chars", length("text").cast("long"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest ID."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark passages."""
    return drop_contaminated(docs, read_stored_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document piece to a training sequence and offset."""
    return build_packing_index(docs)


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", deduplicate_lines),
    ("simhash_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents table and return the final stage's output.

    Each stage's output is written as Parquet to ``<output_dir>/<stage>`` and read back for the next stage.
    ``output_dir`` defaults to a new scratch directory on the cluster's shared storage.
    """
    output_dir = output_dir or new_scratch_dir(spark, "corpus_pipeline")
    docs = read_stored_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder of <table>.parquet, or catalog:<database>"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the result of each stage"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.output).show()
