"""An interpretable document quality classifier based on lookup tables.

Each text is represented by a few language-agnostic features. An additive model is trained on a bounded sample of
labelled documents and scores the corpus by summing table entries. No text is shuffled.
"""

import operator
import string
from collections import Counter
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, xxhash64

from touchline.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from touchline.llm.batches import map_text_batches, find_true_runs
from touchline.llm.corpus import is_held_out, read_texts
from touchline.sources.tables import read_stored_table

MAX_TRAINING_ROWS = 20_000
MIN_SCORE = 0.3

_SENTENCE_MARKS = ".,;:?"
_CAPITALS, _DIGITS, _MARKS, _SYMBOLS = (
    np.frombuffer("".join(characters).encode(), np.uint8)
    for characters in (
        string.ascii_uppercase,
        string.digits,
        _SENTENCE_MARKS,
        sorted(set(string.punctuation) - set(_SENTENCE_MARKS)),
    )
)


class TextFeatures(NamedTuple):
    """The feature vector of a text. Field order matches the feature indices in the model's lookup tables."""

    log_words: float = 0.0
    mean_word_bytes: float = 0.0
    short_word_share: float = 0.0
    distinct_word_share: float = 0.0
    top_word_share: float = 0.0
    doubled_word_share: float = 0.0
    capital_share: float = 0.0
    digit_share: float = 0.0
    symbol_share: float = 0.0
    non_ascii_share: float = 0.0
    sentence_marks_per_word: float = 0.0
    byte_entropy: float = 0.0
    log_words_per_line: float = 0.0
    distinct_line_share: float = 0.0
    closed_line_share: float = 0.0


_FEATURES_TYPE = pa.list_(pa.float64())


def extract_features(text: bytes) -> TextFeatures:
    """Compute the features of a full UTF-8 text. All features are zero if it contains no words."""
    words = text.split()
    if not words:
        return TextFeatures()
    data = np.frombuffer(text, np.uint8)
    word_starts, word_ends = find_true_runs(data > ord(" "))
    byte_freqs = np.bincount(data, minlength=256) / len(data)
    nonzero_freqs = byte_freqs[byte_freqs > 0]
    word_counts = Counter(words)
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    return TextFeatures(
        log_words=np.log1p(len(words)),
        mean_word_bytes=(word_ends - word_starts).sum() / len(words),
        short_word_share=np.count_nonzero(word_ends - word_starts <= 3) / len(words),
        distinct_word_share=len(word_counts) / len(words),
        top_word_share=(max(word_counts.values()) - 1) / len(words),
        doubled_word_share=sum(map(operator.eq, words, words[1:])) / len(words),
        capital_share=byte_freqs[_CAPITALS].sum(),
        digit_share=byte_freqs[_DIGITS].sum(),
        symbol_share=byte_freqs[_SYMBOLS].sum(),
        non_ascii_share=byte_freqs[0x80:].sum(),
        sentence_marks_per_word=byte_freqs[_MARKS].sum() * len(data) / len(words),
        byte_entropy=-(nonzero_freqs * np.log2(nonzero_freqs)).sum(),
        log_words_per_line=np.log(len(words) / len(lines)),
        distinct_line_share=len(set(lines)) / len(lines),
        closed_line_share=sum(line.endswith((b".", b"?", b'"')) for line in lines)
        / len(lines),
    )


def _extract_features_batch(texts: pa.Array) -> pa.Array:
    return pa.array(
        [list(extract_features(text)) for text in texts.to_pylist()], _FEATURES_TYPE
    )


def _score_batch(model: AdditiveModel, texts: pa.Array) -> pa.Array:
    return pa.array(
        model.probability(
            np.array([extract_features(text) for text in texts.to_pylist()])
        )
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    boosting: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Train a model to predict ``quality`` (0 or 1) from text, joining ``labels`` to ``docs`` on ``doc_id``.

    At most ``max_training_rows`` labels are used. They are sampled by hash, so the model doesn't depend on row order
    or partitioning. Rows are deduplicated, but conflicting labels are both kept. Null labels and labels with no
    matching document are ignored; if none remain, every text scores 0.5.
    """
    valid_labels = labels.filter(
        col("doc_id").isNotNull() & col("quality").isin(0, 1)
    ).select("doc_id", "quality")
    sampled_labels = (
        valid_labels.distinct()
        .orderBy(xxhash64("doc_id"), "quality")
        .limit(max_training_rows)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = labelled_docs.select(
        "doc_id",
        "quality",
        map_text_batches(_extract_features_batch, _FEATURES_TYPE, "text").alias(
            "features"
        ),
    )
    sample = (
        examples.distinct()
        .orderBy(xxhash64(*examples.columns))
        .limit(max_training_rows)
        .toArrow()
    )
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(TextFeatures._fields))
    )
    return fit_additive_model(features, sample["quality"].to_numpy(), boosting)


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``score``, the predicted probability that a document is high quality, based only on ``text``.

    Null, empty and blank texts all get the score of an all-zero feature vector.
    """
    return docs.withColumn(
        "score", map_text_batches(partial(_score_batch, model), pa.float64(), "text")
    )


def document_quality(
    spark: SparkSession, data_dir: str, min_score: float = MIN_SCORE
) -> DataFrame:
    """Score every document with a model trained without the labels of ``held_out`` documents."""
    docs = read_texts(spark, data_dir)
    model = train_quality_model(
        docs, read_stored_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    predicted = (col("score") >= min_score).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )
