"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are counted over all labelled texts. The weights are fitted on a bounded sample with
follow-the-regularised-leader (FTRL) and elastic-net penalties (McMahan et al., "Ad Click Prediction: a View from the
Trenches", 2013), then calibrated by temperature scaling on a held-out split of the sample (Guo et al., "On
Calibration of Modern Neural Networks", 2017). Scoring requires no shuffle.
"""

import unicodedata
from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit, pmod, xxhash64

from touchline.llm.batches import map_text_batches, iter_slices, to_utf8
from touchline.llm.corpus import is_held_out
from touchline.sources.tables import read_stored_table

UNDETERMINED = "und"
MAX_GRAM = 3
BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
MAX_LANGUAGES = 1_000
MAX_TRAINING_ROWS = 4_000
MIN_SCORE = 0.5

_CALIBRATION_STRIDE = 5
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = ord(" ")
_VECTOR_TYPE = pa.struct(
    {"buckets": pa.list_(pa.int32()), "values": pa.list_(pa.float32())}
)
_MODEL_SCHEMA = "buckets array<long>, weights array<float>, temperature double"
_PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})


class _SparseVectors(NamedTuple):
    """A batch of ``count`` sparse vectors in coordinate (COO) format, sorted by row."""

    count: int
    rows: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    def borders(self) -> np.ndarray:
        return np.searchsorted(self.rows, np.arange(self.count + 1))


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. ``l1`` drives weights to exactly zero, and ``l2`` shrinks the rest."""

    rate: float = 0.3
    smoothing: float = 0.01
    l1: float = 0.002
    l2: float = 0.01
    epochs: int = 2


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    ``weights`` has one row per language and one column per active hash bucket; ``columns`` maps buckets to column
    indices. ``log_priors`` corrects for the undersampling of frequent languages in the training sample.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    columns: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    log_priors: np.ndarray | float = 0.0

    def logits(self, vectors: _SparseVectors) -> np.ndarray:
        """Return the uncalibrated score of each language, one row per vector."""
        columns = self.columns[vectors.buckets]
        sums = [
            np.bincount(vectors.rows, weights[columns] * vectors.values, vectors.count)
            for weights in self.weights
        ]
        return np.stack(sums, axis=1)

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the most likely language of each text and its probability."""
        vectors = _tf_idf(self.idf, texts)
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letters = np.diff(vectors.borders()) > 0
            probabilities = _softmax(
                self.logits(vectors)[has_letters] / self.temperature + self.log_priors
            )
            labels[has_letters] = np.array(self.languages, object)[
                probabilities.argmax(axis=1)
            ]
            scores[has_letters] = probabilities.max(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)],
            fields=list(_PREDICTION_TYPE),
        )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _normalise_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and lower-cased code points, with one space around each word. Skip texts without letters."""
    decoded = [f" {text.decode(errors='replace')} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    lengths = np.array([len(text) for text in decoded])
    starts = np.cumsum(lengths) - lengths

    is_seen = np.bincount(code_points) > 0
    normalised = np.full(len(is_seen), _SPACE, np.uint32)
    is_letter = np.zeros(len(is_seen), bool)
    for code_point in np.flatnonzero(is_seen).tolist():
        if (category := unicodedata.category(chr(code_point))[0]) in "LM":
            normalised[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "L",
            )

    has_letter = np.logical_or.reduceat(is_letter[code_points], starts)
    code_points = normalised[code_points]
    keep_mask = code_points != _SPACE
    keep_mask[1:] |= code_points[:-1] != _SPACE
    keep_mask[starts] = True
    keep_mask &= np.repeat(has_letter, lengths)
    return (
        np.repeat(np.arange(len(texts), dtype=np.uint32), lengths)[keep_mask],
        code_points[keep_mask],
    )


def _count_ngrams(texts: pa.Array) -> _SparseVectors:
    """Count character n-grams per text and hash bucket for one batch slice."""
    rows, code_points = _normalise_code_points(texts)
    hashes = np.ones(len(code_points) + 1, np.uint32)
    keys = []
    for offset in range(MAX_GRAM):
        hashes = (hashes[:-1] ^ code_points[offset:]) * _HASH_MULTIPLIER
        start_rows = rows[: len(hashes)]
        keys.append(
            (start_rows << BUCKET_BITS | hashes >> (32 - BUCKET_BITS))[
                start_rows == rows[offset:]
            ]
        )
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return _SparseVectors(
        len(texts),
        (keys >> BUCKET_BITS).astype(np.intp),
        (keys % BUCKETS).astype(np.intp),
        counts,
    )


def _tf_idf(idf: np.ndarray, texts: pa.Array) -> _SparseVectors:
    """Compute L2-normalised TF-IDF vectors with logarithmic term frequencies."""
    counts = _count_ngrams(texts)
    values = (1 + np.log(counts.values, dtype=np.float32)) * idf[counts.buckets]
    norms = np.sqrt(np.bincount(counts.rows, values**2, counts.count))
    return counts._replace(values=values / norms[counts.rows])


def _vectorise_batch(idf: np.ndarray, texts: pa.Array) -> pa.Array:
    vectors = _tf_idf(idf, texts)
    entries = (vectors.buckets.astype(np.int32), vectors.values.astype(np.float32))
    list_arrays = [
        pa.ListArray.from_arrays(vectors.borders(), values) for values in entries
    ]
    return pa.StructArray.from_arrays(list_arrays, fields=list(_VECTOR_TYPE))


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for row_slice in iter_slices(batch[0]):
            np.add.at(counts, _count_ngrams(batch[0][row_slice]).buckets, 1)
    yield pa.record_batch(
        {"bucket": np.flatnonzero(counts), "texts": counts[counts > 0]}
    )


def _compute_idf(labelled_df: DataFrame, n_docs: int) -> np.ndarray:
    partial_counts = labelled_df.select(to_utf8("text")).mapInArrow(
        _count_document_frequencies, "bucket long, texts long"
    )
    buckets, doc_counts = (
        partial_counts.groupBy("bucket").sum("texts").toArrow().columns
    )
    doc_frequencies = np.bincount(buckets.to_numpy(), doc_counts.to_numpy(), BUCKETS)
    return (1 + np.log((1 + n_docs) / (1 + doc_frequencies))).astype(np.float32)


def _count_by_language(labelled_df: DataFrame) -> dict[str, int]:
    lang_counts = dict(
        labelled_df.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values and can hardly name languages"
        )
    return lang_counts


def _stratified_sample(
    labelled_df: DataFrame, fractions: dict[str, float]
) -> DataFrame:
    """Sample the given fraction of each language's distinct texts and add ``draw``, a pseudo-random sort key."""
    fraction = create_map(
        *(lit(item) for entry in fractions.items() for item in entry)
    )[col("lang")]
    sample_df = labelled_df.filter(
        pmod(xxhash64("text"), lit(2**53)) < fraction * 2**53
    ).distinct()
    return sample_df.withColumn("draw", xxhash64("lang", "text"))


def _fit_weights(
    vectors: _SparseVectors,
    targets: np.ndarray,
    train_rows: np.ndarray,
    ftrl: FtrlConfig,
) -> np.ndarray:
    """Fit one weight per bucket and language with online FTRL updates over ``train_rows``.

    As in McMahan et al., ``z`` accumulates adjusted gradients and ``n`` accumulates squared gradients.
    """
    z_sums, n_sums = np.zeros((2, BUCKETS, targets.shape[1]), np.float32)

    def compute_weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        soft_thresholded = z - np.clip(z, -ftrl.l1, ftrl.l1)
        return -soft_thresholded / ((ftrl.smoothing + np.sqrt(n)) / ftrl.rate + ftrl.l2)

    offsets = vectors.borders()
    for row in np.tile(train_rows, ftrl.epochs):
        buckets, values = (
            entries[offsets[row] : offsets[row + 1]]
            for entries in (vectors.buckets, vectors.values)
        )
        z, n = z_sums[buckets], n_sums[buckets]
        weights = compute_weights(z, n)
        gradient = np.outer(values, _softmax(values @ weights) - targets[row])
        n_sums[buckets] = updated_n = n + gradient**2
        z_sums[buckets] = (
            z + gradient - (np.sqrt(updated_n) - np.sqrt(n)) / ftrl.rate * weights
        )
    return compute_weights(z_sums, n_sums)


def _fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Find the temperature that minimises log loss. Label smoothing prevents overconfidence on an error-free sample."""
    if not len(logits):
        return 1.0
    smoothed = (targets * len(targets) + 1) / (len(targets) + targets.shape[1])
    temperatures = np.geomspace(0.02, 50, 200)
    losses = [
        -(smoothed * np.log(_softmax(logits / temperature) + 1e-300)).sum()
        for temperature in temperatures
    ]
    return float(temperatures[np.argmin(losses)])


def _build_sparse_model(
    languages: tuple[str, ...],
    idf: np.ndarray,
    buckets: np.ndarray,
    weights: np.ndarray,
    temperature: float = 1.0,
) -> LanguageModel:
    """Build a model from ``weights``, a ``buckets`` by ``languages`` matrix flattened in row-major order."""
    columns = np.zeros(BUCKETS, np.int32)
    columns[buckets] = np.arange(len(buckets)) + 1
    weights_by_language = weights.reshape(len(buckets), len(languages)).T
    return LanguageModel(
        languages,
        idf,
        columns,
        np.pad(weights_by_language, ((0, 0), (1, 0))),
        temperature,
    )


def _to_sparse_vectors(sample: pa.Table) -> _SparseVectors:
    buckets = sample["buckets"]
    values = sample["values"]
    entries = (
        pc.list_parent_indices(buckets),
        pc.list_flatten(buckets),
        pc.list_flatten(values),
    )
    return _SparseVectors(len(sample), *(column.to_numpy() for column in entries))


def _fit_and_calibrate(
    sample: pa.Table, languages: tuple[str, ...], idf: np.ndarray, ftrl: FtrlConfig
) -> pa.RecordBatch:
    """Fit the weights on a training split stratified by language, and the temperature on the held-out rows."""
    targets = (
        sample["lang"].to_numpy()[:, None] == np.array(languages, object)
    ).astype(np.float32)
    rank_in_language = (targets.cumsum(axis=0) * targets).sum(axis=1)
    is_calibration = rank_in_language % _CALIBRATION_STRIDE == 0

    weights = _fit_weights(
        _to_sparse_vectors(sample), targets, np.flatnonzero(~is_calibration), ftrl
    )
    buckets = np.flatnonzero(weights.any(axis=1))
    weights = weights[buckets].ravel()
    logits = _build_sparse_model(languages, idf, buckets, weights).logits(
        _to_sparse_vectors(sample.filter(is_calibration))
    )
    temperature = _fit_temperature(logits, targets[is_calibration])
    return pa.record_batch(
        {"buckets": [buckets], "weights": [weights], "temperature": [temperature]}
    )


def _fit_partition(
    languages: tuple[str, ...],
    idf: np.ndarray,
    ftrl: FtrlConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if sample := list(batches):
        yield _fit_and_calibrate(pa.Table.from_batches(sample), languages, idf, ftrl)
    # Arrow would otherwise retain the sample's memory for the lifetime of the worker.
    sample.clear()
    pa.default_memory_pool().release_unused()


def _fit_model(
    sample_df: DataFrame, languages: tuple[str, ...], idf: np.ndarray, ftrl: FtrlConfig
) -> LanguageModel:
    """Fit on the bounded sample in one task and collect only the active weights. An empty sample yields no weights."""
    sorted_df = sample_df.coalesce(1).sortWithinPartitions("draw")
    fitted = sorted_df.mapInArrow(
        partial(_fit_partition, languages, idf, ftrl), _MODEL_SCHEMA
    ).toArrow()
    buckets, weights = (
        pc.list_flatten(fitted[name]).to_numpy() for name in ("buckets", "weights")
    )
    return _build_sparse_model(
        languages, idf, buckets, weights, *fitted["temperature"].to_pylist()
    )


def train_language_model(
    docs: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    ftrl: FtrlConfig = FtrlConfig(),
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, ignoring rows in which either is null.

    Document frequencies cover all remaining rows. Weights and temperature are fitted on at most ``max_training_rows``
    distinct texts, with an equal quota per language. Sampling is hash-based, so the model doesn't depend on row order
    or partitioning. If there are no labelled rows, the model has no languages.
    """
    labelled_df = docs.select("lang", "text").dropna()
    lang_counts = _count_by_language(labelled_df)
    idf = _compute_idf(labelled_df, sum(lang_counts.values()))
    if not lang_counts:
        return LanguageModel((), idf, np.zeros(BUCKETS, np.int32), np.zeros((0, 1)))

    vector = map_text_batches(partial(_vectorise_batch, idf), _VECTOR_TYPE, "text")
    fields = (vector[name].alias(name) for name in _VECTOR_TYPE.names)
    fractions = {
        lang: min(1.0, max_training_rows / len(lang_counts) / count)
        for lang, count in lang_counts.items()
    }
    sample_df = _stratified_sample(labelled_df, fractions).select(
        "draw", "lang", *fields
    )
    model = _fit_model(
        sample_df.orderBy("draw").limit(max_training_rows),
        tuple(lang_counts),
        idf,
        ftrl,
    )
    return replace(model, log_priors=-np.log(list(fractions.values())))


def _predict_language(model: LanguageModel) -> Column:
    return map_text_batches(model.predict, _PREDICTION_TYPE, "text")


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its calibrated probability ``score``, using only ``text``.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties are broken alphabetically.
    """
    prediction = _predict_language(model)
    return docs.withColumns(
        {field.name: prediction[field.name] for field in _PREDICTION_TYPE}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: all model languages) with at least ``min_score``.

    Rows are returned unchanged. Texts without letters are always dropped. If the model has no languages, all other
    texts are kept.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    prediction = _predict_language(model)
    allowed_languages = list(model.languages if languages is None else languages)
    return docs.filter(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, excluding ``held_out`` texts and labels from training."""
    docs = read_stored_table(spark, data_dir, "documents")
    predictions = identify_language(
        docs, train_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )
