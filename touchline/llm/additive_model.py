"""A generalised additive classifier with pairwise interactions, stored as lookup tables.

Follows Lou et al., "Accurate Intelligible Models with Pairwise Interactions" (2013). Features are binned, then
cyclic boosting fits a shallow tree to each feature's bins and adds it to that feature's table. The feature pairs
that best explain the residuals are then boosted into two-dimensional tables in the same way.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

Term = tuple[int, ...]


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. ``l2`` regularisation shrinks the values of leaves with few samples."""

    bins: int = 32
    cycles: int = 60
    pairs: int = 6
    pair_cycles: int = 20
    rate: float = 0.05
    l2: float = 5.0


@dataclass(frozen=True)
class AdditiveModel:
    """Log odds are the ``intercept`` plus one entry from each lookup table. Tables are keyed by feature indices."""

    edges: Sequence[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of features."""
        bins = _bin_features(features, self.edges)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[feature] for feature in term)]
        return _sigmoid(log_odds)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Place bin edges midway between adjacent values, at the quantiles and in the widest gaps."""
    sorted_values = np.sort(values)
    gaps = np.diff(sorted_values)
    if not gaps.any():
        return np.empty(0)
    quantiles = sorted_values[
        np.linspace(0, len(gaps), num_bins, endpoint=False).astype(int)
    ]
    indices = np.append(
        np.searchsorted(sorted_values, quantiles, side="right") - 1,
        np.argsort(gaps)[-(num_bins // 4) :],
    )
    indices = indices[indices < len(gaps)]
    return np.unique((sorted_values[indices] + gaps[indices] / 2)[gaps[indices] > 0])


def _bin_features(
    features: np.ndarray, edges: Sequence[np.ndarray]
) -> list[np.ndarray]:
    return [
        np.searchsorted(feature_edges, values)
        for feature_edges, values in zip(edges, features.T)
    ]


def _leaf_gain(sums: np.ndarray, l2: float) -> np.ndarray:
    """Return the loss reduction from the optimal leaf value, given the leaf's residual and Hessian sums."""
    return sums[0] ** 2 / (sums[1] + l2)


def _find_best_split(histogram: np.ndarray, l2: float) -> tuple[np.ndarray, np.ndarray]:
    """Return the gain of the best split along the last axis and the first bin of its right leaf."""
    left_sums = histogram.cumsum(axis=-1)
    gains = _leaf_gain(left_sums, l2) + _leaf_gain(left_sums[..., -1:] - left_sums, l2)
    return gains.max(axis=-1), gains.argmax(axis=-1) + 1


def _fit_stump(histogram: np.ndarray, l2: float) -> np.ndarray:
    """Fit a decision stump and return its value for each bin."""
    if not histogram.size:
        return np.empty(0)
    leaves = np.split(histogram, [_find_best_split(histogram, l2)[1]], axis=1)
    return np.concatenate(
        [
            np.full(leaf.shape[1], leaf[0].sum() / (leaf[1].sum() + l2))
            for leaf in leaves
        ]
    )


def _fit_feature_tree(histogram: np.ndarray, l2: float) -> np.ndarray:
    """Fit a depth-two tree to one feature and return its value for each bin."""
    return np.concatenate(
        [
            _fit_stump(child, l2)
            for child in np.split(
                histogram, [_find_best_split(histogram, l2)[1]], axis=1
            )
        ]
    )


def _fit_row_first_tree(histogram: np.ndarray, l2: float) -> tuple[float, np.ndarray]:
    """Return the gain and values of the best tree that splits on the first feature, then each child on the second."""
    left_sums = histogram.cumsum(axis=1)
    right_sums = left_sums[:, -1:] - left_sums
    gains = _find_best_split(left_sums, l2)[0] + _find_best_split(right_sums, l2)[0]
    split = gains.argmax()
    is_left = np.arange(histogram.shape[1])[:, None] <= split
    return gains[split], np.where(
        is_left,
        _fit_stump(left_sums[:, split], l2),
        _fit_stump(right_sums[:, split], l2),
    )


def _fit_interaction_tree(histogram: np.ndarray, l2: float) -> tuple[float, np.ndarray]:
    gain, values = _fit_row_first_tree(histogram, l2)
    transposed_gain, transposed_values = _fit_row_first_tree(
        histogram.swapaxes(1, 2), l2
    )
    return (
        (gain, values)
        if gain >= transposed_gain
        else (transposed_gain, transposed_values.T)
    )


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit the model to binary (0/1) labels. With no training rows, it always predicts 0.5."""
    edges = [_compute_bin_edges(values, config.bins) for values in features.T]
    bins = _bin_features(features, edges)
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    log_odds = np.full(len(labels), intercept)
    tables = {}

    def build_histogram(term: Term) -> tuple[np.ndarray, np.ndarray]:
        shape = [len(edges[feature]) + 1 for feature in term]
        flat_bins = np.ravel_multi_index([bins[feature] for feature in term], shape)
        probs = _sigmoid(log_odds)
        sums = [
            np.bincount(flat_bins, values, np.prod(shape))
            for values in (labels - probs, probs * (1 - probs))
        ]
        return flat_bins, np.reshape(sums, (2, *shape))

    def boost(terms: list[Term], cycles: int) -> None:
        for term in terms * cycles:
            flat_bins, histogram = build_histogram(term)
            tree = (
                _fit_feature_tree(histogram, config.l2)
                if len(term) == 1
                else _fit_interaction_tree(histogram, config.l2)[1]
            )
            tables[term] = tables.get(term, 0) + config.rate * tree
            log_odds[:] += config.rate * tree.ravel()[flat_bins]

    boost([(feature,) for feature in range(len(edges))], config.cycles)
    gains = {
        pair: _fit_interaction_tree(build_histogram(pair)[1], config.l2)[0]
        for pair in combinations(range(len(edges)), 2)
    }
    boost(
        sorted(gains, key=gains.get, reverse=True)[: config.pairs], config.pair_cycles
    )
    return AdditiveModel(edges, intercept, tables)
