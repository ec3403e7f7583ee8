"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are a sum of lookup tables: one per feature, and one per selected pair of features.
Cyclic gradient boosting updates each table in turn with a shallow tree fitted on that table's bins.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np

_BINS = 64
_PAIR_COARSENING = 4
_LEAVES = 3
_LEARNING_RATE = 0.05
_RIDGE = 0.5


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model with bin ``edges`` per feature and lookup ``tables`` keyed by term."""

    edges: dict[str, np.ndarray]
    intercept: float
    tables: dict[tuple[str, ...], np.ndarray]

    def bins(self, features: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        return {
            name: edges.searchsorted(features[name])
            for name, edges in self.edges.items()
        }

    def probability(self, features: dict[str, np.ndarray]) -> np.ndarray:
        bins = self.bins(features)
        terms = (
            table.take(_cell_indices(bins, term)) for term, table in self.tables.items()
        )
        return _sigmoid(sum(terms, self.intercept))


def fit_additive_model(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    rounds: int = 60,
    pairs: int = 8,
) -> AdditiveModel:
    """Boost the main effects, then the ``pairs`` interactions that best explain the residuals.

    With no training examples, every predicted probability is 0.5.
    """
    positives = labels.sum()
    model = AdditiveModel(
        edges={name: _bin_edges(values) for name, values in features.items()},
        intercept=float(np.log((positives + 1) / (len(labels) - positives + 1))),
        tables={},
    )
    bins = model.bins(features)
    log_odds = np.full(len(labels), model.intercept)

    def boost(terms: list[tuple[str, ...]]) -> None:
        cells = {term: _cell_indices(bins, term) for term in terms}
        for term in terms * rounds:
            sums = _gradient_sums(cells[term], len(term), labels, _sigmoid(log_odds))
            step = _LEARNING_RATE * (
                _fit_univariate_tree(sums)
                if len(term) == 1
                else _fit_interaction_tree(sums)[1]
            )
            model.tables[term] = model.tables.get(term, 0) + step
            log_odds[:] += step.take(cells[term])

    boost([(name,) for name in features])
    probs = _sigmoid(log_odds)
    gains = {
        pair: _fit_interaction_tree(
            _gradient_sums(_cell_indices(bins, pair), 2, labels, probs)
        )[0]
        for pair in combinations(features, 2)
    }
    boost(sorted(gains, key=gains.get, reverse=True)[:pairs])
    return model


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return bin edges midway between observed values, at quantiles and in the widest gaps."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    if not len(midpoints):
        return midpoints
    if len(midpoints) < _BINS:
        # Spread over all bin indices, so that coarsening for pairs does not merge these few values.
        return np.repeat(midpoints, (_BINS - 1) // len(midpoints))
    gaps = np.argsort(np.diff(distinct))[-(_BINS // 4) :]
    ranks = np.linspace(0, len(values), _BINS - len(gaps) + 1)[1:-1]
    quantiles = np.minimum(counts.cumsum().searchsorted(ranks), len(midpoints) - 1)
    return midpoints[np.union1d(gaps, quantiles)]


def _cell_indices(bins: dict[str, np.ndarray], term: tuple[str, ...]) -> np.ndarray:
    """Return each example's index into the term's flattened lookup table."""
    if len(term) == 1:
        return bins[term[0]]
    row, column = (bins[name] // _PAIR_COARSENING for name in term)
    return row * (_BINS // _PAIR_COARSENING) + column


def _gradient_sums(
    cells: np.ndarray, ndim: int, labels: np.ndarray, probs: np.ndarray
) -> np.ndarray:
    """Sum the gradient and negative Hessian of the log-likelihood per lookup table cell."""
    shape = (_BINS,) if ndim == 1 else (_BINS // _PAIR_COARSENING,) * 2
    derivatives = (labels - probs, probs * (1 - probs))
    return np.reshape(
        [np.bincount(cells, d, np.prod(shape)) for d in derivatives], (2, *shape)
    )


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + _RIDGE)


def _split_gains(sums: np.ndarray) -> np.ndarray:
    """Return the combined gain of both leaves for a split after each bin of the last axis."""
    left_sums = sums.cumsum(axis=-1)
    return _gain(left_sums) + _gain(left_sums[..., -1:] - left_sums)


def _leaf_values(sums: np.ndarray, splits: list[int]) -> np.ndarray:
    """Return the Newton step for each bin, constant within each leaf."""
    values = np.zeros(sums.shape[1])
    for start, end in pairwise(sorted({0, *splits, len(values)})):
        gradient, hessian = sums[:, start:end].sum(axis=1)
        values[start:end] = gradient / (hessian + _RIDGE)
    return values


def _fit_univariate_tree(sums: np.ndarray) -> np.ndarray:
    """Grow a best-first tree on one feature and return its value for each bin."""
    splits = [0, _BINS]
    for _ in range(_LEAVES - 1):
        leaves = (sums[:, start:end] for start, end in pairwise(sorted(set(splits))))
        gains = np.concatenate(
            [_split_gains(leaf) - _gain(leaf.sum(axis=1)) for leaf in leaves]
        )
        splits.append(gains.argmax() + 1)
    return _leaf_values(sums, splits)


def _fit_interaction_tree(sums: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the gain and values of the best tree that splits on one feature, then the other."""
    by_rows = _fit_row_first_tree(sums)
    by_columns = _fit_row_first_tree(sums.swapaxes(1, 2))
    return by_rows if by_rows[0] >= by_columns[0] else (by_columns[0], by_columns[1].T)


def _fit_row_first_tree(sums: np.ndarray) -> tuple[float, np.ndarray]:
    left_sums = sums.cumsum(axis=1)
    child_sums = left_sums, left_sums[:, -1:] - left_sums
    gains = [_split_gains(child) for child in child_sums]
    total_gains = gains[0].max(axis=1) + gains[1].max(axis=1)
    row = total_gains.argmax()
    values = [
        _leaf_values(s[:, row], [g[row].argmax() + 1])
        for s, g in zip(child_sums, gains)
    ]
    return total_gains[row], np.where(
        np.arange(len(total_gains))[:, None] <= row, *values
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
