"""A generalised additive model with pairwise interactions for binary (0/1) classification.

Shallow trees are boosted cyclically over the features and summed into one lookup table per feature.
The feature pairs that best explain the residuals get 2D tables in the same way. See Lou,
Caruana, Gehrke and Hooker, "Accurate intelligible models with pairwise interactions" (2013).
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from tripgrid.llm.training import sigmoid

_BINS, _PAIR_BINS = 128, 16
_MAX_LEAVES = 4
_LEARNING_RATE = 0.05
_RIDGE = 1.0
_PATIENCE, _LEAST_PROGRESS = 10, 1e-5
_VALIDATION_STRIDE = 6

Box = tuple[slice, ...]


@dataclass(frozen=True)
class Term:
    """A lookup table of log-odds over the bins of one or two features."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened table."""
        bins = [
            np.searchsorted(e, samples[:, f]) for f, e in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A model that predicts log-odds as an intercept plus one table entry per term."""

    intercept: float
    terms: tuple[Term, ...]

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each sample."""
        total = np.full(len(samples), self.intercept)
        for term in self.terms:
            total += term.table.ravel()[term.cells(samples)]
        return total


def fit_additive_model(
    samples: np.ndarray,
    labels: np.ndarray,
    max_interactions: int = 8,
    max_rounds: int = 300,
) -> AdditiveModel:
    """Fit a model to pre-shuffled samples, holding out every sixth one for early stopping."""
    model = AdditiveModel(
        float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))), ()
    )
    if len(set(labels)) < 2:
        return model
    main_effects = [
        _empty_term((f,), (_edges(column, _BINS),))
        for f, column in enumerate(samples.T)
    ]
    model = _boost(model, main_effects, samples, labels, max_rounds)
    interactions = _rank_feature_pairs(model, samples, labels)[:max_interactions]
    return _boost(model, interactions, samples, labels, max_rounds)


def _edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute bin edges at the quantiles and widest gaps, midway between observed values."""
    uniques = np.unique(column)
    quantiles = np.quantile(column, np.arange(1, num_bins) / num_bins, method="lower")
    widest_gaps = np.argsort(np.diff(uniques), kind="stable")[-num_bins // 8 :]
    lower_indices = np.union1d(np.searchsorted(uniques, quantiles), widest_gaps)
    lower_indices = lower_indices[lower_indices < len(uniques) - 1]
    return (uniques[lower_indices] + uniques[lower_indices + 1]) / 2


def _empty_term(features: tuple[int, ...], edges: tuple[np.ndarray, ...]) -> Term:
    return Term(features, edges, np.zeros([len(bin_edges) + 1 for bin_edges in edges]))


def _boost(
    model: AdditiveModel,
    terms: list[Term],
    samples: np.ndarray,
    labels: np.ndarray,
    max_rounds: int,
) -> AdditiveModel:
    """Fit ``terms`` in place, one tree per term per round, and return the extended model."""
    is_validation = np.arange(1, len(labels) + 1) % _VALIDATION_STRIDE == 0
    log_odds = model.log_odds(samples)
    cells_per_term = [term.cells(samples) for term in terms]
    losses = []
    for _ in range(max_rounds):
        for term, cells in zip(terms, cells_per_term):
            probs = sigmoid(log_odds)
            step, _ = _grow_tree(
                *_histograms(term, cells, labels, probs, ~is_validation)
            )
            term.table[...] += _LEARNING_RATE * step
            log_odds += _LEARNING_RATE * step.ravel()[cells]
        if is_validation.any():
            losses.append(
                (np.logaddexp(0, log_odds) - labels * log_odds)[is_validation].mean()
            )
        if (
            len(losses) > _PATIENCE
            and losses[-1 - _PATIENCE] - losses[-1] < _LEAST_PROGRESS
        ):
            break
    return AdditiveModel(model.intercept, (*model.terms, *terms))


def _rank_feature_pairs(
    model: AdditiveModel, samples: np.ndarray, labels: np.ndarray
) -> list[Term]:
    """Return an empty term per feature pair, ranked by the gain of one tree on the residuals."""
    probs = sigmoid(model.log_odds(samples))
    edges = [_edges(column, _PAIR_BINS) for column in samples.T]

    def compute_gain(term: Term) -> float:
        return _grow_tree(*_histograms(term, term.cells(samples), labels, probs, True))[
            1
        ]

    pairs = combinations(range(len(edges)), 2)
    terms = [_empty_term((i, j), (edges[i], edges[j])) for i, j in pairs]
    return sorted(terms, key=compute_gain, reverse=True)


def _histograms(
    term: Term,
    cells: np.ndarray,
    labels: np.ndarray,
    probs: np.ndarray,
    sample_mask: np.ndarray | bool,
) -> list[np.ndarray]:
    """Sum the negative gradients and the Hessians of the log loss in each cell of a term."""
    return [
        np.bincount(cells, weights * sample_mask, term.table.size).reshape(
            term.table.shape
        )
        for weights in (labels - probs, probs * (1 - probs))
    ]


def _grow_tree(gradients: np.ndarray, hessians: np.ndarray) -> tuple[np.ndarray, float]:
    """Grow a shallow tree greedily and return its Newton step per cell and its total gain."""
    leaves, total_gain = [tuple(slice(0, size) for size in gradients.shape)], 0.0
    while len(leaves) < _MAX_LEAVES:
        splits = [(*_best_split(gradients, hessians, leaf), leaf) for leaf in leaves]
        gain, children, leaf = max(splits, key=lambda split: split[0])
        if not children:
            break
        leaves.remove(leaf)
        leaves += children
        total_gain += gain
    step = np.zeros_like(gradients)
    for leaf in leaves:
        step[leaf] = gradients[leaf].sum() / (hessians[leaf].sum() + _RIDGE)
    return step, total_gain


def _best_split(
    gradients: np.ndarray, hessians: np.ndarray, leaf: Box
) -> tuple[float, list[Box]]:
    best_gain, children = 0.0, []
    for axis, bounds in enumerate(leaf):
        other_axes = tuple(other for other in range(len(leaf)) if other != axis)
        cum_grad = gradients[leaf].sum(other_axes).cumsum()
        cum_hess = hessians[leaf].sum(other_axes).cumsum()
        scores = cum_grad**2 / (cum_hess + _RIDGE) + (
            cum_grad[-1] - cum_grad
        ) ** 2 / (cum_hess[-1] - cum_hess + _RIDGE)
        if (gain := scores.max() - scores[-1]) > best_gain:
            split_index = bounds.start + int(scores.argmax()) + 1
            parts = slice(bounds.start, split_index), slice(split_index, bounds.stop)
            best_gain = gain
            children = [(*leaf[:axis], part, *leaf[axis + 1 :]) for part in parts]
    return best_gain, children
