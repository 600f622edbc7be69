"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

A sample's log-odds are a sum of table lookups: one table per feature (main effects) and one per
selected feature pair (interactions). The tables are fitted by cyclic gradient boosting of shallow
trees with a low learning rate, so that effects are distributed across correlated features.
"""

import itertools
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Added to each leaf's Hessian sum to shrink leaves with few samples towards zero.
_L2_REGULARISATION = 2.0


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for feature binning and boosting."""

    bins: int = 64
    pair_bins: int = 16
    pairs: int = 8
    cycles: int = 60
    learning_rate: float = 0.1
    tree_depth: int = 2


@dataclass(frozen=True)
class Term:
    """A log-odds lookup table with one axis per feature and bin boundaries given by ``edges``."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened table."""
        bins = [
            np.searchsorted(edges, samples[:, f])
            for f, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model consisting of an intercept and additive terms."""

    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each sample."""
        log_odds = np.full(len(samples), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(samples)]
        return _sigmoid(log_odds)


def fit(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals.

    Labels must be in [0, 1]. With no training samples, the model always predicts 0.5.
    """
    intercept = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    if not len(samples):
        return AdditiveModel(intercept, ())
    log_odds = np.full(len(samples), intercept)

    def boost(
        terms: list[Term], fit_tree: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> None:
        term_cells = [(term, term.cells(samples)) for term in terms]
        for term, cells in term_cells * config.cycles:
            step = config.learning_rate * fit_tree(
                *_histograms(term, cells, labels, log_odds)
            )
            term.table[...] += step
            log_odds[...] += step.ravel()[cells]

    def score_interaction(pair: Term) -> float:
        return _fit_quadrant_tree(
            *_histograms(pair, pair.cells(samples), labels, log_odds)
        )[0]

    main_effects = _init_terms(samples, 1, config.bins)
    boost(
        main_effects,
        lambda grad, hess: _fit_interval_tree(grad, hess, config.tree_depth),
    )
    candidates = _init_terms(samples, 2, config.pair_bins)
    interactions = sorted(candidates, key=score_interaction, reverse=True)[
        : config.pairs
    ]
    boost(interactions, lambda grad, hess: _fit_quadrant_tree(grad, hess)[1])
    return AdditiveModel(intercept, (*main_effects, *interactions))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _init_terms(samples: np.ndarray, order: int, max_bins: int) -> list[Term]:
    """Create a zero-initialised term for each combination of ``order`` non-constant features."""
    edges = [_bin_edges(values, max_bins) for values in samples.T]
    non_constant = [
        feature for feature, feature_edges in enumerate(edges) if len(feature_edges)
    ]
    return [
        Term(
            subset,
            tuple(edges[f] for f in subset),
            np.zeros([len(edges[f]) + 1 for f in subset]),
        )
        for subset in itertools.combinations(non_constant, order)
    ]


def _bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Compute bin edges as midpoints of adjacent values, at quantiles and in the widest gaps.

    Quantile binning alone would merge the tails of two well-separated clusters into one bin.
    """
    distinct = np.unique(values)
    widest_gap_idx = np.argsort(-np.diff(distinct), kind="stable")[: max_bins // 8]
    quantile_levels = np.linspace(0, 1, max_bins - len(widest_gap_idx) + 1)[1:-1]
    lower_idx = np.searchsorted(
        distinct, np.quantile(values, quantile_levels, method="lower")
    )
    lower_idx = np.union1d(lower_idx[lower_idx < len(distinct) - 1], widest_gap_idx)
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


def _histograms(
    term: Term, cells: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> list[np.ndarray]:
    """Sum the log-likelihood's gradient and negative Hessian in each cell of a term's table."""
    predicted = _sigmoid(log_odds)
    return [
        np.bincount(cells, weights, term.table.size).reshape(term.table.shape)
        for weights in (labels - predicted, predicted * (1 - predicted))
    ]


def _leaf_value(grad: np.ndarray, hess: np.ndarray) -> np.ndarray:
    return grad / (hess + _L2_REGULARISATION)


def _fit_interval_tree(grad: np.ndarray, hess: np.ndarray, depth: int) -> np.ndarray:
    """Fit a greedy tree on a single feature and return the leaf value for each bin."""
    if not depth or len(grad) == 1:
        return np.full(len(grad), _leaf_value(grad.sum(), hess.sum()))

    def sum_sides(histogram: np.ndarray) -> np.ndarray:
        left = np.cumsum(histogram)[:-1]
        return np.stack([left, histogram.sum() - left])

    split = (
        1
        + (sum_sides(grad) * _leaf_value(sum_sides(grad), sum_sides(hess)))
        .sum(axis=0)
        .argmax()
    )
    sides = (slice(split), slice(split, None))
    return np.concatenate(
        [_fit_interval_tree(grad[s], hess[s], depth - 1) for s in sides]
    )


def _fit_quadrant_tree(grad: np.ndarray, hess: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit the best tree with one split per axis and return its gain and per-cell leaf values."""

    def sum_quadrants(histogram: np.ndarray) -> np.ndarray:
        cumsum = histogram.cumsum(axis=0).cumsum(axis=1)
        corner = cumsum[:-1, :-1]
        top = cumsum[:-1, -1:]
        left = cumsum[-1:, :-1]
        return np.stack(
            [corner, top - corner, left - corner, cumsum[-1, -1] - top - left + corner]
        )

    leaf_values = _leaf_value(sum_quadrants(grad), sum_quadrants(hess))
    gains = (sum_quadrants(grad) * leaf_values).sum(axis=0)
    row_split, col_split = np.unravel_index(gains.argmax(), gains.shape)
    row, col = np.indices(grad.shape)
    return (
        gains.max(),
        leaf_values[2 * (row > row_split) + (col > col_split), row_split, col_split],
    )
