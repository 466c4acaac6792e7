"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

Each term is a lookup table over the bins of one or two features. Cyclic boosting fits a shallow
tree to one term's bins at a time and adds the leaf values to that term's table.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, product

import numpy as np

from orderloom.llm.learning.numeric import prior_log_odds, sigmoid

SINGLE_BINS, PAIR_BINS = 128, 16
SINGLE_DEPTH, PAIR_DEPTH = 2, 1
LEARNING_RATE = 0.05
LEAF_PENALTY = 1.0


@dataclass
class Term:
    """A lookup table of log-odds, with one axis per feature, indexed by bin."""

    features: tuple[int, ...]
    edges: list[np.ndarray]
    table: np.ndarray

    @classmethod
    def blank(cls, features: tuple[int, ...], all_edges: list[np.ndarray]) -> Term:
        edges = [all_edges[feature] for feature in features]
        return cls(features, edges, np.zeros([len(axis) + 1 for axis in edges]))

    def cells(self, values: np.ndarray) -> np.ndarray:
        bins = [
            np.searchsorted(edges, values[:, f])
            for f, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)

    def sums(
        self, cells: np.ndarray, labels: np.ndarray, predicted: np.ndarray
    ) -> np.ndarray:
        """Sum the residuals and log-loss Hessians per table cell."""
        row_stats = (labels - predicted, predicted * (1 - predicted))
        cell_sums = [np.bincount(cells, stat, self.table.size) for stat in row_stats]
        return np.reshape(cell_sums, (2, *self.table.shape))


@dataclass
class AdditiveModel:
    intercept: float
    terms: list[Term]

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        log_odds = np.full(len(values), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(values)]
        return sigmoid(log_odds)

    @classmethod
    def fit(
        cls, values: np.ndarray, labels: np.ndarray, pairs: int, cycles: int
    ) -> AdditiveModel:
        """Fit a main effect per feature, then the top ``pairs`` interactions by residual gain."""
        intercept = prior_log_odds(labels)
        if not len(labels):
            return cls(intercept, [])
        log_odds = np.full(len(labels), intercept)
        features = range(values.shape[1])
        main_edges, pair_edges = (
            [_quantile_bin_edges(v, bins) for v in values.T]
            for bins in (SINGLE_BINS, PAIR_BINS)
        )

        main_effects = [Term.blank((feature,), main_edges) for feature in features]
        log_odds = _boost(main_effects, values, labels, log_odds, cycles)
        predicted = sigmoid(log_odds)
        ranked_interactions = sorted(
            (Term.blank(pair, pair_edges) for pair in combinations(features, 2)),
            key=lambda term: -_find_best_split(
                term.sums(term.cells(values), labels, predicted)
            )[0],
        )
        _boost(ranked_interactions[:pairs], values, labels, log_odds, cycles)
        return cls(intercept, main_effects + ranked_interactions[:pairs])


def _quantile_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return roughly equal-frequency bin edges, each midway between two observed values."""
    distinct = np.unique(values)
    quantiles = np.quantile(
        values, np.linspace(0, 1, num_bins + 1)[1:-1], method="lower"
    )
    indices = np.searchsorted(distinct, quantiles)
    # Add a lower edge for any value that spans several quantiles, so it gets a dedicated bin.
    indices = np.union1d(indices, indices[1:][np.diff(indices) == 0] - 1)
    indices = indices[(indices >= 0) & (indices < len(distinct) - 1)]
    return (distinct[indices] + distinct[indices + 1]) / 2


def _boost(
    terms: list[Term],
    values: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    cycles: int,
) -> np.ndarray:
    term_cells = [(term, term.cells(values)) for term in terms]
    for term, cells in term_cells * cycles:
        depth = SINGLE_DEPTH if len(term.features) == 1 else PAIR_DEPTH
        update = LEARNING_RATE * _fit_tree(
            term.sums(cells, labels, sigmoid(log_odds)), depth
        )
        term.table += update
        log_odds = log_odds + update.ravel()[cells]
    return log_odds


def _find_best_split(sums: np.ndarray) -> tuple[float, tuple[int, ...]]:
    """Return the gain and cut indices of the best split with one cut per axis."""
    if min(sums.shape[1:]) < 2:
        return 0.0, ()
    parts = [sums]
    for axis in range(1, sums.ndim):
        left_sums = [np.delete(part.cumsum(axis), -1, axis) for part in parts]
        parts = left_sums + [
            part.sum(axis, keepdims=True) - left for part, left in zip(parts, left_sums)
        ]
    split_scores = sum(
        residual**2 / (hessian + LEAF_PENALTY) for residual, hessian in parts
    )
    best_split = np.unravel_index(split_scores.argmax(), split_scores.shape)
    parent_score = sums[0].sum() ** 2 / (sums[1].sum() + LEAF_PENALTY)
    return split_scores[best_split] - parent_score, tuple(i + 1 for i in best_split)


def _fit_tree(sums: np.ndarray, depth: int) -> np.ndarray:
    """Fit a tree and return the leaf value (Newton step) for each cell."""
    leaves = np.full(sums.shape[1:], sums[0].sum() / (sums[1].sum() + LEAF_PENALTY))
    gain, cuts = _find_best_split(sums) if depth else (0.0, ())
    if gain > 0:
        for region in product(*((slice(cut), slice(cut, None)) for cut in cuts)):
            leaves[region] = _fit_tree(sums[:, *region], depth - 1)
    return leaves
