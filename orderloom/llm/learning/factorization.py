"""A second-order factorization machine over sparse binary features (Rendle, 2010).

Latent factors alternate in sign (Blondel, Fujino and Ueda, 2015). With only positive signs, a
positive interaction between two feature groups would force positive interactions within each group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd

from orderloom.llm.learning.numeric import expand_ranges, prior_log_odds, sigmoid

BATCH_ROWS = 128
EPOCHS = 8
MIN_STEPS = 800
WEIGHT_LEARNING_RATE = 1.0
FACTOR_LEARNING_RATE = 0.2
FACTOR_INIT_SCALE = 0.02
MIN_FEATURE_SCALE = 0.01
# Lasso on each feature's weight and group lasso on its factors, relative to the summed log loss.
# These keep most features at zero, so long texts do not accumulate noise from their many pairs.
WEIGHT_PENALTY = 0.01
FACTOR_PENALTY = 0.03


@dataclass
class FactorizationMachine:
    """Log-odds model: ``bias + sum of w[i] + sum over pairs of <v[i], v[j]>`` on active features."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(
        self, rows: np.ndarray, features: np.ndarray, row_count: int
    ) -> np.ndarray:
        """Predict row probabilities from distinct ``(row, feature)`` entries in linear time."""
        log_odds = self.bias + np.bincount(rows, self.weights[features], row_count)
        for sign, factor in zip(
            _alternating_signs(self.factors.shape[1]), self.factors.T
        ):
            v = factor[features]
            pairs = np.bincount(rows, v, row_count) ** 2 - np.bincount(
                rows, v**2, row_count
            )
            log_odds += sign * pairs / 2
        return sigmoid(log_odds)

    @classmethod
    def fit(
        cls, sizes: np.ndarray, features: np.ndarray, labels: np.ndarray, rank: int
    ) -> FactorizationMachine:
        """Fit with proximal AdaGrad. ``features`` is flat, with ``sizes[i]`` entries for row ``i``.

        Factor training starts after a third of the steps, so the factors learn what the linear
        weights cannot explain.
        """
        rng = np.random.default_rng(0)
        signs = _alternating_signs(rank)
        frequency = np.bincount(features)[:, None]
        starts = np.cumsum(sizes) - sizes
        scales = _compute_feature_scales(
            features, np.repeat(labels == 1, sizes), labels
        )[:, None]
        bias = _AdagradParameters(
            np.full((1, 1), prior_log_odds(labels)), WEIGHT_LEARNING_RATE
        )
        weights = _AdagradParameters(
            np.zeros((len(frequency), 1)), WEIGHT_LEARNING_RATE
        )
        factors = _AdagradParameters(
            rng.normal(0, FACTOR_INIT_SCALE, (len(frequency), rank)),
            FACTOR_LEARNING_RATE,
        )

        batches = list(_iter_minibatches(len(labels), rng))
        for step, batch in enumerate(batches):
            rows, offsets = expand_ranges(starts[batch], sizes[batch])
            columns, active_ids = pd.factorize(features[offsets])
            x = np.zeros((len(batch), len(active_ids)))
            x[rows, columns] = 1
            train_factors = 3 * step >= len(batches)
            v = factors.values[active_ids] * train_factors
            linear_coefs = (weights.values[active_ids] * scales[active_ids])[
                :, 0
            ] - v**2 @ signs / 2
            factor_sums = x @ v
            predicted = sigmoid(
                bias.values[0] + x @ linear_coefs + factor_sums**2 @ signs / 2
            )
            error = (predicted - labels[batch])[:, None]

            gradient = x.T @ error
            batch_fraction = x.sum(axis=0)[:, None] / frequency[active_ids]
            bias.step([0], error.sum(keepdims=True), 0.0)
            weights.step(
                active_ids,
                gradient * scales[active_ids],
                WEIGHT_PENALTY * batch_fraction,
            )
            if train_factors and rank:
                penalty = (
                    FACTOR_PENALTY * np.sqrt(frequency[active_ids]) * batch_fraction
                )
                factors.step(
                    active_ids,
                    (x.T @ (error * factor_sums) - gradient * v) * signs,
                    penalty,
                )
        return cls(bias.values.item(), (weights.values * scales)[:, 0], factors.values)


class _AdagradParameters:
    def __init__(self, values: np.ndarray, learning_rate: float):
        self.values, self._rate = values, learning_rate
        self._squares = np.ones((len(values), 1))

    def step(
        self, indices: np.ndarray, gradient: np.ndarray, penalty: np.ndarray
    ) -> None:
        self._squares[indices] += (gradient**2).sum(axis=1, keepdims=True)
        step_size = self._rate / np.sqrt(self._squares[indices])
        updated = self.values[indices] - step_size * gradient
        norm = np.linalg.norm(updated, axis=1, keepdims=True) + 1e-12
        self.values[indices] = updated * np.maximum(0, 1 - step_size * penalty / norm)


def _alternating_signs(rank: int) -> np.ndarray:
    return (-1.0) ** np.arange(rank)


def _compute_feature_scales(
    features: np.ndarray, in_positive_row: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Compute each feature's weight scale from its log-count ratio (Wang and Manning, 2012).

    Scaling makes discriminative features train faster and penalises them less than weak ones.
    """
    base_rate = sigmoid(prior_log_odds(labels))
    counts = np.bincount(features)
    positives = np.bincount(features[in_positive_row], minlength=len(counts))
    ratio = (positives / base_rate + 1) / ((counts - positives) / (1 - base_rate) + 1)
    return (np.abs(np.log(ratio)) / 4) ** 3 + MIN_FEATURE_SCALE


def _iter_minibatches(row_count: int, rng: np.random.Generator) -> Iterator[np.ndarray]:
    batches_per_epoch = -(-row_count // BATCH_ROWS)
    for _ in range(max(EPOCHS, MIN_STEPS // batches_per_epoch) if row_count else 0):
        yield from np.array_split(rng.permutation(row_count), batches_per_epoch)
