"""Detect pairwise interactions between binary features that are predictive of a label."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np


def _log_likelihood(positives: np.ndarray, total: np.ndarray) -> np.ndarray:
    return sum(
        n * np.log(np.maximum(n, 1) / np.maximum(total, 1))
        for n in (positives, total - positives)
    )


def _likelihood_ratio_statistic(subset: np.ndarray, overall: np.ndarray) -> np.ndarray:
    """Return the G statistic comparing a subset's ``(positives, total)`` with the remaining rows."""
    return 2 * (
        _log_likelihood(*subset)
        + _log_likelihood(*(overall - subset))
        - _log_likelihood(*overall)
    )


@dataclass
class PairSearch:
    """Interaction search over labelled rows; row ``i`` has the next ``sizes[i]`` ``features``."""

    sizes: np.ndarray
    features: np.ndarray
    labels: np.ndarray
    feature_count: int

    @cached_property
    def _features_by_row(self) -> list[np.ndarray]:
        return np.split(self.features, np.cumsum(self.sizes))

    @cached_property
    def _totals(self) -> np.ndarray:
        return self._counts(np.arange(len(self.labels)))

    @cached_property
    def _rows_by_feature(self) -> list[np.ndarray]:
        rows = np.repeat(np.arange(len(self.labels), dtype=np.int32), self.sizes)
        return np.split(
            rows[np.argsort(self.features, kind="stable")], np.cumsum(self._totals[1])
        )

    def _counts(self, rows: np.ndarray) -> np.ndarray:
        """Return the positive and total row counts for each feature within ``rows``."""

        def count_features(row_ids: np.ndarray) -> np.ndarray:
            row_features = [
                self.features[:0],
                *(self._features_by_row[i] for i in row_ids.tolist()),
            ]
            return np.bincount(
                np.concatenate(row_features), minlength=self.feature_count
            )

        return np.array(
            [count_features(rows[self.labels[rows] == 1]), count_features(rows)]
        )

    def has_partner(self, feature: int, threshold: float) -> bool:
        """Check if a pair with ``feature`` has a statistic >= ``threshold`` against both members."""
        pair_counts = self._counts(self._rows_by_feature[feature])
        feature_counts = self._totals[:, [feature]]
        (pair_positives, pair_totals), (positives, total) = (
            pair_counts,
            feature_counts.astype(float),
        )
        # Prefilter without logarithms: the statistic is at most twice Pearson's chi-squared.
        cutoff = (
            pair_totals
            * (total - pair_totals)
            * (threshold * positives * (total - positives))
        )
        candidates = np.flatnonzero(
            2 * total * (pair_positives * total - pair_totals * positives) ** 2 > cutoff
        )
        stats = [
            _likelihood_ratio_statistic(pair_counts[:, candidates], counts)
            for counts in (feature_counts, self._totals[:, candidates])
        ]
        return bool((np.minimum(*stats) >= threshold).any())
