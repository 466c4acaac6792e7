"""A binary linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

Each position has named features, whose weights sum to the emission score for label 1, and an edge
type, which selects the transition matrix used between the previous label and the current one.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TRAINING_STEPS = 120
LEARNING_RATE = 0.25
PENALTY = 0.5


@dataclass
class LinearChainCRF:
    weights: dict[str, float]
    transitions: list[list[list[float]]]

    def decode(
        self, features: Iterable[Iterable[str]], edges: Iterable[int]
    ) -> list[bool]:
        """Return the most likely label sequence using Viterbi. Ties resolve to label 0."""
        score_0, score_1, backpointers = 0.0, -np.inf, []
        for names, edge in zip(features, edges):
            (t00, t01), (t10, t11) = self.transitions[edge]
            into_0 = (score_0 + t00, score_1 + t10)
            into_1 = (score_0 + t01, score_1 + t11)
            backpointers.append((into_0[1] > into_0[0], into_1[1] > into_1[0]))
            score_0 = max(into_0)
            score_1 = max(into_1) + sum(map(self.weights.get, names, repeat(0.0)))
        labels, label = [], score_1 > score_0
        for prev_labels in reversed(backpointers):
            labels.append(label)
            label = prev_labels[label]
        return labels[::-1]

    @classmethod
    def fit(cls, chains: pa.Array, num_edge_types: int) -> LinearChainCRF:
        """Fit to ``(features, edge, label)`` sequences using Adam with L2 regularisation.

        Each chain is assumed to start from an implicit label 0.
        """
        features, edges, labels = pc.list_flatten(chains).flatten()
        names = pc.list_flatten(features).dictionary_encode()
        positions = pc.list_parent_indices(features).to_numpy()
        feature_ids = names.indices.to_numpy()
        edges, labels = edges.to_numpy(), labels.cast(pa.int8()).to_numpy()
        lengths = pc.list_value_length(chains).to_numpy()
        starts = np.cumsum(lengths) - lengths
        step_indices = [
            starts[lengths > step] + step for step in range(lengths.max(initial=0))
        ]

        prev_labels = np.roll(labels, 1)
        prev_labels[starts[lengths > 0]] = 0
        observed = np.zeros((len(labels), 2, 2))
        observed[np.arange(len(labels)), prev_labels, labels] = 1

        params = np.zeros(len(names.dictionary) + num_edge_types * 4)
        weights = params[: len(names.dictionary)]
        transitions = params[len(weights) :].reshape(num_edge_types, 2, 2)
        moment1 = np.zeros_like(params)
        moment2 = np.zeros_like(params)
        for step in range(1, TRAINING_STEPS + 1):
            scores = transitions[edges]
            scores[:, :, 1] += np.bincount(
                positions, weights[feature_ids], len(labels)
            )[:, None]
            errors = pair_marginals(scores, step_indices) - observed
            weight_grad = np.bincount(
                feature_ids, errors[:, :, 1].sum(axis=1)[positions], len(weights)
            )
            edge_grads = [
                errors[edges == edge].sum(axis=0).ravel()
                for edge in range(num_edge_types)
            ]
            gradient = np.concatenate([weight_grad, *edge_grads]) + PENALTY * params
            moment1 = 0.8 * moment1 + 0.2 * gradient
            moment2 = 0.9 * moment2 + 0.1 * gradient**2
            params -= (
                LEARNING_RATE
                * (1 - step / TRAINING_STEPS)
                * moment1
                / (np.sqrt(moment2) + 1e-9)
            )
        return cls(
            dict(zip(names.dictionary.to_pylist(), weights.tolist())),
            transitions.tolist(),
        )


def pair_marginals(scores: np.ndarray, step_indices: list[np.ndarray]) -> np.ndarray:
    """Compute (previous label, current label) marginals per position using forward-backward.

    ``step_indices[t]`` indexes position t of every chain that has one, so each step is vectorised
    across chains.
    """
    forward, backward = np.zeros((2, len(scores), 2))
    forward[:, 1] = -np.inf
    for indices in step_indices[1:]:
        paths = forward[indices - 1, :, None] + scores[indices - 1]
        forward[indices] = np.logaddexp(paths[:, 0], paths[:, 1])
    for indices in reversed(step_indices[1:]):
        paths = scores[indices] + backward[indices, None, :]
        backward[indices - 1] = np.logaddexp(paths[:, :, 0], paths[:, :, 1])
    paths = (forward[:, :, None] + scores + backward[:, None, :]).reshape(-1, 4)
    likelihoods = np.exp(paths - paths.max(axis=1, keepdims=True))
    return (likelihoods / likelihoods.sum(axis=1, keepdims=True)).reshape(-1, 2, 2)
