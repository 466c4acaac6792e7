"""Two first-order character Markov models, trained and compared with built-in Spark functions."""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.columns import collection_literal, let

ALPHABET = string.ascii_letters + string.digits + "+/_-"
# State 0 represents any character outside the alphabet.
_NUM_STATES = len(ALPHABET) + 1
# Weight of the unigram prior, as a pseudocount of transitions per state.
_SMOOTHING = 20.0


def _encode_transitions(value: Column) -> Column:
    """Encode each character bigram as a single integer."""

    def encode_bigrams(states: Column) -> Column:
        next_states = F.filter(states, lambda _, i: i > 0)
        return F.transform(
            next_states, lambda state, i: F.get(states, i) * _NUM_STATES + state
        )

    return let(
        F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c)),
        encode_bigrams,
    )


def _log_probabilities(counts: Counter) -> list[float]:
    outgoing = Counter()
    incoming = Counter(range(_NUM_STATES))
    for transition, count in counts.items():
        outgoing[transition // _NUM_STATES] += count
        incoming[transition % _NUM_STATES] += count
    priors = [
        _SMOOTHING * incoming[state] / incoming.total() for state in range(_NUM_STATES)
    ]
    return [
        math.log(
            (counts[state * _NUM_STATES + next_state] + priors[next_state])
            / (outgoing[state] + _SMOOTHING)
        )
        for state in range(_NUM_STATES)
        for next_state in range(_NUM_STATES)
    ]


@dataclass(frozen=True)
class RandomnessModel:
    """Per-transition log-likelihood ratios of random strings versus ordinary identifiers."""

    log_ratios: list[float]

    @classmethod
    def train(cls, samples: DataFrame) -> RandomnessModel:
        """Fit the model on transition counts from ``(sample, is_random)`` rows, skipping nulls.

        Only the two count tables are collected to the driver. If either class has no samples,
        every ratio is 0.
        """
        counts = {True: Counter(), False: Counter()}
        labelled_df = samples.where(F.isnotnull("is_random"))
        transitions = labelled_df.select(
            "is_random", F.explode(_encode_transitions(F.col("sample")))
        )
        counts_df = transitions.groupBy(transitions.columns).count()
        for is_random, transition, count in counts_df.collect():
            counts[is_random][transition] = count
        if not all(counts.values()):
            return cls([0.0] * _NUM_STATES**2)
        random_log_probs = _log_probabilities(counts[True])
        ordinary_log_probs = _log_probabilities(counts[False])
        return cls(
            [round(a - b, 2) for a, b in zip(random_log_probs, ordinary_log_probs)]
        )

    def log_likelihood_ratio(self, value: Column) -> Column:
        """Score a string; positive means it is more likely random than an ordinary identifier."""
        ratios = collection_literal(self.log_ratios, "array<double>")
        return F.aggregate(
            _encode_transitions(value), F.lit(0.0), lambda acc, i: acc + ratios[i]
        )
