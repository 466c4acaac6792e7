"""Score toxicity with a factorization machine over hashed terms.

In addition to a weight per term, the model has an interaction weight for every pair of terms: the
dot product of their latent vectors. It can therefore learn that an insult and a mention of a group
are toxic together though neither is alone, even for pairs that never co-occur in training.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.common.sampling import sample_labelled_texts, limit_to_budget
from orderloom.llm.common.text import find_runs, iter_text_blocks, sanitize_text
from orderloom.llm.common.workers import prevent_reevaluation, share, ship_library
from orderloom.llm.learning.factorization import FactorizationMachine
from orderloom.llm.learning.interactions import PairSearch
from orderloom.sources.scratch import materialize

STEM_LENGTHS = (4, 5, 6)
# Critical value of the likelihood-ratio test at p = 0.001.
CHI2_CRITICAL_VALUE = 10.83
# Terms in at least this number and this fraction of rows bypass the significance test.
COMMON_ROWS, COMMON_SHARE = 50, 0.05


def _hash_terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and hashes of all lowercased words and their stems, block by block."""
    for block in iter_text_blocks(texts):
        block = block.folded()
        starts, ends = find_runs(block.points != ord(" "))
        word_rows = block.row_at(starts)
        # Include the trailing space so a whole word hashes differently from an identical stem.
        rows = [word_rows]
        terms = [block.hashes(starts, ends + 1)]
        for length in STEM_LENGTHS:
            long_enough = ends - starts >= length
            rows.append(word_rows[long_enough])
            terms.append(
                block.hashes(starts[long_enough], starts[long_enough] + length)
            )
        yield np.concatenate(rows), np.concatenate(terms)


def _distinct_terms(texts: pa.Array) -> pa.Array:
    terms_by_row = [np.empty(0, np.int64)] * len(texts)
    for rows, terms in _hash_terms(texts):
        order = np.argsort(rows, kind="stable")
        unique_rows, row_starts = np.unique(rows[order], return_index=True)
        for row, row_terms in zip(unique_rows, np.split(terms[order], row_starts[1:])):
            terms_by_row[row] = np.union1d(terms_by_row[row], row_terms)
    return pa.array(terms_by_row, pa.list_(pa.int64()))


@dataclass
class ToxicityModel:
    terms: pd.Index
    machine: FactorizationMachine

    def scores(self, texts: pa.Array) -> np.ndarray:
        flat_indices = [np.empty(0, np.int64)]
        for rows, terms in _hash_terms(texts):
            features = self.terms.get_indexer(terms)
            flat_indices.append(
                np.unique((features * len(texts) + rows)[features >= 0])
            )
        features, rows = np.divmod(np.unique(np.concatenate(flat_indices)), len(texts))
        return self.machine.probabilities(rows, features, len(texts))


def _log_likelihood(positives: Column, total: Column) -> Column:
    return sum(
        F.when(n > 0, n * F.log(n / total)).otherwise(0)
        for n in (positives, total - positives)
    )


def _collect_term_index(counts: DataFrame) -> pd.Index:
    return pd.Index(np.sort(counts.select("term").toArrow()["term"].to_numpy()))


def _collect_sparse_features(
    sample: DataFrame, terms: pd.Index, max_cells: int
) -> tuple[np.ndarray, ...]:
    """Collect feature counts, feature indices and labels for the rows that fit in ``max_cells``."""
    broadcast_terms = share(sample.sparkSession, terms)

    @F.arrow_udf("array<int>")
    def index_terms(term_lists: pa.Array) -> pa.Array:
        indices_by_row = (
            broadcast_terms.value.get_indexer(row.values.to_numpy())
            for row in term_lists
        )
        return pa.array(
            [indices[indices >= 0] for indices in indices_by_row], pa.list_(pa.int32())
        )

    indexed = materialize(
        sample.select(index_terms("terms").alias("features"), "label")
    )
    rows = limit_to_budget(indexed, F.size("features"), max_cells).toArrow()
    return (
        pc.list_value_length(rows["features"]).to_numpy(),
        pc.list_flatten(rows["features"]).to_numpy(),
        rows["label"].to_numpy(),
    )


def _select_interaction_terms(
    sample: DataFrame,
    terms: pd.Index,
    selected_terms: pd.Index,
    threshold: float,
    max_cells: int,
) -> pd.Index:
    """Return the terms outside ``selected_terms`` that have a significant pairwise interaction."""
    spark = sample.sparkSession
    candidate_indices = np.flatnonzero(~terms.isin(selected_terms))
    if not len(candidate_indices):
        return terms[:0]
    sizes, features, labels = _collect_sparse_features(sample, terms, max_cells)
    features = features.astype(np.min_scalar_type(len(terms)))
    broadcast_search = share(
        spark, (PairSearch(sizes, features, labels, len(terms)), candidate_indices)
    )

    @F.arrow_udf("boolean")
    def has_interaction(ids: pa.Array) -> pa.Array:
        search, indices = broadcast_search.value
        is_significant = [
            search.has_partner(index, threshold) for index in indices[ids.to_numpy()]
        ]
        return pa.array(is_significant, pa.bool_())

    interacting = (
        spark.range(len(candidate_indices)).where(has_interaction("id")).toArrow()
    )
    return terms[candidate_indices[interacting["id"].to_numpy()]]


def _select_informative_terms(sample: DataFrame, max_cells: int) -> pd.Index:
    """Select terms that are frequent or significantly predict the label, alone or in a pair."""
    n_rows, n_positive = sample.agg(F.count("*"), F.zeroifnull(F.sum("label"))).first()
    counts = materialize(
        sample.select(F.explode("terms").alias("term"), "label")
        .groupBy("term")
        .agg(F.sum("label").alias("hits"), F.count("*").alias("rows"))
    )
    positives, doc_freq = F.col("hits"), F.col("rows")
    split_loglik = _log_likelihood(positives, doc_freq) + _log_likelihood(
        n_positive - positives, n_rows - doc_freq
    )
    gain = split_loglik - _log_likelihood(F.lit(n_positive), F.lit(n_rows))
    is_common = doc_freq >= max(COMMON_ROWS, COMMON_SHARE * n_rows)
    selected_terms = _collect_term_index(
        counts.where((2 * gain >= CHI2_CRITICAL_VALUE) | is_common)
    )
    # Each term is tested against every other, so raise the threshold for multiple comparisons.
    threshold = CHI2_CRITICAL_VALUE + 2 * math.log(max(counts.count(), 1))
    # Prune by upper bound: at best, a second term separates a term's rows perfectly by label.
    candidates = _collect_term_index(
        counts.where(-2 * _log_likelihood(positives, doc_freq) >= threshold)
    )
    return selected_terms.union(
        _select_interaction_terms(
            sample, candidates, selected_terms, threshold, max_cells
        )
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "toxic",
    max_rows: int = 20_000,
    max_cells: int = 10_000_000,
    rank: int = 8,
    id_column: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Train on the full text of a sample of at most ``max_rows`` labelled documents.

    Spark hashes the terms and tests each against the label, alone and paired with every other.
    The factorization machine is then fitted on the selected terms. The interaction test and the
    fit each use as many documents as fit in ``max_cells`` non-zero document-term entries.

    Labels other than 0 and 1, and labels with no matching document, are ignored. Duplicate ids
    count once. With a single class, the model predicts that class; with no labels, it scores 0.5.
    """
    spark = docs.sparkSession
    ship_library(spark)
    examples = sample_labelled_texts(docs, labels, label, max_rows, id_column, text)
    term_hashes = F.arrow_udf(_distinct_terms, "array<long>")("text")
    sample = materialize(examples.select(term_hashes.alias("terms"), "label"))
    terms = _select_informative_terms(sample, max_cells)
    model = FactorizationMachine.fit(
        *_collect_sparse_features(sample, terms, max_cells), rank
    )
    is_nonzero = (model.weights != 0) | model.factors.any(axis=1)
    pruned = FactorizationMachine(
        model.bias, model.weights[is_nonzero], model.factors[is_nonzero]
    )
    return ToxicityModel(terms[is_nonzero], pruned)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that the document is toxic, without a shuffle.

    Each distinct term counts once, regardless of its position or the text's length. Null or empty
    text is scored as having no known terms. Duplicate rows are each scored.
    """
    broadcast_model = share(docs.sparkSession, model)

    @F.arrow_udf("double")
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.scores(texts))

    return docs.withColumn(
        "score", prevent_reevaluation(predict_toxicity)(sanitize_text(text))
    )
