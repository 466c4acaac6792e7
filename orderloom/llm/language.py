"""Word-based language identification with character n-gram backoff (Jauhiainen, 2016).

A word seen in any language is scored by its log frequency in each language. An out-of-vocabulary
word is scored by the mean over its longest known n-grams: 5-grams if any are known, otherwise
4-grams, and so on. Each text is assigned the language with the highest mean word score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.columns import collection_literal
from orderloom.llm.common.rows import unwrap_rows, wrap_rows
from orderloom.llm.common.sampling import (
    uniform_hash,
    sampling_fraction,
    limit_to_budget,
)
from orderloom.llm.common.text import (
    CharClass,
    TextBlock,
    find_runs,
    iter_text_blocks,
    sanitize_text,
)
from orderloom.llm.common.workers import prevent_reevaluation, share, ship_library
from orderloom.llm.learning.numeric import expand_ranges

UNDETERMINED = "und"
WHOLE_WORD = 0
BACKOFF_ORDERS = (WHOLE_WORD, 5, 4, 3, 2, 1)
# Pseudocount for features unseen in a language, relative to the largest language's sample.
UNSEEN_COUNT = 0.1


def _extract_features(
    block: TextBlock, starts: np.ndarray, ends: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's word index and hash. Words are space-padded for orders above 1."""
    if order == WHOLE_WORD:
        return np.arange(len(starts)), block.hashes(starts, ends)
    padding = int(order > 1)
    counts = np.maximum(ends - starts + 2 * padding - order + 1, 0)
    word_indices, ngram_starts = expand_ranges(starts - padding, counts)
    return word_indices, block.hashes(ngram_starts, ngram_starts + order)


@dataclass
class _FrequencyTable:
    """Per-language log frequencies for features of one order, relative to the unseen baseline."""

    keys: pd.Index
    firsts: np.ndarray
    sizes: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    @classmethod
    def of(cls, counts: pd.DataFrame) -> _FrequencyTable:
        counts = counts.sort_values(["key", "language"])
        totals = counts.groupby("language")["count"].transform("sum")
        log_ratios = np.log(counts["count"] / totals * totals.max() / UNSEEN_COUNT)
        keys, offsets, sizes = np.unique(
            counts["key"], return_index=True, return_counts=True
        )
        int32_arrays = (
            array.astype(np.int32)
            for array in (offsets, sizes, counts["language"].to_numpy())
        )
        return cls(pd.Index(keys), *int32_arrays, log_ratios.to_numpy(np.float32))


@dataclass
class LanguageModel:
    """Language classifier. ``languages`` is sorted by descending document count to break ties."""

    languages: list[str]
    frequencies: dict[int, _FrequencyTable]

    @classmethod
    def of(cls, names: list[str], counts: pd.DataFrame) -> LanguageModel:
        """Build a model from the ``count`` per ``order``, ``key`` and ``language``.

        ``language`` is an index into ``names``.
        """
        language_ids, dense_ids = np.unique(counts["language"], return_inverse=True)
        counts = counts.assign(language=dense_ids)
        tables = {
            order: _FrequencyTable.of(counts[counts["order"] == order])
            for order in BACKOFF_ORDERS
        }
        return cls([names[language_id] for language_id in language_ids], tables)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's language and confidence (the softmax of its mean word scores)."""
        names = np.array(self.languages or [UNDETERMINED], object)
        scores = np.zeros((len(texts), len(names)))
        has_letter = np.zeros(len(texts), bool)
        word_counts = np.zeros(len(texts))
        for block in iter_text_blocks(texts) if self.languages else ():
            section_has_letter = np.logical_or.reduceat(
                block.kinds < CharClass.MARK, block.section_starts
            )
            has_letter[block.rows[section_has_letter]] = True
            block = block.folded()
            starts, ends = find_runs(block.points != ord(" "))
            np.add.at(scores, block.rows, self._section_scores(block, starts, ends))
            np.add.at(word_counts, block.row_at(starts), 1)
        scores /= np.maximum(word_counts, 1)[:, None]
        confidence = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        predicted = names[scores.argmax(axis=1)]
        return np.where(has_letter, predicted, UNDETERMINED), np.where(
            has_letter, confidence, 0.0
        )

    def _section_scores(
        self, block: TextBlock, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        scores = np.zeros(len(block.rows) * len(self.languages))
        for order in BACKOFF_ORDERS:
            table = self.frequencies[order]
            word_indices, keys = _extract_features(block, starts, ends, order)
            key_indices = table.keys.get_indexer(keys)
            word_indices = word_indices[key_indices >= 0]
            key_indices = key_indices[key_indices >= 0]
            n_known = np.bincount(word_indices, minlength=len(starts))
            feature_indices, entries = expand_ranges(
                table.firsts[key_indices], table.sizes[key_indices]
            )
            entry_words = word_indices[feature_indices]
            score_indices = (
                block.section_at(starts)[entry_words] * len(self.languages)
                + table.languages[entries]
            )
            scores += np.bincount(
                score_indices, table.gains[entries] / n_known[entry_words], len(scores)
            )
            starts = starts[n_known == 0]
            ends = ends[n_known == 0]
        return scores.reshape(len(block.rows), -1)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in iter_text_blocks(batch["text"]):
            block = block.folded()
            starts, ends = find_runs(block.points != ord(" "))
            languages = batch["language"].to_numpy()[block.row_at(starts)]
            for order in BACKOFF_ORDERS:
                word_indices, keys = _extract_features(block, starts, ends, order)
                features = pa.table({"language": languages[word_indices], "key": keys})
                counts = features.group_by(features.column_names, False).aggregate(
                    [([], "count_all")]
                )
                orders = pa.repeat(pa.scalar(order, pa.int32()), len(counts))
                yield from counts.append_column("order", orders).to_batches()


def train_language_model(
    docs: DataFrame,
    *,
    max_rows: int = 20_000,
    max_chars: int = 24_000_000,
    lang: str = "lang",
    text: str = "text",
) -> LanguageModel:
    """Train a model by counting words and n-grams in a stratified sample of labelled documents.

    Whole texts are sampled, up to ``max_rows`` rows and ``max_chars`` characters, which bounds
    the model size. Each language gets an equal share of both budgets, plus the text that crosses
    its limit, so rare languages are learnt as well as dominant ones. Duplicates count once, and
    rows with a null language or no words are ignored.
    """
    ship_library(docs.sparkSession)
    labelled = docs.select(
        F.col(lang).cast("string").alias("lang"), sanitize_text(text).alias("text")
    )
    labelled = labelled.where("lang IS NOT NULL")
    doc_counts = dict(labelled.groupBy("lang").count().limit(max_rows + 1).collect())
    if len(doc_counts) > max_rows:
        raise ValueError("max_rows must allow for one document of each language")
    languages = sorted(doc_counts, key=lambda name: (-doc_counts[name], name))
    row_budget, char_budget = (
        max(limit // max(len(languages), 1), 1) for limit in (max_rows, max_chars)
    )

    language_ids = collection_literal(
        {name: i for i, name in enumerate(languages)}, "map<string,int>"
    )
    fractions = collection_literal(
        [sampling_fraction(row_budget, doc_counts[name]) for name in languages],
        "array<double>",
    )
    indexed = labelled.select(language_ids[F.col("lang")].alias("language"), "text")
    sampled = indexed.where(
        uniform_hash("text") < fractions[F.col("language")]
    ).distinct()
    cost = F.greatest(F.length("text"), F.lit(char_budget / row_budget))
    counts = (
        limit_to_budget(sampled, cost, char_budget, "language")
        .repartition("text")
        .mapInArrow(
            _count_features, "language int, key long, count_all long, order int"
        )
        .groupBy("order", "language", "key")
        .agg(F.sum("count_all").alias("count"))
        .toArrow()
        .to_pandas()
    )
    return LanguageModel.of(languages, counts)


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, computed from the full text without a shuffle.

    The score is close to 1 for monolingual text and lower for mixed-language text. Texts that
    are null or contain no letters get ``und`` and 0, as do all texts if the model has no
    languages. Ties, such as for an unseen script, resolve to the language with the most
    documents. Duplicate rows are preserved.
    """
    broadcast_model = share(docs.sparkSession, model)

    @F.arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        names, scores = broadcast_model.value.predict(texts)
        columns = [pa.array(names, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    predictions = wrap_rows(
        docs, found=prevent_reevaluation(predict_language)(sanitize_text(text))
    )
    return unwrap_rows(predictions, lang_pred="found.lang_pred", score="found.score")
