"""Score document quality with an additive model over simple text features.

The features are language-agnostic and need no word lists. The model is a sum of small lookup
tables, so scoring costs a few lookups and each table shows a feature's contribution to the score.
"""

from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.common.rows import unwrap_rows, wrap_rows
from orderloom.llm.common.sampling import sample_labelled_texts
from orderloom.llm.common.text import (
    BLOCK_CHARS,
    CharClass,
    TextBlock,
    TextRuns,
    find_runs,
    iter_text_blocks,
    sanitize_text,
)
from orderloom.llm.common.workers import prevent_reevaluation, share, ship_library
from orderloom.llm.learning.additive import AdditiveModel

SHORT_WORD, LONG_WORD, PHRASE_WORDS = 3, 15, 4
# Each feature is a ratio of two counts: (numerator, denominator).
MEASURES = (
    ("words", "texts"),
    ("characters", "words"),
    ("words", "lines"),
    *(
        (cls.name.lower(), "characters")
        for cls in CharClass
        if cls is not CharClass.MARK
    ),
    ("doubled_characters", "characters"),
    ("short_words", "words"),
    ("long_words", "words"),
    ("letterless_words", "words"),
    ("doubled_words", "words"),
    ("repeated_words", "words"),
    ("repeated_phrases", "words"),
    ("repeated_lines", "lines"),
    ("finished_lines", "lines"),
)
_SECTION_SALT = 0x2545F4914F6CDD1D


def _find_repeats(block: TextBlock, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the start offsets of spans that duplicate an earlier span in the same section."""
    keys = block.hashes(starts, ends) + block.section_at(starts) * _SECTION_SALT
    return starts[pd.Index(keys).duplicated()]


def _section_counts(block: TextBlock) -> dict[str, np.ndarray]:
    classes, n_sections = block.kinds, len(block.rows)
    starts, ends = find_runs(classes < CharClass.SPACE)
    line_starts, line_ends = find_runs(classes != CharClass.NEWLINE)
    letter_cumsum = np.cumsum(classes <= CharClass.MARK, dtype=np.int32)
    phrase_starts = starts[: 1 - PHRASE_WORDS]
    phrase_ends = ends[PHRASE_WORDS - 1 :]
    same_section = block.section_at(phrase_starts) == block.section_at(phrase_ends)
    is_doubled = (np.diff(block.points) == 0) & (classes[1:] != CharClass.NEWLINE)
    offsets_by_name = {
        "words": starts,
        "lines": line_starts,
        "doubled_characters": np.flatnonzero(is_doubled),
        "short_words": starts[ends - starts <= SHORT_WORD],
        "long_words": starts[ends - starts >= LONG_WORD],
        "letterless_words": starts[
            letter_cumsum[ends - 1] == letter_cumsum[starts - 1]
        ],
        "doubled_words": starts[1:][
            (np.diff(block.hashes(starts, ends)) == 0)
            & (np.diff(block.section_at(starts)) == 0)
        ],
        "repeated_words": _find_repeats(block, starts, ends),
        "repeated_phrases": _find_repeats(
            block, phrase_starts[same_section], phrase_ends[same_section]
        ),
        "repeated_lines": _find_repeats(block, line_starts, line_ends),
        "finished_lines": line_starts[classes[line_ends - 1] == CharClass.STOP],
    }
    bounds = np.append(block.section_starts, len(classes))
    counts = {
        name: np.diff(np.searchsorted(offsets, bounds))
        for name, offsets in offsets_by_name.items()
    }
    base_bins = np.repeat(np.arange(n_sections) * len(CharClass), np.diff(bounds))
    by_class = np.bincount(
        base_bins + classes[1:], minlength=n_sections * len(CharClass)
    ).reshape(n_sections, -1)
    counts |= {cls.name.lower(): by_class[:, cls] for cls in CharClass}
    return counts | {"characters": np.diff(bounds)}


def _non_additive_counts(text: str) -> dict[str, int]:
    """Compute the counts that cannot be summed across a text's sections."""

    def count_duplicates(hashes: np.ndarray) -> int:
        return np.count_nonzero(np.diff(np.sort(hashes)) == 0)

    line_hashes = TextRuns.of(text, CharClass.NEWLINE).hashes()
    words = TextRuns.of(text, CharClass.SPACE)
    return {
        "lines": len(line_hashes),
        "doubled_words": np.count_nonzero(np.diff(words.hashes()) == 0),
        "repeated_words": count_duplicates(words.hashes()),
        "repeated_phrases": count_duplicates(words.hashes(PHRASE_WORDS)),
        "repeated_lines": count_duplicates(line_hashes),
    }


def measure(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``MEASURES`` per text. The end of a text counts as a line break."""
    counts = defaultdict(lambda: np.zeros(len(texts)))
    for block in iter_text_blocks(texts):
        for name, per_section in _section_counts(block).items():
            np.add.at(counts[name], block.rows, per_section)
    for row in np.flatnonzero(counts["characters"] > BLOCK_CHARS):
        for name, count in _non_additive_counts(texts[row].as_py()).items():
            counts[name][row] = count
    return np.column_stack(
        [counts[num] / np.maximum(counts[denom], 1) for num, denom in MEASURES]
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    max_rows: int = 20_000,
    pairs: int = 8,
    cycles: int = 60,
    id_column: str = "doc_id",
    text: str = "text",
) -> AdditiveModel:
    """Train on the full text of a sample of at most ``max_rows`` labelled documents.

    Features are computed on the executors, and the texts are never collected. The model's terms
    refer to features by index in ``MEASURES``; ``pairs`` is the number of pairwise interactions.

    Labels other than 0 and 1, and labels with no matching document, are ignored. Duplicate ids
    count once. With a single class, the model predicts that class; with no labels, it scores 0.5.
    """
    ship_library(docs.sparkSession)

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(measure(texts)), pa.list_(pa.float64()))

    examples = sample_labelled_texts(docs, labels, label, max_rows, id_column, text)
    sample = examples.select(
        extract_features("text").alias("measures"), "label"
    ).toArrow()
    features = pc.list_flatten(sample["measures"]).to_numpy().reshape(-1, len(MEASURES))
    targets = sample["label"].to_numpy()
    # Sort the rows so that floating-point sums, and therefore the model, are deterministic.
    order = np.lexsort([targets, *features.T])
    return AdditiveModel.fit(features[order], targets[order], pairs, cycles)


def score_quality(
    docs: DataFrame, model: AdditiveModel, *, text: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that the document is high quality, without a shuffle.

    Null or empty text is scored as having no words. Long texts are not truncated, and repetition
    is counted at any distance. Duplicate rows are each scored.
    """
    broadcast_model = share(docs.sparkSession, model)

    @F.arrow_udf("double")
    def predict_quality(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.probabilities(measure(texts)))

    return docs.withColumn(
        "score", prevent_reevaluation(predict_quality)(sanitize_text(text))
    )


def filter_quality_documents(
    docs: DataFrame, model: AdditiveModel, min_score: float, *, text: str = "text"
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with their columns unchanged."""
    scored = score_quality(wrap_rows(docs, text=text), model)
    return unwrap_rows(scored.where(F.col("score") >= min_score))
