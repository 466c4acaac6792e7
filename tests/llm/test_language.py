import random
from collections import Counter

import numpy as np
import pytest

from orderloom.llm.language import identify_languages, train_language_model
from orderloom.llm.queries import language_predictions, read_table
from tests.comparing import explain_plan
from tests.llm.helpers import generate_text, words

LABELLED_SCHEMA = "lang string, text string"
# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ba de ki lo mu na".split(),
    "bb": "ba de kü ló mo ne".split(),
    "cc": "да ки ло му".split(),
}


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(1)
    languages = ["bb"] * 6 + ["aa"] * 4 + ["cc"]
    return [(lang, " ".join(words(rng, 12, SYLLABLES[lang]))) for lang in languages]


@pytest.fixture(scope="module")
def model(frame, examples):
    ignored_rows = [(None, "ba de"), ("dd", None), ("dd", ""), examples[0]]
    return train_language_model(frame(examples + ignored_rows, LABELLED_SCHEMA))


def features(word: str, order: int) -> list[str]:
    padded = f" {word} " if order > 1 else word
    return (
        [padded[i : i + order] for i in range(len(padded) - order + 1)]
        if order
        else [word]
    )


def reference_scores(examples, word: str) -> np.ndarray:
    for order in (0, 5, 4, 3, 2, 1):
        counts = {lang: Counter() for lang in SYLLABLES}
        for lang, text in examples:
            counts[lang].update(
                f for token in text.split() for f in features(token, order)
            )
        floor = 0.1 / max(counter.total() for counter in counts.values())
        if known_features := [
            f
            for f in features(word, order)
            if any(f in counter for counter in counts.values())
        ]:
            freqs = [
                [counter[f] / counter.total() or floor for f in known_features]
                for counter in counts.values()
            ]
            return np.log(freqs).mean(axis=1)
    return np.zeros(len(SYLLABLES))


def test_scores_match_reference_backoff_model(frame, examples, model):
    rng = random.Random(2)
    syllables = [*SYLLABLES["aa"], *SYLLABLES["bb"], "x", "k", "ü"]
    texts = [" ".join(words(rng, 2, syllables)) for _ in range(200)]
    for row in identify_languages(frame(enumerate(texts)), model).collect():
        scores = np.exp(
            np.mean(
                [reference_scores(examples, word) for word in row.text.split()], axis=0
            )
        )
        pred_score = scores[list(SYLLABLES).index(row.lang_pred)]
        assert [row.score, pred_score] == pytest.approx(
            [scores.max() / scores.sum(), scores.max()], rel=1e-4
        )


def test_handles_edge_case_rows(frame, model):
    rng = random.Random(3)
    mostly_aa = generate_text(rng, 60_000, SYLLABLES["bb"]) + generate_text(
        rng, 120_000, SYLLABLES["aa"]
    )
    texts = [None, "", "12 ?! ́", "中文", "ДАКИ!", "ДАКИ!", mostly_aa, "ki" * 400_000]
    docs_df = frame(
        [(text, "own", 1) for text in texts], "text string, found string, score int"
    )
    actual = identify_languages(docs_df, model).collect()
    assert [row.lang_pred for row in actual] == [
        "und",
        "und",
        "und",
        "bb",
        "cc",
        "cc",
        "aa",
        "aa",
    ]
    assert [row.score for row in actual[:4]] == [0, 0, 0, pytest.approx(1 / 3)]
    assert {row.found for row in actual} == {"own"}


def test_small_training_sample_includes_rarest_language(frame):
    rng = random.Random(4)
    rows = [
        (lang, generate_text(rng, 30, SYLLABLES[lang]))
        for lang in ["aa"] * 2000 + ["cc"]
    ]
    model = train_language_model(frame(rows, LABELLED_SCHEMA), max_rows=4)
    assert len(model.frequencies[0].keys) <= 3 * 30
    assert identify_languages(frame([(1, "кило")]), model).first().lang_pred == "cc"


def test_handles_empty_input(frame):
    untrained_model = train_language_model(frame([], LABELLED_SCHEMA))
    assert identify_languages(frame([(1, "words")]), untrained_model).first()[2:] == (
        "und",
        0,
    )
    assert identify_languages(frame([]), untrained_model).count() == 0


def test_held_out_accuracy_on_the_corpus(spark, corpus):
    predictions_df = language_predictions(spark, corpus)
    assert "Exchange" not in explain_plan(predictions_df)
    held_out_df = predictions_df.where("held_out").join(
        read_table(spark, corpus, "documents"), "doc_id"
    )
    assert np.mean([row.lang_pred == row.lang for row in held_out_df.collect()]) > 0.98
