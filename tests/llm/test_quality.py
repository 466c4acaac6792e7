import random
import re

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm.common.text import BLOCK_CHARS
from orderloom.llm.learning.additive import AdditiveModel
from orderloom.llm.quality import (
    MEASURES,
    filter_quality_documents,
    measure,
    score_quality,
    train_quality_model,
)
from orderloom.llm.queries import quality_scores, read_table
from tests.comparing import explain_plan
from tests.llm.helpers import generate_text

LABELLED_SCHEMA = "doc_id long, text string, quality int"


def corrupt_text(text: str) -> str:
    """Simulate low-quality text by uppercasing it and inserting symbols."""
    return text.upper().replace(" ", " ## ")


@pytest.fixture(scope="module")
def model(frame):
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randint(10, 400)) for _ in range(200)]
    rows = [
        (n, text if n % 4 else corrupt_text(text), min(n % 4, 1))
        for n, text in enumerate(texts)
    ]
    docs_df = frame(
        [*rows, rows[0], (200, None, 0), (201, "unlabelled", None)], LABELLED_SCHEMA
    )
    return train_quality_model(docs_df, docs_df)


def test_metrics_match_hand_computed_values():
    text = "Go go go go go go\n42 €.\n42 €."
    single_metrics = measure(pa.array([text]))
    batch_metrics = measure(pa.array([text, "", text]))
    assert (batch_metrics[[0, 2]] == single_metrics).all()
    actual = {name: value for (name, _), value in zip(MEASURES, single_metrics[0])}
    expected = {
        "words": 10 / 3,
        "characters": 3,
        "capital": 1 / 30,
        "digit": 4 / 30,
        "symbol": 2 / 30,
        "letterless_words": 0.4,
        "doubled_words": 0.4,
        "repeated_words": 0.6,
        "repeated_phrases": 0.1,
        "repeated_lines": 1 / 3,
        "finished_lines": 2 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


@pytest.mark.parametrize("length", [BLOCK_CHARS + 1, 2 * BLOCK_CHARS, None])
def test_repetitions_are_counted_across_block_boundaries(length):
    rng = random.Random(5)
    passage = "".join(f"{generate_text(rng, 60)} é{n}\n" for n in range(1000))
    assert len(passage) > BLOCK_CHARS
    text = (passage * 10)[:length]
    words, lines = text.split(), text.splitlines()
    ngrams = re.findall(r"(?<!\S)(?=(\S+(?:\s+\S+){3}))", text)
    metrics = measure(pa.array([passage[:500], text, text]))
    assert (metrics[1] == metrics[2]).all()
    actual = dict(zip(MEASURES, metrics[1]))
    assert actual["repeated_words", "words"] == (len(words) - len(set(words))) / len(
        words
    )
    assert actual["repeated_phrases", "words"] == (
        len(ngrams) - len(set(ngrams))
    ) / len(words)
    assert actual["repeated_lines", "lines"] == (len(lines) - len(set(lines))) / len(
        lines
    )
    assert actual["words", "lines"] == len(words) / len(lines)


def test_pairwise_terms_learn_interactions_that_main_effects_miss():
    features = np.random.default_rng(2).uniform(-1, 1, (4000, 5))
    labels = (features[:, 1] * features[:, 3] > 0).astype(int)
    main_effects_model, pairwise_model = (
        AdditiveModel.fit(features[:3000], labels[:3000], n, 40) for n in (0, 1)
    )
    assert (
        np.mean(
            main_effects_model.probabilities(features[3000:]).round() == labels[3000:]
        )
        < 0.6
    )
    assert (
        np.mean(pairwise_model.probabilities(features[3000:]).round() == labels[3000:])
        > 0.95
    )
    assert pairwise_model.terms[-1].features == (1, 3)


def test_main_effect_fits_nonlinear_relationship():
    features = np.random.default_rng(3).uniform(-1, 1, (2000, 2))
    model = AdditiveModel.fit(features, (abs(features[:, 0]) < 0.5).astype(int), 0, 60)
    test_features = np.array([[-0.8, 0], [0, 0], [0.8, 0], [50, 0]])
    assert model.probabilities(test_features).round().tolist() == [0, 1, 0, 0]


def test_handles_edge_case_rows(frame, model):
    long_text = generate_text(random.Random(4), 150_000)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, corrupt_text(long_text)),
        *[(None, long_text[:300])] * 2,
    ]
    docs_df = frame(
        [(*row, "own") for row in rows], "doc_id long, text string, score string"
    )
    scores = [row.score for row in score_quality(docs_df, model).collect()]
    assert 0 <= scores[0] == scores[1] <= 1
    assert [score >= 0.3 for score in scores[2:]] == [True, False, True, True]

    filtered_df = filter_quality_documents(
        docs_df.where("length(text) > 0"), model, 0.3
    )
    assert explain_plan(filtered_df).count("ArrowEvalPython") == 1
    assert filtered_df.collect() == [(*rows[i], "own") for i in (2, 4, 5)]


def test_handles_empty_or_single_class_training_data(frame):
    docs_df = frame([(n, "Fine words.", 1) for n in range(9)], LABELLED_SCHEMA)
    empty_df = frame([], LABELLED_SCHEMA)
    assert (
        score_quality(docs_df, train_quality_model(docs_df, docs_df)).first().score
        > 0.9
    )
    untrained_model = train_quality_model(empty_df, empty_df)
    assert score_quality(docs_df, untrained_model).first().score == 0.5
    assert score_quality(empty_df, untrained_model).count() == 0


def test_held_out_accuracy_on_the_corpus(spark, corpus):
    scores_df = quality_scores(spark, corpus)
    assert "Exchange" not in explain_plan(scores_df)
    held_out_df = scores_df.where("held_out").join(
        read_table(spark, corpus, "labels"), "doc_id"
    )
    assert (
        np.mean([row.predicted == row.quality for row in held_out_df.collect()]) > 0.95
    )
