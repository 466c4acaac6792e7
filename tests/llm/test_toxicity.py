import random
from itertools import combinations

import numpy as np
import pytest

from orderloom.llm.learning.factorization import FactorizationMachine
from orderloom.llm.queries import read_table, toxicity_scores
from orderloom.llm.toxicity import score_toxicity, train_toxicity_model
from tests.comparing import explain_plan
from tests.llm.helpers import generate_text

LABELLED_SCHEMA = "doc_id long, text string, toxic int"
# Placeholder insults and fictional target groups for synthetic test data.
INSULTS = "crummy dratted feeble ghastly hopeless".split()
GROUPS = "jovians martians neptunians plutonians uranians".split()


@pytest.fixture(scope="module")
def comments(frame):
    """Return comments with two keywords each, labelled toxic only for an insult-group pair."""
    rng, rows = random.Random(1), []
    for doc_id in range(2400):
        a, b = rng.sample(INSULTS + GROUPS, 2)
        rows.append(
            (
                doc_id,
                f"{a} {generate_text(rng, 8)} {b}",
                int((a in GROUPS) != (b in GROUPS)),
            )
        )
    return frame(rows, LABELLED_SCHEMA)


def test_scores_match_brute_force_pairwise_sum():
    rng = np.random.default_rng(2)
    model = FactorizationMachine(0.3, rng.normal(size=9), rng.normal(size=(9, 4)))
    active_features = [1, 4, 5, 8]
    interactions = sum(
        model.factors[a] * model.factors[b] for a, b in combinations(active_features, 2)
    )
    log_odds = np.array(
        [
            0.3,
            0.3 + model.weights[active_features].sum() + interactions @ [1, -1, 1, -1],
        ]
    )
    scores = model.probabilities(np.ones(4, int), np.array(active_features), 2)
    assert scores == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_learns_interactions_that_linear_model_misses(comments):
    def compute_held_out_accuracy(rank):
        model = train_toxicity_model(
            comments, comments.where("doc_id < 2000"), rank=rank
        )
        scored_rows = score_toxicity(comments.where("doc_id >= 2000"), model).collect()
        return np.mean([(row.score >= 0.7) == row.toxic for row in scored_rows])

    assert compute_held_out_accuracy(rank=0) < 0.7
    assert compute_held_out_accuracy(rank=8) > 0.97


def test_learns_interaction_between_rare_words(frame):
    """Each word occurs in 4% of rows, 1/8 of which are toxic, matching the overall base rate."""
    rng = random.Random(5)
    toxic_pair = f"{INSULTS[1]} {GROUPS[1]}"
    cases = [
        (toxic_pair, 1),
        *[(INSULTS[1], 0), (GROUPS[1], 0)] * 7,
        *[(INSULTS[3], 1)] * 24,
    ]
    cases += [("", 0)] * (200 - len(cases))
    rows = [
        (n, f"{generate_text(rng, 8)} {suffix}", toxic)
        for n, (suffix, toxic) in enumerate(cases * 40)
    ]
    docs_df = frame(rows, LABELLED_SCHEMA)
    model = train_toxicity_model(docs_df, docs_df.where("doc_id < 6000"))
    scored_rows = score_toxicity(docs_df.where("doc_id >= 6000"), model).collect()
    assert [row.text for row in scored_rows if (row.score >= 0.7) != row.toxic] == []


def test_handles_edge_case_rows(frame):
    rng = random.Random(3)
    examples = [
        (n, generate_text(rng, 20) + " Dratted" * (n % 5 == 0), int(n % 5 == 0))
        for n in range(300)
    ]
    train_df = frame(
        [*examples, *examples[:9], (300, None, 0), (301, "x", None)], LABELLED_SCHEMA
    )
    texts = [
        None,
        "",
        "12 ?",
        generate_text(rng, 150_000),
        generate_text(rng, 150_000) + " DRATTED",
        "dratted",
    ]
    docs_df = frame(
        [(text, "replaced") for text in texts * 2], "text string, score string"
    )
    model = train_toxicity_model(train_df, train_df)
    scores = [row.score for row in score_toxicity(docs_df, model).collect()]
    assert scores[0] == scores[1] == scores[2]
    assert [score >= 0.7 for score in scores] == [
        False,
        False,
        False,
        False,
        True,
        True,
    ] * 2


def test_handles_empty_or_single_class_training_data(frame):
    docs_df = frame([(n, "calm words", 0) for n in range(9)], LABELLED_SCHEMA)
    empty_df = frame([], LABELLED_SCHEMA)
    assert (
        score_toxicity(docs_df, train_toxicity_model(docs_df, docs_df)).first().score
        < 0.1
    )
    untrained_model = train_toxicity_model(empty_df, empty_df)
    assert score_toxicity(docs_df, untrained_model).first().score == 0.5
    assert score_toxicity(empty_df, untrained_model).count() == 0


def test_held_out_accuracy_on_the_corpus(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.1")
    scores_df = toxicity_scores(spark, corpus_dir)
    assert "Exchange" not in explain_plan(scores_df)
    held_out_df = scores_df.where("held_out").join(
        read_table(spark, corpus_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[0] < 0.01 and positive_rate_by_label[1] > 0.85
