import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.common.automaton import WindowAutomaton
from orderloom.llm.decontamination import (
    find_benchmark_passages,
    remove_benchmark_passages,
)
from tests.comparing import explain_plan
from tests.llm.helpers import collect_by_id, generate_text

ITEM_SCHEMA = "item_id long, text string"
QUESTION = "Which planet has the longest day, and how long does that day last?"


def brute_force_matches(items, words) -> tuple[set, set]:
    """Return matched word positions and item IDs by checking every n-gram at every position."""
    hit_positions, matched_ids = set(), set()
    for item_id, item, window in items:
        ngrams = {
            tuple(item[pos : pos + window]) for pos in range(len(item) - window + 1)
        }
        for pos in range(len(words)):
            if tuple(words[pos : pos + window]) in ngrams:
                hit_positions.update(range(pos, pos + window))
                matched_ids.add(item_id)
    return hit_positions, matched_ids


@settings(database=None, deadline=None, max_examples=400)
@given(
    st.lists(
        st.tuples(st.text("abc", min_size=1, max_size=12), st.integers(1, 6)),
        max_size=6,
    ),
    st.text("abcd", max_size=60),
)
def test_automaton_finds_every_window(texts, document):
    items = [
        (n, list(text), min(window, len(text)))
        for n, (text, window) in enumerate(texts)
    ]
    ranges, matched_ids = WindowAutomaton(items).scan(document)
    hit_positions = {pos for start, end in ranges for pos in range(start, end)}
    assert (hit_positions, matched_ids) == brute_force_matches(items, document)


@pytest.mark.parametrize(("coverage", "automaton_words"), [(1.0, 10_000), (0.7, 150)])
def test_results_are_independent_of_benchmark_sharding(
    frame, coverage, automaton_words
):
    rng = random.Random(1)
    items = [rng.choices("xyz", k=size) for size in (3, 5, 6, 8, 10, 20, 40, 90)]
    documents = [rng.choices("xyzw", [5, 5, 5, 1], k=size) for size in range(80)]
    result = find_benchmark_passages(
        frame(enumerate(map(" ".join, documents))),
        frame(enumerate(map(" ".join, items)), ITEM_SCHEMA),
        min_words=6,
        min_coverage=coverage,
        automaton_words=automaton_words,
    )
    windowed = [
        (n, item, min(6, math.ceil(len(item) * coverage)))
        for n, item in enumerate(items)
    ]
    rows = collect_by_id(result)
    for doc_id, words in enumerate(documents):
        hits, item_ids = brute_force_matches(windowed, words)
        assert (rows[doc_id].n_hit, rows[doc_id].item_ids) == (
            len(hits),
            sorted(map(str, item_ids)),
        )


def test_handles_edge_case_rows(frame):
    filler = generate_text(random.Random(2), 200_000)
    items = [(n, QUESTION) for n in (9, 9, 10)] + [
        (None, "Ünnamed item"),
        (1, None),
        (2, "?"),
    ]
    texts = [
        (1, None),
        (2, ""),
        (3, f"😀 {filler} {QUESTION.upper()}"),
        (4, "ÜNNAMED-item"),
    ]
    rows = [(*row, "kept", "replaced") for row in texts + [(5, "ünnamed item")] * 2]
    docs = frame(rows, "doc_id long, text string, found string, n_hit string")
    result = (
        find_benchmark_passages(docs, frame(items, ITEM_SCHEMA))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.found, row.n_words, row.n_hit, row.item_ids) for row in result] == [
        ("kept", 0, 0, []),
        ("kept", 0, 0, []),
        ("kept", 200_014, 13, ["10", "9"]),
        ("kept", 2, 2, []),
        ("kept", 2, 0, []),
        ("kept", 2, 0, []),
    ]
    ((start, end),) = result[2].spans
    assert result[2].text[start:end] == QUESTION.upper()[:-1]


def test_handles_empty_tables(frame):
    assert (
        find_benchmark_passages(frame([]), frame([(1, QUESTION)], ITEM_SCHEMA)).count()
        == 0
    )
    assert (
        find_benchmark_passages(frame([(1, QUESTION)]), frame([], ITEM_SCHEMA))
        .first()
        .n_hit
        == 0
    )


def test_removes_passages_and_drops_benchmark_copies_in_one_scan(frame):
    prefix = generate_text(random.Random(3), 20)
    suffix = generate_text(random.Random(4), 20)
    nine_words = " ".join(QUESTION.split()[:9])
    docs = frame(
        [
            (1, f"{prefix} {QUESTION} {suffix}"),
            (2, QUESTION),
            (3, nine_words),
            (4, None),
        ]
    )
    cleaned = remove_benchmark_passages(docs, frame([(1, QUESTION)], ITEM_SCHEMA))
    assert explain_plan(cleaned).count("ArrowEvalPython") == 1
    assert "Exchange" not in explain_plan(cleaned)
    assert dict(cleaned.collect()) == {
        1: f"{prefix} […]? {suffix}",
        3: nine_words,
        4: None,
    }
