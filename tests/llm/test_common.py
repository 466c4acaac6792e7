import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderloom.llm.common.groups import merge_roots, with_component_ids
from orderloom.llm.common.rows import unwrap_rows, wrap_rows
from orderloom.llm.common.sampling import (
    sample_labelled_texts,
    sample_rows,
    limit_to_budget,
)
from orderloom.llm.common.spans import regex_matches, replace_spans
from orderloom.llm.common.text import BLOCK_CHARS, find_runs, iter_text_blocks
from tests.llm.helpers import collect_by_id, reference_components


def test_text_blocks_cover_each_word_of_long_text_exactly_once():
    texts = ["One two", "", "ÉTÉ word " * BLOCK_CHARS, "été"]
    block_results = []
    for block in iter_text_blocks(pa.array(texts)):
        assert len(block.points) <= BLOCK_CHARS + 2
        folded = block.folded()
        starts, ends = find_runs(folded.points != ord(" "))
        block_results.append(
            np.stack([folded.row_at(starts), folded.hashes(starts, ends)])
        )
    row_indices, hashes = np.hstack(block_results)
    assert np.bincount(row_indices).tolist() == [2, 0, 2 * BLOCK_CHARS, 1]
    assert len(set(hashes.tolist())) == 4


def test_regex_matches_use_code_point_offsets(frame):
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab1😀é\n", k=size)) for size in range(60)] + [
        "1 " * 20_000
    ]
    result = frame(enumerate(texts)).select(
        "doc_id", regex_matches(F.col("text"), "1+").alias("m")
    )
    for doc_id, row in collect_by_id(result).items():
        expected = [
            (match[0], match.end()) for match in re.finditer("1+", texts[doc_id])
        ]
        assert [tuple(match) for match in row.m] == expected


def test_overlapping_and_nested_spans_are_replaced_once(frame):
    rng = random.Random(2)
    rows = []
    for doc_id in range(200):
        text = "".join(rng.choices("ab😀é﻿", k=30))
        starts = sorted(rng.randrange(30) for _ in range(doc_id % 6))
        rows.append(
            (doc_id, text, [(pos, min(30, pos + rng.randint(1, 9))) for pos in starts])
        )
    docs = frame(
        rows, "doc_id long, text string, spans array<struct<start int, end int>>"
    )
    replaced = collect_by_id(
        docs.withColumn("text", replace_spans(F.col("text"), F.col("spans"), "#"))
    )
    for doc_id, text, spans in rows:
        masked = [
            "#" if any(s <= pos < e for s, e in spans) else c
            for pos, c in enumerate(text)
        ]
        assert replaced[doc_id].text == re.sub("#+", "#", "".join(masked))


def test_wrapped_rows_preserve_arbitrary_column_names(frame):
    df = frame(
        [(1, "a", "b", "c")], "row long, text string, `odd.name` string, Score string"
    )
    result = unwrap_rows(
        wrap_rows(df, text=F.upper("text")), score="text", more=F.lit(2)
    )
    assert result.columns == ["row", "text", "odd.name", "score", "more"]
    assert tuple(result.first()) == (1, "a", "b", "A", 2)


def test_samples_are_bounded_and_independent_of_partitioning(spark):
    samples = [sample_rows(spark.range(5000, numPartitions=n), 100) for n in (1, 7)]
    assert len(set(samples[0].collect())) == 100
    assert set(samples[0].collect()) == set(samples[1].collect())
    assert [
        limit_to_budget(samples[0], F.lit(10), n).count() for n in (1, 250, 251)
    ] == [1, 25, 26]


def test_only_valid_labels_are_sampled(frame):
    docs = frame([(1, "a"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")])
    labels = frame(
        [(1, 1), (2, 0), (3, None), (4, 7), (5, 1), (None, 1)], "doc_id long, y int"
    )
    sample = sample_labelled_texts(docs, labels, "y", 10, "doc_id", "text")
    assert sorted(map(tuple, sample.collect())) == [("", 0), ("a", 1)]


def test_union_find_uses_lowest_index_as_root():
    left, right = np.random.default_rng(3).integers(300, size=(2, 200))
    expected = reference_components(range(300), zip(left.tolist(), right.tolist()))
    assert merge_roots(np.arange(300), left, right).tolist() == list(expected.values())


@pytest.mark.parametrize("links_per_task", [30, 1000])
def test_connected_components_converge_on_chain_and_star_graphs(frame, links_per_task):
    nodes = random.Random(4).sample(range(-(10**15), 10**15), 700)
    pairs = [(i, i + 1) for i in range(300)] + [(400, i) for i in range(401, 650)]
    members = frame([*enumerate(nodes), (-1, nodes[300])], "id long, node long")
    edges = frame([(nodes[a], nodes[b]) for a, b in pairs], "src long, dst long")
    result = with_component_ids(members, edges, links_per_task).collect()
    expected = reference_components(range(-1, 700), [*pairs, (-1, 300)])
    assert {row.id: row.component_id for row in result} == expected
