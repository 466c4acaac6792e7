import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from orderloom.llm.common.workers import ship_library
from orderloom.llm.queries import read_table, simhash_components
from orderloom.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    link_fingerprints,
    cluster_by_simhash,
)
from tests.llm.helpers import reference_components, generate_text


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints: dict) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= 4
    ]


@pytest.mark.parametrize("radius", range(5))
def test_masks_cover_all_differences_within_hamming_radius(radius):
    for parent_mask in [0, *covering_masks(radius)[:3]]:
        free_bits = [1 << bit for bit in range(64) if not parent_mask >> bit & 1]
        differences = np.array(
            [sum(bits) for bits in combinations(free_bits, radius)], np.uint64
        )
        masks = np.array(covering_masks(radius, parent_mask), np.int64).view(np.uint64)
        assert np.logical_or.reduce([differences & mask == 0 for mask in masks]).all()


def test_second_level_masks_bound_bucket_size():
    refined_masks = [
        mask
        for parent_mask in covering_masks(4)
        for mask in covering_masks(4, parent_mask)
    ]
    assert min((mask % 2**64).bit_count() for mask in refined_masks) >= 64 - 16


@pytest.mark.parametrize("crowded_bucket", [5, 4096])
def test_connected_components_match_brute_force(spark, frame, settings, crowded_bucket):
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        for _ in range(900)
    )
    nodes = {(rng.choice(centres) ^ mask) - 2**63 for mask in flip_masks}
    ship_library(spark)
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 500}):
        fingerprints_df = frame([(node,) for node in nodes], "node long")
        edges = link_fingerprints(fingerprints_df, 4, crowded_bucket).collect()
    expected = reference_components(
        nodes, find_near_duplicate_pairs({node: node for node in nodes})
    )
    assert 3 < len(set(expected.values())) < 800
    assert reference_components(nodes, edges) == expected


def test_corpus_clusters_match_brute_force(spark, corpus):
    docs = read_table(spark, corpus, "documents").collect()
    fingerprints = {row.doc_id: reference_fingerprint(row.text) for row in docs}
    component_ids = reference_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    expected = [
        (doc_id, f"{bits:016x}", component_ids[doc_id])
        for doc_id, bits in fingerprints.items()
    ]
    assert sorted(map(tuple, simhash_components(spark, corpus).collect())) == sorted(
        expected
    )


LONG_TEXT = generate_text(random.Random(2), 70_000)
EDGE_CASE_ROWS = [
    (1, None, 1),
    (2, "", 1),
    (3, " \t\x0b\n", 1),
    (4, "Two Words", 4),
    (4, "Two Words", 4),
    (None, "two\nwords", 4),
    (5, "É\xa0b a tie of bits", 5),
    (6, "é\xa0b a tie of bits", 6),
    (8, LONG_TEXT, 7),
    (7, LONG_TEXT + " and a new end", 7),
]


def test_handles_edge_case_rows(frame):
    clustered_rows = cluster_by_simhash(
        frame(EDGE_CASE_ROWS, "doc_id long, text string, node long")
    ).collect()
    expected = [
        (doc_id, reference_fingerprint(text), component_id)
        for doc_id, text, component_id in EDGE_CASE_ROWS
    ]
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in clustered_rows
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_deduplication_keeps_one_row_per_cluster(frame):
    rows = [*EDGE_CASE_ROWS, (None, "alone", 0), (None, "on its own", 0)]
    docs_df = frame(rows, "doc_id long, text string, identity long")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [rows[i] for i in (0, 3, 6, 7, 9, 10, 11)]
    assert sorted(map(tuple, deduplicated_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_empty_input_returns_no_clusters(frame):
    assert cluster_by_simhash(frame([])).count() == 0
