import math

import numpy as np
import pytest

from orderloom.llm.common.binary_codes import BinaryCodes, normalize_rows
from orderloom.llm.embedding_dedup import cluster_embeddings, choose_lsh_params
from tests.llm.helpers import reference_components

VECTOR_SCHEMA = "vec_id long, embedding array<float>, label int"


def make_vectors_at_cosine(
    unit_vectors: np.ndarray, cosine, rng: np.random.Generator
) -> np.ndarray:
    """Return a random unit vector with the given cosine similarity to each input unit vector."""
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_cosine_estimates_are_unbiased_across_random_rotations():
    vector = np.eye(1, 48)
    neighbor = make_vectors_at_cosine(vector, 0.6, np.random.default_rng(1))
    estimates = [
        BinaryCodes.encode(vector, seed)
        .estimates(BinaryCodes.encode(neighbor, seed))
        .item()
        for seed in range(1000)
    ]
    assert np.std(estimates) > 0.03
    assert np.mean(estimates) == pytest.approx(0.6, abs=0.008)


@pytest.mark.parametrize("miss_rate", [0.1, 1e-5])
def test_bounds_keep_pairs_at_threshold_and_prune_dissimilar_pairs(miss_rate):
    rng = np.random.default_rng(2)
    vectors = normalize_rows(rng.standard_normal((2000, 64)))
    codes, neighbor_codes = (
        BinaryCodes.encode(v, 0)
        for v in (vectors, make_vectors_at_cosine(vectors, 0.93, rng))
    )
    candidate_mask = codes.may_reach(neighbor_codes, 0.93, miss_rate)
    assert candidate_mask.diagonal().mean() >= 1 - miss_rate
    assert candidate_mask.sum() < 2100


def test_large_label_groups_use_lsh_instead_of_all_pairs():
    assert choose_lsh_params(1000, 0.93, 1e-4, 1024) == (0, 1)
    num_bits, num_tables = choose_lsh_params(10**9, 0.93, 1e-4, 1024)
    assert num_tables / 2**num_bits < 1e-3
    assert (1 - (1 - math.acos(0.93) / math.pi) ** num_bits) ** num_tables <= 1e-4


@pytest.mark.parametrize("slice_rows", [30, 200, 1024])
def test_clusters_match_brute_force_across_slice_sizes(frame, slice_rows):
    rng = np.random.default_rng(3)
    chain = [normalize_rows(rng.standard_normal((120, 64)))]
    for _ in range(3):
        chain.append(
            make_vectors_at_cosine(chain[-1], rng.uniform(0.92, 0.95, (120, 1)), rng)
        )
    dense_cluster = make_vectors_at_cosine(
        np.repeat(chain[0][:1], 200, axis=0), 0.97, rng
    )
    vectors = np.vstack(
        [*chain, 3 * dense_cluster, np.repeat(chain[1][5:6], 300, axis=0)]
    ).astype("f4")
    labels = (rng.random(len(vectors)) < 0.1).astype(int)

    unit_vectors = normalize_rows(vectors)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    component_ids = reference_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    vectors_df = frame(
        zip(range(len(unit_vectors)), vectors.tolist(), labels.tolist()), VECTOR_SCHEMA
    )
    actual = sorted(
        map(tuple, cluster_embeddings(vectors_df, slice_rows=slice_rows).collect())
    )
    assert actual == [
        (n, adjacency[n].sum(), component_ids[n]) for n in range(len(unit_vectors))
    ]


def test_handles_edge_case_rows(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(n, vector, 1, 0, n) for n, vector in enumerate(invalid_vectors * 2)] + [
        (20, [1.0, 0.0], None, 0, 20),
        (21, [1.0, 0.0], None, 0, 21),
        (22, [1.0, 0.0], 1, 3, 22),
        (22, [1.0, 0.0], 1, 3, 22),
        (23, [1.0, -0.0], 1, 3, 22),
        (None, [1e30, 1e-30], 1, 3, 22),
        (24, [1.0, 0.0], 2, 0, 24),
        (25, [1.0, 0.0, 0.0], 1, 0, 25),
        (26, [0.5] * 1500, 1, 1, 26),
        (27, [0.6] * 1500, 1, 1, 26),
    ]
    actual = cluster_embeddings(
        frame(rows, f"{VECTOR_SCHEMA}, n_links long, node long")
    ).collect()
    expected = [
        (vec_id, num_links, component_id)
        for vec_id, _, _, num_links, component_id in rows
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_empty_input_returns_no_clusters(frame):
    assert cluster_embeddings(frame([], VECTOR_SCHEMA)).count() == 0
