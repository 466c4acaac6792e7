"""Test the graph, pair and quantile operators against brute-force implementations."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import pyarrow as pa
import pytest

from orderloom.operators import graphs, pairs
from orderloom.operators.quantiles import exact_quantiles


@pytest.fixture
def frame(spark):
    return lambda rows, *columns: spark.createDataFrame(
        pa.table(list(zip(*rows)), list(columns))
    )


@pytest.fixture
def passes(monkeypatch):
    """Return a list that records one entry per iteration of a graph operator."""
    calls = []
    original = graphs.materialize_counting

    def spy(*args):
        calls.append(None)
        return original(*args)

    monkeypatch.setattr(graphs, "materialize_counting", spy)
    return calls


def random_edges(seed, n_nodes, n_edges):
    rng = random.Random(seed)
    return [(rng.randrange(n_nodes), rng.randrange(n_nodes)) for _ in range(n_edges)]


def transitive_closure(edges):
    """Map each node to the nodes reachable from it through one or more edges."""
    successors = defaultdict(set)
    for src, dst in edges:
        successors[src].add(dst)
    reachable = {}
    for node in {node for edge in edges for node in edge}:
        reachable[node], frontier = set(), {node}
        while (
            frontier := set().union(*(successors[n] for n in frontier))
            - reachable[node]
        ):
            reachable[node] |= frontier
    return reachable


def test_connected_components_on_random_star_and_chain_graphs(frame, passes):
    edges = random_edges(1, 300, 170) + [(-1, -n) for n in range(2, 300)]
    edges += pairwise(range(1000, 1400))
    actual = defaultdict(set)
    for node, component in graphs.connected_components(
        frame(edges, "src", "dst")
    ).collect():
        actual[component].add(node)
    expected = transitive_closure(edges + [(dst, src) for src, dst in edges])
    assert set(map(frozenset, actual.values())) == set(
        map(frozenset, expected.values())
    )
    assert len(passes) < 20


@pytest.mark.parametrize("seed", [1, 2])
def test_cycle_detection_on_random_graph(frame, seed):
    bridged_cycles = [
        (-1, -2),
        (-2, -1),
        (-2, -3),
        (-3, -4),
        (-4, -5),
        (-5, -4),
        (-6, -6),
    ]
    edges = random_edges(seed, 60, 80) + bridged_cycles
    actual = [
        node for (node,) in graphs.nodes_on_cycles(frame(edges, "src", "dst")).collect()
    ]
    assert sorted(actual) == sorted(
        n for n, reachable in transitive_closure(edges).items() if n in reachable
    )


def test_cycle_detection_converges_quickly_on_long_cycle(frame, passes):
    edges = [(n, (n + 1) % 500) for n in range(500)]
    assert graphs.nodes_on_cycles(frame(edges, "src", "dst")).count() == 500
    assert len(passes) < 20


def test_min_reachable_label(frame):
    edges = random_edges(3, 80, 90)
    labels = {node: 1000 - node for node in range(0, 80, 9)}
    actual_df = graphs.min_reachable_label(
        frame(edges, "src", "dst"), frame(labels.items(), "node", "mark")
    )
    assert dict(actual_df.collect()) == {
        node: min((labels[n] for n in reachable | {node} if n in labels), default=None)
        for node, reachable in transitive_closure(edges).items()
    }


def test_paths_are_counted_without_enumeration(frame, passes):
    parallel_edges = [(n, n + 1, weight) for n in range(40) for weight in (0.25, 0.75)]
    edges_df = frame(
        [*parallel_edges, (0, 40, 2.0), (39, 99, 0.0)], "src", "dst", "weight"
    )
    actual = {
        (row.src, row.dst): row for row in graphs.paths_to_leaves(edges_df).collect()
    }
    assert actual.keys() == {(n, leaf) for n in range(40) for leaf in (40, 99)}
    assert (actual[0, 40].weight, actual[0, 40].paths, actual[0, 40].depth) == (
        3.0,
        2**40 + 1,
        40,
    )
    assert (actual[38, 99].weight, actual[38, 99].paths, actual[38, 99].depth) == (
        0.0,
        2,
        2,
    )
    assert len(passes) == 7


@pytest.mark.parametrize("min_count", [1, 3, 4])
def test_frequent_pairs_with_many_large_baskets(frame, min_count):
    rng = random.Random(min_count)
    baskets = [
        rng.sample(range(60), rng.choice([1, 2, 3, 4, 5, 9, 9, 30])) for _ in range(40)
    ]
    basket_items = [(n, item) for n, basket in enumerate(baskets) for item in basket]
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    actual_df = pairs.frequent_pairs(
        frame(basket_items, "basket", "item"), min_count, block_items=4
    )
    assert sorted(actual_df.collect()) == sorted(
        (*p, n) for p, n in counts.items() if n >= min_count
    )


def test_oversized_baskets_are_counted_without_pair_explosion(spark, frame):
    oversized_df = spark.range(200_000).selectExpr(
        "id % 2 AS basket", "id DIV 2 AS item"
    )
    basket_items_df = oversized_df.union(
        frame([(2, 5), (2, 77_777), (2, -1)], "basket", "item")
    )
    assert pairs.frequent_pairs(basket_items_df, 3).collect() == [(5, 77_777, 3)]


def test_exact_quantiles_with_ties_and_a_null_group(frame):
    rng = random.Random(4)
    groups = {
        None: [rng.randint(-500, 500) for _ in range(1000)],
        1: [7],
        2: [3] * 50 + [4] * 50,
        3: list(range(0, 100, 10)),
    }
    df = frame(
        [(key, v) for key, values in groups.items() for v in values], "key", "value"
    )
    quantiles = {"median": Fraction(1, 2), "p90": Fraction(9, 10), "top": Fraction(1)}
    actual = {
        row.key: row
        for row in exact_quantiles(df, ["key"], "value", quantiles, 16).collect()
    }
    assert actual.keys() == groups.keys()
    for key, values in groups.items():
        assert actual[key]["count"] == len(values)
        assert actual[key].mean == pytest.approx(sum(values) / len(values))
        for name, p in quantiles.items():
            assert actual[key][name] == sorted(values)[math.ceil(p * len(values)) - 1]
