"""Graph algorithms on DataFrames of ``(src, dst)`` edges with bigint node IDs.

All algorithms run to convergence, regardless of path length. Each iteration uses joins and
aggregations that tolerate high-degree nodes. Its result is materialized in the shared checkpoint
directory to truncate lineage, so losing an executor costs at most one iteration.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.skew.joins import skew_join
from orderloom.sources.scratch import materialize, materialize_counting


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node in ``links``, treating edges as undirected.

    Uses randomized contraction: each node merges into the node with the lowest hash among itself
    and its neighbours. Each iteration is expected to remove a constant fraction of the nodes,
    regardless of topology, giving O(log n) iterations on progressively less data
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Each component
    is labelled with one of its node IDs.
    """
    mappings = []
    for iteration in count():
        mapping, links, edge_count = contract_graph(links, iteration)
        mappings.append(mapping)
        if not edge_count:
            return resolve_components(mappings)


def contract_graph(links: DataFrame, seed: int) -> tuple[DataFrame, DataFrame, int]:
    """Contract once; return the ``(node, component)`` mapping, remaining edges and edge count."""
    adjacency = links.selectExpr(
        "stack(4, src, dst, dst, src, src, src, dst, dst) AS (node, neighbour)"
    )
    representative = F.min_by("neighbour", F.xxhash64(F.lit(seed), "neighbour"))
    mapping = adjacency.groupBy("node").agg(representative.alias("component"))
    for endpoint in ("src", "dst"):
        links = skew_join(links, mapping.toDF(endpoint, f"new_{endpoint}"), endpoint)
    links, edge_count = materialize_counting(
        links.where("new_src != new_dst")
        .selectExpr(
            "least(new_src, new_dst) AS src", "greatest(new_src, new_dst) AS dst"
        )
        .distinct(),
        F.lit(True),
    )
    return mapping, links, edge_count


def resolve_components(mappings: list[DataFrame]) -> DataFrame:
    """Compose the contraction mappings into a final ``(node, component)`` per original node."""
    labels = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        joined = skew_join(
            mapping, labels.toDF("component", "final"), "component", "left"
        )
        labels = joined.selectExpr("node", "coalesce(final, component) AS component")
    return labels


def min_reachable_label(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the minimum label reachable from each node in ``links``, including its own.

    Labels are ``(node, mark)`` rows and propagate one edge per iteration. Pointer jumping handles
    long chains in O(log n) iterations: each node also reads from a downstream node, ``ahead``,
    whose distance doubles each time. The state has one row per node. Node IDs may be of any type
    here, and ``mark`` is null if no label is reachable.
    """
    adjacency = links.selectExpr("stack(2, src, dst, dst, NULL) AS (node, successor)")
    nodes = adjacency.groupBy("node").agg(
        F.coalesce(F.max("successor"), "node").alias("ahead")
    )
    state = nodes.join(labels, "node", "left")
    while True:
        propagation_edges = links.selectExpr(
            "src AS listener", "dst AS node", "false AS is_jump"
        ).union(state.selectExpr("node", "ahead", "true"))
        messages = skew_join(propagation_edges, state, "node").selectExpr(
            "listener AS node", "mark", "IF(is_jump, ahead, NULL) AS ahead"
        )
        current_labels = state.selectExpr("node", "mark", "mark AS old_mark")
        state, changed_count = materialize_counting(
            messages.unionByName(current_labels, allowMissingColumns=True)
            .groupBy("node")
            .agg(*[F.min(name).alias(name) for name in ("mark", "old_mark", "ahead")]),
            F.expr("mark IS DISTINCT FROM old_mark"),
        )
        if not changed_count:
            return state.select("node", "mark")


def nodes_on_cycles(links: DataFrame) -> DataFrame:
    """Return each ``node`` that lies on a directed cycle.

    Computes the minimum downstream and upstream label of every node. Nodes on the same cycle
    share both labels, so edges whose endpoints differ are dropped. If the two labels are equal,
    the edge lies on a cycle through the node with that label. The few remaining edges are
    processed again with new labels. The transitive closure is never computed.
    """
    cycle_nodes = links.where("src = dst").select("src")
    links = links.where("src != dst")
    for iteration in count():
        links, edge_count = materialize_counting(_interior_edges(links), F.lit(True))
        if not edge_count:
            break
        bidirectional = links.selectExpr(
            "stack(2, true, src, dst, false, dst, src) AS (down, a, b)"
        )
        bidirectional = bidirectional.selectExpr(
            "struct(down, a AS id) AS src", "struct(down, b AS id) AS dst"
        )
        nodes = bidirectional.selectExpr("explode(array(src, dst)) AS node").distinct()
        # The 64-bit hash of a single bigint is one-to-one, so equal labels imply the same node.
        labels = nodes.withColumn("mark", F.xxhash64(F.lit(iteration), "node.id"))
        min_labels = (
            min_reachable_label(bidirectional, labels)
            .groupBy("node.id")
            .agg(
                F.struct(
                    F.expr("min(mark) FILTER (WHERE node.down) AS below"),
                    F.expr("min(mark) FILTER (WHERE NOT node.down) AS above"),
                )
            )
        )
        for endpoint in ("src", "dst"):
            links = skew_join(
                links, min_labels.toDF(endpoint, f"{endpoint}_reach"), endpoint
            )
        candidate_edges = materialize(
            links.where("src_reach = dst_reach").selectExpr(
                "src", "dst", "src_reach.below = src_reach.above AS on_cycle"
            )
        )
        cycle_nodes = cycle_nodes.union(candidate_edges.where("on_cycle").select("src"))
        links = candidate_edges.where("NOT on_cycle")
    return cycle_nodes.distinct().toDF("node")


def _interior_edges(links: DataFrame) -> DataFrame:
    """Return distinct edges whose ``src`` has an incoming edge and ``dst`` an outgoing edge."""
    with_incoming = links.selectExpr("dst AS src").distinct()
    with_outgoing = links.selectExpr("src AS dst").distinct()
    interior = skew_join(
        skew_join(links, with_incoming, "src", "left_semi"),
        with_outgoing,
        "dst",
        "left_semi",
    )
    return interior.select("src", "dst").distinct()


def paths_to_leaves(links: DataFrame) -> DataFrame:
    """Aggregate the paths from each ``src`` to each leaf ``dst`` of a directed acyclic graph.

    Returns ``weight`` (the product of edge weights, summed over paths), the number of ``paths``
    and the maximum ``depth``. Each iteration extends incomplete paths with all known paths from
    their last node, doubling the depth covered.
    """
    non_leaf_nodes = links.selectExpr("src AS dst", "true AS is_open").distinct()
    paths = skew_join(links, non_leaf_nodes, "dst", "left").selectExpr(
        "src",
        "dst",
        "is_open IS TRUE AS is_open",
        "weight",
        "1L AS paths",
        "1 AS depth",
    )
    while True:
        paths, incomplete_count = materialize_counting(
            paths.groupBy("src", "dst", "is_open").agg(
                F.sum("weight").alias("weight"),
                F.sum("paths").alias("paths"),
                F.max("depth").alias("depth"),
            ),
            F.col("is_open"),
        )
        if not incomplete_count:
            return paths.drop("is_open")
        next_paths = paths.selectExpr("src AS dst", "struct(*) AS next")
        extended_paths = skew_join(
            paths.where("is_open"), next_paths, "dst"
        ).selectExpr(
            "src",
            "next.dst",
            "next.is_open",
            "weight * next.weight AS weight",
            "paths * next.paths AS paths",
            "depth + next.depth AS depth",
        )
        paths = paths.where("NOT is_open").unionByName(extended_paths)
