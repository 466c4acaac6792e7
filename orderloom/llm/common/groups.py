"""Cluster near-duplicate pairs into groups using connected components."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.graphs import contract_graph, resolve_components
from orderloom.skew.joins import skew_join
from orderloom.sources.scratch import materialize

LINKS_PER_TASK = 1_000_000


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add edges with union-find, and return the lowest index connected to each index."""
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return roots
        left = left[is_disjoint]
        right = right[is_disjoint]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents


def _label_remaining_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["src"].to_numpy(), batch["dst"].to_numpy()])
        for batch in batches
    ]
    if endpoints:
        nodes, indices = np.unique(np.hstack(endpoints), return_inverse=True)
        roots = merge_roots(np.arange(len(nodes)), *indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})


def with_component_ids(
    members: DataFrame, edges: DataFrame, max_edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Add ``component_id``, the lowest id in the connected component, to ``(id, node)`` rows.

    Members that share a bigint node are connected, as are the nodes of a ``(src, dst)`` edge.
    The graph is contracted with joins, which tolerate nodes of any degree, until at most
    ``max_edges_per_task`` edges remain between merged nodes. A single task resolves those,
    avoiding a long tail of iterations over very little data.
    """
    node_mappings = []
    for iteration in count():
        node_mapping, edges, edge_count = contract_graph(edges, iteration)
        node_mappings.append(node_mapping)
        if edge_count <= max_edges_per_task:
            break
    node_mappings.append(
        edges.coalesce(1).mapInArrow(
            _label_remaining_components, "node long, component long"
        )
    )
    labelled_df = skew_join(
        members, materialize(resolve_components(node_mappings)), "node", "left"
    )
    labelled_df = materialize(
        labelled_df.withColumn("component", F.coalesce("component", "node"))
    )
    component_ids = labelled_df.groupBy("component").agg(
        F.min("id").alias("component_id")
    )
    return skew_join(labelled_df, component_ids, "component").drop("component")
