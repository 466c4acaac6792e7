"""Find near-duplicate embeddings, using binary codes to prefilter pairs before an exact cosine.

1. Identical vectors with the same label are deduplicated into one node, which is encoded once.
2. Random-hyperplane LSH assigns each label's nodes to buckets, with enough hash tables for
   similar pairs to collide at that label's size. Oversized buckets are split into slices, and
   each pair of slices forms a tile.
3. Only the codes are shuffled to the tiles, where confidence bounds select the few candidate
   nodes that may have a near duplicate.
4. Only candidate nodes are joined to their full vectors, and only candidate pairs get an exact
   cosine similarity. Each tile emits link counts and a spanning forest rather than all its pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.columns import alias_columns
from orderloom.llm.common.binary_codes import BinaryCodes, normalize_rows
from orderloom.llm.common.groups import merge_roots, with_component_ids
from orderloom.llm.common.workers import ship_library
from orderloom.skew.joins import lookup_join, skew_join
from orderloom.sources.scratch import materialize

_BUCKET_KEYS = ["space", "dimensions", "table", "bucket"]
_TILE_KEYS = [*_BUCKET_KEYS, "low_slice", "high_slice"]
_MAX_BUCKET_BITS = 40


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def choose_lsh_params(
    n_nodes: int, cosine: float, miss_rate: float, slice_rows: int
) -> tuple[int, int]:
    """Return the bits per bucket key and number of hash tables that minimise tiles per code.

    For every plan, a pair at ``cosine`` fails to collide with probability at most ``miss_rate``.
    """
    bit_collision_prob = 1 - math.acos(cosine) / math.pi
    plans = [(0, 1)] + [
        (bits, math.ceil(math.log(miss_rate) / math.log1p(-(bit_collision_prob**bits))))
        for bits in range(1, _MAX_BUCKET_BITS + 1)
    ]
    return min(
        plans, key=lambda plan: plan[1] * math.ceil(n_nodes / 2 ** plan[0] / slice_rows)
    )


@dataclass(frozen=True)
class _SimilaritySearch:
    """Executor-side search steps. LSH and the code prefilter each get half the miss rate budget."""

    min_cosine: float
    miss_rate: float
    slice_rows: int
    seed: int

    def encode(self, vectors: pa.Array, space_sizes: pa.Array) -> pa.Array:
        codes = [None] * len(vectors)
        buckets = [None] * len(vectors)
        plans = {
            size: choose_lsh_params(
                size, self.min_cosine, self.miss_rate / 2, self.slice_rows
            )
            for size in space_sizes.unique().to_pylist()
        }
        shapes = pd.DataFrame([plans[size] for size in space_sizes.to_pylist()])
        shapes["dimensions"] = pc.list_value_length(vectors)
        for (bits, n_tables, dimensions), rows in shapes.groupby(
            list(shapes)
        ).indices.items():
            unit_vectors = normalize_rows(_to_matrix(vectors.take(rows)))
            rng = np.random.default_rng([self.seed, dimensions, n_tables])
            hyperplanes = rng.standard_normal((n_tables, dimensions, bits))
            keys = np.column_stack(
                [
                    (unit_vectors @ planes > 0) @ (1 << np.arange(bits))
                    for planes in hyperplanes
                ]
            )
            for row, code, row_keys in zip(
                rows, BinaryCodes.encode(unit_vectors, self.seed).to_bytes(), keys
            ):
                codes[row], buckets[row] = code, row_keys
        columns = [
            pa.array(codes, pa.binary()),
            pa.array(buckets, pa.list_(pa.int64())),
        ]
        return pa.StructArray.from_arrays(columns, ["code", "buckets"])

    def _doubtful_pairs(
        self, tile: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return both slices' row indices and a mask of the pairs that pass the code prefilter."""
        tile_key = tile.select(_TILE_KEYS).slice(0, 1).to_pylist()[0]
        slices = tile["slice"].to_numpy()
        nodes = tile["node"].to_numpy()
        left, right = (
            np.flatnonzero(slices == tile_key[side]) for side in _TILE_KEYS[-2:]
        )
        codes = BinaryCodes.from_bytes(tile["code"].to_pylist(), tile_key["dimensions"])
        candidate_mask = codes[left].may_reach(
            codes[right], self.min_cosine, self.miss_rate / 2
        )
        if tile_key["low_slice"] == tile_key["high_slice"]:
            candidate_mask &= nodes[:, None] < nodes
        return left, right, candidate_mask

    def suspects(self, tile: pa.Table) -> pa.Table:
        left, right, candidate_mask = self._doubtful_pairs(tile)
        rows = np.union1d(
            left[candidate_mask.any(axis=1)], right[candidate_mask.any(axis=0)]
        )
        return tile.drop_columns("code").take(rows)

    def verify(self, tile: pa.Table) -> pa.Table:
        """Return each linked node's link count and component root within this tile."""
        left, right, candidate_mask = self._doubtful_pairs(tile)
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        unit_vectors = normalize_rows(_to_matrix(tile["vector"]))
        prior_buckets = _to_matrix(tile["buckets"])[:, : tile["table"][0].as_py()]
        n_links = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for row, is_candidate in zip(left, candidate_mask):
            neighbors = right[is_candidate]
            # Count each pair only in the first hash table where it collides.
            neighbors = neighbors[
                (prior_buckets[neighbors] != prior_buckets[row]).all(axis=1)
            ]
            neighbors = neighbors[
                unit_vectors[neighbors] @ unit_vectors[row] >= self.min_cosine
            ]
            n_links[row] += copies[neighbors].sum()
            n_links[neighbors] += copies[row]
            roots = merge_roots(roots, np.full_like(neighbors, row), neighbors)
        return pa.table({"node": nodes, "links": n_links, "root": nodes[roots]}).filter(
            n_links > 0
        )


def _is_valid_vector(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return is_finite & F.exists(vector, lambda x: x != 0)


def _vector_digest() -> Column:
    """Hash the label and vector into a 128-bit join key to avoid shuffling the vector."""
    return F.concat_ws(
        ":", *(F.hex(F.xxhash64(F.lit(salt), "label", "vector")) for salt in (0, 1))
    )


def _build_index(valid_rows: DataFrame, search: _SimilaritySearch) -> DataFrame:
    """Build the LSH index, one row per node. A ``space`` groups vectors by label and dimension."""
    keys = ["label", "dimensions"]
    valid_rows = valid_rows.withColumn("dimensions", F.size("vector"))
    # An approximate size is enough: it only tunes LSH, and the miss rate bound holds regardless.
    spaces = valid_rows.groupBy(keys).agg(
        F.approx_count_distinct(F.xxhash64("vector")).alias("size")
    )
    spaces = materialize(spaces.withColumn("space", F.monotonically_increasing_id()))

    @F.arrow_udf("code binary, buckets array<long>")
    def encode(vectors: pa.Array, space_sizes: pa.Array) -> pa.Array:
        return search.encode(vectors, space_sizes)

    nodes = valid_rows.groupBy(*keys, "vector").agg(F.count("*").alias("copies"))
    encoded = lookup_join(nodes, spaces, keys, "inner").withColumn(
        "coded", encode("vector", "size")
    )
    id_columns = alias_columns(
        node=F.monotonically_increasing_id(), digest=_vector_digest()
    )
    attribute_columns = ["space", "dimensions", "copies", "vector", "coded.*"]
    return materialize(encoded.select(*id_columns, *attribute_columns))


def _assign_tiles(index: DataFrame, slice_rows: int) -> DataFrame:
    """Replicate each node's code to every tile it belongs to."""
    buckets = F.posexplode("buckets").alias("table", "bucket")
    entries = index.select("node", "code", "space", "dimensions", buckets)
    slice_counts = entries.groupBy(_BUCKET_KEYS).agg(
        F.ceil(F.count("*") / slice_rows).alias("slices")
    )
    return (
        lookup_join(
            entries, materialize(slice_counts.where("slices > 1")), _BUCKET_KEYS
        )
        .fillna({"slices": 1})
        .withColumn("slice", F.pmod(F.xxhash64("node"), "slices"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .withColumn("low_slice", F.least("slice", "other"))
        .withColumn("high_slice", F.greatest("slice", "other"))
        .select(*_TILE_KEYS, "slice", "node", "code")
    )


def cluster_embeddings(
    embeddings: DataFrame,
    *,
    min_cosine: float = 0.93,
    miss_rate: float = 1e-4,
    slice_rows: int = 1024,
    seed: int = 0,
    id_column: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """Return each row's id, ``n_links`` and ``component_id`` (its connected component's lowest id).

    Two vectors with the same label and dimension are linked if their double-precision cosine
    similarity is at least ``min_cosine``. There are no false positives, and a qualifying pair is
    missed with probability at most ``miss_rate``, regardless of table size. Each task compares
    about ``slice_rows`` by ``slice_rows`` vectors at a time.

    A row has no links if its label is null, or its vector is null, empty, all zeros or contains a
    null or non-finite value. Duplicate rows are preserved and link to each other. Rows with a
    null id still form links, but a non-null id takes precedence as the ``component_id``. Other
    columns are ignored, and empty input produces empty output.
    """
    if not (0 < min_cosine < 1 and 0 < miss_rate < 1 and slice_rows > 0):
        raise ValueError(
            "min_cosine and miss_rate must be between 0 and 1, and slice_rows above 0"
        )
    ship_library(embeddings.sparkSession)
    search = _SimilaritySearch(min_cosine, miss_rate, slice_rows, seed)
    rows = embeddings.select(*alias_columns(id=id_column, label=label, vector=vector))
    is_valid = F.coalesce(
        F.isnotnull("label") & _is_valid_vector(F.col("vector")), F.lit(False)
    )
    index = _build_index(rows.where(is_valid), search)

    tiles = _assign_tiles(index, slice_rows)
    candidates = tiles.groupBy(_TILE_KEYS).applyInArrow(
        lambda tile: search.suspects(tile), tiles.drop("code").schema
    )
    matches = materialize(
        skew_join(
            candidates,
            index.select("node", "code", "buckets", "copies", "vector"),
            "node",
        )
        .groupBy(_TILE_KEYS)
        .applyInArrow(
            lambda tile: search.verify(tile), "node long, links long, root long"
        )
    )

    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = index.join(link_counts, "node", "left").select(
        "digest", "node", (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links")
    )
    members = rows.where(is_valid).select("id", _vector_digest().alias("digest"))
    members = skew_join(members, nodes, "digest").drop("digest")
    edges = matches.where("node != root").selectExpr("node AS src", "root AS dst")
    clustered = with_component_ids(members, edges).drop("node")
    singletons = rows.where(~is_valid).selectExpr(
        "id", "0L AS n_links", "id AS component_id"
    )
    return clustered.unionByName(singletons).withColumnRenamed("id", id_column)
