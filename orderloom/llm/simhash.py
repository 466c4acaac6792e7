"""Near-duplicate detection with SimHash and covering locality-sensitive hashing (Pagh, 2016).

For any ``radius`` bit positions, a covering family of bit masks has a mask that clears them all.
Two fingerprints within that Hamming distance therefore collide under some mask, so there are no
false negatives.

Only fingerprints are shuffled, and they are deduplicated first. A hot bucket is split by a second
covering family over the bits in which its members can still differ. At radius 4 that leaves at
most 16 such bits, so every bucket fits in a task regardless of the number of near-duplicates.
A bucket emits at most one edge per member rather than all pairs.
"""

import random
from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from orderloom.functions.columns import ColumnOrName, collection_literal
from orderloom.llm.common.groups import merge_roots, with_component_ids
from orderloom.llm.common.rows import unwrap_rows, wrap_rows
from orderloom.llm.common.text import sanitize_text
from orderloom.llm.common.workers import ship_library
from orderloom.skew.groups import shuffle_partitions
from orderloom.skew.joins import lookup_join
from orderloom.sources.scratch import materialize, materialize_counting

FINGERPRINT_BITS = 64
HASH_SEED = 42
MAX_RADIUS = 6
HOT_BUCKET_THRESHOLD = 4096
_SHINGLES_PER_STEP = 50_000


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed integer: the bitwise majority of the shingles' XXH64 hashes."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    digests = map(xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    while chunk := b"".join(islice(digests, _SHINGLES_PER_STEP)):
        bits = np.unpackbits(np.frombuffer(chunk, np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    majority = np.packbits(2 * bit_counts > len(words) - width + 1)
    return int.from_bytes(majority.tobytes(), "big", signed=True)


def fingerprint_hex(value: ColumnOrName) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return F.lpad(F.lower(F.hex(value)), FINGERPRINT_BITS // 4, "0")


def covering_masks(radius: int, fixed_bits: int = 0) -> list[int]:
    """Return signed masks that keep ``fixed_bits``; for any ``radius`` other bits, one clears all.

    Every other position gets a non-zero code of ``radius + 1`` bits, and mask ``v`` keeps the
    positions whose code has an odd dot product with ``v``. The codes of ``radius`` positions cannot
    span the whole space, so some ``v`` is orthogonal to all of them.
    """
    vectors = range(1, 2 << radius)
    codes = random.Random(radius).sample(vectors, len(vectors))
    positions = [bit for bit in range(FINGERPRINT_BITS) if not fixed_bits >> bit & 1]
    bit_codes = [
        (1 << bit, codes[index % len(codes)]) for index, bit in enumerate(positions)
    ]
    masks = [
        sum(bit for bit, code in bit_codes if (code & v).bit_count() % 2)
        for v in vectors
    ]
    return [
        fixed_bits | bits for bits in np.array(masks, np.uint64).view(np.int64).tolist()
    ]


def _assign_buckets(
    fingerprints: DataFrame, radius: int, hot_bucket_threshold: int
) -> DataFrame:
    """Assign each distinct fingerprint (``node``) to its LSH buckets, identified by mask and key."""
    masks = covering_masks(radius)
    key = F.col("node").bitwiseAND(F.col("mask"))
    entries = fingerprints.select(
        "node", F.explode(collection_literal(masks, "array<long>")).alias("mask")
    )
    entries = entries.withColumn("key", key)
    hot_buckets, n_hot_buckets = materialize_counting(
        entries.groupBy("mask", "key")
        .count()
        .where(F.col("count") > hot_bucket_threshold),
        F.lit(True),
    )
    if not n_hot_buckets:
        return entries
    child_masks = {str(mask): covering_masks(radius, mask) for mask in masks}
    refined_masks = F.when(F.isnull("count"), F.array("mask")).otherwise(
        collection_literal(child_masks, "map<string,array<long>>")[
            F.col("mask").cast("string")
        ]
    )
    joined = lookup_join(entries, hot_buckets, ["mask", "key"])
    return joined.select("node", F.explode(refined_masks).alias("mask")).withColumn(
        "key", key
    )


def _find_spanning_links(
    nodes: np.ndarray, buckets: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Return spanning forest edges, comparing each bucket's entries at increasing offsets."""
    roots = np.arange(len(nodes))
    bucket_ends = np.searchsorted(buckets, buckets, side="right")
    left, offset = np.arange(len(nodes)), 1
    while len(left := left[left + offset < bucket_ends[left]]):
        differing_bits = (nodes[left] ^ nodes[left + offset]).view(np.uint64)
        matches = left[np.bitwise_count(differing_bits) <= radius]
        roots = merge_roots(roots, matches, matches + offset)
        offset += 1
    is_non_root = nodes != nodes[roots]
    return pa.record_batch(
        {"src": nodes[is_non_root], "dst": nodes[roots[is_non_root]]}
    )


def _link_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges within sorted buckets, carrying each batch's last bucket over to the next."""
    pending = np.empty((2, 0), np.int64)
    for batch in batches:
        entries = np.hstack(
            [pending, [batch["node"].to_numpy(), batch["mask"].to_numpy()]]
        )
        nodes, masks = entries
        is_bucket_start = (np.diff(masks) != 0) | (np.diff(nodes & masks) != 0)
        buckets = np.concatenate([[0], np.cumsum(is_bucket_start)])
        last_bucket_start = np.searchsorted(buckets, buckets[-1])
        yield _find_spanning_links(
            nodes[:last_bucket_start], buckets[:last_bucket_start], radius
        )
        pending = entries[:, last_bucket_start:]
    yield _find_spanning_links(pending[0], np.zeros(pending.shape[1], np.int64), radius)


def link_fingerprints(
    fingerprints: DataFrame,
    radius: int,
    hot_bucket_threshold: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return ``(src, dst)`` edges connecting ``node`` values within Hamming distance ``radius``."""
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"radius must be from 0 to {MAX_RADIUS}")
    bucket_keys = ["mask", F.col("node").bitwiseAND(F.col("mask"))]
    distinct_nodes = materialize(fingerprints.select("node").distinct())
    # The files are small relative to the work per row, so the scan alone gives too few tasks.
    distinct_nodes = distinct_nodes.repartition(
        shuffle_partitions(distinct_nodes), "node"
    )
    return (
        _assign_buckets(distinct_nodes, radius, hot_bucket_threshold)
        .select("node", "mask")
        .repartition(*bucket_keys)
        .sortWithinPartitions(*bucket_keys, "node")
        .mapInArrow(partial(_link_buckets, radius=radius), "src long, dst long")
    )


def cluster_by_simhash(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    radius: int = 4,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the lowest id in its component.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle, and tied bits are 0. Fingerprints within Hamming
    distance ``radius`` are connected.

    Null, empty and blank texts have fingerprint 0 and are clustered like any other. Long texts
    are not truncated. Duplicate rows are preserved. A row with a null id can connect other rows,
    but ``component_id`` is null only if all ids in the component are. Other columns are ignored,
    and empty input produces empty output.
    """
    ship_library(docs.sparkSession)

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(raw.as_py(), shingle_words) for raw in texts], pa.int64()
        )

    hashed = docs.select(id_column, simhash(sanitize_text(text).cast("binary")))
    members = materialize(hashed.toDF("id", "node"))
    components = with_component_ids(
        members, materialize(link_fingerprints(members, radius))
    )
    return components.select(
        F.col("id").alias(id_column), F.col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    radius: int = 4,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``cluster_by_simhash`` cluster.

    The row with the lowest id is kept. Null ids sort last, and ties are broken by a hash of the
    text. Texts are not shuffled if few rows are dropped; otherwise they are shuffled by id, never
    by cluster.
    """
    doc_id = F.col(id_column)
    row_key = F.struct(
        doc_id.isNull().alias("is_null"),
        doc_id.alias("id"),
        F.xxhash64(text).alias("hash"),
    )
    keyed = wrap_rows(docs, identity=row_key, text=text)
    clusters = cluster_by_simhash(
        keyed, shingle_words=shingle_words, radius=radius, id_column="identity"
    )
    duplicate_keys, n_tied_keys = materialize_counting(
        clusters.groupBy("identity", F.expr("identity = component_id AS is_first"))
        .count()
        .where("count > 1 OR NOT is_first"),
        F.col("is_first"),
    )
    keyed = keyed.drop("text")
    deduplicated = lookup_join(keyed, duplicate_keys, "identity", "left_anti")
    if n_tied_keys:
        tied_rows = lookup_join(
            keyed, duplicate_keys.where("is_first"), "identity", "left_semi"
        )
        deduplicated = deduplicated.union(tied_rows.dropDuplicates(["identity"]))
    return unwrap_rows(deduplicated)
