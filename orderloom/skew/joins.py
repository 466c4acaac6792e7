"""Join helpers for potentially skewed keys.

These are unnecessary when both DataFrames are unique on the join key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.sources.scratch import materialize

BROADCAST_LIMIT_SETTING = "spark.orderloom.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 10 * 1024 * 1024
PREFILTER_RATIO = 20

Keys = str | Sequence[str]


def _as_list(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: Keys,
    how: str = "inner",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Run an equi-join whose skewed partitions adaptive query execution can always split.

    Spark splits a partition only if both inputs come directly from a shuffle and nothing
    downstream relies on the join's partitioning. An adjacent aggregate or join on the same key
    silently prevents this. Deriving a key column for this join alone avoids both cases.

    Inner joins may be skewed on either side, other join types only on the left. With
    ``null_safe``, null keys match each other.
    """
    keys = _as_list(on)
    if null_safe:
        join_tag = F.struct(*keys)
        tagged_right = right.withColumn("_join_tag", join_tag).drop(*keys)
        return (
            left.withColumn("_join_tag", join_tag)
            .join(tagged_right, "_join_tag", how)
            .drop("_join_tag")
        )
    for key in keys:
        if left.schema[key].simpleString() != right.schema[key].simpleString():
            raise TypeError(f"join key {key} must have the same type on both sides")
    join_tag = F.hash(*keys)
    return (
        left.withColumn("_join_tag", join_tag)
        .join(right.withColumn("_join_tag", join_tag), [*keys, "_join_tag"], how)
        .drop("_join_tag")
    )


def skewed_left_join(left: DataFrame, right: DataFrame, on: Keys) -> DataFrame:
    """Run a left join that also handles skew on the right side.

    Spark cannot split the right side of a left join, so this runs an inner join and unions
    the result with the unmatched left rows.
    """
    return with_unmatched(skew_join(left, right, on), left, right, on)


def with_unmatched(
    matched: DataFrame, left: DataFrame, right: DataFrame, on: Keys
) -> DataFrame:
    """Build a left join by adding unmatched left rows to the inner join result ``matched``."""
    unmatched = skew_join(left, right.select(_as_list(on)).distinct(), on, "left_anti")
    return matched.unionByName(unmatched, allowMissingColumns=True)


def _estimated_bytes(rows: DataFrame) -> int:
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(rows: DataFrame) -> bool:
    """Return whether Spark's file-based size estimate is within the broadcast limit."""
    limit = rows.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
    )
    return _estimated_bytes(rows) <= int(limit)


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Keys,
    how: str = "left",
    base_df: DataFrame | None = None,
) -> DataFrame:
    """Join a lookup table that is unique on the key: broadcast if small, shuffled otherwise.

    Spark cannot estimate the size of a table that is itself a join result. In that case pass
    ``base_df``, whose rows are a superset of the lookup's, to use its size instead.
    """
    if is_small(lookup_df if base_df is None else base_df):
        return rows.join(F.broadcast(lookup_df), _as_list(on), how)
    return skew_join(rows, lookup_df, on, how)


def should_prefilter(table: DataFrame, keys_df: DataFrame, key: str) -> bool:
    """Return whether only ``keys_df`` is broadcastable and ``table`` is far larger than the keys."""
    if is_small(table) or not is_small(keys_df):
        return False
    return _estimated_bytes(table) > PREFILTER_RATIO * _estimated_bytes(
        keys_df.select(key)
    )


def prefilter(table: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter a large table with a broadcast semi-join on ``keys_df``, ahead of a shuffle join.

    If prefiltering is not worthwhile, the table is returned unchanged.
    """
    if not should_prefilter(table, keys_df, key):
        return table
    return table.join(F.broadcast(keys_df.select(key).distinct()), key, "left_semi")


def prefilter_and_materialize(
    table: DataFrame, keys_df: DataFrame, key: str
) -> DataFrame:
    """Apply ``prefilter`` and materialize if filtered, for reuse or for filtering other tables."""
    filtered = prefilter(table, keys_df, key)
    return table if filtered is table else materialize(filtered)
