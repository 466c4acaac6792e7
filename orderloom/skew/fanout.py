"""Fan-out joins, where a key can produce far more output rows than it has input rows.

Adaptive query execution splits a join by input size, so a key with 500 left rows and 600 right
rows stays in one task. ``JoinTiling`` uses the product instead: both sides of a hot key are salted
into buckets, and each pair of buckets (a tile) is joined separately. The result is the same as a
plain join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.columns import ColumnOrName, column
from orderloom.skew.groups import min_hot_rows, shuffle_partitions
from orderloom.skew.joins import lookup_join, with_unmatched
from orderloom.sources.scratch import materialize_counting

TILES_PER_PARTITION = 4
COPIES_PER_CHUNK = 65_536
_LEFT, _RIGHT = _AXES = ["_left_part", "_right_part"]


def estimate_join_cost(*counts: ColumnOrName) -> Column:
    """Multiply the sides' row counts. An empty side counts as 1, as it still costs a shuffle."""
    factors = [F.greatest(column(count).cast("double"), F.lit(1.0)) for count in counts]
    return reduce(lambda product, factor: product * factor, factors)


@dataclass(frozen=True)
class JoinTiling:
    """A salted join plan. ``grid`` holds each side's bucket count per hot key, if there are any."""

    keys: list[str]
    grid: DataFrame | None = None

    @classmethod
    def plan(
        cls,
        counts: DataFrame,
        keys: Sequence[str],
        left_count: ColumnOrName,
        right_count: ColumnOrName,
    ) -> JoinTiling:
        """Plan the tiling from per-key row counts. Inaccurate counts only affect performance."""
        num_tiles = F.least(
            F.ceil(estimate_join_cost(left_count, right_count) / min_hot_rows(counts)),
            F.lit(TILES_PER_PARTITION * shuffle_partitions(counts)),
        )
        # Square tiles minimize row replication.
        ideal_left_buckets = F.ceil(
            F.sqrt(
                num_tiles
                * estimate_join_cost(left_count)
                / estimate_join_cost(right_count)
            )
        )
        left_buckets = F.least(ideal_left_buckets, num_tiles)
        grid = counts.where(num_tiles > 1).select(
            *keys, left_buckets, F.ceil(num_tiles / left_buckets)
        )
        grid, hot_count = materialize_counting(grid.toDF(*keys, *_AXES), F.lit(True))
        return cls(list(keys), grid if hot_count else None)

    def join(
        self, left: DataFrame, right: DataFrame, *lookup_dfs: DataFrame
    ) -> DataFrame:
        """Join both sides and any ``lookup_dfs`` (unique on the keys), with one shuffle each.

        Identical rows on a side hash to the same bucket, so each side should include an id.
        """
        sides, join_keys = [left, right, *lookup_dfs], self.keys
        if self.grid is not None:
            axes = [_LEFT, _RIGHT, *[None] * len(lookup_dfs)]
            sides, join_keys = list(map(self._deal, sides, axes)), self.keys + _AXES
        return reduce(lambda joined, side: joined.join(side, join_keys), sides).drop(
            *_AXES
        )

    def left_join(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Like ``join``, but also keep each unmatched left row once, padded with nulls."""
        if self.grid is None:
            return left.join(right, self.keys, "left")
        return with_unmatched(self.join(left, right), left, right, self.keys)

    def _deal(self, df: DataFrame, salt_axis: str | None) -> DataFrame:
        """Hash each row to one bucket on ``salt_axis`` and replicate it along any other axis."""
        row_hash = F.xxhash64(*df.columns)
        salted = lookup_join(df, self.grid, self.keys).fillna(1, _AXES)
        for axis in _AXES:
            all_buckets = F.explode(F.sequence(F.lit(0), F.col(axis) - 1))
            salted = salted.withColumn(
                axis, F.pmod(row_hash, axis) if axis == salt_axis else all_buckets
            )
        # An explicit partition count stops Spark from coalescing the small partitions.
        return salted.repartition(shuffle_partitions(df), *self.keys, *_AXES)


def fanout_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a tiled inner join. Both sides are counted first, so they should be cheap to read."""
    sides = [
        df.select(*keys, F.lit(df is left).alias("is_left")) for df in (left, right)
    ]
    counts = sides[0].union(sides[1]).groupBy(*keys)
    counts = counts.agg(
        F.expr("count_if(is_left) AS left"), F.expr("count_if(!is_left) AS right")
    )
    return JoinTiling.plan(counts, keys, "left", "right").join(left, right)


def replicate_without_shuffle(df: DataFrame, num_copies: ColumnOrName) -> DataFrame:
    """Replicate each row ``num_copies`` times without a shuffle. The count must be at least 1."""
    return df.withColumn("_copy", F.explode(F.sequence(F.lit(1), num_copies))).drop(
        "_copy"
    )


def replicate_with_shuffle(df: DataFrame, num_copies: str) -> DataFrame:
    """Replicate rows with large copy counts by first distributing chunks across all tasks."""
    last_chunk = F.expr(f"({num_copies} - 1) DIV {COPIES_PER_CHUNK}")
    chunk_size = F.least(
        F.col(num_copies) - F.col("_lot") * COPIES_PER_CHUNK, F.lit(COPIES_PER_CHUNK)
    )
    chunks = df.withColumn("_lot", F.explode(F.sequence(F.lit(0), last_chunk)))
    return replicate_without_shuffle(
        chunks.repartition(shuffle_partitions(df)), chunk_size
    ).drop("_lot")
