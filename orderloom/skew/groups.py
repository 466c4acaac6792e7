"""Row numbers, running sums and lag values within groups of any size.

A window function processes each group in a single task. That is cheapest for ordinary groups but
does not scale to one that holds a third of a table. ``SkewedGroups`` separates the two cases:
ordinary groups use a plain window, while hot groups are range-partitioned into slices that are
scanned in parallel and then combined. Both paths produce the same results.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.skew.joins import skew_join
from orderloom.sources.scratch import checkpoint

HOT_ROWS_SETTING = "spark.orderloom.minHotGroupRows"
DEFAULT_HOT_ROWS = 10_000
SAMPLED_ROWS_PER_HOT_GROUP = 100

Transform = Callable[[DataFrame], DataFrame]


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def min_hot_rows(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))


def sample_group_sizes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sample the keys, with each sampled row's weight in the ``rows`` column."""
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_GROUP / min_hot_rows(df))
    return (
        df.select(*keys)
        .sample(fraction, seed=0)
        .withColumn("rows", F.lit(1 / fraction))
    )


def find_hot_keys(sizes: DataFrame, keys: list[str]) -> DataFrame | None:
    """Return the keys whose summed ``rows`` exceed half an average shuffle partition, or None.

    There are at most two such keys per partition, so they are safe to collect and broadcast.
    """
    max_hot_keys = 2 * shuffle_partitions(sizes)
    largest_groups = (
        sizes.groupingSets([keys, []], *keys)
        .agg(F.sum("rows").alias("rows"), F.grouping_id().alias("is_total"))
        .where(F.col("rows") >= min_hot_rows(sizes))
        .orderBy(F.desc("is_total"), F.desc("rows"))
        .limit(max_hot_keys + 1)
        .toArrow()
    )
    total_rows, *row_counts = largest_groups["rows"].to_pylist() or [0]
    hot_count = sum(row_count * max_hot_keys > total_rows for row_count in row_counts)
    if not hot_count:
        return None
    return sizes.sparkSession.createDataFrame(
        largest_groups.slice(1, hot_count).select(keys)
    )


@dataclass(frozen=True)
class SkewedGroups:
    """A DataFrame split into its ordinary groups and its hot groups, if any."""

    keys: list[str]
    ordinary: DataFrame
    hot: DataFrame | None

    @classmethod
    def split(
        cls, df: DataFrame, keys: Sequence[str], sizes: DataFrame | None = None
    ) -> SkewedGroups:
        """Split ``df`` by estimated group size. Misclassifying a group only affects performance.

        By default ``df`` is sampled. If it is expensive to compute, pass ``sizes``, a DataFrame
        of the keys and a ``rows`` count, so that ``df`` is computed only once.
        """
        keys = list(keys)
        hot_keys = find_hot_keys(
            sample_group_sizes(df, keys) if sizes is None else sizes, keys
        )
        if hot_keys is None:
            return cls(keys, df, None)
        hot_flags = F.broadcast(hot_keys.withColumn("_hot", F.lit(1)))
        flagged = skew_join(df, hot_flags, keys, "left", null_safe=True)
        if sizes is not None:
            flagged = checkpoint(flagged)
        ordinary = flagged.where("_hot IS NULL")
        hot = flagged.where("_hot IS NOT NULL")
        return cls(keys, ordinary.drop("_hot"), hot.drop("_hot"))

    def map(
        self, ordinary: Transform | None = None, hot: Transform | None = None
    ) -> SkewedGroups:
        """Transform the ordinary groups, the hot groups, or both."""
        return SkewedGroups(
            self.keys,
            ordinary(self.ordinary) if ordinary else self.ordinary,
            hot(self.hot) if hot and self.hot is not None else self.hot,
        )

    def scan(
        self,
        order_by: Sequence[str],
        *,
        running: Mapping[str, Column] | None = None,
        total: Mapping[str, Column] | None = None,
        previous: Sequence[str] = (),
    ) -> SkewedGroups:
        """Compute window columns per group, sorted by ``order_by`` ascending with nulls first.

        ``running`` adds cumulative sums including the current row, and ``total`` adds group
        totals; their values must not be null. ``previous`` adds a struct of that name with the
        given columns from the preceding row, null on a group's first row. Rows that tie on
        ``order_by`` cannot be split across tasks, so it should uniquely identify a row.
        """
        scan = _PrefixScan(
            self.keys, list(order_by), running or {}, total or {}, list(previous)
        )
        return self.map(scan.whole_groups, scan.sliced_groups)

    def number(self, order_by: Sequence[str], output_col: str) -> SkewedGroups:
        """Add a 1-based row number within each group."""
        return self.scan(order_by, running={output_col: F.lit(1)})

    def rows(self) -> DataFrame:
        return (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )


@dataclass(frozen=True)
class _PrefixScan:
    keys: list[str]
    order: list[str]
    running: Mapping[str, Column]
    total: Mapping[str, Column]
    previous: list[str]

    def whole_groups(self, df: DataFrame) -> DataFrame:
        return self._windowed(df, self.keys, self.total)

    def sliced_groups(self, df: DataFrame) -> DataFrame:
        slice_count = shuffle_partitions(df)
        # Range boundaries are sampled. Checkpoint so that both consumers see the same slices.
        sliced = checkpoint(
            df.repartitionByRange(slice_count, *self.keys, *self.order).withColumn(
                "_slice", F.spark_partition_id()
            )
        )
        slice_keys = [*self.keys, "_slice"]
        partial_results = self._windowed(
            sliced.repartitionById(slice_count, "_slice"), slice_keys, {}
        )
        # Slices are ranges, so there is at most one carry row per slice plus one per hot key.
        carry = F.broadcast(self._carry(sliced))
        merged_columns = {
            name: F.col(name) + F.col(f"_carry.{name}") for name in self.running
        }
        merged_columns |= {name: F.col(f"_carry.{name}") for name in self.total}
        if self.previous:
            merged_columns["previous"] = F.coalesce("previous", "_carry.previous")
        return (
            skew_join(partial_results, carry, slice_keys, null_safe=True)
            .withColumns(merged_columns)
            .drop("_slice", "_carry")
        )

    def _windowed(
        self, df: DataFrame, keys: list[str], total: Mapping[str, Column]
    ) -> DataFrame:
        window = Window.partitionBy(keys).orderBy(self.order)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        window_columns = {
            name: F.sum(value).over(running_window)
            for name, value in self.running.items()
        }
        window_columns |= {
            name: F.sum(value).over(full_window) for name, value in total.items()
        }
        if self.previous:
            window_columns["previous"] = F.lag(F.struct(self.previous)).over(window)
        return df.withColumns(window_columns)

    def _carry(self, sliced: DataFrame) -> DataFrame:
        """Compute each slice's carry: running offsets, group totals and the preceding row."""
        sums = {**self.running, **self.total}
        slice_aggs = [F.sum(value).alias(name) for name, value in sums.items()]
        window = Window.partitionBy(self.keys).orderBy("_slice")
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        carry_columns = [
            F.zeroifnull(F.sum(name).over(preceding_window)).alias(name)
            for name in self.running
        ]
        carry_columns += [
            F.sum(name).over(full_window).alias(name) for name in self.total
        ]
        if self.previous:
            slice_aggs.append(
                F.max_by(F.struct(self.previous), F.struct(self.order)).alias("_last")
            )
            carry_columns.append(F.lag("_last").over(window).alias("previous"))
        return (
            sliced.groupBy(*self.keys, "_slice")
            .agg(*slice_aggs)
            .select(*self.keys, "_slice", F.struct(carry_columns).alias("_carry"))
        )
