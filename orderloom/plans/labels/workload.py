"""Estimate label row counts per order and request to choose join and partitioning strategies.

Order lines fan out per record, request, component and, in one layout, picklist. A few hundred of
each can cause a row explosion from a small input, so they are counted up front using only the ID
columns. The counts affect only how work is partitioned, never the output.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.columns import alias_columns
from orderloom.functions.text import order_no
from orderloom.skew.fanout import JoinTiling, estimate_join_cost
from orderloom.skew.groups import SkewedGroups, find_hot_keys, min_hot_rows
from orderloom.skew.joins import lookup_join, skew_join
from orderloom.sources.scratch import checkpoint, materialize_counting

LABEL_KEY = ["request_id", "order_no"]
_ORDER_KEY = ["salesorder_id"]


@dataclass(frozen=True)
class Workload:
    """Label partitioning plan. ``label_sizes`` is None if each request fits in a single task."""

    picklist_tiles: JoinTiling
    record_tiles: JoinTiling
    label_sizes: DataFrame | None

    @classmethod
    def measure(
        cls,
        orders: DataFrame,
        records: DataFrame,
        lines: DataFrame,
        picks: DataFrame | None = None,
    ) -> Workload:
        """Estimate the fan-out of each order's ``lines`` per record and picklist in ``picks``."""
        ids = records.selectExpr(
            *_ORDER_KEY, "true AS is_record", "bigint(NULL) AS picklist_id"
        )
        ids = ids.union(lines.selectExpr(*_ORDER_KEY, "false", "NULL"))
        if picks is not None:
            ids = ids.union(picks.selectExpr(*_ORDER_KEY, "NULL", "picklist_id"))
        counts = ids.dropna(subset=_ORDER_KEY).groupBy(_ORDER_KEY)
        counts = counts.agg(
            *alias_columns(
                records=F.expr("count_if(is_record)"),
                lines=F.expr("count_if(NOT is_record)"),
                picklists=F.approx_count_distinct("picklist_id", 0.2),
            )
        )
        is_hot = estimate_join_cost("records", "lines", "picklists") > min_hot_rows(
            counts
        )
        counts, hot_count = materialize_counting(counts, is_hot)

        rows_per_record = estimate_join_cost("lines", "picklists")
        tilings = [
            (
                JoinTiling.plan(counts, _ORDER_KEY, *sides)
                if hot_count
                else JoinTiling(_ORDER_KEY)
            )
            for sides in (("lines", "picklists"), ("records", rows_per_record))
        ]
        sizes = lookup_join(
            records.select("request_id", *_ORDER_KEY), counts, _ORDER_KEY, "inner"
        )
        sizes = sizes.withColumn("rows", rows_per_record)
        if find_hot_keys(sizes, ["request_id"]) is None:
            return cls(*tilings, None)
        order_numbers = orders.select(*_ORDER_KEY, order_no().alias("order_no"))
        return cls(*tilings, skew_join(sizes, order_numbers, _ORDER_KEY))

    def labels(self, df: DataFrame) -> SkewedGroups:
        """Repartition once so that merging, numbering and sorting need no further shuffle.

        Partition by request unless one is too large for a single task. In that case,
        range-partition by label key and isolate oversized labels as hot groups.
        """
        if self.label_sizes is None:
            return SkewedGroups(LABEL_KEY, df.repartition("request_id"), None)
        labels = SkewedGroups.split(df, LABEL_KEY, self.label_sizes)
        if labels.hot is None:
            # Range sampling rereads the input, which is only materialized if hot labels were split.
            labels = labels.map(ordinary=checkpoint)
        return labels.map(
            ordinary=lambda non_skewed: non_skewed.repartitionByRange(*LABEL_KEY)
        )

    def sort(self, df: DataFrame, row_key: Sequence[str]) -> DataFrame:
        """Sort each request's rows by order number and ``row_key``, keeping them contiguous."""
        sort_fn = df.sortWithinPartitions if self.label_sizes is None else df.orderBy
        return sort_fn(*LABEL_KEY, *row_key)
