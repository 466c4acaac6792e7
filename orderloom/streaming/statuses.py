"""Streaming jobs over the order status log."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.columns import alias_columns
from orderloom.functions.times import add_hours, utc_hour
from orderloom.operators.milestones import (
    current_action,
    is_milestone_action,
    pivot_milestones,
)
from orderloom.skew.joins import prefilter, skew_join
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import Source
from orderloom.streaming.job import StreamJob

ORDER_KEY = ["salesorder_id"]


class OrderStatusStream(StreamJob):
    """Track each order's milestones and current action."""

    inputs = ("salesorder_status",)

    def changes(self, status_log: DataFrame) -> DataFrame:
        return pivot_milestones(status_log).withColumn(
            "current_action", current_action()
        )

    def store(self, changes: DataFrame, batch_id: int) -> None:
        self.table("orders", ORDER_KEY).apply(batch_id, changes)

    def result(self) -> DataFrame:
        return self.table("orders", ORDER_KEY).read()


class WarehouseThroughputStream(StreamJob):
    """Count hourly picks, packs and shipments per warehouse, deduplicating redelivered events."""

    inputs = ("salesorder_status",)

    KEYS = ["hour_start", "location_id"]
    COUNTS = {
        "picked_count": "finish_pick_date",
        "packed_count": "finish_pack_date",
        "shipped_count": "ship_date",
    }

    def changes(self, status_log: DataFrame) -> DataFrame:
        is_counted = is_milestone_action(*self.COUNTS.values()) & F.isnotnull(
            "created_date"
        )
        # An event is new if it has appeared only in the current batch. Unlike dropDuplicates,
        # an aggregation collapses duplicate events before the shuffle.
        return (
            status_log.where(is_counted)
            .withColumn("batch_time", F.current_timestamp())
            .groupBy("salesorder_id", "action_id", "created_date")
            .agg(F.expr("min(batch_time) = max(batch_time) AS is_new"))
            .where("is_new")
        )

    def store(self, changes: DataFrame, batch_id: int) -> None:
        table = self.table("hours", self.KEYS)
        orders = self.static_tables().salesorder_header.select(
            "salesorder_id", "location_id"
        )
        hourly_counts = (
            skew_join(
                changes, prefilter(orders, changes, "salesorder_id"), ORDER_KEY, "left"
            )
            .withColumn("hour_start", utc_hour("created_date"))
            .groupBy(self.KEYS)
            .agg(
                *[
                    F.count_if(is_milestone_action(milestone)).alias(name)
                    for name, milestone in self.COUNTS.items()
                ]
            )
        )
        if table.exists:
            hourly_counts = materialize(hourly_counts)
            stored_counts = self._per_hour(table.versions(hourly_counts), F.max)
            hourly_counts = self._per_hour(
                hourly_counts.unionByName(stored_counts), F.sum
            )
        table.apply(batch_id, hourly_counts)

    def result(self) -> DataFrame:
        return self.table("hours", self.KEYS).read()

    def _per_hour(
        self, counts: DataFrame, agg_func: Callable[[str], Column]
    ) -> DataFrame:
        return counts.groupBy(self.KEYS).agg(
            *[agg_func(name).alias(name) for name in self.COUNTS]
        )


class OverdueOrdersStream(StreamJob):
    """Maintain alerts for orders not handled within ``allowed_hours`` of payment.

    The event-time clock is the maximum event time seen so far. Each batch re-evaluates the
    orders it contains, so a late-arriving event can retract an alert. Orders with no new events
    stay in the ``watched`` table and are evaluated once the clock passes their deadline.
    """

    inputs = ("salesorder_status",)
    allowed_hours = 24

    def changes(self, status_log: DataFrame) -> DataFrame:
        def earliest_event_time(*milestones: str) -> Column:
            return F.min(
                F.when(is_milestone_action(*milestones), F.col("created_date"))
            )

        return status_log.groupBy(ORDER_KEY).agg(
            *alias_columns(
                first_paid_date=earliest_event_time("paid_date"),
                deadline=add_hours(
                    earliest_event_time("paid_date"), self.allowed_hours
                ),
                handled_date=earliest_event_time(
                    "rts_date", "ship_date", "cancel_date"
                ),
                latest_micros=F.max(F.unix_micros("created_date")),
            )
        )

    def store(self, changes: DataFrame, batch_id: int) -> None:
        alerts = self.table("alerts", ORDER_KEY)
        watched = self.table("watched", ORDER_KEY)
        prev_clock = alerts.notes.get("clock_micros")
        max_event_time = F.greatest(
            F.max("latest_micros"), F.lit(prev_clock).cast("bigint")
        )
        clock = changes.agg(max_event_time).first()[0]

        def due_before(micros: int | None) -> Column:
            return F.col("deadline") < F.timestamp_micros(F.lit(micros).cast("bigint"))

        is_unhandled = F.expr("handled_date IS NULL OR handled_date > deadline")
        orders = changes.where("deadline IS NOT NULL").drop("latest_micros")
        watched.apply(batch_id, orders, deleted=~is_unhandled | due_before(clock))
        if prev_clock is not None:
            orders = orders.union(
                watched.read().where(due_before(clock) & ~due_before(prev_clock))
            )
        alerts.apply(
            batch_id,
            orders,
            deleted=~(is_unhandled & due_before(clock)),
            clock_micros=clock,
        )

    def result(self) -> DataFrame:
        return self.table("alerts", ORDER_KEY).read()


def stream_order_status(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Process new status events and return each order's milestones and current action."""
    return OrderStatusStream(spark, source, output).catch_up()


def stream_warehouse_throughput(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Process new status events and return the hourly counts per warehouse."""
    return WarehouseThroughputStream(spark, source, output).catch_up()


def stream_overdue_orders(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Process new status events and return the active overdue alerts."""
    return OverdueOrdersStream(spark, source, output).catch_up()
