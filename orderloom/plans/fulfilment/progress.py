"""Fulfilment funnel, on-time shipping and order backlog reports."""

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.columns import alias_columns
from orderloom.functions.text import has_booking, format_yes_no
from orderloom.functions.times import utc_day, utc_month
from orderloom.operators.master import entries
from orderloom.operators.milestones import with_milestones
from orderloom.operators.selection import sold_orders
from orderloom.plans.defaults import FIRST_DAY, LAST_DAY
from orderloom.sources.tables import Source, Tables

# Maps each funnel step to the milestone column that marks its completion.
FUNNEL = {
    "paid": "paid_date",
    "picked": "finish_pick_date",
    "packed": "finish_pack_date",
    "shipped": "ship_date",
    "completed": "complete_date",
}


def fulfilment_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders completing each step in sequence, and cancellations, per month and channel."""
    tables = Tables.open(spark, source)
    milestones = list(FUNNEL.values())
    orders = with_milestones(
        tables.salesorder_header, tables.salesorder_status, *milestones, "cancel_date"
    )
    conditions = [F.isnotnull(milestones[0])]
    for previous, current in pairwise(milestones):
        conditions.append(conditions[-1] & (F.col(current) >= F.col(previous)))
    return orders.groupBy(
        utc_month("transaction_date").alias("sale_month"), "source"
    ).agg(
        F.count("*").alias("order_count"),
        *[
            F.count_if(cond).alias(f"{step}_count")
            for step, cond in zip(FUNNEL, conditions)
        ],
        F.count("cancel_date").alias("cancelled_count"),
    )


def ship_deadline_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count on-time, late and unshipped sold orders per due month, warehouse and booking flag."""
    tables = Tables.open(spark, source)
    orders = sold_orders(tables.salesorder_header, tables.master_data).where(
        "due_date IS NOT NULL"
    )
    return (
        with_milestones(orders, tables.salesorder_status, "ship_date")
        .groupBy(
            utc_month("due_date").alias("due_month"),
            "location_id",
            format_yes_no(has_booking()).alias("has_booking"),
        )
        .agg(
            F.expr("count_if(ship_date <= due_date) AS on_time_count"),
            F.expr("count_if(ship_date > due_date) AS late_count"),
            F.expr("count_if(ship_date IS NULL) AS unshipped_count"),
        )
        .withColumn(
            "late_share", F.expr("try_divide(late_count, on_time_count + late_count)")
        )
    )


def order_backlog_daily(
    spark: SparkSession,
    source: Source,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Count paid orders awaiting shipment, and how many are overdue, per warehouse and day.

    To avoid exploding orders into one row per day, each order emits a +1 delta on the day it
    opens and a -1 delta on the day it ships or is cancelled. A running sum over the calendar
    gives the daily counts.
    """
    tables = Tables.open(spark, source)
    orders = with_milestones(
        tables.salesorder_header,
        tables.salesorder_status,
        "paid_date",
        "ship_date",
        "cancel_date",
    )
    intervals = orders.where("paid_date IS NOT NULL").select(
        "location_id",
        *alias_columns(
            opens=F.greatest(utc_day("paid_date"), F.lit(first_day)),
            closes=F.least(
                utc_day("ship_date"),
                utc_day("cancel_date"),
                F.date_add(F.lit(last_day), 1),
            ),
            due=utc_day("due_date"),
        ),
    )
    deltas = (
        intervals.where("opens < closes")
        .withColumn("overdue", F.expr("IF(due < closes, greatest(opens, due), closes)"))
        .selectExpr(
            "location_id",
            "stack(3, opens, 1, 0, overdue, 0, 1, closes, -1, -1) AS (backlog_day, open, overdue)",
        )
        .groupBy("location_id", "backlog_day")
        .agg(*alias_columns(open=F.sum("open"), overdue=F.sum("overdue")))
    )
    calendar = entries(tables.master_data, "location").withColumn(
        "backlog_day", F.explode(F.sequence(F.lit(first_day), F.lit(last_day)))
    )
    window = Window.partitionBy("location_id").orderBy("backlog_day")
    running_counts = {
        f"{name}_count": F.sum(F.zeroifnull(name)).over(window)
        for name in ("open", "overdue")
    }
    return calendar.join(deltas, calendar.columns, "left").select(
        *calendar.columns, *alias_columns(**running_counts)
    )
