"""Courier manifest and cash-on-delivery (COD) collection reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions import payment, shipping
from orderloom.functions.columns import alias_columns, sum_or_zero
from orderloom.functions.items import line_weight
from orderloom.functions.times import utc_day
from orderloom.operators.milestones import with_milestones
from orderloom.operators.selection import sold_orders
from orderloom.plans.labels.blocks import printable_items
from orderloom.skew.joins import skew_join
from orderloom.sources.tables import Source, Tables


def courier_manifest(spark: SparkSession, source: Source) -> DataFrame:
    """Build the daily manifest per warehouse and courier: one row per parcel, with its weight.

    Parcels are identified by tracking number. Lines without one are excluded.
    """
    tables = Tables.open(spark, source)
    orders = sold_orders(tables.salesorder_header, tables.master_data)
    orders_with_rts = with_milestones(orders, tables.salesorder_status, "rts_date")
    lines = (
        skew_join(
            tables.salesorder_detail,
            orders_with_rts.where("rts_date IS NOT NULL"),
            "salesorder_id",
        )
        .withColumn("tracking", shipping.tracking(header_first=True))
        .where("tracking != ''")
    )
    return (
        skew_join(
            lines, printable_items(tables.item, tables.master_data), "item_id", "left"
        )
        .groupBy(
            utc_day("rts_date").alias("rts_day"),
            "location_id",
            F.lower("shipper").alias("shipper"),
            "tracking",
        )
        .agg(
            *alias_columns(
                order_count=F.count_distinct("salesorder_id"),
                line_count=F.count("*"),
                berat=sum_or_zero(line_weight(), 6),
                unweighed_count=F.count_if(line_weight().isNull()),
            )
        )
    )


def cod_collection(spark: SparkSession, source: Source) -> DataFrame:
    """Compute total and outstanding COD amounts per courier and shipping day.

    Each order is counted once and attributed to the first non-null shipper among its lines.
    """
    tables = Tables.open(spark, source)
    orders = sold_orders(tables.salesorder_header, tables.master_data)
    orders = orders.where(payment.is_cash_on_delivery()).withColumn(
        "due", payment.order_total()
    )
    couriers = (
        tables.salesorder_detail.where("shipper IS NOT NULL")
        .groupBy("salesorder_id")
        .agg(F.lower(F.min_by("shipper", "salesorder_detail_id")).alias("shipper"))
    )
    return (
        with_milestones(orders, tables.salesorder_status, "ship_date", "complete_date")
        .where("ship_date IS NOT NULL")
        .join(couriers, "salesorder_id", "left")
        .groupBy(utc_day("ship_date").alias("ship_day"), "shipper")
        .agg(
            *alias_columns(
                order_count=F.count("*"),
                cod_amount=sum_or_zero("due", 2),
                open_amount=sum_or_zero(
                    F.expr("IF(complete_date IS NULL, due, NULL)"), 2
                ),
            )
        )
    )
