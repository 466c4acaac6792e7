"""Order-level reports on status, milestones and sales eligibility."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.text import has_booking, format_yes_no
from orderloom.operators.master import with_channel_name, with_channel_status
from orderloom.operators.milestones import pivot_milestones
from orderloom.operators.selection import Scope, filter_reportable_orders, sold_orders
from orderloom.plans.defaults import SCOPE
from orderloom.sources.tables import Source, Tables


def booking_flag(spark: SparkSession, source: Source) -> DataFrame:
    """Flag whether each order has an express booking number, as 'Ya' (yes) or 'Tidak' (no)."""
    orders = Tables.open(spark, source).salesorder_header
    return orders.select(
        "salesorder_id", format_yes_no(has_booking()).alias("has_booking"), "booking_no"
    )


def order_status_pivot(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot the status log to the latest timestamp of each of the nine milestones per order."""
    return pivot_milestones(Tables.open(spark, source).salesorder_status)


def channel_status_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Look up the channel name and channel status mapping for each order."""
    tables = Tables.open(spark, source)
    orders = with_channel_name(tables.salesorder_header, tables.master_data)
    return with_channel_status(orders, tables.master_data).select(
        "salesorder_id",
        "source",
        "channel_status",
        "channel_name",
        "status_mp",
        "internal_status",
    )


def paid_active_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders that count as sales (paid, not cancelled) across all dates and warehouses."""
    tables = Tables.open(spark, source)
    return sold_orders(tables.salesorder_header, tables.master_data).select(
        "salesorder_id",
        "salesorder_no",
        "transaction_date",
        "source",
        "store_id",
        "location_id",
        "contact_id",
        "grand_total",
    )


def reportable_orders(
    spark: SparkSession, source: Source, scope: Scope = SCOPE
) -> DataFrame:
    """Filter sold orders by the scope's period and warehouses and by channel visibility rules."""
    tables = Tables.open(spark, source)
    return filter_reportable_orders(
        tables.salesorder_header, tables.master_data, scope
    ).select(
        "salesorder_id", "salesorder_no", "transaction_date", "source", "location_id"
    )
