"""Reconciliation of amounts and quantities across tables."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions import money
from orderloom.functions.columns import alias_columns, sum_or_zero, to_max_decimal
from orderloom.operators.costs import with_average_cost, with_ledger_cost
from orderloom.operators.selection import filter_by_orders, sold_orders
from orderloom.sources.tables import Source, Tables


def order_total_reconciliation(
    spark: SparkSession, source: Source, tolerance: Decimal = Decimal("1.00")
) -> DataFrame:
    """Find orders with no lines, or whose subtotal or discount differs from the line totals."""
    tables = Tables.open(spark, source)
    line_totals = tables.salesorder_detail.groupBy("salesorder_id").agg(
        *alias_columns(
            lines=F.count("*"),
            gross=F.sum(money.gross()),
            discounts=F.sum("disc_amount"),
        )
    )
    diffs = tables.salesorder_header.join(line_totals, "salesorder_id", "left").select(
        "salesorder_id",
        *alias_columns(
            line_count=F.zeroifnull("lines"),
            sub_total_gap=to_max_decimal(
                F.zeroifnull("sub_total") - F.zeroifnull("gross"), 6
            ),
            disc_gap=to_max_decimal(
                F.zeroifnull("total_disc") - F.zeroifnull("discounts"), 2
            ),
        ),
    )
    exceeds_tolerance = (F.abs("sub_total_gap") > tolerance) | (
        F.abs("disc_gap") > tolerance
    )
    return diffs.where((F.col("line_count") == 0) | exceeds_tolerance)


def order_invoice_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Find order lines that are unbilled, billed in the wrong quantity, or billed but not sold."""
    tables = Tables.open(spark, source)
    key = "salesorder_detail_id"
    orders = sold_orders(tables.salesorder_header, tables.master_data)
    sold_lines = filter_by_orders(tables.salesorder_detail, orders)
    sold_lines = sold_lines.selectExpr(key, "true AS is_sold", "qty_in_base AS ordered")
    billed_lines = tables.invoice_detail.where(F.isnotnull(key))
    billed_lines = billed_lines.selectExpr(
        key, "false AS is_sold", "qty_in_base AS billed"
    )
    finding = (
        F.when(~F.col("is_sold"), "not_sold")
        .when(F.col("invoice_line_count") == 0, "not_billed")
        .when(F.expr("billed_qty < ordered_qty"), "under")
        .when(F.expr("billed_qty > ordered_qty"), "over")
    )
    return (
        sold_lines.unionByName(billed_lines, allowMissingColumns=True)
        .groupBy(key)
        .agg(
            *alias_columns(
                ordered_qty=sum_or_zero("ordered", 4),
                billed_qty=sum_or_zero("billed", 4),
                invoice_line_count=F.count_if(~F.col("is_sold")),
                is_sold=F.bool_or("is_sold"),
            )
        )
        .withColumn("finding", finding)
        .where("finding IS NOT NULL")
        .drop("is_sold")
    )


def cogs_variance(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each sold order's stock ledger cost with its lines valued at average cost."""
    tables = Tables.open(spark, source)
    expected_costs = (
        with_average_cost(tables.salesorder_detail, tables.item)
        .groupBy("salesorder_id")
        .agg(
            *alias_columns(
                expected=F.sum("line_cost"), uncosted=F.count_if(F.isnull("line_cost"))
            )
        )
    )
    orders = sold_orders(tables.salesorder_header, tables.master_data)
    return (
        with_ledger_cost(orders, tables.item_movement, "salesorder_no")
        .join(expected_costs, "salesorder_id", "left")
        .select(
            "salesorder_id",
            *alias_columns(
                ledger_cost=to_max_decimal("cost", 4),
                expected_cost="expected",
                uncosted_count=F.zeroifnull("uncosted"),
                variance=F.col("cost") - F.col("expected"),
            ),
        )
    )
