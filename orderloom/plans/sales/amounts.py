"""Sales, fees, cost and profit per line and per document, without double counting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions import money
from orderloom.functions.columns import alias_columns, to_max_decimal
from orderloom.operators.allocation import allocate_fees, apportion_cents
from orderloom.operators.costs import ledger_costs, with_average_cost, with_ledger_cost
from orderloom.operators.selection import direct_lines
from orderloom.skew.groups import SkewedGroups, sample_group_sizes
from orderloom.skew.joins import skew_join
from orderloom.sources.tables import Source, Tables


def line_net_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Compute allocated fees and net sales for each line with a matching order header."""
    tables = Tables.open(spark, source)
    return allocate_fees(tables.salesorder_detail, tables.salesorder_header).select(
        "salesorder_detail_id",
        "salesorder_id",
        "share",
        *money.FEES,
        "line_total",
        "net_sales",
    )


def direct_invoice_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Compute allocated fees and net sales for invoice lines not linked to an order line.

    Together with the order lines, these cover every sale exactly once. As in the sales list,
    all fees on a mixed invoice are allocated to its direct lines.
    """
    tables = Tables.open(spark, source)
    lines = allocate_fees(
        direct_lines(tables.invoice_detail), tables.invoice_header, "invoice_id"
    )
    return lines.select(
        "invoice_detail_id",
        "invoice_id",
        "share",
        *money.FEES,
        "line_total",
        "net_sales",
    )


def fee_allocation_cents(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate each order's four fees to its lines in cents that reconcile exactly for accounting.

    Lines are weighted by gross amount, with null or negative amounts treated as zero. If an
    order's total weight is zero, its lines are weighted equally.
    """
    tables = Tables.open(spark, source)
    lines = tables.salesorder_detail.select(
        "salesorder_detail_id",
        "salesorder_id",
        F.greatest(money.gross(), F.lit(0)).alias("weight"),
    )
    totals = lines.groupBy("salesorder_id").agg(
        *alias_columns(order_weight=F.sum("weight"), line_count=F.count("*"))
    )
    fees = tables.salesorder_header.select("salesorder_id", *money.FEES)
    lines_with_fees = skew_join(
        lines, fees.join(totals, "salesorder_id"), "salesorder_id"
    )
    return apportion_cents(
        SkewedGroups.split(
            lines_with_fees,
            ["salesorder_id"],
            sample_group_sizes(lines, ["salesorder_id"]),
        ),
        money.FEES,
        weight=F.expr("IF(order_weight > 0, weight, 1)"),
        total_weight=F.expr("IF(order_weight > 0, order_weight, line_count)"),
        tie_break="salesorder_detail_id",
    ).select("salesorder_detail_id", "salesorder_id", *money.FEES)


def cogs_by_transaction(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the cost of goods sold per document number from the stock ledger."""
    costs = ledger_costs(Tables.open(spark, source).item_movement)
    return costs.select("trx_no", to_max_decimal("cost", 4).alias("cogs"))


def document_gross_profit(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the cost of goods sold and gross profit for each order and invoice."""
    tables = Tables.open(spark, source)
    amount_cols = ("sub_total", "total_disc", "add_disc", "add_fee")
    orders = tables.salesorder_header.selectExpr(
        "'order' AS doc_type",
        "salesorder_id AS doc_id",
        "salesorder_no AS doc_no",
        *amount_cols,
    )
    invoices = tables.invoice_header.selectExpr(
        "'invoice' AS doc_type",
        "invoice_id AS doc_id",
        "invoice_no AS doc_no",
        *amount_cols,
    )
    return with_ledger_cost(
        orders.unionByName(invoices), tables.item_movement, "doc_no"
    ).select(
        "doc_type",
        "doc_id",
        "doc_no",
        *alias_columns(cogs=money.rounded_cost(), gross_profit=money.gross_profit()),
    )


def average_cost_by_line(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the cost of each order line and invoice line from its item's average cost."""
    tables = Tables.open(spark, source)
    order_lines = tables.salesorder_detail.selectExpr(
        "'order' AS doc_type",
        "salesorder_detail_id AS line_id",
        "item_id",
        "qty_in_base",
    )
    invoice_lines = tables.invoice_detail.selectExpr(
        "'invoice' AS doc_type",
        "invoice_detail_id AS line_id",
        "item_id",
        "qty_in_base",
    )
    return with_average_cost(
        order_lines.unionByName(invoice_lines), tables.item
    ).select(
        "doc_type",
        "line_id",
        "item_id",
        to_max_decimal("line_cost", 6).alias("line_cost"),
    )
