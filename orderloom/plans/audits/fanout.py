"""Audits for join fan-out, dropped rows and key collisions in the sales list and labels.

Fan-out is computed by multiplying counts, without materializing the duplicated rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions import money, text
from orderloom.functions.columns import alias_columns, sum_or_zero
from orderloom.operators import requests
from orderloom.operators.bundles import rows_per_line
from orderloom.operators.picking import line_picks
from orderloom.operators.selection import Scope, filter_reportable_orders
from orderloom.plans.defaults import SCOPE
from orderloom.plans.labels.blocks import printable_items
from orderloom.skew.joins import skew_join
from orderloom.sources.tables import Source, Tables


def sales_list_fanout_audit(
    spark: SparkSession, source: Source, scope: Scope = SCOPE
) -> DataFrame:
    """Find orders with duplicated sales list lines and how much a naive sum overstates them."""
    tables = Tables.open(spark, source)
    item_fanout = rows_per_line(tables.item, tables.bom_composition)
    order_totals = (
        skew_join(tables.salesorder_detail, item_fanout, "item_id")
        .groupBy("salesorder_id")
        .agg(
            *alias_columns(
                line_count=F.count("*"),
                listed_rows=F.sum("rows_per_line"),
                true_total=sum_or_zero(money.line_total(), 0),
                listed_total=sum_or_zero(
                    money.line_total() * F.col("rows_per_line"), 0
                ),
            )
        )
    )
    invoice_counts = tables.invoice_header.groupBy(
        F.col("ref_no").alias("salesorder_no")
    ).count()
    orders = filter_reportable_orders(
        tables.salesorder_header, tables.master_data, scope
    )
    return (
        skew_join(orders, invoice_counts, "salesorder_no", "left")
        .join(order_totals, "salesorder_id")
        .selectExpr(
            "salesorder_id",
            "line_count",
            "coalesce(count, 0) AS invoice_count",
            "listed_rows * coalesce(count, 1) AS row_count",
            "true_total",
            "listed_total * coalesce(count, 1) - true_total AS overstated_by",
        )
        .where("row_count > line_count")
    )


def label_quantity_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find items whose quantity on a standard label differs from the ordered quantity.

    A line is printed once per record and pick, and is omitted if its item's group is missing
    from the master data.
    """
    tables = Tables.open(spark, source)
    picks = line_picks(tables.picklist_detail, tables.master_data)
    picks = picks.groupBy("salesorder_detail_id").agg(F.count("*").alias("picks"))
    printable = printable_items(tables.item, tables.master_data)
    items = tables.item.join(
        printable.selectExpr("item_id", "true AS prints"), "item_id", "left"
    )
    lines = tables.salesorder_detail.join(picks, "salesorder_detail_id", "left")
    qty_per_record = (
        skew_join(lines, items, "item_id", "left")
        .groupBy("salesorder_id", "item_code")
        .agg(
            F.sum("qty_in_base").alias("ordered"),
            F.expr(
                "sum(qty_in_base * coalesce(picks, 1)) FILTER (WHERE prints) AS printed"
            ),
        )
    )
    unique_requests = requests.deduplicate_requests(tables.label_request)
    record_counts = unique_requests.withColumn("records", requests.record_count())
    labels = skew_join(record_counts, _short_order_numbers(tables), "salesorder_id")
    is_valid = F.isnotnull("records")
    printed_qty = F.expr("printed * greatest(records, 1)")
    return (
        skew_join(labels, qty_per_record, "salesorder_id")
        .groupBy("request_id", "order_no", "item_code")
        .agg(
            *alias_columns(
                ordered_qty=sum_or_zero(F.when(is_valid, F.col("ordered")), 4),
                printed_qty=sum_or_zero(F.when(is_valid, printed_qty), 4),
            )
        )
        .where("ordered_qty != printed_qty")
    )


def order_no_collisions(spark: SparkSession, source: Source) -> DataFrame:
    """Find short order numbers shared by multiple orders and count the requests they collide in."""
    tables = Tables.open(spark, source)
    orders = _short_order_numbers(tables).where("salesorder_no IS NOT NULL")
    collisions = (
        orders.groupBy("order_no")
        .agg(
            *alias_columns(
                order_count=F.count("*"),
                number_count=F.count_distinct("salesorder_no"),
                first_order_id=F.min("salesorder_id"),
            )
        )
        .where("order_count > 1")
    )
    shared_request_counts = (
        skew_join(tables.label_request, orders, "salesorder_id")
        .groupBy("order_no", "request_id")
        .agg(F.expr("min(salesorder_id) < max(salesorder_id) AS is_mixed"))
        .where("is_mixed")
        .groupBy("order_no")
        .agg(F.count("*").alias("shared_request_count"))
    )
    return collisions.join(shared_request_counts, "order_no", "left").fillna(
        {"shared_request_count": 0}
    )


def _short_order_numbers(tables: Tables) -> DataFrame:
    return tables.salesorder_header.select(
        "salesorder_id", "salesorder_no", text.order_no().alias("order_no")
    )
