"""Sales aggregates by day, channel, store and item."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions import money
from orderloom.functions.columns import alias_columns, sum_or_zero
from orderloom.functions.text import has_booking
from orderloom.functions.times import utc_day, utc_month
from orderloom.operators.allocation import allocate_fees
from orderloom.operators.costs import with_ledger_cost
from orderloom.operators.master import with_channel_name
from orderloom.operators.selection import direct_lines, filter_by_orders, sold_orders
from orderloom.skew.groups import SkewedGroups
from orderloom.skew.joins import skew_join
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import Source, Tables

TRACKED_ITEMS = 10_000
SKETCH_MERGE_TASKS = 256


def daily_channel_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate orders, express bookings, units and net sales by day, channel and store."""
    tables = Tables.open(spark, source)
    orders = sold_orders(tables.salesorder_header, tables.master_data)
    orders = orders.withColumn("sale_day", utc_day("transaction_date"))
    keys = ["sale_day", "source", "store_id"]
    # Union orders and lines before aggregating, so that orders without lines are still counted.
    order_rows = orders.select(
        *keys, *alias_columns(is_line=F.lit(False), is_booked=has_booking())
    )
    line_rows = allocate_fees(tables.salesorder_detail, orders).selectExpr(
        *keys, "true AS is_line", "qty_in_base", "net_sales"
    )
    measures = {
        "order_count": F.expr("count_if(NOT is_line)"),
        "booked_count": F.count_if("is_booked"),
        "line_count": F.count_if("is_line"),
        "qty": sum_or_zero("qty_in_base", 4),
        "net_sales": sum_or_zero("net_sales", 2),
        "unpriced_count": F.expr("count_if(is_line AND net_sales IS NULL)"),
    }
    daily_totals = (
        order_rows.unionByName(line_rows, allowMissingColumns=True)
        .groupBy(keys)
        .agg(*alias_columns(**measures))
    )
    return with_channel_name(daily_totals, tables.master_data).select(
        *keys, "channel_name", *measures
    )


def profit_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up sales, cost and gross profit by month, channel and store, with subtotals.

    ``group_level`` is the number of these three keys that a row is grouped by. It distinguishes
    a subtotal from a group with a null key.
    """
    tables = Tables.open(spark, source)
    orders = sold_orders(tables.salesorder_header, tables.master_data)
    orders = with_ledger_cost(
        orders, tables.item_movement, "salesorder_no"
    ).withColumns(
        {"sale_month": utc_month("transaction_date"), "profit": money.gross_profit()}
    )
    keys = ["sale_month", "source", "store_id"]
    # Pre-aggregate to store level, because a rollup replicates its input once per level.
    store_totals = orders.groupBy(keys).agg(
        *alias_columns(
            order_count=F.count("*"),
            no_profit_count=F.count_if(F.isnull("profit")),
            sub_total=F.sum("sub_total"),
            cogs=F.sum(money.rounded_cost()),
            gross_profit=F.sum("profit"),
        )
    )
    measures = [name for name in store_totals.columns if name not in keys]
    group_level = (len(keys) - F.bit_count(F.grouping_id())).alias("group_level")
    rollup_df = store_totals.rollup(keys).agg(
        group_level, *[F.sum(name).alias(name) for name in measures]
    )
    return rollup_df.select("group_level", *keys, *measures)


def top_items_by_store(spark: SparkSession, source: Source, top: int = 10) -> DataFrame:
    """Return the top items by net sales for each store and month."""
    tables = Tables.open(spark, source)
    orders = sold_orders(tables.salesorder_header, tables.master_data)
    orders = orders.where("store_id IS NOT NULL AND transaction_date IS NOT NULL")
    keys = ["store_id", "sale_month", "item_id"]
    sales = (
        allocate_fees(tables.salesorder_detail, orders)
        .withColumn("sale_month", utc_month("transaction_date"))
        .groupBy(*keys, "salesorder_id")
        .agg(F.sum("net_sales").alias("net_sales"))
        .where("net_sales IS NOT NULL")
        .groupBy(keys)
        .agg(*alias_columns(net_sales=F.sum("net_sales"), order_count=F.count("*")))
    )
    # Filtering on the rank lets each task keep only its local top rows before the shuffle.
    rank_window = Window.partitionBy("store_id", "sale_month").orderBy(
        F.desc("net_sales"), "item_id"
    )
    return (
        skew_join(sales, tables.item, "item_id")
        .withColumn("sales_rank", F.row_number().over(rank_window))
        .where(F.col("sales_rank") <= top)
        .select(
            *keys[:2], "sales_rank", "item_id", "item_code", "net_sales", "order_count"
        )
    )


def item_margin_abc(
    spark: SparkSession,
    source: Source,
    a_share: Decimal = Decimal("0.80"),
    b_share: Decimal = Decimal("0.95"),
) -> DataFrame:
    """Compute each item's revenue, margin at average cost, revenue rank and ABC class.

    An item is in class A or B if the items ranked above it account for less than ``a_share`` or
    ``b_share``, respectively, of total positive revenue.
    """
    tables = Tables.open(spark, source)
    lines = tables.salesorder_detail.where(
        "price IS NOT NULL AND qty_in_base IS NOT NULL"
    )
    items = materialize(
        filter_by_orders(
            lines, sold_orders(tables.salesorder_header, tables.master_data)
        )
        .groupBy("item_id")
        .agg(
            *alias_columns(
                revenue=F.sum(money.line_revenue()), units=F.sum("qty_in_base")
            )
        )
        .join(tables.item, "item_id")
        .selectExpr(
            "0 AS catalogue",
            "item_id",
            "revenue",
            "-revenue AS falling_revenue",
            "revenue - average_cost * units AS margin",
        )
    )
    positive_revenue = F.greatest("revenue", F.lit(0))
    ranked = SkewedGroups.split(items, ["catalogue"]).scan(
        ["falling_revenue", "item_id"],
        running={"revenue_rank": F.lit(1), "earned_so_far": positive_revenue},
        total={"earned_in_all": positive_revenue},
    )

    def is_prior_share_below(threshold: Decimal) -> Column:
        numerator, denominator = threshold.as_integer_ratio()
        return (F.col("earned_so_far") - positive_revenue) * denominator < F.col(
            "earned_in_all"
        ) * numerator

    abc_class = F.when(positive_revenue == 0, "C").when(
        is_prior_share_below(a_share), "A"
    )
    abc_class = abc_class.when(is_prior_share_below(b_share), "B").otherwise("C")
    return ranked.rows().select(
        "item_id", "revenue", "margin", "revenue_rank", abc_class.alias("abc_class")
    )


def approx_frequent_items(
    spark: SparkSession, source: Source, min_share: float = 0.005
) -> DataFrame:
    """Return the items on at least ``min_share`` of all sold lines, with estimated line counts.

    Tasks build fixed-size frequent-item sketches, so the catalogue is never shuffled. The error
    is well under a quarter of ``min_share`` of the lines. A threshold of ``0.75 * min_share``
    therefore misses no frequent item and includes none below half of ``min_share``.
    """
    if min_share * TRACKED_ITEMS < 16:
        raise ValueError(
            f"a share of {min_share} is too small for the sketch to tell apart"
        )
    tables = Tables.open(spark, source)
    lines = tables.salesorder_detail.select("item_id").union(
        direct_lines(tables.invoice_detail).select("item_id")
    )
    sketches = (
        lines.where("item_id IS NOT NULL")
        .groupBy(F.spark_partition_id() % SKETCH_MERGE_TASKS)
        .agg(
            F.expr(f"approx_top_k_accumulate(item_id, {TRACKED_ITEMS}) AS sketch"),
            F.count("*").alias("line_count"),
        )
    )
    # Combining zero sketches fails, so group by a constant to return no rows for empty input.
    merged = sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {TRACKED_ITEMS}) AS sketch"),
        F.sum("line_count").alias("line_count"),
    )
    max_items = int(2 / min_share)
    return (
        merged.selectExpr(
            "line_count", f"inline(approx_top_k_estimate(sketch, {max_items}))"
        )
        .where(F.col("count") >= F.col("line_count") * (0.75 * min_share))
        .selectExpr("item AS item_id", "count AS line_estimate")
    )
