"""Customer value and cohort retention reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions import money
from orderloom.functions.columns import alias_columns
from orderloom.functions.times import utc_month
from orderloom.operators.allocation import allocate_fees
from orderloom.operators.costs import with_ledger_cost
from orderloom.operators.selection import sold_orders
from orderloom.sources.tables import Source, Tables


def customer_value(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize sold orders per contact: count, dates, channels, sales, profit and top store."""
    tables = Tables.open(spark, source)
    orders = sold_orders(tables.salesorder_header, tables.master_data)
    sales = (
        allocate_fees(tables.salesorder_detail, orders)
        .groupBy("contact_id")
        .agg(F.sum("net_sales").alias("net_sales"))
    )
    # Grouping sets aggregate each customer's orders by store and by channel in a single pass.
    subtotals = (
        with_ledger_cost(orders, tables.item_movement, "salesorder_no")
        .groupingSets(
            [["contact_id", "store_id"], ["contact_id", "source"]],
            "contact_id",
            "store_id",
            "source",
        )
        .agg(
            *alias_columns(
                per_store=F.grouping("source") == 1,
                orders=F.count("*"),
                first_date=F.min("transaction_date"),
                last_date=F.max("transaction_date"),
                profit=F.sum(money.gross_profit()),
            )
        )
    )
    customer_metrics = subtotals.groupBy("contact_id").agg(
        F.expr("sum(orders) FILTER (WHERE per_store) AS order_count"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.count("source").alias("channel_count"),
        F.expr("sum(profit) FILTER (WHERE per_store) AS gross_profit"),
        F.expr(
            "min_by(store_id, struct(-orders, store_id)) FILTER (WHERE store_id IS NOT NULL)"
        ).alias("top_store_id"),
    )
    return (
        customer_metrics.join(tables.contact, "contact_id", "left_semi")
        .join(sales, "contact_id", "left")
        .select(
            "contact_id",
            "order_count",
            "first_date",
            "last_date",
            "channel_count",
            "net_sales",
            "gross_profit",
            "top_store_id",
        )
    )


def buyer_orders(tables: Tables) -> DataFrame:
    """Return sold orders with a non-null contact and transaction date, adding ``sale_month``."""
    return (
        sold_orders(tables.salesorder_header, tables.master_data)
        .where("contact_id IS NOT NULL AND transaction_date IS NOT NULL")
        .withColumn("sale_month", utc_month("transaction_date"))
    )


def customer_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month.

    Both windows run over monthly aggregates, so partitions stay small even for a hot key such
    as the walk-in contact.
    """
    active_months = (
        buyer_orders(Tables.open(spark, source))
        .groupBy("contact_id", "sale_month")
        .count()
        .withColumn(
            "cohort_month", F.min("sale_month").over(Window.partitionBy("contact_id"))
        )
    )
    months_since = F.months_between("sale_month", "cohort_month").cast("int")
    cohort_size = F.max("buyer_count").over(Window.partitionBy("cohort_month"))
    return (
        active_months.groupBy("cohort_month", months_since.alias("months_since"))
        .agg(*alias_columns(order_count=F.sum("count"), buyer_count=F.count("*")))
        .withColumn("retention", F.col("buyer_count") / cohort_size)
    )
