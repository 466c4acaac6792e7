"""Stock demand and stock levels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.columns import alias_columns, sum_or_zero, to_max_decimal
from orderloom.functions.times import utc_day
from orderloom.operators.bundles import components, expand_to_stock_units
from orderloom.operators.master import entries
from orderloom.operators.selection import sold_orders
from orderloom.skew.fanout import fanout_join
from orderloom.skew.groups import SkewedGroups
from orderloom.skew.joins import skew_join
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import Source, Tables


def component_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily demand per warehouse and item, split into direct and bundle sales."""
    tables = Tables.open(spark, source)
    orders = sold_orders(tables.salesorder_header, tables.master_data).select(
        "salesorder_id", "location_id", utc_day("transaction_date").alias("sale_day")
    )
    lines = skew_join(tables.salesorder_detail, orders, "salesorder_id")
    return (
        expand_to_stock_units(lines, tables.item, tables.bom_composition)
        .groupBy("sale_day", "location_id", F.col("unit_item_id").alias("item_id"))
        .agg(
            *alias_columns(
                direct_qty=sum_or_zero(
                    F.expr("IF(is_component, NULL, qty_in_base)"), 4
                ),
                bundle_qty=sum_or_zero(F.expr("IF(is_component, unit_qty, NULL)"), 8),
                order_count=F.count_distinct("salesorder_id"),
            )
        )
    )


def stock_running_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each item's running quantity and value after every movement, ordered by date."""
    movements = Tables.open(spark, source).item_movement.where("item_id IS NOT NULL")
    movements = movements.select(
        "item_movement_id", "item_id", "created_date", "qty", "amount"
    )
    balances = SkewedGroups.split(movements, ["item_id"]).scan(
        ["created_date", "item_movement_id"],
        running={
            "balance_qty": F.zeroifnull("qty"),
            "balance_amount": F.zeroifnull("amount"),
        },
    )
    return balances.rows().select(
        "item_movement_id",
        "item_id",
        *alias_columns(
            balance_qty=to_max_decimal("balance_qty", 4),
            balance_amount=to_max_decimal("balance_amount", 4),
        ),
    )


def stock_shortfalls(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize negative stock per warehouse and item: occurrences, lowest balance and first date.

    These goods were sold before their receipt was recorded, so their ledger cost is an estimate.
    """
    stock_keys = ["location_id", "item_id"]
    movements = Tables.open(spark, source).item_movement.where(
        "item_id IS NOT NULL AND qty != 0"
    )
    movements = movements.select(*stock_keys, "item_movement_id", "created_date", "qty")
    balances = SkewedGroups.split(movements, stock_keys).scan(
        ["created_date", "item_movement_id"], running={"balance": F.col("qty")}
    )
    return (
        balances.rows()
        .groupBy(stock_keys)
        .agg(
            *alias_columns(
                shortfall_count=F.expr("count_if(balance < 0 AND balance - qty >= 0)"),
                first_short_date=F.expr("min(created_date) FILTER (WHERE balance < 0)"),
                lowest_qty=to_max_decimal(F.min("balance"), 4),
                closing_qty=to_max_decimal(F.sum("qty"), 4),
            )
        )
        .where("shortfall_count > 0")
    )


def bundle_availability(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the buildable quantity and limiting component of each bundle per warehouse.

    Each bundle is evaluated independently against the warehouse's full stock, with negative
    stock treated as zero. Ties for the limiting component are broken by lowest ID.
    ``short_count`` is the number of components with too little stock for a single bundle.
    """
    tables = Tables.open(spark, source)
    requirements = materialize(
        components(tables.item, tables.bom_composition)
        .groupBy("item_id", "item_id_bundle")
        .agg(F.sum("component_qty").alias("need"))
        .where("need > 0")
    )
    stock_keys = ["location_id", "item_id_bundle"]
    grouped_movements = tables.item_movement.withColumnRenamed(
        "item_id", "item_id_bundle"
    ).groupBy(stock_keys)
    warehouses = entries(tables.master_data, "location")
    cross_join_inputs = [
        df.withColumn("scope", F.lit("all")) for df in (requirements, warehouses)
    ]
    warehouse_requirements = fanout_join(*cross_join_inputs, ["scope"])
    stock = F.greatest("stock", F.lit(0))
    return (
        skew_join(
            warehouse_requirements,
            grouped_movements.agg(F.sum("qty").alias("stock")),
            stock_keys,
            "left",
        )
        .withColumn(
            "allows", to_max_decimal((stock - stock % F.col("need")) / F.col("need"), 0)
        )
        .groupBy("location_id", "item_id")
        .agg(
            *alias_columns(
                available_qty=F.min("allows"),
                limiting_item_id=F.min_by(
                    "item_id_bundle", F.struct("allows", "item_id_bundle")
                ),
                short_count=F.count_if(F.col("allows") == 0),
            )
        )
    )
