"""Bundle revenue allocation and market basket analysis for new bundle candidates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions import money
from orderloom.functions.columns import alias_columns
from orderloom.operators.bundles import components
from orderloom.operators.pairs import PAIR_KEY, frequent_pairs
from orderloom.operators.selection import filter_by_orders, sold_orders
from orderloom.skew.joins import skew_join
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import Source, Tables


def bundle_revenue_by_component(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate each sold bundle's revenue to its components in proportion to their cost.

    If no component has a cost, the bundle's bill of materials entries are weighted equally.
    """
    tables = Tables.open(spark, source)
    component_costs = components(tables.item, tables.bom_composition).groupBy(
        "item_id", "item_id_bundle"
    )
    component_costs = component_costs.agg(
        F.expr("sum(greatest(component_qty * component_cost, 0)) AS cost"),
        F.count("*").alias("entries"),
    )
    bundle_costs = component_costs.groupBy("item_id").agg(
        *alias_columns(bundle_cost=F.sum("cost"), bundle_entries=F.sum("entries"))
    )
    revenues = (
        _sold_lines(tables)
        .where("price IS NOT NULL AND qty_in_base IS NOT NULL")
        .groupBy("item_id")
        .agg(F.sum(money.line_revenue()).alias("bundle_revenue"))
    )
    share = "IF(bundle_cost > 0, double(cost) / double(bundle_cost), entries / bundle_entries)"
    return (
        skew_join(component_costs, bundle_costs.join(revenues, "item_id"), "item_id")
        .withColumn("share", F.expr(share))
        .selectExpr(
            "item_id", "item_id_bundle", "share", "bundle_revenue * share AS revenue"
        )
    )


def bundle_candidates(
    spark: SparkSession, source: Source, min_baskets: int = 3
) -> DataFrame:
    """Find pairs of non-bundle items bought together in at least ``min_baskets`` sold orders.

    ``lift`` is the ratio of observed co-occurrence to that expected for independent items.
    ``already_bundled`` indicates whether an existing bundle contains both items.
    """
    tables = Tables.open(spark, source)
    non_bundle_items = tables.item.where("is_bundle IS NOT TRUE").select("item_id")
    basket_items = materialize(
        skew_join(_sold_lines(tables), non_bundle_items, "item_id", "left_semi")
        .selectExpr("salesorder_id AS basket", "item_id AS item")
        .distinct()
    )
    basket_count = basket_items.agg(F.count_distinct("basket")).scalar()
    frequent_items = (
        basket_items.groupBy("item").count().where(F.col("count") >= min_baskets)
    )

    pairs = frequent_pairs(
        skew_join(basket_items, frequent_items, "item", "left_semi"), min_baskets
    )
    pairs = materialize(pairs)
    candidates = pairs.join(
        _bundled_pairs(tables, pairs).withColumn("bundled", F.lit(True)),
        PAIR_KEY,
        "left",
    )
    for item_col in PAIR_KEY:
        candidates = skew_join(
            candidates, frequent_items.toDF(item_col, f"{item_col}_count"), item_col
        )
    lift = F.expr("pair_count / item_a_count / item_b_count") * basket_count
    return candidates.select(
        *PAIR_KEY,
        "pair_count",
        *alias_columns(lift=lift, already_bundled=F.isnotnull("bundled")),
    )


def _sold_lines(tables: Tables) -> DataFrame:
    orders = sold_orders(tables.salesorder_header, tables.master_data)
    return filter_by_orders(tables.salesorder_detail, orders)


def _bundled_pairs(tables: Tables, pairs: DataFrame) -> DataFrame:
    """Return the pairs that share a bundle, joining first on the item that is in fewer bundles."""
    bundle_items = components(tables.item, tables.bom_composition)
    bundle_items = bundle_items.selectExpr(
        "item_id AS bundle", "item_id_bundle AS item"
    ).distinct()
    bundle_counts = bundle_items.groupBy("item").count()
    for item_col in PAIR_KEY:
        pairs = skew_join(
            pairs, bundle_counts.toDF(item_col, f"{item_col}_uses"), item_col
        )
    probes = pairs.withColumn(
        "item", F.expr("IF(item_a_uses <= item_b_uses, item_a, item_b)")
    )
    probes = skew_join(probes, bundle_items, "item")
    probes = probes.withColumn("item", F.expr("IF(item = item_a, item_b, item_a)"))
    return (
        skew_join(probes, bundle_items, ["bundle", "item"], "left_semi")
        .select(PAIR_KEY)
        .distinct()
    )
