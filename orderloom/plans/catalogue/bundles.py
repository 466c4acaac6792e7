"""Single-level and multi-level bill of materials (BOM) explosion for bundles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.columns import alias_columns, to_max_decimal
from orderloom.functions.items import bundle_flag, component_quantity, packed_quantity
from orderloom.operators.bundles import components, expand_lines
from orderloom.operators.graphs import (
    min_reachable_label,
    nodes_on_cycles,
    paths_to_leaves,
)
from orderloom.skew.joins import skew_join
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import Source, Tables


def bundle_components(spark: SparkSession, source: Source) -> DataFrame:
    """Each bundle's direct components, with code, name, variant and quantity."""
    tables = Tables.open(spark, source)
    bom = components(tables.item, tables.bom_composition)
    return skew_join(bom, tables.item, "item_id").selectExpr(
        "bom_composition_id",
        "item_id",
        "item_code",
        "item_name",
        "item_id_bundle",
        "item_code_bundle",
        "item_name_bundle",
        "variant_bundle",
        "component_qty AS qty",
    )


def bundle_expand(spark: SparkSession, source: Source) -> DataFrame:
    """Expand bundle order lines into components for packing, passing other lines through."""
    tables = Tables.open(spark, source)
    expanded_lines = expand_lines(
        tables.salesorder_detail, tables.item, tables.bom_composition
    )
    return expanded_lines.select(
        "salesorder_detail_id",
        "bom_composition_id",
        "salesorder_id",
        "item_id",
        "item_id_bundle",
        bundle_flag().alias("is_bundle"),
        "qty_in_base",
        *alias_columns(
            qty_bundle=to_max_decimal(component_quantity(), 8),
            sum_qty=to_max_decimal(
                packed_quantity(of_component=component_quantity()), 8
            ),
        ),
    )


def bundle_cycles(spark: SparkSession, source: Source) -> DataFrame:
    """Find bundles that directly or transitively contain themselves, and their ancestors.

    ``cycle_item_id`` is the lowest item ID on any cycle reachable from the bundle, and is a
    starting point for fixing the BOM.
    """
    edges = _bundle_edges(Tables.open(spark, source))
    cycle_nodes = nodes_on_cycles(edges)
    nested_edges = skew_join(
        edges, edges.selectExpr("src AS dst").distinct(), "dst", "left_semi"
    )
    node_labels = min_reachable_label(
        materialize(nested_edges), cycle_nodes.withColumn("mark", F.col("node"))
    )
    return (
        node_labels.where("mark IS NOT NULL")
        .join(cycle_nodes.withColumn("on_cycle", F.lit(True)), "node", "left")
        .selectExpr(
            "node AS item_id", "on_cycle IS TRUE AS on_cycle", "mark AS cycle_item_id"
        )
    )


def bundle_explode_nested(spark: SparkSession, source: Source) -> DataFrame:
    """Explode each bundle into its leaf items and quantities, at any depth.

    Bundles that reach a cycle cannot be fully exploded and are excluded.
    """
    edges = _bundle_edges(Tables.open(spark, source))
    cycle_nodes = nodes_on_cycles(edges)
    # Drop the outgoing edges of cycle nodes so they become leaves. Paths ending at these leaves
    # identify the bundles that reach a cycle.
    paths = paths_to_leaves(
        skew_join(edges, cycle_nodes.toDF("src"), "src", "left_anti")
    )
    cycle_ancestors = (
        skew_join(paths, cycle_nodes.toDF("dst"), "dst", "left_semi")
        .select("src")
        .distinct()
    )
    return skew_join(paths, cycle_ancestors, "src", "left_anti").selectExpr(
        "src AS item_id",
        "dst AS leaf_item_id",
        "weight AS qty",
        "paths AS path_count",
        "depth AS max_depth",
    )


def _bundle_edges(tables: Tables) -> DataFrame:
    return materialize(
        components(tables.item, tables.bom_composition).selectExpr(
            "item_id AS src",
            "item_id_bundle AS dst",
            "double(zeroifnull(component_qty)) AS weight",
        )
    )
