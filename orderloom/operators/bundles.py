"""Expansion of bundles into their direct components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.columns import alias_columns
from orderloom.functions.items import component_quantity, variant_label
from orderloom.skew.joins import skewed_left_join, is_small, lookup_join, skew_join
from orderloom.sources.scratch import materialize


def components(items: DataFrame, bom: DataFrame) -> DataFrame:
    """Return the bill of materials (BOM) entries of bundles whose component has an item code.

    ``item_id`` identifies the bundle. As in the reports, columns with the ``_bundle`` suffix
    describe the component.
    """
    bundles = items.where("is_bundle").select("item_id")
    return skew_join(
        _components_with_item_code(items, bom), bundles, "item_id", "left_semi"
    )


def _components_with_item_code(items: DataFrame, bom: DataFrame) -> DataFrame:
    items_with_code = items.where("item_code IS NOT NULL").select(
        *alias_columns(
            item_id_bundle="item_id",
            item_code_bundle="item_code",
            item_name_bundle="item_name",
            variant_bundle=variant_label(),
            component_cost="average_cost",
        )
    )
    bom_entries = bom.select(
        "bom_composition_id",
        *alias_columns(
            item_id="bundle_item_id", item_id_bundle="item_id", component_qty="qty"
        ),
    )
    return skew_join(bom_entries, items_with_code, "item_id_bundle")


def with_components(df: DataFrame, items: DataFrame, bom: DataFrame) -> DataFrame:
    """Expand each item in ``df`` to one row per component, or one row with nulls if it has none."""
    bundles = skewed_left_join(
        df.where("is_bundle"), _components_with_item_code(items, bom), "item_id"
    )
    return bundles.unionByName(
        df.where("is_bundle IS NOT TRUE"), allowMissingColumns=True
    )


def rows_per_line(items: DataFrame, bom: DataFrame) -> DataFrame:
    """Return each item's fan-out: the number of rows ``expand_lines`` produces per line."""
    counts = components(items, bom).groupBy("item_id").count()
    return items.join(counts, "item_id", "left").selectExpr(
        "item_id", "coalesce(count, 1) AS rows_per_line"
    )


def catalogue(items: DataFrame, bom: DataFrame) -> DataFrame:
    """Return all items with their ``variant``, expanding bundles to one row per component."""
    return with_components(items.withColumn("variant", variant_label()), items, bom)


def expand_lines(lines: DataFrame, items: DataFrame, bom: DataFrame) -> DataFrame:
    """Inner join lines to their items, expanding bundles to one row per component.

    The catalogue is expanded first so that the much larger lines table is joined only once.
    """
    return skew_join(lines, catalogue(items, bom), "item_id")


def expand_lines_for_reuse(
    lines: DataFrame, materialized_catalogue: DataFrame
) -> DataFrame:
    """Expand lines like ``expand_lines``, shuffling them at most once across all consumers."""
    expanded = lookup_join(lines, materialized_catalogue, "item_id", "inner")
    return expanded if is_small(materialized_catalogue) else materialize(expanded)


def expand_to_stock_units(
    lines: DataFrame, items: DataFrame, bom: DataFrame
) -> DataFrame:
    """Expand lines into stock units, adding ``unit_item_id`` and its quantity ``unit_qty``.

    A bundle without components is treated as a stock unit itself.
    """
    is_component = F.col("item_id_bundle").isNotNull()
    return expand_lines(lines, items, bom).withColumns(
        {
            "is_component": is_component,
            "unit_item_id": F.coalesce("item_id_bundle", "item_id"),
            "unit_qty": F.when(is_component, component_quantity()).otherwise(
                F.col("qty_in_base")
            ),
        }
    )
