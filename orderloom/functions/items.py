"""Column expressions for items and bundles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.columns import ColumnOrName, column
from orderloom.functions.json_text import json_text


def variant_label(variation_values: ColumnOrName = "variation_values") -> Column:
    """Join variation values with dashes, e.g. 'Red-42', or return a space if there are none."""
    values = F.transform(
        variation_values, lambda variation: json_text(variation, "value")
    )
    return F.when(F.size(variation_values) > 0, F.array_join(values, "-")).otherwise(
        " "
    )


def bundle_flag(is_bundle: ColumnOrName = "is_bundle") -> Column:
    """Return 1 for a bundle, or 0 if the flag is false or null."""
    return F.when(column(is_bundle), 1).otherwise(0)


def line_weight(
    unit_weight: ColumnOrName = "unit_weight", quantity: ColumnOrName = "qty_in_base"
) -> Column:
    return column(unit_weight) * column(quantity)


def component_quantity(
    qty_per_bundle: ColumnOrName = "component_qty",
    quantity: ColumnOrName = "qty_in_base",
) -> Column:
    """Return the total quantity of a component required by a bundle line."""
    return column(qty_per_bundle) * column(quantity)


def packed_quantity(
    is_bundle: ColumnOrName = "is_bundle",
    of_component: ColumnOrName = "qty_bundle",
    quantity: ColumnOrName = "qty_in_base",
) -> Column:
    """Return the component quantity for a bundle (even if null), otherwise the line quantity."""
    return F.when(column(is_bundle), column(of_component)).otherwise(column(quantity))
