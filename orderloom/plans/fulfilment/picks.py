"""Picklist and bin location reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.columns import alias_columns, sum_or_zero
from orderloom.operators.bundles import expand_to_stock_units
from orderloom.operators.master import with_name
from orderloom.operators.picking import line_picks, order_picks, picks_of_known_lines
from orderloom.skew.groups import SkewedGroups
from orderloom.skew.joins import skew_join
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import Source, Tables


def pick_by_line(spark: SparkSession, source: Source) -> DataFrame:
    """Return the bin to print and the picklist number and date, per order line and picklist."""
    tables = Tables.open(spark, source)
    picks = picks_of_known_lines(tables.picklist_detail, tables.salesorder_detail)
    return line_picks(picks, tables.master_data)


def pick_by_order(spark: SparkSession, source: Source) -> DataFrame:
    """Return the picklists for each order."""
    tables = Tables.open(spark, source)
    return order_picks(
        picks_of_known_lines(tables.picklist_detail, tables.salesorder_detail)
    )


def pick_wave_sheet(spark: SparkSession, source: Source) -> DataFrame:
    """Build the pick sheet for each picklist, with item quantities per bin in pick path order.

    Bundles are expanded, repeated scans are deduplicated, and stops with no known bin sort last.
    """
    tables = Tables.open(spark, source)
    picks = (
        with_name(tables.picklist_detail, tables.master_data, "bin")
        .groupBy("picklist_id", "salesorder_detail_id")
        .agg(F.max("bin_name").alias("bin_final_code"))
    )
    units = expand_to_stock_units(
        tables.salesorder_detail, tables.item, tables.bom_composition
    )
    stops = (
        skew_join(picks, units, "salesorder_detail_id")
        .groupBy(
            "picklist_id", "bin_final_code", F.col("unit_item_id").alias("item_id")
        )
        .agg(
            *alias_columns(
                qty=sum_or_zero("unit_qty", 8),
                order_count=F.count_distinct("salesorder_id"),
            )
        )
        .withColumn("has_no_bin", F.isnull("bin_final_code"))
    )
    return (
        SkewedGroups.split(materialize(stops), ["picklist_id"])
        .number(["has_no_bin", "bin_final_code", "item_id"], "stop_no")
        .rows()
        .select(
            "picklist_id", "stop_no", "bin_final_code", "item_id", "qty", "order_count"
        )
    )
