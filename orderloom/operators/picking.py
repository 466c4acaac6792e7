"""Aggregation of warehouse pick scans to line and order level."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.columns import alias_columns
from orderloom.operators.master import with_name
from orderloom.skew.joins import skew_join


def picks_of_known_lines(picks: DataFrame, lines: DataFrame) -> DataFrame:
    join_key = "salesorder_detail_id"
    return skew_join(picks, lines.select(join_key), join_key, "left_semi")


def line_picks(picks: DataFrame, master: DataFrame) -> DataFrame:
    """Return the maximum bin code, picklist number and date per order, picklist and line."""
    return (
        with_name(picks, master, "bin")
        .groupBy("salesorder_id", "picklist_id", "salesorder_detail_id")
        .agg(
            *alias_columns(
                bin_final_code=F.max("bin_name"),
                picklist_no=F.max("picklist_no"),
                pick_date=F.max("picklist_date"),
            )
        )
    )


def order_picks(picks: DataFrame) -> DataFrame:
    """Return the maximum picklist number per order and picklist."""
    return picks.groupBy("salesorder_id", "picklist_id").agg(
        F.max("picklist_no").alias("picklist_no")
    )


def with_pick_date(orders: DataFrame, picks: DataFrame) -> DataFrame:
    """Add ``pick_date``, the date of the picklist referenced by the order's ``picked_in``."""
    pick_dates = picks.groupBy(F.col("picklist_id").alias("picked_in")).agg(
        F.max("picklist_date").alias("pick_date")
    )
    return skew_join(orders, pick_dates, "picked_in", "left")
