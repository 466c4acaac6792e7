"""Load order headers from the database's CSV export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.text import null_to_empty
from orderloom.session import run_concurrently
from orderloom.skew.joins import skew_join
from orderloom.sources.csv_export import RAW_RECORD, read_csv
from orderloom.sources.schemas import SCHEMAS
from orderloom.sources.scratch import (
    materialize_counting,
    scratch_folder,
    scratch_scope,
)
from orderloom.sources.stored import StoredTable


class ControlTotalError(RuntimeError):
    """The number of rows read or stored does not match the exported row count."""


def load_order_export(
    spark: SparkSession,
    export_path: str,
    expected_count: int,
    output: str | None = None,
) -> DataFrame:
    """Load an export into ``<output>/accepted`` and ``<output>/quarantine``; return their union.

    ``expected_count`` is the row count reported by the exporter. If the files contain a different
    number of rows, nothing is written. A record that does not match the schema is quarantined as
    'malformed' with its raw text.
    """
    output = output or scratch_folder(spark, "order-import")
    accepted = StoredTable(spark, f"{output}/accepted")
    quarantine = StoredTable(spark, f"{output}/quarantine")
    with scratch_scope(spark):
        parsed_df = read_csv(spark, export_path, SCHEMAS["salesorder_header"])
        orders, parsed_count = materialize_counting(parsed_df, F.lit(True))
        _check_count("read", parsed_count, expected_count)
        validated_df = with_reject_reason(orders)
        valid_df = validated_df.where("reject_reason IS NULL").drop(
            RAW_RECORD, "reject_reason"
        )
        rejected_df = validated_df.where("reject_reason IS NOT NULL")
        run_concurrently(
            spark,
            lambda: accepted.replace(valid_df),
            lambda: quarantine.replace(rejected_df),
        )
    loaded_df = accepted.read().unionByName(quarantine.read(), allowMissingColumns=True)
    _check_count("stored", loaded_df.count(), expected_count)
    return loaded_df


def with_reject_reason(orders: DataFrame) -> DataFrame:
    """Add ``reject_reason``: the first validation rule an order fails, or null if it is valid.

    Among orders with a duplicate order number, only the one with the lowest id is accepted.
    """
    duplicates = (
        orders.where(F.isnull(RAW_RECORD))
        .groupBy("salesorder_no")
        .agg(F.min("salesorder_id").alias("first_id"), F.count("*").alias("uses"))
        .where("uses > 1")
    )
    reason = (
        F.when(F.isnotnull(RAW_RECORD) | F.isnull("salesorder_id"), "malformed")
        .when(null_to_empty("salesorder_no") == "", "no_number")
        .when(F.isnull("transaction_date"), "no_date")
        .when(F.expr("salesorder_id > first_id"), "repeated_number")
    )
    return skew_join(orders, duplicates, "salesorder_no", "left").select(
        *orders.columns, reason.alias("reject_reason")
    )


def _check_count(step: str, actual: int, expected: int) -> None:
    if actual != expected:
        raise ControlTotalError(
            f"{expected} orders were exported, but {actual} were {step}"
        )
