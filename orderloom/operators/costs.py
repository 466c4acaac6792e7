"""Cost of goods sold, from the stock ledger or at average cost."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.skew.joins import skew_join


def ledger_costs(movements: DataFrame, doc_no_col: str = "trx_no") -> DataFrame:
    """Aggregate sales and reversals into ``cost`` and ``movement_count`` per document number.

    ``movements`` may be a streaming DataFrame. ``doc_no_col`` names the output key column.
    """
    return (
        movements.where("invoice_detail_id IS NOT NULL")
        .groupBy(F.col("trx_no").alias(doc_no_col))
        .agg((-F.sum("amount")).alias("cost"), F.count("*").alias("movement_count"))
    )


def with_ledger_cost(
    documents: DataFrame, movements: DataFrame, doc_no_col: str
) -> DataFrame:
    """Add ledger ``cost`` by document number. Documents sharing a number each get the full cost."""
    costs = ledger_costs(movements, doc_no_col).drop("movement_count")
    return skew_join(documents, costs, doc_no_col, "left")


def with_average_cost(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``line_cost``, the quantity valued at the item's average cost; null if unknown."""
    joined = skew_join(
        lines, items.select("item_id", "average_cost"), "item_id", "left"
    )
    return joined.withColumn("line_cost", F.col("average_cost") * F.col("qty_in_base"))
