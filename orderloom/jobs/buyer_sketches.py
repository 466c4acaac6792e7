"""Approximate distinct buyer counts from HyperLogLog sketches, mergeable by month and channel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.columns import alias_columns
from orderloom.plans.customers.value import buyer_orders
from orderloom.sources.scratch import scratch_folder
from orderloom.sources.stored import StoredTable
from orderloom.sources.tables import Source, Tables

# HyperLogLog with 2^14 registers: 0.8% standard error and at most 16 KB per sketch.
SKETCH_PRECISION = 14

KEYS = ["sale_month", "source"]


def approx_distinct_buyers(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write a buyer sketch per month and channel, and return estimates at every rollup level."""
    buyer_sketch = F.hll_sketch_agg("contact_id", SKETCH_PRECISION)
    orders = buyer_orders(Tables.open(spark, source))
    table = StoredTable(spark, output or scratch_folder(spark, "buyer-sketches"))
    table.replace(
        orders.groupBy(KEYS).agg(
            *alias_columns(order_count=F.count("*"), buyers=buyer_sketch)
        )
    )
    return estimate_buyers(table.read())


def estimate_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate buyers per month and channel (``group_level`` 2), per month (1) and overall (0)."""
    measures = alias_columns(
        group_level=len(KEYS) - F.bit_count(F.grouping_id()),
        order_count=F.sum("order_count"),
        buyer_estimate=F.hll_sketch_estimate(F.hll_union_agg("buyers")),
    )
    rollup_df = sketches.rollup(KEYS).agg(*measures)
    return rollup_df.select("group_level", *KEYS, "order_count", "buyer_estimate")
