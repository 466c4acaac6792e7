"""Rebuild each item's moving average cost from the stock ledger.

The cost after each receipt depends on the previous cost, but no task has to scan an item's full
history. A sequence of movements is an affine transform of the opening cost, and these transforms
compose. They are therefore reduced in parallel blocks, which are then combined (tree aggregation).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.columns import alias_columns, sum_or_zero
from orderloom.skew.groups import SkewedGroups
from orderloom.sources.scratch import scratch_folder
from orderloom.sources.stored import StoredTable
from orderloom.sources.tables import Source, Tables

RUNS_PER_BLOCK = 10_000


def _cost_transform(
    keeps: Column, adds: Column, issued_qty: Column, issued_value: Column
) -> Column:
    """Build an affine transform that maps an opening cost ``x`` to ``keeps * x + adds``.

    Stock issued by the same movements is valued at ``issued_qty * x + issued_value``.
    """
    fields = {
        "keeps": keeps,
        "adds": adds,
        "issued_qty": issued_qty,
        "issued_value": issued_value,
    }
    return F.struct(
        [value.cast("double").alias(name) for name, value in fields.items()]
    )


def _compose_transforms(first: Column, second: Column) -> Column:
    return _cost_transform(
        second["keeps"] * first["keeps"],
        second["keeps"] * first["adds"] + second["adds"],
        first["issued_qty"] + second["issued_qty"] * first["keeps"],
        first["issued_value"]
        + second["issued_qty"] * first["adds"]
        + second["issued_value"],
    )


def _build_movement_transforms(ledger: DataFrame) -> DataFrame:
    """Return each movement's cost transform (``run``) and per-item row number (``place``)."""
    is_receipt = F.expr(
        "(qty > 0 AND amount > 0 AND invoice_detail_id IS NULL) IS TRUE"
    )
    sort_cols = ["created_date", "item_movement_id"]
    movements = ledger.where("item_id IS NOT NULL AND qty IS NOT NULL")
    movements = movements.select(
        "item_id", *sort_cols, "qty", "amount", is_receipt.alias("is_receipt")
    )
    running_sums = {
        "place": F.lit(1),
        "stock": F.col("qty"),
        "receipts": F.expr("int(is_receipt)"),
    }
    balances = (
        SkewedGroups.split(movements, ["item_id"])
        .scan(sort_cols, running=running_sums)
        .rows()
    )

    # Average a receipt with prior stock only if that stock is positive and its cost is known.
    prior_qty = F.expr("double(IF(receipts > 1 AND stock > qty, stock - qty, 0))")
    total_qty = prior_qty + F.col("qty").cast("double")
    is_issue = F.expr("qty < 0 AND receipts > 0")
    transform = _cost_transform(
        F.when(F.col("is_receipt"), prior_qty / total_qty).otherwise(1),
        F.when(F.col("is_receipt"), F.col("amount") / total_qty).otherwise(0),
        F.when(is_issue, -F.col("qty")).otherwise(0),
        F.lit(0),
    )
    booked_cost = F.when(is_issue, -F.col("amount"))
    return balances.select(
        "item_id",
        "place",
        *alias_columns(run=transform, stock_qty="qty", booked_cost=booked_cost),
    )


def _fold(transforms: DataFrame, block_id: Column) -> DataFrame:
    sorted_transforms = F.sort_array(F.collect_list(F.struct("place", "run")))["run"]
    identity = _cost_transform(F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    aggregated = transforms.groupBy("item_id", block_id.alias("block")).agg(
        *alias_columns(
            run=F.aggregate(sorted_transforms, identity, _compose_transforms),
            stock_qty=sum_or_zero("stock_qty", 4),
            booked_cost=sum_or_zero("booked_cost", 4),
        )
    )
    return aggregated.withColumnRenamed("block", "place")


def average_cost_rebuild(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write and return each item's stock and moving average cost alongside its ``stored_cost``.

    Movements are applied in date order, so late-arriving postings are sequenced correctly.
    ``issued_cost`` values issued goods at the average cost at the time of issue; ``booked_cost``
    is the amount the ledger recorded for them. An item's cost is null before its first receipt.
    """
    tables = Tables.open(spark, source)
    block_id = F.expr(f"place DIV {RUNS_PER_BLOCK}")
    items = _fold(
        _fold(
            _fold(_build_movement_transforms(tables.item_movement), block_id), block_id
        ),
        F.lit("all"),
    )
    costs = items.join(tables.item_qty_cogs, "item_id", "left").selectExpr(
        "item_id",
        "stock_qty",
        "IF(run.keeps = 0, run.adds, NULL) AS average_cost",
        "average_cost AS stored_cost",
        "run.issued_value AS issued_cost",
        "booked_cost",
    )
    table = StoredTable(spark, output or scratch_folder(spark, "average-costs"))
    table.replace(costs)
    return table.read()
