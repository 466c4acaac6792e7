"""Audits for referential integrity, unmapped statuses and duplicate orders."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.columns import alias_columns, sum_or_zero
from orderloom.functions.text import order_no
from orderloom.operators.master import entries, with_channel_status
from orderloom.operators.selection import is_sold
from orderloom.skew.joins import skew_join
from orderloom.sources.schemas import SCHEMAS
from orderloom.sources.tables import Source, Tables


class ForeignKey(NamedTuple):
    """A column that references a table's primary key or a master data type."""

    table: str
    column: str
    target: str


FOREIGN_KEYS = (
    ForeignKey("salesorder_header", "contact_id", "contact"),
    ForeignKey("salesorder_header", "store_id", "store"),
    ForeignKey("salesorder_header", "location_id", "location"),
    ForeignKey("salesorder_detail", "salesorder_id", "salesorder_header"),
    ForeignKey("salesorder_detail", "item_id", "item"),
    ForeignKey("invoice_detail", "invoice_id", "invoice_header"),
    ForeignKey("invoice_detail", "item_id", "item"),
    ForeignKey("invoice_detail", "salesorder_detail_id", "salesorder_detail"),
    ForeignKey("picklist_detail", "salesorder_detail_id", "salesorder_detail"),
    ForeignKey("picklist_detail", "bin_id", "bin"),
    ForeignKey("item", "item_group_id", "item_group"),
    ForeignKey("bom_composition", "item_id", "item"),
)

_TARGETS = sorted({key.target for key in FOREIGN_KEYS})


def unmapped_channel_statuses(spark: SparkSession, source: Source) -> DataFrame:
    """Find channel statuses with no internal mapping, whose orders pass the cancellation check."""
    tables = Tables.open(spark, source)
    return (
        with_channel_status(tables.salesorder_header, tables.master_data)
        .where("channel_status IS NOT NULL AND internal_status IS NULL")
        .groupBy("source", "channel_status")
        .agg(
            *alias_columns(
                order_count=F.count("*"),
                sold_count=F.count_if(is_sold()),
                sold_total=sum_or_zero(F.when(is_sold(), F.col("grand_total")), 2),
                last_date=F.max("transaction_date"),
            )
        )
    )


def duplicate_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate order imports, each with the ID of the first import as ``original_id``.

    Orders are matched on channel, short order number, transaction time and total. Channel and
    total use null-safe equality, while orders without a number or transaction time are
    excluded. ``is_counted_twice`` is true when both the duplicate and an earlier import count
    as sales, which inflates every sales metric.
    """
    tables = Tables.open(spark, source)
    dedup_keys = ["source", "order_no", "transaction_date", "grand_total"]
    orders = tables.salesorder_header.dropna(
        subset=["salesorder_no", "transaction_date"]
    )
    orders = with_channel_status(orders, tables.master_data).withColumns(
        {"order_no": order_no(), "sold_id": F.when(is_sold(), F.col("salesorder_id"))}
    )
    duplicate_groups = (
        orders.groupBy(dedup_keys)
        .agg(
            *alias_columns(
                imports=F.count("*"),
                original_id=F.min("salesorder_id"),
                first_sold_id=F.min("sold_id"),
            )
        )
        .where("imports > 1")
    )
    return (
        skew_join(orders, duplicate_groups, dedup_keys, null_safe=True)
        .where("salesorder_id > original_id")
        .selectExpr(
            "salesorder_id",
            "original_id",
            "salesorder_no",
            "grand_total",
            "(sold_id > first_sold_id) IS TRUE AS is_counted_twice",
        )
    )


def broken_references(spark: SparkSession, source: Source) -> DataFrame:
    """Count null and dangling references per foreign key, which reports drop or leave blank.

    Each key is aggregated to its distinct values, then all keys are checked in a single join.
    Keys and targets are encoded as integer indexes, which shuffle faster than their names.
    """
    tables = Tables.open(spark, source)
    child_tables = sorted({key.table for key in FOREIGN_KEYS})
    tables.check(spark, *child_tables)
    key_values = _union_all(
        [_foreign_key_values(tables, table) for table in child_tables]
    )
    target_ids = _union_all([_target_ids(tables, target) for target in _TARGETS])
    joined = (
        key_values.groupBy("key", "target", "id")
        .count()
        .join(target_ids, ["target", "id"], "left")
    )
    counts = joined.groupBy("key").agg(
        F.sum("count").alias("row_count"),
        F.expr("sum(count) FILTER (WHERE id IS NULL) AS null_count"),
        F.expr(
            "sum(count) FILTER (WHERE id IS NOT NULL AND found IS NULL) AS dangling_count"
        ),
    )
    key_names = F.lit([f"{key.table}.{key.column}" for key in FOREIGN_KEYS])
    all_keys = spark.tvf.posexplode(key_names).toDF("key", "ref_column")
    return all_keys.join(counts, "key", "left").drop("key").fillna(0)


def _foreign_key_values(tables: Tables, table: str) -> DataFrame:
    row_exprs = [
        f"{index}, {_TARGETS.index(key.target)}, {key.column}"
        for index, key in enumerate(FOREIGN_KEYS)
        if key.table == table
    ]
    return tables[table].selectExpr(
        f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS (key, target, id)"
    )


def _target_ids(tables: Tables, target: str) -> DataFrame:
    df = tables[target] if target in SCHEMAS else entries(tables.master_data, target)
    id_col = df.columns[0]
    return df.selectExpr(
        f"{_TARGETS.index(target)} AS target", f"{id_col} AS id", "1 AS found"
    )


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.union(df), dfs)
