"""Enforce one channel's retention limit on a stored sales list."""

import logging
from collections import Counter
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.columns import collection_literal, alias_columns
from orderloom.jobs.sales_lists import (
    SALE_MONTH,
    build_rows_for_doc_numbers,
    with_sale_month,
)
from orderloom.operators.selection import Scope, is_retained, filter_reportable_orders
from orderloom.skew.joins import skew_join
from orderloom.sources.scratch import materialize, scratch_scope
from orderloom.sources.stored import StoredTable
from orderloom.sources.tables import Source, Tables

log = logging.getLogger(__name__)


def purge_sales_list(
    spark: SparkSession, path: str, source: Source, as_of: date
) -> DataFrame:
    """Purge rows expired by ``as_of`` from the sales list at ``path``; return a monthly report.

    Document numbers with expired orders are recomputed, because their fees must be reallocated
    across the remaining orders. If the list is partitioned by month, only the affected partitions
    are rewritten. Expired rows are then gone from the table's current files but remain in the
    superseded ones, which ``obsolete_folders`` lists for the storage owner to delete.

    ``removed_count`` is the number of rows the latest purge removed from a month, and is committed
    with the data. Rerunning for the same date is idempotent, even after an interruption.
    """
    table = StoredTable(spark, path)
    if "scope" not in table.notes:
        raise ValueError(
            f"{path} holds no list written by sales_list or sales_list_backfill"
        )
    stored_scope = Scope.from_record(table.notes["scope"])
    if as_of < stored_scope.as_of:
        raise ValueError(f"the list is already as of {stored_scope.as_of}")
    if as_of > stored_scope.as_of:
        with scratch_scope(spark):
            _purge_expired_rows(
                spark, table, Tables.open(spark, source), stored_scope, as_of
            )
        log.warning(
            "expired rows remain in replaced folders: %s", table.obsolete_folders()
        )

    removed_counts = table.notes.get("purges", {}).get(str(as_of), {})
    removed_counts_df = spark.tvf.explode(
        collection_literal(removed_counts, "map<string,long>")
    )
    retained_by_month = with_sale_month(table.read()).groupBy(SALE_MONTH)
    return (
        removed_counts_df.selectExpr(
            f"date(key) AS {SALE_MONTH}", "value AS removed_count"
        )
        .join(
            retained_by_month.agg(
                *alias_columns(kept_count=F.count("*"), net_sales=F.sum("net_sales"))
            ),
            SALE_MONTH,
            "full",
        )
        .fillna(0, ["removed_count", "kept_count"])
    )


def _purge_expired_rows(
    spark: SparkSession,
    table: StoredTable,
    tables: Tables,
    old_scope: Scope,
    as_of: date,
) -> None:
    new_scope = replace(old_scope, as_of=as_of)
    expired_orders = filter_reportable_orders(
        tables.salesorder_header, tables.master_data, old_scope
    ).where(~is_retained(new_scope))
    doc_numbers = materialize(
        expired_orders.selectExpr("salesorder_no AS doc_no").distinct()
    )
    recomputed_df = materialize(
        with_sale_month(
            build_rows_for_doc_numbers(spark, tables, doc_numbers, new_scope)
        )
    )

    stored_df = with_sale_month(table.read())
    removed_counts = _count_rows_by_month(
        skew_join(stored_df, doc_numbers, "doc_no", "left_semi", null_safe=True)
    )
    removed_counts.subtract(_count_rows_by_month(recomputed_df))
    purges = {**table.notes.get("purges", {}), str(as_of): removed_counts}
    metadata = {"scope": new_scope.to_record(), "purges": purges}

    retained_df = skew_join(
        stored_df, doc_numbers, "doc_no", "left_anti", null_safe=True
    ).unionByName(recomputed_df)
    if table.notes["partition_by"]:
        changed_df = retained_df.where(
            F.col(SALE_MONTH).cast("string").isin(list(removed_counts))
        )
        table.replace_partitions(changed_df, SALE_MONTH, removed_counts, **metadata)
    else:
        table.replace(retained_df.drop(SALE_MONTH), **metadata)


def _count_rows_by_month(df: DataFrame) -> Counter:
    return Counter(dict(df.groupBy(F.col(SALE_MONTH).cast("string")).count().collect()))
