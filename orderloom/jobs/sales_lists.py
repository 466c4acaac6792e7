"""Sales list jobs: full load, multi-tenant load, monthly backfill and incremental refresh."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.columns import alias_columns
from orderloom.functions.times import next_month, to_utc_datetime, utc_month
from orderloom.operators.selection import Scope, filter_by_orders
from orderloom.plans.defaults import SCOPE
from orderloom.plans.sales.listing import INPUT_TABLES, sales_list_rows
from orderloom.session import side_by_side
from orderloom.skew.joins import skew_join
from orderloom.sources.scratch import materialize, scratch_folder, scratch_scope
from orderloom.sources.stored import BatchTable, StoredTable
from orderloom.sources.tables import Source, Tables

MONTHS_PER_BATCH = 12
MAX_CONCURRENT_TENANTS = 4
SALE_MONTH = "sale_month"


def sales_list(
    spark: SparkSession, source: Source, output: str | None = None, scope: Scope = SCOPE
) -> DataFrame:
    """Write one tenant's sales list, overwriting any existing one, and return the stored rows."""
    table = StoredTable(spark, output or scratch_folder(spark, "sales-list"))
    with scratch_scope(spark):
        table.replace(
            sales_list_rows(spark, source, scope), scope=scope.to_record(), purges={}
        )
    return table.read()


def sales_list_for_tenants(
    spark: SparkSession,
    tenants: Mapping[str, Source],
    output: str | None = None,
    scope: Scope = SCOPE,
) -> DataFrame:
    """Write the given tenants' sales lists to one table, leaving other tenants' rows unchanged.

    Each list runs as a separate query, so ids and numbers cannot collide across tenants.
    All tenants' tables are validated before anything is written. The table is partitioned
    by ``tenant``, so tenant names must not be empty.
    """
    if "" in tenants:
        raise ValueError("a tenant needs a name")
    tables_by_tenant = {
        tenant: Tables.open(spark, source).check(spark, *INPUT_TABLES)
        for tenant, source in tenants.items()
    }
    table = StoredTable(spark, output or scratch_folder(spark, "tenant-sales-lists"))

    def write_tenant(tenant: str) -> None:
        with scratch_scope(spark):
            sales_df = sales_list_rows(spark, tables_by_tenant[tenant], scope)
            sales_df = sales_df.select(F.lit(tenant).alias("tenant"), "*")
            table.replace_partitions(sales_df, "tenant", [tenant])

    with side_by_side(
        spark,
        [partial(write_tenant, tenant) for tenant in tenants],
        MAX_CONCURRENT_TENANTS,
    ) as writes:
        list(writes)
    return table.read()


def sales_list_backfill(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    scope: Scope = SCOPE,
    months_per_pass: int = MONTHS_PER_BATCH,
) -> DataFrame:
    """Backfill the sales list's pending months, and return control totals for all stored months.

    A month is complete once its partition is committed. Since a document number's fees can span
    several months, computing any month scans the whole period. Each pass therefore computes
    several months, writes them together, partitioned by ``sale_month``, and commits them.
    A lower ``months_per_pass`` means more scans but less lost work if the job is interrupted.
    """
    table = StoredTable(spark, output or scratch_folder(spark, "sales-list-backfill"))
    if table.notes.get("scope", scope.to_record()) != scope.to_record():
        raise ValueError(f"this backfill was started for {table.notes['scope']}")
    pending = [
        month
        for month in map(str, _list_months(scope))
        if month not in table.part_names
    ]

    for start in range(0, len(pending), months_per_pass):
        months = pending[start : start + months_per_pass]
        with scratch_scope(spark):
            sales_df = with_sale_month(sales_list_rows(spark, source, scope))
            sales_df = sales_df.where(F.col(SALE_MONTH).cast("string").isin(months))
            table.replace_partitions(
                sales_df, SALE_MONTH, months, scope=scope.to_record()
            )

    totals = alias_columns(
        row_count=F.count("*"),
        doc_count=F.count_distinct("doc_no"),
        line_total=F.sum("line_total"),
        net_sales=F.sum("net_sales"),
    )
    return table.read().groupBy(SALE_MONTH).agg(*totals)


def with_sale_month(df: DataFrame) -> DataFrame:
    """Add ``sale_month`` if it is missing. An existing column is kept for partition pruning."""
    if SALE_MONTH in df.columns:
        return df
    return df.withColumn(SALE_MONTH, utc_month("transaction_date"))


def _list_months(scope: Scope) -> list[date]:
    months = [to_utc_datetime(scope.date_from).date().replace(day=1)]
    while next_month(months[-1]) <= to_utc_datetime(scope.date_to).date():
        months.append(next_month(months[-1]))
    return months


class IncrementalSalesList:
    """A stored sales list that merges late-arriving status and cost rows by document.

    The ``refreshed`` column flags the rows that a merge has replaced.
    """

    def __init__(
        self, spark: SparkSession, output: str | None = None, scope: Scope = SCOPE
    ):
        self._spark = spark
        self._scope = scope
        path = output or scratch_folder(spark, "refreshed-sales-list")
        self._table = BatchTable(spark, path, keys=["doc_no"])

    def create(self, source: Source) -> None:
        """Write the full sales list if the table does not exist yet."""
        if not self._table.exists:
            sales_df = sales_list_rows(self._spark, source, self._scope)
            self._table.apply(
                "first list", sales_df.withColumn("refreshed", F.lit(False))
            )

    def merge(
        self,
        batch_id: str,
        source: Source,
        new_statuses: DataFrame,
        new_movements: DataFrame,
    ) -> None:
        """Recompute the documents affected by the new rows. ``source`` must include these rows.

        An affected document that is no longer a sale, such as a cancelled order, is deleted.
        """
        if not self._table.exists:
            raise FileNotFoundError(
                "the list must be created before rows are merged into it"
            )
        if self._table.has_applied(batch_id):
            return
        tables = Tables.open(self._spark, source)
        with scratch_scope(self._spark):
            affected_docs = materialize(
                _find_affected_doc_numbers(tables, new_statuses, new_movements)
            )
            recomputed_df = build_rows_for_doc_numbers(
                self._spark, tables, affected_docs, self._scope
            )
            tombstones = affected_docs.toDF("doc_no").withColumn(
                "is_removal", F.lit(True)
            )
            changes = recomputed_df.withColumn("refreshed", F.lit(True))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
            self._table.apply(batch_id, changes, deleted="is_removal")

    def compact(self) -> None:
        """Permanently drop superseded rows to speed up reads after large merges."""
        self._table.compact()

    def read(self) -> DataFrame:
        return self._table.read()


def _find_affected_doc_numbers(
    tables: Tables, statuses: DataFrame, movements: DataFrame
) -> DataFrame:
    orders = filter_by_orders(
        tables.salesorder_header, statuses.select("salesorder_id").distinct()
    )
    costs = movements.where("invoice_detail_id IS NOT NULL AND trx_no IS NOT NULL")
    return orders.select("salesorder_no").union(costs.select("trx_no")).distinct()


def build_rows_for_doc_numbers(
    spark: SparkSession, tables: Tables, doc_numbers: DataFrame, scope: Scope
) -> DataFrame:
    """Build the sales list rows for ``doc_numbers`` from source tables filtered to those documents.

    Invoice headers are not filtered, since any of them may reference one of these orders.
    Invoices with other numbers have their lines filtered out, so they produce no rows.
    """

    def filter_by_doc_numbers(df: DataFrame, join_key: str) -> DataFrame:
        return skew_join(
            df, doc_numbers.toDF(join_key), join_key, "left_semi", null_safe=True
        )

    orders = filter_by_doc_numbers(tables.salesorder_header, "salesorder_no")
    order_ids = materialize(orders.select("salesorder_id"))
    invoice_ids = materialize(
        filter_by_doc_numbers(tables.invoice_header, "invoice_no").select("invoice_id")
    )
    filtered_tables = tables.replace(
        salesorder_header=orders,
        salesorder_detail=filter_by_orders(tables.salesorder_detail, order_ids),
        salesorder_status=filter_by_orders(tables.salesorder_status, order_ids),
        invoice_detail=skew_join(
            tables.invoice_detail, invoice_ids, "invoice_id", "left_semi"
        ),
        item_movement=filter_by_doc_numbers(tables.item_movement, "trx_no"),
    )
    return sales_list_rows(spark, filtered_tables, scope)
