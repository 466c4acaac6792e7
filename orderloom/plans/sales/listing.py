"""Sales list report: one row per sold line and bundle component, with fees, cost and profit.

Orders and direct invoices are first normalized to a common schema, so that items, contacts and
costs are joined once for both. All document-level values are computed before the lines are
joined, and the wide rows from that final join are never shuffled.

There are two caveats when aggregating the report. An order's rows are repeated once per invoice
that references it, and a bundle's line once per component; fees are allocated across these
repeated rows by document number. Also, ``sub_total``, ``cogs`` and ``gross_profit`` are
document-level values that are repeated on each of the document's rows.
"""

from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions import money
from orderloom.functions.columns import alias_columns
from orderloom.functions.text import format_yes_no
from orderloom.operators import selection
from orderloom.operators.allocation import with_allocation
from orderloom.operators.bundles import catalogue, expand_lines_for_reuse
from orderloom.operators.costs import ledger_costs
from orderloom.operators.master import with_channel_name, with_name
from orderloom.operators.milestones import with_milestones
from orderloom.operators.selection import Scope
from orderloom.plans.defaults import SCOPE
from orderloom.session import run_concurrently
from orderloom.skew.fanout import (
    estimate_join_cost,
    replicate_without_shuffle,
    replicate_with_shuffle,
)
from orderloom.skew.groups import min_hot_rows
from orderloom.skew.joins import is_small, lookup_join, prefilter, skew_join
from orderloom.sources.scratch import materialize, materialize_counting
from orderloom.sources.tables import Source, Tables

# Output columns in order, mapped to their user-facing headings.
HEADINGS = {
    "transaction_date": "Tanggal Pesanan",
    "doc_no": "No Pesanan",
    "finish_pack_date": "Tanggal Finish Pack",
    "paid_date": "Tanggal Paid",
    "rts_date": "Tanggal RTS",
    "start_pick_date": "Tanggal Mulai Picking",
    "store_name": "Nama Toko",
    "location_name": "Lokasi Gudang",
    "channel_name": "Channel",
    "status_mp": "Status MP",
    "wms_status": "Status WMS",
    "customer_name": "customer_name",
    "email": "Email Customer",
    "item_code": "item_code",
    "item_name": "item_name",
    "is_bundle": "Is Bundle",
    "item_code_bundle": "SKU Bundle",
    "item_name_bundle": "Nama Barang Bundle",
    "variant": "Variant - Size",
    "price": "Harga Reguler (Per Pcs)",
    "qty": "Qty",
    "disc_amount": "Diskon Per Item",
    "tax_amount": "Pajak",
    "sub_total": "Sub Total",
    "service_fee": "Biaya Lainnya",
    "add_fee": "Potongan Biaya",
    "shipping_cost": "Biaya Ongkir",
    "insurance_cost": "Asuransi",
    "line_total": "Total Harga",
    "cogs": "HPP",
    "net_sales": "Nett Sales",
    "gross_profit": "gross_profit",
    "s_address": "Alamat Penerimaan",
    "s_city": "Kota Alamat Pelanggan",
}

# Positional layout: maps each output column to the source column it shows on invoice rows.
POSITIONAL_SHIFT = {
    "item_code": "is_bundle",
    "item_name": "item_code_bundle",
    "is_bundle": "item_name_bundle",
    "item_code_bundle": "item_code",
    "item_name_bundle": "item_name",
}

_ORDER_INPUT_TABLES = ("salesorder_header", "salesorder_detail", "salesorder_status")
_SHARED_INPUT_TABLES = (
    "invoice_header",
    "item_movement",
    "item",
    "bom_composition",
    "contact",
    "master_data",
)
INPUT_TABLES = (*_ORDER_INPUT_TABLES, "invoice_detail", *_SHARED_INPUT_TABLES)
_MILESTONES = ("finish_pack_date", "paid_date", "rts_date", "start_pick_date")
_HEADER_COLUMNS = (
    "transaction_date",
    "source",
    "store_id",
    "location_id",
    "contact_id",
    "customer_name",
    "sub_total",
    "total_disc",
    "add_disc",
    *money.FEES,
)
_LINE_COLUMNS = ("item_id", "price", "qty_in_base", "disc_amount", "tax_amount")
_ITEM_COLUMNS = ("item_id", "variant", *POSITIONAL_SHIFT)
_DOCUMENT_KEY = ["doc_id", "is_invoice"]
_DOC_NUMBER_KEY = ["doc_no", "is_invoice"]


class _SalesFrames(NamedTuple):
    """Orders or invoices in a common schema. ``headers`` holds the documents before any joins."""

    documents: DataFrame
    lines: DataFrame
    headers: DataFrame

    def union(self, other: Self) -> Self:
        return _SalesFrames(*map(DataFrame.unionByName, self, other))


_SalesLoader = Callable[[Tables, Scope], _SalesFrames]


def sales_list_rows(
    spark: SparkSession, source: Source, scope: Scope = SCOPE
) -> DataFrame:
    """Return the full sales list: order lines and direct invoice lines."""
    tables = Tables.open(spark, source).check(spark, *INPUT_TABLES)
    return _build_sales_list(
        spark, tables, scope, _load_order_sales, _load_invoice_sales
    ).select(*HEADINGS)


def sales_list_orders(
    spark: SparkSession, source: Source, scope: Scope = SCOPE
) -> DataFrame:
    """Return the sales list for the lines of paid, uncancelled orders in scope."""
    tables = Tables.open(spark, source).check(
        spark, *_ORDER_INPUT_TABLES, *_SHARED_INPUT_TABLES
    )
    return _build_sales_list(spark, tables, scope, _load_order_sales).select(*HEADINGS)


def sales_list_invoices(
    spark: SparkSession, source: Source, scope: Scope = SCOPE
) -> DataFrame:
    """Return the sales list for invoice lines in scope that do not originate from an order."""
    tables = Tables.open(spark, source).check(
        spark, "invoice_detail", *_SHARED_INPUT_TABLES
    )
    return _build_sales_list(spark, tables, scope, _load_invoice_sales).select(
        *HEADINGS
    )


def sales_list_positional(
    spark: SparkSession, source: Source, scope: Scope = SCOPE
) -> DataFrame:
    """Return the sales list in its legacy layout, for comparison with older extracts.

    On invoice rows, five item columns are shifted and the milestones come from whichever order
    happens to have the same id as the invoice. Amounts match the regular sales list.
    """
    tables = Tables.open(spark, source).check(spark, *INPUT_TABLES)
    shifted_columns = {
        name: F.expr(f"IF(is_invoice, {source_col}, {name})")
        for name, source_col in POSITIONAL_SHIFT.items()
    }
    sales_df = _build_sales_list(
        spark, tables, scope, _load_order_sales, _load_legacy_invoice_sales
    )
    return sales_df.withColumns(shifted_columns).select(*HEADINGS)


def with_headings(df: DataFrame) -> DataFrame:
    """Rename the sales list columns to their headings. Other columns keep their names."""
    return df.withColumnsRenamed(HEADINGS)


def _prefilter_by_id_range(
    documents: DataFrame, key: str, *detail_dfs: DataFrame
) -> list[DataFrame]:
    """Return the documents and their detail tables, prefiltered to drop most unrelated rows.

    Lines and status log rows have no sale date, but ids increase over time. Pushing the document
    id range down to their scans skips files from other periods. The documents are materialized,
    which gives later joins a size estimate. For a small tenant this is not worth an extra job.
    """
    if all(map(is_small, detail_dfs)):
        return [documents, *detail_dfs]
    documents = materialize(documents)
    in_range = F.col(key).between(
        *map(F.lit, documents.agg(F.min(key), F.max(key)).first())
    )
    return [
        documents,
        *(prefilter(table.where(in_range), documents, key) for table in detail_dfs),
    ]


def _load_order_sales(tables: Tables, scope: Scope) -> _SalesFrames:
    order_columns = (*_HEADER_COLUMNS, "status_mp", "wms_status")
    orders = selection.filter_reportable_orders(
        tables.salesorder_header, tables.master_data, scope
    ).selectExpr(
        "salesorder_id",
        "false AS is_invoice",
        "salesorder_no AS doc_no",
        *order_columns,
    )
    orders, lines, status_log = _prefilter_by_id_range(
        orders, "salesorder_id", tables.salesorder_detail, tables.salesorder_status
    )
    return _SalesFrames(
        with_milestones(orders, status_log, *_MILESTONES).withColumnRenamed(
            "salesorder_id", "doc_id"
        ),
        lines.selectExpr(
            "salesorder_id AS doc_id", "false AS is_invoice", *_LINE_COLUMNS
        ),
        orders.select("doc_no", *_HEADER_COLUMNS),
    )


def _load_invoice_sales(tables: Tables, scope: Scope) -> _SalesFrames:
    invoices = selection.filter_by_scope(
        tables.invoice_header, tables.master_data, scope
    ).selectExpr(
        "invoice_id", "true AS is_invoice", "invoice_no AS doc_no", *_HEADER_COLUMNS
    )
    lines = selection.direct_lines(tables.invoice_detail)
    invoices, lines = _prefilter_by_id_range(invoices, "invoice_id", lines)
    null_status_exprs = [f"timestamp(NULL) AS {name}" for name in _MILESTONES]
    null_status_exprs += ["string(NULL) AS status_mp", "string(NULL) AS wms_status"]
    return _SalesFrames(
        invoices.selectExpr("*", *null_status_exprs).withColumnRenamed(
            "invoice_id", "doc_id"
        ),
        lines.selectExpr("invoice_id AS doc_id", "true AS is_invoice", *_LINE_COLUMNS),
        invoices.select("doc_no", *_HEADER_COLUMNS),
    )


def _load_legacy_invoice_sales(tables: Tables, scope: Scope) -> _SalesFrames:
    sales = _load_invoice_sales(tables, scope)
    invoices = sales.documents.drop(*_MILESTONES)
    status_log = tables.salesorder_status
    return sales._replace(
        documents=with_milestones(invoices, status_log, *_MILESTONES, on="doc_id")
    )


def _build_sales_list(
    spark: SparkSession, tables: Tables, scope: Scope, *loaders: _SalesLoader
) -> DataFrame:
    items, *sales = run_concurrently(
        spark,
        lambda: materialize(
            catalogue(tables.item, tables.bom_composition).select(*_ITEM_COLUMNS)
        ),
        *(partial(loader, tables, scope) for loader in loaders),
    )
    documents, lines, headers = reduce(_SalesFrames.union, sales)
    lines = expand_lines_for_reuse(lines, items)

    def prefilter_by_headers(table: DataFrame, key: str, header_key: str) -> DataFrame:
        return prefilter(table, headers.withColumnRenamed(header_key, key), key)

    contacts = prefilter_by_headers(tables.contact, "contact_id", "contact_id")
    build_rows = partial(
        _build_rows_for_doc_numbers, tables, documents, contacts, lines
    )
    numbers = _totals_by_doc_number(
        documents, lines, prefilter_by_headers(tables.item_movement, "trx_no", "doc_no")
    )
    if _load_order_sales not in loaders:
        return build_rows(numbers)
    return _replicate_per_invoice(
        numbers,
        prefilter_by_headers(tables.invoice_header, "ref_no", "doc_no"),
        build_rows,
    )


def _build_rows_for_doc_numbers(
    tables: Tables,
    documents: DataFrame,
    contacts: DataFrame,
    lines: DataFrame,
    numbers: DataFrame,
) -> DataFrame:
    documents = skew_join(
        documents, numbers, _DOC_NUMBER_KEY, null_safe=True
    ).withColumns({"cogs": money.rounded_cost(), "gross_profit": money.gross_profit()})
    sales_df = skew_join(
        lines, lookup_join(documents, contacts, "contact_id"), _DOCUMENT_KEY
    )
    sales_df = with_channel_name(sales_df, tables.master_data)
    for dimension in ("store", "location"):
        sales_df = with_name(sales_df, tables.master_data, dimension)
    return with_allocation(sales_df).withColumns(_display_columns())


def _totals_by_doc_number(
    documents: DataFrame, lines: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Compute ``cost``, line count (``lines``) and ``total_gross`` per document number."""
    doc_totals = lines.groupBy(_DOCUMENT_KEY).agg(
        *alias_columns(gross=F.sum(money.gross()), lines=F.count("*"))
    )
    return (
        documents.join(doc_totals, _DOCUMENT_KEY)
        .groupBy(_DOC_NUMBER_KEY)
        .agg(*alias_columns(total_gross=F.sum("gross"), lines=F.sum("lines")))
        .join(ledger_costs(ledger, "doc_no"), "doc_no", "left")
    )


def _replicate_per_invoice(
    numbers: DataFrame,
    invoices: DataFrame,
    build_rows: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Build the rows for each document number, replicating order rows per referencing invoice.

    Rows are replicated last, within their partition. Only document numbers with a very high
    fan-out are repartitioned first.
    """
    invoice_counts = invoices.groupBy(F.col("ref_no").alias("doc_no")).count()
    is_hot = (F.col("copies") > 1) & (
        estimate_join_cost("lines", "copies") > min_hot_rows(numbers)
    )
    numbers, hot_count = materialize_counting(
        numbers.join(invoice_counts, "doc_no", "left")
        .withColumn("copies", F.expr("IF(is_invoice, 1, coalesce(count, 1))"))
        .selectExpr(
            *_DOC_NUMBER_KEY,
            "cost",
            "lines",
            "copies",
            "total_gross * copies AS total_gross",
        ),
        is_hot,
    )
    df = replicate_without_shuffle(build_rows(numbers.where(~is_hot)), "copies")
    return (
        df.union(replicate_with_shuffle(build_rows(numbers.where(is_hot)), "copies"))
        if hot_count
        else df
    )


def _display_columns() -> dict[str, Column]:
    return {
        "customer_name": F.coalesce("customer_name", "contact_name"),
        "is_bundle": format_yes_no("is_bundle"),
        "price": money.round_or_zero("price"),
        "qty": money.round_or_zero("qty_in_base"),
        "disc_amount": money.round_or_zero("disc_amount"),
        "tax_amount": money.round_or_zero("tax_amount"),
    }
