"""Shared label layout steps: join requests to order lines and aggregate matching rows.

A label consists of the rows in one request that share a short order number. Rows are grouped by
three structs: ``head`` (order fields), ``line`` (item fields) and ``texts`` (request record
fields, compared case-insensitively).
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions import payment, text
from orderloom.functions.columns import alias_columns
from orderloom.functions.shipping import full_address
from orderloom.operators.master import entries, with_channel_name
from orderloom.plans.labels.blocks import get_sender_profiles, with_contact
from orderloom.plans.labels.workload import LABEL_KEY
from orderloom.skew.groups import SkewedGroups
from orderloom.skew.joins import (
    prefilter_and_materialize,
    should_prefilter,
    lookup_join,
)
from orderloom.sources.tables import Tables

# The tables that both layouts read, besides the requests.
INPUT_TABLES = (
    "salesorder_header",
    "salesorder_detail",
    "picklist_detail",
    "item",
    "contact",
    "master_data",
)


def prefilter_by_requests(tables: Tables, records: DataFrame) -> Tables:
    """Filter to the requested orders, lines and contacts when a large tenant has few requests.

    The large tables are then scanned once and never shuffled.
    """
    if not should_prefilter(tables.salesorder_header, records, "salesorder_id"):
        return tables
    orders, lines = (
        prefilter_and_materialize(table, records, "salesorder_id")
        for table in (tables.salesorder_header, tables.salesorder_detail)
    )
    contacts = prefilter_and_materialize(tables.contact, orders, "contact_id")
    return tables.replace(
        salesorder_header=orders, salesorder_detail=lines, contact=contacts
    )


def join_contacts_and_stores(tables: Tables, orders: DataFrame) -> DataFrame:
    """Join orders to contacts and stores, then repartition for the join with order lines.

    The expensive header string expressions run after this shuffle, so they use all cores.
    """
    stores = entries(tables.master_data, "store", listed_store_id="master_id")
    orders = lookup_join(with_contact(orders, tables.contact), stores, "store_id")
    return orders.repartition("salesorder_id")


def build_order_headers(orders: DataFrame, *extra_fields: Column | str) -> DataFrame:
    """Select order identifiers and a ``head`` struct of the common fields plus ``extra_fields``.

    ``orders`` must come from ``join_contacts_and_stores``.
    """
    header_struct = F.struct(
        "transaction_date",
        "created_date",
        "due_date",
        "source",
        "username",
        "note",
        "sub_total",
        "shipping_cost",
        "insurance_cost",
        "district_cd",
        "sort_code",
        "destination_code",
        *alias_columns(
            store_id="listed_store_id",
            type_shipping=payment.cod_class(),
            full_address=full_address(),
        ),
        *extra_fields,
    )
    header_cols = alias_columns(order_no=text.order_no(), head=header_struct)
    return orders.select("salesorder_id", "tracking_number", *header_cols)


def merge_rows(
    labels: SkewedGroups,
    row_key: Sequence[str],
    field_map: Mapping[str, str],
    sums: Sequence[str],
) -> SkewedGroups:
    """Group each label's rows by ``row_key`` and sum the columns in ``sums``.

    ``field_map`` maps output column names to record fields. These fields are grouped
    case-insensitively, and the lexicographically smallest original value is kept.
    """
    lowercase_cols = [
        F.lower(f"record.{field}").alias(name) for name, field in field_map.items()
    ]
    text_aggs = [
        F.min(f"record.{field}").alias(name) for name, field in field_map.items()
    ]

    def aggregate_rows(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("texts", F.struct(lowercase_cols))
            .groupBy(*LABEL_KEY, *row_key)
            .agg(*text_aggs, *[F.sum(name).alias(name) for name in sums])
        )

    return labels.map(aggregate_rows, aggregate_rows)


def flatten_labels(
    tables: Tables, labels: SkewedGroups, key_prefix: str = ""
) -> DataFrame:
    """Flatten the ``head`` and ``line`` structs and join the store profile and channel name."""
    rows = labels.rows().select("*", "head.*", "line.*")
    rows = lookup_join(
        rows, get_sender_profiles(tables.master_data, key_prefix), "store_id"
    )
    rows = with_channel_name(rows, tables.master_data)
    return rows.withColumnRenamed("channel_name", "source_name")
