"""Tests for the sales list, using a synthetic shop small enough to verify by hand."""

from collections import Counter
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderloom.plans.defaults import SCOPE
from orderloom.plans.orders.state import reportable_orders
from orderloom.plans.sales.listing import sales_list_positional, sales_list_rows
from tests.tenants import parse_utc, write_tenant

MASTER_DATA = [
    {"master_id": 1, "kind": "location", "name": "North"},
    {"master_id": 2, "kind": "store", "name": "Corner shop"},
    {
        "master_id": 3,
        "kind": "channel_status",
        "source": 2,
        "channel_status": "void",
        "internal_status": "CANCELED",
    },
]
SALE = {"transaction_date": "2024-06-01", "location_id": 1}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """An order for a mug and a three-piece set, invoiced twice, and a direct invoice for a mug."""
    line = {"price": 100, "qty_in_base": 1, "disc_amount": 0, "tax_amount": 0}
    tables = {
        "master_data": MASTER_DATA,
        "item": [
            {"item_id": 1, "item_code": "MUG", "item_name": "Mug"},
            {"item_id": 2, "item_code": "SET", "item_name": "Set", "is_bundle": True},
            {"item_id": 3, "item_code": "TEA", "item_name": "Tea"},
            {"item_id": 4, "item_name": "Has no code"},
        ],
        "bom_composition": [
            {"bom_composition_id": n, "bom_id": 1, "bundle_item_id": 2, "item_id": item}
            for n, item in enumerate([1, 1, 3, 4])
        ],
        "salesorder_header": [
            SALE
            | {"salesorder_id": 7, "salesorder_no": "SO-7", "is_paid": True}
            | {"sub_total": 200, "total_disc": 0, "add_fee": 80}
        ],
        "salesorder_detail": [
            line | {"salesorder_detail_id": item, "salesorder_id": 7, "item_id": item}
            for item in (1, 2, 99)
        ],
        "salesorder_status": [
            {
                "salesorder_id": 7,
                "action_id": "120",
                "created_date": day,
                "logged_at": day,
            }
            for day in ("2024-06-03", "2024-06-02")
        ],
        "invoice_header": [
            {"invoice_id": 5, "ref_no": "SO-7"},
            SALE
            | {
                "invoice_id": 7,
                "invoice_no": "INV-7",
                "ref_no": "SO-7",
                "service_fee": 9,
            },
        ],
        "invoice_detail": [
            line
            | {"invoice_detail_id": n, "invoice_id": 7, "item_id": 1}
            | order_line_ref
            for n, order_line_ref in enumerate([{}, {"salesorder_detail_id": 1}])
        ],
        "item_movement": [
            {
                "item_movement_id": 1,
                "trx_no": "SO-7",
                "invoice_detail_id": 1,
                "amount": "-50.005",
            },
            {"item_movement_id": 2, "trx_no": "SO-7", "amount": 1000},
        ],
    }
    return write_tenant(tmp_path_factory.mktemp("shop"), tables)


@pytest.fixture(scope="module")
def rows(spark, shop):
    return sales_list_rows(spark, shop).collect()


def test_order_rows_repeat_per_component_and_invoice(rows):
    actual = [
        (row.item_code, row.item_code_bundle) for row in rows if row.doc_no == "SO-7"
    ]
    expected_per_invoice = [
        ("MUG", None),
        ("SET", "MUG"),
        ("SET", "MUG"),
        ("SET", "TEA"),
    ]
    assert sorted(actual) == sorted(2 * expected_per_invoice)


def test_fees_are_allocated_across_repeated_rows_but_profit_is_not(rows):
    amounts = {
        (row.add_fee, row.net_sales, row.cogs, row.gross_profit, row.paid_date.date())
        for row in rows
        if row.doc_no == "SO-7"
    }
    paid_date = parse_utc("2024-06-03").astimezone().date()
    assert amounts == {(10.0, 110, Decimal("50.01"), Decimal("229.995"), paid_date)}


def test_mixed_invoice_allocates_all_fees_to_its_direct_line(rows):
    (row,) = [row for row in rows if row.doc_no == "INV-7"]
    assert (row.service_fee, row.net_sales, row.cogs, row.paid_date) == (
        9.0,
        91,
        None,
        None,
    )
    assert (row.item_code, row.is_bundle, row.location_name) == (
        "MUG",
        "Tidak",
        "North",
    )


def test_positional_layout_shifts_invoice_columns_and_uses_order_dates(spark, shop):
    (row,) = (
        sales_list_positional(spark, shop)
        .where("doc_no = 'INV-7'")
        .toArrow()
        .to_pylist()
    )
    shifted_cols = [
        "item_code",
        "item_name",
        "is_bundle",
        "item_code_bundle",
        "item_name_bundle",
    ]
    assert [row[name] for name in shifted_cols] == ["Tidak", None, None, "MUG", "Mug"]
    assert row["paid_date"] == parse_utc("2024-06-03")


def test_scope_boundary_conditions(spark, tenant):
    included = [
        {"transaction_date": "2024-01-01"},
        {"transaction_date": "2024-12-31"},
        {"source": 64, "transaction_date": "2024-10-02"},
        {"source": 3, "channel_status": "void"},
        {"is_canceled": False},
    ]
    excluded = [
        {"source": 64, "transaction_date": "2024-10-01 23:59:59.999999"},
        {"location_id": 2},
        {"transaction_date": "2024-12-31 00:00:00.000001"},
        {"transaction_date": None},
        {"source": 2, "channel_status": "void"},
        {"is_canceled": True},
        {"is_paid": None},
        {"location_id": None},
    ]
    orders = [
        SALE | {"salesorder_id": n, "is_paid": True} | order
        for n, order in enumerate(included + excluded)
    ]
    folder = tenant(salesorder_header=orders, master_data=MASTER_DATA)

    def get_order_ids(**overrides):
        rows = reportable_orders(spark, folder, replace(SCOPE, **overrides)).collect()
        return sorted(row.salesorder_id for row in rows)

    assert get_order_ids() == [0, 1, 2, 3, 4]
    assert get_order_ids(as_of=date(2024, 12, 30)) == [0, 1, 2, 3, 4, 5]
    assert get_order_ids(location_ids=[2]) == [6]
    assert get_order_ids(location_ids=[]) == []


def test_period_must_not_end_before_it_starts():
    with pytest.raises(ValueError, match="period"):
        replace(SCOPE, date_from=date(2025, 1, 1))


def test_invoice_fanout_is_distributed_across_tasks(spark, tenant):
    line = {
        "item_id": 1,
        "price": 1,
        "qty_in_base": 1,
        "disc_amount": 0,
        "tax_amount": 0,
    }
    order = SALE | {"is_paid": True, "add_fee": 3000}
    folder = tenant(
        master_data=MASTER_DATA,
        item=[{"item_id": 1}],
        salesorder_header=[
            order | {"salesorder_id": n, "salesorder_no": str(n)} for n in (0, 1)
        ],
        salesorder_detail=[
            line | {"salesorder_detail_id": n, "salesorder_id": min(n, 1)}
            for n in range(601)
        ],
        invoice_header=[{"invoice_id": n, "ref_no": "1"} for n in range(500)],
    )
    rows = (
        sales_list_rows(spark, folder)
        .select("net_sales", F.spark_partition_id())
        .toArrow()
    )
    amount_counts, partition_sizes = (
        Counter(column.to_pylist()) for column in rows.columns
    )
    assert amount_counts == {3001: 1, Decimal("1.01"): 600 * 500}
    assert max(partition_sizes.values()) < len(rows) / 4
