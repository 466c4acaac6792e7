"""Tests for the reconciliation and data quality reports."""

DAY = "2024-06-01"


def test_sales_list_fanout_audit(report):
    assert report(
        "sales_list_fanout_audit",
        "salesorder_id line_count invoice_count row_count true_total overstated_by",
        master=["kind", ("location",)],
        items=["item_code is_bundle", ("MUG", False), ("SET", True)],
        bills=["bundle_item_id item_id", *[(2, 1)] * 3],
        orders=["salesorder_no transaction_date location_id"]
        + [(order_no, DAY, 1) for order_no in ("A", "B", None)],
        invoices=["ref_no", ("A",), ("A",), ("B",), ("b",), (None,), (None,)],
        lines=[
            "salesorder_id item_id price",
            *[(1, 1, 10), (1, 2, 100), (1, 99, 7), (2, 1, 10), (3, 2, None)],
        ],
    ) == [(1, 2, 2, 8, 110, 510), (3, 1, 0, 3, 0, 0)]


def test_label_quantity_audit(report):
    assert report(
        "label_quantity_audit",
        "request_id order_no item_code ordered_qty printed_qty",
        master=["kind", ("item_group",)],
        items=["item_code item_group_id", ("MUG", 1), ("TEA", 1), ("LOOSE", None)],
        orders=["salesorder_no", ("SO-1",), (None,)],
        lines=[
            "salesorder_id item_id qty_in_base",
            *[(1, 1, 3), (1, 2, 1), (1, 3, 4), (1, 99, 5), (2, 2, 2), (2, 3, None)],
        ],
        picks=["picklist_id salesorder_detail_id", (1, 1), (1, 1), (2, 1)],
        requests=[
            "request_id salesorder_id label_list",
            *[(1, 1, None), (1, 1, None), (2, 2, "[{}, {}]"), (3, 1, "{}")],
        ],
    ) == [
        (1, "1", None, 5, 0),
        (1, "1", "LOOSE", 4, 0),
        (1, "1", "MUG", 3, 6),
        (2, None, "TEA", 2, 4),
    ]


def test_order_total_reconciliation(report):
    assert report(
        "order_total_reconciliation",
        "salesorder_id line_count sub_total_gap disc_gap",
        orders=[
            "sub_total total_disc",
            (11, -1),
            ("8.99", 0),
            (10, None),
            (None, None),
        ],
        lines=[
            "salesorder_id price disc_amount",
            *[(1, 10, 0), (2, 10, None), (3, 10, "1.01"), (3, None, 0), (99, 1, 1)],
        ],
    ) == [(2, 1, -1.01, 0), (3, 2, 0, -1.01), (4, 0, 0, 0)]


def test_order_invoice_reconciliation(report):
    assert report(
        "order_invoice_reconciliation",
        "salesorder_detail_id ordered_qty billed_qty invoice_line_count finding",
        orders=["is_paid", (True,), (False,)],
        lines=["salesorder_id qty_in_base", (1, 2), (1, 2), (1, None), (1, 0), (2, 5)],
        invoice_lines=[
            "salesorder_detail_id qty_in_base",
            *[(1, 1), (1, 1), (2, "1.9999"), (3, 1), (5, None), (None, 1)],
        ],
    ) == [
        (2, 2, 1.9999, 1, "under"),
        (3, 0, 1, 1, "over"),
        (4, 0, 0, 0, "not_billed"),
        (5, 0, 0, 1, "not_sold"),
    ]


def test_cogs_variance(report):
    assert report(
        "cogs_variance",
        "salesorder_id ledger_cost expected_cost uncosted_count variance",
        items=["average_cost", ("1.01",)],
        orders=["salesorder_no", ("A",), ("A",), (None,)],
        lines=[
            "salesorder_id item_id qty_in_base",
            (1, 1, "0.5"),
            (1, 99, 1),
            (3, 1, 1),
        ],
        ledger=["trx_no invoice_detail_id amount", ("A", 1, "-2.0001"), (None, 1, -1)],
    ) == [
        (1, 2.0001, 0.505, 1, 1.4951),
        (2, 2.0001, None, 0, None),
        (3, None, 1.01, 0, None),
    ]


def test_order_no_collisions(report):
    order_numbers = ["A-1", "A-1", "1", "A-1-x", "A-", "", None, None]
    assert report(
        "order_no_collisions",
        "order_no order_count number_count first_order_id shared_request_count",
        orders=["salesorder_no", *zip(order_numbers)],
        requests=["request_id salesorder_id", (1, 1), (1, 3), (2, 2), (2, 2), (2, 5)],
    ) == [("", 2, 2, 5, 0), ("1", 3, 2, 1, 1)]


def test_unmapped_channel_statuses(report):
    assert report(
        "unmapped_channel_statuses",
        "source channel_status order_count sold_count sold_total last_date",
        master=[
            "kind source channel_status internal_status",
            ("channel_status", 1, "void", "CANCELED"),
            ("channel_status", 1, "new", None),
        ],
        orders=[
            "source channel_status is_paid grand_total transaction_date",
            *[
                (1, "void", True, 1, DAY),
                (1, None, True, 1, DAY),
                (None, "void", True, None, None),
            ],
            *[
                (1, "new", True, 5, None),
                (1, "new", False, 70, DAY),
                (1, "Void", None, 9, DAY),
            ],
        ],
    ) == [
        (None, "void", 1, 1, 0, None),
        (1, "Void", 1, 0, 0, DAY),
        (1, "new", 2, 1, 5, DAY),
    ]


def test_duplicate_orders(report):
    assert report(
        "duplicate_orders",
        "salesorder_id original_id is_counted_twice",
        orders=[
            "salesorder_no source transaction_date grand_total is_paid",
            *[
                ("A-1", 1, DAY, 5, False),
                ("B-1", 1, DAY, 5, True),
                ("1", 1, DAY, 5, True),
            ],
            *[("A-1", None, DAY, None, True)] * 2,
            ("A-1", 1, DAY, None, True),
            *[(None, 1, DAY, 5, True), ("A-1", 1, None, 5, True)] * 2,
        ],
    ) == [(2, 1, False), (3, 1, True), (5, 4, True)]


def test_broken_references(report):
    result = report(
        "broken_references",
        "ref_column row_count null_count dangling_count",
        master=["kind", ("store",), ("location",)],
        orders=[
            "store_id location_id contact_id",
            (1, 1, None),
            (2, 2, None),
            (None, 1, 5),
        ],
        lines=["salesorder_id item_id", (1, None), (4, 1), (4, 1)],
    )
    assert len(result) == 12
    assert [row for row in result if row[1:] != (0, 0, 0)] == [
        ("salesorder_detail.item_id", 3, 1, 2),
        ("salesorder_detail.salesorder_id", 3, 0, 2),
        ("salesorder_header.contact_id", 3, 2, 1),
        ("salesorder_header.location_id", 3, 0, 2),
        ("salesorder_header.store_id", 3, 1, 1),
    ]
