"""Tests for the lookups, bundle expansions and costs used by the sales list and labels."""

ITEMS = [
    "item_code is_bundle variation_values",
    ("SET", True, None),
    ("MUG", None, ['{"value": "Red"}', None, '{"value": 42}', '{"value": "cut']),
    (None, False, None),
    ("BOX", True, []),
]
BOM_ROWS = [
    "bundle_item_id item_id qty",
    (1, 2, 2),
    (1, 2, None),
    (1, 4, "0.5"),
    (1, 3, 1),
    (1, 99, 1),
    (2, 1, 1),
    (None, 2, 1),
]
PICKING_TABLES = {
    "lines": ["salesorder_id", (7,), (7,)],
    "master": ["kind name", ("bin", "A-9"), ("bin", "A-10"), ("store", "Z")],
    "picks": [
        "salesorder_id picklist_id salesorder_detail_id bin_id picklist_no picklist_date",
        (7, 1, 1, 1, "P", "2024-03-01"),
        (7, 1, 1, 2, "p", None),
        (7, 1, 2, 3, None, None),
        (7, 2, 1, None, None, None),
        (None, 1, 1, 2, "P", None),
        (7, 3, 99, 1, "Q", None),
    ],
}


def test_channel_status_lookup(report):
    assert report(
        "channel_status_lookup",
        "salesorder_id channel_name status_mp internal_status",
        orders=[
            "source channel_status",
            (1, "ok"),
            (1, "OK"),
            (1, None),
            (None, "ok"),
            (2, "ok"),
        ],
        master=[
            "kind source channel_status name internal_status",
            ("channel", 1, None, "First", None),
            ("channel", 1, None, "Second", None),
            ("channel", None, None, "No source", None),
            ("channel_status", 1, "ok", "Fine", None),
            ("channel_status", 1, "ok", "Later", "PAID"),
            ("channel_status", 1, None, "No status", "PAID"),
            ("channel_status", 2, "ok", None, "CANCELED"),
        ],
    ) == [
        (1, "First", "Fine", None),
        (2, "First", None, None),
        (3, "First", None, None),
        (4, None, None, None),
        (5, None, None, "CANCELED"),
    ]


def test_bundle_components(report):
    columns = "bom_composition_id item_code item_code_bundle variant_bundle qty"
    assert report("bundle_components", columns, items=ITEMS, bills=BOM_ROWS) == [
        (1, "SET", "MUG", "Red-42", 2),
        (2, "SET", "MUG", "Red-42", None),
        (3, "SET", "BOX", " ", 0.5),
    ]


def test_bundle_expand(report):
    assert report(
        "bundle_expand",
        "salesorder_detail_id bom_composition_id is_bundle qty_bundle sum_qty",
        items=ITEMS,
        bills=BOM_ROWS,
        lines=[
            "salesorder_id item_id qty_in_base",
            (7, 1, -3),
            (7, 2, 5),
            (7, 4, 1),
            (7, 99, 1),
        ],
    ) == [
        (1, 1, 1, -6, -6),
        (1, 2, 1, None, None),
        (1, 3, 1, -1.5, -1.5),
        (2, None, 0, None, 5),
        (3, None, 1, None, None),
    ]


def test_bundle_availability(report):
    assert report(
        "bundle_availability",
        "location_id item_id available_qty limiting_item_id short_count",
        items=ITEMS,
        bills=[*BOM_ROWS, (4, 2, 1), (4, 2, -1)],
        master=["kind", *[("location",)] * 4],
        ledger=[
            "location_id item_id qty",
            *[(1, 2, 7), (1, 2, None), (1, 4, "1.5")],
            *[(2, 2, 8), (2, 4, "1.9999")],
            *[(3, 2, 2), (3, 4, -5), (None, 4, 9)],
        ],
    ) == [(1, 1, 3, 2, 0), (2, 1, 3, 4, 0), (3, 1, 0, 4, 1), (4, 1, 0, 2, 2)]


def test_cogs_by_transaction(report):
    assert report(
        "cogs_by_transaction",
        "trx_no cogs",
        ledger=[
            "trx_no invoice_detail_id amount",
            *[
                ("A", 1, "-1.0001"),
                ("A", 1, "-1.0001"),
                ("A", 1, "0.5"),
                ("A", None, -9),
            ],
            *[("a", 1, None), (None, 1, -4), ("receipt", None, 3)],
        ],
    ) == [(None, 4), ("A", 1.5002), ("a", None)]


def test_document_gross_profit(report):
    amount_columns = "sub_total total_disc add_disc add_fee"
    assert report(
        "document_gross_profit",
        "doc_type doc_id cogs gross_profit",
        orders=[
            f"salesorder_no {amount_columns}",
            ("A", 10, 1, 2, 4),
            ("A", 10, None, 0, 0),
            (None, 10, 0, 0, 0),
        ],
        invoices=[f"invoice_no {amount_columns}", ("R", 10, 0, None, None)],
        ledger=[
            "trx_no invoice_detail_id amount",
            *[("A", 1, "-3.335"), ("R", 1, "0.005"), (None, 1, -1)],
        ],
    ) == [
        ("invoice", 1, -0.01, 10.005),
        ("order", 1, 3.34, 7.665),
        ("order", 2, 3.34, None),
        ("order", 3, None, None),
    ]


def test_average_cost_by_line(report):
    assert report(
        "average_cost_by_line",
        "doc_type line_id line_cost",
        items=["average_cost", ("0.01",), (None,)],
        lines=[
            "salesorder_id item_id qty_in_base",
            (7, 1, "0.0001"),
            (7, 2, 1),
            (7, None, 1),
        ],
        invoice_lines=["item_id qty_in_base", (1, -3), (1, None)],
    ) == [
        ("invoice", 1, -0.03),
        ("invoice", 2, None),
        ("order", 1, 0.000001),
        ("order", 2, None),
        ("order", 3, None),
    ]


def test_direct_invoice_lines(report):
    assert report(
        "direct_invoice_lines",
        "invoice_detail_id share net_sales",
        invoices=["add_fee service_fee", ("0.02", None), (5, 1)],
        invoice_lines=[
            "invoice_id salesorder_detail_id price",
            *[(1, None, 1), (1, None, 3), (1, 8, 100), (2, None, 0), (99, None, 1)],
        ],
    ) == [(1, 0.25, 1.01), (2, 0.75, 3.02), (4, None, None)]


def test_pick_by_line(report):
    columns = "salesorder_id picklist_id salesorder_detail_id bin_final_code picklist_no pick_date"
    assert report("pick_by_line", columns, **PICKING_TABLES) == [
        (None, 1, 1, "A-10", "P", None),
        (7, 1, 1, "A-9", "p", "2024-03-01"),
        (7, 1, 2, None, None, None),
        (7, 2, 1, None, None, None),
    ]


def test_pick_by_order(report):
    assert report(
        "pick_by_order", "salesorder_id picklist_id picklist_no", **PICKING_TABLES
    ) == [
        (None, 1, "P"),
        (7, 1, "p"),
        (7, 2, None),
    ]
