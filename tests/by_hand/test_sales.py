"""Tests for the sales, profit, customer and stock reports."""

LAST_INSTANT = "2024-01-31 23:59:59.999999"


def test_daily_channel_sales(report):
    assert report(
        "daily_channel_sales",
        "sale_day channel_name order_count booked_count line_count qty net_sales unpriced_count",
        master=["kind source name", ("channel", 1, "Shop")],
        orders=[
            "transaction_date source booking_no add_fee is_paid",
            ("2024-01-31", 1, " ", 3, True),
            (LAST_INSTANT, 1, "", 0, True),
            ("2024-02-01", 1, None, 0, True),
            (None, None, "B", 0, True),
            ("2024-01-31", 1, "B", 0, None),
        ],
        lines=[
            "salesorder_id price qty_in_base",
            *[(1, 10, 2), (1, None, 1), (4, 1, None), (5, 9, 9)],
        ],
    ) == [
        (None, None, 1, 1, 1, 0, 0, 1),
        ("2024-01-31", "Shop", 2, 1, 2, 3, 23, 1),
        ("2024-02-01", "Shop", 1, 0, 0, 0, 0, 0),
    ]


def test_profit_rollup(report):
    assert report(
        "profit_rollup",
        "group_level sale_month source store_id order_count no_profit_count cogs gross_profit",
        orders=[
            "salesorder_no transaction_date source store_id sub_total total_disc",
            ("A", LAST_INSTANT, 1, 5, 10, 0),
            ("B", "2024-01-01", 1, None, 20, 0),
            ("A", None, None, None, 30, 0),
        ],
        ledger=["trx_no invoice_detail_id amount", ("A", 1, -4)],
    ) == [
        (0, None, None, None, 3, 1, 8, 32),
        (1, None, None, None, 1, 0, 4, 26),
        (1, "2024-01-01", None, None, 2, 1, 4, 6),
        (2, None, None, None, 1, 0, 4, 26),
        (2, "2024-01-01", 1, None, 2, 1, 4, 6),
        (3, None, None, None, 1, 0, 4, 26),
        (3, "2024-01-01", 1, None, 1, 1, None, None),
        (3, "2024-01-01", 1, 5, 1, 0, 4, 6),
    ]


def test_top_items_by_store(report):
    tied_lines = [(1, item_id, 5) for item_id in range(1, 13)]
    assert report(
        "top_items_by_store",
        "sales_rank item_id net_sales order_count",
        items=["item_code", *[("X",)] * 12],
        orders=[
            "store_id transaction_date",
            (5, "2024-01-01"),
            (5, LAST_INSTANT),
            (5, None),
        ],
        lines=[
            "salesorder_id item_id price",
            *tied_lines,
            (2, 12, 1),
            (2, 99, 50),
            (3, 11, 50),
        ],
    ) == [(1, 12, 6, 2), *[(item_id + 1, item_id, 5, 1) for item_id in range(1, 10)]]


def test_item_margin_abc(report):
    assert report(
        "item_margin_abc",
        "revenue_rank item_id revenue margin abc_class",
        items=["average_cost", (30,), (None,), (1,), (1,), (1,), (1,)],
        orders=["is_paid", (True,)],
        lines=[
            "salesorder_id item_id price disc_amount",
            *[(1, 1, 90, 10), (1, 2, 15, None), (1, 4, 2.5, 0), (1, 3, 2.5, 0)],
            *[(1, 5, -7, 0), (1, 6, None, 0)],
        ],
    ) == [
        (1, 1, 80, 50, "A"),
        (2, 2, 15, None, "B"),
        (3, 3, 2.5, 1.5, "C"),
        (4, 4, 2.5, 1.5, "C"),
        (5, 5, -7, -8, "C"),
    ]


def test_component_demand(report):
    assert report(
        "component_demand",
        "sale_day location_id item_id direct_qty bundle_qty order_count",
        items=["item_code is_bundle", ("SET", True), ("MUG", False), ("EMPTY", True)],
        bills=["bundle_item_id item_id qty", (1, 2, 3), (1, 2, None)],
        orders=[
            "transaction_date location_id",
            ("2024-01-31", 9),
            (LAST_INSTANT, 9),
            (None, None),
        ],
        lines=[
            "salesorder_id item_id qty_in_base",
            *[(1, 1, 2), (1, 2, 5), (2, 2, -1), (2, 3, 1), (3, 2, None)],
        ],
    ) == [
        (None, None, 2, 0, 0, 1),
        ("2024-01-31", 9, 2, 4, 6, 2),
        ("2024-01-31", 9, 3, 1, 0, 1),
    ]


def test_bundle_revenue_by_component(report):
    assert report(
        "bundle_revenue_by_component",
        "item_id item_id_bundle share revenue",
        items=[
            "item_code is_bundle average_cost",
            *[
                ("SET", True, 9),
                ("GIFT", True, 9),
                ("MUG", False, 2),
                ("CARD", False, None),
            ],
        ],
        bills=[
            "bundle_item_id item_id qty",
            *[(1, 3, 1), (1, 4, 1), (2, 3, -1), (2, 4, 1), (2, 4, 1), (2, 4, 1)],
        ],
        orders=["is_paid", (True,)],
        lines=[
            "salesorder_id item_id price disc_amount",
            (1, 1, 50, 10),
            (1, 2, 8, None),
        ],
    ) == [(1, 3, 1, 40), (1, 4, 0, 0), (2, 3, 0.25, 2), (2, 4, 0.75, 6)]


def test_customer_value(report):
    assert report(
        "customer_value",
        "contact_id order_count first_date channel_count net_sales gross_profit top_store_id",
        contacts=["contact_name", ("A",), ("B",), ("Never bought",)],
        orders=[
            "contact_id salesorder_no transaction_date source store_id sub_total total_disc",
            (1, "A", "2024-03-01", 1, 8, 10, 0),
            (1, "B", "2024-02-01", 1, 7, 10, 0),
            *[(1, None, None, None, None, 10, 0)] * 2,
            (2, None, None, None, None, 10, 0),
            (99, "A", "2024-03-01", 1, 8, 10, 0),
        ],
        lines=["salesorder_id price", (1, 4), (1, 6), (2, None)],
        ledger=["trx_no invoice_detail_id amount", ("A", 1, -3)],
    ) == [(1, 4, "2024-02-01", 1, 10, 7, 7), (2, 1, None, 0, None, None, None)]


def test_customer_cohorts(report):
    assert report(
        "customer_cohorts",
        "cohort_month months_since order_count buyer_count retention",
        orders=[
            "contact_id transaction_date is_paid",
            *[
                (1, LAST_INSTANT, True),
                (1, "2024-02-01", True),
                (1, "2024-02-29", True),
            ],
            *[
                (2, "2023-05-01", False),
                (2, "2024-01-01", True),
                (2, "2025-01-01", True),
            ],
            *[(None, "2024-01-01", True), (3, None, True)],
        ],
    ) == [
        ("2024-01-01", 0, 2, 2, 1),
        ("2024-01-01", 1, 2, 1, 0.5),
        ("2024-01-01", 12, 1, 1, 0.5),
    ]


STOCK_CARD = [
    "item_id created_date qty amount",
    (1, "2024-01-02", -3, -30),
    (1, "2024-01-02", 4, None),
    (1, "2024-01-01", 1, 10),
    (1, None, None, 5),
    (1, "2024-01-03", -3, -1),
    (2, "2024-01-01", 1, 1),
    (2, "2024-01-01", -1, -1),
    (None, "2024-01-01", -1, -1),
]


def test_stock_running_balance(report):
    columns = "item_movement_id balance_qty balance_amount"
    assert report("stock_running_balance", columns, ledger=STOCK_CARD) == [
        *[(1, -2, -15), (2, 2, -15), (3, 1, 15), (4, 0, 5), (5, -1, -16)],
        *[(6, 1, 1), (7, 0, 0)],
    ]


def test_stock_shortfalls(report):
    columns = "item_id shortfall_count first_short_date lowest_qty closing_qty"
    assert report("stock_shortfalls", columns, ledger=STOCK_CARD) == [
        (1, 2, "2024-01-02", -2, -1)
    ]
