"""Tests for the warehouse fulfilment and shipping reports."""

import json

LOG_COLUMNS = "salesorder_id action_id created_date"
PAID, PICKED, PACKED, READY, SHIPPED, COMPLETED, CANCELLED = (
    "120 600 800 900 999 912 50".split()
)
NOON = "2024-03-05 12:00"
JUST_AFTER = "2024-03-05 12:00:00.000001"


def test_fulfilment_funnel(report):
    stages = "order paid picked packed shipped completed cancelled".split()
    assert report(
        "fulfilment_funnel",
        " ".join(["source", *(f"{stage}_count" for stage in stages)]),
        orders=["source", (1,), (1,), (1,), (None,)],
        log=[
            LOG_COLUMNS,
            *[
                (1, action, NOON)
                for action in (PAID, PICKED, PACKED, SHIPPED, COMPLETED)
            ],
            *[(2, PAID, JUST_AFTER), (2, PICKED, NOON), (2, PACKED, JUST_AFTER)],
            *[(3, SHIPPED, NOON), (3, CANCELLED, NOON)],
        ],
    ) == [(None, 1, 0, 0, 0, 0, 0, 0), (1, 3, 2, 1, 1, 1, 1, 1)]


def test_ship_deadline_report(report):
    assert report(
        "ship_deadline_report",
        "due_month has_booking on_time_count late_count unshipped_count late_share",
        orders=[
            "due_date booking_no",
            (NOON, None),
            (NOON, ""),
            (NOON, "B"),
            (None, None),
        ],
        log=[
            LOG_COLUMNS,
            (1, SHIPPED, NOON),
            (2, SHIPPED, NOON),
            (2, SHIPPED, JUST_AFTER),
        ],
    ) == [("2024-03-01", "Tidak", 1, 1, 0, 0.5), ("2024-03-01", "Ya", 0, 0, 1, None)]


def test_order_backlog_daily(report):
    daily_rows = report(
        "order_backlog_daily",
        "backlog_day open_count overdue_count",
        master=["kind", ("location",)],
        orders=[
            "location_id due_date",
            *[(1, "2024-01-02 23:00"), (1, None), (1, NOON), (None, None)],
        ],
        log=[
            LOG_COLUMNS,
            *[
                (1, PAID, "2023-12-01"),
                (1, CANCELLED, "2024-01-03 01:00"),
                (1, SHIPPED, NOON),
            ],
            *[(2, PAID, "2024-12-31 23:00"), (3, PAID, NOON), (3, SHIPPED, JUST_AFTER)],
            (4, PAID, NOON),
        ],
    )
    assert len(daily_rows) == 366
    assert [row for row in daily_rows if row[1:] != (0, 0)] == [
        ("2024-01-01", 1, 0),
        ("2024-01-02", 1, 1),
        ("2024-12-31", 1, 0),
    ]


def test_status_transitions(report):
    later = "2024-03-05 12:00:01.5"
    assert report(
        "status_transitions",
        "from_action to_action transition_count order_count mean_seconds",
        log=[
            LOG_COLUMNS,
            *[
                (1, CANCELLED, NOON),
                (1, PAID, NOON),
                (1, PAID, NOON),
                (1, CANCELLED, later),
            ],
            *[
                (2, PAID, NOON),
                (2, CANCELLED, later),
                (2, None, NOON),
                (2, SHIPPED, None),
            ],
        ],
    ) == [(PAID, CANCELLED, 2, 2, 0.75), (CANCELLED, CANCELLED, 1, 1, 1.5)]


def test_courier_manifest(report):
    assert report(
        "courier_manifest",
        "shipper tracking order_count line_count berat unweighed_count",
        master=["kind package_weight", ("item_group", 10)],
        items=["item_group_id package_weight", (1, None), (1, 3), (None, 7)],
        orders=["tracking_number", ("T",), (None,), ("",), ("T",)],
        log=[LOG_COLUMNS, (1, READY, NOON), (2, READY, NOON), (3, READY, NOON)],
        lines=[
            "salesorder_id item_id qty_in_base shipper tracking_no ticket_no",
            (1, 1, 2, "Van", "own", None),
            (2, 2, 1, "VAN", "T", "ticket"),
            (2, 3, 1, None, None, "ticket"),
            (2, 1, 1, "Van", None, None),
            (3, 1, 1, "Van", "T", None),
            (4, 1, 1, "Van", "T", None),
        ],
    ) == [(None, "ticket", 1, 1, 0, 1), ("van", "T", 2, 2, 23, 0)]


def test_cod_collection(report):
    assert report(
        "cod_collection",
        "shipper order_count cod_amount open_amount",
        orders=[
            "payment_method is_cod source grand_total total_amount_mp",
            ("COD", None, 64, 100, 7),
            ("Wallet NON COD", False, None, 20, 900),
            (None, True, 1, None, 900),
            ("NON COD", True, 1, 500, 500),
        ],
        log=[
            LOG_COLUMNS,
            *[(order, SHIPPED, NOON) for order in range(1, 5)],
            (2, COMPLETED, NOON),
        ],
        lines=["salesorder_id shipper", (1, None), (1, "Van"), (1, "Bike"), (2, "VAN")],
    ) == [(None, 1, 0, 0), ("van", 2, 27, 7)]


def test_pick_wave_sheet(report):
    assert report(
        "pick_wave_sheet",
        "picklist_id stop_no bin_final_code item_id qty order_count",
        master=["kind name", ("bin", "A-9"), ("bin", "A-10")],
        items=["item_code is_bundle", ("MUG", False), ("TEA", False), ("SET", True)],
        bills=["bundle_item_id item_id qty", (3, 2, 4), (3, 1, 1)],
        lines=[
            "salesorder_id item_id qty_in_base",
            (7, 3, 2),
            (8, 1, 5),
            (8, 1, None),
            (8, 2, 1),
        ],
        picks=[
            "picklist_id salesorder_detail_id bin_id",
            *[(1, 1, 1), (1, 1, 2), (1, 2, 1), (1, 3, None), (1, 4, 2), (2, 2, 99)],
        ],
    ) == [
        (1, 1, "A-10", 2, 1, 1),
        (1, 2, "A-9", 1, 7, 2),
        (1, 3, "A-9", 2, 8, 1),
        (1, 4, None, 1, 0, 1),
        (2, 1, None, 1, 5, 1),
    ]


def test_label_reprints(report):
    labels_json = json.dumps(
        [{"shipping_service": name} for name in ("Van", "VAN", "van ", None)]
    )
    assert report(
        "label_reprints",
        "salesorder_id request_count first_requested_at service_count after_ship_count",
        log=[LOG_COLUMNS, (1, SHIPPED, NOON)],
        requests=[
            "request_id salesorder_id requested_at label_list",
            *[(1, 1, NOON, labels_json), *[(2, 1, JUST_AFTER, "[{")] * 2],
            *[(1, 2, NOON, None), (2, 2, JUST_AFTER, None), *[(1, 3, NOON, None)] * 2],
        ],
    ) == [(1, 2, NOON, 2, 1), (2, 2, NOON, 0, 0)]
