"""Test batch jobs for idempotency, crash recovery and invalid input handling."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from orderloom import Tables, read_stored
from orderloom.jobs import average_costs, sales_lists
from orderloom.jobs.milestone_table import (
    BackdatedRowsError,
    MilestoneTable,
    order_status_upsert,
)
from orderloom.jobs.order_import import ControlTotalError, load_order_export
from orderloom.jobs.retention import purge_sales_list
from orderloom.plans.defaults import SCOPE
from orderloom.plans.sales.listing import sales_list_rows
from orderloom.skew.groups import HOT_ROWS_SETTING
from orderloom.sources.schemas import SCHEMAS, SchemaError
from orderloom.sources.stored import StoredTable
from tests.comparing import assert_same_rows, run_reference_query, count_scanned_files
from tests.tenants import parse_utc, write_messy_tenant


def test_sales_list_fails_on_invalid_schema_before_writing(spark, messy, tmp_path):
    tables = Tables.open(spark, messy)
    invalid_tables = tables.replace(contact=tables.contact.drop("email"))
    with pytest.raises(SchemaError, match="email is missing"):
        sales_lists.sales_list(spark, invalid_tables, tmp_path)
    assert not any(tmp_path.iterdir())


def test_tenant_rerun_overwrites_only_its_own_partition(
    spark, messy, tmp_path, tmp_path_factory
):
    other_tenant = write_messy_tenant(tmp_path_factory.mktemp("other"), seed=2)
    sales_lists.sales_list_for_tenants(spark, {"a": messy, "b": messy}, tmp_path)
    tenant_a_files = StoredTable(spark, tmp_path).read("a").inputFiles()

    sales_df = sales_lists.sales_list_for_tenants(spark, {"b": other_tenant}, tmp_path)
    assert StoredTable(spark, tmp_path).read("a").inputFiles() == tenant_a_files
    assert count_scanned_files(sales_df.where("tenant = 'a'")) == len(tenant_a_files)
    for name, folder in {"a": messy, "b": other_tenant}.items():
        tenant_df = sales_df.where(F.col("tenant") == name).drop("tenant")
        assert_same_rows(tenant_df, run_reference_query("sales_list", folder))


def test_backfill_resumes_after_interrupted_write(
    spark, messy, tmp_path, stop_before_commit
):
    with stop_before_commit(2):
        sales_lists.sales_list_backfill(spark, messy, tmp_path, months_per_pass=2)
    partial_table = StoredTable(spark, tmp_path)
    assert partial_table.part_names == ["2024-01-01", "2024-02-01"]
    assert len(partial_table.obsolete_folders()) == 1

    for _ in range(2):
        totals_df = sales_lists.sales_list_backfill(spark, messy, tmp_path)
        assert_same_rows(totals_df, run_reference_query("sales_list_backfill", messy))
    stored_df = read_stored(spark, tmp_path)
    assert_same_rows(
        stored_df.drop("sale_month"), run_reference_query("sales_list", messy)
    )
    october_files = [
        path for path in stored_df.inputFiles() if "/sale_month=2024-10-01/" in path
    ]
    assert (
        0
        < count_scanned_files(stored_df.where("sale_month = '2024-10-01'"))
        == len(october_files)
    )
    assert set(partial_table.read().inputFiles()) < set(stored_df.inputFiles())

    with pytest.raises(ValueError, match="was started for"):
        sales_lists.sales_list_backfill(
            spark, messy, tmp_path, replace(SCOPE, as_of=date.min)
        )


def test_refresh_replaces_only_affected_documents(
    spark, messy, tmp_path, stop_before_commit
):
    tables = Tables.open(spark, messy)
    statuses_df = tables.salesorder_status
    movements_df = tables.item_movement
    is_new_status = F.col("logged_at") >= parse_utc("2025-01-04")
    is_new_movement = F.expr("item_movement_id > 380")
    incremental_dfs = (
        statuses_df.where(is_new_status),
        movements_df.where(is_new_movement),
    )
    initial_tables = tables.replace(
        salesorder_status=statuses_df.where(~is_new_status),
        item_movement=movements_df.where(~is_new_movement),
    )

    sales_lists.IncrementalSalesList(spark, tmp_path).create(initial_tables)
    with stop_before_commit(1):
        sales_lists.IncrementalSalesList(spark, tmp_path).merge(
            "late", tables, *incremental_dfs
        )
    for _ in range(2):
        sales_lists.IncrementalSalesList(spark, tmp_path).merge(
            "late", tables, *incremental_dfs
        )

    stored_df = read_stored(spark, tmp_path)
    assert_same_rows(
        stored_df.drop("refreshed"), run_reference_query("sales_list", messy)
    )
    order_no_by_id = dict(
        tables.salesorder_header.select("salesorder_id", "salesorder_no").collect()
    )
    affected_docs = {
        order_no_by_id[row[0]]
        for row in incremental_dfs[0].collect()
        if row[0] in order_no_by_id
    }
    affected_docs |= {
        row.trx_no for row in incremental_dfs[1].collect() if row.invoice_detail_id
    } - {None}
    refresh_flags = stored_df.select("doc_no", "refreshed").distinct().collect()
    assert all(
        refreshed == (doc_no in affected_docs) for doc_no, refreshed in refresh_flags
    )
    assert {refreshed for _, refreshed in refresh_flags} == {True, False}


def write_small_tenant(tenant, orders):
    """Write paid single-line orders priced at 100, with header overrides taken from ``orders``."""
    base_header = {"is_paid": True, "transaction_date": "2024-06-01", "location_id": 1}
    base_line = {
        "item_id": 1,
        "price": 100,
        "qty_in_base": 1,
        "disc_amount": 0,
        "tax_amount": 0,
    }
    ids = range(len(orders))
    return tenant(
        master_data=[{"master_id": 1, "kind": "location"}],
        item=[{"item_id": 1}],
        salesorder_header=[base_header | {"salesorder_id": n} | orders[n] for n in ids],
        salesorder_detail=[
            base_line | {"salesorder_detail_id": n, "salesorder_id": n} for n in ids
        ],
        salesorder_status=[
            {"salesorder_id": n, "logged_at": "2024-06-02"} for n in ids
        ],
    )


def test_refresh_deletes_cancelled_and_unpaid_orders(spark, tenant, tmp_path):
    orders = [
        {"salesorder_no": order_no} for order_no in ("SO-1", None, "SO-3", "SO-4")
    ]
    sales_table = sales_lists.IncrementalSalesList(spark, tmp_path)
    sales_table.create(write_small_tenant(tenant, orders))
    orders[0] |= {"is_canceled": True}
    orders[1] |= {"is_paid": False}
    updated_tables = Tables.open(spark, write_small_tenant(tenant, orders))
    new_statuses_df = updated_tables.salesorder_status.where("salesorder_id < 3")
    for batch_id in ("late", "late", "the same rows again"):
        sales_table.merge(
            batch_id, updated_tables, new_statuses_df, updated_tables.item_movement
        )
    refresh_flags = sales_table.read().select("doc_no", "refreshed").collect()
    assert sorted(refresh_flags) == [("SO-3", True), ("SO-4", False)]
    sales_table.compact()
    assert_same_rows(
        sales_table.read().drop("refreshed"), sales_list_rows(spark, updated_tables)
    )


@pytest.mark.parametrize(
    "store", [sales_lists.sales_list, sales_lists.sales_list_backfill]
)
def test_purge_removes_expired_orders_idempotently(
    spark, tenant, tmp_path, stop_before_commit, store
):
    orders = [
        ("shared", 64, "2024-08-01"),
        ("shared", None, "2024-09-01"),
        ("too old", 64, "2024-10-01 23:59:59.999999"),
        ("just in time", 64, "2024-10-02"),
        ("other channel", 1, "2024-01-01"),
    ]
    fields = ("salesorder_no", "source", "transaction_date")
    folder = write_small_tenant(
        tenant, [dict(zip(fields, order), add_fee=10) for order in orders]
    )
    store(spark, folder, tmp_path, replace(SCOPE, as_of=date(2024, 9, 30)))
    files_before = read_stored(spark, tmp_path).inputFiles()
    with stop_before_commit(1):
        purge_sales_list(spark, tmp_path, folder, SCOPE.as_of)
    for _ in range(2):
        monthly_stats = sorted(
            purge_sales_list(spark, tmp_path, folder, SCOPE.as_of).collect()
        )
        assert [(month.month, *metrics) for month, *metrics in monthly_stats] == [
            (1, 0, 1, 110),
            (8, 1, 0, None),
            (9, 0, 1, 110),
            (10, 1, 1, 110),
        ]

    files_after = read_stored(spark, tmp_path).inputFiles()
    assert_same_rows(
        spark.read.parquet(*files_after), run_reference_query("sales_list", folder)
    )
    assert {path for path in files_before if "sale_month=2024-01" in path} == set(
        files_before
    ) & set(files_after)
    with pytest.raises(ValueError, match="already as of"):
        purge_sales_list(spark, tmp_path, folder, date(2024, 11, 1))


def test_average_cost_applies_receipts_in_date_order(spark, tenant):
    movements = [
        (1, -1, -9),
        (4, -5, None),
        (2, 11, 110),
        (3, 10, 200),
        (5, -15, -200),
        (6, 4, 10),
    ]
    ledger = [
        {"item_id": 1, "created_date": f"2024-01-0{day}", "qty": qty, "amount": amount}
        for day, qty, amount in movements
    ] + [{"item_id": 2, "qty": 3, "amount": 30, "invoice_detail_id": 1}, {"item_id": 3}]
    folder = tenant(
        item_movement=[row | {"item_movement_id": n} for n, row in enumerate(ledger)],
        item_qty_cogs=[{"item_id": 1, "average_cost": 7}],
    )
    assert sorted(average_costs.average_cost_rebuild(spark, folder).collect()) == [
        (1, 4, 2.5, 7, 20 * 15.0, 200),
        (2, 3, None, None, 0, 0),
    ]


def test_average_cost_matches_reference_with_small_blocks(
    spark, messy, settings, monkeypatch
):
    monkeypatch.setattr(average_costs, "RUNS_PER_BLOCK", 3)
    with settings({HOT_ROWS_SETTING: 3}):
        costs_df = average_costs.average_cost_rebuild(spark, messy)
    assert_same_rows(costs_df, run_reference_query("average_cost_rebuild", messy))


def test_upsert_merges_new_rows_in_loaded_month_and_rejects_backdated_rows(
    spark, tenant, tmp_path
):
    def upsert(*events):
        status_rows = [
            {
                "salesorder_id": 1,
                "action_id": action,
                "created_date": day,
                "logged_at": day,
            }
            for action, day in events
        ]
        milestones_df = order_status_upsert(
            spark, tenant(salesorder_status=status_rows), tmp_path
        )
        return milestones_df.select(F.isnotnull("ship_date"), "log_rows").collect()

    paid = ("120", "2024-06-02")
    shipped = ("999", "2024-06-03")
    assert upsert(paid) == [(False, 1)]
    assert upsert(paid, shipped) == upsert(paid, shipped) == [(True, 2)]
    with pytest.raises(BackdatedRowsError, match="2024-06-01"):
        upsert(paid, shipped, ("300", "2024-06-01"))


def test_milestone_upsert_is_resumable_and_idempotent(
    spark, messy, tmp_path, stop_before_commit
):
    initial_result = order_status_upsert(
        spark, messy, tmp_path, today=date(2024, 10, 5)
    ).toArrow()
    assert max(initial_result["last_logged_at"].to_pylist()) < parse_utc("2024-10-01")
    with stop_before_commit(2):
        order_status_upsert(spark, messy, tmp_path)
    order_status_upsert(spark, messy, tmp_path)
    table = MilestoneTable(spark, tmp_path)
    table.upsert("2024-10-01", Tables.open(spark, messy).salesorder_status)
    rerun_df = order_status_upsert(spark, messy, tmp_path)
    assert_same_rows(rerun_df, run_reference_query("order_status_upsert", messy))


@pytest.fixture
def export(tmp_path_factory):
    """Write a synthetic CSV export that covers every reject reason."""
    columns = SCHEMAS["salesorder_header"].names
    record_prefixes = [
        "1,SO-1,2024-01-01 07:00:00+07",
        "2,SO-1,2024-01-02 00:00:00.5+00",
        '3,"",2024-01-02 00:00:00+00',
        "4,SO-4,",
        "5,SO-4,2024-01-02 00:00:00+00",
        "6,SO-6,not a date",
    ]
    records = [prefix + "," * (len(columns) - 3) for prefix in record_prefixes] + [
        "7,cut off"
    ]
    folder = tmp_path_factory.mktemp("export")
    (folder / "orders.csv").write_text("\n".join([",".join(columns), *records, ""]))
    return str(folder)


def test_import_quarantines_rows_with_first_matching_reject_reason(
    spark, export, tmp_path
):
    load_order_export(spark, export, 7, tmp_path)
    (accepted,) = read_stored(spark, tmp_path / "accepted").toArrow().to_pylist()
    assert (accepted["salesorder_id"], accepted["transaction_date"]) == (
        1,
        parse_utc("2024-01-01"),
    )
    rejected = {
        row[0]: row for row in read_stored(spark, tmp_path / "quarantine").collect()
    }
    assert {order_id: row.reject_reason for order_id, row in rejected.items()} == {
        2: "repeated_number",
        3: "no_number",
        4: "no_date",
        5: "repeated_number",
        6: "malformed",
        7: "malformed",
    }
    assert rejected[7].raw_record == "7,cut off"


def test_import_writes_nothing_on_control_total_mismatch(spark, export, tmp_path):
    with pytest.raises(
        ControlTotalError, match="8 orders were exported, but 7 were read"
    ):
        load_order_export(spark, export, 8, tmp_path)
    assert not any(tmp_path.iterdir())
