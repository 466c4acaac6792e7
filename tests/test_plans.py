"""Tests for the reports' physical query plans, independent of their results."""

import re
from dataclasses import replace
from datetime import date
from functools import partial

import pytest

from orderloom import Tables
from orderloom.jobs.label_printing import shipping_label
from orderloom.plans.defaults import SCOPE
from orderloom.plans.fulfilment.progress import ship_deadline_report
from orderloom.plans.orders.state import booking_flag, reportable_orders
from orderloom.plans.sales.listing import sales_list_invoices, sales_list_rows
from orderloom.plans.sales.summaries import top_items_by_store
from orderloom.skew.joins import BROADCAST_LIMIT_SETTING
from orderloom.sources import scratch
from tests.comparing import explain_plan


@pytest.fixture
def plan(spark, data_dir, settings):
    """Return a function that gets a report's plan with automatic broadcast joins disabled."""

    def get_plan(report, sample="sf0.001"):
        conf = {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 10_000,
        }
        with settings(conf):
            return explain_plan(report(spark, Tables.open(spark, data_dir / sample)))

    return get_plan


@pytest.fixture
def all_plans(plan, monkeypatch):
    """Return a function that lists each materialized step's plan, then the report's final plan."""
    step_plans, write_step = [], scratch._write_step

    def capture_plan_and_write(df):
        step_plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write_step(df)

    def get_plans(*args):
        final_plan = plan(*args)
        return [*step_plans, final_plan]

    monkeypatch.setattr(scratch, "_write_step", capture_plan_and_write)
    return get_plans


def test_unused_columns_are_pruned(plan):
    assert "ReadSchema: struct<salesorder_id:bigint,booking_no:string>" in plan(
        booking_flag
    )


def test_period_payment_and_retention_filters_are_pushed_down(plan):
    (filters,) = re.findall(
        r"PushedFilters: \[([^\]]*is_paid[^\]]*)", plan(reportable_orders)
    )
    assert "EqualTo(is_paid,true)" in filters
    assert "LessThanOrEqual(transaction_date" in filters
    assert (
        "Or(Not(EqualNullSafe(source,64)),GreaterThanOrEqual(transaction_date"
        in filters
    )


def test_lines_and_status_log_are_scanned_once_with_id_range_pushdown(
    all_plans, settings
):
    with settings({BROADCAST_LIMIT_SETTING: 0}):
        text = "\n".join(all_plans(sales_list_rows))
    scans = re.findall(r"FileScan .*_(?:detail|status)\.parquet.*", text)
    assert len(scans) == 3
    assert all(
        re.search(r"GreaterThanOrEqual\((salesorder|invoice)_id", scan)
        for scan in scans
    )


@pytest.mark.parametrize(("limit", "shuffles_by_item"), [(0, 1), (10**7, 0)])
def test_catalogue_is_built_once_and_joined_once(
    all_plans, settings, limit, shuffles_by_item
):
    with settings({BROADCAST_LIMIT_SETTING: limit}):
        plans = all_plans(sales_list_rows)
    assert (
        sum("/item.parquet" in text or "/bom_composition" in text for text in plans)
        == 1
    )
    line_plans = "\n".join(text for text in plans if "/item.parquet" not in text)
    assert line_plans.count("SortMergeJoin [item_id") == shuffles_by_item


def test_one_week_scope_filters_ledger_invoices_and_contacts_before_shuffle(
    all_plans, settings
):
    week = replace(SCOPE, date_from=date(2024, 3, 4), date_to=date(2024, 3, 11))
    with settings({BROADCAST_LIMIT_SETTING: 100_000}):
        *_, totals, final = all_plans(partial(sales_list_rows, scope=week), "sf0.1")
    *segments, _ = re.split(
        r"/(?:item_movement|invoice_header|contact)\.parquet", totals + final
    )
    nearest_ops = [
        re.findall("Exchange|LeftSemi, BuildRight", segment)[-1] for segment in segments
    ]
    assert nearest_ops == ["LeftSemi, BuildRight"] * 3


def test_action_filter_is_pushed_down_to_status_log(plan):
    assert "EqualTo(action_id,999)" in plan(ship_deadline_report)


def test_sales_list_has_no_window_python_or_nested_loop(plan):
    assert not re.search("Window|Python|NestedLoop|Cartesian", plan(sales_list_rows))


def test_invoice_branch_skips_order_scans_and_invoice_counts(plan):
    assert not re.search(
        r"salesorder_\w+\.parquet|ref_no|Generate", plan(sales_list_invoices)
    )


def test_labels_are_merged_numbered_and_ordered_by_one_shuffle_and_sort(plan):
    after_shuffle, _ = plan(shipping_label).split(
        "Exchange hashpartitioning(request_id"
    )
    assert "Exchange" not in after_shuffle
    assert after_shuffle.count("- Sort [") == 1


def test_top_items_limit_is_applied_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit .*, 10, Partial", plan(top_items_by_store))
