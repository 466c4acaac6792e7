"""Tests for both label layouts. The shop, names and malformed label lists are synthetic."""

import json
import random
from collections import Counter
from functools import partial
from itertools import groupby

import pyarrow.parquet as pq
import pytest

from orderloom import read_stored
from orderloom.functions.stores import BrandRule
from orderloom.jobs.label_printing import (
    label_request_rejects,
    print_call_labels,
    shipping_label,
    shipping_label_bundle,
)
from orderloom.plans.labels.blocks import label_records
from orderloom.plans.labels.standard import standard_labels
from orderloom.skew.joins import BROADCAST_LIMIT_SETTING
from orderloom.sources.schemas import SCHEMAS
from tests.comparing import assert_same_rows, run_reference_query
from tests.tenants import arrow_table, write_tenant


def make_request(request_id, order_id, label_list):
    return {
        "request_id": request_id,
        "salesorder_id": order_id,
        "requested_at": "2024-06-01",
        "label_list": label_list,
    }


def values(rows, request_id, *columns):
    return [
        tuple(row[name] for name in columns)
        for row in rows
        if row.request_id == request_id
    ]


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Order 1 has two mug lines and a set. Orders 2-4 have a mug each and share a short number."""
    lines = [
        (1, 1, 1),
        (1, 1, 2),
        (1, 2, 3),
        (1, 4, 1),
        (2, 1, 1),
        (3, 1, 1),
        (4, 1, 1),
    ]
    picks = [(0, 1, 11), (0, 1, 12), (1, 1, 11), (2, 2, None)]
    case_variants = json.dumps(
        [{"masked_customer_name": name} for name in ("a**a", "A**A")]
    )
    tables = {
        "master_data": [
            {"master_id": 1, "kind": "item_group", "package_weight": 10},
            {"master_id": 2, "kind": "store", "name": "Teahouse"},
            {"master_id": 11, "kind": "bin", "name": "A-9"},
            {"master_id": 12, "kind": "bin", "name": "A-10"},
        ],
        "item": [
            {"item_id": 1, "item_code": "MUG", "item_group_id": 1},
            {"item_id": 2, "item_code": "SET", "item_group_id": 1, "is_bundle": True},
            {"item_id": 3, "item_code": "TEA"},
            {"item_id": 4, "item_code": "UNGROUPED"},
        ],
        "bom_composition": [
            {
                "bom_composition_id": n,
                "bom_id": 1,
                "bundle_item_id": 2,
                "item_id": n,
                "qty": n,
            }
            for n in (1, 3)
        ],
        "salesorder_header": [
            {"salesorder_id": 1, "salesorder_no": "SO-1", "store_id": 2}
            | {"extra_info": '{"market_cod_mutual_check": true}'},
            {"salesorder_id": 2, "salesorder_no": "SO-2"},
            {"salesorder_id": 3, "salesorder_no": "MP-2"},
            {
                "salesorder_id": 4,
                "salesorder_no": "2",
                "extra_info": '{"cod_mutual_check": 0}',
            },
        ],
        "salesorder_detail": [
            {
                "salesorder_detail_id": n,
                "salesorder_id": order,
                "item_id": item,
                "qty_in_base": qty,
            }
            for n, (order, item, qty) in enumerate(lines)
        ],
        "picklist_detail": [
            {"picklist_detail_id": n, "salesorder_id": 1, "salesorder_detail_id": line}
            | {"picklist_id": picklist, "picklist_no": f"P{picklist}", "bin_id": bin_id}
            for n, (line, picklist, bin_id) in enumerate(picks)
        ],
        "label_request": [
            *[make_request(1, 1, None)] * 2,
            *[make_request(2, order, "[]") for order in (2, 3, 4)],
            make_request(3, 2, case_variants),
            make_request(4, 1, "[{}"),
            make_request(4, 2, "{}"),
            make_request(4, 99, "[]"),
        ],
    }
    return write_tenant(tmp_path_factory.mktemp("shop"), tables)


@pytest.fixture(scope="module")
def quarantine(tmp_path_factory):
    return str(tmp_path_factory.mktemp("quarantine"))


@pytest.fixture(scope="module")
def standard(spark, shop, quarantine):
    return shipping_label(spark, shop, quarantine=quarantine).collect()


def test_standard_layout_sums_an_item_across_lines(standard):
    columns = (
        "row_number",
        "item_code",
        "qty_in_base",
        "berat",
        "picklist_no",
        "bin_final_code",
    )
    assert values(standard, 1, *columns) == [
        (1, "MUG", 3, 30, "P1", "A-9"),
        (2, "SET", 3, 30, "P2", None),
    ]


def test_orders_with_same_short_number_merge_unless_an_unprinted_field_differs(
    standard,
):
    cols = (
        "order_no",
        "row_number",
        "qty_in_base",
        "is_cod_check",
        "store_id",
        "store_logo",
    )
    assert values(standard, 2, *cols) == [
        ("2", 1, 2, "No", None, ""),
        ("2", 2, 1, "No", None, ""),
    ]


def test_records_that_differ_only_in_case_are_merged_and_summed(standard):
    assert values(standard, 3, "customer_name", "qty_in_base") == [("A**A", 2)]


def test_invalid_requests_are_quarantined_and_not_printed(spark, standard, quarantine):
    assert values(standard, 4) == []
    assert sorted(map(tuple, read_stored(spark, quarantine).collect())) == [
        (4, 1, "bad_json", "[{}"),
        (4, 2, "bad_shape", "{}"),
        (4, 99, "unknown_order", "[]"),
    ]


def test_bundle_layout_repeats_per_picklist_and_component(spark, shop):
    rows = shipping_label_bundle(
        spark, shop, brands=BrandRule({"tea": "leaf"})
    ).collect()
    columns = (
        "row_number",
        "item_code",
        "picklist_no",
        "qty_in_base",
        "qty_in_base_master",
    )
    assert values(rows, 1, *columns, "item_code_bundle", "sum_qty") == [
        (1, "MUG", "P1", 1, 1, None, 1),
        (2, "MUG", "P1", 2, None, None, 2),
        (3, "MUG", "P2", 1, None, None, 1),
        (4, "MUG", "P2", 2, None, None, 2),
        (5, "SET", "P1", 3, 3, "MUG", 3),
        (5, "SET", "P1", 3, None, "TEA", 9),
        (6, "SET", "P2", 3, None, "MUG", 3),
        (6, "SET", "P2", 3, None, "TEA", 9),
    ]
    assert {(row.store_id, row.logo_store) for row in rows} == {
        (2, "leaf"),
        (None, "other"),
    }


def run_print_calls(spark, shop, calls, quarantine=None):
    call_rows = [
        dict(zip(("call_id", "order_ids", "label_list"), call)) for call in calls
    ]
    calls_df = spark.createDataFrame(arrow_table("print_call", call_rows))
    layout = partial(standard_labels, key_prefix="market_")
    labels = print_call_labels(spark, shop, calls_df, quarantine, layout)
    return labels.withColumnRenamed("call_id", "request_id").collect()


def test_print_call_matches_records_by_order_id(spark, shop):
    records = [
        {"salesorder_id": "2", "shipping_service": "SameDay"},
        {"salesorder_id": 3, "shipping_service": "Not asked for"},
    ]
    rows = run_print_calls(spark, shop, [(8, [1, 2, 2, None, 99], json.dumps(records))])
    assert values(
        rows, 8, "order_no", "shipping_service", "is_instant", "is_cod_check"
    ) == [
        ("1", None, 0, "Yes"),
        ("1", None, 0, "Yes"),
        ("2", "SameDay", 1, "No"),
    ]


def test_malformed_call_is_fully_quarantined_without_blocking_others(
    spark, shop, tmp_path
):
    truncated = '[{"salesorder_id": 1}'
    duplicated = json.dumps([{"salesorder_id": 2}] * 2)
    calls = [
        (1, [1, 2], truncated),
        (2, [2], None),
        (3, None, duplicated),
        (4, [2], duplicated),
    ]
    rows = run_print_calls(spark, shop, calls * 2, tmp_path)
    assert sorted((row.request_id, row.qty_in_base) for row in rows) == [(2, 1), (4, 2)]
    assert read_stored(spark, tmp_path).collect() == [(1, "bad_json", truncated)]


def test_record_ids_must_be_64_bit_integers(spark, tenant):
    ids = [3_000_000_001, "0042", -7, " 1", "1\n", 1.5, 2**63, True, None]
    payload = json.dumps([{"salesorder_id": value} for value in ids])
    records = label_records(
        spark, tenant(label_request=[make_request(1, 1, payload)])
    ).collect()
    parsed = [
        row.record_order_id for row in sorted(records, key=lambda row: row.record_no)
    ]
    assert parsed == [3_000_000_001, 42, -7, *[None] * 6]


def expected_rejection_reason(label_list):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(label_list, parse_constant=reject_constant)
    except ValueError:
        return "bad_json"
    is_valid = isinstance(value, list) and all(
        isinstance(record, dict) for record in value
    )
    return None if is_valid else "bad_shape"


def test_label_list_validation_matches_strict_json_parser(spark, tenant):
    # Well-formed JSON inputs, randomly mutated to fuzz the validation.
    seed_inputs = [
        '[{"salesorder_id": 1, "city_code": "a\\u00e9", "x": {"y": [1.5e3, null, true]}}, {}]',
        '[{"city_code": 10}, "retry", [], null]',
        '{"city_code": ""}',
        "[ ]",
    ]
    rng = random.Random(3)
    injections = [
        '],"x":[',
        '],"closed":true}',
        '],"body":[',
        "]}}",
        '],"x":[]}}',
        "],[",
    ]
    payloads = [
        '[{"city_code":"X"}]],"x":[1',
        '[{"city_code":"Z"}]],"closed":true} garbage',
        '[1]],"body":[[{"city_code":"Y"}]',
        '[{}]]},"x":{"y":[[]',
        *(f"[{{}}]{token}{suffix}" for token in injections for suffix in ("", "[]")),
    ]
    for _ in range(6000):
        text = rng.choice(seed_inputs)
        for _ in range(rng.randint(1, 2)):
            offset = rng.randint(0, len(text))
            token = rng.choice(
                [*"[]{}\",:\\' \n\t\x000-.e/", "", "", "null", "NaN", *injections]
            )
            text = text[:offset] + token + text[offset + rng.choice([0, 1, 1, 99]) :]
        payloads.append(text)
    folder = tenant(
        salesorder_header=[{"salesorder_id": 1}],
        label_request=[make_request(n, 1, text) for n, text in enumerate(payloads)],
    )
    reasons = {
        row.label_list: row.reason
        for row in label_request_rejects(spark, folder).collect()
    }
    assert [
        text
        for text in payloads
        if reasons.get(text) != expected_rejection_reason(text)
    ] == []
    record_counts = Counter(
        row.request_id for row in label_records(spark, folder).collect()
    )
    assert record_counts == Counter(
        {
            n: len(json.loads(text))
            for n, text in enumerate(payloads)
            if text not in reasons
        }
    )


@pytest.mark.parametrize("job", [shipping_label, shipping_label_bundle])
def test_few_requests_to_a_large_tenant(spark, data_dir, tmp_path, settings, job):
    for table in SCHEMAS:
        rows = pq.read_table(data_dir / "sf0.1" / f"{table}.parquet")
        rows = rows[:300] if table == "label_request" else rows
        pq.write_table(rows, tmp_path / f"{table}.parquet")
    with settings({BROADCAST_LIMIT_SETTING: 200_000}):
        labels = job(spark, tmp_path)
        rows = labels.toArrow()
    assert not any("salesorder_header" in path for path in labels.inputFiles())
    assert_same_rows(rows, run_reference_query(job.__name__, tmp_path))

    by_request = [
        list(group) for _, group in groupby(rows.to_pylist(), lambda r: r["request_id"])
    ]
    assert len(by_request) == len(rows["request_id"].unique())
    for labels in by_request:
        sort_keys = [(row["order_no"] or "", row["row_number"]) for row in labels]
        assert sort_keys == sorted(sort_keys)
