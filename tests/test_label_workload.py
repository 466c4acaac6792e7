"""Labels that are huge for their input are spread over tasks, with the same rows."""

import json
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderloom import Tables
from orderloom.jobs.label_printing import (
    print_call_labels,
    shipping_label,
    shipping_label_bundle,
)
from orderloom.plans.labels.bundled import bundle_labels
from orderloom.plans.labels.standard import standard_labels
from orderloom.plans.labels.workload import Workload
from orderloom.skew.joins import BROADCAST_LIMIT_SETTING
from tests.comparing import DEFINITIONS, explain_plan, run_sql

LINES, MANY = 600, 500


def make_large_order(records=1, requests=1, picklists=0, components=0) -> dict:
    """An order of 600 lines, made up for the test."""
    sent = json.dumps(
        [{"masked_customer_name": f"n{number}"} for number in range(records)]
    )
    return {
        "master_data": [{"master_id": 1, "kind": "item_group"}],
        "item": [
            {"item_id": 1, "item_code": "SET", "item_group_id": 1, "is_bundle": True}
        ],
        "bom_composition": [
            {"bom_composition_id": n, "bom_id": 1, "bundle_item_id": 1, "item_id": 1}
            for n in range(components)
        ],
        "salesorder_header": [{"salesorder_id": 1, "salesorder_no": "SO-1"}],
        "salesorder_detail": [
            {
                "salesorder_detail_id": n,
                "salesorder_id": 1,
                "item_id": 1,
                "ticket_no": f"t{n}",
            }
            | {"qty_in_base": n}
            for n in range(LINES)
        ],
        "picklist_detail": [
            {"picklist_detail_id": n, "picklist_id": n, "picklist_no": f"p{n}"}
            | {"salesorder_id": 1, "salesorder_detail_id": 0}
            for n in range(picklists)
        ],
        "label_request": [
            {
                "request_id": n,
                "salesorder_id": 1,
                "requested_at": "2024-06-01",
                "label_list": sent,
            }
            for n in range(requests)
        ],
    }


@pytest.fixture
def frames(monkeypatch):
    """The joined rows that go into ``labels``, and the numbered ones that go into ``sort``."""
    seen = {}

    def watch(step):
        def watched(workload, rows, *further):
            seen[step.__name__] = rows
            return step(workload, rows, *further)

        monkeypatch.setattr(Workload, step.__name__, watched)

    watch(Workload.labels)
    watch(Workload.sort)
    return seen


def max_rows_per_task(rows, *needed) -> int:
    tasks = rows.select(F.spark_partition_id(), *needed).toArrow().column(0)
    return max(Counter(tasks.to_pylist()).values())


@pytest.mark.parametrize(
    ("job", "factor"),
    [
        (shipping_label, "records"),
        (shipping_label, "requests"),
        (shipping_label_bundle, "picklists"),
        (shipping_label_bundle, "components"),
    ],
)
def test_no_task_gets_half_of_a_flood_of_rows(spark, tenant, frames, job, factor):
    folder = tenant(**make_large_order(**{factor: MANY}))
    labels = job(spark, folder)
    assert max_rows_per_task(frames["labels"]) < LINES * MANY / 2
    assert max_rows_per_task(frames["sort"], "row_number") < LINES * MANY / 2

    labels.write.parquet(str(folder / "printed.parquet"))
    columns = ", ".join(labels.columns)
    differences = f"""
        SELECT (SELECT count(*) FROM printed) AS printed, count(*) AS missing FROM (
            SELECT {columns} FROM ({DEFINITIONS.statement(job.__name__)})
            EXCEPT ALL SELECT {columns} FROM printed
        )
    """
    assert run_sql(differences, folder).to_pylist() == [
        {"printed": LINES * MANY, "missing": 0}
    ]


@pytest.mark.parametrize("layout", [standard_labels, bundle_labels])
def test_one_call_shuffles_no_large_table_whole(spark, data_dir, settings, layout):
    tables = Tables.open(spark, data_dir / "sf0.1")
    call = tables.print_call.where("size(order_ids) = 1 AND label_list IS NULL").limit(
        1
    )
    at_scale = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.maxMetadataStringLength": 1000,
        BROADCAST_LIMIT_SETTING: 100_000,
    }
    with settings(at_scale):
        plan = explain_plan(print_call_labels(spark, tables, call, layout=layout))
    large = "salesorder_header|salesorder_detail|picklist_detail|contact|item"
    for above in re.split(rf"/(?:{large})\.parquet", plan)[:-1]:
        assert (
            re.findall("Exchange|LeftSemi, BuildRight", above)[-1] != "Exchange"
        ), above[-900:]
