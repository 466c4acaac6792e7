"""Streaming results match the batch results regardless of arrival order or restarts."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from orderloom.streaming import labels, sales, statuses
from orderloom.streaming.job import STATE_SETTINGS
from tests.comparing import assert_same_rows, run_reference_query, count_scanned_files
from tests.tenants import arrow_table

# Maps each job class to its reference SQL query and the number of commits per micro-batch.
JOBS = {
    statuses.OrderStatusStream: ("stream_order_status", 1),
    statuses.WarehouseThroughputStream: ("stream_warehouse_throughput", 1),
    statuses.OverdueOrdersStream: ("stream_overdue_orders", 2),
    sales.DailyOrderTotalsStream: ("stream_daily_order_totals", 1),
    sales.OrderProfitStream: ("stream_order_profit", 1),
    sales.OrderInvoiceMatchStream: ("stream_order_invoice_match", 2),
    labels.ShippingLabelStream: ("stream_shipping_labels", 3),
    labels.PrintCallStream: ("print_call_labels", 2),
}


@pytest.fixture(autouse=True)
def few_state_stores(settings):
    with settings({"spark.sql.shuffle.partitions": 2}):
        yield


class StreamInputFolder:
    """A tenant input directory where streaming tables are appended to one file at a time."""

    def __init__(self, folder, streaming_tables, static_dir=None):
        self.folder = folder
        for table in streaming_tables:
            (folder / f"{table}.parquet").mkdir(parents=True)
        for path in static_dir.iterdir() if static_dir else ():
            if path.stem not in streaming_tables:
                (folder / path.name).write_bytes(path.read_bytes())

    def deliver(self, table, rows):
        table_dir = self.folder / f"{table}.parquet"
        pq.write_table(rows, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")


@pytest.mark.parametrize("job_class", JOBS)
def test_matches_batch_result_with_out_of_order_rows_and_restarts(
    spark, messy, tmp_path, stop_before_commit, job_class
):
    query_name, commits_per_batch = JOBS[job_class]
    source = StreamInputFolder(tmp_path / "in", job_class.inputs, messy)

    def write_input_batch(batch_index):
        for table in job_class.inputs:
            rows = pq.read_table(messy / f"{table}.parquet")
            shuffled_indices = random.Random(table).sample(range(len(rows)), len(rows))
            source.deliver(table, rows.take(shuffled_indices[batch_index::3]))

    def create_job():
        return job_class(spark, source.folder, tmp_path / "out")

    class JobWithExtraCommit(job_class):
        def store(self, changes, batch_id):
            super().store(changes, batch_id)
            self.table("one commit too many").apply(batch_id, changes)

    write_input_batch(0)
    with stop_before_commit(commits_per_batch + 1):
        JobWithExtraCommit(spark, source.folder, tmp_path / "out").catch_up()
    write_input_batch(1)
    with stop_before_commit(commits_per_batch):
        create_job().catch_up()
    write_input_batch(2)
    assert_same_rows(create_job().catch_up(), run_reference_query(query_name, messy))
    if job_class is labels.ShippingLabelStream:
        assert_same_rows(
            create_job().quarantined(),
            run_reference_query("label_request_rejects", messy),
        )


def test_overdue_alert_is_raised_after_deadline_and_retracted_by_late_event(
    spark, tmp_path
):
    source = StreamInputFolder(tmp_path / "in", ["salesorder_status"])

    def ingest_and_get_alerts(order_id, action_id, timestamp):
        row = {
            "salesorder_id": order_id,
            "action_id": action_id,
            "created_date": timestamp,
            "logged_at": timestamp,
        }
        source.deliver("salesorder_status", arrow_table("salesorder_status", [row]))
        alerts = statuses.stream_overdue_orders(spark, source.folder, tmp_path / "out")
        return [alert.salesorder_id for alert in alerts.collect()]

    assert ingest_and_get_alerts(1, "120", "2024-03-01 10:00") == []
    assert ingest_and_get_alerts(2, "other", "2024-03-02 10:00") == []
    assert ingest_and_get_alerts(2, "other", "2024-03-02 10:00:00.000001") == [1]
    assert ingest_and_get_alerts(1, "900", "2024-03-02 10:00") == []


def test_state_changelog_is_checkpointed_without_changing_session_config(
    spark, messy, tmp_path
):
    sales.stream_daily_order_totals(spark, messy, tmp_path)
    assert any((tmp_path / "checkpoint" / "state").rglob("*.changelog"))
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_rejects_existing_tables_without_checkpoint(spark, messy, tmp_path):
    (tmp_path / "days").mkdir()
    with pytest.raises(FileExistsError, match="no checkpoint"):
        sales.stream_daily_order_totals(spark, messy, tmp_path)


def test_order_is_unbilled_until_its_invoice_arrives(spark, tmp_path):
    source = StreamInputFolder(tmp_path / "in", sales.OrderInvoiceMatchStream.inputs)

    def ingest_and_get_matches(table, rows):
        source.deliver(table, arrow_table(table, rows))
        return sales.stream_order_invoice_match(
            spark, source.folder, tmp_path / "out"
        ).collect()

    order = {
        "salesorder_id": 1,
        "salesorder_no": "SO-1",
        "transaction_date": "2024-03-01",
    }
    timestamps = [
        "2024-02-29 23:59:59.999999",
        "2024-03-08",
        "2024-03-08 00:00:00.000001",
    ]
    invoices = [
        {"invoice_id": invoice_id, "ref_no": "SO-1", "transaction_date": timestamp}
        for invoice_id, timestamp in enumerate(timestamps)
    ]
    assert ingest_and_get_matches("salesorder_header", [order]) == [(1, None, None)]
    assert ingest_and_get_matches("invoice_header", invoices) == [(1, 1, 168.0)]


def test_late_row_lookup_prunes_history_partitions(spark, tenant, tmp_path):
    orders = [
        {
            "salesorder_id": month,
            "salesorder_no": "SO",
            "transaction_date": f"2024-{month:02}-15",
        }
        for month in range(1, 13)
    ]
    job = sales.OrderInvoiceMatchStream(
        spark, tenant(salesorder_header=orders), tmp_path
    )
    job.catch_up()
    history = job.table("seen").read()
    assert count_scanned_files(history) == 12
    assert (
        count_scanned_files(job.neighbours(history.where("salesorder_id IN (1, 12)")))
        == 2
    )


@pytest.mark.parametrize("good_batches", [0, 1])
def test_stream_fails_on_file_with_missing_column(spark, tmp_path, good_batches):
    source = StreamInputFolder(tmp_path / "in", ["salesorder_status"])
    rows = arrow_table(
        "salesorder_status", [{"salesorder_id": 1, "logged_at": "2024-03-01"}]
    )
    job = statuses.OrderStatusStream(spark, source.folder, tmp_path / "out")
    for _ in range(good_batches):
        source.deliver("salesorder_status", rows)
        job.catch_up()
    source.deliver("salesorder_status", rows)
    source.deliver("salesorder_status", rows.drop_columns("action_id"))
    with pytest.raises(StreamingQueryException, match="action_id is missing"):
        job.catch_up()
    assert not job.table("orders").has_applied(good_batches)


def test_label_stream_reads_the_marketplace_keys(spark, tenant):
    order = {"salesorder_id": 1, "extra_info": '{"mp_cod_mutual_check": true}'}
    folder = tenant(
        master_data=[{"master_id": 1, "kind": "item_group"}],
        item=[{"item_id": 1, "item_group_id": 1}],
        salesorder_header=[order],
        salesorder_detail=[
            {"salesorder_detail_id": 1, "salesorder_id": 1, "item_id": 1}
        ],
        label_request=[
            {"request_id": 1, "salesorder_id": 1, "requested_at": "2024-03-01"}
        ],
    )
    (row,) = labels.stream_shipping_labels(spark, folder, key_prefix="mp_").collect()
    assert row.is_cod_check == "Yes"
