"""Test that sketches stay within error bounds and models beat baselines on held-out orders."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from orderloom import Tables, read_stored
from orderloom.jobs.buyer_sketches import approx_distinct_buyers, estimate_buyers
from orderloom.models.cancellation import cancel_risk_model
from orderloom.models.ship_time import ship_time_model
from orderloom.models.volume import order_volume_forecast
from orderloom.plans.fulfilment.timing import approx_ship_time_percentiles
from orderloom.plans.sales.summaries import approx_frequent_items
from tests.comparing import run_reference_query, run_sql
from tests.tenants import parse_utc

CUTOFF = parse_utc("2024-10-01")


@pytest.fixture(params=["sample", "messy", "empty"])
def folder(request, data_dir, messy, tenant):
    return {"sample": data_dir / "sf0.1", "messy": messy, "empty": tenant()}[
        request.param
    ]


def shipped(folder):
    """Return a pandas DataFrame of shipped orders with the hours from payment to shipment."""
    orders = run_sql(
        "SELECT salesorder_id, source FROM salesorder_header", folder
    ).to_pandas()
    orders = orders.merge(run_reference_query("order_status_pivot", folder).to_pandas())
    orders["hours"] = (orders.ship_date - orders.paid_date).dt.total_seconds() / 3600
    return orders[orders.hours >= 0]


def test_distinct_buyer_estimates_are_within_tolerance(spark, folder, tmp_path):
    buyers = defaultdict(list)
    for order in run_reference_query("sold_orders", folder).to_pylist():
        month = order["sale_month"]
        buyer = order["contact_id"]
        if month and buyer is not None:
            for group in [
                (2, month, order["source"]),
                (1, month, None),
                (0, None, None),
            ]:
                buyers[group].append(buyer)

    rows = approx_distinct_buyers(spark, folder, tmp_path).collect()
    assert sorted((row[:3] for row in rows), key=str) == sorted(buyers, key=str)
    sketches_df = read_stored(spark, tmp_path)
    for copies, estimates in [
        (1, rows),
        (2, estimate_buyers(sketches_df.union(sketches_df)).collect()),
    ]:
        for row in estimates:
            assert row.order_count == copies * len(buyers[row[:3]])
            assert row.buyer_estimate == pytest.approx(
                len(set(buyers[row[:3]])), rel=0.05, abs=2
            )


def test_frequent_item_estimates_are_within_tolerance(spark, folder):
    sold_items_sql = """
        SELECT item_id FROM salesorder_detail
        UNION ALL SELECT item_id FROM invoice_detail WHERE salesorder_detail_id IS NULL
    """
    counts = (
        run_sql(sold_items_sql, folder).drop_null().to_pandas().item_id.value_counts()
    )
    tolerance = 0.0025 * counts.sum()
    estimates = dict(approx_frequent_items(spark, folder).collect())
    assert set(estimates) >= set(counts[counts >= 2 * tolerance].index)
    assert set(estimates) <= set(counts[counts >= tolerance].index)
    assert all(
        abs(estimate - counts[item]) <= tolerance
        for item, estimate in estimates.items()
    )


def test_frequent_items_when_cardinality_exceeds_sketch_capacity(spark, tenant):
    tables = Tables.open(spark, tenant())
    item_expr = "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 410 = 1 THEN -2 ELSE id END AS item_id"
    lines_df = spark.range(400_000, numPartitions=300).selectExpr(item_expr)
    lines_df = tables.salesorder_detail.unionByName(lines_df, allowMissingColumns=True)
    estimates = approx_frequent_items(
        spark, tables.replace(salesorder_detail=lines_df)
    ).collect()
    assert dict(estimates) == {-1: pytest.approx(2000, abs=1000)}


def test_ship_time_percentiles_are_within_rank_error(spark, folder):
    orders = shipped(folder)
    rows = approx_ship_time_percentiles(spark, folder).collect()
    assert len(rows) == orders.source.nunique(dropna=False)
    for row in rows:
        source_mask = (
            orders.source.isna() if row.source is None else orders.source == row.source
        )
        hours = sorted(orders.hours[source_mask])
        assert row.order_count == len(hours)
        for p in (50, 90, 99):
            min_rank = max(math.floor((p - 0.5) / 100 * len(hours)), 1)
            max_rank = min(math.ceil((p + 0.5) / 100 * len(hours)), len(hours))
            assert (
                hours[min_rank - 1] - 1e-9
                <= row[f"p{p}_hours"]
                <= hours[max_rank - 1] + 1e-9
            )


@pytest.mark.parametrize(("sample", "least_auc"), [("sf0.01", 0.62), ("sf0.1", 0.69)])
def test_cancel_risk_meets_min_auc_and_is_calibrated(
    spark, data_dir, sample, least_auc
):
    scored = cancel_risk_model(spark, data_dir / sample).toArrow().to_pandas()
    n_positive = scored.cancelled.sum()
    n_negative = (~scored.cancelled).sum()
    u_statistic = (
        scored.risk.rank()[scored.cancelled].sum() - n_positive * (n_positive + 1) / 2
    )
    assert u_statistic / (n_positive * n_negative) >= least_auc
    assert abs(scored.risk.mean() - scored.cancelled.mean()) <= 0.05


@pytest.mark.parametrize("sample", ["sf0.01", "sf0.1"])
def test_ship_time_model_beats_median_baseline(spark, data_dir, sample):
    orders = shipped(data_dir / sample)
    median = orders.hours[orders.ship_date < CUTOFF].median()
    scored = ship_time_model(spark, data_dir / sample).toArrow().to_pandas()
    assert sorted(scored.salesorder_id) == sorted(
        orders.salesorder_id[orders.paid_date >= CUTOFF]
    )
    mae = (scored.predicted_hours - scored.actual_hours).abs().mean()
    assert mae <= 0.85 * (median - scored.actual_hours).abs().mean()


def test_cancel_risk_distinguishes_rarest_store_from_unseen_store(spark, tenant):
    def make_order(store, day, cancelled):
        return {"store_id": store, "transaction_date": day, "is_canceled": cancelled}

    orders = [
        make_order(store, "2024-06-01", store % 4 == 0) | {"sub_total": 10**exponent}
        for store in range(1, 1500)
        for exponent in (1, 2, 3)
    ]
    orders += [
        make_order(0, "2024-06-01", True),
        *(make_order(s, "2024-11-01", None) for s in (0, -1)),
    ]
    folder = tenant(
        salesorder_header=[o | {"salesorder_id": n} for n, o in enumerate(orders)]
    )
    rarest, unseen = sorted(cancel_risk_model(spark, folder).collect())
    assert rarest.risk > 1.2 * unseen.risk


@pytest.mark.parametrize("mistyped", [None, "0001-01-02", "1024-06-01", "1970-01-01"])
def test_forecast_beats_recent_mean_baseline(spark, data_dir, mistyped):
    folder = data_dir / "sf0.1"
    tables = Tables.open(spark, folder)
    outlier_df = spark.range(1).select(
        F.lit(mistyped).cast("timestamp").alias("transaction_date")
    )
    headers_df = tables.salesorder_header.unionByName(
        outlier_df, allowMissingColumns=True
    )
    tables = tables.replace(salesorder_header=headers_df)
    orders = run_sql(
        "SELECT location_id, transaction_date FROM salesorder_header", folder
    )
    orders = orders.drop_null().to_pandas()
    recent = orders[
        orders.transaction_date.between(
            parse_utc("2024-11-06"), parse_utc("2024-12-04"), "left"
        )
    ]
    forecast = order_volume_forecast(spark, tables).toArrow().to_pandas()
    holdout = orders[
        orders.transaction_date.between(
            parse_utc("2024-12-04"), parse_utc("2025-01-01"), "left"
        )
    ]
    assert (
        forecast.actual_count.sum()
        == holdout.location_id.isin(forecast.location_id).sum()
    )
    recent_mean = forecast.location_id.map(recent.location_id.value_counts() / 28)
    total_abs_error = (forecast.predicted_count - forecast.actual_count).abs().sum()
    assert total_abs_error <= 0.92 * (recent_mean - forecast.actual_count).abs().sum()


def _flip_later_cancellations(tables):
    is_holdout = F.col("transaction_date") >= CUTOFF
    flipped = F.expr("is_canceled IS TRUE") != is_holdout
    return {
        "salesorder_header": tables.salesorder_header.withColumn("is_canceled", flipped)
    }


def _delay_later_shipments(tables):
    is_future_shipment = (F.col("action_id") == "999") & (
        F.col("created_date") >= CUTOFF
    )
    delayed = F.col("created_date") + F.make_dt_interval(
        F.when(is_future_shipment, 3).otherwise(0)
    )
    return {
        "salesorder_status": tables.salesorder_status.withColumn(
            "created_date", delayed
        )
    }


def _drop_later_orders(tables):
    is_before_cutoff = F.col("transaction_date") < parse_utc("2024-12-04")
    return {"salesorder_header": tables.salesorder_header.where(is_before_cutoff)}


@pytest.mark.parametrize(
    ("model", "change_future"),
    [
        (cancel_risk_model, _flip_later_cancellations),
        (ship_time_model, _delay_later_shipments),
        (order_volume_forecast, _drop_later_orders),
    ],
)
def test_predictions_on_messy_data_are_valid_and_leakage_free(
    spark, messy, model, change_future
):
    def collect_predictions(source):
        return {row[:-2]: row[-1] for row in model(spark, source).collect()}

    tables = Tables.open(spark, messy)
    before = collect_predictions(tables)
    after = collect_predictions(tables.replace(**change_future(tables)))
    assert before
    assert all(0 <= value < math.inf for value in before.values())
    assert {key: after[key] for key in before} == pytest.approx(before)


@pytest.mark.parametrize(
    "model", [cancel_risk_model, ship_time_model, order_volume_forecast]
)
@pytest.mark.parametrize("days", [["2024-12-10"], ["2024-12-10", "2024-09-30"]])
def test_models_handle_little_or_no_training_data(spark, tenant, model, days):
    folder = tenant(
        master_data=[{"master_id": n, "kind": "location"} for n in (0, 1)],
        salesorder_header=[
            {"salesorder_id": n, "transaction_date": day, "location_id": n}
            for n, day in enumerate(days)
        ],
        salesorder_status=[
            {
                "salesorder_id": n,
                "action_id": action,
                "created_date": day,
                "logged_at": day,
            }
            for n, day in enumerate(days)
            for action in ("120", "999")
        ],
    )
    predictions = [row[-1] for row in model(spark, folder).collect()]
    assert predictions
    assert all(0 <= value <= 1 for value in predictions)
