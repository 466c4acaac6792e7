"""Tests for reading tables from folders, catalogs, the normalized database schema and CSV."""

import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from orderloom import Tables
from orderloom.jobs.label_printing import shipping_label
from orderloom.plans.orders.state import paid_active_orders
from orderloom.plans.sales.listing import sales_list_rows
from orderloom.sources.csv_export import RAW_RECORD, read_csv, write_csv
from orderloom.sources.normalized import from_normalized
from orderloom.sources.schemas import SCHEMAS, SchemaError
from orderloom.sources.scratch import materialize, scratch_scope, shared_root
from tests.comparing import assert_same_rows, run_reference_query
from tests.tenants import arrow_table


def test_schema_error_lists_all_missing_and_mistyped_columns(spark, messy):
    tables = Tables.open(spark, messy)
    invalid_df = tables.item.drop("rack_no").withColumn("average_cost", F.lit(1.5))
    with pytest.raises(
        SchemaError, match="item: rack_no is missing; average_cost is double"
    ):
        tables.replace(item=invalid_df)["item"]


def test_extra_columns_are_ignored(spark, messy):
    tables = Tables.open(spark, messy)
    with_extra_column = tables.replace(item=tables.item.withColumn("price", F.lit(1)))
    assert with_extra_column.item.columns == SCHEMAS["item"].names


def test_reads_tenant_from_catalog(spark, messy):
    spark.sql("CREATE NAMESPACE IF NOT EXISTS tenant_one")
    for table in ("salesorder_header", "master_data"):
        spark.catalog.createTable(
            f"tenant_one.{table}", str(messy / f"{table}.parquet")
        )
    orders = paid_active_orders(spark, Tables.from_catalog(spark, "tenant_one"))
    assert_same_rows(orders, run_reference_query("paid_active_orders", messy))


def test_normalized_schema_produces_the_same_sales_list_and_labels(spark, data_dir):
    folder = data_dir / "sf0.001"
    source = Tables.open(spark, folder)
    picks = source.picklist_detail
    boms = source.bom_composition

    def lookup(kind, *columns):
        df = source.master_data.where(F.col("kind") == kind)
        return {kind: df.selectExpr(*columns)}

    database = {
        **{table: source[table] for table in SCHEMAS if table != "master_data"},
        "salesorder_status": source.salesorder_status.drop("logged_at"),
        "item_movement": source.item_movement.select(
            "trx_no", "invoice_detail_id", "amount"
        ),
        "item": source.item.drop("average_cost").withColumn(
            "item_id", F.expr("int(item_id)")
        ),
        "item_qty_cogs": source.item.select("item_id", "average_cost"),
        "bom": boms.selectExpr("bom_id", "bundle_item_id AS item_id").distinct(),
        "bom_composition": boms.select("bom_id", "item_id", "qty"),
        "picklist_header": picks.selectExpr(
            "picklist_id", "picklist_no", "picklist_date AS created_date"
        ).distinct(),
        "picklist_detail": picks.drop(
            "picklist_detail_id", "picklist_no", "picklist_date"
        ),
        **lookup("store", "int(master_id) AS store_id", "name AS store_name", "*"),
        **lookup("location", "master_id AS location_id", "name AS location_name"),
        **lookup("bin", "master_id AS bin_id", "name AS bin_final_code"),
        **lookup("item_group", "master_id AS item_group_id", "package_weight"),
        **lookup("channel", "source AS channel_id", "name AS channel_name"),
        **lookup(
            "channel_status",
            "source",
            "channel_status",
            "name AS status",
            "internal_status",
        ),
    }
    tables = from_normalized(database.__getitem__)
    assert_same_rows(
        sales_list_rows(spark, tables), run_reference_query("sales_list", folder)
    )
    assert_same_rows(
        shipping_label(spark, tables), run_reference_query("shipping_label", folder)
    )

    database["bom"] = database["bom"].selectExpr("string(bom_id) AS bom_id")
    with pytest.raises(
        SchemaError, match="bom: bom_id is string, not bigint; item_id is missing"
    ):
        sales_list_rows(spark, from_normalized(database.__getitem__))


def test_csv_round_trip_is_lossless(spark, tmp_path, settings):
    # Synthetic strings that cover CSV quoting, escaping and parsing edge cases.
    tokens = [
        '"',
        '""',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "'",
        "\\N",
        "é🌿",
        "a",
        "\0",
    ]
    rng = random.Random(2)
    texts = [None, "", "NULL", "x" * 20_000, *tokens]
    texts += ["".join(rng.choices(tokens, k=rng.randint(2, 6))) for _ in range(3000)]
    orders = [
        {
            "salesorder_id": n,
            "salesorder_no": text,
            "note": rng.choice(texts),
            "return_zone_id": rng.choice([None, "", text]),
            "created_date": rng.choice(
                [None, "2024-03-31 01:02:03.000004", "1901-01-01"]
            ),
            "is_paid": rng.choice([None, True, False]),
            "grand_total": rng.choice([None, 0, "-0.01", "9999999999999999.99"]),
        }
        for n, text in enumerate(texts)
    ]
    original = arrow_table("salesorder_header", orders)
    with settings({"spark.sql.session.timeZone": "Europe/Amsterdam"}):
        assert write_csv(spark.createDataFrame(original), str(tmp_path / "csv")) == len(
            orders
        )
        loaded = read_csv(
            spark, str(tmp_path / "csv"), SCHEMAS["salesorder_header"]
        ).toArrow()
    assert loaded[RAW_RECORD].null_count == len(orders)
    assert_same_rows(loaded.drop_columns(RAW_RECORD), original)


def test_scratch_scope_removes_only_files_created_inside_it(spark):
    def get_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_input_file(materialize(spark.range(1)))
    with scratch_scope(spark):
        scoped_file = get_input_file(materialize(spark.range(1)))
        assert scoped_file.is_relative_to(urlparse(shared_root(spark)).path)
    assert unscoped_file.exists()
    assert not scoped_file.exists()


def test_shared_root_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(conf={}, sparkContext=context))
