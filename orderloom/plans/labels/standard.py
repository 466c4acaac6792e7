"""The standard label layout: one row per item, picklist and bin."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions import payment, shipping, text
from orderloom.functions.columns import alias_columns, to_max_decimal
from orderloom.functions.items import line_weight
from orderloom.operators.picking import line_picks
from orderloom.plans.labels import merging
from orderloom.plans.labels.blocks import printable_items, with_extra_info
from orderloom.plans.labels.workload import Workload
from orderloom.session import run_concurrently
from orderloom.skew.joins import (
    prefilter_and_materialize,
    skewed_left_join,
    lookup_join,
)
from orderloom.sources.tables import Tables

# Output columns, in the order the standard label template expects.
OUTPUT_COLUMNS = """
    request_id row_number transaction_date item_code item_name created_date pick_date variant
    qty_in_base dropshipper picklist_no district_code source_name source type_shipping sub_total
    total rack_no note username logo_store store_id store_name shipper logo_shipper shipping_cost
    due_date district_cd sort_code insurance_cost berat tracking customer_name phone order_no
    full_address buyer_shipping_cost total_amount_mp shipping_areaa shipping_cityy
    shipping_service zone_name zone_id return_zone_id shipping_subdistrict store_phone
    store_address is_cod_check pick_code is_instant store_logo bin_final_code
""".split()

RECORD_FIELD_MAP = {
    "customer_name": "masked_customer_name",
    "phone": "masked_customer_phone",
    "logo_shipper": "logo_delivery",
    "shipping_service": "shipping_service",
}

_ROW_KEY = ["line", "texts", "head"]
_LINE_ID = "salesorder_detail_id"


def standard_labels(
    tables: Tables, records: DataFrame, key_prefix: str = ""
) -> DataFrame:
    """Build standard label rows from materialized ``explode_request_records`` output.

    Each request's rows are contiguous and sorted. A line is counted once per request record and
    once per picklist that contains it. ``key_prefix`` is the prefix of marketplace-specific keys
    in the order and store JSON.
    """
    tables = merging.prefilter_by_requests(tables, records)
    details = tables.salesorder_detail
    picks = prefilter_and_materialize(tables.picklist_detail, details, _LINE_ID)
    lines_and_picks = details.select("salesorder_id").union(
        picks.select("salesorder_id")
    )
    workload, lines, headers = run_concurrently(
        records.sparkSession,
        lambda: Workload.measure(tables.salesorder_header, records, lines_and_picks),
        lambda: _build_lines(tables, picks),
        lambda: _build_headers(tables, key_prefix),
    )
    labels = workload.labels(workload.record_tiles.join(records, lines, headers))
    labels = merging.merge_rows(
        labels, _ROW_KEY, RECORD_FIELD_MAP, sums=["qty_in_base", "berat"]
    )
    labels = labels.number(_ROW_KEY, "row_number")
    output_exprs = {
        "qty_in_base": to_max_decimal("qty_in_base", 4),
        "note": text.clean_note(),
        "district_code": shipping.district_label("district_cd"),
        "is_cod_check": text.format_yes_no("cod_check", "Yes", "No"),
        "is_instant": shipping.instant_flag(),
        "store_logo": text.null_to_empty("store_logo"),
    }
    rows = workload.sort(merging.flatten_labels(tables, labels, key_prefix), _ROW_KEY)
    return rows.withColumns(output_exprs).select(OUTPUT_COLUMNS)


def _build_headers(tables: Tables, key_prefix: str) -> DataFrame:
    return merging.build_order_headers(
        with_extra_info(
            merging.join_contacts_and_stores(tables, tables.salesorder_header),
            key_prefix,
        ),
        "buyer_shipping_cost",
        "zone_name",
        "zone_id",
        "return_zone_id",
        "shipping_subdistrict",
        "cod_check",
        "pick_code",
        *alias_columns(
            total=payment.order_total(),
            total_amount_mp=to_max_decimal(payment.marketplace_amount(), 2),
            dropshipper=text.null_to_empty("dropshipper"),
            shipping_areaa="shipping_area",
            shipping_cityy="shipping_city",
        ),
    )


def _build_lines(tables: Tables, picks: DataFrame) -> DataFrame:
    picks = line_picks(picks, tables.master_data).drop("salesorder_id")
    # IDs are never null, but the explicit filter lets picked and unpicked lines reuse one shuffle.
    lines = skewed_left_join(
        tables.salesorder_detail.where(F.isnotnull(_LINE_ID)), picks, _LINE_ID
    )
    items = prefilter_and_materialize(tables.item, tables.salesorder_detail, "item_id")
    lines = lookup_join(
        lines, printable_items(items, tables.master_data), "item_id", "inner", items
    )
    line_struct = F.struct(
        "item_code",
        "item_name",
        "variant",
        "rack_no",
        "picklist_no",
        "pick_date",
        "bin_final_code",
        "shipper",
        shipping.tracking(header_first=False).alias("tracking"),
    )
    id_cols = ["salesorder_id", _LINE_ID, "picklist_id"]
    return lines.select(
        *id_cols, "qty_in_base", *alias_columns(line=line_struct, berat=line_weight())
    )
