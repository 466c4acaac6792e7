"""The bundle label layout: bundles are followed by the components to pack."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions import items, payment, shipping, text
from orderloom.functions.columns import alias_columns, to_max_decimal
from orderloom.functions.stores import BrandRule
from orderloom.operators.bundles import expand_lines_for_reuse, with_components
from orderloom.operators.picking import (
    order_picks,
    picks_of_known_lines,
    with_pick_date,
)
from orderloom.plans.defaults import BRANDS
from orderloom.plans.labels import merging
from orderloom.plans.labels.blocks import printable_items
from orderloom.plans.labels.workload import Workload
from orderloom.session import run_concurrently
from orderloom.skew.groups import SkewedGroups
from orderloom.skew.joins import prefilter_and_materialize, prefilter
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import Tables

# Output columns, in the order the bundle label template expects.
OUTPUT_COLUMNS = """
    request_id row_number transaction_date item_code item_name created_date pick_date variant
    qty_in_base dropshipper picklist_no district_code source_name source type_shipping sub_total
    total rack_no note username logo_store store_id store_name shipper shipping_cost due_date
    district_cd sort_code insurance_cost berat tracking customer_name phone order_no full_address
    buyer_shipping_cost total_amount_mp logo_shipper qty_in_base_master berat_master
    item_code_bundle item_name_bundle variant_bundle qty_bundle is_bundle sum_qty
""".split()

RECORD_FIELD_MAP = {
    "customer_name": "masked_customer_name",
    "phone": "masked_customer_phone",
    "logo_shipper": "logo_dropoff",
}

_ROW_KEY = ["line", "tracking", "district_code", "texts", "head", "component"]
_SUM_COLUMNS = ["qty_in_base", "berat", "qty_bundle"]


def bundle_labels(
    tables: Tables, records: DataFrame, brands: BrandRule = BRANDS
) -> DataFrame:
    """Build bundle label rows from materialized ``explode_request_records`` output.

    Each request's rows are contiguous and sorted. A line is counted once per request record and
    once per picklist of its entire order, and only lines with equal quantities are merged. A
    bundle's components share its ``row_number``. The two ``_master`` columns are populated only
    on the first row of each item code, so that the printed table does not repeat them.
    """
    all_lines = tables.salesorder_detail
    tables = merging.prefilter_by_requests(tables, records)
    picks = prefilter_and_materialize(tables.picklist_detail, records, "salesorder_id")
    lines, headers = run_concurrently(
        records.sparkSession,
        lambda: _component_lines(tables),
        lambda: _build_headers(tables),
    )
    workload = Workload.measure(tables.salesorder_header, records, lines, picks)
    picks = picks_of_known_lines(
        picks, prefilter(all_lines, picks, "salesorder_detail_id")
    )
    lines = _printed_lines(workload.picklist_tiles.left_join(lines, order_picks(picks)))
    district_cols = ("head.district_cd", "record.city_code", "record.district_code")
    rows = workload.record_tiles.join(records, lines, headers).withColumns(
        {
            "tracking": shipping.tracking(header_first=True),
            "district_code": shipping.district_label(*district_cols),
        }
    )
    labels = merging.merge_rows(
        workload.labels(rows), _ROW_KEY, RECORD_FIELD_MAP, sums=_SUM_COLUMNS
    )
    is_first_item_row = F.expr(
        "previous IS NULL OR previous.item_code IS DISTINCT FROM item_code"
    )
    output_exprs = {
        "logo_store": brands.brand("store_name"),
        "qty_in_base": to_max_decimal("qty_in_base", 4),
        "qty_in_base_master": F.when(
            is_first_item_row, to_max_decimal("qty_in_base", 4)
        ),
        "berat_master": F.when(is_first_item_row, F.col("berat")),
        "is_bundle": items.bundle_flag(),
        "sum_qty": items.packed_quantity(),
    }
    rows = workload.sort(
        merging.flatten_labels(tables, _with_row_numbers(labels)), _ROW_KEY
    )
    return (
        rows.select("*", "component.*").withColumns(output_exprs).select(OUTPUT_COLUMNS)
    )


def _with_row_numbers(labels: SkewedGroups) -> SkewedGroups:
    """Add ``row_number`` to merged rows, giving all components of a bundle the same number.

    Components are joined before the merge to avoid shuffling the wide rows by item. Every merged
    bundle line therefore lists the same components in ascending ID order, so a row belongs to the
    previous row's bundle if and only if the item is unchanged and the component ID increases.
    """
    is_same_bundle = F.expr(
        "previous.item_id = line.item_id"
        " AND previous.bom_composition_id < component.bom_composition_id"
    )
    lag_cols = ["line.item_code", "line.item_id", "component.bom_composition_id"]
    labels = labels.scan(_ROW_KEY, previous=lag_cols)
    return labels.scan(
        _ROW_KEY, running={"row_number": F.when(is_same_bundle, 0).otherwise(1)}
    )


def _build_headers(tables: Tables) -> DataFrame:
    grouping_only_fields = F.struct(
        "grand_total",
        "total_amount_mp",
        "buyer_shipping_cost",
        "contact_name",
        "is_dropshipper",
        text.null_to_empty("dropshipper").alias("dropshipper"),
    )
    orders = tables.salesorder_header
    picklist_refs = orders.withColumnRenamed("picked_in", "picklist_id")
    picks = prefilter(tables.picklist_detail, picklist_refs, "picklist_id")
    return merging.build_order_headers(
        merging.join_contacts_and_stores(tables, with_pick_date(orders, picks)),
        "pick_date",
        *alias_columns(
            **payment.bundle_layout_amounts(),
            dropshipper=text.dropshipper_name(),
            unprinted=grouping_only_fields,
        ),
    )


def _component_lines(tables: Tables) -> DataFrame:
    """Join order lines to printable items and expand bundles to one row per component."""
    lines = tables.salesorder_detail
    bundle_refs = lines.withColumnRenamed("item_id", "bundle_item_id")
    bom = prefilter_and_materialize(
        tables.bom_composition, bundle_refs, "bundle_item_id"
    )
    used_items = prefilter_and_materialize(
        tables.item, lines.select("item_id").union(bom.select("item_id")), "item_id"
    )
    catalogue = with_components(
        printable_items(used_items, tables.master_data), used_items, bom
    )
    return expand_lines_for_reuse(
        lines, materialize(catalogue.drop("variation_values"))
    )


def _printed_lines(lines: DataFrame) -> DataFrame:
    line_struct = F.struct(
        "item_code",
        "item_id",
        "item_name",
        "variant",
        "rack_no",
        "is_bundle",
        "picklist_no",
        "shipper",
        F.col("qty_in_base").alias("line_qty"),
    )
    component_struct = F.struct(
        "bom_composition_id", "item_code_bundle", "item_name_bundle", "variant_bundle"
    )
    return lines.select(
        "salesorder_id",
        "salesorder_detail_id",
        "picklist_id",
        "tracking_no",
        "ticket_no",
        "qty_in_base",
        *alias_columns(
            line=line_struct,
            component=component_struct,
            berat=items.line_weight(),
            qty_bundle=items.component_quantity(),
        ),
    )
