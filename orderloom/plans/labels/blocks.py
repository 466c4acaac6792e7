"""Shipping label blocks: sender, recipient, payment, free text and item.

Each block is a standalone report, and the label layouts are built from the same DataFrames.
``key_prefix`` is the prefix of marketplace-specific keys in the order and store JSON.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions import payment, stores, text
from orderloom.functions.columns import alias_columns, to_max_decimal
from orderloom.functions.items import variant_label
from orderloom.functions.json_text import parse_strict
from orderloom.functions.shipping import full_address, instant_flag
from orderloom.operators import requests
from orderloom.operators.master import entries
from orderloom.plans.defaults import BRANDS
from orderloom.skew.joins import lookup_join
from orderloom.sources.tables import Source, Tables


def with_contact(orders: DataFrame, contacts: DataFrame) -> DataFrame:
    return lookup_join(orders, contacts, "contact_id").drop("phone")


def with_extra_info(orders: DataFrame, key_prefix: str = "") -> DataFrame:
    """Add ``pick_code`` and ``cod_check`` (whether the buyer may open the parcel before paying)."""
    cod_check_key = f"{key_prefix}cod_mutual_check"
    parsed = parse_strict(
        "extra_info", f"struct<pickup_code: string, `{cod_check_key}`: string>"
    )
    return orders.withColumn("extra_info", parsed).withColumns(
        {
            "pick_code": text.null_to_empty("extra_info.pickup_code"),
            "cod_check": text.parse_flag(F.col("extra_info")[cod_check_key]),
        }
    )


def printable_items(items: DataFrame, master_data: DataFrame) -> DataFrame:
    """Inner join items to their item groups and add ``variant`` and ``unit_weight``."""
    item_groups = entries(master_data, "item_group", group_weight="package_weight")
    return lookup_join(items, item_groups, "item_group_id", "inner").withColumns(
        {
            "variant": variant_label(),
            "unit_weight": F.coalesce("package_weight", "group_weight"),
        }
    )


def get_sender_profiles(master_data: DataFrame, key_prefix: str = "") -> DataFrame:
    """Return the label sender fields for each store."""
    return master_data.where("kind = 'store'").select(
        *alias_columns(
            store_id="master_id",
            store_name="name",
            logo_store=stores.store_badge("name"),
            store_phone="store_phone",
            store_address=stores.store_address("address", "setting", key_prefix),
            store_logo=stores.store_logo("logo"),
        )
    )


def store_label_profile(
    spark: SparkSession,
    source: Source,
    brands: stores.BrandRule = BRANDS,
    key_prefix: str = "",
) -> DataFrame:
    """Return each store's sender block: name, badge, brand, phone, address and logo."""
    return get_sender_profiles(
        Tables.open(spark, source).master_data, key_prefix
    ).select(
        "store_id",
        "store_name",
        "logo_store",
        brands.brand("store_name").alias("brand"),
        "store_phone",
        "store_address",
        "store_logo",
    )


def order_address(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order's label address, with contact fallbacks and channel-specific masking."""
    tables = Tables.open(spark, source)
    orders = with_contact(tables.salesorder_header, tables.contact)
    return orders.select("salesorder_id", full_address().alias("full_address"))


def order_payment_terms(spark: SparkSession, source: Source) -> DataFrame:
    """Whether each order is cash on delivery, and the amounts that the two layouts print."""
    return Tables.open(spark, source).salesorder_header.select(
        "salesorder_id",
        *alias_columns(
            type_shipping=payment.cod_class(),
            total=payment.order_total(),
            total_amount_mp=to_max_decimal(payment.marketplace_amount(), 2),
        ),
        *[
            value.alias(f"{name}_bundle")
            for name, value in payment.bundle_layout_amounts().items()
        ],
    )


def order_label_text(
    spark: SparkSession, source: Source, key_prefix: str = ""
) -> DataFrame:
    """Format each order's short number, note, dropshipper, pickup code and COD check flag."""
    tables = Tables.open(spark, source)
    orders = with_extra_info(tables.salesorder_header, key_prefix)
    return with_contact(orders, tables.contact).select(
        "salesorder_id",
        *alias_columns(
            order_no=text.order_no(),
            note=text.clean_note(),
            dropshipper=text.null_to_empty("dropshipper"),
            dropshipper_bundle=text.dropshipper_name(),
        ),
        "pick_code",
        "cod_check",
    )


def label_item_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Return printable items with their variant, rack and shipping weight per unit."""
    tables = Tables.open(spark, source)
    return printable_items(tables.item, tables.master_data).select(
        "item_id", "item_code", "item_name", "variant", "rack_no", "unit_weight"
    )


def label_records(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate print requests and parse their JSON records into typed rows."""
    deduped = requests.deduplicate_requests(Tables.open(spark, source).label_request)
    return (
        requests.explode_request_records(
            deduped.withColumn("records", requests.parse_label_list())
        )
        .where("record_no IS NOT NULL")
        .select(
            *requests.REQUEST_KEY,
            "record_no",
            requests.record_order_id(F.col("record")).alias("record_order_id"),
            *[f"record.{name}" for name in requests.RECORD_TEXT_FIELDS],
            instant_flag("record.shipping_service").alias("is_instant"),
        )
    )
