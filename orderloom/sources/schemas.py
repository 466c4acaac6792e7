"""Schema definitions and schema validation for a tenant's tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    NullType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID = LongType()
CODE = IntegerType()
TEXT = StringType()
FLAG = BooleanType()
TIME = TimestampType()
MONEY = DecimalType(18, 2)
GRAMS = DecimalType(18, 2)
QUANTITY = DecimalType(18, 4)
STOCK_VALUE = DecimalType(18, 4)
JSON_LIST = ArrayType(TEXT)


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "salesorder_header": _table(
        salesorder_id=ID,
        salesorder_no=TEXT,
        transaction_date=TIME,
        created_date=TIME,
        due_date=TIME,
        source=CODE,
        store_id=ID,
        contact_id=ID,
        location_id=ID,
        picked_in=ID,
        channel_status=TEXT,
        wms_status=TEXT,
        is_paid=FLAG,
        is_canceled=FLAG,
        is_cod=FLAG,
        payment_method=TEXT,
        customer_name=TEXT,
        username=TEXT,
        dropshipper=TEXT,
        booking_no=TEXT,
        tracking_number=TEXT,
        note=TEXT,
        extra_info=TEXT,
        sub_total=MONEY,
        total_disc=MONEY,
        add_disc=MONEY,
        service_fee=MONEY,
        add_fee=MONEY,
        shipping_cost=MONEY,
        insurance_cost=MONEY,
        grand_total=MONEY,
        total_amount_mp=MONEY,
        buyer_shipping_cost=MONEY,
        shipping_address=TEXT,
        shipping_area=TEXT,
        shipping_city=TEXT,
        shipping_province=TEXT,
        shipping_post_code=TEXT,
        shipping_country=TEXT,
        shipping_subdistrict=TEXT,
        district_cd=TEXT,
        sort_code=TEXT,
        destination_code=TEXT,
        zone_name=TEXT,
        zone_id=TEXT,
        return_zone_id=TEXT,
    ),
    "salesorder_detail": _table(
        salesorder_detail_id=ID,
        salesorder_id=ID,
        item_id=ID,
        price=MONEY,
        qty_in_base=QUANTITY,
        disc_amount=MONEY,
        tax_amount=MONEY,
        shipper=TEXT,
        tracking_no=TEXT,
        ticket_no=TEXT,
    ),
    "salesorder_status": _table(
        salesorder_id=ID,
        action_id=TEXT,
        created_date=TIME,
        logged_at=TIME,
    ),
    "invoice_header": _table(
        invoice_id=ID,
        invoice_no=TEXT,
        ref_no=TEXT,
        transaction_date=TIME,
        source=CODE,
        store_id=ID,
        contact_id=ID,
        location_id=ID,
        customer_name=TEXT,
        sub_total=MONEY,
        total_disc=MONEY,
        add_disc=MONEY,
        service_fee=MONEY,
        add_fee=MONEY,
        shipping_cost=MONEY,
        insurance_cost=MONEY,
    ),
    "invoice_detail": _table(
        invoice_detail_id=ID,
        invoice_id=ID,
        item_id=ID,
        salesorder_detail_id=ID,
        price=MONEY,
        qty_in_base=QUANTITY,
        disc_amount=MONEY,
        tax_amount=MONEY,
    ),
    "item_movement": _table(
        item_movement_id=ID,
        trx_no=TEXT,
        invoice_detail_id=ID,
        amount=STOCK_VALUE,
        item_id=ID,
        location_id=ID,
        qty=QUANTITY,
        created_date=TIME,
    ),
    "picklist_detail": _table(
        picklist_detail_id=ID,
        picklist_id=ID,
        picklist_no=TEXT,
        picklist_date=TIME,
        salesorder_id=ID,
        salesorder_detail_id=ID,
        bin_id=ID,
    ),
    "label_request": _table(
        request_id=ID,
        salesorder_id=ID,
        requested_at=TIME,
        label_list=TEXT,
    ),
    "print_call": _table(
        call_id=ID,
        called_at=TIME,
        order_ids=ArrayType(ID),
        label_list=TEXT,
    ),
    "item_qty_cogs": _table(
        item_id=ID,
        average_cost=MONEY,
    ),
    "item": _table(
        item_id=ID,
        item_code=TEXT,
        item_name=TEXT,
        is_bundle=FLAG,
        variation_values=JSON_LIST,
        package_weight=GRAMS,
        rack_no=TEXT,
        item_group_id=ID,
        average_cost=MONEY,
    ),
    "bom_composition": _table(
        bom_composition_id=ID,
        bom_id=ID,
        bundle_item_id=ID,
        item_id=ID,
        qty=QUANTITY,
    ),
    "contact": _table(
        contact_id=ID,
        contact_name=TEXT,
        email=TEXT,
        phone=TEXT,
        s_address=TEXT,
        s_area=TEXT,
        s_city=TEXT,
        s_province=TEXT,
        s_post_code=TEXT,
        is_dropshipper=FLAG,
    ),
    "master_data": _table(
        master_id=ID,
        kind=TEXT,
        name=TEXT,
        source=CODE,
        channel_status=TEXT,
        internal_status=TEXT,
        package_weight=GRAMS,
        store_phone=TEXT,
        address=TEXT,
        logo=JSON_LIST,
        setting=TEXT,
    ),
}


def _schema_without(table: str, *names: str) -> StructType:
    return StructType([field for field in SCHEMAS[table] if field.name not in names])


# Normalized schemas of the same data in the operational database.
DATABASE_SCHEMAS = {
    **{table: schema for table, schema in SCHEMAS.items() if table != "master_data"},
    "item": _schema_without("item", "average_cost"),
    "bom": _table(bom_id=ID, item_id=ID),
    "bom_composition": _schema_without("bom_composition", "bundle_item_id"),
    "picklist_header": _table(picklist_id=ID, picklist_no=TEXT, created_date=TIME),
    "picklist_detail": _schema_without(
        "picklist_detail", "picklist_no", "picklist_date"
    ),
    "store": _table(
        store_id=ID,
        store_name=TEXT,
        store_phone=TEXT,
        address=TEXT,
        logo=JSON_LIST,
        setting=TEXT,
    ),
    "location": _table(location_id=ID, location_name=TEXT),
    "bin": _table(bin_id=ID, bin_final_code=TEXT),
    "item_group": _table(item_group_id=ID, package_weight=GRAMS),
    "channel": _table(channel_id=CODE, channel_name=TEXT),
    "channel_status": _table(
        channel_status_id=ID,
        source=CODE,
        channel_status=TEXT,
        status=TEXT,
        internal_status=TEXT,
    ),
}


def conform(rows: DataFrame, table: str, schema: StructType | None = None) -> DataFrame:
    """Select the declared columns of ``table``; raise if any is missing or has the wrong type.

    Passing the schema to Spark's reader instead would fill a missing column with nulls and
    silently produce incorrect reports.
    """
    schema = schema or SCHEMAS[table]
    actual_types = dict(rows.dtypes)
    errors = []
    for field in schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"table {table}: {'; '.join(errors)}")
    return rows if list(actual_types) == schema.names else rows.select(schema.names)


def conform_with_upcast(rows: DataFrame, table: str, schema: StructType) -> DataFrame:
    """Upcast columns to their declared types where lossless, then validate with ``conform``."""
    upcast_columns = {
        field.name: F.col(field.name).cast(schema[field.name].dataType)
        for field in rows.schema
        if field.name in schema.names
        and _can_upcast(field.dataType, schema[field.name].dataType)
    }
    return conform(rows.withColumns(upcast_columns), table, schema)


def _can_upcast(actual: DataType, expected: DataType) -> bool:
    integer_types = [ByteType(), ShortType(), CODE, ID]
    if actual in integer_types and expected in integer_types:
        return integer_types.index(actual) < integer_types.index(expected)
    if isinstance(actual, DecimalType) and isinstance(expected, DecimalType):
        extra_scale = expected.scale - actual.scale
        return (
            actual != expected
            and 0 <= extra_scale <= expected.precision - actual.precision
        )
    return actual == NullType()
