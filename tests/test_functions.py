"""Test row-level column expressions against explicit expected values. All strings are synthetic."""

from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.functions import items, json_text, payment, shipping, stores, text, times
from tests.tenants import arrow_table, parse_utc


@pytest.fixture
def check(spark):
    """Assert that an expression returns the expected value for each ``(*inputs, expected)`` case."""

    def assert_cases(expression, schema_ddl, *cases):
        schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
        inputs = pa.Table.from_pylist(
            [dict(zip(schema.names, case)) for case in cases], schema
        )
        actual = (
            spark.createDataFrame(inputs)
            .select(expression)
            .toArrow()
            .column(0)
            .to_pylist()
        )
        assert [(*case[:-1], value) for case, value in zip(cases, actual)] == list(
            cases
        )

    return assert_cases


def test_order_no_drops_only_the_first_prefix(check):
    cases = [
        ("SO-1", "1"),
        ("SO-1-B", "1-B"),
        ("17", "17"),
        ("SO-", ""),
        ("", ""),
        (None, None),
    ]
    check(text.order_no(), "salesorder_no string", *cases)


def test_booking_flag_does_not_trim_whitespace(check):
    cases = [("BK1", "Ya"), (" ", "Ya"), ("", "Tidak"), (None, "Tidak")]
    check(text.format_yes_no(text.has_booking()), "booking_no string", *cases)


def test_clean_note_trims_before_collapsing_whitespace(check):
    check(
        text.clean_note(),
        "note string",
        ("\u200b fragile \u200c\tglass ", "fragile glass"),
        ("ring\r\n", "ring "),
        ("\u200d  ", ""),
        ("em space", "em space"),
        ("a  b " * 5000, ("a b " * 5000).strip()),
        (None, None),
    )


def test_parse_flag_accepts_only_unambiguous_prefixes(check):
    true_cases = [(word, True) for word in ("1", "ON", " T ", "tru", "Yes")]
    false_cases = [(word, False) for word in ("0", "of", "Off", "fals", "n")]
    null_cases = [(word, None) for word in ("o", "", "2", "yes!", None)]
    check(
        text.parse_flag("word"), "word string", *true_cases, *false_cases, *null_cases
    )


def test_registered_dropshipper_uses_contact_name_even_if_null(check):
    check(
        text.dropshipper_name(),
        "dropshipper string, is_dropshipper boolean, contact_name string",
        ("Shop", True, "Ana", "Ana"),
        ("Shop", True, None, None),
        ("Shop", None, "Ana", "Shop"),
        (None, False, "Ana", ""),
    )


def test_variant_label_skips_entries_without_a_value(check):
    check(
        items.variant_label(),
        "variation_values array<string>",
        (['{"value": "Cr\\u00e8me"}', '{"value": 42}'], "Crème-42"),
        (['{"value": ""}', None, '{"label": "x"}', '{"value": "L"}'], "-L"),
        (['{"value": null}', '{"value": "cut'], ""),
        ([], " "),
        (None, " "),
    )


def test_json_validation_is_strict(check):
    valid = ["[]", " null ", "1", '""', '{"a": 1, "a": 2}']
    invalid = [
        "",
        " ",
        "[1] x",
        "[1][2]",
        "1,2",
        "{'a': 1}",
        "[NaN]",
        "[01]",
        "[1,]",
        '{"a": x}',
    ]
    cases = [(document, document in valid) for document in valid + invalid]
    check(json_text.is_json("document"), "document string", *cases)


def test_cash_on_delivery_rules_apply_in_order(check):
    check(
        payment.cod_class(),
        "payment_method string, is_cod boolean",
        ("NON COD", True, "non cod"),
        ("Wallet NON COD", False, "cod"),
        ("QR CODE", False, "cod"),
        ("Cash-on Delivery", None, "cod"),
        ("CashOnDelivery", None, "cod"),
        ("Tunai / Bayar di Tempat", None, "cod"),
        ("cash on delivery", False, "non cod"),
        (None, True, "cod"),
        (None, None, "non cod"),
    )


def test_each_layout_selects_amounts_by_channel(check):
    amounts = [payment.order_total(), payment.marketplace_amount()]
    amounts += payment.bundle_layout_amounts().values()
    check(
        F.array(amounts),
        "source int, total_amount_mp int, grand_total int, buyer_shipping_cost int, "
        "shipping_cost int",
        (64, 90, 100, 5, 7, [90, 90, 90, 90, 5]),
        (128, None, 100, 5, 7, [100, 105, None, 0, 5]),
        (1, 90, 100, 5, 7, [100, 90, 100, 100, 7]),
        (None, None, 100, None, 7, [100, None, 100, 0, None]),
    )


def test_address_falls_back_to_contact_and_omits_fields_by_channel(spark):
    shipping_fields = {
        "shipping_address": "Street",
        "shipping_city": "",
        "shipping_country": "Land",
    }
    orders = [shipping_fields | {"source": source} for source in (None, 0, 64)] + [{}]
    contact = {
        "s_address": "Other",
        "s_area": "Area",
        "s_city": "City",
        "s_post_code": "123",
    }
    df = spark.createDataFrame(arrow_table("salesorder_header", orders)).withColumns(
        {"s_province": F.lit(None).cast("string")}
        | {k: F.lit(v) for k, v in contact.items()}
    )
    assert [address for (address,) in df.select(shipping.full_address()).collect()] == [
        "Street , Area  , 123 Land",
        " , Area  , 123 Land",
        "Street     ",
        "Other , Area City , 123",
    ]


def test_instant_flag_matches_substring_of_service_name(check):
    cases = [
        ("SameDay", 1),
        ("Drop Point", 1),
        ("Instant", 0),
        ("Same Day", 0),
        (None, 0),
    ]
    check(shipping.instant_flag(), "shipping_service string", *cases)


def test_district_label_falls_back_to_non_null_codes(check):
    check(
        shipping.district_label("own", "city", "district"),
        "own string, city string, district string",
        ("", "C", "D", ""),
        (None, "C", "D", "C- D"),
        (None, None, "D", "D"),
        (None, None, None, ""),
    )


def test_store_address_falls_back_to_pickup_setting(check):
    def pickup_json(address):
        return f'{{"default_pickup_address": {{"address": "{address}"}}}}'

    check(
        stores.store_address("address", "setting"),
        "address string, setting string",
        ("", pickup_json("Shop - Street"), ""),
        (None, pickup_json("Shop - Street - Block"), "Street"),
        (None, pickup_json("Street"), ""),
        (None, pickup_json("Shop - Street")[:-1], None),
        (None, "{}", None),
    )


def test_store_logo_uses_only_the_first_element(check):
    logo = '{"thumbnail": "t.png"}'
    cases = [([logo, "{}"], "t.png"), (["{}", logo], ""), ([], ""), (None, "")]
    check(stores.store_logo("logo"), "logo array<string>", *cases)


def test_badge_truncates_by_code_point_and_brand_uses_first_match(check):
    rule = stores.BrandRule({"Sun": "sun", "moon": "moon"}, otherwise="house")
    check(
        F.array(stores.store_badge("name"), rule.brand("name")),
        "name string",
        ("🌿 MOON and sun", ["🌿 M", "sun"]),
        ("Mo", ["Mo", "house"]),
        (None, [None, "house"]),
    )


def test_utc_truncation_ignores_session_time_zone(check, settings):
    date_parts = F.struct(
        times.utc_day("t").alias("day"),
        times.utc_month("t").alias("month"),
        times.utc_hour("t").alias("hour"),
    )
    with settings({"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        for year in (1969, 2024):
            expected = {
                "day": date(year, 12, 31),
                "month": date(year, 12, 1),
                "hour": parse_utc(f"{year}-12-31 23:00"),
            }
            check(
                date_parts,
                "t timestamp",
                (parse_utc(f"{year}-12-31 23:59:59.999999"), expected),
            )
