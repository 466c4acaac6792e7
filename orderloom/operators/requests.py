"""Parsing and validation of print requests, print calls and their JSON label records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.json_text import is_json, parse_strict
from orderloom.skew.joins import skewed_left_join, skew_join

REQUEST_KEY = ["request_id", "salesorder_id"]

# String fields of a label record, which has eight fields including salesorder_id.
RECORD_TEXT_FIELDS = (
    "city_code",
    "district_code",
    "shipping_service",
    "logo_dropoff",
    "logo_delivery",
    "masked_customer_name",
    "masked_customer_phone",
)

# Callers send IDs as strings and codes as numbers, so every field is parsed as a string.
_RECORD_FIELDS_DDL = ", ".join(
    f"{name}: string" for name in ("salesorder_id", *RECORD_TEXT_FIELDS)
)


def parse_label_list() -> Column:
    """Parse ``label_list`` into records; null unless it is a JSON array containing only objects."""
    parsed = F.array(parse_strict("label_list", f"array<struct<{_RECORD_FIELDS_DDL}>>"))
    return F.get(F.filter(parsed, lambda records: F.forall(records, F.isnotnull)), 0)


def record_count() -> Column:
    """Count the records in ``label_list``; 0 if it is null, and null if it is malformed."""
    return F.when(F.isnull("label_list"), 0).otherwise(F.array_size(parse_label_list()))


def record_order_id(record: Column) -> Column:
    """Parse a record's order ID from a number or numeric string; null if not a 64-bit integer."""
    raw_id = record["salesorder_id"]
    return F.when(raw_id.rlike(r"\A-?[0-9]+\z"), raw_id.try_cast("bigint"))


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Drop duplicate request rows. Rows with the same request and order are redeliveries."""
    return requests.select(*REQUEST_KEY, "label_list").distinct()


def validate_requests(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Deduplicate requests, join ``orders`` and add ``records`` and a rejection ``reason``."""
    known_orders = orders.withColumn("is_known", F.lit(True))
    requests = skew_join(
        deduplicate_requests(requests), known_orders, "salesorder_id", "left"
    )
    return _validate_label_lists(
        requests, F.when(F.isnull("is_known"), "unknown_order")
    ).drop("is_known")


def validate_calls(calls: DataFrame) -> DataFrame:
    """Add parsed ``records`` and a rejection ``reason`` to already deduplicated print calls."""
    return _validate_label_lists(calls, F.lit(None))


def _validate_label_lists(df: DataFrame, fallback_reason: Column) -> DataFrame:
    """Parse and validate each list once. Valid rows get a null ``reason`` and ``label_list``."""
    is_malformed = F.expr("label_list IS NOT NULL AND records IS NULL")
    parse_error = F.when(is_json("label_list"), "bad_shape").otherwise("bad_json")
    return (
        df.withColumn("records", parse_label_list())
        .withColumn(
            "reason", F.when(is_malformed, parse_error).otherwise(fallback_reason)
        )
        .withColumn("label_list", F.expr("IF(reason IS NULL, NULL, label_list)"))
    )


def get_rejected_rows(
    validated_df: DataFrame, key_cols: Sequence[str] = REQUEST_KEY
) -> DataFrame:
    """Return requests or calls that have a rejection ``reason``, in the quarantine schema."""
    return validated_df.where("reason IS NOT NULL").select(
        *key_cols, "reason", "label_list"
    )


def explode_request_records(requests: DataFrame) -> DataFrame:
    """Explode well-formed ``records`` into one row per ``record``, numbered by ``record_no``.

    A request with a null or empty list produces one row with a null record.
    """
    return (
        requests.select(
            *REQUEST_KEY,
            F.expr("label_list IS NULL OR records IS NOT NULL AS is_sound"),
            F.posexplode_outer("records").alias("position", "record"),
        )
        # Referencing position prevents predicate pushdown, which would parse the JSON twice.
        .where("position IS NOT NULL OR is_sound").selectExpr(
            *REQUEST_KEY, "position + 1 AS record_no", "record"
        )
    )


def explode_call_records(validated_df: DataFrame) -> DataFrame:
    """Explode valid calls like ``explode_request_records``, matching records to orders by ID."""
    calls = validated_df.where("reason IS NULL").withColumnRenamed(
        "call_id", "request_id"
    )
    order_ids = F.array_distinct(F.array_compact("order_ids"))
    orders = calls.select("request_id", F.explode(order_ids).alias("salesorder_id"))
    records = (
        calls.select("request_id", F.posexplode("records").alias("position", "record"))
        .withColumn("salesorder_id", record_order_id(F.col("record")))
        .selectExpr(*REQUEST_KEY, "position + 1 AS record_no", "record")
    )
    return skewed_left_join(orders, records, REQUEST_KEY)
