"""Report on labels that were printed more than once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.columns import alias_columns
from orderloom.operators.milestones import with_milestones
from orderloom.operators.requests import REQUEST_KEY, parse_label_list
from orderloom.skew.joins import skew_join
from orderloom.sources.tables import Source, Tables


def label_reprints(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize request times, shipping services and post-shipment requests per reprinted order.

    Few orders appear in multiple print requests, so they are identified by key first and only
    their JSON label lists are parsed.
    """
    tables = Tables.open(spark, source)
    reprinted = (
        tables.label_request.groupBy("salesorder_id")
        .agg(F.count_distinct("request_id").alias("request_count"))
        .where("request_count > 1")
    )
    reprinted = with_milestones(reprinted, tables.salesorder_status, "ship_date")
    records = (
        skew_join(tables.label_request, reprinted, "salesorder_id")
        .select(
            *REQUEST_KEY, "request_count", "requested_at", "ship_date", "label_list"
        )
        .distinct()
        .select("*", F.posexplode_outer(parse_label_list()).alias("position", "record"))
    )
    is_after_shipping = F.expr("requested_at > ship_date AND coalesce(position, 0) = 0")
    return records.groupBy("salesorder_id", "request_count").agg(
        *alias_columns(
            first_requested_at=F.min("requested_at"),
            last_requested_at=F.max("requested_at"),
            service_count=F.count_distinct(F.lower("record.shipping_service")),
            after_ship_count=F.count_if(is_after_shipping),
        )
    )
