"""Streaming jobs that build label rows from print requests and print calls."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.text import order_no
from orderloom.operators import requests as printing
from orderloom.plans.labels.merging import INPUT_TABLES
from orderloom.plans.labels.standard import standard_labels
from orderloom.plans.labels.workload import LABEL_KEY
from orderloom.session import run_concurrently
from orderloom.skew.joins import prefilter, skew_join
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import Source, Tables
from orderloom.streaming.job import StreamJob, get_partition_values

# Accepted requests are grouped into ID ranges, assigned round-robin to a fixed set of partitions.
REQUESTS_PER_RANGE = 10_000
RANGE_FOLDERS = 1024


class LabelStream(StreamJob):
    """Base class for label streaming jobs.

    ``key_prefix`` is the prefix of a marketplace's keys in the order and store JSON.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output: str | None = None,
        tenant: Callable[[], Tables] | None = None,
        key_prefix: str = "",
    ):
        super().__init__(spark, source, output, tenant)
        self.key_prefix = key_prefix


class ShippingLabelStream(LabelStream):
    """Build standard labels for valid requests and quarantine invalid ones.

    Orders on the same label may be requested in different batches, so accepted requests are
    persisted. Each batch rebuilds the affected labels from their full request history, reading
    only the relevant ID range partitions. A redelivered request just rebuilds the same label.
    """

    inputs = ("label_request",)

    def changes(self, requests: DataFrame) -> DataFrame:
        return requests.drop("requested_at")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        tables = self.static_tables().check(self.spark, *INPUT_TABLES)
        orders = prefilter(tables.salesorder_header, batch_df, "salesorder_id")
        orders = orders.select("salesorder_id", order_no().alias("order_no"))
        bucket = F.expr(f"pmod(request_id DIV {REQUESTS_PER_RANGE}, {RANGE_FOLDERS})")
        validated = printing.validate_requests(batch_df, orders).withColumn(
            "request_range", bucket
        )
        validated = materialize(validated)

        accepted = self.table("accepted", by="request_range")
        requests = incoming = validated.where("reason IS NULL").drop("reason")
        if accepted.exists:
            in_ranges = F.col("request_range").isin(
                get_partition_values(incoming, "request_range")
            )
            history = accepted.read().where(in_ranges)
            keys = incoming.select(LABEL_KEY).distinct()
            previous_requests = skew_join(
                history, keys, LABEL_KEY, "left_semi", null_safe=True
            )
            requests = materialize(incoming.unionByName(previous_requests).distinct())

        def upsert_labels() -> None:
            labels = standard_labels(
                tables, printing.explode_request_records(requests), self.key_prefix
            )
            self.table("labels", LABEL_KEY).apply(batch_id, labels)

        quarantine = self.table("quarantine", printing.REQUEST_KEY)
        run_concurrently(
            self.spark,
            upsert_labels,
            lambda: quarantine.apply(batch_id, printing.get_rejected_rows(validated)),
            lambda: accepted.apply(batch_id, incoming),
        )

    def result(self) -> DataFrame:
        return self.table("labels", LABEL_KEY).read()

    def quarantined(self) -> DataFrame:
        return self.table("quarantine", printing.REQUEST_KEY).read()


class PrintCallStream(LabelStream):
    """Build standard labels for valid print calls and quarantine invalid ones.

    Each call is a self-contained row, so batches append to the output tables without reading
    them. The query state retains every call ID and drops duplicates however late they arrive.
    """

    inputs = ("print_call",)

    def changes(self, calls: DataFrame) -> DataFrame:
        return calls.dropDuplicates(["call_id"])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        tables = self.static_tables().check(self.spark, *INPUT_TABLES)
        validated = materialize(printing.validate_calls(batch_df))
        self.table("quarantine").apply(
            batch_id, printing.get_rejected_rows(validated, ["call_id"])
        )
        labels = standard_labels(
            tables,
            materialize(printing.explode_call_records(validated)),
            self.key_prefix,
        )
        self.table("labels").apply(
            batch_id, labels.withColumnRenamed("request_id", "call_id")
        )

    def result(self) -> DataFrame:
        return self.table("labels").read()

    def quarantined(self) -> DataFrame:
        return self.table("quarantine").read()


def stream_shipping_labels(
    spark: SparkSession, source: Source, output: str | None = None, key_prefix: str = ""
) -> DataFrame:
    """Process all available print requests and return all label rows."""
    return ShippingLabelStream(spark, source, output, key_prefix=key_prefix).catch_up()
