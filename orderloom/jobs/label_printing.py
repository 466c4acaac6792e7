"""Label printing jobs: build label rows for valid requests and calls, and quarantine the rest."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.stores import BrandRule
from orderloom.operators import requests as printing
from orderloom.plans.defaults import BRANDS
from orderloom.plans.labels import merging
from orderloom.plans.labels.bundled import bundle_labels
from orderloom.plans.labels.standard import standard_labels
from orderloom.session import run_concurrently
from orderloom.skew.joins import prefilter
from orderloom.sources.scratch import materialize, scratch_folder
from orderloom.sources.stored import StoredTable
from orderloom.sources.tables import Source, Tables

log = logging.getLogger(__name__)

Layout = Callable[[Tables, DataFrame], DataFrame]


def label_request_rejects(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Quarantine and return the requests with a malformed record list or an unknown order."""
    return _write_quarantine(
        printing.get_rejected_rows(_validate_requests(Tables.open(spark, source))),
        output,
    )


def shipping_label(
    spark: SparkSession,
    source: Source,
    requests: DataFrame | None = None,
    quarantine: str | None = None,
    key_prefix: str = "",
) -> DataFrame:
    """Return label rows in the standard layout, grouped by request and sorted by order number.

    If ``requests`` is omitted, all of the tenant's logged requests are processed.
    """
    layout = partial(standard_labels, key_prefix=key_prefix)
    return _process_requests(spark, source, requests, quarantine, layout)


def shipping_label_bundle(
    spark: SparkSession,
    source: Source,
    requests: DataFrame | None = None,
    quarantine: str | None = None,
    brands: BrandRule = BRANDS,
) -> DataFrame:
    """Return label rows with bundles expanded, grouped by request and sorted by order number.

    If ``requests`` is omitted, all of the tenant's logged requests are processed.
    """
    return _process_requests(
        spark, source, requests, quarantine, partial(bundle_labels, brands=brands)
    )


def print_call_labels(
    spark: SparkSession,
    source: Source,
    calls: DataFrame | None = None,
    quarantine: str | None = None,
    layout: Layout = standard_labels,
) -> DataFrame:
    """Return label rows for calls that send a list of order ids and one shared record list.

    Rows are grouped by call and sorted by order number. Each record is matched to the order it
    references. Unknown orders are skipped, and a malformed list quarantines the entire call.
    If ``calls`` is omitted, all of the tenant's logged calls are processed.
    """
    tables = Tables.open(spark, source)
    if calls is not None:
        tables = tables.replace(print_call=calls)
    tables.check(spark, "print_call", *merging.INPUT_TABLES)
    validated_df = materialize(
        printing.validate_calls(tables.print_call.drop("called_at").distinct())
    )
    _, labels = run_concurrently(
        spark,
        lambda: _write_quarantine(
            printing.get_rejected_rows(validated_df, ["call_id"]), quarantine
        ),
        lambda: layout(
            tables, materialize(printing.explode_call_records(validated_df))
        ),
    )
    return labels.withColumnRenamed("request_id", "call_id")


def _validate_requests(tables: Tables) -> DataFrame:
    orders = prefilter(tables.salesorder_header, tables.label_request, "salesorder_id")
    return printing.validate_requests(
        tables.label_request, orders.select("salesorder_id")
    )


def _write_quarantine(rejected_df: DataFrame, output: str | None) -> DataFrame:
    path = output or scratch_folder(rejected_df.sparkSession, "label-quarantine")
    table = StoredTable(rejected_df.sparkSession, path)
    observation = Observation()
    table.replace(rejected_df.observe(observation, F.count("*").alias("rows")))
    if observation.get["rows"]:
        log.warning(
            "%d print requests were rejected, see %s", observation.get["rows"], path
        )
    return table.read()


def _process_requests(
    spark: SparkSession,
    source: Source,
    requests: DataFrame | None,
    quarantine: str | None,
    layout: Layout,
) -> DataFrame:
    tables = Tables.open(spark, source)
    if requests is not None:
        tables = tables.replace(label_request=materialize(requests))
    validated_df = materialize(
        _validate_requests(tables.check(spark, "label_request", *merging.INPUT_TABLES))
    )
    _, labels = run_concurrently(
        spark,
        lambda: _write_quarantine(printing.get_rejected_rows(validated_df), quarantine),
        lambda: layout(tables, printing.explode_request_records(validated_df)),
    )
    return labels
