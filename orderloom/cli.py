"""Sales lists, shipping labels and fulfilment analytics from the command line."""

import inspect
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.discovery import find_queries
from orderloom.functions.stores import BrandRule
from orderloom.functions.times import to_utc_datetime
from orderloom.jobs import label_printing, sales_lists
from orderloom.jobs.average_costs import average_cost_rebuild
from orderloom.jobs.buyer_sketches import approx_distinct_buyers
from orderloom.jobs.milestone_table import order_status_upsert
from orderloom.jobs.order_import import load_order_export
from orderloom.jobs.retention import purge_sales_list
from orderloom.operators.selection import Scope
from orderloom.plans.labels.bundled import bundle_labels
from orderloom.plans.labels.standard import standard_labels
from orderloom.plans.sales.listing import with_headings
from orderloom.session import build_session
from orderloom.sources.csv_export import write_csv
from orderloom.sources.normalized import from_normalized
from orderloom.sources.schemas import SCHEMAS
from orderloom.sources.scratch import scratch_scope
from orderloom.sources.stored import StoredTable, read_stored
from orderloom.sources.tables import Tables
from orderloom.streaming import labels, sales, statuses

REPORTS = find_queries("plans", "models")

STREAMS = {
    "order-status": statuses.OrderStatusStream,
    "overdue-orders": statuses.OverdueOrdersStream,
    "warehouse-throughput": statuses.WarehouseThroughputStream,
    "daily-order-totals": sales.DailyOrderTotalsStream,
    "order-profit": sales.OrderProfitStream,
    "order-invoice-match": sales.OrderInvoiceMatchStream,
    "shipping-labels": labels.ShippingLabelStream,
    "print-calls": labels.PrintCallStream,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, report in REPORTS.items():
            print(f"{name:30} {inspect.getdoc(report).splitlines()[0]}")
        return
    spark = build_session(f"orderloom {args.command}")
    with scratch_scope(spark):
        args.run(spark, args)


def _run_report(spark: SparkSession, args: Namespace) -> None:
    """run a report and write the result (see 'list' for available reports)"""
    report = REPORTS[args.name]
    parameters = dict(list(inspect.signature(report).parameters.items())[2:])
    options = {}
    if parameters.pop("scope", None):
        options["scope"] = _scope(args)
    if parameters.pop("brands", None):
        options["brands"] = _build_brand_rule(args)
    for name, raw_value in args.set:
        if name not in parameters:
            raise SystemExit(
                f"{args.name} has no parameter {name}, only {sorted(parameters)}"
            )
        param_type = parameters[name].annotation
        options[name] = (
            date.fromisoformat(raw_value)
            if param_type is date
            else param_type(raw_value)
        )
    StoredTable(spark, args.output).replace(
        report(spark, _load_tenant_tables(spark, args), **options)
    )


def _run_sales_list(spark: SparkSession, args: Namespace) -> None:
    """write one tenant's sales list"""
    sales_lists.sales_list(
        spark, _load_tenant_tables(spark, args), args.output, _scope(args)
    )


def _run_tenant_lists(spark: SparkSession, args: Namespace) -> None:
    """write multiple tenants' sales lists to one table"""
    tenants = {
        name: _load_tenant_tables(spark, args, source) for name, source in args.tenant
    }
    sales_lists.sales_list_for_tenants(spark, tenants, args.output, _scope(args))


def _run_backfill(spark: SparkSession, args: Namespace) -> None:
    """backfill the sales list by month, resuming an interrupted run"""
    totals = sales_lists.sales_list_backfill(
        spark,
        _load_tenant_tables(spark, args),
        args.output,
        _scope(args),
        args.months_per_pass,
    )
    _print_monthly_totals(totals)


def _run_purge(spark: SparkSession, args: Namespace) -> None:
    """delete orders past the retention period from a stored sales list"""
    _print_monthly_totals(
        purge_sales_list(
            spark, args.output, _load_tenant_tables(spark, args), args.as_of
        )
    )


def _print_monthly_totals(totals: DataFrame) -> None:
    for row in totals.orderBy("sale_month").collect():
        print(*(f"{name}={value}" for name, value in row.asDict().items()))


def _run_refresh(spark: SparkSession, args: Namespace) -> None:
    """merge a period's status and cost rows into a stored sales list"""
    tables = _load_tenant_tables(spark, args)
    sales_list = sales_lists.IncrementalSalesList(spark, args.output, _scope(args))
    sales_list.create(tables)
    since = to_utc_datetime(args.new_since)
    until = to_utc_datetime(args.new_until)
    sales_list.merge(
        f"{since} to {until}",
        tables,
        tables.salesorder_status.where(F.col("logged_at").between(since, until)),
        tables.item_movement.where(F.col("created_date").between(since, until)),
    )
    if args.compact:
        sales_list.compact()


def _run_labels(spark: SparkSession, args: Namespace) -> None:
    """write label rows and rejected records for the request log, the call log or one print call"""
    if args.records and not args.orders:
        raise SystemExit("--records needs --orders")
    tables = _load_tenant_tables(spark, args)
    quarantine_path = f"{args.output}/quarantine"
    if args.calls or args.orders:
        layout = partial(standard_labels, key_prefix=args.key_prefix)
        if args.bundles:
            layout = partial(bundle_labels, brands=_build_brand_rule(args))
        calls_df = _build_print_call(spark, args) if args.orders else None
        labels_df = label_printing.print_call_labels(
            spark, tables, calls_df, quarantine_path, layout
        )
    elif args.bundles:
        labels_df = label_printing.shipping_label_bundle(
            spark, tables, None, quarantine_path, _build_brand_rule(args)
        )
    else:
        labels_df = label_printing.shipping_label(
            spark, tables, None, quarantine_path, args.key_prefix
        )
    StoredTable(spark, f"{args.output}/labels").replace(labels_df)


def _build_print_call(spark: SparkSession, args: Namespace) -> DataFrame:
    records_json = args.records.read_text(encoding="utf-8") if args.records else None
    return spark.createDataFrame(
        [(1, None, args.orders, records_json)], SCHEMAS["print_call"]
    )


def _run_average_costs(spark: SparkSession, args: Namespace) -> None:
    """write each item's moving average cost, rebuilt from the stock ledger"""
    average_cost_rebuild(spark, _load_tenant_tables(spark, args), args.output)


def _run_milestones(spark: SparkSession, args: Namespace) -> None:
    """upsert newly completed months of the status log into the milestone table"""
    order_status_upsert(
        spark, _load_tenant_tables(spark, args), args.output, datetime.now(UTC).date()
    )


def _run_buyer_sketches(spark: SparkSession, args: Namespace) -> None:
    """write mergeable HyperLogLog sketches of buyers per month and channel"""
    approx_distinct_buyers(spark, _load_tenant_tables(spark, args), args.output)


def _run_import_orders(spark: SparkSession, args: Namespace) -> None:
    """load order headers from a CSV export and quarantine invalid rows"""
    load_order_export(spark, args.export, args.rows, args.output)


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """run a streaming job that updates stored tables from new files in a tenant's folder"""
    stream_cls = STREAMS[args.name]
    options = (
        {"key_prefix": args.key_prefix}
        if issubclass(stream_cls, labels.LabelStream)
        else {}
    )
    stream = stream_cls(
        spark,
        args.source,
        args.output,
        partial(_load_tenant_tables, spark, args),
        **options,
    )
    stream.start(every=args.every).awaitTermination()


def _run_export(spark: SparkSession, args: Namespace) -> None:
    """export a stored table to a new folder of plain CSV or Parquet files"""
    df = read_stored(spark, args.table)
    if args.order_by:
        df = df.orderBy(args.order_by)
    if args.headings:
        df = with_headings(df)
    if args.format == "csv":
        print(f"{write_csv(df, args.output)} rows")
    else:
        df.write.parquet(args.output)


def _load_tenant_tables(
    spark: SparkSession, args: Namespace, source: str | None = None
) -> Tables:
    source = source or args.source
    tables = (
        Tables.from_catalog(spark, source)
        if args.catalog
        else Tables.open(spark, source)
    )
    return from_normalized(tables.read) if args.normalized else tables


def _scope(args: Namespace) -> Scope:
    if not (args.date_from and args.date_to):
        raise SystemExit("the period is required: give --from and --to")
    return Scope(args.date_from, args.date_to, args.as_of, args.locations)


def _build_brand_rule(args: Namespace) -> BrandRule:
    return BrandRule(dict(args.brand), args.other_brand)


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not (name and separator):
        raise ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _add_key_value_arg(
    parser: ArgumentParser, flag: str, metavar: str, **options
) -> None:
    parser.add_argument(
        flag,
        type=_parse_key_value,
        action="append",
        default=[],
        metavar=metavar,
        **options,
    )


def _add_layout_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--catalog", action="store_true", help="a source is a catalog namespace"
    )
    parser.add_argument(
        "--normalized", action="store_true", help="it has the database's tables"
    )


def _add_source_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--source", required=True, help="the folder of the tenant's tables"
    )
    _add_layout_args(parser)


def _add_scope_args(parser: ArgumentParser) -> None:
    time_kwargs = {"type": datetime.fromisoformat, "metavar": "TIME"}
    parser.add_argument(
        "--from", dest="date_from", help="the start of the period", **time_kwargs
    )
    parser.add_argument(
        "--to", dest="date_to", help="its end; a date means midnight", **time_kwargs
    )
    parser.add_argument(
        "--locations", type=int, nargs="+", help="warehouse ids (default: all)"
    )
    _add_as_of_arg(parser)


def _add_as_of_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=datetime.now(UTC).date(),
        help="the day from which retention is counted back (default: today)",
    )


def _add_key_prefix_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--key-prefix", default="", help="a marketplace's prefix on JSON keys"
    )


def _add_brand_args(parser: ArgumentParser) -> None:
    _add_key_value_arg(
        parser, "--brand", "PIECE=BRAND", help="the brand of stores so named"
    )
    parser.add_argument(
        "--other-brand", default="other", help="the brand of all other stores"
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="orderloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *arg_builders: Callable
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("--output", required=True, help="the folder to write to")
        for add_args in arg_builders:
            add_args(subparser)
        return subparser

    subparsers.add_parser("list", help="show the reports")

    report_parser = add_command(
        "report", _run_report, _add_source_args, _add_scope_args, _add_brand_args
    )
    report_parser.add_argument("name", choices=REPORTS, metavar="NAME")
    _add_key_value_arg(
        report_parser, "--set", "PARAMETER=VALUE", help="a parameter of the report"
    )

    add_command("sales-list", _run_sales_list, _add_source_args, _add_scope_args)

    tenants_parser = add_command(
        "tenant-lists", _run_tenant_lists, _add_layout_args, _add_scope_args
    )
    _add_key_value_arg(tenants_parser, "--tenant", "NAME=SOURCE", required=True)

    backfill_parser = add_command(
        "backfill", _run_backfill, _add_source_args, _add_scope_args
    )
    backfill_parser.add_argument(
        "--months-per-pass", type=int, default=sales_lists.MONTHS_PER_BATCH
    )

    refresh_parser = add_command(
        "refresh", _run_refresh, _add_source_args, _add_scope_args
    )
    refresh_parser.add_argument(
        "--new-since", type=datetime.fromisoformat, required=True
    )
    refresh_parser.add_argument(
        "--new-until", type=datetime.fromisoformat, required=True
    )
    refresh_parser.add_argument(
        "--compact", action="store_true", help="then rewrite the list in one part"
    )

    add_command("purge", _run_purge, _add_source_args, _add_as_of_arg)

    labels_parser = add_command(
        "labels", _run_labels, _add_source_args, _add_brand_args, _add_key_prefix_arg
    )
    labels_parser.add_argument(
        "--calls", action="store_true", help="answer the log of print calls"
    )
    labels_parser.add_argument(
        "--bundles", action="store_true", help="use the bundle layout"
    )
    labels_parser.add_argument(
        "--orders", type=int, nargs="+", help="the order ids of one print call"
    )
    labels_parser.add_argument(
        "--records", type=Path, help="a file with that call's JSON records"
    )

    add_command("average-costs", _run_average_costs, _add_source_args)
    add_command("milestones", _run_milestones, _add_source_args)
    add_command("buyer-sketches", _run_buyer_sketches, _add_source_args)

    import_parser = add_command("import-orders", _run_import_orders)
    import_parser.add_argument(
        "--export", required=True, help="the folder of the CSV files"
    )
    import_parser.add_argument(
        "--rows", type=int, required=True, help="the exporter's row count"
    )

    stream_parser = add_command("stream", _run_stream, _add_key_prefix_arg)
    stream_parser.set_defaults(catalog=False)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--source", required=True, help="the folder of the tenant's tables"
    )
    stream_parser.add_argument(
        "--normalized", action="store_true", help="it has the database's tables"
    )
    stream_parser.add_argument(
        "--every", help="keep running at an interval such as '1 minute'"
    )

    export_parser = add_command("export", _run_export)
    export_parser.add_argument(
        "--table", required=True, help="the folder of a stored table"
    )
    export_parser.add_argument("--format", choices=["csv", "parquet"], default="csv")
    export_parser.add_argument(
        "--headings", action="store_true", help="use the sales list's headings"
    )
    export_parser.add_argument(
        "--order-by", nargs="+", metavar="COLUMN", help="sort across the files"
    )
    return parser
