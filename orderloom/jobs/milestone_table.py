"""A stored table of order milestones, updated incrementally from batches of the status log."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.columns import collection_literal, alias_columns
from orderloom.functions.times import to_utc_datetime, utc_month
from orderloom.operators.milestones import MILESTONES, latest_milestone_aggs
from orderloom.sources.scratch import (
    materialize_partitions,
    scratch_folder,
    scratch_scope,
)
from orderloom.sources.stored import BatchTable
from orderloom.sources.tables import Source, Tables


class BackdatedRowsError(ValueError):
    """New log rows are indistinguishable from applied ones, so the table must be rebuilt."""


class MilestoneTable:
    """One row per order, with its nine milestones, log row count and latest arrival time."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table = BatchTable(spark, path, keys=["salesorder_id"])

    def upsert(self, batch_id: str, status_log: DataFrame) -> None:
        """Insert the batch's new orders and update existing ones. Replaying a batch is a no-op."""
        self._merge(batch_id, _aggregate_milestones(status_log))

    def upsert_by_month(self, status_log: DataFrame) -> None:
        """Upsert the rows that have not been applied yet, in one batch per arrival month.

        The table metadata tracks a row count and a high watermark per month. A month with new rows
        resumes from its watermark. Rows added at or before it raise ``BackdatedRowsError``.
        """
        checkpoints = dict(self._table.notes.get("months", {}))
        month_col = utc_month("logged_at").cast("string")
        arrival_micros = F.unix_micros("logged_at")
        watermarks = collection_literal(
            {month: state["until"] for month, state in checkpoints.items()},
            "map<string,long>",
        )
        is_new = F.coalesce(arrival_micros > watermarks[month_col], F.lit(True))
        monthly_stats = status_log.groupBy(month_col).agg(
            F.count("*"), F.max(arrival_micros), F.count_if(~is_new)
        )
        new_checkpoints = {}
        for month, row_count, max_arrival, old_row_count in monthly_stats.collect():
            if month in checkpoints and old_row_count > checkpoints[month]["rows"]:
                raise BackdatedRowsError(
                    f"the log of {month} has gained rows among those applied"
                )
            new_checkpoints[month] = {"rows": row_count, "until": max_arrival}

        with scratch_scope(self._spark):
            summaries = _aggregate_milestones(
                status_log.where(is_new), month_col.alias("month")
            )
            for month, orders in materialize_partitions(summaries, "month").items():
                batch_id = (
                    f"{month} after {checkpoints[month]['until']}"
                    if month in checkpoints
                    else month
                )
                checkpoints[month] = new_checkpoints[month]
                self._merge(batch_id, orders, months=dict(checkpoints))
        if not self._table.exists:
            self.upsert("empty log", status_log)

    def read(self) -> DataFrame:
        return self._table.read()

    def _merge(self, batch_id: str, orders: DataFrame, **metadata) -> None:
        if self._table.exists:
            agg_exprs = [f"max({name}) AS {name}" for name in MILESTONES]
            agg_exprs.append("zeroifnull(max(log_rows)) + sum(new_rows) AS log_rows")
            agg_exprs.append("max(last_logged_at) AS last_logged_at")
            orders = (
                orders.withColumnRenamed("log_rows", "new_rows")
                .unionByName(self._table.versions(orders), allowMissingColumns=True)
                .groupBy("salesorder_id")
                .agg(*map(F.expr, agg_exprs))
            )
        self._table.apply(batch_id, orders, **metadata)


def _aggregate_milestones(status_log: DataFrame, *extra_keys: Column) -> DataFrame:
    return status_log.groupBy("salesorder_id", *extra_keys).agg(
        *latest_milestone_aggs(),
        *alias_columns(log_rows=F.count("*"), last_logged_at=F.max("logged_at")),
    )


def order_status_upsert(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    today: date | None = None,
) -> DataFrame:
    """Upsert the status log month by month into a stored table, and return that table.

    Each row is applied exactly once, even if its month is still receiving rows. If ``today``
    is given, only the months completed before that date are processed.
    """
    status_log = Tables.open(spark, source).salesorder_status
    if today:
        status_log = status_log.where(
            F.col("logged_at") < to_utc_datetime(today.replace(day=1))
        )
    table = MilestoneTable(spark, output or scratch_folder(spark, "milestones"))
    table.upsert_by_month(status_log)
    return table.read()
