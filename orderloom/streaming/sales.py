"""Streaming jobs for orders, invoices and stock movements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions import money
from orderloom.functions.columns import alias_columns, sum_or_zero
from orderloom.functions.payment import is_cash_on_delivery
from orderloom.functions.times import MICROS_PER_HOUR, utc_day
from orderloom.operators.costs import ledger_costs
from orderloom.operators.master import with_channel_name
from orderloom.operators.selection import sold_orders
from orderloom.skew.fanout import fanout_join
from orderloom.skew.joins import lookup_join, prefilter
from orderloom.sources.tables import Source
from orderloom.streaming.job import StreamJob, get_partition_values


class DailyOrderTotalsStream(StreamJob):
    """Aggregate sold orders by day and channel. Late orders update their sale day's totals."""

    inputs = ("salesorder_header",)

    KEYS = ["sale_day", "source"]

    def changes(self, orders: DataFrame) -> DataFrame:
        return (
            sold_orders(orders, self.static_tables().master_data)
            .where("transaction_date IS NOT NULL")
            .groupBy(utc_day("transaction_date").alias("sale_day"), "source")
            .agg(
                *alias_columns(
                    order_count=F.count("*"),
                    cod_count=F.count_if(is_cash_on_delivery()),
                    grand_total=sum_or_zero("grand_total", 2),
                )
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        daily = with_channel_name(batch_df, self.static_tables().master_data)
        daily = daily.select(
            *self.KEYS, "channel_name", "order_count", "cod_count", "grand_total"
        )
        self.table("days", self.KEYS).apply(batch_id, daily)

    def result(self) -> DataFrame:
        return self.table("days", self.KEYS).read()


class OrderProfitStream(StreamJob):
    """Maintain cost and gross profit per order, looking up only orders whose cost changed."""

    inputs = ("item_movement",)

    KEYS = ["salesorder_id"]

    def changes(self, movements: DataFrame) -> DataFrame:
        return ledger_costs(movements.where("trx_no IS NOT NULL"), "salesorder_no")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        orders = lookup_join(
            self.static_tables().salesorder_header, batch_df, "salesorder_no", "inner"
        )
        profit_columns = alias_columns(
            cogs=money.rounded_cost(), gross_profit=money.gross_profit()
        )
        orders = orders.select(*self.KEYS, "movement_count", *profit_columns)
        self.table("orders", self.KEYS).apply(batch_id, orders)

    def result(self) -> DataFrame:
        return self.table("orders", self.KEYS).read()


class OrderInvoiceMatchStream(StreamJob):
    """Left join orders to the invoices issued for them within ``allowed_hours``.

    Spark's stream-stream outer join requires a watermark, which would drop late rows and delay
    the latest orders. Instead, both sides are stored in the ``seen`` table, partitioned into
    periods of ``allowed_hours``, and each batch reads only its own and adjacent periods. An
    unmatched order has a row with a null invoice, which is retracted on its first match.
    """

    inputs = ("salesorder_header", "invoice_header")
    allowed_hours = 168

    KEYS = ["salesorder_id", "invoice_id"]

    def changes(self, orders: DataFrame, invoices: DataFrame) -> DataFrame:
        event_time = "unix_micros(transaction_date) AS micros"
        orders = orders.selectExpr(
            "salesorder_id", "salesorder_no AS number", event_time
        )
        invoices = invoices.where("ref_no IS NOT NULL")
        invoices = invoices.selectExpr("invoice_id", "ref_no AS number", event_time)
        events = orders.unionByName(invoices, allowMissingColumns=True).where(
            "micros IS NOT NULL"
        )
        period = f"(micros - pmod(micros, {self._allowed})) DIV {self._allowed}"
        return events.withColumn("period", F.expr(period))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        history_table = self.table("seen", by="period")
        if history_table.exists:
            previous_events = self.neighbours(batch_df)
            matches = self._pairs(batch_df, batch_df.unionByName(previous_events))
            matches = matches.union(self._pairs(previous_events, batch_df))
        else:
            matches = self._pairs(batch_df, batch_df)

        # Emit each match along with a tombstone that retracts the order's null-invoice row.
        match_updates = matches.selectExpr(
            "salesorder_id",
            "stack(2, invoice_id, hours, false, NULL, NULL, true) AS (invoice_id, hours, withdraw)",
        )
        new_orders = batch_df.where("salesorder_id IS NOT NULL").select("salesorder_id")
        updates = (
            match_updates.unionByName(new_orders, allowMissingColumns=True)
            .groupBy(self.KEYS)
            .agg(
                *alias_columns(
                    hours_to_invoice=F.max("hours"), withdrawn=F.bool_or("withdraw")
                )
            )
        )
        self.table("matches", self.KEYS).apply(batch_id, updates, deleted="withdrawn")
        history_table.apply(batch_id, batch_df.hint("rebalance", "period"))

    def neighbours(self, batch_df: DataFrame) -> DataFrame:
        """Return candidate matches from earlier batches in the same or adjacent periods."""
        periods = {
            period + offset
            for period in get_partition_values(batch_df, "period")
            for offset in (-1, 0, 1)
        }
        candidates = self.table("seen").read().where(F.col("period").isin(periods))
        return prefilter(candidates, batch_df, "number")

    def result(self) -> DataFrame:
        return self.table("matches", self.KEYS).read()

    @property
    def _allowed(self) -> int:
        return self.allowed_hours * MICROS_PER_HOUR

    def _pairs(self, orders: DataFrame, invoices: DataFrame) -> DataFrame:
        """Join on order number and period to limit fan-out from frequently reused numbers."""
        orders = orders.where(
            "salesorder_id IS NOT NULL AND number IS NOT NULL"
        ).selectExpr(
            "salesorder_id",
            "number",
            "micros AS sold",
            "stack(2, period, period + 1) AS period",
        )
        invoices = invoices.where("invoice_id IS NOT NULL").selectExpr(
            "invoice_id", "number", "micros AS billed", "period"
        )
        return (
            fanout_join(orders, invoices, ["number", "period"])
            .where(f"billed - sold BETWEEN 0 AND {self._allowed}")
            .selectExpr(*self.KEYS, f"(billed - sold) / {MICROS_PER_HOUR} AS hours")
        )


def stream_daily_order_totals(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Process all available orders and return the daily totals per channel."""
    return DailyOrderTotalsStream(spark, source, output).catch_up()


def stream_order_profit(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Process all available stock movements and return the profit of each order with a cost."""
    return OrderProfitStream(spark, source, output).catch_up()


def stream_order_invoice_match(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Process all available orders and invoices, and return the matches and unmatched orders."""
    return OrderInvoiceMatchStream(spark, source, output).catch_up()
