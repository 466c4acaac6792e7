"""Filters that select the orders and invoices included in a report."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.times import to_utc_datetime
from orderloom.operators.master import entries, with_channel_status
from orderloom.skew.joins import lookup_join, skew_join


@dataclass(frozen=True)
class Scope:
    """The date range and warehouse filters for a sales report.

    Both date bounds are inclusive, and a plain date is treated as midnight UTC. If
    ``location_ids`` is None, all warehouses in the master data are included. Orders from the
    ``retention_source`` channel may only be reported for ``retention_days``, counted back from
    ``as_of``.
    """

    date_from: date | datetime
    date_to: date | datetime
    as_of: date
    location_ids: Collection[int] | None = None
    retention_source: int = 64
    retention_days: int = 90

    def __post_init__(self):
        if to_utc_datetime(self.date_from) > to_utc_datetime(self.date_to):
            raise ValueError(
                f"the period starts on {self.date_from}, after {self.date_to}"
            )

    def to_record(self) -> dict:
        """Serialize to a JSON-compatible dict, normalized so that equivalent scopes match."""
        return vars(self) | {
            "date_from": str(to_utc_datetime(self.date_from)),
            "date_to": str(to_utc_datetime(self.date_to)),
            "as_of": str(self.as_of),
            "location_ids": (
                None if self.location_ids is None else sorted(set(self.location_ids))
            ),
        }

    @classmethod
    def from_record(cls, record: Mapping) -> Self:
        period = {
            key: datetime.fromisoformat(record[key]) for key in ("date_from", "date_to")
        }
        return cls(**{**record, **period, "as_of": date.fromisoformat(record["as_of"])})


def is_sold() -> Column:
    """Return a predicate for paid orders that are not cancelled by flag or channel status."""
    return F.expr(
        "is_paid AND is_canceled IS NOT TRUE AND internal_status IS DISTINCT FROM 'CANCELED'"
    )


def sold_orders(orders: DataFrame, master_data: DataFrame) -> DataFrame:
    """Return the orders that count as sales, with their mapped channel status."""
    return with_channel_status(orders, master_data).where(is_sold())


def filter_by_period(df: DataFrame, scope: Scope) -> DataFrame:
    period = to_utc_datetime(scope.date_from), to_utc_datetime(scope.date_to)
    return df.where(F.col("transaction_date").between(*period))


def filter_by_scope(df: DataFrame, master_data: DataFrame, scope: Scope) -> DataFrame:
    """Filter orders or invoices to the scope's date range and warehouses."""
    in_period = filter_by_period(df, scope)
    if scope.location_ids is None:
        return lookup_join(
            in_period, entries(master_data, "location"), "location_id", "left_semi"
        )
    return in_period.where(F.col("location_id").isin(list(scope.location_ids)))


def is_retained(scope: Scope) -> Column:
    """Return a predicate that excludes ``retention_source`` orders past the retention period.

    Written to allow predicate pushdown to the file scan.
    """
    cutoff = to_utc_datetime(scope.as_of) - timedelta(days=scope.retention_days)
    has_retention_limit = F.col("source").eqNullSafe(scope.retention_source)
    return ~has_retention_limit | (F.col("transaction_date") >= cutoff)


def filter_reportable_orders(
    orders: DataFrame, master_data: DataFrame, scope: Scope
) -> DataFrame:
    """Return the sold orders within the scope and its retention period."""
    return sold_orders(
        filter_by_scope(orders.where(is_retained(scope)), master_data, scope),
        master_data,
    )


def direct_lines(invoice_lines: DataFrame) -> DataFrame:
    """Return invoice lines that reference no order line and so count as direct sales."""
    return invoice_lines.where("salesorder_detail_id IS NULL")


def filter_by_orders(df: DataFrame, orders: DataFrame | Collection[int]) -> DataFrame:
    """Filter rows to ``orders``, given as IDs or a DataFrame unique on ``salesorder_id``."""
    if isinstance(orders, DataFrame):
        return skew_join(
            df, orders.select("salesorder_id"), "salesorder_id", "left_semi"
        )
    return df.where(F.col("salesorder_id").isin(list(orders)))
