"""Pro rata allocation of order fees to order lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions import money
from orderloom.skew.groups import SkewedGroups
from orderloom.skew.joins import skew_join


def with_allocation(df: DataFrame, total_gross_col: str = "total_gross") -> DataFrame:
    """Add ``share``, ``line_total`` and ``net_sales``, and prorate the four fees by ``share``.

    Each input row contains a line, its header's fees and the gross total used as the
    allocation base.
    """
    return df.withColumn("share", money.share(total_gross_col)).withColumns(
        {
            "line_total": money.line_total(),
            "net_sales": money.net_sales(total_gross_col, "share"),
            **{fee: money.allocated_fee(fee, "share") for fee in money.FEES},
        }
    )


def allocate_fees(
    lines: DataFrame, headers: DataFrame, key: str = "salesorder_id"
) -> DataFrame:
    """Join ``lines`` to ``headers`` and allocate header fees in proportion to line value.

    Totals use an aggregation because a window would put all of a document's lines in a
    single task.
    """
    totals = lines.groupBy(key).agg(F.sum(money.gross()).alias("total_gross"))
    return with_allocation(skew_join(lines, headers.join(totals, key), key))


def apportion_cents(
    groups: SkewedGroups,
    amount_cols: Sequence[str],
    weight: Column,
    total_weight: Column,
    tie_break: str,
) -> DataFrame:
    """Replace each of ``amount_cols`` with the row's share, preserving group totals to the cent.

    Uses the largest remainder method: each share is rounded towards zero, and leftover cents go
    to the rows with the largest remainders, with ties going to the lowest ``tie_break``.
    Weights must be non-negative and their total must be positive.
    """

    def to_abs_cents(amount: str) -> Column:
        return (F.abs(F.zeroifnull(amount)) * 100).cast("decimal(18,0)")

    def with_floor_shares(df: DataFrame) -> DataFrame:
        floors, rounding_errors = {}, {}
        for amount in amount_cols:
            floors[f"{amount}_floor"] = money.floor_share(
                to_abs_cents(amount), weight, total_weight
            )
            scaled_floor = F.col(f"{amount}_floor") * total_weight
            rounding_errors[f"{amount}_loss"] = (
                scaled_floor - to_abs_cents(amount) * weight
            )
        return df.withColumns(floors).withColumns(rounding_errors)

    def finalize_share(amount: str) -> Column:
        gets_extra_cent = F.col(f"{amount}_rank") <= to_abs_cents(amount) - F.col(
            f"{amount}_dealt"
        )
        share_cents = F.col(f"{amount}_floor") + gets_extra_cent.cast("int")
        signed_cents = F.when(F.col(amount) < 0, -share_cents).otherwise(share_cents)
        return (signed_cents * F.expr("0.01")).cast("decimal(18,2)")

    groups = groups.map(with_floor_shares, with_floor_shares)
    for amount in amount_cols:
        groups = groups.scan(
            [f"{amount}_loss", tie_break],
            running={f"{amount}_rank": F.lit(1)},
            total={f"{amount}_dealt": F.col(f"{amount}_floor")},
        )
    temp_cols = [
        f"{a}_{suffix}"
        for a in amount_cols
        for suffix in ("floor", "loss", "rank", "dealt")
    ]
    return (
        groups.rows()
        .withColumns({a: finalize_share(a) for a in amount_cols})
        .drop(*temp_cols)
    )
