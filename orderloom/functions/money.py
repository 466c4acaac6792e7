"""Column expressions for line amounts, fee allocation and profit.

These use the amount columns shared by orders and invoices. Monetary values stay decimal and
are rounded once, half away from zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.columns import ColumnOrName, column, to_max_decimal

FEES = ("service_fee", "add_fee", "shipping_cost", "insurance_cost")

# Conservative bound on the relative error of a dozen double-precision operations.
FLOAT_ERROR = 1e-14


def gross() -> Column:
    """Return the gross line amount: price times quantity."""
    return F.col("price") * F.col("qty_in_base")


def line_revenue() -> Column:
    """Return the gross amount minus the line discount, if any."""
    return gross() - F.zeroifnull("disc_amount")


def line_total() -> Column:
    """Return line revenue rounded to whole currency units."""
    return to_max_decimal(F.round(line_revenue()), 0)


def round_or_zero(amount: ColumnOrName) -> Column:
    return to_max_decimal(F.round(F.zeroifnull(amount)), 0)


def share(total_gross: ColumnOrName) -> Column:
    """Return the line's fraction of the document's gross total, or null if the total is zero."""
    return _normalize_negative_zero(
        F.try_divide(gross().cast("double"), column(total_gross).cast("double"))
    )


def allocated_fee(fee: ColumnOrName, line_share: ColumnOrName) -> Column:
    return _normalize_negative_zero(
        F.zeroifnull(fee).cast("double") * column(line_share)
    )


def _normalize_negative_zero(value: Column) -> Column:
    """Convert -0.0, which returned goods can produce, to 0.0."""
    return value + 0.0


def net_fees() -> Column:
    """Return net header-level fees: buyer charges minus commission and voucher."""
    service_fee, add_fee, shipping_cost, insurance_cost = map(F.zeroifnull, FEES)
    return (
        add_fee
        + shipping_cost
        + insurance_cost
        - service_fee
        - F.zeroifnull("add_disc")
    )


def prorate(amount: Column, weight: Column, total_weight: Column) -> Column:
    """Compute ``amount * weight / total_weight`` for rounding to cents; null for a zero total.

    Plain decimal division would cause double rounding, which can be off by a cent. Instead, six
    decimal places are computed exactly and a sticky digit of 5 in the seventh marks a nonzero
    remainder. Adding other scale-6 amounts and then rounding matches the exact fraction.
    A result of 10**23 or more overflows and fails the query.
    """
    divisor = F.nullif(total_weight, F.lit(0))
    scaled = (amount * 1_000_000).cast("decimal(28,0)") * weight
    remainder = scaled % divisor
    millionths = ((scaled - remainder) / divisor).cast("decimal(29,0)")
    sticky_digit = (F.signum(remainder) * F.signum(divisor) / 2).cast("decimal(1,1)")
    return ((millionths + sticky_digit) * F.expr("0.000001")).cast("decimal(30,7)")


def floor_share(cents: Column, weight: Column, total_weight: Column) -> Column:
    """Return the exact floor of ``cents * weight / total_weight``, for weights from 0 to the total.

    The fast path rounds to the nearest integer in floating point, then cross-multiplies to correct
    an overshoot of one. Only amounts too large for this fall back to slower exact division.
    """
    nearest = F.rint(
        cents.cast("double") * (weight.cast("double") / total_weight)
    ).cast("bigint")
    fast_result = nearest - (nearest * total_weight > cents * weight).cast("int")
    exact_result = F.call_function("div", cents * weight, total_weight)
    return F.when(cents * FLOAT_ERROR < 0.5, fast_result).otherwise(exact_result)


def net_sales(total_gross: ColumnOrName, line_share: ColumnOrName) -> Column:
    """Return the line amount after discount, tax and allocated header fees, rounded to cents.

    The result is null if the discount, tax or share is null. Exact division is slow, so
    floating point is used unless its error could reach a half-cent rounding boundary.
    """
    line_amount = (gross() - F.col("disc_amount") + F.col("tax_amount")).cast(
        "decimal(36,6)"
    )
    fees = net_fees()
    line_cents = line_amount.cast("double") * 100
    fee_cents = fees.cast("double") * column(line_share) * 100
    cents = line_cents + fee_cents
    error_bound = (F.abs(line_cents) + F.abs(fee_cents)) * FLOAT_ERROR
    is_near_boundary = F.abs(cents - F.rint(cents)) + error_bound >= 0.5
    exact_result = F.round(line_amount + prorate(fees, gross(), column(total_gross)), 2)
    fast_result = F.rint(cents).cast("bigint") * F.expr("0.01")
    return to_max_decimal(
        F.when(is_near_boundary, exact_result).otherwise(fast_result), 2
    )


def rounded_cost(cost: ColumnOrName = "cost") -> Column:
    return to_max_decimal(F.round(cost, 2), 2)


def gross_profit(cost: ColumnOrName = "cost") -> Column:
    """Return the document subtotal after discounts and surcharge, minus its unrounded cost."""
    revenue = F.col("sub_total") - F.col("total_disc")
    return to_max_decimal(
        revenue + F.zeroifnull("add_fee") - F.zeroifnull("add_disc") - column(cost), 4
    )
