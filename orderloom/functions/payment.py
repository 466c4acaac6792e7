"""Payment method classification and the amounts shown on shipping labels."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.columns import ColumnOrName, column

# The payment method that rules out cash on delivery (COD), and LIKE patterns for COD methods.
PREPAID_METHOD = "NON COD"
COD_PATTERNS = ("Cash_on_Delivery", "CashOnDelivery", "%COD%", "%Bayar di Tempat%")

# Sales channels whose total is the amount paid on the marketplace, per label layout.
MARKETPLACE_SOURCES = (64,)
BUNDLE_LAYOUT_MARKETPLACE_SOURCES = (64, 128, 131076)

# Sales channel for manually entered orders, which have no marketplace amounts.
BACK_OFFICE_SOURCE = 1


def is_cash_on_delivery(
    payment_method: ColumnOrName = "payment_method", is_cod: ColumnOrName = "is_cod"
) -> Column:
    """Check whether an order is COD. Never null; matching is case- and whitespace-sensitive."""
    method = column(payment_method)
    case_expr = F.when(method == PREPAID_METHOD, False).when(column(is_cod), True)
    for pattern in COD_PATTERNS:
        case_expr = case_expr.when(method.like(pattern), True)
    return case_expr.otherwise(False)


def cod_class(
    payment_method: ColumnOrName = "payment_method", is_cod: ColumnOrName = "is_cod"
) -> Column:
    return F.when(is_cash_on_delivery(payment_method, is_cod), "cod").otherwise(
        "non cod"
    )


def _when_source_in(
    sources: Sequence[int], then: ColumnOrName, otherwise: ColumnOrName
) -> Column:
    return F.when(F.col("source").isin(*sources), column(then)).otherwise(
        column(otherwise)
    )


def order_total(marketplace_sources: Sequence[int] = MARKETPLACE_SOURCES) -> Column:
    """Return the total to print on the label. Requires the order header columns."""
    return _when_source_in(marketplace_sources, "total_amount_mp", "grand_total")


def marketplace_amount() -> Column:
    """Return the amount paid to the marketplace, defaulting to grand total plus buyer shipping."""
    return F.coalesce(
        "total_amount_mp", F.col("grand_total") + F.col("buyer_shipping_cost")
    )


def bundle_layout_amounts() -> dict[str, Column]:
    """Return the bundle layout's three amount columns. Requires the order header columns."""
    back_office = [BACK_OFFICE_SOURCE]
    return {
        "total": order_total(BUNDLE_LAYOUT_MARKETPLACE_SOURCES),
        "total_amount_mp": _when_source_in(
            back_office, "grand_total", F.zeroifnull("total_amount_mp")
        ),
        "buyer_shipping_cost": _when_source_in(
            back_office, "shipping_cost", "buyer_shipping_cost"
        ),
    }
