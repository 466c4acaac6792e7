"""Tests that compare fee allocation with exact rational arithmetic."""

import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.errors import ArithmeticException

from orderloom.functions.money import FEES
from orderloom.plans.sales.amounts import fee_allocation_cents, line_net_sales
from orderloom.plans.sales.listing import sales_list_orders


def write_orders(tenant, orders):
    """Write tenant tables for orders given as (fees, [(price, quantity), ...])."""
    defaults = {"is_paid": True, "transaction_date": "2024-06-01", "location_id": 1}
    headers = [
        {"salesorder_id": n, "salesorder_no": str(n), **defaults, **fees}
        for n, (fees, _) in enumerate(orders)
    ]
    lines = [
        {
            "salesorder_id": n,
            "price": price,
            "qty_in_base": qty,
            "disc_amount": 0,
            "tax_amount": 0,
        }
        for n, (_, order_lines) in enumerate(orders)
        for price, qty in order_lines
    ]
    lines = [
        line | {"salesorder_detail_id": n, "item_id": 1} for n, line in enumerate(lines)
    ]
    return tenant(
        salesorder_header=headers,
        salesorder_detail=lines,
        item=[{"item_id": 1}],
        master_data=[{"master_id": 1, "kind": "location"}],
    )


def column(df, name):
    return [row[name] for row in df.orderBy("salesorder_detail_id").collect()]


def exact_net_sales(orders):
    for fees, lines in orders:
        gross_amounts = [Fraction(price) * Fraction(qty) for price, qty in lines]
        for gross in gross_amounts:
            if not sum(gross_amounts):
                yield None
                continue
            net = gross + Fraction(fees["add_fee"]) * gross / sum(gross_amounts)
            cents = math.floor(abs(net) * 100 + Fraction(1, 2))
            yield Decimal(cents if net > 0 else -cents).scaleb(-2)


def test_fee_split_across_three_equal_lines_keeps_cent_precision(spark, tenant):
    df = line_net_sales(
        spark, write_orders(tenant, [({"add_fee": 100000}, [(10, 1)] * 3)])
    )
    assert column(df, "net_sales") == [Decimal("33343.33")] * 3


def test_net_sales_is_rounded_from_the_exact_value(spark, tenant):
    high_price = "1000000000000.00"
    orders = [
        ({"add_fee": "0.01"}, [("1.00", "1"), ("1.00", "1")]),
        ({"add_fee": "-0.01"}, [("1.00", "-1"), ("1.00", "-1")]),
        (
            {"add_fee": "0.01"},
            [(high_price, "1"), (high_price, "1"), ("0.01", "0.0001")],
        ),
        (
            {"add_fee": "-0.01"},
            [(high_price, "1"), (high_price, "1"), ("-0.01", "0.0001")],
        ),
        (
            {"add_fee": "0.01"},
            [(high_price, "-1"), (high_price, "-1"), ("0.01", "0.0001")],
        ),
        ({"add_fee": "0"}, [("2.01", "0.5")]),
        ({"add_fee": "0.03"}, [("9999999999999999.99", "1000"), ("0.01", "1")]),
        ({"add_fee": "5"}, [("3", "1"), ("3", "-1")]),
    ]
    rng = random.Random(5)

    def rand_decimal(digits, scale):
        return Decimal(rng.randint(-(10**digits) // 9, 10**digits)).scaleb(-scale)

    for _ in range(1500):
        digits = rng.choice([1, 2, 6, 11])
        lines = [
            (rand_decimal(digits, 2), rand_decimal(2, rng.choice([0, 1, 4])))
            for _ in range(3)
        ]
        orders.append(
            (
                {"add_fee": rand_decimal(digits, 2)},
                rng.choices(lines, k=rng.randint(1, 4)),
            )
        )

    df = line_net_sales(spark, write_orders(tenant, orders))
    assert column(df, "net_sales") == list(exact_net_sales(orders))


def test_net_sales_is_exact_when_a_sale_and_a_return_nearly_cancel(spark, tenant):
    rng = random.Random(7)
    orders = [({"add_fee": "100000"}, [("1000000.00", "1"), ("999999.99", "-1")])]
    for _ in range(300):
        price, fee, gap = (
            Decimal(rng.randint(1, 10**digits)).scaleb(-2) for digits in (13, 11, 1)
        )
        orders.append(
            ({"add_fee": rng.choice([fee, -fee])}, [(price, "1"), (price + gap, "-1")])
        )
    folder = write_orders(tenant, orders)
    expected = list(exact_net_sales(orders))
    assert expected[0] == Decimal("10000001000000.00")
    assert column(line_net_sales(spark, folder), "net_sales") == expected
    assert sorted(
        row.net_sales for row in sales_list_orders(spark, folder).collect()
    ) == sorted(expected)


def test_net_sales_raises_on_decimal_overflow(spark, tenant):
    high_price = "9999999999999999"
    orders = [
        (
            {"add_fee": "100000000"},
            [(f"{high_price}.99", "1"), (f"{high_price}.98", "-1")],
        )
    ]
    with pytest.raises(ArithmeticException):
        line_net_sales(spark, write_orders(tenant, orders)).collect()


def test_null_discount_propagates_to_net_sales_but_not_line_total(spark, tenant):
    line = {"salesorder_id": 1, "price": "2.50", "qty_in_base": 1, "tax_amount": 0}
    folder = tenant(
        salesorder_header=[{"salesorder_id": 1}],
        salesorder_detail=[line | {"salesorder_detail_id": 1}],
    )
    (row,) = line_net_sales(spark, folder).collect()
    assert (row.share, row.service_fee, row.line_total, row.net_sales) == (
        1.0,
        0.0,
        3,
        None,
    )


def test_leftover_cents_are_allocated_by_largest_remainder(spark, tenant):
    orders = [
        ({"add_fee": "1.00"}, [(1, 1), (1, 1), (1, 1)]),
        ({"add_fee": "-0.10"}, [(1, 1), (2, 1), (4, 1), (5, -1)]),
        ({"add_fee": "0.03"}, [(0, 1), (None, 1)]),
    ]
    df = fee_allocation_cents(spark, write_orders(tenant, orders))
    assert [fee * 100 for fee in column(df, "add_fee")] == [
        34,
        33,
        33,
        -1,
        -3,
        -6,
        0,
        2,
        1,
    ]


def exact_cents(fee, lines):
    weights = [max(price * qty, 0) for price, qty in lines]
    weights = weights if any(weights) else [1] * len(lines)
    cents = int(abs(fee) * 100)
    shares, remainders = map(
        list, zip(*(divmod(cents * w, sum(weights)) for w in weights))
    )
    for index in sorted(range(len(lines)), key=lambda n: -remainders[n])[
        : cents - sum(shares)
    ]:
        shares[index] += 1
    assert sum(shares) == cents
    return [share if fee > 0 else -share for share in shares]


def test_allocated_cents_are_exact_for_fees_of_any_size(spark, tenant):
    rng = random.Random(6)
    orders = [
        (
            {
                fee: Decimal(rng.randint(-99, 10 ** rng.randint(2, 17))).scaleb(-2)
                for fee in FEES
            },
            [
                (rng.randint(-5, 10**6), rng.randint(0, 3))
                for _ in range(rng.randint(1, 30))
            ],
        )
        for _ in range(100)
    ]
    df = fee_allocation_cents(spark, write_orders(tenant, orders))
    allocations = df.orderBy("salesorder_detail_id").collect()
    for fee in FEES:
        expected = [
            share for fees, lines in orders for share in exact_cents(fees[fee], lines)
        ]
        assert [row[fee] * 100 for row in allocations] == expected
