"""Exact money arithmetic and the payout rules of the two marts.

All money stays ``decimal``; literals are ``Decimal`` so no double ever enters a sum, and
values are rounded half away from zero to cents once, when stored.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(14,2)"

# Share of an order's value kept by the platform as processing fee.
PROCESSING_FEE_RATE = Decimal("0.25")
# Share of tips passed on to the courier.
COURIER_TIP_SHARE = Decimal("0.95")

# Courier payout tiers by mean monthly rating r: (lower bound of r, percent of order value, minimum payout).
# r < 4: 5% / 100; 4 <= r < 4.5: 7% / 150; 4.5 <= r < 4.9: 8% / 175; r >= 4.9: 10% / 200.
COURIER_TIERS = (
    (Decimal("0"), Decimal("0.05"), Decimal("100")),
    (Decimal("4"), Decimal("0.07"), Decimal("150")),
    (Decimal("4.5"), Decimal("0.08"), Decimal("175")),
    (Decimal("4.9"), Decimal("0.10"), Decimal("200")),
)


def dec(value: str | Decimal) -> Column:
    return F.lit(Decimal(value))


def to_money(c: Column) -> Column:
    """Round to cents (half away from zero) and store as ``decimal(14,2)``."""
    return c.cast(MONEY_TYPE)


def rating_tier(rate_sum: Column, rate_count: Column) -> Column:
    """Index (0-3) of the payout tier for mean rating ``rate_sum / rate_count``.

    Compared in integers, so a mean such as 4.896 (shown rounded as 4.90) still earns the
    4.5-4.9 tier: r >= b  <=>  sum * den(b) >= num(b) * count.
    """
    s = rate_sum.cast("bigint")
    n = rate_count.cast("bigint")
    return (F.when(s * 10 >= n * 49, 3)
            .when(s * 2 >= n * 9, 2)
            .when(s >= n * 4, 1)
            .otherwise(0))


def tier_percent(tier: Column) -> Column:
    expr = F.lit(None).cast("decimal(3,2)")
    for i, (_, pct, _) in enumerate(COURIER_TIERS):
        expr = F.when(tier == i, dec(pct)).otherwise(expr)
    return expr


def tier_minimum(tier: Column) -> Column:
    expr = F.lit(None).cast("decimal(5,0)")
    for i, (_, _, minimum) in enumerate(COURIER_TIERS):
        expr = F.when(tier == i, dec(minimum)).otherwise(expr)
    return expr


def int_div(a: Column, b: Column) -> Column:
    """Exact floor division of non-negative ``bigint`` columns."""
    return ((a - F.pmod(a, b)) / b).cast("bigint")


def rounded_mean(rate_sum: Column, rate_count: Column) -> Column:
    """Mean of integers rounded half up to 0.01, as ``decimal(3,2)``, computed exactly.

    round(s / n, 2) = floor((200 s + n) / (2 n)) / 100 for s, n >= 0.
    """
    s = rate_sum.cast("bigint")
    n = rate_count.cast("bigint")
    hundredths = int_div(s * 200 + n, n * 2)
    return (hundredths.cast("decimal(18,0)") / F.lit(Decimal(100))).cast("decimal(3,2)")
