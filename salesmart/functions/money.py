"""Exact money arithmetic.

Prices are ``decimal(15,4)``, discount rates ``decimal(5,4)``.  Each step of the
revenue waterfall is cast to the narrowest exact decimal type, so a chain of
three multiplications never reaches Spark's 38-digit limit, where it would
silently drop scale.  Ratios and percentages are doubles, computed once from
exact totals.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


GROSS_TOTAL = "decimal(18,2)"
NET_INVOICE = "decimal(25,6)"
POST_RATE = "decimal(6,4)"
NET_SALES = "decimal(33,10)"
MILLIONS = "decimal(18,2)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def gross_total(quantity: str | Column, price: str | Column) -> Column:
    """quantity x unit price, rounded to cents half away from zero."""
    return F.round(_col(quantity) * _col(price), 2).cast(GROSS_TOTAL)


def less_rate(amount: str | Column, rate: str | Column, out_type: str) -> Column:
    """amount x (1 - rate), exact.

    The one is a ``decimal(1,0)`` literal, which keeps ``1 - rate`` at the rate's
    own scale instead of widening it to an integer's ten digits.
    """
    one = F.lit(Decimal(1))
    return (_col(amount) * (one - _col(rate))).cast(out_type)


def in_millions(total: str | Column) -> Column:
    """An exact total in millions, rounded to two places half away from zero.

    Rounding the total to the nearest 10,000 before scaling is the same rounding
    done once; dividing first would round twice.
    """
    return (F.round(_col(total), -4) / F.lit(1_000_000)).cast(MILLIONS)


def percent_of(part: str | Column, whole: str | Column) -> Column:
    """part x 100 / whole as a double; null when whole is zero or null."""
    return F.try_divide(_col(part).cast("double") * F.lit(100.0), _col(whole).cast("double"))


def change_percent(current: str | Column, previous: str | Column) -> Column:
    """(current - previous) x 100 / previous as a double; null when previous is zero or null."""
    return F.try_divide(
        (_col(current) - _col(previous)).cast("double") * F.lit(100.0), _col(previous).cast("double")
    )
