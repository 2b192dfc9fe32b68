"""Exact decimal arithmetic for money and rating averages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _div(a: Column, b: Column) -> Column:
    """Integral division of two non-negative longs (SQL ``a div b``)."""
    return F.call_function("div", a.cast("long"), b.cast("long"))


def mean_half_away_2dp(total: Column, count: Column) -> Column:
    """``round(total / count, 2)`` half away from zero, computed on integers.

    Averaging in floating point and rounding afterwards can move a value that
    sits exactly on a half cent (801/200 = 4.005) to the wrong side; working
    on the integer numerator and denominator keeps the result exact.
    Returns ``decimal(10,2)``; null when ``count`` is 0 or null.
    """
    t = total.cast("long")
    n = count.cast("long")
    pos = _div(t * 200 + n, n * 2)
    neg = -_div(-t * 200 + n, n * 2)
    hundredths = F.when(n.isNull() | (n == 0), F.lit(None)).when(t >= 0, pos).otherwise(neg)
    return (hundredths.cast("decimal(20,0)") / F.lit(100)).cast("decimal(10,2)")


def as_long(value: Column) -> Column:
    """A whole decimal as a long; values beyond the long range become its ends."""
    low, high = (F.lit(v).cast("decimal(38,0)") for v in (-(1 << 63), (1 << 63) - 1))
    whole = value.cast("decimal(38,0)")
    return F.when(whole.isNotNull(), F.greatest(low, F.least(high, whole)).cast("long"))


def nonzero_or_null(col: Column) -> Column:
    """Null when the value is 0 (the service shows a zero mean as no rating)."""
    return F.when(col != 0, col)


def discounted_price(price: Column, discount_pct: Column) -> Column:
    """``price * (1 - pct/100)`` exact, rounded half away from zero to cents."""
    factor = (F.lit(100).cast("decimal(5,2)") - discount_pct) / F.lit(100)
    return F.round(price * factor, 2).cast("decimal(10,2)")


def discounted_price_or_list(price: Column, discount_pct: Column) -> Column:
    """Discounted price, falling back to the list price when the discount is
    null or the result is 0.00, as the listing endpoints do."""
    d = discounted_price(price, discount_pct)
    return F.when(discount_pct.isNull() | (d == 0), price).otherwise(d)


def round_half_up_int(col: Column) -> Column:
    """Round a decimal or double half away from zero to an integer."""
    return F.round(col, 0).cast("long")
