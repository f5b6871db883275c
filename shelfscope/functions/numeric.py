"""Exact rounding, clamping and guarded arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE = "decimal(38,0)"


def int_div(a: Column, b: Column) -> Column:
    """Integer division truncating toward zero, exact on longs and integral decimals."""
    return F.call_function("div", a, b)


def round_ratio_half_up(num: Column, den: Column, scale: int) -> Column:
    """``round(num / den, scale)`` half away from zero, computed exactly, as a double.

    ``num`` and ``den`` are integral and ``den > 0``. The quotient is rounded by integer
    division, so no binary or 6-digit decimal intermediate can move a tie.
    """
    n = num.cast(WIDE) * F.lit(10**scale).cast(WIDE)
    d = den.cast(WIDE)
    units = F.when(n >= 0, int_div(n * 2 + d, d * 2)).otherwise(-int_div(-n * 2 + d, d * 2))
    return units.cast("double") / F.lit(float(10**scale))


def round_ratio_units(num: Column, den: Column, scale: int) -> Column:
    """Like :func:`round_ratio_half_up` but returns the rounded value in units of 10^-scale."""
    n = num.cast(WIDE) * F.lit(10**scale).cast(WIDE)
    d = den.cast(WIDE)
    return F.when(n >= 0, int_div(n * 2 + d, d * 2)).otherwise(-int_div(-n * 2 + d, d * 2))


def cap(x: Column, upper: Column) -> Column:
    """``upper`` when ``x > upper``, else ``x``; a NULL ``x`` stays NULL."""
    return F.when(x > upper, upper).otherwise(x)


def floor_at_zero(x: Column) -> Column:
    """0 when ``x < 0``, else ``x``; NULL stays NULL."""
    return F.when(x < 0, F.lit(0.0)).otherwise(x)


def not_true(c: Column) -> Column:
    """SQL ``c IS NOT TRUE``: NULL counts as not true."""
    return ~c.eqNullSafe(True)


def is_true(c: Column) -> Column:
    """SQL ``c IS TRUE``."""
    return c.eqNullSafe(True)


def two_decimals_text(x: Column) -> Column:
    """Print a double with two decimals, rounding its exact binary value half to even.

    ``format_number`` with a ``0.00`` pattern formats the exact binary value with
    half-even rounding and no grouping, which is how the quote prints money.
    """
    return F.call_function("format_number", x, F.lit("0.00"))
