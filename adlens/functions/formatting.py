"""Text labels of the dashboard and chart annotations.

``fmt`` writes a double with a fixed number of decimals, rounding the exact
binary value half to even (Java's ``DecimalFormat`` does this, as does
Python's ``format``), so ``0.125`` becomes ``0.12``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fmt(x: Column, digits: int, thousands: bool = False) -> Column:
    """Fixed-point text of ``x``; NULL stays NULL."""
    if thousands:
        return F.format_number(x, digits)
    pattern = "0" if digits == 0 else "0." + "0" * digits
    return F.call_function("format_number", x, F.lit(pattern))


def money_label(x: Column, digits: int = 0, thousands: bool = True) -> Column:
    """``$1,235`` style label."""
    return F.concat(F.lit("$"), fmt(x, digits, thousands))


def percent_label(fraction: Column, digits: int = 2) -> Column:
    """``4.10%`` style label of a fraction."""
    return F.concat(fmt(fraction * F.lit(100.0), digits), F.lit("%"))


def multiple_label(x: Column, digits: int = 2) -> Column:
    """``2.50x`` style label of a ratio."""
    return F.concat(fmt(x, digits), F.lit("x"))
