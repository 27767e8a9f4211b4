"""The two rounding regimes of the analysis, plus exact ratio rounding.

* ``rnd`` is the rounding of the campaign KPIs: scale the double by 10^d,
  round to the nearest integer with ties to even, and scale back.  This is
  neither Spark's ``round`` (half up on the decimal expansion) nor ``bround``
  (half even on the decimal expansion), and the flags and tiers depend on it.
* ``half_up`` and ``ratio_half_up`` are the rounding of the reports: exact
  decimal values rounded half away from zero.  Quotients are rounded from
  their exact integer numerator and denominator, so no intermediate
  precision loss can move a value across a tie.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def rnd(x: Column, digits: int) -> Column:
    """Round a double half to even after scaling by 10^digits.

    ``0.125``, ``0.545`` and ``0.575`` at two places give ``0.12``, ``0.55``
    and ``0.57``.  Adding ``0.0`` turns a negative zero into zero.
    """
    scale = float(10**digits)
    return F.rint(x.cast("double") * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Double quotient that is NULL when the denominator is zero or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def half_up(x: Column, digits: int) -> Column:
    """Round an exact decimal half away from zero to ``digits`` places."""
    return F.round(x, digits)


def exact_decimal(x: Column, scale: int, precision: int = 38) -> Column:
    """The exact decimal a KPI double stands for.

    KPIs are doubles rounded to ``scale`` places; casting rounds the binary
    value back to the decimal it was rounded to.
    """
    return x.cast(f"decimal({precision},{scale})")


def units(x: Column, scale: int) -> Column:
    """An exact decimal with at most ``scale`` places as an integer count of
    10^-scale units (for example dollars to cents)."""
    factor = F.lit(Decimal(10) ** scale).cast(f"decimal({scale + 1},0)")
    return (x * factor).cast("decimal(38,0)")


def ratio_half_up(numerator_units: Column, denominator_units: Column, digits: int) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``digits``
    places, computed exactly from integer operands.

    With integers ``n`` and ``d``, the result in units of 10^-digits is
    ``sign(n / d) * ((2 * |n| * 10^digits + |d|) div (2 * |d|))``.  NULL when
    the denominator is zero or NULL.  Returns ``decimal(38, digits)``.
    """
    n = numerator_units.cast("decimal(38,0)")
    d = F.abs(denominator_units.cast("decimal(38,0)"))
    top = F.abs(n) * F.lit(2 * 10**digits) + d
    magnitude = F.call_function("div", top, d * F.lit(2))
    negative = (n < 0) != (denominator_units < 0)
    signed = F.when(negative, -magnitude).otherwise(magnitude)
    step = F.lit(Decimal(1).scaleb(-digits))
    return F.when(d != 0, (signed * step).cast(f"decimal(38,{digits})"))
