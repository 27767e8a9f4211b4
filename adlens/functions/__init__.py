"""Column-level helpers: rounding, safe division, labels and date keys."""

from adlens.functions.dates import month_key
from adlens.functions.formatting import fmt, money_label, multiple_label, percent_label
from adlens.functions.rounding import (
    exact_decimal,
    half_up,
    ratio_half_up,
    rnd,
    safe_divide,
    units,
)

__all__ = [
    "exact_decimal",
    "fmt",
    "half_up",
    "money_label",
    "month_key",
    "multiple_label",
    "percent_label",
    "ratio_half_up",
    "rnd",
    "safe_divide",
    "units",
]
