"""Date keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_key(d: Column) -> Column:
    """Year and month of a date as ``yyyy-MM`` text."""
    return F.date_format(d, "yyyy-MM")
