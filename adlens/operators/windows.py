"""Ordering, ranking and window operators shared by the reports.

Each window runs over an aggregate that is small by construction (channels,
months, region-channel pairs, distinct ROAS levels per channel) or over the
k rows of a top-k, never over all campaign rows in one partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.rounding import ratio_half_up, units


def sort_key(name: str, direction: str = "asc") -> Column:
    """A sort key with NULLs last in either direction."""
    if direction == "asc":
        return F.asc_nulls_last(name)
    if direction == "desc":
        return F.desc_nulls_last(name)
    raise ValueError(f"direction must be 'asc' or 'desc', not {direction!r}")


def order(df: DataFrame, *keys: tuple[str, str] | str) -> DataFrame:
    """Order by one or more keys in mixed directions, NULLs last.

    A key is a column name (ascending) or a ``(name, 'asc'|'desc')`` pair.
    """
    cols = [sort_key(k) if isinstance(k, str) else sort_key(*k) for k in keys]
    return df.orderBy(*cols)


def top_k(df: DataFrame, key: str, k: int, tie_breaker: str | None = None) -> DataFrame:
    """The k rows with the highest ``key`` (NULLs last), ties by
    ``tie_breaker`` ascending; a distributed top-k, no global sort."""
    keys = [(key, "desc")] + ([(tie_breaker, "asc")] if tie_breaker else [])
    return order(df, *keys).limit(k)


def bottom_k(df: DataFrame, key: str, k: int, tie_breaker: str | None = None) -> DataFrame:
    """The k rows with the lowest ``key`` (NULLs last)."""
    keys = [(key, "asc")] + ([(tie_breaker, "asc")] if tie_breaker else [])
    return order(df, *keys).limit(k)


def rank_desc(metric: str) -> Column:
    """Rank with gaps, highest first, NULLs after all others (ties share)."""
    return F.rank().over(Window.orderBy(F.desc_nulls_last(metric))).cast("int")


def running_total(
    df: DataFrame, value: str, by: str, order_by: str, out: str, descending: bool = True
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same ``by`` group
    whose ``order_by`` comes at or before this row's (a ``RANGE`` frame, so
    ties share one total; NULL ``order_by`` rows come last and see the whole
    group).  NULL groups and NULL values are handled like any other value.

    The window runs over one row per (group, order value), which is then
    joined back null-safely, so no task receives all rows of a group.
    """
    levels = df.groupBy(by, order_by).agg(F.sum(value).alias("_level_total"))
    direction = F.desc_nulls_last(order_by) if descending else F.asc_nulls_last(order_by)
    frame = Window.partitionBy(by).orderBy(direction).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = levels.select(
        F.col(by).alias("_rt_by"),
        F.col(order_by).alias("_rt_order"),
        F.sum("_level_total").over(frame).alias(out),
    )
    condition = df[by].eqNullSafe(running["_rt_by"]) & df[order_by].eqNullSafe(running["_rt_order"])
    return df.join(running, condition, "left").drop("_rt_by", "_rt_order")


def period_change(value: str, order_by: str) -> tuple[Column, Column, Column]:
    """(previous, difference, percent change) of ``value`` against the
    previous row present in ``order_by`` order (NULL key last).

    The difference is NULL on the first row; the percent, rounded half away
    from zero to one place from exact money values, is NULL after a zero.
    """
    previous = F.lag(value).over(Window.orderBy(F.asc_nulls_last(order_by)))
    delta = F.col(value) - previous
    percent = ratio_half_up(units(delta, 2) * F.lit(100), units(previous, 2), 1)
    return previous, delta, percent


def ntile_of_position(position: Column, total: Column, buckets: int = 4) -> Column:
    """``NTILE(buckets)`` of row ``position`` (1-based) among ``total`` rows.

    With ``a = n div k`` and ``m = n mod k``, the first ``m`` buckets hold
    ``a + 1`` rows and the rest ``a``.  Computing the bucket from the count
    avoids a window over all rows in one partition.
    """
    k = F.lit(buckets)
    a = F.floor(total / k).cast("long")
    m = (total % k).cast("long")
    big = m * (a + 1)
    first = F.floor((position - 1) / (a + 1)) + 1
    rest = m + F.floor(F.try_divide((position - 1 - big).cast("double"), a.cast("double"))) + 1
    return F.when(position <= big, first).otherwise(rest).cast("int")


def share_of_group(value: str, by: str, digits: int = 1) -> Column:
    """``value`` as a percent of its ``by`` group's total, rounded half away
    from zero from exact money values; NULL when the total is 0 or NULL.
    Meant for a frame that is already aggregated per group member."""
    group_total = F.sum(value).over(Window.partitionBy(by))
    return ratio_half_up(units(F.col(value), 2) * F.lit(100), units(group_total, 2), digits)


def best_and_worst(df: DataFrame, key: str, metric: str) -> DataFrame:
    """One row: the ``key`` with the highest and the lowest ``metric``
    (``best``, ``worst``); NULL metrics are skipped and ties go to the key
    first in ascending order."""
    rows = df.filter(F.col(key).isNotNull() & F.col(metric).isNotNull())
    return rows.agg(
        F.min_by(F.col(key), F.struct(-F.col(metric), F.col(key))).alias("best"),
        F.min_by(F.col(key), F.struct(F.col(metric), F.col(key))).alias("worst"),
    )
