"""The eight campaign KPIs.

Each KPI divides two campaign totals as doubles (a decimal quotient would
already be rounded), multiplies after dividing, and rounds with ``rnd``.  A
KPI is NULL when its denominator is zero or NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.rounding import rnd, safe_divide


def ctr(clicks: Column, impressions: Column) -> Column:
    """Click-through rate, a fraction, four places."""
    return rnd(safe_divide(clicks, impressions), 4)


def cvr(conversions: Column, clicks: Column) -> Column:
    """Conversion rate per click, four places."""
    return rnd(safe_divide(conversions, clicks), 4)


def cpc(spend: Column, clicks: Column) -> Column:
    """Cost per click, two places."""
    return rnd(safe_divide(spend, clicks), 2)


def cpa(spend: Column, conversions: Column) -> Column:
    """Cost per acquisition, two places."""
    return rnd(safe_divide(spend, conversions), 2)


def roas(revenue: Column, spend: Column) -> Column:
    """Return on ad spend, two places."""
    return rnd(safe_divide(revenue, spend), 2)


def roi_pct(revenue: Column, spend: Column) -> Column:
    """Return on investment in percent, one place; may be negative.

    ``revenue - spend`` is taken exactly on the decimals first.
    """
    return rnd(safe_divide(revenue - spend, spend) * F.lit(100.0), 1)


def cpm(spend: Column, impressions: Column) -> Column:
    """Cost per thousand impressions, two places."""
    return rnd(safe_divide(spend, impressions) * F.lit(1000.0), 2)


def revenue_per_click(revenue: Column, clicks: Column) -> Column:
    """Revenue per click, two places."""
    return rnd(safe_divide(revenue, clicks), 2)


KPI_COLUMNS = ["ctr", "cvr", "cpc", "cpa", "roas", "roi_pct", "cpm", "revenue_per_click"]


def compute_kpis(df: DataFrame) -> DataFrame:
    """Add the eight KPIs, in order, from a campaign's totals."""
    imp, clk, spend = F.col("total_impressions"), F.col("total_clicks"), F.col("total_spend")
    conv, rev = F.col("total_conversions"), F.col("total_revenue")
    return df.select(
        "*",
        ctr(clk, imp).alias("ctr"),
        cvr(conv, clk).alias("cvr"),
        cpc(spend, clk).alias("cpc"),
        cpa(spend, conv).alias("cpa"),
        roas(rev, spend).alias("roas"),
        roi_pct(rev, spend).alias("roi_pct"),
        cpm(spend, imp).alias("cpm"),
        revenue_per_click(rev, clk).alias("revenue_per_click"),
    )
