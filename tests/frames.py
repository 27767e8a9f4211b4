"""Small hand-built inputs for edge-case tests (all values are made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from adlens import schemas
from adlens.sources.readers import Sources

D = dt.date
TS = dt.datetime(2023, 3, 1, 12, 0, 0)


def money(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def campaigns(spark, rows):
    """rows: (id, channel, type, region, start, end, budget)."""
    data = [
        (cid, f"{region} {channel} {ctype} {cid}", channel, ctype, region, start, end, money(budget))
        for cid, channel, ctype, region, start, end, budget in rows
    ]
    return spark.createDataFrame(data, schemas.CAMPAIGNS)


def ads(spark, rows):
    """rows: (id, date, impressions, clicks, spend)."""
    data = [(cid, 1, d, imp, clk, money(spend), TS) for cid, d, imp, clk, spend in rows]
    return spark.createDataFrame(data, schemas.AD_PERFORMANCE)


def conversions(spark, rows):
    """rows: (id, date, conversions, revenue, avg_order_value)."""
    data = [(cid, d, n, money(rev), money(aov), TS) for cid, d, n, rev, aov in rows]
    return spark.createDataFrame(data, schemas.CONVERSIONS)


def sources(spark, camp_rows, ad_rows, conv_rows):
    segments = spark.createDataFrame([], schemas.AUDIENCE_SEGMENTS)
    return Sources(campaigns(spark, camp_rows), ads(spark, ad_rows), conversions(spark, conv_rows), segments)


def master_rows(spark, rows):
    """A master frame from dicts; unspecified columns get plain defaults."""
    defaults = {
        "campaign_name": "name",
        "channel": "Email",
        "campaign_type": "Awareness",
        "region": "North",
        "start_date": D(2023, 1, 1),
        "end_date": D(2023, 2, 1),
        "budget_usd": money(1000),
        "duration_days": 31,
        "total_impressions": 1000,
        "total_clicks": 10,
        "total_spend": money(100),
        "avg_daily_ctr": 0.01,
        "active_days": 3,
        "total_conversions": 1,
        "total_revenue": money(200),
        "avg_order_value": 200.0,
        "ctr": 0.01,
        "cvr": 0.1,
        "cpc": 10.0,
        "cpa": 100.0,
        "roas": 2.0,
        "roi_pct": 100.0,
        "cpm": 100.0,
        "revenue_per_click": 20.0,
        "flag_low_ctr": False,
        "flag_low_cvr": False,
        "flag_low_roas": False,
        "underperforming_flags": 0,
        "performance_tier": "Good",
    }
    data = []
    for r in rows:
        full = dict(defaults, **r)
        for key in ("budget_usd", "total_spend", "total_revenue"):
            full[key] = money(full[key]) if not isinstance(full[key], Decimal) else full[key]
        data.append(tuple(full[c] for c in schemas.MASTER_COLUMNS))
    return spark.createDataFrame(data, schemas.MASTER)
