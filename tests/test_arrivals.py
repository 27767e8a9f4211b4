"""Arrival-lag buckets on hand-built rows."""

import datetime as dt
from decimal import Decimal

from adlens import schemas
from adlens.operators.arrivals import arrival_lag


def test_lag_bucket_edges(spark):
    day = dt.date(2023, 1, 1)
    lags = [None, -1, 0, 1, 2, 7, 8, 30, 31, 90, 91]
    ads = spark.createDataFrame(
        [
            ("A", 1, None if lag is None else day, 10, 1, Decimal("1.00"),
             dt.datetime(2023, 1, 1, 23, 59) + dt.timedelta(days=0 if lag is None else lag))
            for lag in lags
        ],
        schemas.AD_PERFORMANCE,
    )
    conv = spark.createDataFrame([("A", day, 1, None, None, dt.datetime(2023, 1, 2, 0, 1))], schemas.CONVERSIONS)
    got = {(r["source"], r["lag"]): (r["rows"], r["amount"]) for r in arrival_lag(ads, conv).collect()}
    assert got == {
        ("ad_performance", "no date"): (1, Decimal("1.00")),
        ("ad_performance", "before date"): (1, Decimal("1.00")),
        ("ad_performance", "0-1 days"): (2, Decimal("2.00")),
        ("ad_performance", "2-7 days"): (2, Decimal("2.00")),
        ("ad_performance", "8-30 days"): (2, Decimal("2.00")),
        ("ad_performance", "31-90 days"): (2, Decimal("2.00")),
        ("ad_performance", "over 90 days"): (1, Decimal("1.00")),
        ("conversions", "0-1 days"): (1, Decimal("0.00")),
    }
    shares = [r["pct_rows"] for r in arrival_lag(ads, conv).collect() if r["source"] == "ad_performance"]
    assert abs(sum(shares) - 100.0) < 0.05
