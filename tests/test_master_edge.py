"""The master on hand-built sources: rollups, KPIs, flags, tiers, checks."""

import pytest
from pyspark.sql import functions as F

from adlens.operators.quality import ValidationError, validate, validation_report
from adlens.operators.scoring import kpi_thresholds
from adlens.plans.master import build_master

from .frames import D, sources

CAMPAIGNS = [
    ("A", "Email", "Loyalty", "North", D(2023, 1, 1), D(2023, 1, 11), 5000),
    ("B", "Display", "Upsell", "South", D(2023, 1, 5), D(2023, 2, 1), 5000),  # conversions, no ads
    ("C", "Referral", "Awareness", "East", D(2023, 2, 1), D(2023, 3, 1), 5000),  # ads, no conversions
    ("D", "Email", "Upsell", "West", D(2023, 3, 1), D(2023, 4, 1), 5000),  # zero clicks
]
ADS = [
    ("A", D(2023, 1, 1), 1000, 20, 50),
    ("A", D(2023, 1, 1), 1000, 30, 50),  # same date: one active day
    ("A", D(2023, 1, 2), 2000, 10, 100),
    ("C", D(2023, 2, 1), 1000, 10, 10),
    ("D", D(2023, 3, 1), 1000, 0, 10),
    ("Z", D(2023, 3, 1), 1000, 10, 10),  # unknown campaign: dropped at the join
]
CONVERSIONS = [
    ("A", D(2023, 1, 1), 3, 300, 100),
    ("A", D(2023, 1, 2), 0, None, None),  # order values 100 and NULL: mean 50
    ("B", D(2023, 1, 5), 2, 100, 50),
    ("D", D(2023, 3, 1), 1, None, 10),  # every revenue NULL: total 0
]


@pytest.fixture(scope="module")
def master(spark):
    return {r["campaign_id"]: r for r in build_master(sources(spark, CAMPAIGNS, ADS, CONVERSIONS)).collect()}


def test_rollups(master):
    a = master["A"]
    assert (a["total_impressions"], a["total_clicks"], float(a["total_spend"]), a["active_days"]) == (4000, 60, 200.0, 2)
    assert a["avg_daily_ctr"] == pytest.approx((0.02 + 0.03 + 0.005) / 3)
    assert (a["total_conversions"], float(a["total_revenue"]), a["avg_order_value"]) == (3, 300.0, 50.0)
    assert float(master["D"]["total_revenue"]) == 0.0
    assert "Z" not in master


def test_kpis(master):
    a = master["A"]
    assert (a["ctr"], a["cvr"], a["cpc"], a["cpa"], a["roas"], a["roi_pct"], a["cpm"], a["revenue_per_click"]) == (
        0.015, 0.05, 3.33, 66.67, 1.5, 50.0, 50.0, 5.0
    )


def test_ads_without_conversions(master):
    c = master["C"]
    assert (c["total_conversions"], float(c["total_revenue"]), c["cvr"], c["roas"]) == (0, 0.0, 0.0, 0.0)
    assert c["cpa"] is None and c["avg_order_value"] is None


def test_zero_clicks(master):
    d = master["D"]
    assert d["ctr"] == 0.0
    assert d["cvr"] is None and d["cpc"] is None and d["revenue_per_click"] is None


def test_no_surviving_ads(master):
    b = master["B"]
    assert b["total_spend"] is None and b["total_revenue"] is None and b["roas"] is None
    assert (b["flag_low_ctr"], b["flag_low_cvr"], b["flag_low_roas"]) == (False, False, False)
    assert b["performance_tier"] == "Poor"


def test_roas_boundary_1_5(master):
    a = master["A"]
    assert a["roas"] == 1.5 and a["flag_low_roas"] is False and a["performance_tier"] == "Below Average"


def test_checks_fail_without_ads_and_raise(spark):
    m = build_master(sources(spark, CAMPAIGNS, ADS, CONVERSIONS))
    report = {r["check"]: (r["status"], r["violations"]) for r in validation_report(m).collect()}
    assert report["No negative spend"] == ("FAIL", 1)
    assert report["No negative revenue"] == ("FAIL", 1)
    assert report["No duplicate campaigns"] == ("PASS", 0)
    assert report["ROAS is numeric"] == ("PASS", 0)
    with pytest.raises(ValidationError):
        validate(m, log=lambda _m: None)
    assert len(validate(m, on_failure="report", log=lambda _m: None)) == 6


def test_more_conversions_than_clicks_fails_cvr_check(spark):
    m = build_master(
        sources(
            spark,
            [("A", "Email", "Loyalty", "North", D(2023, 1, 1), D(2023, 1, 11), 5000)],
            [("A", D(2023, 1, 1), 1000, 2, 50)],
            [("A", D(2023, 1, 1), 5, 300, 60)],
        )
    )
    report = {r["check"]: r["status"] for r in validation_report(m).collect()}
    assert report["CVR between 0 and 1"] == "FAIL"


def test_percentile_is_exact_and_interpolated(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, 0.5), (3.0, None), (4.0, None)], "ctr double, cvr double")
    row = kpi_thresholds(df).first()
    assert (row["ctr_p25"], row["cvr_p25"]) == (1.75, 0.5)
    empty = spark.createDataFrame([(None, None)], "ctr double, cvr double")
    assert tuple(kpi_thresholds(empty).first()) == (None, None)


def test_tiers_at_boundaries(spark):
    from adlens.operators.scoring import performance_tier

    df = spark.createDataFrame([(0.5,), (0.51,), (1.5,), (3.0,), (3.01,), (None,), (-1.0,)], "roas double")
    got = [r[0] for r in df.select(performance_tier(F.col("roas"))).collect()]
    assert got == ["Poor", "Below Average", "Below Average", "Good", "Excellent", "Poor", "Poor"]


def test_equal_ctrs_flag_nobody(spark):
    rows = [(f"C{i}", "Email", "Loyalty", "North", D(2023, 1, 1), D(2023, 1, 11), 5000) for i in range(5)]
    facts = [(f"C{i}", D(2023, 1, 1), 1000, 10, 10) for i in range(5)]
    conv = [(f"C{i}", D(2023, 1, 1), 1, 100, 100) for i in range(5)]
    m = build_master(sources(spark, rows, facts, conv))
    assert m.filter(F.col("flag_low_ctr") | F.col("flag_low_cvr")).count() == 0


def test_kpis_of_known_totals(spark):
    from decimal import Decimal

    from adlens.operators.kpis import compute_kpis

    df = spark.createDataFrame(
        [(142446, 1422, Decimal("6844.18"), 134, Decimal("16245.33"))],
        "total_impressions long, total_clicks long, total_spend decimal(28,2), total_conversions long, "
        "total_revenue decimal(28,2)",
    )
    row = compute_kpis(df).first()
    assert (row["ctr"], row["cvr"], row["cpc"], row["cpa"]) == (0.01, 0.0942, 4.81, 51.08)
    assert (row["roas"], row["roi_pct"], row["cpm"], row["revenue_per_click"]) == (2.37, 137.4, 48.05, 11.42)


def test_threshold_interpolates_a_quarter_of_the_way(spark):
    # 50 values: the 25th percentile sits at position 12.25, between 0.033 and 0.0335.
    values = [0.01 + i * 0.0001 for i in range(12)] + [0.033, 0.0335] + [0.05 + i * 0.001 for i in range(36)]
    df = spark.createDataFrame([(v, v) for v in values], "ctr double, cvr double")
    assert kpi_thresholds(df).first()["ctr_p25"] == 0.033125
