"""Reports and analyses on hand-built masters."""

import datetime as dt

from pyspark.sql import functions as F

from adlens.plans import insights, reports

from .frames import D, master_rows


def test_no_underperformer_gives_null_in_summary_and_zero_in_dashboard(spark):
    m = master_rows(spark, [{"campaign_id": "A"}, {"campaign_id": "B", "underperforming_flags": 1}])
    assert reports.kpi_summary(m).first()["underperforming_campaigns"] is None
    dash = {r["metric"]: r["value"] for r in insights.kpi_dashboard(m).collect()}
    assert dash["Underperforming"] == "0 campaigns"
    assert dash["Total Spend ($)"] == "$200"
    assert dash["Overall ROAS"] == "2.00x"
    assert dash["Avg CTR"] == "1.00%"


def test_twelve_campaigns_quartiles(spark):
    m = master_rows(spark, [{"campaign_id": f"C{i:02d}", "roas": 10.0 - i * 0.5} for i in range(12)])
    got = [r["roas_quartile"] for r in reports.top_campaigns(m).collect()]
    assert got == [1, 1, 1, 2, 2, 2, 3, 3, 3, 4]


def test_ntile_matches_definition(spark):
    for n in range(1, 23):
        m = master_rows(spark, [{"campaign_id": f"C{i:02d}", "roas": float(100 - i)} for i in range(n)])
        got = [r["roas_quartile"] for r in reports.top_campaigns(m).collect()]
        sizes = [n // 4 + (1 if b < n % 4 else 0) for b in range(4)]
        want = [b + 1 for b in range(4) for _ in range(sizes[b])][:10]
        assert got == want, n


def test_month_gap_compares_with_last_month_present(spark):
    m = master_rows(
        spark,
        [
            {"campaign_id": "A", "start_date": D(2023, 1, 3), "total_revenue": 100},
            {"campaign_id": "B", "start_date": D(2023, 3, 9), "total_revenue": 150},
            {"campaign_id": "C", "start_date": None, "total_revenue": 0},
        ],
    )
    rows = reports.monthly_trend(m).collect()
    assert [r["month"] for r in rows] == ["2023-01", "2023-03", None]
    assert rows[0]["mom_revenue_delta"] is None and rows[0]["mom_change_pct"] is None
    assert (int(rows[1]["mom_revenue_delta"]), rows[1]["mom_change_pct"]) == (50, 50.0)
    assert (int(rows[2]["mom_revenue_delta"]), rows[2]["mom_change_pct"]) == (-150, -100.0)


def test_sixth_channel_counts_only_overall(spark):
    m = master_rows(
        spark,
        [
            {"campaign_id": "A", "channel": "Email", "roas": 2.0},
            {"campaign_id": "B", "channel": "Affiliate", "roas": 4.0},
            {"campaign_id": "C", "channel": "email", "roas": 9.0},
        ],
    )
    row = reports.type_channel_roas_matrix(m).first()
    assert row["email_roas"] == 2.0 and row["overall_avg_roas"] == 5.0 and row["display_roas"] is None
    heat = {r["channel"]: r for r in insights.roas_heatmap(m).collect()}
    assert sorted(heat) == ["Affiliate", "Email", "email"]


def test_running_spend_ties_share_a_total(spark):
    m = master_rows(
        spark,
        [
            {"campaign_id": "A", "roas": 3.62, "total_spend": 100},
            {"campaign_id": "B", "roas": 3.62, "total_spend": 50},
            {"campaign_id": "C", "roas": 4.0, "total_spend": 10},
            {"campaign_id": "D", "roas": None, "total_spend": 1},
            {"campaign_id": "E", "roas": 1.0, "total_spend": 5, "channel": None},
        ],
    )
    got = {r["campaign_id"]: int(r["cumulative_spend_by_channel"]) for r in reports.budget_utilization(m).collect()}
    assert got == {"C": 10, "A": 160, "B": 160, "D": 161, "E": 5}


def test_region_shares_add_up(spark):
    m = master_rows(
        spark,
        [
            {"campaign_id": "A", "region": "North", "channel": "Email", "total_spend": 1},
            {"campaign_id": "B", "region": "North", "channel": "Display", "total_spend": 2},
            {"campaign_id": "C", "region": "North", "channel": "Referral", "total_spend": 3},
            {"campaign_id": "D", "region": None, "channel": "Email", "total_spend": 0},
        ],
    )
    rows = reports.region_channel_spend(m).collect()
    north = [r["pct_of_region_spend"] for r in rows if r["region"] == "North"]
    assert north == [50.0, 33.3, 16.7]
    assert sum(north) == __import__("pytest").approx(100, abs=0.2)
    assert [r["pct_of_region_spend"] for r in rows if r["region"] is None] == [None]


def test_channel_ranks_share_ties_and_nulls_rank_last(spark):
    m = master_rows(
        spark,
        [
            {"campaign_id": "A", "channel": "Email", "total_revenue": 200, "total_spend": 100},
            {"campaign_id": "B", "channel": "Display", "total_revenue": 400, "total_spend": 200},
            {"campaign_id": "C", "channel": "Referral", "total_revenue": 100, "total_spend": 100},
            {"campaign_id": "D", "channel": None, "total_revenue": None, "total_spend": None, "ctr": None},
        ],
    )
    got = {r["channel"]: (r["roas_rank"], r["ctr_rank"]) for r in reports.channel_ranking(m).collect()}
    assert got == {"Email": (1, 1), "Display": (1, 1), "Referral": (3, 1), None: (4, 4)}


def test_summary_and_recommendations(spark):
    m = master_rows(
        spark,
        [
            {"campaign_id": "A", "channel": "Email", "campaign_type": "Upsell", "roas": 5.0},
            {"campaign_id": "B", "channel": "Display", "campaign_type": "Loyalty", "roas": 0.5,
             "underperforming_flags": 2, "total_spend": 1234.5},
            {"campaign_id": "C", "channel": "Referral", "campaign_type": "Loyalty", "roas": 5.0},
        ],
    )
    s = insights.executive_summary(m).first()
    assert (s["best_channel"], s["worst_channel"], s["best_type"], s["underperformers"]) == (
        "Email", "Display", "Upsell", 1
    )
    assert float(s["estimated_waste"]) == 1234.5
    texts = [r["text"] for r in insights.recommendations(insights.executive_summary(m)).orderBy("item").collect()]
    assert texts[0] == "Reallocate budget from Display to Email. Email delivers highest ROAS consistently."
    assert texts[1] == "Pause 1 flagged campaigns immediately. Estimated spend recovery: $1,234"
    assert texts[2].startswith("Scale Upsell campaigns")


def test_dashboard_groupings_drop_null_keys(spark):
    m = master_rows(spark, [{"campaign_id": "A", "channel": None, "campaign_type": None}, {"campaign_id": "B"}])
    assert [r["channel"] for r in insights.channel_comparison(m).collect()] == ["Email"]
    assert insights.campaign_type_efficiency(m).count() == 1
    assert insights.spend_vs_revenue(m).count() == 1
    assert insights.tier_distribution(m).first()["pct_share"] == 100.0


def test_spend_vs_revenue_zones(spark):
    m = master_rows(
        spark,
        [
            {"campaign_id": "A", "total_spend": 100, "total_revenue": 99, "roas": 0.99},
            {"campaign_id": "B", "total_spend": 100, "total_revenue": 100, "roas": 1.0},
            {"campaign_id": "C", "total_spend": 100, "total_revenue": 150, "roas": None},
        ],
    )
    got = {r["campaign_id"]: (r["zone"], r["marker_size"], r["axis_max"]) for r in insights.spend_vs_revenue(m).collect()}
    assert got == {
        "A": ("below break-even", 39.6, 150.0),
        "B": ("below threshold", 40.0, 150.0),
        "C": ("above threshold", 40.0, 150.0),
    }


def test_preview_is_first_by_binary_id_order(spark):
    m = master_rows(spark, [{"campaign_id": c} for c in ["b", "B", "a", "A", "_", "1", "z"]])
    assert [r["campaign_id"] for r in insights.master_preview(m).collect()] == ["1", "A", "B", "_", "a"]
    assert dt.date(2023, 1, 1) == insights.master_preview(m).first()["start_date"]
    assert insights.flag_distribution(m).select(F.sum("campaigns")).first()[0] == 7


def test_segment_performance_collapses_resent_rows(spark):
    from decimal import Decimal

    from adlens import schemas
    from adlens.plans.segments import segment_performance

    m = master_rows(
        spark,
        [
            {"campaign_id": "A", "total_spend": 100, "total_revenue": 300, "roas": 3.0},
            {"campaign_id": "B", "total_spend": 100, "total_revenue": 100, "roas": 1.0, "underperforming_flags": 2},
        ],
    )
    seg = spark.createDataFrame(
        [
            ("A", "High-Value", 1000, Decimal("50.00")),
            ("A", "High-Value", 1000, Decimal("50.00")),  # re-sent row
            ("A", "High-Value", 200, Decimal("7.50")),  # more targeting of the same segment
            ("B", "High-Value", 500, None),
            ("B", "lapsed ", 10, Decimal("1.00")),
            ("Z", "High-Value", 7, Decimal("1.00")),  # unknown campaign
        ],
        schemas.AUDIENCE_SEGMENTS,
    )
    got = {r["segment"]: r for r in segment_performance(seg, m).collect()}
    hv = got["High-Value"]
    assert (hv["campaigns"], hv["audience_size"], float(hv["targeted_spend"])) == (2, 1700, 57.5)
    assert (hv["pooled_roas"], hv["avg_roas"], hv["underperformers"], hv["underperformer_pct"]) == (2.0, 2.0, 1, 50.0)
    assert got["lapsed "]["campaigns"] == 1


def test_channel_whose_campaigns_have_no_kpis(spark):
    m = master_rows(
        spark,
        [
            {"campaign_id": "A"},
            {"campaign_id": "B", "channel": "Email ", "ctr": None, "cvr": None, "cpa": None, "roas": None,
             "total_spend": None, "total_revenue": None},
        ],
    )
    got = {r["channel"]: r for r in reports.channel_ranking(m).collect()}
    assert got["Email "]["ctr_rank"] == 2 and got["Email "]["avg_ctr_pct"] is None and got["Email "]["roas"] is None
    assert {r["channel"] for r in insights.channel_comparison(m).collect()} == {"Email", "Email "}
    assert reports.type_channel_roas_matrix(m).count() == 1
    assert reports.region_channel_spend(m).count() == 2
