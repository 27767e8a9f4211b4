"""Reports whose numbers are worked out by hand from small made-up masters."""

from decimal import Decimal

from adlens.plans import insights, reports

from .frames import D, master_rows


def test_headline_numbers(spark):
    m = master_rows(spark, [
        {"campaign_id": "A", "total_spend": 100.50, "total_revenue": 250.25, "ctr": 0.0125, "cvr": 0.05, "cpa": 10.75, "underperforming_flags": 2},
        {"campaign_id": "B", "total_spend": 200.00, "total_revenue": 100.25, "ctr": 0.0250, "cvr": None, "cpa": 20.25, "underperforming_flags": 3},
        {"campaign_id": "C", "total_spend": None, "total_revenue": None, "ctr": None, "cvr": None, "cpa": None, "underperforming_flags": 1},
    ])
    # Spend 300.50 and revenue 350.50 round away from zero; 350.50 / 300.50 = 1.166; mean CTR 1.875%, mean CPA 15.50.
    assert tuple(reports.kpi_summary(m).first()) == (3, Decimal(301), Decimal(351), 1.17, 1.88, 5.0, Decimal(16), 2)


def test_heatmap_cells(spark):
    m = master_rows(spark, [
        {"campaign_id": "A", "channel": "Email", "campaign_type": "Awareness", "roas": 1.00},
        {"campaign_id": "B", "channel": "Email", "campaign_type": "Awareness", "roas": 1.25},
        {"campaign_id": "C", "channel": "Email", "campaign_type": "Awareness", "roas": None},
        {"campaign_id": "D", "channel": "Display", "campaign_type": "Loyalty", "roas": 2.50},
        {"campaign_id": "E", "channel": None, "campaign_type": "Upsell", "roas": 9.00},
        {"campaign_id": "F", "channel": "email", "campaign_type": None, "roas": 9.00},
    ])
    found = insights.roas_heatmap(m)
    assert found.columns == ["channel", "Awareness", "Loyalty", "Upsell"]
    # The mean of 1.00 and 1.25 is 1.125, a tie that goes to the even 1.12.
    assert {tuple(r) for r in found.collect()} >= {("Email", 1.12, None, None), ("Display", None, 2.5, None)}


def test_months_of_spend_and_revenue(spark):
    m = master_rows(spark, [
        {"campaign_id": "A", "start_date": D(2023, 1, 31), "total_spend": 0.10, "total_revenue": 20.00},
        {"campaign_id": "B", "start_date": D(2023, 1, 1), "total_spend": 199.90, "total_revenue": 5.00},
        {"campaign_id": "C", "start_date": D(2023, 3, 1), "total_spend": None, "total_revenue": None},
        {"campaign_id": "D", "start_date": None, "total_spend": 7.00, "total_revenue": 7.00},
    ])
    # January: 25.00 / 200.00 = 0.125, a tie that goes to the even 0.12.
    assert [tuple(r) for r in insights.monthly_spend_revenue(m).collect()] == [
        ("2023-01", Decimal("200.00"), Decimal("25.00"), 2, 0.12), ("2023-03", Decimal("0.00"), Decimal("0.00"), 1, None),
    ]


def test_leaderboard_places_and_labels(spark):
    rows = [("Email", 0.02, 0.051, 1.125), ("Display", 0.02, 0.1, None), ("Social", 0.031, None, 12.5)]
    found = insights.channel_leaderboards(spark.createDataFrame(rows, "channel string, avg_ctr double, avg_cvr double, roas double"))
    assert {tuple(r) for r in found.collect()} == {
        ("avg_ctr", 1, "Social", 0.031, "3.10%"), ("avg_ctr", 2, "Display", 0.02, "2.00%"), ("avg_ctr", 3, "Email", 0.02, "2.00%"),
        ("avg_cvr", 1, "Display", 0.1, "10.00%"), ("avg_cvr", 2, "Email", 0.051, "5.10%"), ("avg_cvr", 3, "Social", None, None),
        ("roas", 1, "Social", 12.5, "12.50x"), ("roas", 2, "Email", 1.125, "1.12x"), ("roas", 3, "Display", None, None),
    }
