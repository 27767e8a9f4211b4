"""Pacing alerts on hand-worked campaigns."""

import datetime as dt
from decimal import Decimal

from adlens.operators.calendar import budget_pacing, budget_pacing_alerts, campaign_calendar

DAY = [dt.date(2024, 1, d) for d in range(1, 5)]


def test_ahead_behind_and_exactly_on_the_margin(spark):
    # Three days with a budget of 300: an even pace spends 100 a day.
    spend = {"ahead": [100, 150, 120], "behind": [90, 10, 100], "on": [100, 100, 160], "late": [0, 200, 160], "none": []}
    campaigns = spark.createDataFrame(
        [(c, DAY[0], DAY[3], Decimal(300), 3) for c in spend],
        "campaign_id string, start_date date, end_date date, budget_usd decimal(18,2), duration_days int",
    )
    ads = spark.createDataFrame(
        [(c, DAY[i], Decimal(v)) for c, values in spend.items() for i, v in enumerate(values)],
        "campaign_id string, date date, spend_usd decimal(18,2)",
    )
    pacing = budget_pacing(campaign_calendar(campaigns), ads)
    found = {r.campaign_id: (r.date, r.status, r.since, round(r.gap, 6)) for r in budget_pacing_alerts(pacing, campaigns).collect()}
    # ahead: 100, 250, 370 of 100, 200, 300; behind: 90, 100, 200; on and late end at 360, which is 1.2 x 300.
    assert found == {
        "ahead": (DAY[2], "ahead", DAY[1], round(370 / 300 - 1, 6)),
        "behind": (DAY[2], "behind", DAY[1], round(200 / 300 - 1, 6)),
        "none": (DAY[2], "behind", DAY[0], -1.0),
    }
    early = {r.campaign_id: r.status for r in budget_pacing_alerts(pacing, campaigns, as_of=DAY[0]).collect()}
    assert early == {"late": "behind", "none": "behind"}
