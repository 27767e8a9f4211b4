"""Campaign calendars and budget pacing.

A campaign's calendar is one row per day in [start_date, end_date), carrying
an even share of the budget.  The expansion is a narrow ``explode`` of a date
``sequence`` inside each task; the output grows with campaign days, not with
fact rows.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.schemas import MONEY_TOTAL


def campaign_calendar(clean_campaigns: DataFrame) -> DataFrame:
    """One row per campaign and day with ``daily_budget`` = budget / days.

    Campaigns with a NULL date or an end not after the start have no rows
    (``sequence`` would otherwise count backwards).
    """
    valid = clean_campaigns.filter(
        F.col("start_date").isNotNull() & F.col("end_date").isNotNull() & (F.col("end_date") > F.col("start_date"))
    )
    days = F.sequence(F.col("start_date"), F.date_sub(F.col("end_date"), 1))
    return valid.select(
        "campaign_id",
        F.explode(days).alias("date"),
        (F.col("budget_usd").cast("double") / F.col("duration_days")).alias("daily_budget"),
    )


def budget_pacing(calendar: DataFrame, clean_ads: DataFrame) -> DataFrame:
    """Even daily budget against actual cleaned ad spend, per day and
    cumulatively within each campaign.

    Spend is first summed per (campaign_id, date) with map-side combining,
    so a hot campaign never sends its raw rows through one task; the running
    sums then run per campaign over at most one row per calendar day.  Ad
    rows dated outside the calendar or with a NULL date appear nowhere.
    """
    money = MONEY_TOTAL.simpleString()
    daily_spend = (
        clean_ads.filter(F.col("date").isNotNull())
        .groupBy("campaign_id", "date")
        .agg(F.sum("spend_usd").cast(money).alias("spend"))
    )
    joined = calendar.join(daily_spend, ["campaign_id", "date"], "left").select(
        "campaign_id",
        "date",
        "daily_budget",
        F.coalesce(F.col("spend"), F.lit(0).cast(money)).alias("spend"),
    )
    to_date = Window.partitionBy("campaign_id").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return joined.select(
        "campaign_id",
        "date",
        "daily_budget",
        "spend",
        F.sum("daily_budget").over(to_date).alias("cumulative_budget"),
        F.sum("spend").over(to_date).cast("decimal(38,2)").alias("cumulative_spend"),
    )


def budget_pacing_alerts(
    pacing: DataFrame, clean_campaigns: DataFrame, margin: Decimal = Decimal("0.2"), as_of: dt.date | None = None
) -> DataFrame:
    """Campaigns whose spend is ahead of or behind their even budget by more than ``margin``.

    Each campaign is judged on its latest day up to ``as_of`` (default: its
    last day).  ``since`` is the first day of the unbroken run of days with
    that status.  Spend is compared with the exact share of the budget, in
    decimals, so a campaign exactly on the margin is neither.
    """
    days = pacing if as_of is None else pacing.filter(F.col("date") <= F.lit(as_of))
    terms = clean_campaigns.select("campaign_id", "start_date", "duration_days", "budget_usd")
    spent = F.col("cumulative_spend").cast("decimal(26,2)") * F.col("duration_days")
    due = F.col("budget_usd") * (F.datediff("date", "start_date") + 1)
    status = F.when(spent > due * F.lit(1 + margin), "ahead").when(spent < due * F.lit(1 - margin), "behind")
    by_day = Window.partitionBy("campaign_id").orderBy("date")
    changed = ~F.col("status").eqNullSafe(F.lag("status").over(by_day)) | F.lag("date").over(by_day).isNull()
    judged = (
        days.join(terms, "campaign_id")
        .withColumn("status", status)
        .withColumn("_begins", F.when(changed, F.col("date")))
        .withColumn("since", F.last("_begins", ignorenulls=True).over(by_day))
        .groupBy("campaign_id")
        .agg(F.max_by(F.struct("date", "status", "since", "cumulative_budget", "cumulative_spend"), "date").alias("d"))
        .select("campaign_id", "d.*")
    )
    gap = F.col("cumulative_spend").cast("double") / F.col("cumulative_budget") - 1
    return judged.filter(F.col("status").isNotNull()).withColumn("gap", gap)
