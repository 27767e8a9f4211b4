"""Account for every raw fact row: counted in the master, or left out and why.

Equal rows are grouped first, which finds re-sent ones; their sums per
campaign then meet the campaign list, so no raw row takes part in a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.config import DEFAULTS, Settings
from adlens.operators.cleaning import clean_ads, clip_negative, reject_reason
from adlens.schemas import MONEY, MONEY_TOTAL

REJECTED, UNKNOWN, UNFUNDED = "rejected", "unknown campaign", "unfunded campaign"
NO_DELIVERY, IN_MASTER = "no delivery", "in master"
OUTCOMES = [("ads", o) for o in (REJECTED, UNKNOWN, UNFUNDED, IN_MASTER)] + [
    ("conversions", o) for o in (UNKNOWN, UNFUNDED, NO_DELIVERY, IN_MASTER)
]
_MEASURES = ("rows", "amount", "counted", "resent_rows", "resent_counted")
_MONEY = MONEY_TOTAL.simpleString()


def _by_campaign(facts: DataFrame, amount: str, rejected: Column) -> DataFrame:
    """Sums per campaign_id and rejection; rows beyond the first of equal ones are re-sent."""
    value, times = F.col(amount), F.col("_times")
    counted = clip_negative(value, MONEY.simpleString())
    return (
        facts.groupBy(*facts.columns)
        .agg(F.count(F.lit(1)).alias("_times"))
        .groupBy("campaign_id", rejected.alias("rejected"))
        .agg(
            F.sum(times).alias("rows"),
            F.sum(value * times).alias("amount"),
            F.sum(counted * times).alias("counted"),
            F.sum(times - 1).alias("resent_rows"),
            F.sum(counted * (times - 1)).alias("resent_counted"),
        )
    )


def master_reconciliation(
    campaigns: DataFrame, ads: DataFrame, conversions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rows and money per source and outcome, eight rows whatever the input.

    ``amount`` is the sum as stored; ``counted`` is what the master's totals
    hold of it (negative revenue as 0) and ``resent_counted`` the part of
    that which comes from repeated rows. Campaigns listed more than once
    count once.
    """
    known = campaigns.groupBy("campaign_id").agg(F.max(F.coalesce(F.col("budget_usd") > 0, F.lit(False))).alias("funded"))
    delivered = clean_ads(ads, settings).select("campaign_id").distinct().withColumn("delivered", F.lit(True))
    left_out = F.when(F.col("funded").isNull(), UNKNOWN).when(~F.col("funded"), UNFUNDED)
    ad_sums = _by_campaign(ads, "spend_usd", reject_reason(settings).isNotNull()).join(known, "campaign_id", "left")
    sales_sums = (
        _by_campaign(conversions, "revenue_usd", F.lit(False))
        .join(known, "campaign_id", "left")
        .join(delivered, "campaign_id", "left")
    )
    ad_outcome = F.when(F.col("rejected"), REJECTED).otherwise(F.coalesce(left_out, F.lit(IN_MASTER)))
    sales_outcome = F.coalesce(left_out, F.when(F.col("delivered").isNull(), NO_DELIVERY), F.lit(IN_MASTER))
    found = (
        ad_sums.select(F.lit("ads").alias("source"), ad_outcome.alias("outcome"), *_MEASURES)
        .unionByName(sales_sums.select(F.lit("conversions").alias("source"), sales_outcome.alias("outcome"), *_MEASURES))
        .groupBy("source", "outcome")
        .agg(*(F.sum(m).alias(m) for m in _MEASURES))
    )
    every = campaigns.sparkSession.createDataFrame(OUTCOMES, "source string, outcome string")

    def total(name: str) -> Column:
        value = F.when(F.col("outcome") == IN_MASTER, F.col(name)) if name.endswith("counted") else F.col(name)
        return F.coalesce(value, F.lit(0)).cast("long" if name.endswith("rows") else _MONEY).alias(name)

    return every.join(found, ["source", "outcome"], "left").select("source", "outcome", *map(total, _MEASURES))
