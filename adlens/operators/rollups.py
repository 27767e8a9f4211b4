"""Roll the cleaned daily facts up to one row per campaign and attach them
to the campaign dimension.

Aggregation happens before any join, which both avoids a many-to-many join
of two daily facts and lets Spark combine partial sums map-side: a campaign
that holds a large share of the rows sends only one partial row per map task
through the shuffle.  All three frames end up hash-partitioned on
campaign_id, so the joins below need no further exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.schemas import MONEY_TOTAL

CTR_SCALE = 4

_MONEY_TOTAL = MONEY_TOTAL.simpleString()


def rate_units(rate_col: str, scale: int = CTR_SCALE):
    """A rate already rounded to ``scale`` places as an exact integer count of
    10^-scale units, so that its sum does not depend on row order."""
    return F.rint(F.col(rate_col) * F.lit(float(10**scale))).cast("long")


def rollup_ads(clean_ads: DataFrame, with_rows: bool = False) -> DataFrame:
    """One delivery summary per campaign_id of the cleaned ad rows.

    ``avg_daily_ctr`` is the unweighted, unrounded mean of the rows' rounded
    CTRs; ``active_days`` counts distinct non-NULL dates.  ``with_rows`` adds
    ``ad_rows``, the number of cleaned rows behind each summary.
    """
    extra = [F.count(F.lit(1)).alias("ad_rows")] if with_rows else []
    return clean_ads.groupBy("campaign_id").agg(
        F.sum("impressions").alias("total_impressions"),
        F.sum("clicks").alias("total_clicks"),
        F.sum("spend_usd").cast(_MONEY_TOTAL).alias("total_spend"),
        (F.sum(rate_units("ctr")).cast("double") / (F.count("ctr") * F.lit(float(10**CTR_SCALE)))).alias(
            "avg_daily_ctr"
        ),
        F.countDistinct("date").alias("active_days"),
        *extra,
    )


def rollup_conversions(clean_conversions: DataFrame, with_rows: bool = False) -> DataFrame:
    """One sales summary per campaign_id of the cleaned conversion rows.

    Sums skip NULLs and are 0 when every value is NULL; ``avg_order_value`` is
    the mean of the filled order values over all rows, zero days included.
    ``with_rows`` adds ``conversion_rows``, the rows behind each summary.
    """
    extra = [F.count(F.lit(1)).alias("conversion_rows")] if with_rows else []
    return clean_conversions.groupBy("campaign_id").agg(
        F.coalesce(F.sum("conversions"), F.lit(0).cast("long")).alias("total_conversions"),
        F.coalesce(F.sum("revenue_usd"), F.lit(0)).cast(_MONEY_TOTAL).alias("total_revenue"),
        (F.sum("avg_order_value").cast("double") / F.count("avg_order_value")).alias("avg_order_value"),
        *extra,
    )


def aggregate_daily(ads_rollup: DataFrame, conversions_rollup: DataFrame) -> DataFrame:
    """One fact summary per campaign with delivery.

    Campaigns without conversion rows get 0 conversions and revenue and a
    NULL ``avg_order_value``; campaigns with conversions but no surviving ad
    rows drop out.
    """
    joined = ads_rollup.join(conversions_rollup, "campaign_id", "left")
    return joined.select(
        "campaign_id",
        "total_impressions",
        "total_clicks",
        "total_spend",
        "avg_daily_ctr",
        "active_days",
        F.coalesce(F.col("total_conversions"), F.lit(0).cast("long")).alias("total_conversions"),
        F.coalesce(F.col("total_revenue"), F.lit(0).cast(_MONEY_TOTAL)).alias("total_revenue"),
        "avg_order_value",
    )


FACT_COLUMNS = [
    "total_impressions",
    "total_clicks",
    "total_spend",
    "avg_daily_ctr",
    "active_days",
    "total_conversions",
    "total_revenue",
    "avg_order_value",
]


def attach_totals(clean_campaigns: DataFrame, daily: DataFrame) -> DataFrame:
    """Each funded campaign with its fact summary; no filling.

    Summaries of campaign_ids missing from the cleaned dimension (unknown,
    unfunded or draft-only) drop out; campaigns without delivery keep NULLs.
    """
    return clean_campaigns.join(daily, "campaign_id", "left").select(
        *clean_campaigns.columns, *FACT_COLUMNS
    )
