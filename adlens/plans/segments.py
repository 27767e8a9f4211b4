"""Audience-segment performance.

The campaign master flags campaigns; marketers also ask which audiences
those campaigns reach.  This rolls the campaign KPIs up to the audience
segments each campaign targets: a campaign counts once per segment it
targets, so a campaign with three segments contributes to three rows.

A re-sent row repeats an earlier one in every column and counts once.  Rows
of a campaign and segment that differ are separate targeting and add up.
Segment text is compared exactly, as delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.config import DEFAULTS, Settings
from adlens.functions.rounding import rnd, safe_divide
from adlens.operators.scoring import is_underperforming
from adlens.plans.insights import mean_of


def segment_performance(segments: DataFrame, master: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per segment: campaigns, audience, targeted spend, the campaigns' spend
    and revenue, pooled ROAS, mean ROAS and the underperformer share.

    Only segments of campaigns in the master count (facts of unknown or
    unfunded campaigns drop, as in the master itself).
    """
    targeting = segments.distinct().groupBy("campaign_id", "segment").agg(
        F.sum("audience_size").alias("audience_size"),
        F.sum("targeted_spend").alias("targeted_spend"),
    )
    campaigns = master.select(
        "campaign_id",
        "total_spend",
        "total_revenue",
        "roas",
        is_underperforming(F.col("underperforming_flags"), settings).alias("_under"),
    )
    joined = targeting.join(campaigns, "campaign_id", "inner")
    per_segment = joined.groupBy("segment").agg(
        F.count(F.lit(1)).alias("campaigns"),
        F.sum("audience_size").alias("audience_size"),
        F.coalesce(F.sum("targeted_spend"), F.lit(0)).cast("decimal(38,2)").alias("targeted_spend"),
        F.coalesce(F.sum("total_spend"), F.lit(0)).cast("decimal(38,2)").alias("campaign_spend"),
        F.coalesce(F.sum("total_revenue"), F.lit(0)).cast("decimal(38,2)").alias("campaign_revenue"),
        mean_of("roas").alias("_mean_roas"),
        F.count_if(F.col("_under")).alias("underperformers"),
    )
    return per_segment.select(
        "segment",
        "campaigns",
        "audience_size",
        "targeted_spend",
        "campaign_spend",
        "campaign_revenue",
        rnd(safe_divide(F.col("campaign_revenue"), F.col("campaign_spend")), 2).alias("pooled_roas"),
        rnd(F.col("_mean_roas"), 2).alias("avg_roas"),
        F.col("underperformers").cast("long").alias("underperformers"),
        rnd(F.lit(100.0) * F.col("underperformers") / F.col("campaigns"), 1).alias("underperformer_pct"),
    ).orderBy(F.desc_nulls_last("pooled_roas"), F.asc("segment"))
