"""The usual range of daily ad click-through rates, from stored summaries.

A summary counts a channel's ad rows of one day by their rate. Rates have
four decimals and an upper limit, so a summary has a few thousand entries at
most however many rows there are. Summaries add up exactly, so any period is
answered from them without reading ad rows again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.config import DEFAULTS, Settings
from adlens.operators.cleaning import clean_ads, clean_campaigns
from adlens.operators.rollups import CTR_SCALE, rate_units
from adlens.plans.channels import channel_name

QUANTILES = {"ctr_p10": 0.10, "ctr_p25": 0.25, "ctr_p50": 0.50, "ctr_p75": 0.75, "ctr_p90": 0.90}
TRAILING_MONTHS = 3


def ctr_summaries(campaigns: DataFrame, ads: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """``channel``, ``date``, ``ad_rows`` and ``rates``, the rows by rate, of dated rows of funded campaigns."""
    labels = clean_campaigns(campaigns).select("campaign_id", channel_name(F.col("channel")).alias("channel"))
    per_campaign = (
        clean_ads(ads, settings).filter("date IS NOT NULL")
        .groupBy("campaign_id", "date", rate_units("ctr").alias("units")).agg(F.count("*").alias("n"))
    )
    by_rate = per_campaign.join(labels, "campaign_id").groupBy("channel", "date", "units").agg(F.sum("n").alias("n"))
    rates = F.array_sort(F.collect_list(F.struct("units", "n"))).alias("rates")
    return by_rate.groupBy("channel", "date").agg(F.sum("n").alias("ad_rows"), rates)


def write_ctr_summaries(spark: SparkSession, summaries: DataFrame, path: str) -> DataFrame:
    """Store the summaries under ``path``, replacing earlier ones, and return them as stored."""
    summaries.write.mode("overwrite").parquet(path)
    return spark.read.schema(summaries.schema).parquet(path)


def _quantiles(summaries: DataFrame, *group: str) -> DataFrame:
    """``ad_rows`` and the quantiles of each group: the least rate that enough rows do not exceed."""
    rates = summaries.select(*group, F.inline("rates")).groupBy(*group, "units").agg(F.sum("n").alias("n"))
    whole = Window.partitionBy(*group)
    counted = rates.withColumn("up_to", F.sum("n").over(whole.orderBy("units"))).withColumn("all", F.sum("n").over(whole))

    def quantile(share: float) -> Column:
        return F.min(F.when(F.col("up_to") >= F.col("all") * share, F.col("units"))) / F.lit(float(10**CTR_SCALE))

    found = [quantile(share).alias(name) for name, share in QUANTILES.items()]
    return counted.groupBy(*group).agg(F.sum("n").alias("ad_rows"), *found)


def ctr_range(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per channel the ad rows from ``first`` to ``last``, both included, and the quantiles of their rates."""
    return _quantiles(summaries.filter(F.col("date").between(first, last)), "channel")


def ctr_benchmarks(summaries: DataFrame) -> DataFrame:
    """Per channel and month in which it has ad rows, the quantiles over that month and the two before.

    NULL is a channel of its own.
    """
    own = F.trunc("date", "month")
    present = summaries.select(F.struct("channel", own.alias("month")).alias("cell")).distinct()
    ahead = F.explode(F.sequence(F.lit(0), F.lit(TRAILING_MONTHS - 1))).alias("ahead")
    counted_in = summaries.select("channel", "rates", own.alias("own"), ahead).select(
        F.struct("channel", F.add_months("own", F.col("ahead")).alias("month")).alias("cell"), "rates"
    )
    found = _quantiles(counted_in.join(present, "cell", "left_semi"), "cell")
    return found.select(
        F.date_format("cell.month", "yyyy-MM").alias("month"), F.col("cell.channel").alias("channel"), "ad_rows", *QUANTILES
    )
