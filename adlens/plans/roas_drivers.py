"""Why overall ROAS changed from month to month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.plans.channels import channel_months


def roas_change_drivers(daily: DataFrame) -> DataFrame:
    """Each month's change in overall ROAS, split by channel into a rate and a mix effect.

    The rate effect is what a channel's own return changed, at its mean share
    of spend; the mix effect is what its share changed, at how far its mean
    return lies from the overall one. A month is compared with the last one
    that has spend, and both effects over its channels add up to the change.
    A channel without spend in one of the two months counts with the other's
    return and no share.
    """
    cells = channel_months(daily).filter(F.col("spend") > 0).checkpoint()  # small, and read several times
    in_month = Window.partitionBy("month")
    cells = cells.select(
        "month",
        "channel",
        (F.col("spend").cast("double") / F.sum("spend").over(in_month).cast("double")).alias("share"),
        (F.col("revenue").cast("double") / F.col("spend").cast("double")).alias("roas"),
        (F.sum("revenue").over(in_month).cast("double") / F.sum("spend").over(in_month).cast("double")).alias("overall"),
    )
    # One row per calendar month, so a window without partitions is small.
    months = cells.groupBy("month").agg(F.first("overall").alias("overall"))
    by_month = Window.orderBy("month")
    pairs = months.select(
        "month", F.lag("month").over(by_month).alias("previous"),
        F.lag("overall").over(by_month).alias("overall_0"), F.col("overall").alias("overall_1"),
    ).filter("previous IS NOT NULL")

    def side(of: str, suffix: str) -> DataFrame:
        values = [F.col(c).alias(f"{c}_{suffix}") for c in ("share", "roas")]
        found = pairs.select("month", F.col(of).alias("of")).join(cells.withColumnRenamed("month", "of"), "of")
        return found.select("month", F.struct("channel").alias("key"), *values)

    both = side("month", "1").join(side("previous", "0"), ["month", "key"], "full").join(pairs, "month")
    share_0, share_1 = (F.coalesce(f"share_{i}", F.lit(0.0)) for i in "01")
    roas_0, roas_1 = F.coalesce("roas_0", "roas_1"), F.coalesce("roas_1", "roas_0")

    def half(x: Column) -> Column:
        return x / F.lit(2.0)

    return both.select(
        F.date_format("month", "yyyy-MM").alias("month"),
        F.col("key.channel").alias("channel"),
        share_1.alias("spend_share"),
        F.col("roas_1").alias("roas"),
        half((roas_1 - roas_0) * (share_0 + share_1)).alias("rate_effect"),
        half((share_1 - share_0) * (roas_0 + roas_1 - F.col("overall_0") - F.col("overall_1"))).alias("mix_effect"),
    )
