"""Channel figures over the daily table, for reports that follow money by day or month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def channel_name(channel: Column) -> Column:
    """A channel in lower case without surrounding spaces, so that its spellings count as one."""
    return F.lower(F.trim(channel))


def channel_months(daily: DataFrame) -> DataFrame:
    """Spend and revenue per channel (NULL is one of its own) and calendar month of dated rows."""
    return (
        daily.filter(F.col("date").isNotNull())
        .groupBy(channel_name(F.col("channel")).alias("channel"), F.trunc("date", "month").alias("month"))
        .agg(F.sum("spend").cast("decimal(38,2)").alias("spend"), F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
    )
