"""Arrival lag of the daily facts.

Ad and conversion rows arrive after the day they describe, usually the next
day but sometimes weeks later.  Late rows still count in the master (the
streaming job has no watermark for that reason); this audit shows how much
of each fact table, and how much of its money, arrives how late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.rounding import rnd

# Lag buckets in whole days between the fact's date and its arrival date,
# as (label, lowest lag, highest lag); the last bucket is open-ended.
LAG_BUCKETS: tuple[tuple[str, int, int | None], ...] = (
    ("0-1 days", 0, 1),
    ("2-7 days", 2, 7),
    ("8-30 days", 8, 30),
    ("31-90 days", 31, 90),
    ("over 90 days", 91, None),
)


def lag_bucket(date: Column, loaded_at: Column) -> Column:
    """Bucket label of the arrival lag; ``no date`` when the date is NULL and
    ``before date`` when the row arrived before the day it describes."""
    lag = F.datediff(F.to_date(loaded_at), date)
    out = F.when(date.isNull(), F.lit("no date")).when(lag < 0, F.lit("before date"))
    for label, low, high in LAG_BUCKETS:
        cond = lag >= low if high is None else lag.between(low, high)
        out = out.when(cond, F.lit(label))
    return out


def arrival_lag(ads: DataFrame, conversions: DataFrame) -> DataFrame:
    """Per source and lag bucket: rows, their money (ad spend or conversion
    revenue as stored) and each bucket's share of its source's rows.

    Raw rows are counted as stored, repeats included: the audit is about
    what arrived, before any cleaning.  Rows are presented by source, then
    from the earliest bucket to the latest.
    """
    ad_rows = ads.select(
        F.lit("ad_performance").alias("source"),
        lag_bucket(F.col("date"), F.col("loaded_at")).alias("lag"),
        F.col("spend_usd").alias("amount"),
    )
    conversion_rows = conversions.select(
        F.lit("conversions").alias("source"),
        lag_bucket(F.col("date"), F.col("loaded_at")).alias("lag"),
        F.col("revenue_usd").alias("amount"),
    )
    per_bucket = (
        ad_rows.unionByName(conversion_rows)
        .groupBy("source", "lag")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("amount"),
        )
    )
    source_rows = F.sum("rows").over(Window.partitionBy("source"))
    labels = ["before date"] + [label for label, _, _ in LAG_BUCKETS] + ["no date"]
    position = F.array_position(F.array(*[F.lit(x) for x in labels]), F.col("lag"))
    return per_bucket.select(
        "source", "lag", "rows", "amount", rnd(F.lit(100.0) * F.col("rows") / source_rows, 2).alias("pct_rows")
    ).orderBy("source", position)
