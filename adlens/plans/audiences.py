"""Combinations of audience segments whose campaigns reach a high return."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.config import DEFAULTS, Settings

MIN_SHARE = 0.02


def audience_combinations(
    segments: DataFrame, master: DataFrame, min_share: float = MIN_SHARE, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sets of two or more segments that at least ``min_share`` of the campaigns target together.

    Campaigns of ``master`` with a ROAS and at least one segment count. Per
    set: how many have it, how many of these are in the best tier, their
    share, and ``lift``, that share over the one of all campaigns. Spelling
    in case and surrounding spaces does not matter.

    Campaigns with the same audience are counted as one row first. Sets then
    grow one segment at a time, and only sets that are frequent enough grow
    further, as no larger set can be more frequent than a part of it.
    """
    best = F.col("performance_tier") == settings.tier_names[-1]
    named = segments.select("campaign_id", F.lower(F.trim("segment")).alias("segment")).dropna()
    audiences = (
        master.filter("roas IS NOT NULL")
        .select("campaign_id", best.cast("long").alias("high"))
        .join(named.groupBy("campaign_id").agg(F.array_sort(F.collect_set("segment")).alias("audience")), "campaign_id")
        .groupBy("audience")
        .agg(F.count("*").alias("n"), F.sum("high").alias("high"))
        .checkpoint()
    )
    total, high = audiences.agg(F.sum("n"), F.sum("high")).first()
    overall = (high or 0) / total if total else 0.0
    enough = F.col("campaigns") >= F.lit(Decimal(str(min_share)) * (total or 0))
    sets = audiences.select("*", F.posexplode("audience").alias("last", "segment")).select(
        "audience", "n", "high", "last", F.array("segment").alias("segments")
    )
    found, size = None, 1
    while True:
        counted = sets.groupBy("segments").agg(F.sum("n").alias("campaigns"), F.sum("high").alias("high_return"))
        counted = counted.filter(enough).checkpoint()
        if size > 1:
            found = counted if found is None else found.unionByName(counted)
        if counted.isEmpty():
            break
        grown = sets.join(counted.select("segments"), "segments", "left_semi").select(
            "*", F.posexplode("audience").alias("at", "segment")
        )
        sets = grown.filter("at > last").select(
            "audience", "n", "high", F.col("at").alias("last"), F.concat("segments", F.array("segment")).alias("segments")
        )
        size += 1
    found = counted if found is None else found
    share = F.col("high_return") / F.col("campaigns")
    lift = share / F.lit(overall) if overall else F.lit(None).cast("double")
    return found.select("segments", "campaigns", "high_return", share.alias("share"), lift.alias("lift"))
