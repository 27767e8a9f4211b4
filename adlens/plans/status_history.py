"""How each campaign's tier and flags stood at every month's turn.

Facts are summed per campaign and month of arrival; running sums then give
what was known at each turn. Only campaign-month rows are expanded, never
facts, and each turn has its own flag thresholds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.config import DEFAULTS, Settings
from adlens.functions.rounding import rnd
from adlens.operators import kpis, scoring
from adlens.operators.cleaning import clean_ads, clean_campaigns, clean_conversions
from adlens.session import has_checkpoint_root
from adlens.sources.readers import Sources

_SUMS = ("impressions", "clicks", "spend", "conversions", "revenue", "ad_rows")


def next_turn(loaded_at: Column) -> Column:
    """First day of the month after an arrival, by UTC whatever the session's time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(loaded_at) / 86_400).cast("int"))
    return F.add_months(F.trunc(day, "month"), 1)


def known_by_turn(sources: Sources, settings: Settings = DEFAULTS) -> DataFrame:
    """KPIs of each delivered campaign at every month's turn, from the facts that had arrived."""
    turn = next_turn(F.col("loaded_at")).alias("turn")
    ads = clean_ads(sources.ad_performance, settings).select(
        "campaign_id", turn, "impressions", "clicks", F.col("spend_usd").alias("spend"), F.lit(1).alias("ad_rows")
    )
    sales = clean_conversions(sources.conversions).select(
        "campaign_id", turn, "conversions", F.col("revenue_usd").alias("revenue")
    )
    arrived = (
        ads.unionByName(sales, allowMissingColumns=True)
        .groupBy("campaign_id", "turn")
        .agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in _SUMS))
        .join(clean_campaigns(sources.campaigns).select("campaign_id"), "campaign_id")
    )
    loads = sources.ad_performance.select("loaded_at").unionByName(sources.conversions.select("loaded_at"))
    last_turn = loads.agg(next_turn(F.max("loaded_at"))).scalar()
    by_turn = Window.partitionBy("campaign_id").orderBy("turn")
    so_far = by_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.coalesce(F.add_months(F.lead("turn").over(by_turn), -1), F.col("last_turn"))
    return (
        arrived.withColumn("last_turn", last_turn)
        .select("campaign_id", "turn", until.alias("until"), *(F.sum(c).over(so_far).alias(c) for c in _SUMS))
        .filter(F.col("ad_rows") > 0)
        .select(
            "campaign_id",
            F.explode(F.sequence("turn", "until", F.expr("interval 1 month"))).alias("turn"),
            kpis.ctr(F.col("clicks"), F.col("impressions")).alias("ctr"),
            kpis.cvr(F.col("conversions"), F.col("clicks")).alias("cvr"),
            kpis.roas(F.col("revenue"), F.col("spend")).alias("roas"),
        )
    )


def campaign_status_history(sources: Sources, settings: Settings = DEFAULTS) -> DataFrame:
    """Periods in which a campaign kept the same tier and number of flags.

    A period starts at the month's turn that first shows the state and ends
    (``valid_to``, exclusive) at the one that shows another; the last is open.
    Campaigns appear from their first delivery on.
    """
    known = known_by_turn(sources, settings)
    if has_checkpoint_root(known.sparkSession):
        known = known.checkpoint(eager=True)  # read for the thresholds and for the flags
    quantile = F.lit(settings.flag_quantile)
    limits = known.groupBy("turn").agg(
        *(rnd(F.percentile(c, quantile), scoring.THRESHOLD_DIGITS).alias(f"{c}_limit") for c in ("ctr", "cvr"))
    )
    flags = scoring.underperforming_flags(
        scoring.flag_low_ctr(F.col("ctr"), F.col("ctr_limit")),
        scoring.flag_low_cvr(F.col("cvr"), F.col("cvr_limit")),
        scoring.flag_low_roas(F.col("roas"), settings),
    )
    state = ("performance_tier", "underperforming_flags")
    by_turn = Window.partitionBy("campaign_id").orderBy("turn")
    before = F.lag(F.struct(*state)).over(by_turn)
    return (
        known.join(limits, "turn")
        .select("campaign_id", "turn", scoring.performance_tier(F.col("roas"), settings).alias(state[0]), flags.alias(state[1]))
        .withColumn("changed", ~F.struct(*state).eqNullSafe(before))
        .filter("changed")
        .select("campaign_id", F.col("turn").alias("valid_from"), F.lead("turn").over(by_turn).alias("valid_to"), *state)
    )
