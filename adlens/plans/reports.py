"""The eight SQL-style reports over the campaign master.

Conventions: money and percentages are rounded half away from zero on exact
values (``half_up`` on decimal sums, ``ratio_half_up`` on quotients of exact
integers), because a decimal average or quotient in Spark is already rounded
once and could land on the wrong side of a tie.  KPI doubles count as the
exact decimals they print as (CTR and CVR four places, CPA and ROAS two).
Averages are unweighted means of campaign KPIs that skip NULLs.

Scale: every report first aggregates the campaign-grain master (partial
aggregation, then a shuffle on the report keys); windows only run over those
small aggregates (channels, months, region-channel pairs), never over
campaign rows without a partition key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.config import ACTION_MONITOR, ACTION_PAUSE, ACTION_REVIEW, DEFAULTS, MATRIX_CHANNELS, Settings
from adlens.functions.dates import month_key
from adlens.functions.rounding import exact_decimal, half_up, ratio_half_up, units
from adlens.operators.scoring import THRESHOLD_DIGITS, attach_thresholds, is_underperforming, kpi_thresholds
from adlens.operators.windows import (
    ntile_of_position,
    order,
    period_change,
    rank_desc,
    running_total,
    share_of_group,
    top_k,
)

WHOLE = "decimal(38,0)"


def _sum_units(col: str, scale: int) -> Column:
    """Exact sum of a KPI double as integer 10^-scale units (NULLs skipped)."""
    return F.sum(units(exact_decimal(F.col(col), scale), scale))


def pooled_ratio(revenue_sum: Column, spend_sum: Column, digits: int) -> Column:
    """h(sum revenue / sum spend) from two exact money sums; double."""
    return ratio_half_up(units(revenue_sum, 2), units(spend_sum, 2), digits).cast("double")


def mean_kpi_pct(col: str, scale: int, digits: int = 2) -> Column:
    """h(100 x mean of a KPI) over its non-NULL values; double."""
    count = F.count(F.col(col)).cast(WHOLE)
    factor = F.lit(10 ** (scale - 2)).cast(WHOLE)
    return ratio_half_up(_sum_units(col, scale), count * factor, digits).cast("double")


def mean_kpi(col: str, scale: int, digits: int) -> Column:
    """h(mean of a KPI) over its non-NULL values; decimal(38, digits)."""
    count = F.count(F.col(col)).cast(WHOLE)
    factor = F.lit(10**scale).cast(WHOLE)
    return ratio_half_up(_sum_units(col, scale), count * factor, digits)


def unrounded_mean(col: str, scale: int) -> Column:
    """Mean of a KPI as the double nearest the exact mean (for ranking)."""
    return F.try_divide(_sum_units(col, scale).cast("double"), F.count(F.col(col)) * F.lit(float(10**scale)))


def money_h0(col: str) -> Column:
    return half_up(F.sum(col), 0).cast(WHOLE)


def kpi_summary(master: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """One row of headline numbers over all campaigns.

    ``underperforming_campaigns`` is NULL, not 0, when no campaign has
    enough flags (a SQL ``SUM`` of an empty ``CASE``).
    """
    return master.agg(
        F.count(F.lit(1)).alias("total_campaigns"),
        money_h0("total_spend").alias("total_spend"),
        money_h0("total_revenue").alias("total_revenue"),
        pooled_ratio(F.sum("total_revenue"), F.sum("total_spend"), 2).alias("overall_roas"),
        mean_kpi_pct("ctr", 4).alias("avg_ctr_pct"),
        mean_kpi_pct("cvr", 4).alias("avg_cvr_pct"),
        mean_kpi("cpa", 2, 0).cast(WHOLE).alias("avg_cpa"),
        F.sum(F.when(is_underperforming(F.col("underperforming_flags"), settings), F.lit(1)))
        .cast("long")
        .alias("underperforming_campaigns"),
    )


def channel_ranking(master: DataFrame) -> DataFrame:
    """Per channel (exact text, NULL its own group): totals, pooled ROAS,
    mean rates and CPA, and ranks by unrounded pooled ROAS and mean CTR."""
    per_channel = master.groupBy("channel").agg(
        F.count(F.lit(1)).alias("campaigns"),
        money_h0("total_spend").alias("total_spend"),
        money_h0("total_revenue").alias("total_revenue"),
        pooled_ratio(F.sum("total_revenue"), F.sum("total_spend"), 2).alias("roas"),
        mean_kpi_pct("ctr", 4).alias("avg_ctr_pct"),
        mean_kpi_pct("cvr", 4).alias("avg_cvr_pct"),
        mean_kpi("cpa", 2, 0).cast(WHOLE).alias("avg_cpa"),
        # Unrounded measures for the ranks: exact integer sums as doubles, so
        # equal ratios give equal doubles.
        F.try_divide(
            units(F.sum("total_revenue"), 2).cast("double"), units(F.sum("total_spend"), 2).cast("double")
        ).alias("_roas_raw"),
        unrounded_mean("ctr", 4).alias("_ctr_raw"),
    )
    ranked = per_channel.select(
        "*", rank_desc("_roas_raw").alias("roas_rank"), rank_desc("_ctr_raw").alias("ctr_rank")
    )
    return ranked.drop("_roas_raw", "_ctr_raw").orderBy(
        F.desc_nulls_last("roas"), F.asc_nulls_last("channel")
    )


def threshold_pct(p25: Column) -> Column:
    """h2(100 x quantile) from the six-place exact quantile; double."""
    return half_up(exact_decimal(p25, THRESHOLD_DIGITS) * F.lit(100), 2).cast("double")


def kpi_pct(col: str, scale: int = 4) -> Column:
    """h2(KPI x 100) of one campaign's four-place rate; double."""
    return half_up(exact_decimal(F.col(col), scale) * F.lit(100), 2).cast("double")


def recommended_action(flags: Column) -> Column:
    return (
        F.when(flags == 3, F.lit(ACTION_PAUSE)).when(flags == 2, F.lit(ACTION_REVIEW)).otherwise(F.lit(ACTION_MONITOR))
    )


def underperformer_actions(
    master: DataFrame, settings: Settings = DEFAULTS, thresholds: DataFrame | None = None
) -> DataFrame:
    """Campaigns with enough flags, the thresholds (from all campaigns, shown
    on every row), spend at risk and a recommended action."""
    if thresholds is None:
        thresholds = kpi_thresholds(master, settings)
    pct = thresholds.select(
        threshold_pct(F.col("ctr_p25")).alias("ctr_threshold_pct"),
        threshold_pct(F.col("cvr_p25")).alias("cvr_threshold_pct"),
    )
    flagged = attach_thresholds(master.filter(is_underperforming(F.col("underperforming_flags"), settings)), pct)
    return flagged.select(
        "campaign_id",
        "channel",
        "campaign_type",
        "region",
        kpi_pct("ctr").alias("ctr_pct"),
        "ctr_threshold_pct",
        kpi_pct("cvr").alias("cvr_pct"),
        "cvr_threshold_pct",
        "roas",
        "underperforming_flags",
        "performance_tier",
        half_up(F.col("total_spend"), 0).cast(WHOLE).alias("spend_at_risk"),
        recommended_action(F.col("underperforming_flags")).alias("recommended_action"),
    ).orderBy(F.desc("underperforming_flags"), F.asc_nulls_last("roas"), F.asc("campaign_id"))


def mean_roas_where(condition: Column | None) -> Column:
    """h2 of the mean non-NULL ROAS of the rows meeting ``condition``."""
    roas_units = units(exact_decimal(F.col("roas"), 2), 2)
    roas = F.col("roas")
    if condition is not None:
        roas_units = F.when(condition, roas_units)
        roas = F.when(condition, roas)
    count = F.count(roas).cast(WHOLE) * F.lit(100).cast(WHOLE)
    return ratio_half_up(F.sum(roas_units), count, 2).cast("double")


def type_channel_roas_matrix(master: DataFrame) -> DataFrame:
    """Mean ROAS per campaign type for each standard channel (exact text
    match), plus the overall mean over every channel."""
    cells = [mean_roas_where(F.col("channel") == F.lit(name)).alias(out) for name, out in MATRIX_CHANNELS]
    return (
        master.groupBy("campaign_type")
        .agg(*cells, mean_roas_where(None).alias("overall_avg_roas"))
        .orderBy(F.desc_nulls_last("overall_avg_roas"), F.asc_nulls_last("campaign_type"))
    )


def budget_utilization(master: DataFrame) -> DataFrame:
    """Per campaign: spend against budget, revenue, ROAS, tier, and the
    running spend within its channel from the best ROAS down (tied ROAS
    share one total)."""
    with_running = running_total(master, "total_spend", "channel", "roas", "_running_spend")
    utilization = ratio_half_up(units(F.col("total_spend"), 2) * F.lit(100), units(F.col("budget_usd"), 2), 1)
    return order(
        with_running.select(
            "campaign_id",
            "campaign_name",
            "channel",
            "budget_usd",
            half_up(F.col("total_spend"), 0).cast(WHOLE).alias("actual_spend"),
            utilization.cast("double").alias("budget_utilization_pct"),
            half_up(F.col("total_revenue"), 0).cast(WHOLE).alias("revenue"),
            "roas",
            "performance_tier",
            half_up(F.col("_running_spend"), 0).cast(WHOLE).alias("cumulative_spend_by_channel"),
        ),
        ("budget_utilization_pct", "desc"),
        "campaign_id",
    )


def monthly_trend(master: DataFrame) -> DataFrame:
    """Per start month: campaigns, totals, pooled ROAS, mean CTR, and the
    revenue change from the previous month present (NULL month last)."""
    per_month = master.groupBy(month_key(F.col("start_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("campaigns_started"),
        money_h0("total_spend").alias("total_spend"),
        money_h0("total_revenue").alias("total_revenue"),
        pooled_ratio(F.sum("total_revenue"), F.sum("total_spend"), 2).alias("monthly_roas"),
        mean_kpi_pct("ctr", 4).alias("avg_ctr_pct"),
        F.sum("total_revenue").alias("_revenue"),
    )
    _, delta, percent = period_change("_revenue", "month")
    return per_month.select(
        "month",
        "campaigns_started",
        "total_spend",
        "total_revenue",
        "monthly_roas",
        "avg_ctr_pct",
        half_up(delta, 0).cast(WHOLE).alias("mom_revenue_delta"),
        percent.cast("double").alias("mom_change_pct"),
    ).orderBy(F.asc_nulls_last("month"))


def top_campaigns(master: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """The k best campaigns by ROAS, with their ROAS quartile among all.

    The top k come from a distributed top-k (``TakeOrderedAndProject``); the
    quartile needs only their positions and the total row count (a scalar
    subquery).
    """
    top = top_k(master, "roas", settings.top_k, tie_breaker="campaign_id")
    total = master.agg(F.count(F.lit(1))).scalar()
    position = F.row_number().over(Window.orderBy(F.desc_nulls_last("roas"), F.asc("campaign_id")))
    ranked = top.withColumn("_n", total).withColumn("_pos", position)
    return ranked.select(
        "campaign_id",
        "channel",
        "campaign_type",
        "region",
        half_up(F.col("total_spend"), 0).cast(WHOLE).alias("spend"),
        half_up(F.col("total_revenue"), 0).cast(WHOLE).alias("revenue"),
        "roas",
        kpi_pct("ctr").alias("ctr_pct"),
        kpi_pct("cvr").alias("cvr_pct"),
        half_up(exact_decimal(F.col("cpa"), 2), 0).cast(WHOLE).alias("cpa"),
        "performance_tier",
        ntile_of_position(F.col("_pos"), F.col("_n")).alias("roas_quartile"),
    ).orderBy(F.desc_nulls_last("roas"), F.asc("campaign_id"))


def region_channel_spend(master: DataFrame) -> DataFrame:
    """Per region and channel: totals, mean ROAS and the channel's share of
    its region's spend (window over the pair aggregates, by region)."""
    pairs = master.groupBy("region", "channel").agg(
        F.count(F.lit(1)).alias("campaigns"),
        money_h0("total_spend").alias("total_spend"),
        money_h0("total_revenue").alias("total_revenue"),
        mean_roas_where(None).alias("avg_roas"),
        F.sum("total_spend").alias("_spend"),
    )
    share = share_of_group("_spend", "region", 1)
    return pairs.select(
        "region",
        "channel",
        "campaigns",
        "total_spend",
        "total_revenue",
        "avg_roas",
        share.cast("double").alias("pct_of_region_spend"),
    ).orderBy(F.asc_nulls_last("region"), F.desc_nulls_last("total_spend"), F.asc_nulls_last("channel"))
