"""The dashboard analyses over the campaign master, as DataFrames.

Each chart of the analysis dashboard becomes the table behind it, and the
printed findings become rows.  These use the KPI rounding ``rnd`` (half to
even on doubles) and the ``fmt`` labels; groups with a NULL key are left out,
as the charts' group-bys drop them.

Means are computed from exact integer sums of the rounded KPIs, so results do
not depend on row order or partitioning.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.config import DEFAULTS, Settings
from adlens.functions.dates import month_key
from adlens.functions.formatting import fmt, money_label, multiple_label, percent_label
from adlens.functions.rounding import exact_decimal, rnd, safe_divide, units
from adlens.operators.scoring import is_underperforming, one_row_value
from adlens.operators.windows import best_and_worst, bottom_k

KPI_SCALES = {"ctr": 4, "cvr": 4, "cpc": 2, "cpa": 2, "roas": 2, "roi_pct": 1, "cpm": 2, "revenue_per_click": 2}


def mean_of(col: str) -> Column:
    """Mean of the non-NULL values of a rounded KPI, as the double nearest
    the exact mean; NULL when there is none."""
    scale = KPI_SCALES[col]
    total = F.sum(units(exact_decimal(F.col(col), scale), scale)).cast("double")
    return F.try_divide(total, F.count(F.col(col)) * F.lit(float(10**scale)))


def money_sum(col: str) -> Column:
    """Exact sum of a money column, NULLs skipped, 0 when all are NULL."""
    return F.coalesce(F.sum(col), F.lit(0)).cast("decimal(38,2)")


def underperformer_count(settings: Settings = DEFAULTS) -> Column:
    return F.count_if(is_underperforming(F.col("underperforming_flags"), settings)).cast("long")


def kpi_dashboard(master: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Eight labelled headline metrics: (metric, value) text rows."""
    totals = master.agg(
        F.count(F.lit(1)).alias("n"),
        money_sum("total_spend").cast("double").alias("spend"),
        money_sum("total_revenue").cast("double").alias("revenue"),
        mean_of("ctr").alias("ctr"),
        mean_of("cvr").alias("cvr"),
        mean_of("cpa").alias("cpa"),
        underperformer_count(settings).alias("under"),
    )
    metrics = [
        ("Total Campaigns", F.col("n").cast("string")),
        ("Total Spend ($)", money_label(F.col("spend"), 0, thousands=True)),
        ("Total Revenue ($)", money_label(F.col("revenue"), 0, thousands=True)),
        ("Overall ROAS", multiple_label(safe_divide(F.col("revenue"), F.col("spend")), 2)),
        ("Avg CTR", percent_label(F.col("ctr"), 2)),
        ("Avg CVR", percent_label(F.col("cvr"), 2)),
        ("Avg CPA ($)", money_label(F.col("cpa"), 0, thousands=False)),
        ("Underperforming", F.concat(F.col("under").cast("string"), F.lit(" campaigns"))),
    ]
    rows = F.explode(F.array(*[F.struct(F.lit(k).alias("metric"), v.alias("value")) for k, v in metrics]))
    return totals.select(rows.alias("r")).select("r.metric", "r.value")


def channel_comparison(master: DataFrame) -> DataFrame:
    """Per non-NULL channel: campaigns, rounded totals, mean CTR, CVR and
    ROAS (three places), and pooled ROAS from the rounded totals."""
    per_channel = (
        master.filter(F.col("channel").isNotNull())
        .groupBy("channel")
        .agg(
            F.count(F.lit(1)).alias("campaigns"),
            rnd(money_sum("total_spend"), 3).alias("total_spend"),
            rnd(money_sum("total_revenue"), 3).alias("total_rev"),
            rnd(mean_of("ctr"), 3).alias("avg_ctr"),
            rnd(mean_of("cvr"), 3).alias("avg_cvr"),
            rnd(mean_of("roas"), 3).alias("avg_roas"),
        )
    )
    return per_channel.withColumn("roas", rnd(safe_divide(F.col("total_rev"), F.col("total_spend")), 2)).orderBy(
        "channel"
    )


def channel_leaderboards(comparison: DataFrame) -> DataFrame:
    """Channels ranked on mean CTR, mean CVR and pooled ROAS, with labels.

    Built on ``channel_comparison``'s rows (one per channel), so the window
    runs over a handful of rows per metric.
    """
    metrics = [
        ("avg_ctr", lambda v: percent_label(v, 2)),
        ("avg_cvr", lambda v: percent_label(v, 2)),
        ("roas", lambda v: multiple_label(v, 2)),
    ]
    long = comparison.select(
        "channel",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m, _ in metrics])
        ).alias("r"),
    ).select("r.metric", "channel", "r.value")
    position = F.row_number().over(
        Window.partitionBy("metric").orderBy(F.desc_nulls_last("value"), F.asc("channel"))
    )
    label = F.when(F.col("metric") == "roas", multiple_label(F.col("value"), 2)).otherwise(
        percent_label(F.col("value"), 2)
    )
    return long.select(
        "metric", position.cast("int").alias("position"), "channel", "value", label.alias("label")
    ).orderBy("metric", "position")


def campaign_type_efficiency(master: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per non-NULL campaign type: mean ROAS, CVR, CPA, total revenue, and
    whether the mean ROAS is below the minimum."""
    per_type = (
        master.filter(F.col("campaign_type").isNotNull())
        .groupBy("campaign_type")
        .agg(
            rnd(mean_of("roas"), 3).alias("avg_roas"),
            rnd(mean_of("cvr"), 3).alias("avg_cvr"),
            rnd(mean_of("cpa"), 3).alias("avg_cpa"),
            rnd(money_sum("total_revenue"), 3).alias("total_rev"),
        )
    )
    below = F.coalesce(F.col("avg_roas") < F.lit(settings.min_roas), F.lit(False))
    return per_type.withColumn("below_min_roas", below).orderBy(
        F.asc_nulls_last("avg_roas"), F.asc("campaign_type")
    )


def flag_distribution(master: DataFrame) -> DataFrame:
    """Campaigns per flag count; counts that never occur have no row."""
    return (
        master.groupBy("underperforming_flags")
        .agg(F.count(F.lit(1)).alias("campaigns"))
        .orderBy("underperforming_flags")
    )


def tier_distribution(master: DataFrame) -> DataFrame:
    """Campaigns per performance tier with their percent share."""
    per_tier = master.groupBy("performance_tier").agg(F.count(F.lit(1)).alias("campaigns"))
    total = F.sum("campaigns").over(Window.partitionBy())
    return per_tier.select(
        "performance_tier",
        "campaigns",
        rnd(F.lit(100.0) * F.col("campaigns") / total, 1).alias("pct_share"),
    ).orderBy(F.desc("campaigns"), F.asc("performance_tier"))


def worst_underperformers(master: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """The k lowest-ROAS campaigns among the underperformers."""
    flagged = master.filter(is_underperforming(F.col("underperforming_flags"), settings))
    return (
        bottom_k(flagged, "roas", settings.top_k, tie_breaker="campaign_id")
        .select(
            "campaign_id",
            "channel",
            "campaign_type",
            "ctr",
            "cvr",
            "roas",
            "underperforming_flags",
            "performance_tier",
        )
    )


def spend_vs_revenue(master: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per campaign with a channel: spend, revenue, marker size (40 x ROAS,
    NULL ROAS as 1), zone against the break-even and minimum-ROAS lines, and
    the common axis maximum (a scalar subquery over the same rows)."""
    rows = master.filter(F.col("channel").isNotNull())
    axis = rows.agg(F.greatest(F.max("total_spend"), F.max("total_revenue")).cast("double")).scalar()
    spend, revenue = F.col("total_spend"), F.col("total_revenue")
    zone = (
        F.when(spend.isNull() | revenue.isNull(), F.lit(None).cast("string"))
        .when(revenue < spend * _exact(settings.break_even_roas), F.lit("below break-even"))
        .when(revenue < spend * _exact(settings.min_roas), F.lit("below threshold"))
        .otherwise(F.lit("above threshold"))
    )
    return rows.select(
        "campaign_id",
        "channel",
        "total_spend",
        "total_revenue",
        (F.lit(40.0) * F.coalesce(F.col("roas"), F.lit(1.0))).alias("marker_size"),
        zone.alias("zone"),
        axis.alias("axis_max"),
    )


def _exact(multiple: float) -> Column:
    """A ROAS multiple as an exact decimal, so money compares without rounding."""
    return F.lit(Decimal(str(multiple)))


def observed_types(frame: DataFrame) -> list[str]:
    """Sorted distinct non-NULL campaign types of a frame (a small list)."""
    rows = frame.filter(F.col("campaign_type").isNotNull()).select("campaign_type").distinct().collect()
    return sorted(r["campaign_type"] for r in rows)


def roas_heatmap(master: DataFrame, types: list[str] | None = None) -> DataFrame:
    """Mean ROAS (two places) with channels as rows and campaign types as
    columns, in ascending order; an empty cell is NULL.

    ``types`` lists the columns; when omitted they are the types observed
    in ``master`` (one small distinct job).
    """
    if types is None:
        types = observed_types(master)
    rows = master.filter(F.col("channel").isNotNull() & F.col("campaign_type").isNotNull())
    roas_units = units(exact_decimal(F.col("roas"), 2), 2)
    cells = []
    for t in types:
        hit = F.col("campaign_type") == F.lit(t)
        total = F.sum(F.when(hit, roas_units)).cast("double")
        count = F.count(F.when(hit, F.col("roas")))
        cells.append(rnd(F.try_divide(total, count * F.lit(100.0)), 2).alias(t))
    return rows.groupBy("channel").agg(*cells).orderBy("channel")


def monthly_spend_revenue(master: DataFrame) -> DataFrame:
    """Per start month: exact spend and revenue, campaigns, pooled ROAS."""
    return (
        master.filter(F.col("start_date").isNotNull())
        .groupBy(month_key(F.col("start_date")).alias("month_str"))
        .agg(
            money_sum("total_spend").alias("spend"),
            money_sum("total_revenue").alias("revenue"),
            F.count(F.lit(1)).alias("campaigns"),
        )
        .withColumn("roas", rnd(safe_divide(F.col("revenue"), F.col("spend")), 2))
        .orderBy("month_str")
    )


def wasted_spend_total(settings: Settings = DEFAULTS) -> Column:
    wasted = F.when(F.col("roas") < F.lit(settings.break_even_roas), F.col("total_spend"))
    return F.coalesce(F.sum(wasted), F.lit(0)).cast("decimal(38,2)")


def wasted_spend(master: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Total spend of campaigns whose ROAS is below break-even; 0 if none."""
    return master.agg(wasted_spend_total(settings).alias("wasted_spend"))


def _best_and_worst(master: DataFrame, key: str) -> DataFrame:
    """Highest and lowest mean ROAS label of ``key``; ties go to the label
    first in ascending order, groups without a ROAS are skipped."""
    means = (
        master.filter(F.col(key).isNotNull() & F.col("roas").isNotNull())
        .groupBy(key)
        .agg(mean_of("roas").alias("mean_roas"))
    )
    return best_and_worst(means, key, "mean_roas")


def executive_summary(master: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """One row: best and worst channel and best type by mean ROAS, the
    underperformer count and the wasted spend."""
    channels = one_row_value(_best_and_worst(master, "channel"))
    types = one_row_value(_best_and_worst(master, "campaign_type"))
    totals = master.agg(
        underperformer_count(settings).alias("underperformers"),
        wasted_spend_total(settings).alias("estimated_waste"),
    )
    return totals.select(
        channels.getField("best").alias("best_channel"),
        channels.getField("worst").alias("worst_channel"),
        types.getField("best").alias("best_type"),
        "underperformers",
        "estimated_waste",
    )


def recommendations(summary: DataFrame) -> DataFrame:
    """The three recommended actions drawn from the executive summary."""
    best, worst, best_type = F.col("best_channel"), F.col("worst_channel"), F.col("best_type")
    waste = F.format_number(F.col("estimated_waste"), 0)
    texts = [
        F.concat(F.lit("Reallocate budget from "), worst, F.lit(" to "), best, F.lit(". "), best,
                 F.lit(" delivers highest ROAS consistently.")),
        F.concat(F.lit("Pause "), F.col("underperformers").cast("string"),
                 F.lit(" flagged campaigns immediately. Estimated spend recovery: $"), waste),
        F.concat(F.lit("Scale "), best_type,
                 F.lit(" campaigns — highest conversion efficiency across all channels. "
                       "Increase budget by 20%.")),
    ]
    rows = F.explode(
        F.array(*[F.struct(F.lit(i + 1).alias("item"), t.alias("text")) for i, t in enumerate(texts)])
    )
    return summary.select(rows.alias("r")).select(F.col("r.item").cast("int").alias("item"), "r.text")


def master_preview(master: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """The first rows of the master by campaign_id (binary string order)."""
    return master.orderBy("campaign_id").limit(settings.preview_rows)
