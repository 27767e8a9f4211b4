"""Underperformance flags and the ROAS performance tier.

The CTR and CVR thresholds are global quantiles over all campaigns, so one
new campaign can move every flag; they are always recomputed over the whole
frame.  They reach every row as a scalar subquery: Spark computes the
one-row aggregate once and uses its value as a constant, with no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.config import DEFAULTS, Settings
from adlens.functions.rounding import rnd

# A quartile of four-place rates has at most six places.
THRESHOLD_DIGITS = 6


def kpi_thresholds(kpis: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Exact, linearly interpolated quantiles of the non-NULL ``ctr`` and
    ``cvr`` (``ctr_p25``, ``cvr_p25``), rounded to six places.

    ``percentile`` keeps a count per distinct value, and a four-place rate
    has few distinct values, so this stays small however many campaigns
    there are.
    """
    q = settings.flag_quantile
    return kpis.agg(
        rnd(F.percentile(F.col("ctr"), F.lit(q)), THRESHOLD_DIGITS).alias("ctr_p25"),
        rnd(F.percentile(F.col("cvr"), F.lit(q)), THRESHOLD_DIGITS).alias("cvr_p25"),
    )


def approx_kpi_thresholds(kpis: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Quick estimate of the thresholds for previews on very many campaigns.

    ``percentile_approx`` returns an observed value whose rank is within
    ``1 / accuracy`` of the requested one; the accuracy is chosen so the rank
    error stays ten times below ``settings.approx_rank_error``.
    """
    accuracy = int(10 / settings.approx_rank_error)
    q = settings.flag_quantile
    return kpis.agg(
        F.percentile_approx(F.col("ctr"), q, accuracy).cast("double").alias("ctr_p25"),
        F.percentile_approx(F.col("cvr"), q, accuracy).cast("double").alias("cvr_p25"),
    )


def below(value: Column, threshold: Column) -> Column:
    """Strictly below the threshold; a NULL on either side is not below."""
    return F.coalesce(value < threshold, F.lit(False))


def flag_low_ctr(ctr: Column, p25: Column) -> Column:
    return below(ctr, p25)


def flag_low_cvr(cvr: Column, p25: Column) -> Column:
    return below(cvr, p25)


def flag_low_roas(roas: Column, settings: Settings = DEFAULTS) -> Column:
    return below(roas, F.lit(settings.min_roas))


def underperforming_flags(*flags: Column) -> Column:
    """Number of true flags."""
    total = F.lit(0)
    for flag in flags:
        total = total + flag.cast("int")
    return total.cast("int")


def performance_tier(roas: Column, settings: Settings = DEFAULTS) -> Column:
    """Tier by ROAS, a NULL ROAS counting as 0; each cut is inclusive above."""
    value = F.coalesce(roas, F.lit(0.0))
    poor, below_avg, good = settings.tier_cuts
    names = settings.tier_names
    return (
        F.when(value <= F.lit(poor), F.lit(names[0]))
        .when(value <= F.lit(below_avg), F.lit(names[1]))
        .when(value <= F.lit(good), F.lit(names[2]))
        .otherwise(F.lit(names[3]))
    )


def is_underperforming(flags: Column, settings: Settings = DEFAULTS) -> Column:
    return flags >= F.lit(settings.min_flags)


def one_row_value(frame: DataFrame) -> Column:
    """The single row of a one-row frame as a struct-valued scalar subquery.

    Referencing its fields reuses the one subquery; Spark runs it once.
    """
    return frame.select(F.struct(*frame.columns)).scalar()


def attach_thresholds(df: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Put the values of the one-row threshold frame on every row."""
    value = one_row_value(thresholds)
    return df.select("*", *[value.getField(c).alias(c) for c in thresholds.columns])


def flag_underperformers(
    kpis: DataFrame, settings: Settings = DEFAULTS, thresholds: DataFrame | None = None
) -> DataFrame:
    """Add the three flags, their count and the performance tier."""
    if thresholds is None:
        thresholds = kpi_thresholds(kpis, settings)
    t = thresholds.select(F.col("ctr_p25").alias("_ctr_p25"), F.col("cvr_p25").alias("_cvr_p25"))
    with_t = attach_thresholds(kpis, t)
    low_ctr = flag_low_ctr(F.col("ctr"), F.col("_ctr_p25"))
    low_cvr = flag_low_cvr(F.col("cvr"), F.col("_cvr_p25"))
    low_roas = flag_low_roas(F.col("roas"), settings)
    return with_t.select(
        *kpis.columns,
        low_ctr.alias("flag_low_ctr"),
        low_cvr.alias("flag_low_cvr"),
        low_roas.alias("flag_low_roas"),
        underperforming_flags(low_ctr, low_cvr, low_roas).alias("underperforming_flags"),
        performance_tier(F.col("roas"), settings).alias("performance_tier"),
    )
