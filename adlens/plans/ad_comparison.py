"""Compare the ads of a campaign by click-through rate.

Each ad's rows are reduced to exact integer sums first; the campaign's other
ads are then the campaign's sums less the ad's own, so no ad's rows ever meet
another's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.config import DEFAULTS, Settings
from adlens.functions.rounding import rnd
from adlens.operators.cleaning import clean_ads, keep_funded
from adlens.operators.rollups import CTR_SCALE, rate_units
from adlens.schemas import MONEY_TOTAL

#: |t| from which two ads differ (5% two-sided, normal approximation).
CLEAR_T = 1.96
_SUMS = ("n", "sum", "squares")


def _variance(n: Column, total: Column, squares: Column) -> Column:
    """Sample variance from exact sums; NULL below two rows."""
    scatter = (n * squares - total * total).cast("double")
    return F.when(n > 1, scatter / (n.cast("double") * (n - 1).cast("double")))


def ad_comparison(campaigns: DataFrame, ads: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """One row per ad of each funded campaign with at least two delivered ads.

    ``t`` is Welch's statistic of the ad's daily rates against those of the
    campaign's other ads together: NULL when a side has fewer than two rows
    or neither varies. ``verdict`` says whether the ad is clearly ``better``
    or ``worse``.
    """
    rows = clean_ads(ads, settings).join(keep_funded(campaigns).select("campaign_id"), "campaign_id", "left_semi")
    unit = rate_units("ctr")
    per_ad = rows.groupBy("campaign_id", "ad_id").agg(
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("spend_usd").cast(MONEY_TOTAL).alias("spend"),
        F.count(F.lit(1)).cast("decimal(38,0)").alias("n"),
        F.sum(unit).cast("decimal(38,0)").alias("sum"),
        F.sum((unit * unit).cast("decimal(20,0)")).cast("decimal(38,0)").alias("squares"),
    )
    totals = per_ad.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("ads"), *(F.sum(c).cast("decimal(38,0)").alias(f"all_{c}") for c in _SUMS)
    )
    both = per_ad.join(totals.filter(F.col("ads") > 1), "campaign_id")
    both = both.withColumns({f"other_{c}": F.col(f"all_{c}") - F.col(c) for c in _SUMS})
    own, other = ([F.col(p + c) for c in _SUMS] for p in ("", "other_"))
    mean, others_mean = (s.cast("double") / n.cast("double") for n, s, _ in (own, other))
    error = _variance(*own) / own[0].cast("double") + _variance(*other) / other[0].cast("double")
    t = F.when(error > 0, rnd((mean - others_mean) / F.sqrt(error), 4))
    verdict = F.when(F.col("t") >= CLEAR_T, "better").when(F.col("t") <= -CLEAR_T, "worse").otherwise("no difference")
    per_unit = F.lit(float(10**CTR_SCALE))
    return both.select(
        "campaign_id",
        "ad_id",
        "impressions",
        "clicks",
        "spend",
        (mean / per_unit).alias("mean_ctr"),
        (others_mean / per_unit).alias("others_mean_ctr"),
        t.alias("t"),
    ).withColumn("verdict", verdict)
