"""Row-level cleaning of the three sources that feed the master.

All rules are narrow projections and filters.  Comparisons of stored columns
reach the Parquet scan; the rule on the computed rate runs right above it.
No cleaner removes duplicate rows: a re-sent row counts as often as it
arrives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.config import DEFAULTS, Settings
from adlens.functions.rounding import rnd, safe_divide


class DuplicateCampaignError(ValueError):
    """A campaign_id occurs on more than one funded campaign row."""


DUPLICATE_MESSAGE = "Duplicate campaign IDs found: "


def parse_dates(df: DataFrame, *cols: str) -> DataFrame:
    """Turn ISO date text into dates; malformed text raises, NULL stays NULL.

    Columns that already are dates pass unchanged.
    """
    out = df
    for name in cols:
        if dict(df.dtypes)[name] != "date":
            text = F.col(name)
            parsed = F.try_to_date(text, "yyyy-MM-dd")
            checked = F.when(
                text.isNotNull() & parsed.isNull(),
                F.raise_error(F.concat(F.lit(f"malformed date in {name}: "), text)),
            ).otherwise(parsed)
            out = out.withColumn(name, checked.cast("date"))
    return out


def with_duration(df: DataFrame) -> DataFrame:
    """``duration_days`` = end_date - start_date in days (end exclusive).

    NULL when either date is NULL; negative durations are kept.
    """
    return df.withColumn("duration_days", F.datediff("end_date", "start_date").cast("int"))


def keep_funded(df: DataFrame) -> DataFrame:
    """Keep campaigns whose ``budget_usd`` is greater than zero (NULLs drop)."""
    return df.filter(F.col("budget_usd") > 0)


def duplicate_campaigns(campaigns: DataFrame) -> DataFrame:
    """campaign_ids carried by two or more funded rows, with their row count.

    IDs compare exactly (case and spaces matter).  Repeats among unfunded
    rows, such as drafts beside a live row, do not count.  An empty result
    means the uniqueness assertion of the ETL passes.
    """
    return (
        keep_funded(campaigns)
        .groupBy("campaign_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") > 1)
    )


def assert_unique_campaigns(df: DataFrame) -> DataFrame:
    """Fail the job if a campaign_id occurs on more than one row.

    The check is part of the plan (a count per id, then ``raise_error``), so
    the dimension is shuffled once on campaign_id and that partitioning is
    reused by the later joins on the same key.
    """
    per_id = Window.partitionBy("campaign_id")
    counted = df.withColumn("_id_rows", F.count(F.lit(1)).over(per_id))
    guarded = counted.withColumn(
        "_id_rows",
        F.when(
            F.col("_id_rows") > 1,
            F.raise_error(F.concat(F.lit(DUPLICATE_MESSAGE), F.coalesce(F.col("campaign_id"), F.lit("NULL")))),
        ).otherwise(F.col("_id_rows")),
    )
    return guarded.filter(F.col("_id_rows").isNotNull()).drop("_id_rows")


def raise_on_duplicates(campaigns: DataFrame, limit: int = 20) -> None:
    """Eager form of the uniqueness assertion.

    Raises with the number of repeated IDs and the first ``limit`` of them.
    """
    repeated = duplicate_campaigns(campaigns)
    found = [r["campaign_id"] for r in repeated.orderBy("campaign_id").limit(limit).collect()]
    if found:
        total = len(found) if len(found) < limit else repeated.count()
        named = ", ".join(str(x) for x in found) + (", ..." if total > len(found) else "")
        raise DuplicateCampaignError(f"{DUPLICATE_MESSAGE}{named} ({total} in all)")


def clean_campaigns(campaigns: DataFrame) -> DataFrame:
    """Funded campaigns with their duration; fails on a repeated campaign_id.

    All other columns, text included, pass unchanged.
    """
    out = parse_dates(campaigns, "start_date", "end_date")
    out = with_duration(keep_funded(out))
    return assert_unique_campaigns(out)


def with_daily_ctr(df: DataFrame) -> DataFrame:
    """Each ad row's click-through rate, rounded to four places (ties to even)."""
    return df.withColumn("ctr", rnd(safe_divide(F.col("clicks"), F.col("impressions")), 4))


def keep_delivered(df: DataFrame) -> DataFrame:
    """Keep ad rows with impressions > 0 and spend_usd > 0 (NULLs drop)."""
    return df.filter((F.col("impressions") > 0) & (F.col("spend_usd") > 0))


def drop_ctr_outliers(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Keep rows whose rounded ``ctr`` is at most the cap; NULL ctr drops."""
    return df.filter(F.coalesce(F.col("ctr") <= F.lit(settings.max_daily_ctr), F.lit(False)))


def clean_ads(ads: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Delivered, non-spike ad rows with their rounded daily ``ctr``.

    Exact repeats are all kept; dates outside a campaign's window are kept.
    """
    out = parse_dates(ads, "date")
    return drop_ctr_outliers(with_daily_ctr(keep_delivered(out)), settings)


def reject_reason(settings: Settings = DEFAULTS) -> Column:
    """The first rule of ``clean_ads`` that an ad row fails, NULL for a row it keeps.

    ``impressions`` (NULL or not above 0), else ``spend`` (NULL or not above
    0), else ``ctr`` (NULL clicks or rounded CTR above the cap).
    """
    impressions_ok = F.coalesce(F.col("impressions") > 0, F.lit(False))
    spend_ok = F.coalesce(F.col("spend_usd") > 0, F.lit(False))
    ctr = rnd(safe_divide(F.col("clicks"), F.col("impressions")), 4)
    ctr_ok = F.coalesce(ctr <= F.lit(settings.max_daily_ctr), F.lit(False))
    return (
        F.when(~impressions_ok, F.lit("impressions"))
        .when(~spend_ok, F.lit("spend"))
        .when(~ctr_ok, F.lit("ctr"))
    )


def ad_row_rejects(ads: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """The ad rows ``clean_ads`` drops, with the ``reason`` of each.

    Together with ``clean_ads`` this partitions the input exactly.
    """
    return ads.withColumn("reason", reject_reason(settings)).filter(F.col("reason").isNotNull())


def clip_negative(value: Column, dtype: str) -> Column:
    """Negative values become 0 of the same type; NULL stays NULL.

    Unlike ``greatest(value, 0)``, which turns NULL into 0.
    """
    return F.when(value < 0, F.lit(0).cast(dtype)).otherwise(value)


def clean_conversions(conversions: DataFrame) -> DataFrame:
    """Every conversion row, with negative revenue clipped to 0 and missing
    order values filled with 0.  Nothing is dropped or recomputed."""
    out = parse_dates(conversions, "date")
    revenue_type = dict(out.dtypes)["revenue_usd"]
    aov_type = dict(out.dtypes)["avg_order_value"]
    return out.withColumn("revenue_usd", clip_negative(F.col("revenue_usd"), revenue_type)).withColumn(
        "avg_order_value",
        F.coalesce(F.col("avg_order_value"), F.lit(0).cast(aov_type)),
    )
