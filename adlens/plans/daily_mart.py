"""Campaign performance by the day the money moved.

Ad and conversion rows are stacked and summed per campaign and day in one
shuffle, with partial sums made before it, so a campaign with very many rows
sends few. The trailing week runs over at most one row per campaign and day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.config import DEFAULTS, Settings
from adlens.operators import kpis
from adlens.operators.cleaning import clean_ads, clean_campaigns, clean_conversions, raise_on_duplicates
from adlens.schemas import MONEY_TOTAL
from adlens.session import scratch_path
from adlens.sources.readers import Sources

TRAILING_DAYS = 7
_MONEY = MONEY_TOTAL.simpleString()
_SUM = "decimal(38,2)"
MART_SCHEMA = (
    "campaign_id string, date date, channel string, campaign_type string, region string, impressions bigint, "
    f"clicks bigint, spend {_MONEY}, conversions bigint, revenue {_MONEY}, ctr double, cvr double, roas double, "
    f"spend_7d {_SUM}, revenue_7d {_SUM}, roas_7d double"
)
MART_COLUMNS = [column.split()[0] for column in MART_SCHEMA.split(", ")]


def daily_totals(clean_ads: DataFrame, clean_conversions: DataFrame) -> DataFrame:
    """Sums per campaign_id and date over both facts' cleaned rows.

    Rows without a date form one group per campaign; NULL amounts are
    skipped and an empty sum is 0.
    """
    ads = clean_ads.select("campaign_id", "date", "impressions", "clicks", F.col("spend_usd").alias("spend"))
    sales = clean_conversions.select("campaign_id", "date", "conversions", F.col("revenue_usd").alias("revenue"))
    return (
        ads.unionByName(sales, allowMissingColumns=True)
        .groupBy("campaign_id", "date")
        .agg(
            *(F.coalesce(F.sum(c), F.lit(0).cast("long")).alias(c) for c in ("impressions", "clicks")),
            F.coalesce(F.sum("spend"), F.lit(0)).cast(_MONEY).alias("spend"),
            F.coalesce(F.sum("conversions"), F.lit(0).cast("long")).alias("conversions"),
            F.coalesce(F.sum("revenue"), F.lit(0)).cast(_MONEY).alias("revenue"),
        )
    )


def campaign_daily_mart(sources: Sources, settings: Settings = DEFAULTS) -> DataFrame:
    """One row per funded campaign and day with rows in either fact.

    Beside the day's sums and rates it holds spend, revenue and ROAS of the
    week ending that day (NULL on the row without a date).
    """
    labels = clean_campaigns(sources.campaigns).select("campaign_id", "channel", "campaign_type", "region")
    days = daily_totals(clean_ads(sources.ad_performance, settings), clean_conversions(sources.conversions))
    week = Window.partitionBy("campaign_id").orderBy(F.unix_date("date")).rangeBetween(1 - TRAILING_DAYS, 0)

    def in_week(name: str):
        return F.when(F.col("date").isNotNull(), F.sum(name).over(week)).cast(_SUM).alias(f"{name}_7d")

    return (
        days.join(labels, "campaign_id")
        .select(
            "campaign_id",
            "date",
            "channel",
            "campaign_type",
            "region",
            "impressions",
            "clicks",
            "spend",
            "conversions",
            "revenue",
            kpis.ctr(F.col("clicks"), F.col("impressions")).alias("ctr"),
            kpis.cvr(F.col("conversions"), F.col("clicks")).alias("cvr"),
            kpis.roas(F.col("revenue"), F.col("spend")).alias("roas"),
            in_week("spend"),
            in_week("revenue"),
        )
        .withColumn("roas_7d", kpis.roas(F.col("revenue_7d"), F.col("spend_7d")))
    )


def write_daily_mart(spark: SparkSession, sources: Sources, path: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Write the daily table to ``path``, replacing earlier output whole, and return it as stored.

    A campaign_id repeated among funded campaigns raises before anything is
    replaced.
    """
    raise_on_duplicates(sources.campaigns)
    mart = campaign_daily_mart(sources, settings)
    mart.write.mode("overwrite").parquet(path)
    return spark.read.schema(mart.schema).parquet(path)


def arrived(sources: Sources, since: dt.datetime | None = None, before: dt.datetime | None = None) -> Sources:
    """The sources with only the fact rows that arrived in a span of time (``before`` is exclusive)."""

    def within(facts: DataFrame) -> DataFrame:
        facts = facts if since is None else facts.filter(F.col("loaded_at") >= F.lit(since))
        return facts if before is None else facts.filter(F.col("loaded_at") < F.lit(before))

    return Sources(sources.campaigns, within(sources.ad_performance), within(sources.conversions), sources.audience_segments)


def _on(dates: set[dt.date | None]) -> Column:
    """Whether the date is one of ``dates``, which may hold None for rows without one."""
    known = F.col("date").isin(sorted(d for d in dates if d))
    return F.coalesce(known, F.lit(False)) | F.col("date").isNull() if None in dates else known


def _state_path(path: str) -> str:
    return f"{path.rstrip('/')}-complete-until"


def read_dated_mart(spark: SparkSession, path: str) -> DataFrame:
    """The daily table that ``write_dated_mart`` and ``refresh_dated_mart`` keep under ``path``."""
    return spark.read.schema(MART_SCHEMA).parquet(path).select(*MART_COLUMNS)


def complete_until(spark: SparkSession, path: str) -> dt.datetime:
    """The arrival time up to which (exclusive) the stored table holds all fact rows."""
    return spark.read.schema("until timestamp").parquet(_state_path(path)).agg(F.max("until")).first()[0]


def _note_complete(spark: SparkSession, path: str, until: dt.datetime) -> None:
    spark.createDataFrame([(until,)], "until timestamp").coalesce(1).write.mode("append").parquet(_state_path(path))


def _by_day(mart: DataFrame) -> DataFrame:
    """Rows with each day in one task, so that it becomes one file; the days are shared out over all tasks."""
    return mart.repartition(int(mart.sparkSession.conf.get("spark.sql.shuffle.partitions")), "date")


def write_dated_mart(sources: Sources, path: str, before: dt.datetime, settings: Settings = DEFAULTS) -> None:
    """Write the daily table to a new folder, one part per day, from the fact rows that arrived ``before`` a time."""
    raise_on_duplicates(sources.campaigns)
    mart = campaign_daily_mart(arrived(sources, before=before), settings)
    _by_day(mart).write.partitionBy("date").parquet(path)
    _note_complete(mart.sparkSession, path, before)


def refresh_dated_mart(spark: SparkSession, sources: Sources, path: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Bring the stored daily table up to date and return how each changed day was restated.

    Only rows that arrived since the last write or refresh are looked at
    first: they can change their own day and, through the trailing week, the
    six after it. Those days alone are made anew, and only those that differ
    from the stored ones are replaced; the files of all others stay. A
    refresh that fails half way is repeated by the next one, as the time up
    to which the table is complete is noted last.

    The result has a row per changed day (a NULL date is one too): rows that
    are new, rows that differ, and the day's spend and revenue before and after.
    """
    raise_on_duplicates(sources.campaigns)
    since = complete_until(spark, path)
    late = arrived(sources, since=since)
    seen = late.ad_performance.select("date", "loaded_at").unionAll(late.conversions.select("date", "loaded_at"))
    found = seen.groupBy("date").agg(F.max("loaded_at").alias("last")).collect()  # one row per calendar day
    until = max((r["last"] for r in found), default=None)
    touched = {r["date"] and r["date"] + dt.timedelta(days=i) for r in found for i in range(TRAILING_DAYS)}
    needed = {d and d - dt.timedelta(days=i) for d in touched for i in range(TRAILING_DAYS)}
    facts = arrived(sources, before=until and until + dt.timedelta(microseconds=1))
    facts = facts._replace(ad_performance=facts.ad_performance.filter(_on(needed)), conversions=facts.conversions.filter(_on(needed)))
    key, values = ["date", "campaign_id"], [c for c in MART_COLUMNS if c not in ("date", "campaign_id")]

    def sides(mart: DataFrame, name: str) -> DataFrame:
        return mart.filter(_on(touched)).select(F.struct(*key).alias("key"), F.struct(*values).alias(name))

    both = sides(read_dated_mart(spark, path), "old").join(sides(campaign_daily_mart(facts, settings), "new"), "key", "full")
    both.write.parquet(staged := scratch_path(spark, "mart-refresh"))
    both = spark.read.schema(both.schema).parquet(staged)
    differs = F.col("old").isNotNull() & ~F.col("old").eqNullSafe(F.col("new"))

    def total(side: str, name: str) -> Column:
        return F.coalesce(F.sum(f"{side}.{name}"), F.lit(0)).cast(_SUM).alias(f"{name}_{'before' if side == 'old' else 'after'}")

    changes = both.groupBy("key.date").agg(
        F.count_if(F.col("old").isNull()).alias("new_rows"),
        F.count_if(differs).alias("changed_rows"),
        *(total(side, name) for name in ("spend", "revenue") for side in ("old", "new")),
    ).filter("new_rows + changed_rows > 0")
    changes.write.parquet(report := scratch_path(spark, "mart-changes"))
    changes = spark.read.schema(changes.schema).parquet(report)
    changed = {r["date"] for r in changes.select("date").collect()}
    if changed:
        fresh = both.select("key.*", "new.*").filter(_on(changed)).select(*MART_COLUMNS)
        dated = _by_day(fresh).write.partitionBy("date").mode("overwrite")
        dated.option("partitionOverwriteMode", "dynamic").parquet(path)
    if until:
        _note_complete(spark, path, until + dt.timedelta(microseconds=1))
    return changes
