"""Keep the campaign master current while daily facts keep arriving.

Ad and conversion rows land as files in two folders, in arrival order.
Both are read as file streams with their declared schemas, cleaned row by
row (the same rules as the batch job), and merged into one streaming
aggregate keyed by campaign_id.  Spark's state store holds those running
sums (with each campaign's set of delivery dates) and the checkpoint holds
the stream's offsets, so a restarted job resumes without losing or double
counting a file: no watermark is set, as a late row must still count
whenever it arrives.

After every micro-batch, ``foreachBatch`` receives the complete campaign
table, finishes the rollups exactly as the batch job does, recomputes
the global thresholds and flags over all campaigns (one late row can change
the flags of others), logs the six checks without raising, and publishes the
new master beside the old one: readers move on to it only once it is complete.
Masters that newer ones have replaced are deleted after a few batches.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adlens import schemas
from adlens.config import DEFAULTS, Settings
from adlens.operators.cleaning import clean_ads, clean_campaigns, clean_conversions
from adlens.operators.kpis import compute_kpis
from adlens.operators.quality import validation_report
from adlens.operators.rollups import CTR_SCALE, aggregate_daily, attach_totals, rate_units
from adlens.operators.scoring import flag_underperformers

_MONEY_TOTAL = schemas.MONEY_TOTAL.simpleString()
_MONEY = schemas.MONEY.simpleString()


def _fact_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path)


def campaign_stream(ads: DataFrame, conversions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Cleaned ad and conversion rows merged into running sums per campaign.

    The state is one row per campaign: the fact sums plus the set of dates
    with delivery (for the exact count of active days).  The set is bounded
    by the campaign's calendar span, not by its rows, so a campaign holding
    a large share of the rows keeps a small state; rows are combined within
    each task before they reach the state store.
    """
    zero_long = F.lit(0).cast("long")
    null_long = F.lit(None).cast("long")
    null_money = F.lit(None).cast(_MONEY)
    ad_rows = clean_ads(ads, settings).select(
        "campaign_id",
        F.col("date").alias("ad_date"),
        "impressions",
        "clicks",
        F.col("spend_usd").alias("spend"),
        rate_units("ctr").alias("ctr_units"),
        F.lit(1).cast("long").alias("ad_rows"),
        null_long.alias("conversions"),
        null_money.alias("revenue"),
        null_money.alias("order_value"),
        zero_long.alias("conversion_rows"),
    )
    conversion_rows = clean_conversions(conversions).select(
        "campaign_id",
        F.lit(None).cast("date").alias("ad_date"),
        null_long.alias("impressions"),
        null_long.alias("clicks"),
        null_money.alias("spend"),
        null_long.alias("ctr_units"),
        zero_long.alias("ad_rows"),
        "conversions",
        F.col("revenue_usd").alias("revenue"),
        F.col("avg_order_value").alias("order_value"),
        F.lit(1).cast("long").alias("conversion_rows"),
    )
    return (
        ad_rows.unionByName(conversion_rows)
        .groupBy("campaign_id")
        .agg(
            F.sum("impressions").alias("impressions"),
            F.sum("clicks").alias("clicks"),
            F.sum("spend").alias("spend"),
            F.sum("ctr_units").alias("ctr_units"),
            F.sum("ad_rows").alias("ad_rows"),
            F.collect_set("ad_date").alias("ad_dates"),
            F.sum("conversions").alias("conversions"),
            F.sum("revenue").alias("revenue"),
            F.sum("order_value").alias("order_value"),
            F.sum("conversion_rows").alias("conversion_rows"),
        )
    )


def master_from_campaign_state(
    campaigns: DataFrame, state: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """The 30-column master from the per-campaign stream state."""
    ads = state.filter(F.col("ad_rows") > 0).select(
        "campaign_id",
        F.col("impressions").alias("total_impressions"),
        F.col("clicks").alias("total_clicks"),
        F.col("spend").cast(_MONEY_TOTAL).alias("total_spend"),
        (F.col("ctr_units").cast("double") / (F.col("ad_rows") * F.lit(float(10**CTR_SCALE)))).alias(
            "avg_daily_ctr"
        ),
        F.size("ad_dates").cast("long").alias("active_days"),
    )
    conversions = state.filter(F.col("conversion_rows") > 0).select(
        "campaign_id",
        F.coalesce(F.col("conversions"), F.lit(0).cast("long")).alias("total_conversions"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast(_MONEY_TOTAL).alias("total_revenue"),
        (F.col("order_value").cast("double") / F.col("conversion_rows")).alias("avg_order_value"),
    )
    kpis = compute_kpis(attach_totals(clean_campaigns(campaigns), aggregate_daily(ads, conversions)))
    return flag_underperformers(kpis, settings).select(*schemas.MASTER_COLUMNS)


def _remove(spark: SparkSession, path: str) -> None:
    """Delete a folder with Spark's own file access, on whatever storage it lies."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


PUBLISHED_SCHEMA = "batch_id long, path string, published_at timestamp"


def read_published_master(spark: SparkSession, output_path: str) -> DataFrame:
    """The master of the last completed batch of a stream writing to ``output_path``.

    The latest one published counts, as a stream that starts again with a new
    checkpoint numbers its batches from 0.
    """
    published = spark.read.schema(PUBLISHED_SCHEMA).parquet(f"{output_path}/published")
    latest = published.orderBy(F.desc("published_at"), F.desc("batch_id"), "path").first()
    return spark.read.parquet(latest["path"])


def start_master_stream(
    spark: SparkSession,
    campaigns: DataFrame,
    ads_path: str,
    conversions_path: str,
    output_path: str,
    checkpoint_path: str,
    checks_path: str | None = None,
    files_per_batch: int | None = None,
    available_now: bool = False,
    keep_versions: int = 3,
    settings: Settings = DEFAULTS,
    log=print,
) -> StreamingQuery:
    """Start the stream; returns the running query.

    ``read_published_master`` reads the master of the last completed batch
    from ``output_path``, also while a batch runs or after one has failed.
    ``checks_path``, when given, gets the six checks of every
    batch under ``batch_id=<id>``.  Progress lives in ``checkpoint_path``.
    With ``available_now`` the query consumes what has landed, in batches of
    at most ``files_per_batch`` files per source, and then stops.

    Each batch writes a whole master, so storage would grow with every batch:
    of the masters this query has published, the newest ``keep_versions``
    stay and older ones are deleted. A reader that opened one has that many
    batches to finish. Masters of earlier queries are left alone.
    """
    if keep_versions < 1:
        raise ValueError("keep_versions must be at least 1, as the newest master is the one in use")
    ads = _fact_stream(spark, ads_path, schemas.AD_PERFORMANCE, files_per_batch)
    conversions = _fact_stream(spark, conversions_path, schemas.CONVERSIONS, files_per_batch)
    state = campaign_stream(ads, conversions, settings)

    versions: list[str] = []  # published by this query and not deleted, oldest first

    def publish(batch: DataFrame, batch_id: int) -> None:
        # The batch is read twice (ad and conversion rollups), so it is kept
        # while the master is made; lost parts come from the state store again.
        current = batch.persist()
        try:
            version = f"{output_path}/versions/{batch_id}-{uuid.uuid4().hex}"
            master_from_campaign_state(campaigns, current, settings).write.parquet(version)
        finally:
            current.unpersist()
        entry = spark.createDataFrame([(batch_id, version, dt.datetime.now(dt.UTC))], PUBLISHED_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(f"{output_path}/published")
        versions.append(version)
        while len(versions) > keep_versions:
            _remove(spark, versions.pop(0))
        report = validation_report(spark.read.parquet(version))
        for row in report.collect():
            log(f"batch {batch_id}: [{row['status']}] {row['check']}")
        if checks_path:
            report.write.mode("overwrite").parquet(f"{checks_path}/batch_id={batch_id}")

    writer = state.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.foreachBatch(publish).start()
