"""Alert on running campaigns that stop delivering, while ad rows keep arriving.

Ad rows are read as a file stream in order of arrival. Every campaign is
checked at midnight (UTC) of each day it runs: it is silent if no row that
has arrived by then is dated within the last few days. All that matters of
the past is each campaign's latest delivery day, so the stored state is one
row per campaign, and a batch looks at the days on which that changed rather
than at every campaign on every day.

A batch writes its state and alerts under its own number and replaces them if
it runs again, so stopping and restarting neither loses nor repeats an alert.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adlens import schemas
from adlens.config import DEFAULTS, Settings
from adlens.operators.cleaning import clean_ads, clean_campaigns

QUIET_DAYS = 3
ROWS_PER_TASK = 200_000
STATE = "campaign_id string, first_check date, last_check date, last_delivery date, silent_since date, silent_delivery date, checked date"
ALERTS = "campaign_id string, raised_on date, last_delivery date, resumed_on date"


def check_day(loaded_at: Column) -> Column:
    """The first midnight (UTC) at or after an arrival, as a date."""
    return F.date_from_unix_date(F.ceil(F.unix_micros(loaded_at) / F.lit(86_400_000_000)).cast("int"))


def first_state(campaigns: DataFrame, quiet_days: int = QUIET_DAYS) -> DataFrame:
    """The state before any ad row: each funded campaign with both dates, and the days on which it is checked."""
    checks = clean_campaigns(campaigns).select(
        "campaign_id",
        F.date_add("start_date", quiet_days + 1).alias("first_check"),
        F.date_sub("end_date", 1).alias("last_check"),
        *(F.lit(None).cast("date").alias(c) for c in ("last_delivery", "silent_since", "silent_delivery", "checked")),
    )
    return checks.filter("first_check <= last_check")


def advance(state: DataFrame, ads: DataFrame, checked_to: Column, tasks: int, quiet_days: int = QUIET_DAYS) -> DataFrame:
    """Silent runs of each campaign from its state up to ``checked_to``, given the clean ad rows that arrived since.

    One row per campaign (``silent_since`` null) holds its latest delivery
    day; the others are runs with their first and last silent day. A run that
    the state holds open is continued.

    The campaigns are dealt out to ``tasks`` tasks. That number should grow
    with the rows: each task sorts its share several times, and dates shrink
    so well in a shuffle that Spark would judge too many rows to be few.
    """
    arrivals = (
        ads.select("campaign_id", check_day(F.col("loaded_at")).alias("from"), "date")
        .repartition(tasks, "campaign_id", "from")
        .groupBy("campaign_id", "from").agg(F.max("date").alias("delivery"))
    )
    known = state.select("campaign_id", F.coalesce(F.date_add("checked", 1), "first_check").alias("from"), F.col("last_delivery").alias("delivery"))
    by_day = Window.partitionBy("campaign_id").orderBy("from")
    limits = state.select("campaign_id", "first_check", F.least("last_check", checked_to).alias("until"), F.date_add("checked", 1).alias("next"))
    steps = (
        known.unionByName(arrivals)
        .repartition(tasks, "campaign_id")
        .groupBy("campaign_id", "from").agg(F.max("delivery").alias("delivery"))
        .select("campaign_id", "from", F.max("delivery").over(by_day).alias("delivery"), F.lead("from").over(by_day).alias("then"))
        .join(limits, "campaign_id")
    )
    quiet_from = F.greatest("from", "first_check", "next", F.date_add("delivery", quiet_days + 1))
    quiet = steps.select(
        "campaign_id", quiet_from.alias("start"), F.least(F.date_sub("then", 1), "until").alias("end"), "delivery"
    ).filter("start <= end")
    still = state.filter("silent_since IS NOT NULL").select(
        "campaign_id", F.col("silent_since").alias("start"), F.col("checked").alias("end"), F.col("silent_delivery").alias("delivery")
    )
    by_start = Window.partitionBy("campaign_id").orderBy("start")
    begins = F.coalesce(F.lag("end").over(by_start) < F.date_sub("start", 1), F.lit(True))
    return (
        quiet.unionByName(still)
        .withColumn("run", begins.cast("int"))
        .withColumn("run", F.sum("run").over(by_start))
        .groupBy("campaign_id", "run")
        .agg(F.min("start").alias("raised_on"), F.max("end").alias("end"), F.min_by("delivery", "start").alias("last_delivery"))
    )


def read_outage_alerts(spark: SparkSession, output_path: str) -> DataFrame:
    """All alerts raised so far, each as its latest batch left it.

    ``raised_on`` is the first silent day, ``last_delivery`` the latest
    delivery day known then (NULL if none), and ``resumed_on`` the first day
    checked after the silence (NULL while it lasts or if the campaign ended).
    """
    written = spark.read.schema(f"{ALERTS}, batch long").parquet(f"{output_path}/alerts")
    latest = F.max_by(F.struct("last_delivery", "resumed_on"), "batch").alias("latest")
    return written.groupBy("campaign_id", "raised_on").agg(latest).select("campaign_id", "raised_on", "latest.*")


def start_outage_alerts(
    spark: SparkSession,
    campaigns: DataFrame,
    ads_path: str,
    output_path: str,
    checkpoint_path: str,
    quiet_days: int = QUIET_DAYS,
    files_per_batch: int | None = None,
    available_now: bool = False,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Start the alerts; returns the running query.

    Files under ``ads_path`` must land in order of arrival. Alerts are
    written to ``output_path`` with the batch whose rows show that their day
    has come; ``read_outage_alerts`` reads them. Progress lives in
    ``checkpoint_path``; both folders belong together.
    """
    reader = spark.readStream.schema(schemas.AD_PERFORMANCE).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def check(batch: DataFrame, batch_id: int) -> None:
        day = F.date_from_unix_date(F.floor(F.unix_seconds(F.max("loaded_at")) / 86_400).cast("int"))
        latest, rows = batch.agg(day, F.count("*")).first()
        if batch_id:
            state = spark.read.schema(STATE).parquet(f"{output_path}/state/{batch_id - 1}")
        else:
            state = first_state(campaigns, quiet_days)
        if latest is None:
            state.write.mode("overwrite").parquet(f"{output_path}/state/{batch_id}")
            return
        checked_to, ads = F.lit(latest), clean_ads(batch, settings)
        runs_path = f"{output_path}/runs/{batch_id}"
        tasks = 1 + (rows + state.count()) // ROWS_PER_TASK
        advance(state, ads, checked_to, tasks, quiet_days).write.mode("overwrite").parquet(runs_path)
        runs = spark.read.parquet(runs_path).join(state.select("campaign_id", "last_check"), "campaign_id")
        is_open = F.col("end") == checked_to
        resumed = F.when(~is_open & (F.col("end") < F.col("last_check")), F.date_add("end", 1)).alias("resumed_on")
        alerts = runs.select("campaign_id", "raised_on", "last_delivery", resumed)
        alerts.write.mode("overwrite").parquet(f"{output_path}/alerts/batch={batch_id}")
        delivered = ads.groupBy("campaign_id").agg(F.max("date").alias("delivered"))
        lasting = runs.filter(is_open).select("campaign_id", F.col("raised_on").alias("since"), F.col("last_delivery").alias("known"))
        state.join(delivered, "campaign_id", "left").join(lasting, "campaign_id", "left").select(
            "campaign_id", "first_check", "last_check", F.greatest("last_delivery", "delivered").alias("last_delivery"),
            F.col("since").alias("silent_since"), F.col("known").alias("silent_delivery"), checked_to.alias("checked"),
        ).write.mode("overwrite").parquet(f"{output_path}/state/{batch_id}")

    writer = reader.load(ads_path).writeStream.option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.foreachBatch(check).start()
