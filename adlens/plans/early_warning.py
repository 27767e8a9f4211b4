"""Warn early of campaigns that will end underperforming.

A random forest learns from finished campaigns how their first week relates
to their final flags, and scores newer ones after their own first week.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.config import DEFAULTS, Settings
from adlens.functions.rounding import safe_divide
from adlens.operators.cleaning import clean_ads, clean_campaigns, clean_conversions
from adlens.operators.scoring import is_underperforming
from adlens.plans.daily_mart import daily_totals
from adlens.session import has_checkpoint_root
from adlens.sources.readers import Sources

CUTOFF, FIRST_DAYS = dt.date(2024, 7, 1), 7
TREES, DEPTH, SEED = 100, 6, 17
_LABELS = ("channel", "campaign_type", "region")
_SUMS = ("impressions", "clicks", "spend", "conversions", "revenue")
_NUMBERS = (*_SUMS, "days", "ctr", "cvr", "roas", "revenue_per_click", "cost_per_order", "budget", "duration")


def first_week(sources: Sources, settings: Settings = DEFAULTS) -> DataFrame:
    """Features of every funded campaign from its dimension row and first seven days.

    Campaigns without rows in these days have zero sums; a rate without a
    denominator is -1.
    """
    campaigns = clean_campaigns(sources.campaigns)
    days = daily_totals(clean_ads(sources.ad_performance, settings), clean_conversions(sources.conversions))
    starts = campaigns.select("campaign_id", "start_date")
    since_start = F.datediff("date", "start_date")
    week = (
        days.join(starts, "campaign_id")
        .filter(since_start.between(0, FIRST_DAYS - 1))
        .groupBy("campaign_id")
        .agg(*(F.sum(c).cast("double").alias(c) for c in _SUMS), F.count(F.lit(1)).cast("double").alias("days"))
    )
    rates = {
        "ctr": ("clicks", "impressions"),
        "cvr": ("conversions", "clicks"),
        "roas": ("revenue", "spend"),
        "revenue_per_click": ("revenue", "clicks"),
        "cost_per_order": ("spend", "conversions"),
    }
    return (
        campaigns.join(week, "campaign_id", "left")
        .select(
            "campaign_id",
            "start_date",
            "end_date",
            *(F.coalesce(F.nullif(F.lower(F.trim(c)), F.lit("")), F.lit("none")).alias(c) for c in _LABELS),
            *(F.coalesce(c, F.lit(0.0)).alias(c) for c in (*_SUMS, "days")),
            F.col("budget_usd").cast("double").alias("budget"),
            F.coalesce(F.col("duration_days").cast("double"), F.lit(-1.0)).alias("duration"),
        )
        .withColumns({n: F.coalesce(safe_divide(F.col(a), F.col(b)), F.lit(-1.0)) for n, (a, b) in rates.items()})
    )


def train(examples: DataFrame) -> PipelineModel:
    """Fit on ``first_week`` rows with a ``label`` of 0.0 or 1.0, both present."""
    indexed, encoded = [f"{c}_index" for c in _LABELS], [f"{c}_vector" for c in _LABELS]
    steps = [
        StringIndexer(inputCols=list(_LABELS), outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=[*_NUMBERS, *encoded], outputCol="features"),
        RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, minInstancesPerNode=3, seed=SEED),
    ]
    return Pipeline(stages=steps).fit(examples)


def early_underperformers(
    sources: Sources,
    master: DataFrame,
    model_path: str,
    cutoff: dt.date = CUTOFF,
    settings: Settings = DEFAULTS,
    log=print,
) -> DataFrame:
    """Chance of ending underperforming for each campaign started on or after ``cutoff``.

    Learns only from campaigns that started before ``cutoff`` and ended by
    then, saves the model to ``model_path`` and logs the area under the ROC
    curve on the scored campaigns. If the finished campaigns are all alike
    there is nothing to tell apart: every chance is then their share of
    underperformers (0.5 without any), and no model is saved.
    """
    outcome = is_underperforming(F.col("underperforming_flags"), settings).alias("underperforming")
    rows = first_week(sources, settings).join(master.select("campaign_id", outcome), "campaign_id")
    if has_checkpoint_root(rows.sparkSession):
        rows = rows.checkpoint(eager=True)  # read for training and for scoring
    finished = rows.filter((F.col("start_date") < F.lit(cutoff)) & (F.col("end_date") <= F.lit(cutoff)))
    newer = rows.filter(F.col("start_date") >= F.lit(cutoff))
    examples = finished.withColumn("label", F.col("underperforming").cast("double"))
    share = examples.agg(F.avg("label")).first()[0]
    if share is None or share in (0.0, 1.0):
        log("early warning: finished campaigns of one kind only, no model")
        return newer.select("campaign_id", F.lit(0.5 if share is None else share).alias("probability"), "underperforming")
    model = train(examples)
    model.write().overwrite().save(model_path)
    chance = vector_to_array("probability")[1].alias("probability")
    scored = model.transform(newer).select("campaign_id", chance, "underperforming")
    judge = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label")
    area = judge.evaluate(scored.withColumn("label", F.col("underperforming").cast("double")))
    log(f"early warning: area under the ROC curve {area:.3f}, model saved to {model_path}")
    return scored
