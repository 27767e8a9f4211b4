"""Plan shape and laws on the sample tables."""

import os

from pyspark.sql import functions as F

from adlens.operators.cleaning import clean_ads, clean_campaigns
from adlens.plans import jobs
from adlens.plans.master import build_master
from adlens.sources.readers import Sources, extract

# These search numerically over the days of one campaign or of all channels, which built-ins cannot express.
WITH_PANDAS = ("run_roas_level_shifts", "run_channel_spend_forecast")
PY_EXEC = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_any_other_plan(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for name in dir(jobs):
        if not name.startswith("run_") or name in ("run_campaign_master_table", "run_campaign_master_etl", *WITH_PANDAS):
            continue
        plan = _plan(getattr(jobs, name)(spark, folder))
        assert not any(p in plan for p in PY_EXEC), name


def test_filters_and_pruning_reach_the_scan(spark, data_dir):
    src = extract(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(clean_ads(src.ad_performance).select("campaign_id", "spend_usd"))
    assert "ReadSchema: struct<campaign_id:string,impressions:bigint,clicks:bigint,spend_usd:decimal(18,2)>" in plan
    assert "GreaterThan(impressions" in plan and "GreaterThan(spend_usd" in plan


def test_wasted_spend_reads_only_what_it_needs(spark, data_dir):
    plan = _plan(jobs.run_wasted_spend(spark, os.path.join(data_dir, "sf0.001")))
    ads = next(line for line in plan.splitlines() if "FileScan" in line and "impressions" in line)
    assert "date:date" not in ads
    assert "active_days" not in plan


def test_master_ignores_row_order_and_partitioning(spark, data_dir):
    src = extract(spark, os.path.join(data_dir, "sf0.01"))
    shuffled = Sources(
        src.campaigns.orderBy(F.rand(1)).repartition(5),
        src.ad_performance.orderBy(F.rand(2)).repartition(13),
        src.conversions.orderBy(F.rand(3)).repartition(3),
        src.audience_segments,
    )
    a, b = build_master(src), build_master(shuffled)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_total_spend_law(spark, data_dir):
    src = extract(spark, os.path.join(data_dir, "sf0.01"))
    master_spend = build_master(src).agg(F.sum("total_spend")).first()[0]
    funded = clean_campaigns(src.campaigns).select("campaign_id")
    cleaned = clean_ads(src.ad_performance).join(funded, "campaign_id", "left_semi")
    assert master_spend == cleaned.agg(F.sum("spend_usd")).first()[0]


def test_calendar_rows_equal_duration(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    cal = jobs.run_campaign_calendar(spark, folder)
    per = cal.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("n"), F.sum("daily_budget").alias("b"))
    camp = clean_campaigns(extract(spark, folder).campaigns)
    joined = per.join(camp, "campaign_id")
    assert joined.filter(F.col("n") != F.col("duration_days")).count() == 0
    budget = F.col("budget_usd").cast("double")
    assert joined.filter(F.abs(F.col("b") - budget) > 1e-9 * budget).count() == 0


def test_approx_thresholds_stay_within_rank_error(spark, data_dir):
    from adlens.operators.scoring import approx_kpi_thresholds

    master = jobs.campaign_master(spark, os.path.join(data_dir, "sf0.01"))
    approx = approx_kpi_thresholds(master).first()
    for col in ("ctr", "cvr"):
        values = sorted(r[0] for r in master.select(col).collect() if r[0] is not None)
        n = len(values)
        found = approx[f"{col}_p25"]
        last = sum(1 for v in values if v <= found)
        first = last - values.count(found) + 1  # the value's own ranks
        assert found in values
        assert first <= 0.26 * n + 1 and last >= 0.24 * n


def test_last_running_total_equals_channel_spend(spark, data_dir):
    from adlens.plans import reports

    master = jobs.campaign_master(spark, os.path.join(data_dir, "sf0.01"))
    running = reports.budget_utilization(master).groupBy("channel").agg(
        F.max("cumulative_spend_by_channel").alias("last")
    )
    spend = master.groupBy("channel").agg(F.round(F.sum("total_spend"), 0).alias("spend"))
    joined = running.join(spend, running["channel"].eqNullSafe(spend["channel"]))
    assert joined.filter(~F.col("last").eqNullSafe(F.col("spend"))).count() == 0
    assert joined.count() == master.select("channel").distinct().count()


def test_region_shares_add_up_to_100(spark, data_dir):
    from adlens.plans import reports

    shares = reports.region_channel_spend(jobs.campaign_master(spark, os.path.join(data_dir, "sf0.01")))
    totals = shares.groupBy("region").agg(F.sum("pct_of_region_spend").alias("t")).collect()
    for row in totals:
        assert abs(row["t"] - 100.0) < 0.05 * 20
