"""Runnable jobs: each takes a SparkSession and the folder holding the raw
sources (``<name>.parquet`` per source) and returns the job's DataFrame.

Reports and analyses run on the campaign master built with validation
reported, not raised, so that a failing check never hides the numbers.
Jobs that write (the master CSV, the typed table) write under the shared
checkpoint folder of the session unless given another location.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from adlens import schemas
from adlens.config import DEFAULTS, Settings
from adlens.operators import arrivals, calendar, cleaning, kpis, quality, rollups, scoring
from adlens.plans import (
    ad_comparison,
    audiences,
    budget_plan,
    ctr_benchmarks,
    daily_mart,
    early_warning,
    insights,
    level_shifts,
    master,
    reconciliation,
    reports,
    roas_drivers,
    segments,
    spend_forecast,
    status_history,
)
from adlens.session import checkpoint_root, scratch_path
from adlens.sources import readers, sinks


def _sources(spark: SparkSession, input_dir: str) -> readers.SourceFolder:
    return readers.SourceFolder(spark, input_dir)


def campaign_master(spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """The 30-column master, validation not enforced (the reports' input)."""
    return master.build_master(_sources(spark, input_dir), settings)


def lazy_master(spark: SparkSession, input_dir: str) -> DataFrame:
    """The master for reports that read it once and use no flag.

    Nothing is staged, so Spark computes only the columns the report uses.
    """
    return master.build_master(_sources(spark, input_dir), materialize=False)


# Sources -------------------------------------------------------------------


def run_read_campaigns(spark: SparkSession, input_dir: str) -> DataFrame:
    return _sources(spark, input_dir).campaigns


def run_read_ad_performance(spark: SparkSession, input_dir: str) -> DataFrame:
    return _sources(spark, input_dir).ad_performance


def run_read_conversions(spark: SparkSession, input_dir: str) -> DataFrame:
    return _sources(spark, input_dir).conversions


def run_read_audience_segments(spark: SparkSession, input_dir: str) -> DataFrame:
    return _sources(spark, input_dir).audience_segments


# Cleaning ------------------------------------------------------------------


def run_clean_campaigns(spark: SparkSession, input_dir: str) -> DataFrame:
    return cleaning.clean_campaigns(_sources(spark, input_dir).campaigns)


def run_clean_ads(spark: SparkSession, input_dir: str) -> DataFrame:
    return cleaning.clean_ads(_sources(spark, input_dir).ad_performance)


def run_clean_conversions(spark: SparkSession, input_dir: str) -> DataFrame:
    return cleaning.clean_conversions(_sources(spark, input_dir).conversions)


def run_ad_row_rejects(spark: SparkSession, input_dir: str) -> DataFrame:
    return cleaning.ad_row_rejects(_sources(spark, input_dir).ad_performance)


def run_arrival_lag(spark: SparkSession, input_dir: str) -> DataFrame:
    src = _sources(spark, input_dir)
    return arrivals.arrival_lag(src.ad_performance, src.conversions)


def run_duplicate_campaigns(spark: SparkSession, input_dir: str) -> DataFrame:
    return cleaning.duplicate_campaigns(_sources(spark, input_dir).campaigns)


# Rollups, KPIs and scoring -------------------------------------------------


def run_rollup_ads(spark: SparkSession, input_dir: str) -> DataFrame:
    return rollups.rollup_ads(cleaning.clean_ads(_sources(spark, input_dir).ad_performance))


def run_rollup_conversions(spark: SparkSession, input_dir: str) -> DataFrame:
    return rollups.rollup_conversions(cleaning.clean_conversions(_sources(spark, input_dir).conversions))


def run_aggregate_daily(spark: SparkSession, input_dir: str) -> DataFrame:
    src = _sources(spark, input_dir)
    return rollups.aggregate_daily(
        rollups.rollup_ads(cleaning.clean_ads(src.ad_performance)),
        rollups.rollup_conversions(cleaning.clean_conversions(src.conversions)),
    )


def run_attach_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    src = _sources(spark, input_dir)
    daily = run_aggregate_daily(spark, input_dir)
    return rollups.attach_totals(cleaning.clean_campaigns(src.campaigns), daily)


def run_compute_kpis(spark: SparkSession, input_dir: str) -> DataFrame:
    return kpis.compute_kpis(run_attach_totals(spark, input_dir))


def run_kpi_thresholds(spark: SparkSession, input_dir: str) -> DataFrame:
    return scoring.kpi_thresholds(run_compute_kpis(spark, input_dir))


def run_approx_kpi_thresholds(spark: SparkSession, input_dir: str) -> DataFrame:
    return scoring.approx_kpi_thresholds(run_compute_kpis(spark, input_dir))


def run_flag_underperformers(spark: SparkSession, input_dir: str) -> DataFrame:
    return campaign_master(spark, input_dir)


# The master ETL, its checks and its stores ---------------------------------


def run_campaign_master_etl(spark: SparkSession, input_dir: str, output_path: str | None = None) -> DataFrame:
    """The batch ETL: validated master written as CSV (raises on a failed
    check and then writes nothing); returns the written rows."""
    out = output_path or scratch_path(spark, "campaign-master-csv")
    master.run_etl(spark, input_dir, out)
    return sinks.read_master_csv(spark, out)


def run_stage_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    return master.stage_counts(_sources(spark, input_dir))


def run_validation_report(spark: SparkSession, input_dir: str) -> DataFrame:
    return quality.validation_report(campaign_master(spark, input_dir))


def run_master_preview(spark: SparkSession, input_dir: str) -> DataFrame:
    return insights.master_preview(campaign_master(spark, input_dir))


def run_master_csv_roundtrip(spark: SparkSession, input_dir: str, output_path: str | None = None) -> DataFrame:
    out = output_path or scratch_path(spark, "campaign-master-roundtrip")
    sinks.write_master_csv(campaign_master(spark, input_dir), out)
    return sinks.read_master_csv(spark, out)


def run_campaign_master_table(
    spark: SparkSession, input_dir: str, table: str = "campaign_master", location: str | None = None
) -> DataFrame:
    """Store the master in the typed table; by default the table's files live
    in a fixed folder under the shared checkpoint root."""
    where = location or os.path.join(checkpoint_root(spark), "adlens", "tables", table)
    return sinks.save_master_table(spark, campaign_master(spark, input_dir), table, where)


def run_campaign_master_store(
    spark: SparkSession, input_dir: str, table: str = "campaign_master_store", location: str | None = None
) -> DataFrame:
    """Store the master in a typed table that takes texts of any length."""
    where = location or os.path.join(checkpoint_root(spark), "adlens", "tables", table)
    return sinks.save_master_table(spark, campaign_master(spark, input_dir), table, where, schemas.MASTER_STORE_TYPES)


# Calendar ------------------------------------------------------------------


def run_campaign_calendar(spark: SparkSession, input_dir: str) -> DataFrame:
    return calendar.campaign_calendar(cleaning.clean_campaigns(_sources(spark, input_dir).campaigns))


def run_budget_pacing(spark: SparkSession, input_dir: str) -> DataFrame:
    src = _sources(spark, input_dir)
    cal = calendar.campaign_calendar(cleaning.clean_campaigns(src.campaigns))
    return calendar.budget_pacing(cal, cleaning.clean_ads(src.ad_performance))


def run_budget_pacing_alerts(spark: SparkSession, input_dir: str) -> DataFrame:
    src = _sources(spark, input_dir)
    campaigns = cleaning.clean_campaigns(src.campaigns)
    pacing = calendar.budget_pacing(calendar.campaign_calendar(campaigns), cleaning.clean_ads(src.ad_performance))
    return calendar.budget_pacing_alerts(pacing, campaigns)


# SQL-style reports ---------------------------------------------------------


def run_kpi_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.kpi_summary(campaign_master(spark, input_dir))


def run_channel_ranking(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.channel_ranking(lazy_master(spark, input_dir))


def run_underperformer_actions(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.underperformer_actions(campaign_master(spark, input_dir))


def run_type_channel_roas_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.type_channel_roas_matrix(lazy_master(spark, input_dir))


def run_budget_utilization(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.budget_utilization(campaign_master(spark, input_dir))


def run_monthly_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.monthly_trend(lazy_master(spark, input_dir))


def run_top_campaigns(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.top_campaigns(campaign_master(spark, input_dir))


def run_region_channel_spend(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.region_channel_spend(lazy_master(spark, input_dir))


# Dashboard analyses --------------------------------------------------------


def run_kpi_dashboard(spark: SparkSession, input_dir: str) -> DataFrame:
    return insights.kpi_dashboard(campaign_master(spark, input_dir))


def run_channel_comparison(spark: SparkSession, input_dir: str) -> DataFrame:
    return insights.channel_comparison(lazy_master(spark, input_dir))


def run_channel_leaderboards(spark: SparkSession, input_dir: str) -> DataFrame:
    return insights.channel_leaderboards(insights.channel_comparison(lazy_master(spark, input_dir)))


def run_campaign_type_efficiency(spark: SparkSession, input_dir: str) -> DataFrame:
    return insights.campaign_type_efficiency(lazy_master(spark, input_dir))


def run_flag_distribution(spark: SparkSession, input_dir: str) -> DataFrame:
    return insights.flag_distribution(campaign_master(spark, input_dir))


def run_tier_distribution(spark: SparkSession, input_dir: str) -> DataFrame:
    return insights.tier_distribution(lazy_master(spark, input_dir))


def run_worst_underperformers(spark: SparkSession, input_dir: str) -> DataFrame:
    return insights.worst_underperformers(campaign_master(spark, input_dir))


def run_spend_vs_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    return insights.spend_vs_revenue(campaign_master(spark, input_dir))


def run_roas_heatmap(spark: SparkSession, input_dir: str) -> DataFrame:
    src = _sources(spark, input_dir)
    # The master has one row per cleaned campaign, so its observed types are
    # those of the cleaned dimension, found without building the master twice.
    types = insights.observed_types(cleaning.clean_campaigns(src.campaigns))
    return insights.roas_heatmap(master.build_master(src, materialize=False), types)


def run_monthly_spend_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    return insights.monthly_spend_revenue(lazy_master(spark, input_dir))


def run_wasted_spend(spark: SparkSession, input_dir: str) -> DataFrame:
    return insights.wasted_spend(lazy_master(spark, input_dir))


def run_executive_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    return insights.executive_summary(campaign_master(spark, input_dir))


def run_recommendations(spark: SparkSession, input_dir: str) -> DataFrame:
    return insights.recommendations(insights.executive_summary(campaign_master(spark, input_dir)))


# Audience segments ---------------------------------------------------------


def run_segment_performance(spark: SparkSession, input_dir: str) -> DataFrame:
    src = _sources(spark, input_dir)
    return segments.segment_performance(src.audience_segments, master.build_master(src))


# Daily table, audits and early warning --------------------------------------


def run_campaign_daily_mart(spark: SparkSession, input_dir: str, output_path: str | None = None) -> DataFrame:
    """The daily performance table, written and read back."""
    out = output_path or scratch_path(spark, "campaign-daily-mart")
    return daily_mart.write_daily_mart(spark, _sources(spark, input_dir), out)


def run_ad_comparison(spark: SparkSession, input_dir: str) -> DataFrame:
    src = _sources(spark, input_dir)
    return ad_comparison.ad_comparison(src.campaigns, src.ad_performance)


def run_master_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    src = _sources(spark, input_dir)
    return reconciliation.master_reconciliation(src.campaigns, src.ad_performance, src.conversions)


def run_campaign_status_history(spark: SparkSession, input_dir: str) -> DataFrame:
    return status_history.campaign_status_history(_sources(spark, input_dir))


def run_early_underperformers(spark: SparkSession, input_dir: str, model_path: str | None = None) -> DataFrame:
    """Newer campaigns scored after their first week by a model learnt from finished ones."""
    src = _sources(spark, input_dir)
    path = model_path or scratch_path(spark, "early-warning-model")
    return early_warning.early_underperformers(src, master.build_master(src), path)


# Reports over the daily table -----------------------------------------------

REFRESH_FROM = dt.datetime(2024, 10, 1, tzinfo=dt.UTC)


def _daily(spark: SparkSession, input_dir: str) -> DataFrame:
    return daily_mart.campaign_daily_mart(_sources(spark, input_dir))


def run_daily_mart_refresh(
    spark: SparkSession, input_dir: str, output_path: str | None = None, written_until: dt.datetime = REFRESH_FROM
) -> DataFrame:
    """How a daily table written from the facts of ``written_until`` changes by all that arrived since."""
    out, src = output_path or scratch_path(spark, "dated-mart"), _sources(spark, input_dir)
    daily_mart.write_dated_mart(src, out, written_until)
    return daily_mart.refresh_dated_mart(spark, src, out)


def run_roas_change_drivers(spark: SparkSession, input_dir: str) -> DataFrame:
    return roas_drivers.roas_change_drivers(_daily(spark, input_dir))


def run_roas_level_shifts(spark: SparkSession, input_dir: str) -> DataFrame:
    return level_shifts.roas_level_shifts(_daily(spark, input_dir))


def run_channel_budget_plan(spark: SparkSession, input_dir: str) -> DataFrame:
    return budget_plan.channel_budget_plan(_daily(spark, input_dir))


def run_channel_spend_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    return spend_forecast.channel_spend_forecast(_daily(spark, input_dir))


def run_audience_combinations(spark: SparkSession, input_dir: str) -> DataFrame:
    src = _sources(spark, input_dir)
    return audiences.audience_combinations(src.audience_segments, master.build_master(src, materialize=False))


def run_ctr_benchmarks(spark: SparkSession, input_dir: str, summaries_path: str | None = None) -> DataFrame:
    """Monthly click-through benchmarks from summaries that are stored first."""
    src = _sources(spark, input_dir)
    path = summaries_path or scratch_path(spark, "ctr-summaries")
    summaries = ctr_benchmarks.ctr_summaries(src.campaigns, src.ad_performance)
    return ctr_benchmarks.ctr_benchmarks(ctr_benchmarks.write_ctr_summaries(spark, summaries, path))
