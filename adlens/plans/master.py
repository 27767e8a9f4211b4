"""The campaign master: four raw sources in, one validated row per funded
campaign out (30 columns: dimension, rollups, KPIs, flags and tier).

``build_master`` is lazy and returns the plan; ``run_etl`` is the batch job
that extracts, reports stage counts, asserts unique campaign IDs, validates
and writes the master as headered CSV.
"""

from __future__ import annotations

import argparse
import sys
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens import schemas
from adlens.config import DEFAULTS, Settings
from adlens.operators.cleaning import clean_ads, clean_campaigns, clean_conversions, raise_on_duplicates
from adlens.operators.kpis import compute_kpis
from adlens.operators.quality import validate
from adlens.operators.rollups import aggregate_daily, attach_totals, rollup_ads, rollup_conversions
from adlens.operators.scoring import flag_underperformers
from adlens.session import has_checkpoint_root
from adlens.sources.readers import Sources, extract
from adlens.sources.sinks import write_master_csv


class Cleaned(NamedTuple):
    campaigns: DataFrame
    ad_performance: DataFrame
    conversions: DataFrame


def clean_sources(sources: Sources, settings: Settings = DEFAULTS) -> Cleaned:
    return Cleaned(
        campaigns=clean_campaigns(sources.campaigns),
        ad_performance=clean_ads(sources.ad_performance, settings),
        conversions=clean_conversions(sources.conversions),
    )


def kpis_from_cleaned(cleaned: Cleaned) -> DataFrame:
    """Roll up, join and derive the KPIs: one row per funded campaign."""
    daily = aggregate_daily(rollup_ads(cleaned.ad_performance), rollup_conversions(cleaned.conversions))
    return compute_kpis(attach_totals(cleaned.campaigns, daily))


def master_from_cleaned(cleaned: Cleaned, settings: Settings = DEFAULTS, materialize: bool = True) -> DataFrame:
    """The 30 master columns in order.

    The flags compare every campaign with global quantiles, so the KPI frame
    is read twice (once for the quantiles, once for the flags).  With
    ``materialize`` the KPI frame is checkpointed to the shared checkpoint
    folder first, so the daily facts are scanned and shuffled once and the
    lineage is cut; otherwise, or when the session names no checkpoint
    folder, the plan stays lazy and recomputes it.
    """
    kpis = kpis_from_cleaned(cleaned)
    if materialize and has_checkpoint_root(kpis.sparkSession):
        kpis = kpis.checkpoint(eager=True)
    return flag_underperformers(kpis, settings).select(*schemas.MASTER_COLUMNS)


def build_master(sources: Sources, settings: Settings = DEFAULTS, materialize: bool = True) -> DataFrame:
    """The campaign master (no validation); see ``master_from_cleaned``."""
    return master_from_cleaned(clean_sources(sources, settings), settings, materialize)


def _count_row(stage: str, df: DataFrame, columns: int | None = None, rows: Column | None = None) -> DataFrame:
    """One (stage, rows, columns) row: ``df``'s row count, or the sum of
    ``rows`` when ``df`` is a rollup carrying the counts of its input."""
    total = F.count(F.lit(1)) if rows is None else F.coalesce(F.sum(rows), F.lit(0))
    width = len(df.columns) if columns is None else columns
    return df.agg(total.cast("long").alias("rows")).select(
        F.lit(stage).alias("stage"), "rows", F.lit(width).cast("int").alias("columns")
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _raw_counts(sources: Sources) -> list[DataFrame]:
    return [
        _count_row("campaigns", sources.campaigns),
        _count_row("ad_performance", sources.ad_performance),
        _count_row("conversions", sources.conversions),
        _count_row("audience_segments", sources.audience_segments),
    ]


def stage_counts(sources: Sources, master: DataFrame | None = None, settings: Settings = DEFAULTS) -> DataFrame:
    """Rows and columns of each raw source, each cleaned frame and the master.

    Eight rows of (stage, rows, columns); repeated rows count each time.
    """
    cleaned = clean_sources(sources, settings)
    if master is None:
        master = master_from_cleaned(cleaned, settings, materialize=False)
    return _union(
        _raw_counts(sources)
        + [
            _count_row("clean_campaigns", cleaned.campaigns),
            _count_row("clean_ads", cleaned.ad_performance),
            _count_row("clean_conversions", cleaned.conversions),
            _count_row("campaign_master", master),
        ]
    )


class EtlResult(NamedTuple):
    master: DataFrame
    stage_counts: DataFrame
    checks: list[tuple[str, str, int]]


def run_etl(
    spark: SparkSession,
    input_dir: str,
    output_path: str,
    source_format: str = "parquet",
    settings: Settings = DEFAULTS,
    on_failure: str = "raise",
    log=print,
) -> EtlResult:
    """Run the batch ETL.

    Steps: read the four sources with declared schemas; raise on a
    campaign_id repeated among funded campaigns before any rollup; roll the
    cleaned facts up per campaign and checkpoint the two rollups in the
    shared checkpoint folder (the daily facts are scanned exactly once, and
    the rollups also carry the cleaned row counts); build the master from
    them and checkpoint it, so the checks and the write reuse it; log row
    and column counts per stage; log PASS/FAIL per check and raise before
    writing if any fails; write the master as headered CSV, replacing the
    previous output whole.
    """
    sources = extract(spark, input_dir, source_format)
    raise_on_duplicates(sources.campaigns)
    cleaned = clean_sources(sources, settings)
    ads_rollup = rollup_ads(cleaned.ad_performance, with_rows=True).checkpoint(eager=True)
    conversions_rollup = rollup_conversions(cleaned.conversions, with_rows=True).checkpoint(eager=True)
    daily = aggregate_daily(ads_rollup, conversions_rollup)
    kpis = compute_kpis(attach_totals(cleaned.campaigns, daily))
    master = flag_underperformers(kpis, settings).select(*schemas.MASTER_COLUMNS).checkpoint(eager=True)
    counts = _union(
        _raw_counts(sources)
        + [
            _count_row("clean_campaigns", cleaned.campaigns),
            _count_row("clean_ads", ads_rollup, len(cleaned.ad_performance.columns), F.col("ad_rows")),
            _count_row(
                "clean_conversions", conversions_rollup, len(cleaned.conversions.columns), F.col("conversion_rows")
            ),
            _count_row("campaign_master", master),
        ]
    )
    for row in counts.collect():
        log(f"{row['stage']:<20} rows={row['rows']} columns={row['columns']}")
    checks = validate(master, on_failure=on_failure, log=log)
    write_master_csv(master, output_path)
    log(f"master written to {output_path}")
    return EtlResult(master, counts, checks)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Build and write the validated campaign master.")
    parser.add_argument("--input", required=True, help="folder holding the four raw sources")
    parser.add_argument("--output", required=True, help="folder to write the master CSV into")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"], help="format of the raw sources")
    parser.add_argument("--report-only", action="store_true", help="write even when a check fails")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("adlens-campaign-master").getOrCreate()
    run_etl(spark, args.input, args.output, args.format, on_failure="report" if args.report_only else "raise")
    return 0


if __name__ == "__main__":
    sys.exit(main())
