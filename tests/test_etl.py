"""The batch ETL end to end: CSV and Parquet sources, checks, the write."""

import os

import pytest
from pyspark.sql import functions as F

from adlens.operators.quality import ValidationError
from adlens.plans import jobs
from adlens.plans.master import build_master, main, run_etl, stage_counts
from adlens.sources.readers import SchemaMismatchError, extract, read_campaigns, read_conversions
from adlens.sources.sinks import read_master_csv


def _as_csv(spark, src_dir, out_dir):
    for name in ("campaigns", "ad_performance", "conversions", "audience_segments"):
        df = spark.read.parquet(os.path.join(src_dir, f"{name}.parquet"))
        if "loaded_at" in df.columns:
            df = df.withColumn("loaded_at", F.date_format("loaded_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"))
        (
            df.write.option("header", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(os.path.join(out_dir, f"{name}.csv"))
        )


def test_etl_from_csv_equals_parquet_master(spark, data_dir, tmp_path):
    src_dir = os.path.join(data_dir, "sf0.001")
    csv_dir = os.path.join(tmp_path, "raw")
    _as_csv(spark, src_dir, csv_dir)
    out = os.path.join(tmp_path, "master")
    lines = []
    run_etl(spark, csv_dir, out, source_format="csv", log=lines.append)
    assert any(line.startswith("[PASS] No negative spend") for line in lines)
    assert sum(1 for line in lines if "rows=" in line) == 8
    written = read_master_csv(spark, out)
    expected = build_master(extract(spark, src_dir))
    assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0


def test_etl_raises_and_writes_nothing_when_a_check_fails(spark, tmp_path):
    from .frames import D, sources

    src = sources(
        spark,
        [("A", "Email", "Loyalty", "North", D(2023, 1, 1), D(2023, 1, 11), 5000),
         ("B", "Email", "Loyalty", "North", D(2023, 1, 1), D(2023, 1, 11), 5000)],
        [("A", D(2023, 1, 1), 1000, 10, 5)],
        [],
    )
    raw = os.path.join(tmp_path, "raw")
    for name, df in zip(("campaigns", "ad_performance", "conversions", "audience_segments"), src):
        df.write.parquet(os.path.join(raw, f"{name}.parquet"))
    out = os.path.join(tmp_path, "master")
    with pytest.raises(ValidationError):
        run_etl(spark, raw, out, log=lambda _m: None)
    assert not os.path.exists(out)
    assert main(["--input", raw, "--output", out, "--report-only"]) == 0
    assert read_master_csv(spark, out).count() == 2


def test_etl_stage_counts_equal_direct_counts(spark, data_dir, tmp_path):
    src_dir = os.path.join(data_dir, "sf0.01")
    result = run_etl(spark, src_dir, os.path.join(tmp_path, "master"), log=lambda _m: None)
    direct = stage_counts(extract(spark, src_dir))
    assert sorted(map(tuple, result.stage_counts.collect())) == sorted(map(tuple, direct.collect()))
    assert [c[1] for c in result.checks] == ["PASS"] * 6


def test_csv_source_fails_fast_on_a_bad_value(spark, tmp_path):
    path = os.path.join(tmp_path, "campaigns.csv")
    with open(path, "w") as f:
        # Made-up rows; the second budget is not a number.
        f.write("campaign_id,campaign_name,channel,campaign_type,region,start_date,end_date,budget_usd\n")
        f.write('C1," Spring, ""Big"" ",Email,Loyalty,North,2023-01-01,2023-01-11,5000.00\n')
        f.write("C2,Summer,Email,Loyalty,North,2023-01-01,2023-01-11,lots\n")
    with pytest.raises(Exception):
        read_campaigns(spark, path, fmt="csv").collect()
    good = os.path.join(tmp_path, "good.csv")
    with open(good, "w") as f:
        f.write("campaign_id,campaign_name,channel,campaign_type,region,start_date,end_date,budget_usd\n")
        f.write('C1," Spring, ""Big"" ",Email,Loyalty,North,2023-01-01,2023-01-11,5000.00\n')
    row = read_campaigns(spark, good, fmt="csv").first()
    assert row["campaign_name"] == ' Spring, "Big" ' and str(row["budget_usd"]) == "5000.00"


def test_a_part_file_or_rewritten_file_of_another_type_is_refused(spark, tmp_path, data_dir):
    good = spark.read.parquet(os.path.join(data_dir, "sf0.001", "conversions.parquet"))
    path = str(tmp_path / "conversions.parquet")
    good.limit(5).write.parquet(path)
    assert read_conversions(spark, path).count() == 5
    assert jobs.run_read_conversions(spark, str(tmp_path)).count() == 5  # no other table is there
    narrow = good.limit(5).withColumn("conversions", F.col("conversions").cast("int"))
    narrow.write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatchError):
        read_conversions(spark, path)
    narrow.write.mode("overwrite").parquet(path)
    with pytest.raises(SchemaMismatchError):
        read_conversions(spark, path)


def test_a_narrower_decimal_in_one_part_file_is_refused(spark, tmp_path):
    path = str(tmp_path / "campaigns.parquet")
    row = "'C1' campaign_id, 'n' campaign_name, 'Email' channel, 'Loyalty' campaign_type, 'East' region, DATE'2023-01-01' start_date"
    for i, stored in enumerate(("decimal(18,2)", "decimal(18,2)", "decimal(10,2)")):
        if i == 2:
            assert read_campaigns(spark, path).count() == 2  # equal part files are fine
        frame = spark.sql(f"SELECT {row}, DATE'2023-02-01' end_date, CAST(5 AS {stored}) budget_usd")
        frame.write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatchError, match="budget_usd"):
        read_campaigns(spark, path)
