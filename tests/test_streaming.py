"""The streaming master on small hand-built landing files."""

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from adlens.plans.master import build_master
from adlens.streaming.master_stream import read_published_master, start_master_stream

from .frames import D, ads, campaigns, conversions, sources

CAMPAIGNS = [
    ("A", "Email", "Loyalty", "North", D(2023, 1, 1), D(2023, 1, 11), 5000),
    ("B", "Display", "Upsell", "South", D(2023, 1, 1), D(2023, 1, 11), 5000),
    ("C", "Referral", "Awareness", "East", D(2023, 1, 1), D(2023, 1, 11), 5000),
    ("D", "Email", "Awareness", "West", D(2023, 1, 1), D(2023, 1, 11), 5000),
]
FIRST_ADS = [
    ("A", D(2023, 1, 1), 1000, 10, 10),
    ("A", D(2023, 1, 1), 1000, 10, 10),  # re-sent row: counts twice
    ("B", D(2023, 1, 1), 1000, 40, 10),
    ("C", D(2023, 1, 1), 1000, 30, 10),
    ("D", D(2023, 1, 1), 1000, 20, 10),
]
FIRST_CONV = [("A", D(2023, 1, 1), 1, 30, 30), ("B", D(2023, 1, 1), 1, 5, 5), ("C", D(2023, 1, 1), 2, 40, 20)]
LATE_ADS = [("D", D(2023, 1, 2), 9000, 10, 990)]  # arrives weeks later for an old day
LATE_CONV = [("D", D(2023, 1, 2), 3, 4000, 1333.33)]


def _run(spark, base, camp, checkpoint="checkpoint", files_per_batch=1, **options):
    query = start_master_stream(
        spark,
        camp,
        os.path.join(base, "ads", "*"),
        os.path.join(base, "conv", "*"),
        output_path=os.path.join(base, "master"),
        checkpoint_path=os.path.join(base, checkpoint),
        checks_path=os.path.join(base, "checks"),
        files_per_batch=files_per_batch,
        available_now=True,
        log=lambda _m: None,
        **options,
    )
    query.awaitTermination()
    return read_published_master(spark, os.path.join(base, "master"))


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_keeps_master_current_and_counts_each_row_once(spark, tmp_path):
    base = str(tmp_path)
    camp = campaigns(spark, CAMPAIGNS)
    ads(spark, FIRST_ADS).write.parquet(os.path.join(base, "ads", "0000"))
    conversions(spark, FIRST_CONV).write.parquet(os.path.join(base, "conv", "0000"))
    first = _run(spark, base, camp)
    assert _same(first, build_master(sources(spark, CAMPAIGNS, FIRST_ADS, FIRST_CONV)))
    assert first.filter("campaign_id = 'A'").first()["total_impressions"] == 2000

    # Late rows land; a restarted job picks up only the new files.
    ads(spark, LATE_ADS).write.parquet(os.path.join(base, "ads", "0001"))
    conversions(spark, LATE_CONV).write.parquet(os.path.join(base, "conv", "0001"))
    second = _run(spark, base, camp)
    expected = build_master(sources(spark, CAMPAIGNS, FIRST_ADS + LATE_ADS, FIRST_CONV + LATE_CONV))
    assert _same(second, expected)
    assert second.filter("campaign_id = 'D'").first()["active_days"] == 2

    # A restart with nothing new changes nothing.
    assert _same(_run(spark, base, camp), expected)
    # Every batch reports its checks; early batches see campaigns whose ad rows
    # have not landed yet and report those checks as failed without raising.
    checks = spark.read.parquet(os.path.join(base, "checks"))
    last = checks.agg(F.max("batch_id")).first()[0]
    assert checks.select("batch_id").distinct().count() >= 2
    assert checks.filter((F.col("batch_id") == last) & (F.col("status") == "FAIL")).count() == 0


def test_late_row_changes_other_campaigns_flags(spark, tmp_path):
    base = str(tmp_path)
    camp = campaigns(spark, CAMPAIGNS)
    ads(spark, FIRST_ADS).write.parquet(os.path.join(base, "ads", "0000"))
    conversions(spark, FIRST_CONV).write.parquet(os.path.join(base, "conv", "0000"))
    before = {r["campaign_id"]: r["flag_low_ctr"] for r in _run(spark, base, camp).collect()}
    ads(spark, LATE_ADS).write.parquet(os.path.join(base, "ads", "0001"))
    after = {r["campaign_id"]: r["flag_low_ctr"] for r in _run(spark, base, camp).collect()}
    assert before != after


def test_failed_batch_leaves_the_last_master_readable(spark, tmp_path):
    base = str(tmp_path)
    ads(spark, FIRST_ADS).coalesce(1).write.parquet(os.path.join(base, "ads", "0000"))
    conversions(spark, FIRST_CONV).coalesce(1).write.parquet(os.path.join(base, "conv", "0000"))
    before = _run(spark, base, campaigns(spark, CAMPAIGNS)).collect()
    ads(spark, LATE_ADS).coalesce(1).write.parquet(os.path.join(base, "ads", "0001"))
    with pytest.raises(StreamingQueryException, match="Duplicate campaign IDs"):
        _run(spark, base, campaigns(spark, [*CAMPAIGNS, CAMPAIGNS[0]]))
    assert sorted(read_published_master(spark, os.path.join(base, "master")).collect()) == sorted(before)


def test_a_new_checkpoint_on_an_old_folder_publishes_the_current_master(spark, tmp_path):
    base, camp = str(tmp_path), campaigns(spark, CAMPAIGNS)
    for i, row in enumerate(FIRST_ADS):
        ads(spark, [row]).coalesce(1).write.parquet(os.path.join(base, "ads", f"{i:04d}"))
    conversions(spark, FIRST_CONV).coalesce(1).write.parquet(os.path.join(base, "conv", "0000"))
    _run(spark, base, camp, files_per_batch=2)  # several batches
    ads(spark, LATE_ADS).coalesce(1).write.parquet(os.path.join(base, "ads", "0005"))
    found = _run(spark, base, camp, "new-checkpoint", files_per_batch=None)  # one batch, numbered 0 again
    assert _same(found, build_master(sources(spark, CAMPAIGNS, FIRST_ADS + LATE_ADS, FIRST_CONV)))


def test_replaced_masters_are_deleted(spark, tmp_path):
    base, camp = str(tmp_path), campaigns(spark, CAMPAIGNS)
    versions = tmp_path / "master" / "versions"
    for i, row in enumerate(FIRST_ADS):
        ads(spark, [row]).coalesce(1).write.parquet(os.path.join(base, "ads", f"{i:04d}"))
    conversions(spark, FIRST_CONV).coalesce(1).write.parquet(os.path.join(base, "conv", "0000"))
    found = _run(spark, base, camp, keep_versions=2)  # five batches
    assert _same(found, build_master(sources(spark, CAMPAIGNS, FIRST_ADS, FIRST_CONV)))
    earlier = {v.name for v in versions.iterdir()}
    assert len(earlier) == 2

    # A later query deletes only its own masters.
    ads(spark, LATE_ADS).coalesce(1).write.parquet(os.path.join(base, "ads", "0005"))
    found = _run(spark, base, camp, keep_versions=1)
    assert _same(found, build_master(sources(spark, CAMPAIGNS, FIRST_ADS + LATE_ADS, FIRST_CONV)))
    assert earlier < {v.name for v in versions.iterdir()} and len(list(versions.iterdir())) == 3
    with pytest.raises(ValueError, match="keep_versions"):
        _run(spark, base, camp, keep_versions=0)
