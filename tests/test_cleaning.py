"""Cleaning rules on hand-built rows, including the paths that raise."""

import os

import pytest
from pyspark.sql import functions as F

from adlens.operators import cleaning
from adlens.sources.readers import SchemaMismatchError, read_ad_performance

from .frames import D, ads, campaigns, conversions


def test_clean_campaigns_keeps_funded_and_adds_duration(spark):
    df = campaigns(
        spark,
        [
            ("A", "Email", "Loyalty", "North", D(2023, 1, 1), D(2023, 1, 11), 5000),
            ("B", "Email", "Loyalty", "North", D(2023, 1, 1), D(2023, 1, 11), 0),
            ("C", "Email", "Loyalty", "North", D(2023, 1, 1), D(2023, 1, 11), -5),
            ("D", "Email", "Loyalty", "North", D(2023, 1, 1), D(2023, 1, 11), None),
            ("E", "Email", "Loyalty", "North", D(2023, 2, 1), D(2023, 1, 11), 10),
            ("F", " Email ", None, None, None, D(2023, 1, 11), 10),
        ],
    )
    got = {r["campaign_id"]: r for r in cleaning.clean_campaigns(df).collect()}
    assert sorted(got) == ["A", "E", "F"]
    assert got["A"]["duration_days"] == 10
    assert got["E"]["duration_days"] == -21
    assert got["F"]["duration_days"] is None
    assert got["F"]["channel"] == " Email "


def test_repeated_funded_id_raises_naming_it(spark):
    df = campaigns(
        spark,
        [
            ("A", "Email", "Loyalty", "North", D(2023, 1, 1), D(2023, 1, 11), 5000),
            ("A", "Email", "Loyalty", "North", D(2023, 1, 1), D(2023, 1, 11), 10000),
        ],
    )
    with pytest.raises(Exception, match="Duplicate campaign IDs found: A"):
        cleaning.clean_campaigns(df).collect()
    with pytest.raises(cleaning.DuplicateCampaignError, match="A"):
        cleaning.raise_on_duplicates(df)
    assert [tuple(r) for r in cleaning.duplicate_campaigns(df).collect()] == [("A", 2)]


def test_repeat_beside_unfunded_draft_passes(spark):
    df = campaigns(
        spark,
        [
            ("A", "Email", "Loyalty", "North", D(2023, 1, 1), D(2023, 1, 11), 5000),
            ("A", "Email", "Loyalty", "North", D(2023, 1, 1), D(2023, 1, 11), 0),
            ("a", "Email", "Loyalty", "North", D(2023, 1, 1), D(2023, 1, 11), 5000),
        ],
    )
    assert cleaning.clean_campaigns(df).count() == 2
    assert cleaning.duplicate_campaigns(df).count() == 0


AD_ROWS = [
    ("A", D(2023, 1, 1), 0, 0, 10),  # no impressions
    ("A", D(2023, 1, 1), None, 5, 10),  # missing impressions
    ("A", D(2023, 1, 1), 1000, 10, 0),  # no spend
    ("A", D(2023, 1, 1), 1000, 10, -3),  # refund line
    ("A", D(2023, 1, 1), 1000, None, 10),  # missing clicks
    ("A", D(2023, 1, 2), 100000, 50004, 10),  # ctr 0.50004 rounds to 0.5: kept
    ("A", D(2023, 1, 2), 100000, 50006, 10),  # ctr rounds to 0.5001: dropped
    ("A", D(2023, 1, 3), 1000, 25, 10),
    ("A", D(2023, 1, 3), 1000, 25, 10),  # exact repeat, kept
]


def test_clean_ads_rules(spark):
    out = cleaning.clean_ads(ads(spark, AD_ROWS)).orderBy("date", "clicks").collect()
    assert [(r["clicks"], r["ctr"]) for r in out] == [(50004, 0.5), (25, 0.025), (25, 0.025)]


def test_rejects_partition_the_input(spark):
    raw = ads(spark, AD_ROWS)
    rejects = cleaning.ad_row_rejects(raw)
    reasons = sorted(r["reason"] for r in rejects.collect())
    assert reasons == ["ctr", "ctr", "impressions", "impressions", "spend", "spend"]
    kept = cleaning.clean_ads(raw).drop("ctr")
    assert kept.unionByName(rejects.drop("reason")).exceptAll(raw).count() == 0
    assert raw.exceptAll(kept.unionByName(rejects.drop("reason"))).count() == 0


def test_clean_conversions_clips_and_fills(spark):
    df = conversions(
        spark,
        [("A", D(2023, 1, 1), 2, -5, None), ("A", None, None, None, 7), ("A", D(2023, 1, 2), 1, 30, 30)],
    )
    out = cleaning.clean_conversions(df).orderBy(F.col("avg_order_value")).collect()
    assert [(r["revenue_usd"], r["avg_order_value"]) for r in out] == [
        (0, 0),
        (None, 7),
        (30, 30),
    ]
    assert out[1]["conversions"] is None and out[1]["date"] is None
    assert dict(cleaning.clean_conversions(df).dtypes)["revenue_usd"] == "decimal(18,2)"


def test_read_fails_on_stored_type_mismatch(spark, tmp_path):
    path = os.path.join(tmp_path, "ads.parquet")
    ads(spark, AD_ROWS).withColumn("impressions", F.col("impressions").cast("int")).write.parquet(path)
    with pytest.raises(SchemaMismatchError, match="impressions"):
        read_ad_performance(spark, path)


def test_parse_dates_raises_on_malformed_text(spark):
    df = spark.createDataFrame([("2023-01-05",), (None,)], "d string")
    assert [r[0] for r in cleaning.parse_dates(df, "d").collect()] == [__import__("datetime").date(2023, 1, 5), None]
    bad = spark.createDataFrame([("2023-13-45",)], "d string")
    with pytest.raises(Exception, match="malformed date in d"):
        cleaning.parse_dates(bad, "d").collect()
