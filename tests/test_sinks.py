"""Master CSV round trip and the typed table."""

import os

import pytest
from pyspark.sql import functions as F

from adlens.sources.sinks import read_master_csv, save_master_table, write_master_csv

from .frames import master_rows

# Names made up for the test, with the awkward text a CSV must survive.
ODD_NAMES = [
    'Spring, "Big" Sale',
    "  padded name  ",
    "Réduction été — 夏のセール",
    None,
    "back\\slash; semi",
    "two\nlines",
]


def test_csv_keeps_empty_text_apart_from_null(spark, tmp_path):
    path = os.path.join(tmp_path, "empty_csv")
    rows = [{"campaign_id": "A", "campaign_name": ""}, {"campaign_id": "B", "campaign_name": None}]
    write_master_csv(master_rows(spark, rows), path)
    assert {r.campaign_id: r.campaign_name for r in read_master_csv(spark, path).collect()} == {"A": "", "B": None}


def test_csv_roundtrip_keeps_values(spark, tmp_path):
    rows = [
        {"campaign_id": f"C{i}", "campaign_name": name, "cpa": None if i % 2 else 12.34, "roas": 1.25e-5 * i}
        for i, name in enumerate(ODD_NAMES)
    ]
    master = master_rows(spark, rows)
    path = os.path.join(tmp_path, "master_csv")
    write_master_csv(master, path)
    write_master_csv(master, path)  # a rerun replaces the output whole
    back = read_master_csv(spark, path)
    assert back.schema == master.schema
    assert back.count() == len(rows)
    assert back.exceptAll(master).count() == 0 and master.exceptAll(back).count() == 0


def test_typed_table_rounds_and_replaces(spark, tmp_path):
    name = "long name " * 60
    first = {"campaign_id": "A", "campaign_name": name, "avg_daily_ctr": 0.123456, "roi_pct": 12.3}
    m = master_rows(spark, [first, {"campaign_id": "B"}])
    t = save_master_table(spark, m, "master_typed_ok", os.path.join(tmp_path, "typed_ok"))
    assert dict(t.dtypes)["avg_daily_ctr"] == "decimal(8,4)"
    assert str(t.filter("campaign_id = 'A'").first()["avg_daily_ctr"]) == "0.1235"
    assert t.filter("campaign_id = 'A'").first()["campaign_name"] == name
    save_master_table(spark, m.filter("campaign_id = 'B'"), "master_typed_ok", os.path.join(tmp_path, "typed_ok"))
    assert [r[0] for r in spark.table("master_typed_ok").collect()] == ["B"]


@pytest.mark.parametrize(
    "bad",
    [
        {"campaign_id": "C", "channel": "x" * 31},
        {"campaign_id": "C", "total_spend": 10**10},
        {"campaign_id": "A"},
        {"campaign_id": None},
    ],
)
def test_typed_table_fails_without_change(spark, tmp_path, bad):
    location = os.path.join(tmp_path, "typed_bad")
    good = master_rows(spark, [{"campaign_id": "A"}, {"campaign_id": "B"}])
    save_master_table(spark, good, "master_typed_bad", location)
    with pytest.raises(Exception):
        save_master_table(spark, good.unionByName(master_rows(spark, [bad])), "master_typed_bad", location)
    assert sorted(r[0] for r in spark.table("master_typed_bad").select(F.col("campaign_id")).collect()) == ["A", "B"]


def test_typed_table_overflow_fails_without_ansi(spark, tmp_path):
    location = os.path.join(tmp_path, "typed_no_ansi")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="total_spend does not fit"):
            save_master_table(
                spark, master_rows(spark, [{"campaign_id": "A", "total_spend": 10**11}]), "master_no_ansi", location
            )
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
