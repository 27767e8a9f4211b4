"""Early warning learnt from small made-up campaigns."""

import datetime as dt
import os

from pyspark.sql import functions as F

from adlens.plans.early_warning import CUTOFF, early_underperformers
from adlens.plans.master import build_master

from .frames import sources

OLD, NEW = dt.date(2024, 1, 1), dt.date(2024, 8, 1)


def _sources(spark, late_revenue=0):
    """Good campaigns earn from the first day, bad ones never; one new campaign has no rows in its first week."""
    camps, ads, sales = [], [], []
    for i in range(24):
        start = OLD if i < 12 else NEW
        good = i % 4 != 3  # a quarter is bad, so the quartile thresholds fall between the two kinds
        cid = f"C{i:02}"
        camps.append((cid, "Email" if i % 3 else "", "Upsell", None, start, start + dt.timedelta(30), 1000))
        first = 20 if i == 23 else 0
        for day in range(first, 25):
            date = start + dt.timedelta(day)
            ads.append((cid, date, 1000, 50 if good else 5, 10))
            revenue = late_revenue if i >= 12 and day >= 7 else 100 if good else 0
            sales.append((cid, date, 5 if good else 0, revenue, 20))
    return sources(spark, camps, ads, sales)


def _run(spark, src, path, log):
    return {r.campaign_id: r for r in early_underperformers(src, build_master(src), path, log=log.append).collect()}


def test_new_campaigns_are_ranked_by_their_first_week_alone(spark, tmp_path):
    log, path = [], os.path.join(tmp_path, "model")
    found = _run(spark, _sources(spark), path, log)
    assert sorted(found) == [f"C{i}" for i in range(12, 24)]
    assert all(0 <= r.probability <= 1 for r in found.values())
    assert found["C15"].underperforming and not found["C12"].underperforming
    assert found["C15"].probability > found["C12"].probability
    assert os.path.isdir(path) and "area under the ROC curve" in log[0]
    # Only revenue after the first week differs; the flags' global thresholds stay the same.
    later = _run(spark, _sources(spark, late_revenue=500), os.path.join(tmp_path, "later"), [])
    assert {c: r.probability for c, r in found.items()} == {c: r.probability for c, r in later.items()}


def test_finished_campaigns_all_alike_give_their_share(spark, tmp_path):
    src = _sources(spark)
    none_finished = src._replace(campaigns=src.campaigns.filter(F.col("start_date") >= F.lit(CUTOFF)))
    log = []
    found = _run(spark, none_finished, os.path.join(tmp_path, "none"), log)
    assert {r.probability for r in found.values()} == {0.5} and "no model" in log[0]
