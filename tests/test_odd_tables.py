"""The small tables with nulls, repeated rows and repeated keys."""

import os

import pytest

from adlens.plans import jobs
from adlens.plans.reference_sql import reference_sql

from .helpers import assert_same_rows

NAMES = ["duplicate_campaigns", "clean_ads", "ad_row_rejects", "clean_conversions", "rollup_ads", "rollup_conversions",
         "aggregate_daily", "read_campaigns", "read_audience_segments", "arrival_lag"]


@pytest.mark.parametrize("name", NAMES)
def test_odd_tables_match_reference_sql(spark, data_dir, name):
    folder = os.path.join(data_dir, "odd")
    assert_same_rows(getattr(jobs, f"run_{name}")(spark, folder), folder, reference_sql(name))


def test_repeated_funded_ids_abort_the_master(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    assert jobs.run_duplicate_campaigns(spark, folder).count() > 0
    with pytest.raises(Exception, match="Duplicate campaign IDs found"):
        jobs.run_clean_campaigns(spark, folder).collect()
