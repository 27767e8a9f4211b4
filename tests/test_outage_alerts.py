"""Outage alerts from a stream of made-up ad rows, against a check of every campaign on every day."""

import datetime as dt
import os
import random

from adlens import schemas
from adlens.streaming import outage_alerts
from adlens.streaming.outage_alerts import read_outage_alerts, start_outage_alerts

from .frames import D, campaigns, money

DAY = dt.timedelta(days=1)


def made_rows():
    draw = random.Random(9)
    rows = []
    for c in range(12):
        for i in range(-2, 40):
            if draw.random() < 0.45:
                date = D(2024, 1, 1) + i * DAY
                late = dt.timedelta(hours=draw.choice([10, 24, 30, 24 * 9]), minutes=draw.randrange(60) * (c % 2))
                loaded = dt.datetime.combine(date, dt.time(), dt.UTC) + late
                rows += [(f"C{c}", 1, draw.choice([date, date, None]), 100, draw.choice([1, 1, 1, 99]), money(5), loaded)] * draw.choice([1, 2])
    return sorted(rows, key=lambda r: r[-1])


def expected(runs, rows):
    latest = max(r[-1] for r in rows).date()
    found = set()
    for campaign, start, end in runs:
        if start is None or end is None:
            continue
        day, previous = start + 4 * DAY, None
        while day <= min(end - DAY, latest):
            midnight = dt.datetime.combine(day, dt.time(), dt.UTC)
            dates = [r[2] for r in rows if r[0] == campaign and r[-1] <= midnight and r[4] < 50 and r[2]]
            silent = not any(d >= day - 3 * DAY for d in dates)
            if silent and not previous:
                previous = (campaign, day, max(dates, default=None))
            if not silent and previous:
                found.add((*previous, day))
                previous = None
            day += DAY
        if previous:
            found.add((*previous, None))
    return found


def test_alerts_equal_daily_checks_across_batches_and_restarts(spark, tmp_path):
    rows = made_rows()
    runs = [(f"C{c}", D(2024, 1, 1) + (c % 3) * DAY, D(2024, 1, 20) + 2 * c * DAY) for c in range(12)]
    runs += [("never", D(2024, 1, 1), D(2024, 1, 30)), ("undated", None, D(2024, 1, 9)), ("short", D(2024, 1, 1), D(2024, 1, 4))]
    table = campaigns(spark, [(c, "Email", "Loyalty", "East", a, b, 10) for c, a, b in runs])
    cuts = [0, 40, 41, 200, len(rows) // 2, len(rows)]

    def land(part):
        frame = spark.createDataFrame(rows[cuts[part]:cuts[part + 1]], schemas.AD_PERFORMANCE)
        frame.coalesce(1).write.parquet(f"{tmp_path}/landing/{part}")

    def run():
        start_outage_alerts(
            spark, table, f"{tmp_path}/landing/*", f"{tmp_path}/out", f"{tmp_path}/progress", files_per_batch=1, available_now=True
        ).awaitTermination()

    for part in range(5):
        land(part)
        if part in (1, 4):
            run()  # a new query each time, which resumes where the last one stopped
            seen = rows[: cuts[part + 1]]
            assert {tuple(r)[:1] + (r.raised_on, r.last_delivery, r.resumed_on) for r in read_outage_alerts(spark, f"{tmp_path}/out").collect()} == expected(runs, seen)
    assert read_outage_alerts(spark, f"{tmp_path}/out").count() > 10


def test_more_rows_are_dealt_out_to_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(outage_alerts, "ROWS_PER_TASK", 50)
    rows = made_rows()
    runs = [(f"C{c}", D(2024, 1, 1), D(2024, 2, 20)) for c in range(12)]
    spark.createDataFrame(rows, schemas.AD_PERFORMANCE).coalesce(1).write.parquet(f"{tmp_path}/landing/0")
    table = campaigns(spark, [(c, "Email", "Loyalty", "East", a, b, 10) for c, a, b in runs])
    start_outage_alerts(
        spark, table, f"{tmp_path}/landing/*", f"{tmp_path}/out", f"{tmp_path}/progress", available_now=True
    ).awaitTermination()
    found = {(r.campaign_id, r.raised_on, r.last_delivery, r.resumed_on) for r in read_outage_alerts(spark, f"{tmp_path}/out").collect()}
    assert found == expected(runs, rows)
    assert sum(name.startswith("part-") for name in os.listdir(f"{tmp_path}/out/runs/0")) > 3  # each task writes a file
