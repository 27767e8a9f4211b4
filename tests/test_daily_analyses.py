"""Analyses over the daily table: worked-out values, brute force, and the rules their results keep."""

import datetime as dt
import itertools
import os
import random

import numpy as np
import pytest

from adlens.plans import audiences, budget_plan, ctr_benchmarks, daily_mart, jobs, level_shifts, roas_drivers, spend_forecast
from adlens.sources.readers import extract

from .frames import D, master_rows

DAILY = "campaign_id string, date date, channel string, spend decimal(28,2), revenue decimal(28,2), roas double"


def daily(spark, rows):
    """rows: (campaign, date, channel, spend, revenue)."""
    text = [(c, d, ch, str(s), str(r), round(r / s, 2) if s else None) for c, d, ch, s, r in rows]
    return spark.createDataFrame(text, DAILY.replace("decimal(28,2)", "string")).selectExpr(
        "campaign_id", "date", "channel", "cast(spend as decimal(28,2)) spend", "cast(revenue as decimal(28,2)) revenue", "roas"
    )


def test_rate_and_mix_effects(spark):
    found = roas_drivers.roas_change_drivers(daily(spark, [
        ("A", D(2024, 1, 5), "Email ", 60, 120), ("B", D(2024, 1, 9), "Display", 40, 40), ("A", D(2024, 3, 1), "email", 50, 150),
        ("C", D(2024, 3, 2), None, 50, 50), ("B", D(2024, 2, 1), "Display", 0, 70), ("B", None, "Display", 9, 9),
    ])).collect()
    # January: 160 / 100 = 1.6; March, the next month with spend: 200 / 100 = 2.0.
    got = {r.channel: tuple(round(x, 9) if x is not None else None for x in r[2:]) for r in found}
    assert {r.month for r in found} == {"2024-03"}
    assert got == {
        "email": (0.5, 3.0, 0.55, -0.07), "display": (0.0, None, 0.0, 0.32), None: (0.5, 1.0, 0.0, -0.4),
    }
    assert sum(r.rate_effect + r.mix_effect for r in found) == pytest.approx(0.4)


def plain_shifts(values, min_days=7):
    """The same search with plain means, one cut at a time."""
    best, at = 0.0, None
    for cut in range(min_days, len(values) - min_days + 1):
        a, b = values[:cut], values[cut:]
        spread = (np.square(a - a.mean()).sum() + np.square(b - b.mean()).sum()) / (len(values) - 2)
        score = abs(b.mean() - a.mean()) / np.sqrt(spread * (1 / len(a) + 1 / len(b))) if spread > 1e-18 else (np.inf if abs(a.mean() - b.mean()) > 1e-12 else 0.0)
        if score > best * (1 + 1e-9):
            best, at = score, cut
    if best < 3:
        return []
    return plain_shifts(values[:at], min_days) + [at] + [at + x for x in plain_shifts(values[at:], min_days)]


def test_level_shifts(spark):
    draw = np.random.default_rng(4)
    for _ in range(60):
        levels = np.repeat(draw.integers(50, 300, 4), draw.integers(5, 25, 4))
        units = np.maximum(levels + draw.integers(-20, 21, len(levels)), 0)
        assert level_shifts.shifts(units) == plain_shifts(units / 100)
    assert level_shifts.shifts(np.array([100] * 7 + [200] * 7)) == [7]  # no spread at all
    assert level_shifts.shifts(np.array([100] * 30)) == level_shifts.shifts(np.array([1, 900] * 6)) == []
    days = [("A", D(2024, 1, 1) + dt.timedelta(days=i), "Email", 10, 10 if i < 8 else 25) for i in range(16)]
    found = level_shifts.roas_level_shifts(daily(spark, [*days, ("A", None, "Email", 1, 99), ("B", D(2024, 1, 1), "Email", 1, 1)]))
    assert [tuple(r) for r in found.collect()] == [("A", D(2024, 1, 9), 1.0, 2.5)]


def test_level_shifts_of_many_campaigns_are_found_together(spark):
    draw = np.random.default_rng(5)
    runs = [np.repeat(draw.integers(50, 300, 3), draw.integers(1, 20, 3)) + draw.integers(0, 9) for _ in range(1200)]
    begins = np.cumsum([0, *map(len, runs)])[:-1]
    expected = [[begin + x for x in plain_shifts(run / 100)] for begin, run in zip(begins, runs, strict=True)]
    assert level_shifts.shifts(np.concatenate(runs), begins=begins) == [x for found in expected for x in found]
    assert level_shifts.shifts(np.array([10**9, 10**9 + 5] * 10 + [3 * 10**9] * 10)) == [20]  # squares beyond 64 bits
    rows = [(f"C{i}", D(2024, 1, 1) + dt.timedelta(days=j), "Email", 100, int(x)) for i, run in enumerate(runs) for j, x in enumerate(run)]
    random.Random(5).shuffle(rows)
    found = level_shifts.roas_level_shifts(daily(spark, rows).coalesce(1)).collect()
    wanted = set()
    for i, run in enumerate(runs):
        at = [0, *plain_shifts(run / 100), len(run)]
        means = [round(run[a:b].mean() / 100, 9) for a, b in zip(at, at[1:], strict=False)]
        wanted |= {(f"C{i}", D(2024, 1, 1) + dt.timedelta(days=x), a, b) for x, a, b in zip(at[1:-1], means, means[1:], strict=False)}
    assert len(found) == len(wanted) > 1000
    assert {(r.campaign_id, r.date, round(r.roas_before, 9), round(r.roas_after, 9)) for r in found} == wanted


def test_budget_goes_where_it_earns_most():
    draw = random.Random(3)
    for _ in range(20):
        curves = [budget_plan.Curve(draw.uniform(1, 90), draw.uniform(0.05, 0.95), x * 0.8, x * 1.2) for x in (1e3, 5e4, 2e4, 7)]
        budget = sum(c.least for c in curves) + draw.random() * sum(c.most - c.least for c in curves)
        best = budget_plan.split_budget(curves, budget)
        assert sum(best) == pytest.approx(budget, rel=1e-12)
        assert all(c.least <= x <= c.most for c, x in zip(curves, best, strict=True))
        worth = sum(c.scale * x**c.slope for c, x in zip(curves, best, strict=True))
        for i, j in itertools.permutations(range(4), 2):  # moving money between any two channels earns no more
            move = min(1.0, best[i] - curves[i].least, curves[j].most - best[j])
            other = [x - move * (k == i) + move * (k == j) for k, x in enumerate(best)]
            assert sum(c.scale * x**c.slope for c, x in zip(curves, other, strict=True)) <= worth * (1 + 1e-12)


def test_budget_plan_of_known_curves(spark):
    months = [("A", D(2024, m, 1), "Email", s, 20 * s**0.5) for m, s in ((1, 100), (2, 400), (3, 900))]
    months += [("B", D(2024, m, 1), " display", s, 3 * s**0.5) for m, s in ((1, 100), (2, 400))] + [("C", D(2024, 1, 1), "Referral", 5, 5)]
    found = {r.channel: r for r in budget_plan.channel_budget_plan(daily(spark, months)).collect()}
    assert set(found) == {"email", "display"}
    email, display = found["email"], found["display"]
    assert (email.b, display.b) == (pytest.approx(0.5), pytest.approx(0.5))
    # Email earns more on every dollar, so display goes down by a fifth and email takes it.
    assert (display.recommended_spend, email.recommended_spend) == (pytest.approx(200), pytest.approx(1400 / 3 + 50))
    assert email.expected_revenue == pytest.approx(20 * email.recommended_spend**0.5)
    with pytest.raises(budget_plan.BudgetError):
        budget_plan.channel_budget_plan(daily(spark, months), budget=2_000)


def test_audience_combinations_equal_brute_force(spark):
    draw = random.Random(2)
    names = ["New Visitors", "lapsed", " Mobile ", "High-Value", "Rare"]
    targets = {f"C{i}": draw.sample(names[:4], draw.randint(1, 4)) + (["Rare"] if i == 3 else []) for i in range(120)}
    tiers = {c: draw.choice(["Excellent", "Good", "Poor"]) for c in targets}
    rows = [(c, s) for c, chosen in targets.items() for s in [*chosen, chosen[0].upper()]] + [("unknown", "Lapsed")]
    master = master_rows(spark, [{"campaign_id": c, "performance_tier": t} for c, t in tiers.items()] + [{"campaign_id": "D", "roas": None}])
    found = audiences.audience_combinations(spark.createDataFrame(rows, "campaign_id string, segment string"), master).collect()
    sets = {c: {s.strip().lower() for s in chosen} for c, chosen in targets.items()}
    overall, wanted = sum(t == "Excellent" for t in tiers.values()) / 120, {}
    for size in range(2, 6):
        for combo in itertools.combinations(sorted(s.strip().lower() for s in names), size):
            having = [c for c in sets if sets[c] >= set(combo)]
            high = sum(tiers[c] == "Excellent" for c in having)
            if len(having) >= 2.4:
                wanted[combo] = (len(having), high, pytest.approx(high / len(having)), pytest.approx(high / len(having) / overall))
    assert {tuple(r.segments): tuple(r)[1:] for r in found} == wanted


def test_click_rates_of_any_period_come_from_summaries(spark, data_dir):
    src = extract(spark, os.path.join(data_dir, "sf0.001"))
    stored = ctr_benchmarks.ctr_summaries(src.campaigns, src.ad_performance).cache()
    assert stored.count() == stored.select("channel", "date").distinct().count()
    first, last = D(2023, 5, 3), D(2023, 9, 17)
    from adlens.operators.cleaning import clean_ads, clean_campaigns

    rows = clean_ads(src.ad_performance).join(clean_campaigns(src.campaigns), "campaign_id").filter(f"date BETWEEN '{first}' AND '{last}'")
    rates = {}
    for r in rows.select("channel", "ctr").collect():
        rates.setdefault(r.channel and r.channel.strip(" ").lower(), []).append(r.ctr)
    found = {r.channel: r for r in ctr_benchmarks.ctr_range(stored, first, last).collect()}
    assert {c: r.ad_rows for c, r in found.items()} == {c: len(v) for c, v in rates.items()}
    for channel, values in rates.items():
        for name, q in ctr_benchmarks.QUANTILES.items():
            assert found[channel][name] == sorted(values)[max(int(np.ceil(q * len(values) - 1e-9)) - 1, 0)]


def test_forecasts_see_only_the_past_and_beat_repeating_last_week(spark, data_dir):
    table = jobs.run_campaign_daily_mart(spark, os.path.join(data_dir, "sf0.01")).select("date", "channel", "spend").cache()
    start = D(2024, 6, 1)
    found = spend_forecast.channel_spend_forecast(table).cache()
    changed = table.filter(f"date < '{start}'").unionAll(table.filter(f"date >= '{start}'").selectExpr("date", "channel", "cast(spend * 9 as decimal(28,2))"))
    again = spend_forecast.channel_spend_forecast(changed, [start])
    columns = ["start", "channel", "date", "forecast", "low", "high"]
    assert found.filter(f"start = '{start}'").select(columns).exceptAll(again.select(columns)).count() == 0
    assert found.filter("NOT (0 <= low AND low <= forecast AND forecast <= high)").count() == 0
    spent = {}
    for r in table.dropna().collect():
        key = (r.channel.strip(" ").lower(), r.date)
        spent[key] = spent.get(key, 0.0) + float(r.spend)
    past = found.filter("actual IS NOT NULL").collect()
    repeated = sum(abs(float(r.actual) - spent.get((r.channel, r.start - dt.timedelta(days=7 - (r.date - r.start).days % 7)), 0.0)) for r in past)
    report = spend_forecast.forecast_accuracy(found).selectExpr("sum(absolute_error)", "sum(within_bounds * days) / sum(days)").first()
    assert report[0] < repeated and 0.7 < report[1] < 0.98


def test_short_histories_and_empty_tables(spark):
    few = daily(spark, [("A", D(2024, 6, 1), "Email", 30, 1), ("A", D(2024, 6, 2), "Email", 30, 1)])
    made = spend_forecast.channel_spend_forecast(few, [D(2024, 6, 1)]).collect()
    assert len(made) == 28 and {r.start for r in made} == {D(2024, 6, 3)}
    assert all((round(r.forecast, 6), r.low, round(r.high, 6), r.actual) == (30.0, 0.0, 60.0, None) for r in made)
    empty = few.limit(0)
    for job in (spend_forecast.channel_spend_forecast, budget_plan.channel_budget_plan, roas_drivers.roas_change_drivers, level_shifts.roas_level_shifts):
        assert job(empty).count() == 0


def test_refresh_rewrites_only_days_that_change(spark, data_dir, tmp_path):
    src, path = extract(spark, os.path.join(data_dir, "sf0.001")), str(tmp_path / "mart")
    cutoff = dt.datetime(2024, 10, 1, tzinfo=dt.UTC)
    daily_mart.write_dated_mart(src, path, cutoff)
    before = daily_mart.read_dated_mart(spark, path).collect()

    def files():
        return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path) for f in names if f.startswith("part-")}

    old_files = files()
    changes = {r.date: r for r in daily_mart.refresh_dated_mart(spark, src, path).collect()}
    after = daily_mart.read_dated_mart(spark, path)
    whole = daily_mart.campaign_daily_mart(src)
    assert after.exceptAll(whole).count() == 0 == whole.exceptAll(after).count()
    old, new = {(r.date, r.campaign_id): r for r in before}, {(r.date, r.campaign_id): r for r in after.collect()}
    days = {k[0] for k in new if old.get(k) != new[k]}
    assert set(changes) == days
    for day, r in changes.items():
        keys = [k for k in new if k[0] == day]
        assert r.new_rows == sum(k not in old for k in keys)
        assert r.changed_rows == sum(k in old and old[k] != new[k] for k in keys)
        assert r.spend_before == sum(old[k].spend for k in keys if k in old) and r.revenue_after == sum(new[k].revenue for k in keys)
    unchanged = {f: t for f, t in old_files.items() if not any(f"date={d or '__HIVE_DEFAULT'}" in f for d in days)}
    assert unchanged and unchanged.items() <= files().items()
    settled = files()
    assert daily_mart.refresh_dated_mart(spark, src, path).count() == 0 and files() == settled
