"""Forecast each channel's daily spend four weeks ahead, with bounds that backtests give."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.plans.channels import channel_name

HORIZON, INTERVAL = 28, 0.9
STARTS = tuple(dt.date(2024, month, 1) for month in range(1, 11))
#: Candidates for how fast the level follows new days, how fast it returns to the usual one, and whether weekdays differ.
SETTINGS = tuple(product((0.1, 0.25, 0.5), (0.93, 0.97, 0.99), (False, True)))
USUAL_DAYS, SEASON_WEEKS, MAX_BACKTESTS = 91, 8, 52
#: Successive backtests overlap and so agree more than the days to come; the bounds are widened for that.
WIDENING = 1.15


def usual_spend(history: np.ndarray) -> np.ndarray:
    return history[-USUAL_DAYS:].mean(axis=0)


def smooth(history: np.ndarray, follow: float, keep: float, by_weekday: bool) -> np.ndarray:
    """Forecasts (days by channels) from ``history`` (days by channels, oldest first).

    The smoothed level of the last days returns bit by bit to the usual one;
    by choice, weekdays keep their ratio to the week.
    """
    recent = history[-USUAL_DAYS:]
    weights = (1 - follow) ** np.arange(len(recent))[::-1]
    level, usual = weights @ recent / weights.sum(), usual_spend(history)
    ahead = np.arange(1, HORIZON + 1)[:, None]
    made = usual + keep**ahead * (level - usual)
    weeks = min(SEASON_WEEKS, len(history) // 7)
    if by_weekday and weeks:
        days = history[-7 * weeks:].reshape(weeks, 7, -1).mean(axis=0)
        mean = days.mean(axis=0)
        made *= np.where(mean > 0, days / np.where(mean > 0, mean, 1), 1)[(ahead[:, 0] - 1) % 7]
    return made


def forecast(history: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forecast, lower and upper bound, each days by channels.

    Every candidate setting is tried at weekly starts within the history; the
    one with the least error is used, and the spread of its errors, in units
    of a channel's usual spend, gives the bounds per week ahead. Too short a
    history for that gives bounds of zero and twice the forecast.
    """
    ends = range(len(history) - HORIZON, HORIZON, -7)[:MAX_BACKTESTS]
    if not len(ends):
        made = smooth(history, *SETTINGS[0])
        return made, np.zeros_like(made), 2 * made
    scale = [np.where(usual_spend(history[:e]) > 0, usual_spend(history[:e]), np.nan) for e in ends]
    errors = {
        s: np.array([history[e:e + HORIZON] - smooth(history[:e], *s) for e in ends]) for s in SETTINGS
    }
    best = min(SETTINGS, key=lambda s: float(np.abs(errors[s]).sum()))
    spread = errors[best] / np.array(scale)[:, None, :]
    made, usual = smooth(history, *best), usual_spend(history)
    low, high = np.empty_like(made), np.empty_like(made)
    for week in range(0, HORIZON, 7):
        found = spread[:, week:week + 7]
        bounds = np.nanquantile(found, ((1 - INTERVAL) / 2, (1 + INTERVAL) / 2)) if np.isfinite(found).any() else (-1, 1)
        low[week:week + 7] = made[week:week + 7] + WIDENING * bounds[0] * usual
        high[week:week + 7] = made[week:week + 7] + WIDENING * bounds[1] * usual
    return made, np.clip(low, 0, made), np.maximum(high, made)


def channel_spend_forecast(daily: DataFrame, starts: Sequence[dt.date] = STARTS) -> DataFrame:
    """Forecasts of each channel's daily spend for 28 days from every start.

    Starts are the given days and the day after the latest one with rows;
    each sees only days before it, so the given days serve as backtests
    (``actual`` holds what was spent then). Channels without earlier spend
    and rows without date or channel are left out.
    """
    spent = (
        daily.filter("date IS NOT NULL AND channel IS NOT NULL")
        .groupBy(channel_name(F.col("channel")).alias("channel"), "date")
        .agg(F.sum("spend").cast("decimal(38,2)").alias("actual"))
        .checkpoint()
    )
    latest = daily.agg(F.max("date")).first()[0]
    schema = "start date, channel string, date date, forecast double, low double, high double"
    if latest is None:
        return spent.sparkSession.createDataFrame([], f"{schema}, actual decimal(38,2)")
    all_starts = sorted({*starts, latest + dt.timedelta(days=1)})

    def predict(past: pd.DataFrame) -> pd.DataFrame:
        start = past["start"].iloc[0]
        table = past.assign(date=pd.to_datetime(past["date"])).pivot(index="date", columns="channel", values="spend")
        days = pd.date_range(table.index.min(), pd.Timestamp(start) - pd.Timedelta(days=1))
        made = forecast(table.reindex(days).fillna(0.0).to_numpy())
        ahead = [start + dt.timedelta(days=i) for i in range(HORIZON)]
        return pd.DataFrame({
            "start": start, "channel": np.tile(table.columns.to_numpy(), HORIZON),
            "date": np.repeat(np.array(ahead, object), len(table.columns)),
            **{name: values.ravel() for name, values in zip(("forecast", "low", "high"), made, strict=True)},
        })

    # A start's group has one row per channel and day.
    start = F.explode(F.array(*(F.lit(s) for s in all_starts))).alias("start")
    past = spent.select(start, "channel", "date", F.col("actual").cast("double").alias("spend")).filter("date < start")
    made = past.groupBy("start").applyInPandas(predict, schema)
    actual = F.when(F.col("date") <= F.lit(latest), F.coalesce("actual", F.lit(0).cast("decimal(38,2)")))
    return made.join(spent, ["channel", "date"], "left").select(
        "start", "channel", "date", "forecast", "low", "high", actual.alias("actual")
    )


def forecast_accuracy(forecasts: DataFrame) -> DataFrame:
    """Per channel, over all days with an actual: days, summed spend and absolute error, and the share within bounds."""
    past = forecasts.filter("actual IS NOT NULL")
    within = F.col("actual").cast("double").between(F.col("low"), F.col("high"))
    return past.groupBy("channel").agg(
        F.count("*").alias("days"),
        F.sum("actual").alias("spend"),
        F.sum(F.abs(F.col("actual").cast("double") - F.col("forecast"))).alias("absolute_error"),
        F.avg(within.cast("double")).alias("within_bounds"),
    )
