"""Split a month's budget over the channels for the highest expected revenue."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.plans.channels import channel_months

MAX_CHANGE = 0.2
LEAST_SLOPE, MOST_SLOPE = 0.05, 0.95


class BudgetError(ValueError):
    """No split within the channels' limits adds up to the budget."""


@dataclass(frozen=True)
class Curve:
    """Expected revenue ``scale * spend ** slope`` between two bounds of spend."""

    scale: float
    slope: float
    least: float
    most: float

    def spend_at(self, gain: float) -> float:
        """The spend at which one more dollar brings ``gain``, within the bounds."""
        return min(max((self.scale * self.slope / gain) ** (1 / (1 - self.slope)), self.least), self.most)

    def gain_at(self, spend: float) -> float:
        return self.scale * self.slope * spend ** (self.slope - 1)


def split_budget(curves: list[Curve], budget: float) -> list[float]:
    """Spend per curve with the highest total revenue; the parts add up to ``budget``.

    At the best split one more dollar brings the same everywhere, except
    where a bound holds a channel back. That gain is found by bisection.
    """
    least, most = sum(c.least for c in curves), sum(c.most for c in curves)
    slack = 1e-9 * max(most, 1.0)
    if not least - slack <= budget <= most + slack:
        raise BudgetError(f"a budget of {budget:.2f} cannot be split: the channels take {least:.2f} to {most:.2f}")
    low, high = min(c.gain_at(c.most) for c in curves), max(c.gain_at(c.least) for c in curves)
    for _ in range(200):
        gain = (low * high) ** 0.5
        if sum(c.spend_at(gain) for c in curves) > budget:
            low = gain
        else:
            high = gain
    spends = [c.spend_at(high) for c in curves]
    for i, c in enumerate(curves):  # what rounding has left over goes where there is room
        spends[i] = min(max(spends[i] + budget - sum(spends), c.least), c.most)
    return spends


def channel_budget_plan(daily: DataFrame, budget: float | None = None, max_change: float = MAX_CHANGE) -> DataFrame:
    """Per channel: mean monthly spend, the recommended one, and the revenue expected of both.

    Returns flatten as spend grows: revenue is taken as ``a * spend ** b``,
    fitted to the channel's months on logarithms, with b kept within 0.05 to
    0.95. Months without spend or revenue, and channels with fewer than two
    different monthly spends, are left out. ``budget`` (default: the summed
    current spend) is split for the highest total revenue with no channel
    changing by more than ``max_change``; BudgetError is raised if that
    cannot be done.
    """
    months = channel_months(daily).filter("channel IS NOT NULL AND spend > 0 AND revenue > 0")
    s, r = F.ln(F.col("spend").cast("double")), F.ln(F.col("revenue").cast("double"))
    fitted = (
        months.groupBy("channel")
        .agg(
            (F.sum("spend").cast("double") / F.count("*")).alias("current"),
            F.countDistinct("spend").alias("levels"),
            F.regr_slope(r, s).alias("slope"), F.avg(s).alias("mean_s"), F.avg(r).alias("mean_r"),
        )
        .filter("levels > 1")
        .withColumn("slope", F.least(F.greatest("slope", F.lit(LEAST_SLOPE)), F.lit(MOST_SLOPE)))
        .withColumn("scale", F.exp(F.col("mean_r") - F.col("slope") * F.col("mean_s")))
    )
    rows = fitted.orderBy("channel").collect()  # one per channel
    curves = [Curve(c.scale, c.slope, c.current * (1 - max_change), c.current * (1 + max_change)) for c in rows]
    total = sum(c.current for c in rows) if budget is None else budget
    spends = split_budget(curves, total) if curves or budget else []
    made = [
        (c.channel, c.current, c.slope, x, c.scale * c.current**c.slope, c.scale * x**c.slope)
        for c, x in zip(rows, spends, strict=True)
    ]
    return daily.sparkSession.createDataFrame(
        made,
        "channel string, current_spend double, b double, recommended_spend double, "
        "current_revenue double, expected_revenue double",
    )
