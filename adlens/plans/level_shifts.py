"""Days on which a campaign's return on ad spend moved to a new level."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_DAYS, MIN_SCORE = 7, 3.0
_TIE = 1e-9
_AT_ONCE = 500  # campaigns searched together, which bounds a task's memory


def best_cuts(units: np.ndarray, start: np.ndarray, end: np.ndarray, min_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Where to cut each run of whole numbers so that its two sides' means differ most, and by how much.

    Runs go from ``start`` to ``end`` (exclusive) and hold at least twice
    ``min_days`` numbers. The score is the difference over its standard error,
    given the spread within the sides; it is infinite without any spread. Sums
    are exact, so equal days are seen as equal. Of ties the earliest cut wins.
    """
    if float(np.abs(units).max()) * (end - start).max() >= 2**31:
        units = units.astype(object)  # the products below would not fit 64 bits
    sums, squares = (np.concatenate([[0], np.cumsum(x)]) for x in (units, units**2))
    cuts = end - start - 2 * min_days + 1  # how many each run allows
    first = np.cumsum(cuts) - cuts
    run = np.repeat(np.arange(len(start)), cuts)
    a, b = start[run], end[run]
    at = a + min_days + np.arange(len(run)) - first[run]
    left, right = at - a, b - at
    sum_1, square_1 = sums[at] - sums[a], squares[at] - squares[a]
    sum_2, square_2 = sums[b] - sums[at], squares[b] - squares[at]
    spread_1, spread_2 = square_1 * left - sum_1**2, square_2 * right - sum_2**2
    apart = np.abs(sum_2 * left - sum_1 * right).astype(float)  # the means' difference times both lengths
    variance = (spread_1 / left + spread_2 / right).astype(float) / (b - a - 2)
    with np.errstate(divide="ignore", invalid="ignore"):
        score = apart / (left * right) / np.sqrt(variance * (1 / left + 1 / right))
    score = np.where((spread_1 == 0) & (spread_2 == 0), np.where(apart > 0, np.inf, 0.0), score)
    best = score >= np.maximum.reduceat(score, first)[run] * (1 - _TIE)
    found = np.minimum.reduceat(np.where(best, at, b), first)
    return found, score[first + found - start - min_days]


def shifts(units: np.ndarray, min_days: int = MIN_DAYS, min_score: float = MIN_SCORE, begins: Sequence[int] = (0,)) -> list[int]:
    """Ascending positions at which a new level begins.

    ``units`` may hold many series one after the other, which start at
    ``begins``; each is searched by itself, and all of them together.
    """
    found, start = [], np.asarray(begins, np.int64)
    end = np.append(start[1:], len(units))
    while (long := end - start >= 2 * min_days).any():
        start, end = start[long], end[long]
        cut, score = best_cuts(units, start, end, min_days)
        shift = score >= min_score
        start, cut, end = start[shift], cut[shift], end[shift]
        found += cut.tolist()
        start, end = np.concatenate([start, cut]), np.concatenate([cut, end])
    return sorted(found)


def _changes(campaigns: pa.RecordBatch, min_days: int, min_score: float) -> pa.RecordBatch:
    """The level shifts of campaigns that each hold their days' dates and ROAS in order."""
    units = campaigns["units"].flatten().to_numpy()
    days = pc.list_value_length(campaigns["units"]).to_numpy().astype(np.int64)
    begins = np.cumsum(days) - days
    at = np.array(shifts(units, min_days, min_score, begins), np.int64)
    levels = np.sort(np.concatenate([begins, at]))
    means = np.add.reduceat(units, levels) / np.diff(levels, append=len(units)) / 100
    level = np.searchsorted(levels, at)
    return pa.RecordBatch.from_arrays(
        [
            campaigns["campaign_id"].take(pa.array(np.searchsorted(begins, at, "right") - 1)),
            campaigns["date"].flatten().take(pa.array(at)),
            pa.array(means[level - 1]),
            pa.array(means[level]),
        ],
        ["campaign_id", "date", "roas_before", "roas_after"],
    )


def roas_level_shifts(daily: DataFrame, min_days: int = MIN_DAYS, min_score: float = MIN_SCORE) -> DataFrame:
    """One row per campaign and day on which its daily ROAS reached a new level.

    A campaign's days are cut where the mean ROAS before and after differ
    most, if by at least ``min_score`` standard errors; each side, of at
    least ``min_days`` days, is then searched in the same way. The means run
    from the shift before to the shift after. Days without date or ROAS are
    left out. A row holds one campaign's days, which the calendar bounds, and
    a few hundred campaigns are searched at once.
    """
    if min_days < 2:
        raise ValueError("a level needs at least two days")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, _AT_ONCE):
                yield _changes(batch.slice(first, _AT_ONCE), min_days, min_score)

    # Daily ROAS has two decimals, so hundredths are whole numbers.
    day = F.struct("date", F.rint(F.col("roas") * 100).cast("long").alias("units"))
    days = daily.filter("date IS NOT NULL AND roas IS NOT NULL").groupBy("campaign_id").agg(F.sort_array(F.collect_list(day)).alias("days"))
    return days.select("campaign_id", "days.date", "days.units").mapInArrow(
        find, "campaign_id string, date date, roas_before double, roas_after double"
    )
