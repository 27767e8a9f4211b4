"""Rounding, exact ratios and labels."""

import random
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
from pyspark.sql import functions as F

from adlens.functions import fmt, money_label, multiple_label, percent_label, ratio_half_up, rnd


def test_rnd_matches_numpy_rounding(spark):
    values = [i / 1000 for i in range(-2000, 2001)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(rnd(F.col("x"), 2)).collect()]
    assert got == [float(np.round(v, 2)) + 0.0 for v in values]


def test_rnd_ties_and_negative_zero(spark):
    df = spark.createDataFrame([(0.125,), (0.545,), (0.575,), (-0.001,), (None,)], "x double")
    got = [r[0] for r in df.select(rnd(F.col("x"), 2)).collect()]
    assert got[:3] == [0.12, 0.55, 0.57]
    assert str(got[3]) == "0.0"
    assert got[4] is None


def test_ratio_half_up_is_exact(spark):
    rng = random.Random(7)
    pairs = [(rng.randint(-10**15, 10**15), rng.randint(1, 10**12)) for _ in range(300)]
    pairs += [(5, 2), (-5, 2), (15, 10), (-15, 10), (1, 3), (0, 7), (2, -4), (10**17, 3)]
    df = spark.createDataFrame(pairs, "n long, d long")
    for digits in (0, 1, 2):
        got = [r[0] for r in df.select(ratio_half_up(F.col("n"), F.col("d"), digits)).collect()]
        want = [
            (Decimal(n) / Decimal(d)).quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP)
            if d
            else None
            for n, d in pairs
        ]
        assert got == want


def test_ratio_half_up_zero_or_null_denominator(spark):
    df = spark.createDataFrame([(1, 0), (1, None)], "n long, d long")
    assert [r[0] for r in df.select(ratio_half_up(F.col("n"), F.col("d"), 2)).collect()] == [None, None]


def test_labels(spark):
    df = spark.createDataFrame([(0.125, 1234567.5, 0.041, 2.5, None)], "a double, b double, c double, d double, e double")
    row = df.select(
        fmt(F.col("a"), 2),
        money_label(F.col("b")),
        percent_label(F.col("c")),
        multiple_label(F.col("d")),
        money_label(F.col("d"), 0, thousands=False),
        fmt(F.col("e"), 2),
    ).first()
    assert tuple(row) == ("0.12", "$1,234,568", "4.10%", "2.50x", "$2", None)
