"""Property tests of the rounding helpers and the quartile formula."""

from decimal import ROUND_HALF_UP, Decimal

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adlens.functions import ratio_half_up, rnd
from adlens.operators.windows import ntile_of_position

finite = st.floats(min_value=-1e9, max_value=1e9, allow_nan=False, allow_infinity=False)


@settings(max_examples=25, deadline=None)
@given(st.lists(finite, min_size=1, max_size=40), st.integers(min_value=0, max_value=6))
def test_rnd_equals_numpy(spark, values, digits):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(rnd(F.col("x"), digits)).collect()]
    assert got == [float(np.round(v, digits)) + 0.0 for v in values]


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-10**16, 10**16), st.integers(-10**12, 10**12).filter(lambda d: d != 0)),
        min_size=1,
        max_size=30,
    ),
    st.integers(min_value=0, max_value=4),
)
def test_ratio_half_up_equals_decimal(spark, pairs, digits):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(ratio_half_up(F.col("n"), F.col("d"), digits)).collect()]
    step = Decimal(1).scaleb(-digits)
    assert got == [(Decimal(n) / Decimal(d)).quantize(step, rounding=ROUND_HALF_UP) for n, d in pairs]


def test_ntile_formula_matches_bucket_sizes(spark):
    rows = [(r, n) for n in range(1, 60) for r in range(1, n + 1)]
    df = spark.createDataFrame(rows, "r long, n long")
    got = df.select("r", "n", ntile_of_position(F.col("r"), F.col("n")).alias("q")).collect()
    for row in got:
        n, r = row["n"], row["r"]
        sizes = [n // 4 + (1 if b < n % 4 else 0) for b in range(4)]
        bounds = np.cumsum(sizes)
        assert row["q"] == int(np.searchsorted(bounds, r) + 1)
