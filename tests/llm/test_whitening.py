"""Whitening against numpy's own decompositions, on vectors made up for the test."""

import numpy as np
import pytest

from adlens.llm import jobs, whitening


@pytest.mark.parametrize("matrix", [
    np.linalg.qr(np.random.default_rng(0).standard_normal((90, 30)), mode="r"), np.eye(5), np.diag([3.0, 3, 0, 0, 1]),
    np.zeros((3, 3)), np.triu(np.ones((6, 6))), np.diag(10.0 ** -np.arange(12)), np.ones((1, 1)),
])
def test_singular_values_and_directions(matrix):
    diagonal, upper, turned = whitening.bidiagonalise(matrix)
    squares = whitening.squared_singular_values(diagonal, upper)
    values = np.linalg.svd(matrix)[1]
    assert np.allclose(np.sqrt(squares), values, rtol=1e-12, atol=1e-15 * values[0])
    found = turned @ whitening.directions(diagonal, upper, squares[:4])
    assert np.allclose(found.T @ found, np.eye(found.shape[1]), atol=1e-12)
    assert np.allclose(matrix.T @ (matrix @ found), found * squares[:4], atol=1e-12 * max(squares[0], 1))


def test_whitened_vectors_equal_numpy(spark):
    draw = np.random.default_rng(3)
    vectors = draw.standard_normal((700, 6)) @ draw.standard_normal((6, 6))
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)] + [(700, vectors[0].tolist(), None)]
    odd = [None, [float("nan")] * 6, [None] * 6, [float("inf")] * 6, [], [1.0]]
    table = spark.createDataFrame(rows + [(800 + i, v, None) for i, v in enumerate(odd)], "vec_id long, embedding array<double>, n string")
    fixed = jobs.fixed_point(table).repartition(40)
    distinct = fixed.select("x").distinct()
    model = whitening.fit_whitening(distinct, "x", 3)
    found = {r.vec_id: r for r in whitening.whiten(fixed, model, ["vec_id", "n"], "x").collect()}
    assert set(found) == set(range(701))
    x = np.floor(256 * vectors).astype(np.int64)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    wanted = (x - x.mean(axis=0)) @ directions[:, :-4:-1] / np.sqrt(values[:-4:-1])
    made = np.array([found[i].whitened for i in range(700)])
    assert np.allclose(made * np.sign((made * wanted).sum(axis=0)), wanted, atol=1e-9)
    assert [found[i].deviation for i in range(700)] == np.square(700 * x - x.sum(axis=0)).sum(axis=1).tolist()
    assert whitening.identity_error(distinct, model, "x") < 1e-12


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]] * 3])
def test_tables_without_variance(spark, tmp_path, vectors):
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert jobs.run_whitening(spark, str(tmp_path)).collect() == []


def test_sums_beyond_long_raise():
    model = whitening.Whitening(1 << 40, np.array([1]), np.ones((1, 1)), np.ones(1), 1.0)
    with pytest.raises(OverflowError):
        model.scaled(np.array([[1 << 30]]))
