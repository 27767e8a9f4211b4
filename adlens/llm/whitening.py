"""Whiten vectors by a singular value decomposition that Spark reduces first.

Tasks reduce their centred rows to small triangular factors by QR, which are
merged in groups until one is left; it has the singular values and right
singular vectors of all rows, and its size depends on the dimensions alone.
The covariance is never formed from products of large sums. The factor is
brought to two diagonals by Householder reflections, the dqds algorithm finds
its singular values, and twisted factorisations the directions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.staging import stage

MERGED_FACTORS = 32
_TINY = np.finfo(float).eps


def bidiagonalise(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of ``u.T @ r @ v``, and ``v``, for some orthogonal u and v."""
    a, n = r.copy(), len(r)
    v = np.eye(n)

    def mirror(x: np.ndarray) -> np.ndarray:
        w = x.copy()
        w[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(w)
        return w / size if size else w

    for k in range(n):
        w = mirror(a[k:, k])
        a[k:, k:] -= 2 * np.outer(w, w @ a[k:, k:])
        if k + 2 < n:
            w = mirror(a[k, k + 1:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ w, w)
            v[:, k + 1:] -= 2 * np.outer(v[:, k + 1:] @ w, w)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, largest first, by the dqds algorithm."""
    q, e = (diagonal**2).tolist(), (upper**2).tolist()
    found, shifted = [], 0.0
    while q:
        n = len(q)
        if n == 1 or e[-1] <= _TINY**2 * (q[-1] + shifted):
            found.append(q.pop() + shifted)
            e = e[:-1]
            continue
        # The least eigenvalue of the last two rows is close to the least of all; too large a shift shows and is halved.
        mean, apart = (q[-1] + e[-1] + q[-2]) / 2, q[-1] * q[-2]
        root = np.sqrt(max(mean * mean - apart, 0.0))
        shift = apart / (mean + root) * (1 - 4 * _TINY) if mean + root else 0.0
        while (step := _dqds_step(q, e, shift)) is None:
            shift = shift / 4 if shift > _TINY * (q[-1] + shifted) else 0.0
        (q, e), shifted = step, shifted + shift
    return np.sort(np.array(found))[::-1]


def _dqds_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One transform to the matrix whose squared singular values are less by ``shift``; None if one would be negative."""
    d, new_q, new_e = q[0] - shift, [], []
    for above, below in zip(e, q[1:], strict=True):
        if d < 0:
            return None
        total = d + above
        ratio = below / total if total else 0.0
        new_q.append(total)
        new_e.append(above * ratio)
        d = (d * ratio if total else below) - shift
    if d < 0 and shift:
        return None
    return [*new_q, max(d, 0.0)], new_e


def directions(diagonal: np.ndarray, upper: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Unit right singular vectors of a bidiagonal matrix, one column for each given squared singular value.

    The shifted product matrix is factorised from both ends towards each
    row. The row where the two meet with the least remainder gives the
    vector. Equal or close values take the next best rows, each made
    orthogonal to the vectors before it.
    """
    n = len(diagonal)
    main = diagonal**2
    main[1:] += upper**2
    side = diagonal[:-1] * upper
    least = max(_TINY * float(main.max(initial=0.0)), np.finfo(float).tiny)
    made = np.zeros((n, 0))
    for square in squares:
        t = main - square
        down, up = t.copy(), t.copy()
        for i in range(1, n):
            down[i - 1] = down[i - 1] or least
            down[i] = t[i] - side[i - 1] * (side[i - 1] / down[i - 1])
        for i in range(n - 2, -1, -1):
            up[i + 1] = up[i + 1] or least
            up[i] = t[i] - side[i] * (side[i] / up[i + 1])
        best, most = None, 0.0
        for k in np.argsort(np.abs(down + up - t), kind="stable"):
            z = np.zeros(n)
            z[k] = 1.0
            for i in range(k - 1, -1, -1):
                z[i] = -side[i] / down[i] * z[i + 1]
            for i in range(k, n - 1):
                z[i + 1] = -side[i] / up[i + 1] * z[i]
            z /= np.linalg.norm(z)
            for _ in range(2):
                z -= made @ (made.T @ z)
            left = float(np.linalg.norm(z))
            if left > most:
                best, most = z / left, left
            if most > 0.5:
                break
        made = np.column_stack((made, best))
    return made


@dataclass(frozen=True)
class Whitening:
    """How to whiten rows: their number and exact sums, and the directions of largest variance.

    ``vectors`` has a column for each component, ``variances`` falls, and
    ``total`` is the variance over all dimensions.
    """

    n: int
    sums: np.ndarray
    vectors: np.ndarray
    variances: np.ndarray
    total: float

    def scaled(self, x: np.ndarray) -> np.ndarray:
        """``n * x - sums`` exactly: how far rows of whole numbers lie from the mean, times ``n``."""
        largest = float(self.n) * float(np.abs(x).max(initial=0)) + float(np.abs(self.sums).max(initial=0))
        if largest * largest * max(len(self.sums), 1) >= 2.0**63:
            raise OverflowError("deviations from the mean do not fit 64-bit integers")
        return self.n * x - self.sums

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return (self.scaled(x) / self.n) @ self.vectors / np.sqrt(self.variances)


def _rows(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, dims)


def _sum_arrays(parts: DataFrame) -> np.ndarray:
    """Sums by position over the one array column of ``parts``."""
    rows = parts.select(F.posexplode(parts.columns[0]).alias("at", "value")).groupBy("at").agg(F.sum("value").alias("sum"))
    return np.array([r["sum"] for r in rows.orderBy("at").collect()])


def fit_whitening(rows: DataFrame, vector_col: str, components: int) -> Whitening:
    """Learn up to ``components`` directions from all ``rows``.

    ``vector_col`` holds arrays of longs of one length without nulls.
    Components without variance, as in equal rows, are left out.
    """
    x = rows.select(F.col(vector_col).alias("x"))
    first = x.first()
    dims = len(first.x) if first else 0
    if not dims:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _rows(batch.column(0), dims)
            yield pa.RecordBatch.from_arrays([pa.array([[len(found), *found.sum(axis=0).tolist()]], pa.list_(pa.int64()))], ["sums"])

    n, *sums = _sum_arrays(x.mapInArrow(add_up, "sums array<long>")).tolist()
    centred = Whitening(n, np.array(sums, np.int64), np.zeros((dims, 0)), np.zeros(0), 0.0)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, dims))
        for batch in batches:
            r = np.linalg.qr(np.vstack((r, centred.scaled(_rows(batch.column(0), dims)) / n)), mode="r")
        if len(r):
            part = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int64()), pa.array([r.tobytes()], pa.binary())], ["part", "r"])

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        stacked = np.vstack([np.frombuffer(r).reshape(-1, dims) for r in group.sort_values("part")["r"]])
        r = np.linalg.qr(stacked, mode="r")
        return pd.DataFrame({"part": [group["part"].min() // MERGED_FACTORS], "r": [r.tobytes()]})

    factors = stage(x.mapInArrow(reduce, "part long, r binary"), "factors")
    while factors.count() > 1:
        group = F.expr(f"part div {MERGED_FACTORS}")
        factors = stage(factors.groupBy(group).applyInPandas(merge, "part long, r binary"), "factors")
    r = np.frombuffer(factors.first().r).reshape(-1, dims)
    r = np.vstack((r, np.zeros((dims - len(r), dims)))) if len(r) < dims else r
    diagonal, upper, turned = bidiagonalise(r)
    squares = squared_singular_values(diagonal, upper)
    total = float(np.square(r).sum())
    squares = squares[:components][squares[:components] > _TINY * dims * total]
    vectors = turned @ directions(diagonal, upper, squares)
    return Whitening(n, centred.sums, vectors, squares / n, total / n)


def whiten(rows: DataFrame, model: Whitening, keep: list[str], vector_col: str) -> DataFrame:
    """``keep`` columns, ``whitened`` and ``deviation`` of every row.

    ``whitened`` has an entry for each component: unit variance, no
    correlation, over the rows that the model was learnt from. ``deviation``
    is the squared distance from the mean times the squared number of those
    rows, a whole number; it raises if that does not fit a long.
    """
    dims = len(model.sums)
    kept = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _rows(batch.column(len(keep)), dims)
            made = [pa.array(list(model.whiten(x)), pa.list_(pa.float64())), pa.array(np.square(model.scaled(x)).sum(axis=1))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *made], names=[*keep, "whitened", "deviation"])

    return rows.select(*keep, F.col(vector_col).alias("_x")).mapInArrow(run, f"{kept}, whitened array<double>, deviation long")


def identity_error(rows: DataFrame, model: Whitening, vector_col: str) -> float:
    """Largest difference between the covariance of the whitened ``rows`` and the identity."""
    dims, k = len(model.sums), len(model.variances)
    if not k:
        return 0.0

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            w = model.whiten(_rows(batch.column(0), dims))
            parts = [*w.sum(axis=0), *(w.T @ w).ravel()]
            yield pa.RecordBatch.from_arrays([pa.array([parts], pa.list_(pa.float64()))], ["sums"])

    sums = _sum_arrays(rows.select(vector_col).mapInArrow(multiply, "sums array<double>")) / model.n
    covariance = sums[k:].reshape(k, k) - np.outer(sums[:k], sums[:k])
    return float(np.abs(covariance - np.eye(k)).max())
