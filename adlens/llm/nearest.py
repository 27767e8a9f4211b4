"""Nearest vectors by collision counting over sorted random projections.

Each block of vectors is projected on many random directions, and each
direction keeps its values sorted. A query opens a window around its own
value in every direction and widens them all step by step. Vectors that fall
into enough windows are likely near and are verified by their true distance.
The search ends once the windows are so wide that a vector nearer than the
worst one found would almost surely have been counted often enough.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.vectors import matrix, usable

BLOCK_ROWS, QUERY_ROWS = 4_096, 4_096
DIRECTIONS, COLLIDING, REACH, FIRST_WIDTH, GROWTH = 96, 0.6, 1.0, 0.3, 1.4


class SortedProjections:
    """The index of one block of vectors."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        draw = np.random.default_rng(vectors.shape[1])
        self.vectors, self.ids = vectors, ids
        self.directions = draw.standard_normal((vectors.shape[1], DIRECTIONS))
        values = (vectors @ self.directions).T
        self.order = np.argsort(values, axis=1).astype(np.int32)
        ordered = np.take_along_axis(values, self.order.astype(np.int64), axis=1)
        # All directions in one ascending array, so one search finds a query's place in each.
        self.least, self.most = ordered[:, 0] - 1, ordered[:, -1] + 1
        self.shift = np.append(0, np.cumsum(self.most - self.least + 1)[:-1]) - self.least
        self.sorted = (ordered + self.shift[:, None]).ravel()
        self.first_width = FIRST_WIDTH * float(values.std()) + 1e-12

    def _places(self, values: np.ndarray, side: str) -> np.ndarray:
        found = np.searchsorted(self.sorted, np.clip(values, self.least, self.most) + self.shift, side)
        return found - np.arange(DIRECTIONS) * len(self.ids)

    def nearest(self, query: np.ndarray, own_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the k nearest found, nearest first, ties by id."""
        centre = query @ self.directions
        low = high = self._places(centre, "left")
        counts = np.zeros(len(self.ids), np.int64)
        distance = np.full(len(self.ids), np.inf)
        others = int((self.ids != own_id).sum())
        k, width = min(k, others), self.first_width
        while k:
            new_low, new_high = self._places(centre - width, "left"), self._places(centre + width, "right")
            entered = [o[a:b] for o, a, b in zip(self.order, new_low, low, strict=True)]
            entered += [o[a:b] for o, a, b in zip(self.order, high, new_high, strict=True)]
            low, high = new_low, new_high
            counts += np.bincount(np.concatenate(entered), minlength=len(counts))
            check = np.flatnonzero((counts >= COLLIDING * DIRECTIONS) & np.isinf(distance) & (self.ids != own_id))
            distance[check] = np.sqrt(np.square(self.vectors[check] - query).sum(axis=1))
            worst = np.partition(distance, k - 1)[k - 1]
            if width >= REACH * worst or (low == 0).all() and (high == len(counts)).all():
                break
            width = min(width * GROWTH, max(REACH * worst, width)) if np.isfinite(worst) else width * GROWTH
        best = np.lexsort((self.ids, distance))[:k]
        return self.ids[best], distance[best]


def _each(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def nearest_vectors(
    vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``query_id``, ``rank``, ``id_col`` and ``score`` (Euclidean distance) of each query's k nearest rows.

    Queries are the rows for which ``is_query`` holds; all rows but a query's
    own are candidates. Blocks of vectors meet blocks of queries, so a task
    holds one of each whatever the size of the table. Vectors that are null,
    zero, or hold a null or non-finite component take no part; vectors of
    different lengths never meet. With fewer than k candidates all are
    returned. Ids are integers; of rows with the same id one counts.
    """
    rows = vectors.withColumn("_vector", usable(vector_col)).filter(F.col("_vector").isNotNull())
    rows = rows.withColumn("_asks", is_query).select(F.col(id_col).cast("long").alias("id"), "_vector", "_asks")
    total, asked = rows.agg(F.count("*"), F.count_if("_asks")).first()
    blocks, parts = -(-total // BLOCK_ROWS) or 1, -(-asked // QUERY_ROWS) or 1
    length = F.size("_vector").alias("length")
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block")
    part = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part")
    stored = rows.select("id", "_vector", length, block, _each(parts).alias("part"))
    queries = rows.filter("_asks").select("id", "_vector", length, _each(blocks).alias("block"), part)

    def search(block_rows: pd.DataFrame, query_rows: pd.DataFrame) -> pd.DataFrame:
        made = []
        block_rows, query_rows = block_rows.drop_duplicates("id"), query_rows.drop_duplicates("id")
        if len(block_rows) and len(query_rows):
            index = SortedProjections(matrix(block_rows["_vector"]), block_rows["id"].to_numpy())
            for query_id, query in zip(query_rows["id"], matrix(query_rows["_vector"]), strict=True):
                ids, distances = index.nearest(query, query_id, k)
                made.append(pd.DataFrame({"query_id": query_id, id_col: ids, "score": distances}))
        columns = {"query_id": "int64", id_col: "int64", "score": "float64"}
        return pd.concat(made) if made else pd.DataFrame(columns=list(columns)).astype(columns)

    keys = ["length", "block", "part"]
    found = stored.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(
        search, f"query_id long, `{id_col}` long, score double"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", id_col)).alias("rank")
    return found.select("query_id", rank, id_col, "score").filter(F.col("rank") <= k)
