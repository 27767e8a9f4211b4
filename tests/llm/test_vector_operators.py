"""Vector operators and graph components against brute force on small invented data."""

import random

import numpy as np

from pyspark.sql import functions as F

from adlens.llm import nearest, vector_duplicates
from adlens.llm.components import connected_components

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def made_vectors(spark, n=600):
    draw = np.random.default_rng(1)
    data = draw.standard_normal((n, 16)).astype(np.float32)
    data[100:200] = data[:100] + 0.25 * draw.standard_normal((100, 16)).astype(np.float32)
    data[200:260] = data[0]  # one vector many times
    rows = [(i, v.tolist(), int(i % 3) if i % 50 else None, "clash") for i, v in enumerate(data)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16, []]
    rows += [(n + i, v, 1, None) for i, v in enumerate(odd)]
    return data, rows, spark.createDataFrame(rows, SCHEMA)


def components(nodes, links):
    name = {n: n for n in nodes}
    for a, b in links:
        if name[a] != name[b]:
            old, new = max(name[a], name[b]), min(name[a], name[b])
            name = {k: new if v == old else v for k, v in name.items()}
    return name


def test_vector_duplicates_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "TILE_ROWS", 50)  # labels span several tiles
    data, rows, table = made_vectors(spark)
    unit = data.astype(float) / np.linalg.norm(data.astype(float), axis=1)[:, None]
    label = [r[2] for r in rows]
    near = np.argwhere(np.triu(unit @ unit.T >= 0.93, 1))
    links = [(int(a), int(b)) for a, b in near if label[a] is not None and label[a] == label[b]]
    count = np.bincount(np.array(links).ravel(), minlength=len(rows))
    wanted = components(range(len(rows)), links)
    found = vector_duplicates.near_duplicate_vectors(table, 0.93).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {
        i: (count[i], wanted[i], wanted[i] == i) for i in range(len(rows))
    }
    assert vector_duplicates.near_duplicate_vectors(table.limit(0), 0.93).count() == 0


def test_nearest_vectors_recall_and_scores(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 200)
    data, _, table = made_vectors(spark)
    data = data.astype(float)
    found = {}
    for r in nearest.nearest_vectors(table, F.col("vec_id") % 20 == 0, 10).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert sorted(found) == list(range(0, 600, 20))
    hits = 0
    for query, near in found.items():
        distance = np.sqrt(np.square(data - data[query]).sum(axis=1))
        assert all(abs(distance[v] - s) < 1e-9 and v != query for v, s in near.values())
        assert [near[k] for k in range(1, 11)] == sorted(near.values(), key=lambda v: (v[1], v[0]))
        distance[query] = np.inf
        hits += len({v for v, _ in near.values()} & set(np.lexsort((np.arange(600), distance))[:10].tolist()))
    assert hits >= 0.9 * 10 * len(found)
    few = nearest.nearest_vectors(table.filter("vec_id < 4"), F.col("vec_id") == 0, 10)
    assert few.count() == 3
    assert nearest.nearest_vectors(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_repeated_rows_count_once(spark):
    _, _, table = made_vectors(spark)
    once = nearest.nearest_vectors(table, F.col("vec_id") == 20, 10).collect()
    twice = nearest.nearest_vectors(table.unionAll(table), F.col("vec_id") == 20, 10).collect()
    assert twice == once and len({r.vec_id for r in once}) == 10


def test_components_of_chains_stars_and_random_graphs(spark):
    draw = random.Random(2)
    links = [(i, i + 1) for i in range(60)] + [(200, i) for i in range(100, 200)]
    links += [(draw.randrange(300, 500), draw.randrange(300, 500)) for _ in range(120)] + [(700, 700), (None, 1)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    real = [(a, b) for a, b in links if a is not None and a != b]
    assert found == components({n for link in real for n in link}, real)
