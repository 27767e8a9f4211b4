"""Near-duplicate vectors within a label, by cosine.

Equal vectors are compared once. Tiles of unit vectors are multiplied as
8-bit integers; each vector's rounding error is known exactly, and with it
how far such a product can be from the true cosine. Only pairs that may reach
the threshold are computed again in double precision.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.components import connected_components
from adlens.llm.staging import stage
from adlens.llm.tiles import TILE_KEYS, merge_groups, spread
from adlens.llm.vectors import matrix, usable

TILE_ROWS, QUERY_ROWS, EXACT_PAIRS = 2_048, 256, 16_384


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit form, scale and exact rounding error (length of the difference) of each unit vector."""
    scale = np.abs(unit).max(axis=1) / 127
    small = np.rint(unit / scale[:, None]).astype(np.int8)
    return small, scale, np.linalg.norm(unit - small * scale[:, None], axis=1)


def linked_pairs(vectors: np.ndarray, rows: slice, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i in ``rows``, j) whose cosine reaches the threshold, i ascending; each i meets itself."""
    norms = np.linalg.norm(vectors, axis=1)
    small, scale, error = quantise(vectors / norms[:, None])
    # Sums of 8-bit products stay exact in single precision up to 1,000 dimensions.
    kind = np.float32 if vectors.shape[1] <= 1_000 else np.float64
    product = (small[rows].astype(kind) @ small.T.astype(kind)) * scale[rows, None] * scale
    mine = error[rows, None]
    slack = (1 + mine) * error + (1 + error) * mine + mine * error + 1e-9
    i, j = np.nonzero(product + slack >= threshold)
    i += rows.start
    exact = np.empty(len(i))
    for at in range(0, len(i), EXACT_PAIRS):
        a, b = i[at : at + EXACT_PAIRS], j[at : at + EXACT_PAIRS]
        exact[at : at + EXACT_PAIRS] = np.einsum("ij,ij->i", vectors[a], vectors[b]) / (norms[a] * norms[b])
    near = exact >= threshold
    return i[near], j[near]


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """``id_col``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Rows link when their labels are equal and not null and their cosine is at
    least ``threshold``. ``n_links`` counts the other rows linked directly,
    ``component_id`` is the least id that links lead to (ids are integers),
    and ``kept`` marks the row of that id. Vectors that are null, zero, of
    another length, or hold a null or non-finite component link with nothing.
    """
    rows = stage(
        vectors.select(id_col, F.col(label_col).alias("_label"), usable(vector_col).alias("_vector")), "vectors"
    )
    classes = stage(
        rows.dropna(subset=["_label", "_vector"])
        .groupBy("_label", "_vector")
        .agg(F.min(id_col).cast("long").alias("owner"), F.count("*").alias("copies"))
        .withColumn("_length", F.size("_vector")),
        "distinct-vectors",
    )

    def link(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("owner", ignore_index=True)
        data, part = matrix(tile["_vector"]), tile["part"].to_numpy()
        copies, owners = tile["copies"].to_numpy(), tile["owner"].to_numpy()
        crossing = tile["tile_row"].iat[0] != tile["tile_col"].iat[0]
        first, links = np.arange(len(tile)), np.zeros(len(tile), np.int64)
        for start in range(0, len(tile), QUERY_ROWS):
            i, j = linked_pairs(data, slice(start, min(start + QUERY_ROWS, len(tile))), threshold)
            new = part[i] != part[j] if crossing else i != j  # pairs within a part have a tile of their own
            i, j = i[new], j[new]
            links += np.bincount(i, copies[j], minlength=len(tile)).astype(np.int64)
            merge_groups(first, i, j)
        found = links > 0
        return pd.DataFrame({"owner": owners[found], "links": links[found], "root": owners[first[found]]})

    tiles = spread(classes, ["_label", "_length"], "owner", TILE_ROWS)
    links = stage(
        tiles.groupBy("_label", "_length", *TILE_KEYS).applyInPandas(link, "owner long, links long, root long"),
        "vector-links",
    )
    components = connected_components(links.select("owner", "root"))
    counts = links.groupBy("owner").agg(F.sum("links").alias("links"))
    groups = stage(
        classes.join(counts, "owner", "left")
        .join(components.withColumnRenamed("node", "owner"), "owner", "left")
        .select(
            "_label",
            "_vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "owner").alias("component_id"),
        ),
        "vector-groups",
    )
    found = rows.join(groups, ["_label", "_vector"], "left").select(
        id_col,
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", F.col(id_col).cast("long")).alias("component_id"),
    )
    return found.withColumn("kept", F.col(id_col) == F.col("component_id"))
