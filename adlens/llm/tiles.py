"""Deal groups of rows to tasks for comparison, splitting large groups."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE_KEYS = ("tile_row", "tile_col")


def spread(rows: DataFrame, group: list[str], by: str, most: int) -> DataFrame:
    """``rows`` with tile columns such that any two rows of a group meet in a tile.

    A group of up to ``most`` rows is one tile. A larger one is cut into parts
    of about ``most`` rows by a hash of column ``by``, and each pair of parts
    is a tile of its own, as is each part alone: ``part`` tells a tile's two
    parts apart. No task gets more than two parts.
    """
    large = (
        rows.groupBy(*group).count().filter(F.col("count") > most)
        .select(*group, F.ceil(F.col("count") / most).cast("int").alias("parts"))
    )
    dealt = rows.join(large, group, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64(by, F.lit(1)), F.col("parts")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    return (
        dealt.withColumn("_other", other)
        .withColumn("tile_row", F.least("part", "_other"))
        .withColumn("tile_col", F.greatest("part", "_other"))
        .drop("_other", "parts")
    )


def merge_groups(first: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of linked rows ``a[i]`` and ``b[i]``; ``a`` is in ascending order.

    ``first`` holds each row's group, named by its least row, and is changed
    in place.
    """
    apart = a != b
    a, b = a[apart], b[apart]
    if not len(a):
        return
    cuts = np.flatnonzero(np.diff(a)) + 1
    for row, near in zip(a[np.append(0, cuts)], np.split(b, cuts), strict=True):
        met = np.unique(first[np.append(near, row)])
        if len(met) > 1:
            first[np.isin(first, met)] = met[0]
