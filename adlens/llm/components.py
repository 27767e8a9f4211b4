"""Connected components of a graph given as a table of links.

Each round every node points to the least node in its neighbourhood, and the
graph is contracted along these pointers until no link is left. Rounds order
nodes by id and by a fresh hash in turn: the first ends star-shaped groups
at once, the second shortens long chains by a constant factor. All work is
joins and minima, which Spark combines before shuffling and splits for hubs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.staging import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least reachable node) for every node that has a link.

    ``links`` has two long columns, in any order, direction and number of
    repeats; links of a node to itself or with a null end are ignored.
    """
    links = links.toDF("p", "q").dropna()
    edges = stage(
        links.select(F.least("p", "q").alias("a"), F.greatest("p", "q").alias("b"))
        .filter("a != b")
        .distinct(),
        "links",
    )
    labels, turn = None, 0
    while not edges.isEmpty():
        order = (lambda c: F.col(c)) if turn % 2 == 0 else (lambda c, t=turn: F.xxhash64(F.lit(t), F.col(c)))
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("near")).unionByName(
            edges.select(F.col("b").alias("node"), F.col("a").alias("near"))
        )
        least = F.min(F.struct(order("near").alias("by"), F.col("near").alias("id")))
        pointers = both.groupBy("node").agg(least.alias("least")).select(
            "node", F.when(order("node") <= F.col("least.by"), F.col("node")).otherwise(F.col("least.id")).alias("to")
        )
        pointers = stage(pointers, "pointers")
        edges = stage(
            edges.join(pointers.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
            .join(pointers.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
            .filter("x != y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct(),
            "links",
        )
        if labels is None:
            labels = pointers
        else:
            moved = pointers.select(F.col("node").alias("to"), F.col("to").alias("next"))
            labels = labels.join(moved, "to", "left").select("node", F.coalesce("next", "to").alias("to"))
        turn += 1
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    labels = stage(labels, "labels") if turn > 1 else labels
    least = stage(labels.groupBy("to").agg(F.min("node").alias("component")), "components")
    return labels.join(least, "to").select("node", "component")
