"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tables import saved


def _smallest(edges: DataFrame) -> DataFrame:
    """For each node that has smaller neighbours, the smallest of them."""
    return edges.groupBy("node").agg(F.min("other").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    least = _smallest(both)
    larger = both.filter(F.col("other") > F.col("node")).join(least, "node")
    return larger.select(F.col("other").alias("node"), F.least("node", "least").alias("other")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of these. Edges point downwards."""
    least = _smallest(edges)
    moved = edges.join(least, "node").filter(F.col("other") != F.col("least"))
    return least.toDF("node", "other").union(moved.select(F.col("other").alias("node"), F.col("least").alias("other"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node with an edge to another node: the smallest node id
    reachable from it. ``edges`` has two columns of ids that can be ordered, in any direction.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until nothing changes. Each
    step is written out, so no plan grows with the number of steps.
    """
    a, b = edges.columns[:2]
    state = saved(
        edges.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct(),
        "components",
    )
    mark = None
    while True:
        now = state.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == mark or not now[0]:
            return state.toDF("node", "component")
        mark = now
        state = saved(_small_star(_large_star(state)), "components")
