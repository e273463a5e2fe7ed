"""Connected components of a graph as Spark jobs: alternating large-star and small-star.

Each step points nodes at the smallest node of their neighbourhood; the graph
shrinks towards one star per component, whose centre is the smallest node id.
The minimum of a neighbourhood is aggregated inside each input partition before
it is shuffled, and it meets the edges again in a shuffled join, which adaptive
execution splits when one node has a large share of the edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.llm.tables import staged


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its neighbourhood."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("n"), F.least("u", "m").alias("m"))
    return (
        both.where("v > u").join(lowest, F.col("u") == F.col("n")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link the smaller neighbours of a node, and the node itself, to the smallest of them.

    Expects ``u > v`` in every edge, which the large-star step yields.
    """
    lowest = edges.groupBy(F.col("u").alias("n")).agg(F.min("v").alias("m"))
    moved = edges.join(lowest, F.col("u") == F.col("n")).where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(lowest.select(F.col("n").alias("u"), F.col("m").alias("v"))).distinct()


def _state(edges: DataFrame) -> tuple[int, int]:
    """Number of edges and a sum over their hashes: equal for equal edge sets."""
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % F.lit(1 << 40))).first()
    return row[0], row[1] or 0


def connected_components(edges: DataFrame, source: str = "u", target: str = "v", max_rounds: int = 100) -> DataFrame:
    """``(node, component)`` for every node that has an edge to another node.

    ``component`` is the smallest node id reachable.  Nulls and self-loops are
    ignored; without edges the result is empty.  The number of rounds grows with
    the logarithm of the graph's size; not ending within ``max_rounds`` is an error,
    never a partial result.
    """
    u, v = F.col(source).cast("bigint"), F.col(target).cast("bigint")
    current = staged(
        edges.where(u != v).select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).distinct(), "components"
    )
    before = _state(current)
    for _ in range(max_rounds):
        if before[0] == 0:
            break
        current = staged(_small_star(_large_star(current)), "components")
        after = _state(current)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"components did not settle within {max_rounds} rounds")
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
