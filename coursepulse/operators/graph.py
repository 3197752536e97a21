"""Connected components of an undirected graph held as an edge table.

Every round rewires the edges twice: first each node hands its larger
neighbours to its least neighbour, then its smaller ones. Stars whose centre is
the component's least id are all that remains. Distances shrink by a constant
factor a round, so a chain of ``n`` nodes settles in about ``log n`` rounds.

The edges are checkpointed into the cluster's shared checkpoint folder each
round, so the plan does not grow and a lost executor only costs that round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _point_to_least(pairs: DataFrame, larger_only: bool) -> DataFrame:
    """``pairs(u, v)``: link the neighbours ``v`` of each ``u`` to the least of ``u`` and its neighbours.

    The least neighbour is aggregated before the join, so a node with very many
    neighbours costs one row per task there, and the join's large side can be split.
    """
    least = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    linked = pairs.join(least, "u")
    if larger_only:
        linked = linked.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        linked = linked.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            least.select("u", F.col("m").alias("v"))
        )
    return linked.where(F.col("u") != F.col("v")).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, component`` for every node with an edge to another node.

    ``component`` is the least id of the node's component. Edges with a null
    end, repeated edges and edges from a node to itself add nothing.
    """
    a, b = F.col(src), F.col(dst)
    down = edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint()
    seen = None
    while True:
        both = down.unionByName(down.select(F.col("v").alias("u"), F.col("u").alias("v")))
        down = _point_to_least(_point_to_least(both, larger_only=True), larger_only=False).checkpoint()
        found = down.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.hash("u", "v"))).first()
        if found == seen:
            break
        seen = found
    return down.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        down.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
