"""Connected components over an edge list, as iterated DataFrame joins.

Each round moves edges toward the smallest node they can reach: first every
node hands its larger neighbours to its smallest neighbour, then every node
hands its smaller neighbours, and itself, to the smallest of them. Long chains
halve from round to round, so the number of rounds grows with the logarithm of
the longest path, not with its length. When nothing changes any more, every
edge points from a node straight to the smallest node of its component.

Minima are partial aggregates and the joins are plain inner joins, which Spark
splits when one node has very many edges. Each round's edges are checkpointed
to the shared checkpoint folder, so the plan doesn't grow with every round and
a lost executor recomputes the last round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _hand_over(edges: DataFrame, also_self: bool) -> DataFrame:
    """Link the neighbours ``dst`` of each ``src`` to the smallest of them and ``src``."""
    smallest = edges.groupBy("src").agg(F.min("dst").alias("_least")).select(
        F.col("src").alias("_at"), F.least("src", "_least").alias("_least")
    )
    joined = edges.join(smallest, edges.src == smallest._at)
    if also_self:
        moved = joined.select("dst", "_least").union(smallest.select("_at", "_least"))
    else:
        moved = joined.where("dst > src").select("dst", "_least")
    return moved.toDF("src", "dst").where("src > dst").distinct()


def _summary(edges: DataFrame) -> tuple:
    """Values that stay the same only while the set of edges does."""
    hashed = F.xxhash64("src", "dst")
    return tuple(edges.agg(
        F.count("*"), F.bit_xor(hashed), F.sum(F.shiftright(hashed, 20)), F.bit_xor(F.xxhash64(hashed))
    ).first())


def component_links(edges: DataFrame) -> DataFrame:
    """``node, component``: the smallest node of its component for every node that isn't it.

    ``edges`` has ``src`` and ``dst`` (undirected, any orderable type). Nulls and
    loops are ignored. Nodes that are missing from the result are the smallest
    of their component, or have no edge.
    """
    edges = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).where(
        "src > dst"
    ).distinct().checkpoint()
    before = _summary(edges)
    while before[0]:
        both = edges.union(edges.select("dst", "src"))
        edges = _hand_over(_hand_over(both, also_self=False), also_self=True).checkpoint()
        after = _summary(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("src").alias("node"), F.col("dst").alias("component"))


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest initial label of its component.

    ``vertices`` has columns ``node`` and ``label`` (any orderable type);
    ``edges`` has ``src`` and ``dst`` (undirected). Returns ``node, label``.
    """
    placed = vertices.select("node", "label").join(component_links(edges), "node", "left").select(
        "node", "label", F.coalesce("component", "node").alias("component")
    )
    smallest = placed.groupBy("component").agg(F.min("label").alias("_smallest"))
    return placed.join(smallest, "component").select("node", F.col("_smallest").alias("label"))
